"""64-bit hashes of words and word shingles, computed on whole Arrow text columns.

A word is a maximal run of bytes other than ASCII white space (space and tab to
carriage return). White space is one byte in UTF-8, so texts never need decoding.
All functions work on a batch at once, with memory proportional to its bytes;
a text of any length is hashed whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_SEGMENT = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_rng = np.random.Generator(np.random.PCG64(20))
_BYTE_CODES = _rng.integers(1, 2**64, 256, dtype=np.uint64)
_PLACE_CODES = _rng.integers(1, 2**64, 64, dtype=np.uint64) | np.uint64(1)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BYTE_CODES[_SPACE] = 0
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSES = _powers(pow(_BASE, -1, 2**64), _SEGMENT)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all output bits (a 64-bit finaliser)."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and where each text starts (one extra end); null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def word_hashes(texts: pa.Array, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in order, and the first word of each text (one extra end).

    ``fold_case`` reads A-Z as a-z.
    """
    data, offsets = text_buffers(texts)
    if not len(data):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    begins[firsts] = inside[firsts]
    starts = np.flatnonzero(begins)
    bounds = np.searchsorted(starts, offsets)
    codes = _FOLDED_CODES if fold_case else _BYTE_CODES
    out = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = max(at + 1, int(np.searchsorted(starts, low + _SEGMENT)) - 1)
        if starts[-1] < low + _SEGMENT and len(data) - low <= _SEGMENT:
            to = len(starts)
        high = starts[to] if to < len(starts) else len(data)
        n = high - low
        powers, inverses = (_POWERS, _INVERSES) if n <= _SEGMENT else (_powers(_BASE, n), None)
        own = starts[at:to] - low
        sums = np.add.reduceat(codes[data[low:high]] * powers[:n], own)
        out[at:to] = sums if inverses is None else sums * inverses[own]
        at = to
    return mix(out), bounds


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words within a text, and the first shingle of each text.

    A text with fewer words has its whole sequence as one shingle; one without words has none.
    """
    counts = np.diff(bounds)
    n_out = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    firsts = np.concatenate([[0], np.cumsum(n_out)])
    if not firsts[-1]:
        return np.empty(0, np.uint64), firsts
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    sums = np.zeros(len(words), np.uint64)
    for k in range(size):
        sums += padded[k : k + len(words)] * _PLACE_CODES[k]
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = words[bounds[i] : bounds[i + 1]]
        sums[bounds[i]] = (own * _PLACE_CODES[: len(own)]).sum(dtype=np.uint64)
    kept = np.repeat(bounds[:-1] - firsts[:-1], n_out) + np.arange(firsts[-1])
    return mix(sums[kept]), firsts
