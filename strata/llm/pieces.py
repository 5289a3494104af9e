"""Exact tokenizer output for whole texts, built from remembered pieces.

The supported tokenizers never join characters across a single space that stands between
two other visible characters. A text cut there encodes piece by piece to the same ids as in
one go, and since most pieces recur, most texts need no encoding at all.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain, compress, repeat

import numpy as np
import pyarrow as pa

from strata.llm.shingles import text_buffers

# A space between two characters that no tokenizer counts as white space.
CUT = re.compile(r" (?=\S)(?<=\S )")
# White space beside a space; without it every space is a cut.
BLANK = re.compile(r" (?:\s|(?<=\s ))")
# Where the supported tokenizers begin a new word inside a piece: at white space after a visible
# character and at a punctuation mark after a letter or digit.
PART = re.compile(r"(?=[ \n])(?<=\S)|(?=[.,;:!?$%&#@*+=/()-])(?<=[^\W_])")
OPENED_WORD = re.compile("[ \n][A-Za-z\u00AA\u00B5\u00BA\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u024F]+")
# The same cuts on bytes. One falls between two bytes whose codes share a bit: 1 for white space after a visible
# character, 2 for a mark after a letter or digit, 4 where the character before is not ASCII and has to be looked at.
_BEGINS, _ENDS = np.zeros(256, np.uint8), np.zeros(256, np.uint8)
_BEGINS[[*b" \n"]], _BEGINS[[*b".,;:!?$%&#@*+=/()-"]] = 5, 6
_ENDS[0x21:0x7F], _ENDS[0x80:] = 1, 4
_ENDS[[x for x in range(128) if chr(x).isalnum()]] = 3
# Strings that a worker remembers, and the integers it keeps for them.
REMEMBERED, REMEMBERED_VALUES = 600_000, 1 << 24
JOINED = 2000


def space_pieces(texts: list[str]) -> list[list[str]]:
    """Texts cut into pieces; every piece but a text's first has lost the space before it."""
    return [CUT.split(text) if BLANK.search(text) else text.split(" ")
            for text in texts]


def opens_word(text: str) -> bool:
    """Whether a text is a space or line end and Latin letters, so that many such texts can be encoded as one."""
    return OPENED_WORD.fullmatch(text) is not None


def _cut_after(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a text can be cut at each of these places, which follow a character that is not ASCII."""
    last, second, third = data[at - 1], data[at - 2], data[np.maximum(at - 3, 0)]
    white = (((second == 0xC2) & ((last == 0x85) | (last == 0xA0))) | ((third == 0xE1) & (second == 0x9A))
             | ((third == 0xE2) & ((second == 0x81) | (second == 0x80) & ((last <= 0x8A) | (last >= 0xA8))))
             | ((third == 0xE3) & (second == 0x80) & (last == 0x80)))
    # Latin and Cyrillic letters; after others a mark stays with its word.
    letter = (((second >= 0xC3) & (second <= 0xC9) & ~((second == 0xC3) & ((last == 0x97) | (last == 0xB7))))
              | (second == 0xD0) | (second == 0xD1))
    return np.where(_BEGINS[data[at]] == 5, ~white, letter)


def text_parts(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Whole texts cut into words and marks, and the first part of each text (one extra end).

    The parts share the texts' bytes.
    """
    data, offsets = text_buffers(texts)
    codes = np.zeros(len(data), np.uint8)
    codes[1:] = _BEGINS[data[1:]] & _ENDS[data[:-1]]
    unsure = np.flatnonzero(codes == 4)
    codes[unsure] = _cut_after(data, unsure)
    codes[offsets[:-1][offsets[:-1] < len(data)]] = 1
    starts = np.flatnonzero(codes)
    parts = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(np.append(starts, len(data)).astype(np.int64)), pa.py_buffer(data))
    return parts, np.searchsorted(starts, offsets)


def laid_out(values: np.ndarray, ends: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of each row in turn, and how many it has; row i has those from ``ends[i]`` to ``ends[i + 1]``."""
    firsts = ends[rows]
    sizes = ends[rows + 1] - firsts
    stops = np.cumsum(sizes)
    return values[np.arange(stops[-1]) + np.repeat(firsts - stops + sizes, sizes)], sizes


class Remembered:
    """Unsigned 32-bit integers for each of many strings, laid end to end and found by string.

    ``find`` takes new strings and gives them in any order, with all their integers and how many each has.
    ``most`` strings are kept.
    """

    def __init__(
        self, find: Callable[[list[str]], tuple[list[str], np.ndarray, np.ndarray]], most: int = REMEMBERED
    ) -> None:
        self._find, self._most = find, most
        self._forget()

    def _forget(self) -> None:
        self._rows: dict[str, int] = {}
        self._values, self._ends = np.empty(0, np.uint32), np.zeros(1, np.int64)

    def joined(self, groups: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
        """The integers of all strings of all groups in order, and how many each string has."""
        strings = [*chain.from_iterable(groups)]
        rows = self._found(strings)
        unknown = np.flatnonzero(rows < 0).tolist()
        if unknown and (len(self._rows) + len(unknown) > self._most or len(self._values) > REMEMBERED_VALUES):
            self._forget()
            rows, unknown = np.empty(len(strings), np.int64), range(len(strings))
        if unknown:
            missing = [strings[i] for i in unknown]
            new, values, sizes = self._find([*dict.fromkeys(missing)])
            self._rows.update(zip(new, range(len(self._rows), len(self._rows) + len(new)), strict=True))
            self._values = np.concatenate([self._values, values])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
            rows[unknown] = self._found(missing)
        return laid_out(self._values, self._ends, rows)

    def _found(self, strings: list[str]) -> np.ndarray:
        return np.fromiter(map(self._rows.get, strings, repeat(-1)), np.int64, len(strings))


def group_sizes(groups: list[list[str]], sizes: np.ndarray) -> np.ndarray:
    """Sum of the sizes of the strings of each group; none is empty."""
    ends = np.cumsum(np.fromiter(map(len, groups), np.int64, len(groups)))
    return np.diff(np.cumsum(sizes)[ends - 1], prepend=0)


def marked_pieces(texts: list[str]) -> list[list[str]]:
    """Texts cut into pieces; only a text's first piece begins with a space, which is not its own."""
    cut = space_pieces(texts)
    for pieces in cut:
        pieces[0] = " " + pieces[0]
    return cut


def piece_parts(pieces: list[str]) -> list[list[str]]:
    """Marked pieces, as they stand in their texts, cut into words and marks."""
    shown = [piece[1:] if piece[:1] == " " else " " + piece for piece in pieces]
    return [[text] if text[1:].isalpha() else PART.split(text) for text in shown]


class PieceEncoder:
    """Token ids of texts, as unsigned 32-bit integers."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._parts = Remembered(self._part_ids, 2 * REMEMBERED)
        self.vocabulary = self._tokenizer.get_vocab_size()
        names = [self._tokenizer.id_to_token(i) or "" for i in range(self.vocabulary)]
        # Byte-level vocabularies write a space and a line end as these letters: a token that begins so begins a word.
        self._opens = np.array([name.startswith(("\u0120", "\u010a")) for name in names])
        # Other vocabularies mark the token that ends a word.
        self._closes = np.array([name.endswith("</w>") for name in names])

    def text_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in order, and how many each text has; null is empty."""
        parts, firsts = text_parts(texts)
        if not len(parts):
            return np.empty(0, np.uint32), np.zeros(len(texts), np.int64)
        # Most words recur within the texts at hand: only distinct ones are looked up.
        coded = parts.dictionary_encode()
        values, sizes = self._parts.joined([coded.dictionary.to_numpy(zero_copy_only=False).tolist()])
        ids, sizes = laid_out(values, np.append(0, np.cumsum(sizes)), coded.indices.to_numpy())
        return ids, np.diff(np.append(0, np.cumsum(sizes))[firsts])

    def _part_ids(self, parts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        opened = [*map(OPENED_WORD.fullmatch, parts)]
        words, others = [*compress(parts, opened)], [p for p, word in zip(parts, opened, strict=True) if not word]
        found = [self._joined(words[at : at + JOINED]) for at in range(0, len(words), JOINED)] + [self._apart(others)]
        return words + others, *map(np.concatenate, zip(*found, strict=True))

    def _joined(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words and how many each has; words are encoded as one text, which is faster."""
        ids = np.array(self.encodings(["".join(words)])[0].ids, np.uint32)
        closes = self._closes[ids]
        starts = np.flatnonzero(np.concatenate([[True], closes[:-1]]) if closes.any() else self._opens[ids])
        if len(starts) != len(words) or starts[0] != 0:
            return self._apart(words)
        return ids, np.diff(starts, append=len(ids))

    def _apart(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in self.encodings(texts)]
        return np.array([*chain.from_iterable(found)], np.uint32), np.array([*map(len, found)], np.int64)

    def sizes(self, texts: list[str]) -> np.ndarray:
        """Tokens of each text."""
        sizes = np.empty(len(texts), np.int64)
        joint = np.fromiter(map(opens_word, texts), bool, len(texts))
        words = np.flatnonzero(joint)
        for at in range(0, len(words), JOINED):
            some = words[at : at + JOINED]
            sizes[some] = self._joined([texts[i] for i in some.tolist()])[1]
        others = np.flatnonzero(~joint)
        sizes[others] = [*map(len, self.encodings([texts[i] for i in others.tolist()]))]
        return sizes

    def encodings(self, texts: list[str]) -> list:
        """The library's encodings of whole texts, without character offsets."""
        return self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)

    def encoding(self, text: str):
        """The library's encoding of one text, with character offsets."""
        return self._tokenizer.encode(text, add_special_tokens=False)


@lru_cache(maxsize=2)
def piece_encoder(path: str) -> PieceEncoder:
    """One encoder for each worker process, so that pieces stay known between tasks."""
    return PieceEncoder(path)
