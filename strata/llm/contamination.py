"""Find benchmark items inside documents by size-partitioned min-hash search.

Min-hashes compare sets of similar size only, so sizes are brought together first. Items are
partitioned by their number of shingles; for each partition, documents are read in windows
twice as long as its items may be, each overlapping the next by half. An item inside a
document of any length then fills a quarter of some window at least (a fifth for one that
is four fifths there), and 64 min-hashes miss it about once in a million. Each item found is
verified by exact containment: the share of its distinct shingles that the document has.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import annotate
from strata.llm.shingles import shingle_hashes, word_hashes

MIN_HASHES = 64
LEAST_SPAN = 8
BLOCK_BYTES = 16 << 20
_MATCHES = "array<struct<item_id: long, containment: double>>"
_SEEDS = np.random.Generator(np.random.PCG64(5)).integers(1, 2**32, MIN_HASHES, dtype=np.uint32) | np.uint32(1)


def _minima(shingles: np.ndarray, span: int) -> np.ndarray:
    """Min-hashes of every run of ``span`` shingles, the last one shorter: (runs, MIN_HASHES)."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    whole = len(low) // span
    out = np.empty((-(-len(low) // span), MIN_HASHES), np.uint32)
    for at in range(0, whole, 64):
        piece = low[at * span : min(at + 64, whole) * span]
        out[at : min(at + 64, whole)] = (piece[:, None] * _SEEDS).reshape(-1, span, MIN_HASHES).min(axis=1)
    if whole < len(out):
        out[whole] = (low[whole * span :, None] * _SEEDS).min(axis=0)
    return out


def _wider(runs: np.ndarray) -> np.ndarray:
    """Join runs two by two."""
    if len(runs) % 2:
        runs = np.concatenate([runs, runs[-1:]])
    return np.minimum(runs[::2], runs[1::2])


class _Items:
    """Benchmark items of one block, partitioned by size, with a quick filter for their min-hashes."""

    def __init__(self, ids: list, texts: pa.Array, words: int) -> None:
        shingles, firsts = shingle_hashes(*word_hashes(texts), words)
        self.ids, self.sets = ids, [np.unique(shingles[a:b]) for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        self.partitions: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        spans = np.array([max(LEAST_SPAN, 1 << max(0, int(b - a) - 1).bit_length()) if b > a else 0
                          for a, b in zip(firsts[:-1], firsts[1:], strict=True)])
        # Items of one or two shingles fill too little of any window; they are looked up as they are.
        short = [i for i, own in enumerate(self.sets) if 0 < len(own) <= 2]
        spans[short] = 0
        keys = np.concatenate([self.sets[i] for i in short]) if short else np.empty(0, np.uint64)
        order = np.argsort(keys, kind="stable")
        self.short = keys[order], np.repeat(short, [len(self.sets[i]) for i in short]).astype(np.int64)[order]
        for span in sorted(set(spans.tolist()) - {0}):
            own = np.flatnonzero(spans == span)
            # One sortable key for each (hash function, value), and a bit for its upper half.
            keys = np.concatenate([self._keys(_minima(self.sets[i], len(self.sets[i]))) for i in own])
            order = np.argsort(keys, kind="stable")
            filter_ = np.zeros((MIN_HASHES, 1 << 16), bool)
            filter_[(keys >> np.uint64(32)).astype(int), (keys >> np.uint64(16) & np.uint64(0xFFFF)).astype(int)] = True
            self.partitions[span] = keys[order], np.repeat(own, MIN_HASHES)[order], filter_.ravel()

    @staticmethod
    def _keys(minima: np.ndarray) -> np.ndarray:
        return (minima.astype(np.uint64) + (np.arange(MIN_HASHES, dtype=np.uint64) << np.uint64(32))).ravel()

    def candidates(self, shingles: np.ndarray) -> np.ndarray:
        """Items that share a min-hash with some window of the document, or a shingle if they have but one or two."""
        found, runs, width = [], None, 0
        keys, owners = self.short
        if len(keys):
            low, high = np.searchsorted(keys, shingles), np.searchsorted(keys, shingles, side="right")
            found += [owners[a:b] for a, b in set(zip(low.tolist(), high.tolist(), strict=True)) if a < b]
        for span, (keys, owners, filter_) in self.partitions.items():
            if runs is None:
                runs, width = _minima(shingles, span), span
            while width < span:
                runs, width = _wider(runs), 2 * width
            windows = np.minimum(runs[:-1], runs[1:]) if len(runs) > 1 else runs
            slots = (windows >> np.uint32(16)).astype(np.int32) + (np.arange(MIN_HASHES, dtype=np.int32) << 16)
            rows, columns = np.nonzero(filter_[slots])
            if len(rows):
                seen = np.unique(windows[rows, columns].astype(np.uint64) + (columns.astype(np.uint64) << np.uint64(32)))
                low, high = np.searchsorted(keys, seen), np.searchsorted(keys, seen, side="right")
                found += [owners[a:b] for a, b in zip(low, high, strict=True) if a < b]
        return np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)

    def contained(self, shingles: np.ndarray, least: float) -> list[dict]:
        """Items of which the document has at least the share ``least``, exactly."""
        near = self.candidates(shingles) if len(shingles) else []
        if not len(near):
            return []
        own = np.unique(shingles)
        shares = [float(np.isin(self.sets[i], own, assume_unique=True).mean()) for i in near]
        return [{"item_id": self.ids[i], "containment": s} for i, s in zip(near, shares, strict=True) if s >= least]


def benchmark_matches(
    docs: DataFrame, items: DataFrame, text_col: str = "text", item_id_col: str = "item_id",
    item_text_col: str = "text", words: int = 5, least: float = 0.8, keep: list[str] | None = None,
) -> DataFrame:
    """(doc, matches) for every document: the items it contains, with their containment.

    Words are compared without regard to ASCII case. An item counts as contained when the
    document has at least ``least`` of its distinct shingles of ``words`` words. An item with
    fewer words is one shingle and matches only a document of the same words; an item without
    words, and a document without words, match nothing. Repeated rows are each answered.

    Items are read in blocks of bounded bytes, and each block is searched in all documents,
    so that what is sent to the tasks stays small for a benchmark of any size.
    """
    benchmark = items.select(F.col(item_id_col).cast("long").alias("id"), F.col(item_text_col).cast("string").alias("text"))
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + total // BLOCK_BYTES
    columns = docs.columns if keep is None else keep
    out = docs.select(*columns, *([] if text_col in columns else [text_col]))
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toArrow()
        ids, texts = rows["id"].to_pylist(), rows["text"].combine_chunks()
        make = _finder(ids, texts, words, least)
        if block == 0:
            out = annotate(out, text_col, make, _MATCHES).withColumnRenamed("result", "matches")
        else:
            more = annotate(out.withColumn("text", F.col(f"doc.`{text_col}`")), "text", make, _MATCHES, ["doc", "matches"])
            out = more.select("doc.doc", F.concat("doc.matches", "result").alias("matches"))
    return out.select(F.struct(*[F.col(f"doc.`{c}`") for c in columns]).alias("doc"), "matches")


def _finder(ids: list, texts: pa.Array, words: int, least: float):
    """Search of one block of items, to be set up in each task."""

    def make():
        known = _Items(ids, texts, words)

        def find(documents: pa.Array) -> pa.Array:
            shingles, firsts = shingle_hashes(*word_hashes(documents), words)
            return pa.array([known.contained(shingles[a:b], least) for a, b in zip(firsts[:-1], firsts[1:], strict=True)],
                            pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())])))

        return find

    return make
