"""Near copies by n-gram Jaccard similarity, as a blocked sparse matrix product.

The matrix has a row for each distinct set of word n-grams and a column for each
n-gram; its product with its own transpose holds the overlap of every two sets.
Only blocks that can hold a similar pair are multiplied:

1. every text becomes its set of n-gram hashes, and texts with one set share one row;
2. min-hash bands find rows that may belong together, and each group of such rows is
   a diagonal block. 48 bands miss a pair that just reaches the threshold less than
   once in a million, and closer pairs far less often;
3. a large group is cut by set size, then into blocks of bounded rows. Two size classes
   further apart than the threshold allows are never multiplied;
4. in a block, overlaps accumulate over column slices; pairs below the size-derived
   bound ``overlap * (d + n) >= n * (size_a + size_b)`` (for a threshold n/d) are
   discarded. What is left leaves the block as a spanning forest, not as pairs.

No step lists the pairs of a group as rows, so thousands of near copies of one text
cost block products only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.batches import text_slices
from strata.llm.components import connected_components
from strata.llm.shingles import shingle_hashes, word_hashes
from strata.session import checkpointed, fresh_dir

BANDS = 48
BLOCK_ROWS = 2048
BLOCK_NGRAMS = 4_000_000
COLUMN_SLICE = 1024
RANGE_NGRAMS = 1 << 18
STRIP_ROWS = 256


@dataclass(frozen=True)
class Similarity:
    """Texts are near copies when ``shared / union >= numerator / denominator`` over n-grams of ``words`` words."""

    words: int = 5
    numerator: int = 4
    denominator: int = 5

    @property
    def band_rows(self) -> int:
        """Most hashes a band may join while the bands together miss under one pair in a million."""
        t = self.numerator / self.denominator
        fits = [r for r in range(1, 13) if (1 - t**r) ** BANDS < 1e-6]
        return max(fits, default=1)


def _seeds(n: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(7)).integers(1, 2**32, n, dtype=np.uint32) | np.uint32(1)


def _distinct_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for low, high in text_slices(texts):
        hashes, firsts = shingle_hashes(*word_hashes(texts.slice(low, high - low)), words)
        for a, b in zip(firsts[:-1], firsts[1:], strict=True):
            own = np.sort(hashes[a:b])
            yield own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own


def _set_key(own: np.ndarray) -> int:
    return int.from_bytes(blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signatures(own: np.ndarray, seeds: np.ndarray, band_rows: int) -> np.ndarray:
    """One hash for each band of minima."""
    low = (own >> np.uint64(32)).astype(np.uint32)[:, None]
    least = np.full(len(seeds), 2**32 - 1, np.uint32)
    for at in range(0, len(low), 64):
        np.minimum(least, (low[at : at + 64] * seeds).min(axis=0), out=least)
    mixed = least.reshape(BANDS, band_rows).astype(np.uint64)
    out = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(band_rows):
        out = (out ^ mixed[:, k]) * np.uint64(0x9FB21C651E98DF25)
        out ^= out >> np.uint64(29)
    return out.view(np.int64)


def _keyed_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.col(text_col).cast("string")
    return docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))


def text_sets(docs: DataFrame, id_col: str, text_col: str, like: Similarity) -> DataFrame:
    """(id, text_key, set_key, n_shingles, bands) of every row.

    Bands are empty for sets so small that only a copy can match them.
    """
    least = like.denominator // (like.denominator - like.numerator) if like.numerator < like.denominator else None

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = _seeds(BANDS * like.band_rows)
        for batch in batches:
            keys, sizes, bands = [], [], []
            for own in _distinct_sets(batch.column(2), like.words):
                keys.append(_set_key(own))
                sizes.append(len(own))
                # A set of k n-grams differs from another by one at least: (k - 1) / k or k / (k + 1).
                small = least is None or len(own) + 1 < least
                bands.append(np.empty(0, np.int64) if small else _signatures(own, seeds, like.band_rows))
            ends = np.cumsum([0, *map(len, bands)], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(bands) if bands else [], pa.int64()))],
                names=["id", "text_key", "set_key", "n_shingles", "bands"])

    return _keyed_texts(docs, id_col, text_col).mapInArrow(
        hashed, "id long, text_key long, set_key long, n_shingles long, bands array<long>")


def _groups(sets: DataFrame) -> DataFrame:
    """(set_key, family): rows that share a band, directly or through others, are one family."""
    banded = sets.select("set_key", F.explode("bands").alias("band"))
    hubs = (banded.groupBy("band").agg(F.min("set_key").alias("hub"), F.max("set_key").alias("top"))
            .where("hub <> top").select("band", "hub"))
    edges = banded.join(hubs, "band").where("set_key <> hub").select("hub", "set_key").distinct()
    return connected_components(edges).select(F.col("node").alias("set_key"), F.col("component").alias("family"))


def _planned_blocks(members: DataFrame, like: Similarity) -> DataFrame:
    """Give every family member the blocks it takes part in: (set_key, blocks array<struct<key, side>>).

    A family that fits is one block. Of a larger one, each (size class, part) meets every
    part of its own class and of the next; classes are as wide as the threshold.
    """
    step = float(np.log(like.denominator / like.numerator)) * (1 + 1e-9) if like.numerator < like.denominator else 1.0
    sized = members.withColumn("class", F.floor(F.log(F.col("n_shingles").cast("double")) / step).cast("int"))
    by_class = sized.groupBy("family", "class").agg(F.count("*").alias("rows"), F.sum("n_shingles").alias("ngrams"))
    parts = by_class.withColumn(
        "parts", F.ceil(F.greatest(F.col("rows") / BLOCK_ROWS, F.col("ngrams") / BLOCK_NGRAMS)).cast("int"))
    whole = by_class.groupBy("family").agg(
        ((F.sum("rows") <= BLOCK_ROWS) & (F.sum("ngrams") <= BLOCK_NGRAMS)).alias("whole"))
    above = parts.select("family", (F.col("class") - 1).alias("class"), F.col("parts").alias("parts_above"))
    below = parts.select("family", (F.col("class") + 1).alias("class"), F.col("parts").alias("parts_below"))
    plan = (parts.select("family", "class", "parts").join(whole, "family")
            .join(above, ["family", "class"], "left").join(below, ["family", "class"], "left"))
    part = F.pmod(F.xxhash64("set_key"), F.col("parts")).cast("int")

    def meets(own_class, own_part, class_, parts_) -> F.Column:
        """Blocks with all parts of another class; the pair of (class, part) in order names the block."""
        others = F.when(parts_.isNotNull(), F.sequence(F.lit(0), parts_ - 1)).otherwise(F.array().cast("array<int>"))
        here = F.struct(own_class.alias("class"), own_part.alias("part"))

        def block(p):
            there = F.struct(class_.alias("class"), p.alias("part"))
            return F.struct(F.xxhash64("family", F.least(here, there), F.greatest(here, there)).alias("block"),
                            F.when(here == there, 0).when(here < there, 1).otherwise(2).alias("side"))

        return F.transform(others, block)

    c = F.col("class")
    blocks = F.when(F.col("whole"), F.array(F.struct(F.xxhash64("family").alias("block"), F.lit(0).alias("side")))) \
        .otherwise(F.concat(meets(c, F.col("part"), c, F.col("parts")),
                            meets(c, F.col("part"), c + 1, F.col("parts_above")),
                            meets(c, F.col("part"), c - 1, F.col("parts_below"))))
    return (sized.join(plan, ["family", "class"]).withColumn("part", part)
            .select("set_key", "id", "text_key", blocks.alias("blocks")))


def _by_hash_range(sets: list[np.ndarray], ranges: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, n-gram) of all entries, one range of n-gram hashes after another. Sets are sorted."""
    edges = np.array([2**64 * k // ranges for k in range(1, ranges)], np.uint64)
    cuts = np.array([[0, *np.searchsorted(s, edges), len(s)] for s in sets], np.int64)
    for low, high in zip(cuts.T[:-1], cuts.T[1:], strict=True):
        yield (np.repeat(np.arange(len(sets)), high - low),
               np.concatenate([s[i:j] for s, i, j in zip(sets, low, high, strict=True)]))


def _numbered(rows: np.ndarray, columns: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and new numbers of the entries, by number; columns whose number is -1 are left out."""
    columns = numbers[columns]
    order = np.argsort(columns, kind="stable")[np.count_nonzero(columns < 0) :]
    return rows[order], columns[order]


def _dense(rows: np.ndarray, columns: np.ndarray, low: int, n: int) -> np.ndarray:
    """The slice of columns from ``low`` on as a matrix of ``n`` rows."""
    i, j = np.searchsorted(columns, [low, low + COLUMN_SLICE])
    piece = np.zeros((n, COLUMN_SLICE), np.float32)
    piece[rows[i:j], columns[i:j] - low] = 1
    return piece


def overlap_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Shared n-grams of every left and right set: a sparse product, summed over slices of columns.

    Columns are numbered within a range of hashes and rows are multiplied in strips, so that
    little memory is needed beside the sets and the counts.
    """
    counts = np.zeros((len(left), len(right)), np.float32)
    same = left is right
    ranges = (sum(map(len, left)) + sum(map(len, right))) // RANGE_NGRAMS + 1
    parts = _by_hash_range(left, ranges)
    pairs = ((x, x) for x in parts) if same else zip(parts, _by_hash_range(right, ranges), strict=True)
    for (rows_a, a), (rows_b, b) in pairs:
        columns, at = np.unique(a if same else np.concatenate([a, b]), return_inverse=True)
        in_a = np.bincount(at[: len(a)], minlength=len(columns))
        # Within one list, a column counts only where two sets share it.
        in_b = in_a - 1 if same else np.bincount(at[len(a) :], minlength=len(columns))
        met = (in_a > 0) & (in_b > 0)
        numbers = np.where(met, np.cumsum(met) - 1, -1)
        own_a = _numbered(rows_a, at[: len(a)], numbers)
        own_b = own_a if same else _numbered(rows_b, at[len(a) :], numbers)
        for low in range(0, int(met.sum()), COLUMN_SLICE):
            one = _dense(*own_a, low, len(left))
            other = one if same else _dense(*own_b, low, len(right))
            for i in range(0, len(left), STRIP_ROWS):
                counts[i : i + STRIP_ROWS] += one[i : i + STRIP_ROWS] @ other.T
    return counts


def _forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges that connect what a symmetric link matrix connects, one for each joined row."""
    free = np.ones(len(linked), bool)
    for root in range(len(linked)):
        if not free[root]:
            continue
        free[root], front = False, [root]
        while front:
            reached = np.flatnonzero(linked[front].any(axis=0) & free)
            free[reached] = False
            yield from ((root, int(i)) for i in reached)
            front = reached.tolist()


def block_links(keys: np.ndarray, sides: np.ndarray, sets: list[np.ndarray], like: Similarity) -> list[tuple[int, int]]:
    """Links between the sets of one block. Side 0 meets itself; side 1 meets side 2 only."""
    groups = [np.flatnonzero(sides == 0)] * 2 if (sides == 0).all() else [np.flatnonzero(sides == s) for s in (1, 2)]
    if min(map(len, groups)) == 0 or len(keys) < 2:
        return []
    left = [sets[i] for i in groups[0]]
    right = left if groups[0] is groups[1] else [sets[i] for i in groups[1]]
    sizes = np.array([len(s) for s in sets], np.float64)
    shared = overlap_counts(left, right)
    linked = np.zeros((len(keys), len(keys)), bool)
    for i in range(0, len(left), STRIP_ROWS):
        rows = groups[0][i : i + STRIP_ROWS]
        total = sizes[rows][:, None] + sizes[groups[1]][None, :]
        near = shared[i : i + STRIP_ROWS].astype(np.float64) * (like.numerator + like.denominator) >= like.numerator * total
        linked[np.ix_(rows, groups[1])] = near
        linked[np.ix_(groups[1], rows)] = near.T
    del shared
    return [(int(keys[a]), int(keys[b])) for a, b in _forest(linked)]


def _linked(batches: Iterator[pa.RecordBatch], like: Similarity) -> Iterator[pa.RecordBatch]:
    """Multiply block after block of a partition that is sorted by block."""
    block, held = None, []

    def done() -> Iterator[pa.RecordBatch]:
        keys = np.array([k for k, _, _ in held], np.int64)
        found = block_links(keys, np.array([s for _, s, _ in held]), [x for _, _, x in held], like)
        if found:
            u, v = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], names=["u", "v"])

    for batch in batches:
        columns = [batch.column(i) for i in range(4)]
        blocks, keys, sides = (c.to_numpy(zero_copy_only=False) for c in columns[:3])
        for i in range(len(batch)):
            if blocks[i] != block:
                if len(held) > 1:
                    yield from done()
                block, held = blocks[i], []
            if not held or held[-1][0] != keys[i]:
                held.append((keys[i], sides[i], np.frombuffer(columns[3][i].as_buffer(), np.uint64)))
    if len(held) > 1:
        yield from done()


def _text_components(docs: DataFrame, id_col: str, text_col: str, like: Similarity) -> DataFrame:
    """(id, text_key, n_shingles, component) of every row, a component being named by one of its sets."""
    spark: SparkSession = docs.sparkSession
    folder = fresh_dir(spark, "near_copy_sets")
    text_sets(docs, id_col, text_col, like).write.parquet(folder)
    sets = spark.read.parquet(folder)
    families = _groups(sets)
    # One row stands for each set: all its rows have the same n-grams.
    members = (sets.where(F.size("bands") > 0).join(families, "set_key")
               .groupBy("set_key", "family", "n_shingles")
               .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"))
               .select("set_key", "family", "n_shingles", "first.id", "first.text_key"))
    planned = _planned_blocks(members, like)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [x for x in _distinct_sets(batch.column(0), like.words)]
            # Rows are found by hash: make sure that each has the planned set.
            same = np.array([_set_key(x) for x in own], np.int64) == batch.column(1).to_numpy()
            kept = batch.filter(pa.array(same))
            yield pa.RecordBatch.from_arrays(
                [kept.column(1), kept.column(2),
                 pa.array([x.tobytes() for x, s in zip(own, same, strict=True) if s], pa.binary())],
                names=["set_key", "blocks", "ngrams"])

    texts = _keyed_texts(docs, id_col, text_col)
    rows = (texts.join(planned, (texts["text_key"] == planned["text_key"]) & texts["id"].eqNullSafe(planned["id"]))
            .select("text", "set_key", "blocks")
            .mapInArrow(packed, "set_key long, blocks array<struct<block: long, side: int>>, ngrams binary")
            .select("set_key", "ngrams", F.explode("blocks").alias("b"))
            .select("b.block", "set_key", "b.side", "ngrams"))
    links = (rows.repartition("block").sortWithinPartitions("block", "set_key")
             .mapInArrow(lambda batches: _linked(batches, like), "u long, v long"))
    joined = connected_components(links)
    return (sets.select("id", "text_key", "set_key", "n_shingles").join(joined, sets["set_key"] == joined["node"], "left")
              .withColumn("component", F.coalesce("component", "set_key")))


def near_copy_components(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Similarity = Similarity()
) -> DataFrame:
    """(id, n_shingles, component_id) for every row: the smallest id reachable over links between near copies.

    Copies and near copies link; a text without words (null, empty, white space only) has
    ``n_shingles`` 0 and only itself. Repeated rows come back repeated, with one component.
    A row without an id keeps a null id and takes the smallest id of its component, if any.
    Other columns are ignored; an empty table gives an empty result.
    """
    merged = _text_components(docs, id_col, text_col, like)
    least = merged.where("n_shingles > 0").groupBy("component").agg(F.min("id").alias("component_id"))
    return merged.join(least, "component", "left").select(
        "id", "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))


def one_of_each(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", like: Similarity = Similarity()
) -> DataFrame:
    """The rows of ``docs`` without near copies: of each component the row with the smallest id stays.

    Ids that are null come last. Rows without words all stay, but a row repeated with its id and
    text stays once.
    """
    merged = checkpointed(_text_components(docs, id_col, text_col, like))
    stays = (merged.where("n_shingles > 0").groupBy("component")
             .agg(F.min(F.struct(F.col("id").isNull(), "id", "text_key")).alias("first"))
             .select("first.id", "first.text_key")
             .unionAll(merged.where("n_shingles = 0").select("id", "text_key").distinct()))
    text = F.col(f"`{text_col}`").cast("string")
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(f"`{id_col}`").cast("long").alias("of_id"),
                       F.xxhash64(text).alias("of_text"))
    kept = rows.join(stays, (F.col("of_text") == F.col("text_key")) & F.col("of_id").eqNullSafe(F.col("id")))
    once = Window.partitionBy("text_key", "id").orderBy("text_key")
    return kept.withColumn("row", F.row_number().over(once)).where("row = 1").select("doc.*")
