"""Group spelling variants: words one letter apart, each with its most frequent neighbour.

Every word's possible edits are generated and probed against Bloom filters of the vocabulary, one
set for each word length. A filter is an array of 64-bit blocks, and an edit looks at one block
only. The few edits that pass are joined with the vocabulary, which removes those that passed by
chance. Filters are built in segments of bounded size and broadcast a bounded number at a time, so
a larger vocabulary takes more rounds and not more memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import fresh_dir, stored

# Words of this length and longer share their filters.
LONGEST = 64
WORDS_PER_BLOCK = 4
SEGMENT_BLOCKS = 1 << 16
# Filters of one round: 32 MB.
ROUND_SEGMENTS = 64
PROBED_LETTERS = 1 << 19
BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, BASE)]))


def _mixed(sums: np.ndarray) -> np.ndarray:
    """Spread the bits of polynomial sums, so that any of them can serve as a number of its own."""
    x = (sums ^ (sums >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(32))


def _places(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of each word in a filter, and the four bits it sets there."""
    x = _mixed(sums)
    block = (x >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    bits = np.zeros(len(x), np.uint64)
    for k in range(4):
        bits |= np.uint64(1) << (x >> np.uint64(6 * k) & np.uint64(63))
    return block.astype(np.int64), bits


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of one length at a time: their row numbers and their letters as a matrix of code points."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, PROBED_LETTERS // length)
        for at in range(0, len(rows), step):
            some = rows[at : at + step]
            text = "".join([words[i] for i in some.tolist()]).encode("utf-32-le", "surrogatepass")
            yield some, np.frombuffer(text, np.uint32).reshape(-1, length)


def _shard(length: Column) -> Column:
    return F.least(length, F.lit(LONGEST))


def _filter_segments(vocabulary: DataFrame, blocks: dict[int, int]) -> DataFrame:
    """(shard, segment, bits): the Bloom filters of a vocabulary, SEGMENT_BLOCKS blocks in a row."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, letters in _by_length(batch.column(0).to_pylist()):
                shard = min(letters.shape[1], LONGEST)
                sums = (letters * _powers(letters.shape[1] - 1)).sum(axis=1, dtype=np.uint64)
                block, bits = _places(sums, blocks[shard])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), shard, np.int32)), pa.array((block // SEGMENT_BLOCKS).astype(np.int32)),
                     pa.array((block % SEGMENT_BLOCKS).astype(np.int32)), pa.array(bits.view(np.int64))],
                    names=["shard", "segment", "block", "bits"])

    def fold(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        shard, segment = (k.as_py() for k in key)
        held = np.zeros(min(SEGMENT_BLOCKS, blocks[shard] - segment * SEGMENT_BLOCKS), np.uint64)
        np.bitwise_or.at(held, rows["block"].to_numpy(), rows["bits"].to_numpy().view(np.uint64))
        return pa.table({"shard": pa.array([shard], pa.int32()), "segment": pa.array([segment], pa.int32()),
                         "bits": pa.array([held.tobytes()], pa.binary())})

    placed = vocabulary.select("word").mapInArrow(place, "shard int, segment int, block int, bits long")
    return placed.groupBy("shard", "segment").applyInArrow(fold, "shard int, segment int, bits binary")


def _passing_edits(words: DataFrame, filters, blocks: dict[int, int], alphabet: list[int]) -> DataFrame:
    """(word, n, edit): edits of words that the broadcast filter segments may hold.

    Each pair of words one letter apart comes up once: from the longer word, or from the one
    whose letter at the place where they differ is the smaller.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = {key: np.frombuffer(bits, np.uint64) for key, bits in filters.value.items()}
        shards = {shard for shard, _ in held}

        def passing(sums: np.ndarray, shard: int) -> np.ndarray:
            block, bits = _places(sums, blocks[shard])
            found = np.zeros(len(sums), bool)
            segments = block // SEGMENT_BLOCKS
            for segment in [s for own, s in held if own == shard]:
                inside = np.flatnonzero(segments == segment)
                bit = bits[inside]
                found[inside] = held[shard, segment][block[inside] % SEGMENT_BLOCKS] & bit == bit
            return np.flatnonzero(found)

        for batch in batches:
            words = batch.column(0).to_pylist()
            rows, edits = [], []
            for some, letters in _by_length(words):
                length = letters.shape[1]
                powers = _powers(length - 1)
                terms = letters * powers
                if min(length, LONGEST) in shards:
                    sums = terms.sum(axis=1, dtype=np.uint64)
                    for letter in alphabet:
                        row, place = np.nonzero(letters < letter)
                        step = (np.uint64(letter) - letters[row, place]) * powers[place]
                        for k in passing(sums[row] + step, min(length, LONGEST)).tolist():
                            word, at = words[some[row[k]]], place[k]
                            rows.append(some[row[k]])
                            edits.append(word[:at] + chr(letter) + word[at + 1 :])
                if length > 1 and min(length - 1, LONGEST) in shards:
                    # Without one letter, those after it move a place down. Of equal letters in a row one goes.
                    before = np.cumsum(terms, axis=1, dtype=np.uint64) - terms
                    moved = letters[:, 1:] * powers[:-1]
                    after = np.zeros_like(terms)
                    after[:, :-1] = np.cumsum(moved[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]
                    first = np.ones(letters.shape, bool)
                    first[:, 1:] = letters[:, 1:] != letters[:, :-1]
                    row, place = np.nonzero(first)
                    for k in passing((before + after)[row, place], min(length - 1, LONGEST)).tolist():
                        word, at = words[some[row[k]]], place[k]
                        rows.append(some[row[k]])
                        edits.append(word[:at] + word[at + 1 :])
            taken = batch.take(pa.array(np.array(rows, np.int64)))
            yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(edits, pa.string())], names=["word", "n", "edit"])

    return words.select("word", "n").mapInArrow(run, "word string, n long, edit string")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n): every two words of a stored vocabulary (word, n) that are one letter apart, once.

    One letter apart means one code point inserted, deleted or replaced. Words must be distinct
    and not null.
    """
    spark = vocabulary.sparkSession
    sizes = dict(vocabulary.groupBy(_shard(F.length("word"))).count().collect())
    alphabet = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.array_distinct(F.split("word", "")))).distinct().collect()
                      if r[0])
    blocks = {shard: -(-count // WORDS_PER_BLOCK) for shard, count in sizes.items()}
    segments = stored(_filter_segments(vocabulary, blocks), "spelling_filters")
    order = [(shard, segment) for shard in sorted(blocks) for segment in range(-(-blocks[shard] // SEGMENT_BLOCKS))]
    folder = fresh_dir(spark, "spelling_edits")
    for at in range(0, len(order), ROUND_SEGMENTS):
        own = order[at : at + ROUND_SEGMENTS]
        low, high = own[0], own[-1]
        place = F.struct("shard", "segment")
        held = segments.where(place.between(F.struct(F.lit(low[0]), F.lit(low[1])), F.struct(F.lit(high[0]), F.lit(high[1]))))
        filters = spark.sparkContext.broadcast({(r.shard, r.segment): bytes(r.bits) for r in held.collect()})
        reached = F.length("word").between(low[0], high[0] + 1) if high[0] < LONGEST else F.length("word") >= low[0]
        _passing_edits(vocabulary.where(reached), filters, blocks, alphabet).write.mode("append").parquet(folder)
        filters.unpersist()
    if not order:
        return vocabulary.select("word", "n", F.col("word").alias("near"), F.col("n").alias("near_n"))
    others = vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n"))
    return spark.read.parquet(folder).join(others, F.col("edit") == F.col("near")).drop("edit")


def spelling_forms(vocabulary: DataFrame, times: int = 10) -> DataFrame:
    """(word, n, n_near, form, form_n, root) for every word of a vocabulary (word, n).

    ``form`` is the most frequent of the ``n_near`` words one letter away (of equals the
    smallest), where it is at least ``times`` as frequent; else null. ``root`` is where the
    forms lead. Null and empty words are left out; counts of repeated words are added up. An empty vocabulary gives
    no rows.
    """
    words = stored(vocabulary.where(F.length("word") > 0).groupBy("word").agg(F.sum("n").cast("long").alias("n")), "vocabulary")
    pairs = stored(near_words(words), "near_words")
    # Largest n first, then the smallest word.
    near = F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("word"))
    back = F.struct((-F.col("n")).alias("less"), F.col("word").alias("word"))
    links = (words.select("word", "n", F.lit(None).cast("struct<less: bigint, word: string>").alias("other"))
             .unionByName(pairs.select("word", "n", near.alias("other")))
             .unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), back.alias("other"))))
    best = links.groupBy("word").agg(F.max("n").alias("n"), F.count("other").alias("n_near"), F.min("other").alias("other"))
    takes = -F.col("other.less") >= times * F.col("n")
    forms = stored(best.select("word", "n", "n_near", F.when(takes, F.col("other.word")).alias("form"),
                               F.when(takes, -F.col("other.less")).alias("form_n")), "spelling_forms")
    # Each step multiplies n, so few steps reach the last form; joining the table with itself doubles them.
    top, steps = forms.agg(F.max("n")).first()[0] or 0, 1
    ahead = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while times**steps <= top:
        onward = ahead.select(F.col("word").alias("root"), F.col("root").alias("later"))
        ahead = stored(ahead.join(onward, "root", "left").select("word", F.coalesce("later", "root").alias("root")), "spelling_roots")
        steps *= 2
    return forms.join(ahead, "word", "left").withColumn("root", F.coalesce("root", "word"))
