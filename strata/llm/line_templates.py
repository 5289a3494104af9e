"""Drop lines that recur across documents, found as log templates.

Lines are parsed by a tree of fixed depth: first by their number of tokens, then by their
leading tokens, where tokens with digits count as variable. The lines of a leaf are grouped
by template: a line joins the template it agrees with in most places after the leading ones,
which all lines of a leaf share, and places where the two differ become variable. A template seen in enough documents is boilerplate. A line whose
tokens all have digits has no fixed word to know it by, so only its exact repeats count.

Copies of one text count as one document, so that a mirrored article keeps its lines; one
document, the first, keeps the lines of each template, so that no content is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import annotate
from strata.llm.shingles import mix, word_hashes
from strata.session import checkpointed, fresh_dir

LEADING_TOKENS = 3
LEAST_AGREEMENT = 0.6
VARIABLE = np.uint64(1)
# Bits of the filter of shared leaves: 2 MB. More leaves let more lines pass, which a join then removes.
FILTER_BITS = 1 << 24
_LINE = "array<struct<place: int, leaf: long, line: long, long: boolean>>"
_TOKENS = "array<struct<leaf: long, line: long, tokens: binary>>"


def masked_tokens(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of the lines, and where each line begins. Tokens with digits become VARIABLE."""
    shown = pc.replace_substring_regex(lines, r"[^\x20\x09-\x0D]*[0-9][^\x20\x09-\x0D]*", "\x01")
    tokens, bounds = word_hashes(shown, fold_case=False)
    variable = word_hashes(pa.array(["\x01"]), fold_case=False)[0][0]
    return np.where(tokens == variable, VARIABLE, tokens), bounds


def _sequence_hashes(tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash of the token sequence of every line."""
    sizes = np.diff(bounds)
    weights = mix(np.arange(1, int(sizes.max(initial=0)) + 1, dtype=np.uint64)) | np.uint64(1)
    spots = np.arange(len(tokens)) - np.repeat(bounds[:-1], sizes)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(tokens * weights[spots], dtype=np.uint64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _leaf_filter(leaves: DataFrame) -> np.ndarray:
    """A bit for each of FILTER_BITS remainders of a leaf, set where a leaf has it."""
    at = F.pmod("leaf", F.lit(FILTER_BITS))
    bits = leaves.groupBy(F.floor(at / 8).cast("int").alias("byte")).agg(
        F.bit_or(F.expr("shiftleft(1, cast(leaf & 7 as int))")).alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 8, np.uint8)
    out[bits["byte"].to_numpy()] = bits["bits"].to_numpy()
    return out


def _parsed(min_tokens: int, long_line: int, shared: np.ndarray | None = None):
    """Lines of each text with enough tokens, as (place, leaf, line hash, whether it is long).

    With a filter of leaves only their lines come, as (leaf, line hash, token hashes). Tokens are
    kept as the upper half of their hashes, which is 0 for a variable one.
    """

    def parse(texts: pa.Array) -> pa.Array:
        lines = pc.split_pattern(pc.fill_null(texts, ""), "\n")
        flat = lines.flatten()
        tokens, bounds = masked_tokens(flat)
        sizes = np.diff(bounds)
        ends = np.asarray(lines.offsets)
        owner = np.repeat(np.arange(len(texts)), np.diff(ends))
        place = np.arange(len(flat)) - np.repeat(ends[:-1] - ends[0], np.diff(ends))
        kept = np.flatnonzero(sizes >= max(min_tokens, 1))
        padded = np.concatenate([tokens, np.zeros(LEADING_TOKENS, np.uint64)])
        leaf = mix(sizes[kept].astype(np.uint64))
        for k in range(LEADING_TOKENS):
            leaf = mix(leaf ^ np.where(k < sizes[kept], padded[bounds[:-1][kept] + k], np.uint64(0)))
        words = np.concatenate([[0], np.cumsum(tokens != VARIABLE)])[bounds]
        bare = np.flatnonzero(words[1:][kept] == words[:-1][kept])
        leaf[bare] = mix(_sequence_hashes(*word_hashes(flat.take(pa.array(kept[bare])), fold_case=False)) ^ leaf[bare])
        line = mix(_sequence_hashes(tokens, bounds)[kept] + leaf)
        if shared is None:
            columns = {"place": pa.array(place[kept], pa.int32())}
        else:
            at = (leaf % np.uint64(FILTER_BITS)).astype(np.int64)
            passing = np.flatnonzero(shared[at >> 3] >> (at & 7) & 1)
            kept, leaf, line, columns = kept[passing], leaf[passing], line[passing], {}
        columns |= {"leaf": pa.array(leaf.view(np.int64)), "line": pa.array(line.view(np.int64))}
        if shared is None:
            columns["long"] = pa.array(sizes[kept] >= long_line)
        else:
            short = (tokens >> np.uint64(32)).astype(np.uint32)
            own = [short[a:b].tobytes() for a, b in zip(bounds[:-1][kept], bounds[1:][kept], strict=True)]
            columns["tokens"] = pa.array(own, pa.binary())
        values = pa.StructArray.from_arrays([*columns.values()], names=[*columns])
        counts = np.bincount(owner[kept], minlength=len(texts))
        return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)

    return parse


def _grouped(batches: Iterator[pa.RecordBatch], long_line: int) -> Iterator[pa.RecordBatch]:
    """Give every distinct line of a leaf its template, and whether it is long; leaves come one after another.

    Only templates are held, not lines. The first line of a template names it.
    """
    leaf, templates, names = None, np.empty((0, 0), np.uint32), []
    for batch in batches:
        leaves, lines = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        found, long = np.empty(len(batch), np.int64), np.empty(len(batch), bool)
        for i, data in enumerate(batch.column(2).to_pylist()):
            tokens = np.frombuffer(data, np.uint32)
            if leaves[i] != leaf:
                leaf, templates, names = leaves[i], np.empty((0, len(tokens)), np.uint32), []
            # The leaf fixes the leading tokens, so only the others can tell its lines apart.
            others = tokens[LEADING_TOKENS:]
            agree = (templates[:, LEADING_TOKENS:] == others).mean(axis=1) if names and len(others) else np.ones(1)
            best = int(agree.argmax())
            if names and agree[best] >= LEAST_AGREEMENT:
                templates[best] = np.where(templates[best] == tokens, tokens, np.uint32(0))
            else:
                best = len(names)
                templates = np.concatenate([templates, tokens[None]])
                names.append(lines[i])
            found[i], long[i] = names[best], len(tokens) >= long_line
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found), pa.array(long)], names=["line", "template", "long"])


def drop_recurring_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_documents: int = 3, min_tokens: int = 1,
    keep_first: bool = True, keep: list[str] | None = None, long_line: int = 50,
) -> DataFrame:
    """(doc, text, n_lines, n_dropped) for every row: the text without the lines of recurring templates.

    A template recurs when at least ``min_documents`` different texts have it; two suffice for lines of
    ``long_line`` tokens or more, which no two texts share by chance. With ``keep_first``
    the document with the smallest id (null last) keeps its lines. Lines of fewer than
    ``min_tokens`` tokens stay. A null text stays null with no lines, an empty one has one line.
    ``doc`` is a struct of the kept columns, so no name can clash.
    """
    spark = docs.sparkSession
    text = F.col(f"`{text_col}`").cast("string")
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in (docs.columns if keep is None else keep)]).alias("doc"),
                        F.col(f"`{id_col}`").cast("long").alias("id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    folder = fresh_dir(spark, "parsed_lines")
    parsed = annotate(keyed, "text", lambda: _parsed(min_tokens, long_line), _LINE, keep=["id", "text_key"])
    parsed.select("doc.id", "doc.text_key", F.explode("result").alias("l")).select("id", "text_key", "l.*").write.parquet(folder)
    lines = spark.read.parquet(folder)
    # Only leaves that enough texts reach can hold a recurring template. The least and the greatest
    # text of a leaf tell most of the others apart before texts are counted.
    reached = (lines.select("leaf", "text_key", "long").groupBy("leaf")
               .agg(F.min("text_key").alias("a"), F.max("text_key").alias("b"), F.first("long").alias("long"))
               .where("a <> b").select("leaf", "long"))
    enough = F.when(F.col("long"), min(2, min_documents)).otherwise(min_documents)
    shared = lines.select("leaf", "text_key").join(reached, "leaf")
    busy = checkpointed(shared.distinct().groupBy("leaf", "long").count().where(F.col("count") >= enough).select("leaf"))
    # All tokens together are as large as the texts, so texts are parsed again for those of busy leaves.
    held = _leaf_filter(busy)
    tokens = annotate(keyed, "text", lambda: _parsed(min_tokens, long_line, held), _TOKENS, keep=["id"])
    distinct = (tokens.select(F.explode("result").alias("l")).select("l.*").groupBy("leaf", "line")
                .agg(F.min("tokens").alias("tokens")).join(busy, "leaf"))
    templates = checkpointed(distinct.select("leaf", "line", "tokens").repartition("leaf")
                             .sortWithinPartitions("leaf", "line").mapInArrow(
                                 lambda batches: _grouped(batches, long_line), "line long, template long, long boolean"))
    seen = lines.select("id", "text_key", "line", "place").join(templates, "line")
    by_text = seen.groupBy("template", "long", "text_key").agg(F.min("id").alias("id"))
    recurring = by_text.groupBy("template", "long").agg(
        F.count("*").alias("texts"), F.min("id").alias("first_id"), F.min("text_key").alias("first_key"))
    recurring = recurring.where(F.col("texts") >= enough).drop("long")
    drops = seen.join(recurring, "template")
    if keep_first:
        first = F.when(F.col("first_id").isNull(), F.col("text_key") == F.col("first_key")).otherwise(
            F.col("id").eqNullSafe(F.col("first_id")))
        drops = drops.where(~first)
    # Places of one row's text: never more than the text has lines.
    places = drops.groupBy("text_key", "id").agg(F.collect_set("place").alias("places")).select(
        F.col("text_key").alias("of_text"), F.col("id").alias("of_id"), "places")
    planned = keyed.join(places, (F.col("text_key") == F.col("of_text")) & F.col("id").eqNullSafe(F.col("of_id")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: tuple[list, list, list] = ([], [], [])
            for value, gone in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                parts = [] if value is None else value.split("\n")
                dropped = set(gone or ())
                left = [p for i, p in enumerate(parts) if i not in dropped] if dropped else parts
                for column, x in zip(out, (None if value is None else "\n".join(left), len(parts), len(dropped)), strict=True):
                    column.append(x)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(out[0], pa.string()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.int64())],
                names=["doc", "text", "n_lines", "n_dropped"])

    kind = keyed.schema["doc"].dataType.simpleString()
    return planned.select("doc", "text", "places").mapInArrow(
        cut, f"doc {kind}, text string, n_lines long, n_dropped long")
