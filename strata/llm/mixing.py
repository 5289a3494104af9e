"""Mix sources to target weights by entropy balancing.

Every source gets a target number of words. Among all rates that meet the targets, the
ones closest to "take each document equally often" (in relative entropy) tilt
exponentially with document size: ``rate = exp(a + b * size)``. The dual of that problem is
convex, and Newton's method solves it with one grouped sum over the corpus per step. The
rates are then rounded into whole copies so that each source's words stay near its target.

Everything is a DataFrame or SQL expression. Documents of one source and size have one
rate, so the iterations run over counts of (source, size), never over documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpointed

WORD = r"[^\x20\x09-\x0D]+"
MAX_REPEATS = 3
PART_ROWS = 20_000
NEWTON_STEPS = 12


def count_words(text: Column) -> Column:
    """Words of a text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Target words of every source: (source, source_size, target).

    ``sizes`` holds (source, source_size). The total is shared in proportion to the weights,
    which repeat over the sources in code-point order (null last). No target exceeds
    MAX_REPEATS times its source; what is over goes to the others by weight. The windows
    hold one row for each source.
    """
    place = F.col("source").asc_nulls_last()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))),
                          (F.row_number().over(Window.orderBy(place)) - 1) % len(weights) + 1)
    weighed = sizes.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(MAX_REPEATS))
    filled = Window.orderBy(F.col("most") / F.col("weight"), place).rowsBetween(Window.unboundedPreceding, 0)
    everything = Window.partitionBy(F.lit(0))
    # With the first k sources at their limits, the rest would get this many words per weight.
    # The level that spends the total exactly is the highest of these.
    left = F.sum("source_size").over(everything) - F.sum("most").over(filled)
    shared = F.sum("weight").over(everything) - F.sum("weight").over(filled)
    levels = weighed.withColumn("level", F.when(shared > 0, left / shared)).withColumn(
        "all_free", F.sum("source_size").over(everything) / F.sum("weight").over(everything))
    level = F.greatest(F.max("level").over(everything), F.col("all_free"))
    return levels.withColumn("target", F.least("most", F.col("weight") * level)).select(
        "source", "source_size", "target")


def _rate() -> Column:
    return F.least(F.lit(float(MAX_REPEATS)), F.exp(F.col("tilt") * F.col("size") / F.col("mean")))


def _with_source(cells: DataFrame, table: DataFrame) -> DataFrame:
    """Join on the source, null included."""
    return cells.join(table.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")


def balanced_tilts(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Newton's method on the dual, all sources at once: (source, target, mean, tilt).

    ``cells`` holds (source, size, n). Each step sums expected words and their slope by
    source. A step that leaves the interval known to hold the solution is halved instead,
    so the capped rates cannot throw it off.
    """
    base = cells.groupBy("source").agg((F.sum(F.col("n") * F.col("size")) / F.sum("n")).alias("mean"),
                                       F.min("size").alias("least"))
    ratio = F.col("target") / F.col("source_size")
    state = checkpointed(
        _with_source(targets, base)
        .withColumn("high", F.log(F.lit(float(MAX_REPEATS))) * F.col("mean") / F.col("least") * (1 + 1e-9))
        .withColumn("low", F.least(F.lit(0.0), F.log(ratio) * F.col("mean") / F.col("least")) - 1e-9)
        .withColumn("tilt", F.when(ratio >= MAX_REPEATS * (1 - 1e-9), F.col("high")).otherwise(F.log(ratio)))
        .withColumn("off", F.lit(1.0)).drop("least", "source_size"))
    for _ in range(4 * NEWTON_STEPS):
        words = F.col("n") * F.col("size") * _rate()
        sums = _with_source(cells, state.select("source", "mean", "tilt")).groupBy("source").agg(
            F.sum(words).alias("words"),
            F.sum(F.when(_rate() < MAX_REPEATS, words * F.col("size") / F.col("mean"))).alias("slope"))
        short = F.col("words") < F.col("target")
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("slope")
        state = checkpointed(
            _with_source(state, sums)
            .withColumn("off", F.abs(F.col("words") / F.col("target") - 1))
            .withColumn("low", F.when(short, F.col("tilt")).otherwise(F.col("low")))
            .withColumn("high", F.when(short, F.col("high")).otherwise(F.col("tilt")))
            .withColumn("tilt", F.when(F.col("off") < 1e-7, F.col("tilt"))
                        .when((newton > F.col("low")) & (newton < F.col("high")), newton)
                        .otherwise((F.col("low") + F.col("high")) / 2))
            .select("source", "target", "mean", "low", "high", "tilt", "off"))
        if (state.agg(F.max("off")).first()[0] or 0) < 1e-7:
            break
    # Sums of doubles differ in the last digits between runs; the rates must not.
    return state.select("source", "target", "mean", F.round("tilt", 9).alias("tilt"))


def whole_copies(cells: DataFrame, tilts: DataFrame) -> DataFrame:
    """Round expected copies of each (source, size): adds ``copies``, the total for its n documents.

    Rounding errors carry over from larger to smaller sizes. What still misses the target is
    then made up with the largest sizes that fit, again and again, until less than a short
    document is missing. The windows hold one row for each size that a source has.
    """
    down = Window.partitionBy("source").orderBy(F.desc("size"))
    source = Window.partitionBy("source")
    before = down.rowsBetween(Window.unboundedPreceding, -1)
    expected = F.sum(F.col("n") * _rate())
    out = _with_source(cells, tilts).withColumn(
        "copies", (F.floor(expected.over(down) + 0.5)
                   - F.floor(F.coalesce(expected.over(before), F.lit(0.0)) + 0.5)).cast("long"))
    for _ in range(5):
        out = checkpointed(
            out.withColumn("missing", F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source))
            .withColumn("room", F.when(F.col("size") > F.abs("missing"), 0)
                        .when(F.col("missing") > 0, MAX_REPEATS * F.col("n") - F.col("copies"))
                        .otherwise(F.col("copies")))
            .withColumn("left", F.abs("missing")
                        - F.coalesce(F.sum(F.col("room") * F.col("size")).over(before), F.lit(0)))
            .withColumn("change", F.greatest(F.lit(0), F.least("room", F.floor(F.col("left") / F.col("size")))))
            .withColumn("copies", (F.col("copies") + F.signum("missing") * F.col("change")).cast("long"))
            .drop("missing", "room", "left", "change"))
    return out.select("source", "size", "n", "copies")


def _places(facts: DataFrame, cells: DataFrame) -> DataFrame:
    """Add ``limit``: documents whose ``place`` is at most this get one copy more than the others of their size.

    Large cells are ranked in parts of bounded rows.
    """
    more = cells.withColumn("extra", F.col("copies") % F.col("n")).withColumn(
        "parts", F.ceil(F.col("n") / PART_ROWS))
    ranked = _by_cell(facts, more.where("extra > 0")).withColumn("part", F.floor(F.col("place") * F.col("parts")))
    key = ["source", "size", "part"]
    starts = ranked.groupBy(*key).agg(F.count("*").alias("rows")).withColumn("before", F.coalesce(
        F.sum("rows").over(Window.partitionBy("source", "size").orderBy("part")
                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    starts = starts.select(F.col("source").alias("of"), F.col("size").alias("of_size"),
                           F.col("part").alias("of_part"), "before")
    rank = F.col("before") + F.row_number().over(Window.partitionBy(*key).orderBy("place"))
    limits = (ranked.join(starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size"))
                          & (F.col("part") == F.col("of_part")))
              .withColumn("rank", rank).where("rank <= extra").groupBy("source", "size")
              .agg(F.max("place").alias("limit")))
    limits = limits.select(F.col("source").alias("of"), F.col("size").alias("of_size"), "limit")
    return more.join(limits, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")),
                     "left").select("source", "size", "n", "copies", F.coalesce("limit", F.lit(-1.0)).alias("limit"))


def _by_cell(rows: DataFrame, cells: DataFrame, how: str = "inner") -> DataFrame:
    cells = cells.withColumnRenamed("source", "of").withColumnRenamed("size", "of_size")
    return rows.join(cells, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")),
                     how).drop("of", "of_size")


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), id_col: str = "doc_id", text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: (doc, size, source_size, target, copies).

    ``doc`` is the whole input row, so that no column can clash. ``size`` counts words (0 for
    null or empty texts, which are kept once), ``source_size`` and ``target`` those of the
    source, a null source included. ``copies`` runs from 0 to MAX_REPEATS, and the copies of a
    source hold its target up to less than its shortest documents allow. Runs agree, also on
    repeated rows and ids. An empty table gives an empty result.
    """
    text = F.col(text_col).cast("string")
    place = F.pmod(F.xxhash64(F.col(id_col), text), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), F.col(source_col).cast("string").alias("source"),
                       count_words(text).alias("size"), place.alias("place"))
    facts = checkpointed(rows.select("source", "size", "place"))
    # Kept, so that no Newton step goes back to the documents.
    cells = checkpointed(facts.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    targets = checkpointed(source_targets(facts.groupBy("source").agg(F.sum("size").alias("source_size")), weights))
    copies = whole_copies(cells, balanced_tilts(cells, targets.where("source_size > 0")))
    planned = _by_cell(rows, _places(facts, copies), "left")
    own = F.when(F.col("size") == 0, 1).otherwise(
        F.floor(F.col("copies") / F.col("n")) + (F.col("place") <= F.col("limit")).cast("long"))
    return _with_source(planned.withColumn("copies", own), targets).select(
        "doc", "size", "source_size", "target", F.col("copies").cast("int").alias("copies"))
