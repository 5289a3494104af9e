"""Window operators that stay balanced when one entity holds much of the data.

A window partitioned by an entity sends all of that entity's rows to one task.
When one user or customer holds a large share of the table that task becomes
the job. The operators here split the work in two levels instead:

* by time chunk: an entity's rows are cut into fixed-width time chunks. A
  cumulative count within a chunk is a window over (entity, chunk); what lies
  in later or earlier chunks comes from a window over per-chunk totals, whose
  size is the number of chunks, not the number of rows.
* by day: running or moving statistics over whole days are computed on a
  per-(entity, day) pre-aggregate and joined back, so the per-entity window
  runs over distinct days only. Where neighbours within a day matter, a day is
  split further by ranges of row ids.

Both give exactly the answer of the plain per-entity window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def count_markers_at_or_after(
    df: DataFrame,
    entity_cols: Sequence[str],
    time_col: str,
    marker: Column,
    out_col: str,
    chunk_width: int = HOUR_MS,
    tie_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Add ``out_col``: how many of the entity's marker rows come at or after
    each row in descending time.

    Without ``tie_order`` rows with equal time share the count (all markers
    with time >= this row's time). With ``tie_order`` (descending ordering
    columns after time) the count runs row by row: markers from the start of
    the descending order up to and including this row.

    NULL entity values form one entity, and rows without a time come after all
    others of theirs. ``chunk_width`` is in units of
    ``time_col``; it bounds the largest per-task window to one entity-chunk.
    """
    ent = F.struct(*[F.col(c) for c in entity_cols])  # never NULL, compares fields null-safely
    d = df.withColumns({
        "__ent": ent,
        "__chunk": F.coalesce(F.floor(F.col(time_col) / F.lit(chunk_width)), F.lit(-(2**63))),
        "__mark": marker.cast("long"),
    })
    if tie_order is None:
        w = (Window.partitionBy("__ent", "__chunk").orderBy(F.col(time_col).desc())
             .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    else:
        w = (Window.partitionBy("__ent", "__chunk").orderBy(F.col(time_col).desc(), *tie_order)
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    within = d.withColumn("__within", F.sum("__mark").over(w))
    # Chunk totals are pre-aggregated before their shuffle, so this branch
    # moves one row per (entity, chunk) and task, not the rows themselves.
    totals = d.groupBy("__ent", "__chunk").agg(F.sum("__mark").alias("__chunk_marks"))
    after = Window.partitionBy("__ent").orderBy(F.col("__chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    later = totals.select(
        "__ent", "__chunk", F.coalesce(F.sum("__chunk_marks").over(after), F.lit(0)).alias("__later")
    )
    joined = within.join(later, on=["__ent", "__chunk"], how="inner")
    return joined.withColumn(out_col, F.col("__within") + F.col("__later")).drop(
        "__ent", "__chunk", "__mark", "__within", "__later"
    )


def mean_count_per_period(df: DataFrame, entity_cols: Sequence[str], period_col: str, counted: Column) -> DataFrame:
    """Mean over (entity, period) pairs of the number of ``counted`` rows,
    leaving out pairs with none; returns (mean, pairs). A hot period is a hot
    aggregation group, which partial aggregation absorbs."""
    per_pair = (
        df.groupBy(*entity_cols, period_col)
        .agg(F.count(F.when(counted, F.lit(1))).alias("__n"))
        .where(F.col("__n") > 0)
    )
    return per_pair.agg(F.avg("__n").alias("mean"), F.count(F.lit(1)).alias("pairs"))


def _half_up_mean_2dp(total: str, count: str) -> Column:
    """Exact mean of integer sums rounded half up (away from zero) to 2 places:
    floor((200*|total| + count) / (2*count)) in integer arithmetic, so no
    binary fraction is ever rounded."""
    return F.expr(
        f"CASE WHEN {count} > 0 THEN signum({total}) * "
        f"CAST((abs({total}) * 200 + {count}) DIV ({count} * 2) AS DOUBLE) / 100.0 END"
    )


def running_by_day(
    df: DataFrame, entity: str, day_col: str, value_col: str, id_col: str, id_width: int = 1 << 20
) -> DataFrame:
    """Per entity, statistics of ``value_col`` over rows on or before each row's
    day (same-day rows included), plus the larger value of the row and the one
    before it in (day, id) order.

    Adds avg_to_date (rounded half up to 2 places, from exact integer sums),
    sum_to_date, max_to_date, items_to_date (non-NULL values) and
    max_of_last2. A day's rows are cut into ranges of ``id_width`` integer ids,
    so a window over rows holds at most that many of them; the per-entity
    window runs over the totals of these ranges only.
    """
    v = F.col(value_col)
    part = [entity, day_col, "__part"]
    ranged = df.withColumn("__part", F.floor(F.col(id_col) / F.lit(id_width)))
    in_part = Window.partitionBy(*part).orderBy(id_col)
    rows = ranged.select(
        "*",
        F.row_number().over(in_part).alias("__pos"),
        F.lag(v).over(in_part).alias("__prev_in_part"),
    )
    # Totals by grouped aggregation: combined map-side, so this branch
    # shuffles one row per (entity, day, id range) and task.
    parts = ranged.groupBy(*part).agg(
        F.sum(v).alias("__s"), F.count(v).alias("__n"), F.max(v).alias("__m"),
        F.max_by(v, F.col(id_col)).alias("__last"),
    )
    upto = Window.partitionBy(entity).orderBy(day_col).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    in_order = Window.partitionBy(entity).orderBy(day_col, "__part")
    cum = parts.select(
        *part,
        F.sum("__s").over(upto).alias("sum_to_date"),
        F.sum("__n").over(upto).alias("items_to_date"),
        F.max("__m").over(upto).alias("max_to_date"),
        F.lag("__last").over(in_order).alias("__prev_part_last"),
    )
    out = rows.join(cum, on=part, how="inner")
    prev = F.when(F.col("__pos") == 1, F.col("__prev_part_last")).otherwise(F.col("__prev_in_part"))
    return out.select(
        *df.columns,
        _half_up_mean_2dp("sum_to_date", "items_to_date").alias("avg_to_date"),
        "sum_to_date", "max_to_date", "items_to_date",
        F.greatest(v, prev).alias("max_of_last2"),
    )


def day_gaps(df: DataFrame, entity: str, day_col: str, id_col: str) -> DataFrame:
    """Whole days from the previous row and to the next one of the same entity
    in (day, id) order; NULL at the ends and 0 within a day.

    A grouped aggregate gives each day's first and last id, and a lag/lead over
    the entity's distinct days the gaps across days; no window holds rows.
    """
    days = df.groupBy(entity, day_col).agg(F.min(id_col).alias("__first"), F.max(id_col).alias("__last"))
    w = Window.partitionBy(entity).orderBy(day_col)
    nbrs = days.select(
        "*",
        F.lag(day_col).over(w).alias("__prev_day"), F.lead(day_col).over(w).alias("__next_day"),
    )
    out = df.join(nbrs, on=[entity, day_col], how="inner")
    return out.select(
        *df.columns,
        F.when(F.col(id_col) == F.col("__first"), F.datediff(F.col(day_col), F.col("__prev_day"))).otherwise(F.lit(0)).alias("days_from_last"),
        F.when(F.col(id_col) == F.col("__last"), F.datediff(F.col("__next_day"), F.col(day_col))).otherwise(F.lit(0)).alias("days_to_next"),
    )


def moving_day_stats(
    df: DataFrame, entity: str, day_col: str, value_col: str,
    mean_days: tuple[int, int] = (-30, 0), spread_days: tuple[int, int] = (-30, 15),
    mean_col: str = "mean_30d", spread_col: str = "stddev_45d",
) -> DataFrame:
    """Per row: mean of the entity's non-NULL values dated within
    ``mean_days`` of the row's day, and their sample standard deviation within
    ``spread_days`` (both ends inclusive; NULL under two values).

    Integer sums and sums of squares per (entity, day) feed a range window
    over day numbers, so the variance numerator n*sum(x^2) - sum(x)^2 is exact.
    """
    v = F.col(value_col).cast("decimal(38,0)")
    daily = df.groupBy(entity, day_col).agg(
        F.count(v).alias("__n"), F.sum(v).alias("__s"), F.sum(v * v).alias("__ss")
    )
    dn = F.unix_date(F.col(day_col))
    base = Window.partitionBy(entity).orderBy(dn)
    wm = base.rangeBetween(mean_days[0], mean_days[1])
    ws = base.rangeBetween(spread_days[0], spread_days[1])
    stats = daily.select(
        entity, day_col,
        F.sum("__n").over(wm).alias("__nm"), F.sum("__s").over(wm).alias("__sm"),
        F.sum("__n").over(ws).alias("__ns"), F.sum("__s").over(ws).alias("__ss_s"),
        F.sum("__ss").over(ws).alias("__ssq"),
    )
    n_s = F.col("__ns").cast("decimal(38,0)")
    numer = n_s * F.col("__ssq") - F.col("__ss_s") * F.col("__ss_s")
    variance = numer.cast("double") / (F.col("__ns").cast("double") * (F.col("__ns") - 1).cast("double"))
    out = df.join(stats, on=[entity, day_col], how="inner")
    return out.select(
        *df.columns,
        F.when(F.col("__nm") > 0, F.col("__sm").cast("double") / F.col("__nm").cast("double")).alias(mean_col),
        F.when(F.col("__ns") >= 2, F.sqrt(F.greatest(variance, F.lit(0.0)))).alias(spread_col),
    )


def latest_at_or_before(
    df: DataFrame, key: str, time: str, value: str, name: str, chunk_width: int = 86_400_000
) -> DataFrame:
    """Add to every row the struct (``time``, ``value``) of the key's latest row that has a value, at or before it.

    Of values at one time the greatest counts; NULL where none came before. A window runs over
    one chunk of time only, and what earlier chunks leave behind is carried over one row a
    chunk, so a busy key is spread over as many tasks as it has chunks.
    """
    held = F.when(F.col(value).isNotNull(), F.struct(F.col(time), F.col(value)))
    rows = df.withColumn("__chunk", F.floor(F.col(time) / chunk_width)).withColumn("__held", held)
    lasts = rows.groupBy(key, "__chunk").agg(F.max("__held").alias("__last"))
    earlier = Window.partitionBy(key).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = lasts.select(key, "__chunk", F.last("__last", ignorenulls=True).over(earlier).alias("__carried"))
    so_far = Window.partitionBy(key, "__chunk").orderBy(time).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumn("__inside", F.max("__held").over(so_far))
    return inside.join(carried, [key, "__chunk"]).select(
        *df.columns, F.coalesce("__inside", "__carried").alias(name))
