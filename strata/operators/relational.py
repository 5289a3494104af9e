"""Joins, set differences, grouped statistics, frequency indexes and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import stored


def equi_join(left: DataFrame, right: DataFrame, key: str, how: str, columns: Sequence[str]) -> DataFrame:
    """Single-key equi-join under SQL equality (NULL keys never match).

    The key appears once; for right and full joins it is the left value when
    present, else the right one. Spark picks the physical join (broadcast hash
    when a side's measured size is small, else sort-merge); adaptive
    execution splits skewed partitions at run time.
    """
    return left.join(right, on=key, how=how).select(*columns)


def unmatched_rows(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Rows of ``left`` whose key has no equal in ``right`` (NULL keys included,
    since NULL equals nothing). A left anti join: only keys cross the shuffle."""
    return left.join(right.select(key), on=key, how="left_anti").select(*left.columns)


def values_never_seen_in(df: DataFrame, value_col: str, cohort: Column) -> DataFrame:
    """Distinct values of ``value_col`` that no row satisfying ``cohort`` holds.

    NULL is a value like any other (null-safe comparison). Computed as one
    grouped aggregate, so a hot value costs one partial-aggregate row per task.
    """
    seen = F.max(F.when(cohort, F.lit(1)).otherwise(F.lit(0)))
    return (
        df.groupBy(value_col).agg(seen.alias("__seen"))
        .where(F.col("__seen") == 0)
        .select(value_col)
    )


def null_safe_except(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows of ``left`` not present in ``right``; NULL equals NULL."""
    return left.subtract(right)


def grouped_stats(df: DataFrame, keys: Sequence[str], value: str, prefix: str, count_name: str = "rows") -> DataFrame:
    """Row count plus sum, mean, min and max of ``value`` per key (NULL keys
    form a group; statistics ignore NULL values)."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sum(v).alias(f"{prefix}_sum"),
        F.avg(v).alias(f"{prefix}_mean"),
        F.min(v).alias(f"{prefix}_min"),
        F.max(v).alias(f"{prefix}_max"),
    )


def frequency_index(df: DataFrame, columns: Sequence[str], rows: Column | None = None) -> DataFrame:
    """(column_name, value, idx, frequency) for each distinct non-NULL value of
    each column: idx 0 is the most frequent, ties ordered by value ascending.

    Values are counted with partial aggregation; the numbering window runs per
    column over distinct values only, so its size is the column's cardinality,
    never the row count. Where ``df`` is already grouped, ``rows`` says how many
    rows each of its rows stands for.
    """
    stacked = df.select((F.lit(1) if rows is None else rows).alias("__rows"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns
    ])))
    counts = (
        stacked.where(F.col("value").isNotNull())
        .groupBy("column_name", "value").agg(F.sum("__rows").alias("frequency"))
    )
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    return counts.select(
        "column_name", "value", (F.row_number().over(w) - 1).cast("int").alias("idx"), "frequency"
    )


def attach_index(df: DataFrame, column: str, index: DataFrame, out_col: str) -> DataFrame:
    """Add ``out_col`` (double) holding ``column``'s position in ``index``
    (from :func:`frequency_index`); NULL or unknown values get NULL."""
    lookup = index.where(F.col("column_name") == column).select(
        F.col("value").alias("__v"), F.col("idx").cast("double").alias(out_col)
    )
    joined = df.join(lookup, df[column].cast("string") == lookup["__v"], "left")
    return joined.drop("__v")


def attach_group_values(
    df: DataFrame, keys: Sequence[str], value: str, out_col: str, distinct: bool = True
) -> DataFrame:
    """Add ``out_col``: the sorted values of ``value`` over all rows sharing
    ``keys`` (distinct values by default, every value otherwise).

    Built as a grouped aggregate joined back on the full key list, not as a
    window: collection combines map-side (de-duplicating early for sets) and
    each group's array is built once instead of per row. The array grows with
    the group, so use it where groups are bounded (distinct prices, products).
    """
    collect = F.collect_set(value) if distinct else F.collect_list(value)
    groups = df.groupBy(*keys).agg(F.sort_array(collect).alias(out_col))
    return df.join(groups, on=list(keys), how="inner").select(*df.columns, out_col)


def top_k(df: DataFrame, order: Sequence[Column], k: int, position_col: str | None = None) -> DataFrame:
    """First ``k`` rows under a total ``order``; planned as a per-partition
    top-k followed by a merge of at most k rows per partition."""
    top = df.orderBy(*order).limit(k)
    if position_col:
        # At most k rows remain, so a single ordered window over them is cheap.
        top = top.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
    return top


def rank_columns(
    df: DataFrame, partition: Sequence[str], order: Sequence[Column], ntile_order: Sequence[Column], buckets: int
) -> DataFrame:
    """Add rank, dense_rank, percent_rank and an n-tile (``quartile`` for 4)."""
    w = Window.partitionBy(*partition).orderBy(*order)
    wt = Window.partitionBy(*partition).orderBy(*ntile_order)
    return df.select(
        "*",
        F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"),
        F.ntile(buckets).over(wt).alias("quartile" if buckets == 4 else f"ntile_{buckets}"),
        F.percent_rank().over(w).alias("percent_rank"),
    )


def pivot_sum(df: DataFrame, key: str, pivot_col: str, values: Sequence, value: str, names: Sequence[str]) -> DataFrame:
    """One row per key and one column per listed pivot value holding the sum of
    ``value``; empty cells are NULL. Listing the values avoids a discovery job."""
    out = df.groupBy(key).pivot(pivot_col, list(values)).agg(F.sum(value))
    return out.toDF(key, *names)


def pivot_count(df: DataFrame, key: str, pivot_col: str, values: Sequence, names: Sequence[str]) -> DataFrame:
    """Row counts per key and pivot value; empty cells are NULL, not 0."""
    out = df.groupBy(key).pivot(pivot_col, list(values)).count()
    return out.toDF(key, *names)


def ordered_lists(df: DataFrame, by: list[str], order: list[str], columns: list[str], name: str) -> DataFrame:
    """One row per ``by`` with an array of all its rows, as structs of ``columns`` in ``order``.

    Choose ``by`` so that a list has a natural bound, such as a month of one customer: a list is
    one value and lives in one task."""
    entry = F.struct(F.struct(*order).alias("at"), F.struct(*columns).alias("row"))
    listed = F.transform(F.sort_array(F.collect_list(entry)), lambda e: e["row"])
    return df.groupBy(*by).agg(listed.alias(name))


def positions(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's place (from 1) in a total order of all rows.

    Rows are dealt into ranges of the order and stored; places within a range start after the
    counts of the ranges before it. No task sees more than its range."""
    dealt = stored(df.repartitionByRange(*order).withColumn("__range", F.spark_partition_id()), "ranges")
    earlier = Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    sizes = dealt.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    starts = sizes.select("__range", F.coalesce(F.sum("__size").over(earlier), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__range").orderBy(*order))
    return dealt.withColumn("__place", place).join(starts, "__range").select(
        *df.columns, (F.col("__start") + F.col("__place")).alias(name))


def near_equal_group(position: Column, rows: int, groups: int) -> Column:
    """Group (from 1) of a position when ``rows`` are cut into groups whose sizes differ by at most one, larger first."""
    size, larger = divmod(rows, groups)
    split = larger * (size + 1)
    return F.when(position <= split, F.ceil(position / (size + 1))).otherwise(
        larger + F.ceil((position - split) / max(size, 1))).cast("int")
