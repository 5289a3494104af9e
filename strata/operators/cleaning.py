"""Missing data: dropping, filling and imputing.

Statistics used for filling (means, group means, modes) are computed as
DataFrames, so they never pass through the driver as Python values. Per-group
statistics are joined back; whole-table ones are scalar subqueries, which
Spark evaluates once (merging subqueries over the same input into one scan)
and then uses like literals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def drop_missing(
    df: DataFrame, how: str = "any", thresh: int | None = None, subset: Sequence[str] | None = None
) -> DataFrame:
    """Drop rows by their NULLs (and NaNs in numeric columns).

    ``how='any'`` drops rows with any missing value, ``'all'`` only wholly
    missing rows; ``thresh`` keeps rows with at least that many present values
    and overrides ``how``. ``subset`` limits the columns looked at.
    """
    return df.dropna(how=how, thresh=thresh, subset=list(subset) if subset else None)


def fill_missing(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Fill NULLs with ``value`` in columns of a matching type, types unchanged.

    A string value fills only string columns and a number only numeric ones,
    even when other columns are named in ``subset``.
    """
    return df.fillna(value, subset=list(subset) if subset else None)


def impute_mean(df: DataFrame, columns: Sequence[str], suffix: str = "_imputed") -> DataFrame:
    """Add ``<col><suffix>``: the value as double, or the column's mean (over
    non-NULL values, in double precision) where it is NULL; NULL when the
    column has no values at all."""
    return df.withColumns({
        f"{c}{suffix}": F.coalesce(F.col(c).cast("double"), df.agg(F.avg(F.col(c).cast("double"))).scalar())
        for c in columns
    })


def group_means(df: DataFrame, group_col: str, value_col: str, decimals: int | None = 0) -> DataFrame:
    """(group_col, ``__group_mean``): mean of non-NULL values per group, rounded
    half up to ``decimals`` places when given. NULL groups form a group."""
    mean = F.avg(F.col(value_col).cast("double"))
    if decimals is not None:
        mean = F.round(mean, decimals)
    return df.groupBy(group_col).agg(mean.alias("__group_mean"))


def impute_by_group_mean(
    df: DataFrame, group_col: str, value_col: str, decimals: int | None = 0, means: DataFrame | None = None
) -> DataFrame:
    """Fill ``value_col`` from the (rounded) mean of its group.

    ``means`` (from :func:`group_means`) may be fitted on other rows, such as
    a training split. The aggregate has one row per group and is joined back
    with null-safe equality; adaptive execution broadcasts it when it is
    small and splits a hot group on the large side when it is not.
    """
    if means is None:
        means = group_means(df, group_col, value_col, decimals)
    m = means.withColumnRenamed(group_col, "__g")
    joined = df.join(m, df[group_col].eqNullSafe(m["__g"]), "left")
    filled = F.coalesce(F.col(value_col).cast("double"), F.col("__group_mean"))
    return joined.withColumn(value_col, filled).drop("__g", "__group_mean")


def mode_value(df: DataFrame, column: str, rows: Column | None = None) -> DataFrame:
    """One-row DataFrame ``__mode``: the most frequent non-NULL value, ties to
    the smallest value. Counting uses partial aggregation, so a hot value
    costs nothing extra. Where ``df`` is already grouped, ``rows`` says how many
    rows each of its rows stands for."""
    counted = F.sum(F.lit(1) if rows is None else rows).alias("__rows")
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(counted)
    best = counts.orderBy(F.col("__rows").desc(), F.col(column).asc()).limit(1)
    return best.select(F.col(column).alias("__mode"))


def fill_with_mode(df: DataFrame, column: str, mode: DataFrame | None = None) -> DataFrame:
    """Replace NULLs in ``column`` with its mode (see :func:`mode_value`)."""
    if mode is None:
        mode = mode_value(df, column)
    return df.withColumn(column, F.coalesce(F.col(column), mode.scalar()))


def replace_values(df: DataFrame, mapping: dict, subset: Sequence[str]) -> DataFrame:
    """Recode whole values in ``subset`` (many-to-one allowed, no chaining)."""
    return df.replace(mapping, subset=list(subset))
