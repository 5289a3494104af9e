"""Column profiles computed in a single aggregation pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

PROFILE_COLUMNS = [
    "column_name", "rows", "present", "mean", "stddev", "min_num", "max_num", "min_text", "max_text",
]


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: rows, present (non-NULL) values, and either numeric
    statistics (mean, sample stddev, min, max as double) or, for strings, the
    smallest and largest value in code-point order.

    All statistics come from one ``agg`` over the table (one scan, partial
    aggregation before the single-row shuffle); the per-column rows are then
    produced by ``inline`` over an array of structs. Text minima and maxima
    have variable-width buffers, so Spark runs this aggregate sort-based; a
    per-column top-1 or a stacked grouping was measured and is slower.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    specs = []
    for i, field in enumerate(df.schema.fields):
        c = F.col(f"`{field.name}`")
        aggs.append(F.count(c).alias(f"__p{i}"))
        if isinstance(field.dataType, NumericType):
            x = c.cast("double")
            aggs += [
                F.avg(x).alias(f"__mean{i}"), F.stddev_samp(x).alias(f"__sd{i}"),
                F.min(x).alias(f"__mn{i}"), F.max(x).alias(f"__mx{i}"),
            ]
            specs.append((i, field.name, "num"))
        elif isinstance(field.dataType, StringType):
            aggs += [F.min(c).alias(f"__mnt{i}"), F.max(c).alias(f"__mxt{i}")]
            specs.append((i, field.name, "text"))
        else:
            specs.append((i, field.name, "other"))
    stats = df.agg(*aggs)
    null_d = F.lit(None).cast("double")
    null_s = F.lit(None).cast("string")
    rows = []
    for i, name, kind in specs:
        num = kind == "num"
        text = kind == "text"
        rows.append(F.struct(
            F.lit(name).alias("column_name"),
            F.col("__rows").alias("rows"),
            F.col(f"__p{i}").alias("present"),
            (F.col(f"__mean{i}") if num else null_d).alias("mean"),
            (F.col(f"__sd{i}") if num else null_d).alias("stddev"),
            (F.col(f"__mn{i}") if num else null_d).alias("min_num"),
            (F.col(f"__mx{i}") if num else null_d).alias("max_num"),
            (F.col(f"__mnt{i}") if text else null_s).alias("min_text"),
            (F.col(f"__mxt{i}") if text else null_s).alias("max_text"),
        ))
    return stats.select(F.inline(F.array(*rows)))


def null_profile(df: DataFrame) -> DataFrame:
    """(column_name, nulls) for each column holding at least one NULL, in one
    pass. NaN and the empty string are values, not NULL."""
    stats = df.agg(*[
        F.count_if(F.col(f"`{name}`").isNull()).alias(f"__n{i}") for i, name in enumerate(df.columns)
    ])
    rows = [
        F.struct(F.lit(name).alias("column_name"), F.col(f"__n{i}").alias("nulls"))
        for i, name in enumerate(df.columns)
    ]
    return stats.select(F.inline(F.array(*rows))).where(F.col("nulls") > 0)


def inferred_schema_report(df: DataFrame) -> DataFrame:
    """(position, column_name, data_type, present) for a freshly read table."""
    rows = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.count(F.col(f"`{f.name}`")).alias("present"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    return df.agg(F.array(*rows).alias("__r")).select(F.inline("__r"))
