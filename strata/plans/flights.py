"""Jobs over domestic ``flights``: format conversion, profiles, filters,
pivots and category encodings. Model jobs live in :mod:`strata.ml.flights`.

Every column may be NULL and rows may repeat; no key exists.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.numeric import bucket_ranges, guarded_log, share_of_total
from strata.operators.profiling import column_profile, inferred_schema_report
from strata.operators.relational import frequency_index, pivot_sum
from strata.session import fresh_dir, load_table, table_path
from strata.sources.files import (
    FLIGHTS_SCHEMA, compact, csv_round_trip, csv_to_parquet, export_delimited_lines, read_csv,
)

log = logging.getLogger(__name__)

FLIGHT_COLUMNS = ["mon", "dom", "dow", "carrier", "flight", "org", "mile", "depart", "duration", "delay"]
TEXT_COLUMNS = ["carrier", "org"]


def read_flights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "flights")


def profile_sql(table: str, columns: list[str], text_columns: list[str]) -> str:
    """Reference SQL for :func:`strata.operators.profiling.column_profile`."""
    parts = []
    for c in columns:
        if c in text_columns:
            stats = (f"NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
                     f"min(\"{c}\") AS min_text, max(\"{c}\") AS max_text")
        else:
            x = f"CAST(\"{c}\" AS DOUBLE)"
            stats = (f"avg({x}) AS mean, stddev_samp({x}) AS stddev, min({x}) AS min_num, max({x}) AS max_num, "
                     f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text")
        parts.append(f"SELECT '{c}' AS column_name, count(*) AS rows, count(\"{c}\") AS present, {stats} FROM {table}")
    return "\nUNION ALL\n".join(parts)


FLIGHTS_PROFILE_SQL = profile_sql("flights", FLIGHT_COLUMNS, TEXT_COLUMNS)


def flights_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Present values, mean, sample stddev, min and max of every column."""
    return column_profile(read_flights(spark, tables_dir))


# --------------------------------------------------------------------------
# Filters, pivots and summaries

RANGE_FILTER_SQL = """
SELECT * FROM flights
WHERE ((mon <= 6 AND dom <= 5) OR (dow < 4 AND mile > 1000)) AND NOT (delay < 0)
"""


def flight_range_filters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights kept by a compound range predicate under SQL NULL logic (rows
    whose predicate is unknown are dropped). The comparisons reach the
    Parquet scan as pushed filters."""
    c = F.col
    pred = (((c("mon") <= 6) & (c("dom") <= 5)) | ((c("dow") < 4) & (c("mile") > 1000))) & ~(c("delay") < 0)
    return read_flights(spark, tables_dir).where(pred)


DOW_DELAY_PIVOT_SQL = "SELECT carrier, " + ", ".join(
    f"CAST(sum(delay) FILTER (WHERE dow = {d}) AS BIGINT) AS dow_{d}" for d in range(7)
) + " FROM flights WHERE dow IS NOT NULL GROUP BY carrier"


def carrier_dow_delay_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total arrival delay per carrier, one column per day of week."""
    df = read_flights(spark, tables_dir).where(F.col("dow").isNotNull())
    return pivot_sum(df, "carrier", "dow", list(range(7)), "delay", [f"dow_{d}" for d in range(7)])


ORIGIN_SUMMARY_SQL = """
SELECT org, count(*) AS flights, count(delay) AS delays_reported, min(delay) AS min_delay,
       avg(duration) AS mean_duration
FROM flights GROUP BY org
"""


def origin_delay_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per origin: flights, reported delays, smallest delay, mean duration."""
    return read_flights(spark, tables_dir).groupBy("org").agg(
        F.count(F.lit(1)).alias("flights"), F.count("delay").alias("delays_reported"),
        F.min("delay").alias("min_delay"), F.avg("duration").alias("mean_duration"),
    )


CATEGORY_INDEX_SQL = """
WITH v AS (
    SELECT 'carrier' AS column_name, carrier AS value FROM flights
    UNION ALL SELECT 'org', org FROM flights
), c AS (SELECT column_name, value, count(*) AS frequency FROM v WHERE value IS NOT NULL GROUP BY 1, 2)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value ASC) - 1 AS INTEGER) AS idx,
       frequency
FROM c
"""


def flight_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Carrier and origin values numbered by falling frequency."""
    return frequency_index(read_flights(spark, tables_dir), TEXT_COLUMNS)


CARRIER_ONE_HOT_SQL = f"""
WITH ix AS (SELECT value, idx FROM ({CATEGORY_INDEX_SQL}) AS t WHERE column_name = 'carrier'),
k AS (SELECT count(*) AS k FROM ix)
SELECT value AS carrier, idx AS carrier_index,
       list_transform(range(k - 1), lambda i: CASE WHEN i = idx THEN 1.0 ELSE 0.0 END) AS one_hot
FROM ix, k
"""


def one_hot_lists(index: DataFrame) -> DataFrame:
    """(value, idx, one_hot) where one_hot has k - 1 entries for the k values
    of a column and the last value is all zeros. k comes from a window over
    the index rows of the column (one row per distinct value)."""
    k = F.max("idx").over(Window.partitionBy("column_name")) + 1
    with_k = index.withColumn("__k", k)
    zeros = F.array_repeat(F.lit(0.0), (F.col("__k") - 1).cast("int"))
    hot = F.transform(zeros, lambda x, i: F.when(i == F.col("idx"), F.lit(1.0)).otherwise(x))
    return with_k.select("value", "idx", hot.alias("one_hot"))


def carrier_one_hot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Indicator list per carrier, dropping the last (least frequent) one."""
    index = flight_category_index(spark, tables_dir).where(F.col("column_name") == "carrier")
    out = one_hot_lists(index)
    return out.select(F.col("value").alias("carrier"), F.col("idx").alias("carrier_index"), "one_hot")


# --------------------------------------------------------------------------
# Delay enrichment

DELAY_ENRICH_SQL = """
SELECT *,
       CASE WHEN (SELECT sum(delay) FROM flights) <> 0
            THEN delay / (SELECT sum(delay) FROM flights) END AS delay_norm,
       CASE WHEN delay >= 0 AND delay < 10 THEN 1 WHEN delay >= 10 AND delay < 20 THEN 2 ELSE 3 END AS delay_band,
       CASE WHEN delay > 0 THEN ln(delay) ELSE CAST(delay AS DOUBLE) END AS log_delay
FROM flights
"""


def enrich_delays(df: DataFrame) -> DataFrame:
    """Add delay_norm (share of the total delay, a scalar subquery), delay_band
    (1 for [0, 10), 2 for [10, 20), else 3 including NULL) and log_delay
    (natural log of positive delays, others unchanged)."""
    total = df.agg(F.sum("delay")).scalar()
    return df.select(
        "*",
        share_of_total("delay", total).alias("delay_norm"),
        bucket_ranges("delay", [0, 10, 20], [1, 2], 3).alias("delay_band"),
        guarded_log("delay").alias("log_delay"),
    )


def flights_delay_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flights with delay share, delay band and guarded log of delay."""
    return enrich_delays(read_flights(spark, tables_dir))


def flights_jdbc_enrich(spark: SparkSession, url: str, table: str, partitions: int = 8) -> DataFrame:
    """Read flights from a database table in parallel range slices of
    ``flight`` and enrich them. Bounds come from one MIN/MAX query."""
    from strata.sources.jdbc import jdbc_properties, read_table_partitioned

    bounds = spark.read.jdbc(
        url, f"(SELECT MIN(flight) AS lo, MAX(flight) AS hi FROM {table}) b", properties=jdbc_properties(spark)
    ).first()
    lo, hi = (bounds["lo"] or 0), (bounds["hi"] or 0)
    df = read_table_partitioned(spark, url, table, "flight", lo, hi + 1, partitions)
    return enrich_delays(df)


# --------------------------------------------------------------------------
# Files

FLIGHT_TEXT_LINES_SQL = "SELECT " + " || ',' || ".join(
    f"coalesce(CAST({c} AS VARCHAR), '')" for c in FLIGHT_COLUMNS
) + " AS line FROM flights"

FLIGHTS_AS_TEXT_SQL = "SELECT " + ", ".join(f"CAST({c} AS VARCHAR) AS {c}" for c in FLIGHT_COLUMNS) + " FROM flights"


def flights_parquet_to_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the Parquet flights table as headerless comma-joined lines."""
    df = spark.read.parquet(table_path(tables_dir, "flights"))
    return export_delimited_lines(df.select(*FLIGHT_COLUMNS), fresh_dir(spark, "flights_text"))


def flights_csv_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write flights as headed CSV and read it back untyped."""
    return csv_round_trip(read_flights(spark, tables_dir), fresh_dir(spark, "flights_csv"))


def compact_flight_files(spark: SparkSession, tables_dir: str, files: int = 4) -> DataFrame:
    """Rewrite flights into at most ``files`` files; returns the rewritten table."""
    before, after, out = compact(read_flights(spark, tables_dir), fresh_dir(spark, "flights_compact"), files)
    log.info("flights: %s partitions before, %s files after", before, after)
    return out


def convert_flights_csv(spark: SparkSession, source: str, target: str, overwrite: bool = False) -> DataFrame:
    """Headed flights CSV to Parquet under the declared nullable schema."""
    return csv_to_parquet(spark, source, target, FLIGHTS_SCHEMA, overwrite=overwrite)


def scan_flights_csv_inferred(spark: SparkSession, source: str) -> DataFrame:
    """Read headed flights CSV with type inference and report what was found."""
    return inferred_schema_report(read_csv(spark, source, infer=True))
