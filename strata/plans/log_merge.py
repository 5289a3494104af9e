"""Upsert arriving log batches into a curated event table.

The curated table holds one row per event, identified by (sessionId,
itemInSession). Rows compete by (receivedTs, ts, page), then by their other
columns; keeping the greatest is associative and idempotent. So each arrival
day keeps its own winners in a partition of its own, and the table is the
winners over all partitions: one grouped aggregate.

Applying a day again replaces its partition with the same rows, and a failed
day leaves no partition, so a rerun resumes without loss. Rows with no event
identity go to a quarantine table, partitioned alike.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import MILLIS_PER_DAY, date_from_millis, day_number_from_millis
from strata.plans.listen_log import read_log
from strata.session import fresh_dir

EVENT_ID = ["sessionId", "itemInSession"]
PRECEDENCE = ["receivedTs", "ts", "page"]
# Tasks, and so files, that an arrival day is written by at most.
DAY_SLICES = 16


def winners(rows: DataFrame, key: list[str] = EVENT_ID, precedence: list[str] = PRECEDENCE) -> DataFrame:
    """One row per key: the one with the greatest precedence tuple; rows
    still tied are ordered by their remaining columns (a value beats NULL),
    so the choice never depends on arrival or partitioning."""
    order = list(precedence) + [c for c in rows.columns if c not in precedence and c not in key]
    best = rows.groupBy(*key).agg(F.max(F.struct(*order)).alias("__w"))
    return best.select(*key, "__w.*").select(*rows.columns)


def session_stretch() -> Column:
    """A number shared by up to 1,000 neighbouring events of a session.

    Rows dealt by it keep a session's events side by side, whose repeated user fields then
    take little room in a shuffle, while a very long session still falls to several tasks."""
    return F.xxhash64("sessionId", F.floor(F.col("itemInSession") / 1000))


def dealt_for_days(rows: DataFrame, *by: str) -> DataFrame:
    """``rows`` shuffled so that a day named by ``by`` falls to at most ``DAY_SLICES`` tasks, all copies of an event to one.

    Grouped by ``by``, ``slice`` and the event, they can be reduced and written as they lie."""
    return rows.withColumn("slice", F.pmod(session_stretch(), F.lit(DAY_SLICES))).repartition(*by, "slice")


def replace_partitions(rows: DataFrame, table: str, *by: str) -> None:
    """Write ``rows`` to a table partitioned by ``by``. Partitions they fall into are replaced, others stay."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(table)


def merge_arrivals(arrived: DataFrame, root: str) -> None:
    """Add whole arrival days of the log to the curated table under ``root``."""
    known = F.col("sessionId").isNotNull() & F.col("itemInSession").isNotNull()
    rows = arrived.withColumn("arrived", date_from_millis("receivedTs"))
    best = winners(dealt_for_days(rows.where(known), "arrived"), ["arrived", "slice", *EVENT_ID])
    replace_partitions(best.drop("slice"), f"{root}/events", "arrived")
    replace_partitions(rows.where(~known).hint("rebalance", "arrived"), f"{root}/quarantine", "arrived")


def curated_table(spark: SparkSession, root: str) -> DataFrame:
    """The latest row of every event."""
    events = spark.read.parquet(f"{root}/events").drop("arrived")
    dealt = events.withColumn("stretch", session_stretch()).repartition("stretch")
    return winners(dealt, ["stretch", *EVENT_ID]).drop("stretch")


def arrival_steps(log: DataFrame, single_days: int = 3) -> Iterator[DataFrame]:
    """The log in arrival order: a first load, then the last ``single_days`` UTC days of receivedTs one by one.

    Plain ranges of receivedTs reach the Parquet scan, which skips the files of other days."""
    last = log.agg(F.max(day_number_from_millis("receivedTs"))).first()[0]
    received = F.col("receivedTs")
    if last is None:
        yield log
        return
    first_single = last - single_days + 1
    yield log.where(received.isNull() | (received < F.lit(first_single * MILLIS_PER_DAY)))
    for day in range(first_single, last + 1):
        yield log.where((received >= F.lit(day * MILLIS_PER_DAY)) & (received < F.lit((day + 1) * MILLIS_PER_DAY)))


def listen_log_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Arrival days of the log upserted into a fresh curated table, one row per event."""
    log, root = read_log(spark, tables_dir), fresh_dir(spark, "curated_log")
    for arrived in arrival_steps(log):
        merge_arrivals(arrived, root)
    return curated_table(spark, root).select(*log.columns)


_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in [
    "receivedTs", "ts", "page", "userId", "auth", "method", "status", "level", "artist", "song", "length",
    "firstName", "lastName", "gender", "location", "userAgent", "registration",
])

CURATED_LOG_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY sessionId, itemInSession ORDER BY {_TIE_ORDER}) AS rn
    FROM listen_log WHERE sessionId IS NOT NULL AND itemInSession IS NOT NULL) AS t
WHERE rn = 1
"""
