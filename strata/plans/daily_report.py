"""A daily usage report that is corrected as the log arrives.

Events are kept reduced, in partitions of the day they happened and the day they arrived. New
arrivals replace their own partitions only; then the report's days that they touch are counted
anew. Arrival days can therefore come one by one or together, and again, with the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import date_from_millis
from strata.plans.listen_log import DOWNGRADE, PLAY, known_user_events, read_log
from strata.plans.listeners import EVENT
from strata.plans.log_merge import arrival_steps, dealt_for_days, replace_partitions, session_stretch
from strata.session import fresh_dir

DAILY_REPORT_SQL = """
WITH e AS (SELECT userId, sessionId, itemInSession, ts, page, level,
                  max(CASE WHEN isnan(length) THEN NULL ELSE length END) AS length
           FROM listen_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> '' GROUP BY ALL)
SELECT DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER) AS day, level,
       count(DISTINCT userId) AS active_users, count(DISTINCT sessionId) AS sessions,
       count(*) FILTER (WHERE page = 'NextSong') AS plays,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0) AS seconds,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades
FROM e GROUP BY ALL
"""


def single_events(dealt: DataFrame, *partition: str) -> DataFrame:
    """One row per event, with the largest length of its copies.

    Rows come already dealt by ``slice``: a task then holds a part of the shuffle, and not
    all events of the file it happens to read."""
    length = F.max(F.when(~F.isnan("length"), F.col("length"))).alias("length")
    return dealt.groupBy(*partition, "slice", *EVENT).agg(length).drop("slice")


def usage_by_day(events: DataFrame) -> DataFrame:
    """Users, sessions, plays, listening time and downgrades per day and level."""
    plays = F.col("page") == PLAY
    return events.groupBy("day", "level").agg(
        F.count_distinct("userId").alias("active_users"), F.count_distinct("sessionId").alias("sessions"),
        F.count(F.when(plays, 1)).alias("plays"),
        F.coalesce(F.sum(F.when(plays, F.col("length"))), F.lit(0.0)).alias("seconds"),
        F.count(F.when(F.col("page") == DOWNGRADE, 1)).alias("downgrades"))


def apply_arrivals(arrived: DataFrame, root: str) -> None:
    """Add whole arrival days of the log to the report under ``root``; applying a day again changes nothing."""
    spark = arrived.sparkSession
    rows = known_user_events(arrived).select(*EVENT, "length", date_from_millis("ts").alias("day"),
                                             date_from_millis("receivedTs").alias("arrived"))
    # A handful of dates: an arrival day holds events of few days.
    touched = [r.day for r in rows.select("day").distinct().collect()]
    if not touched:
        return
    events = single_events(dealt_for_days(rows, "day", "arrived"), "day", "arrived")
    replace_partitions(events, f"{root}/events", "day", "arrived")
    kept = spark.read.parquet(f"{root}/events").where(F.col("day").isin(touched))
    dealt = kept.withColumn("slice", session_stretch()).repartition("slice")
    replace_partitions(usage_by_day(single_events(dealt, "day")).hint("rebalance", "day"), f"{root}/report", "day")


def daily_listening_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The usage report after the log's arrival days: a first load, then the last days one at a time."""
    root = fresh_dir(spark, "daily_report")
    for arrived in arrival_steps(read_log(spark, tables_dir)):
        apply_arrivals(arrived, root)
    return spark.read.schema(
        "level string, active_users long, sessions long, plays long, seconds double, downgrades long, day date"
    ).parquet(f"{root}/report").select("day", "level", "active_users", "sessions", "plays", "seconds", "downgrades")
