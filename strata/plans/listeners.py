"""Jobs about the people in the event log: who comes back, and what each one did.

Repeated rows are reduced map-side before anything is counted, and windows run
over a user's distinct weeks, never over all events of a busy account.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import MILLIS_PER_DAY, date_from_millis
from strata.operators.windows import latest_at_or_before
from strata.plans.listen_log import DOWNGRADE, PLAY, UPGRADE, known_user_events, read_log
from strata.session import fresh_dir, stored

# What makes an event; rows that agree in these are copies.
EVENT = ["userId", "sessionId", "itemInSession", "ts", "page", "level"]
FEATURES_FROM, FEATURES_TO = "2026-10-21", "2026-11-10"

_KNOWN = "userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''"
_DAY = "DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)"

RETENTION_SQL = f"""
WITH w AS (SELECT DISTINCT userId, CAST(date_trunc('week', {_DAY}) AS DATE) AS week
           FROM listen_log WHERE {_KNOWN} AND page = 'NextSong'),
c AS (SELECT userId, min(week) AS cohort_week FROM w GROUP BY userId),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.week - c.cohort_week) // 7 AS INTEGER) AS weeks_later, n.cohort_users,
       count(*) AS active_users, count(*) / n.cohort_users AS retention
FROM w JOIN c ON w.userId = c.userId JOIN n ON n.cohort_week = c.cohort_week
GROUP BY c.cohort_week, w.week, n.cohort_users
"""

LISTENER_FEATURES_SQL = f"""
WITH r AS (SELECT * FROM listen_log WHERE {_KNOWN}
           AND {_DAY} >= DATE '{FEATURES_FROM}' AND {_DAY} < DATE '{FEATURES_TO}'),
e AS (SELECT DISTINCT userId, sessionId, itemInSession, ts, page, level FROM r),
a AS (SELECT userId, count(DISTINCT artist) AS artists FROM r WHERE page = 'NextSong' GROUP BY userId)
SELECT e.userId, count(*) AS events, count(DISTINCT sessionId) AS sessions, count(DISTINCT {_DAY}) AS active_days,
       count(*) FILTER (WHERE page = 'NextSong') AS plays, coalesce(max(a.artists), 0) AS artists,
       count(*) FILTER (WHERE page = 'Thumbs Up') AS thumbs_up, count(*) FILTER (WHERE page = 'Thumbs Down') AS thumbs_down,
       count(*) FILTER (WHERE page = 'Submit Downgrade') AS downgrades,
       avg(CASE WHEN level = 'paid' THEN 1.0 ELSE 0.0 END) AS paid_share
FROM e LEFT JOIN a ON e.userId = a.userId GROUP BY e.userId
"""


def weekly_retention(log: DataFrame) -> DataFrame:
    """Share of the users who first played in a week that play again so many weeks later (weeks start on Monday, UTC)."""
    plays = known_user_events(log).where(F.col("page") == PLAY)
    weeks = plays.select("userId", F.trunc(date_from_millis("ts"), "week").alias("week")).distinct()
    first = F.min("week").over(Window.partitionBy("userId"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    active = (weeks.withColumn("cohort_week", first)
              .groupBy("cohort_week", later.alias("weeks_later")).agg(F.count(F.lit(1)).alias("active_users")))
    # Every user of a cohort plays in its first week. One row per pair of weeks is left here.
    users = F.max(F.when(F.col("weeks_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_week"))
    return active.select("cohort_week", "weeks_later", users.alias("cohort_users"), "active_users",
                         (F.col("active_users") / users).alias("retention"))


def listener_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many listeners of each starting week come back in later weeks."""
    return weekly_retention(read_log(spark, tables_dir))


def within_days(log: DataFrame, start: str, end: str) -> DataFrame:
    """Rows from ``start`` until before ``end`` (ISO dates, UTC), as a plain range of ts that reaches the scan."""
    first, last = (int(datetime.fromisoformat(d).replace(tzinfo=UTC).timestamp()) * 1000 for d in (start, end))
    return log.where((F.col("ts") >= F.lit(first)) & (F.col("ts") < F.lit(last)))


def user_features(log: DataFrame, start: str, end: str) -> DataFrame:
    """One row per user with events from ``start`` until before ``end`` (ISO dates, UTC): what they did and how often."""
    day = date_from_millis("ts")
    rows = within_days(known_user_events(log), start, end)

    def events_on(page: str) -> F.Column:
        return F.count(F.when(F.col("page") == page, 1))

    counts = rows.select(*EVENT).distinct().groupBy("userId").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("sessionId").alias("sessions"),
        F.count_distinct(day).alias("active_days"), events_on(PLAY).alias("plays"),
        events_on("Thumbs Up").alias("thumbs_up"), events_on("Thumbs Down").alias("thumbs_down"),
        events_on(DOWNGRADE).alias("downgrades"),
        F.avg(F.when(F.col("level") == "paid", 1.0).otherwise(0.0)).alias("paid_share"),
    )
    artists = rows.where(F.col("page") == PLAY).groupBy("userId").agg(F.count_distinct("artist").alias("__artists"))
    return counts.join(artists, "userId", "left").select(
        "userId", "events", "sessions", "active_days", "plays", F.coalesce("__artists", F.lit(0)).alias("artists"),
        "thumbs_up", "thumbs_down", "downgrades", "paid_share",
    )


def listener_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity features of every user over twenty days, written for churn and downgrade models."""
    return stored(user_features(read_log(spark, tables_dir), FEATURES_FROM, FEATURES_TO), "listener_features")


PLAYS_AFTER_CHANGE_SQL = f"""
WITH e AS (SELECT DISTINCT userId, sessionId, itemInSession, ts, page, level FROM listen_log WHERE {_KNOWN}),
c AS (SELECT userId, ts, min(page) AS change FROM e WHERE page IN ('Submit Upgrade', 'Submit Downgrade') GROUP BY userId, ts),
p AS (SELECT e.userId, c.change, (e.ts - c.ts) // 86400000 AS days_since
      FROM e ASOF JOIN c ON e.userId = c.userId AND e.ts >= c.ts WHERE e.page = 'NextSong')
SELECT change, CAST(days_since AS INTEGER) AS days_since, count(*) AS plays, count(DISTINCT userId) AS listeners
FROM p GROUP BY change, days_since
"""


def plays_after_plan_change(log: DataFrame) -> DataFrame:
    """Plays and listeners by the kind of the user's latest plan change and the whole days since then.

    A downgrade at the very time of an upgrade counts as the later one."""
    events = known_user_events(log).where(F.col("page").isin(PLAY, UPGRADE, DOWNGRADE)).select(*EVENT).distinct()
    change = F.when(F.col("page") == UPGRADE, 1).when(F.col("page") == DOWNGRADE, 2)
    matched = latest_at_or_before(events.withColumn("change", change), "userId", "ts", "change", "latest")
    plays = matched.where((F.col("page") == PLAY) & F.col("latest").isNotNull())
    return plays.groupBy(
        F.when(F.col("latest.change") == 1, UPGRADE).otherwise(DOWNGRADE).alias("change"),
        F.floor((F.col("ts") - F.col("latest.ts")) / MILLIS_PER_DAY).cast("int").alias("days_since"),
    ).agg(F.count(F.lit(1)).alias("plays"), F.count_distinct("userId").alias("listeners"))


def listening_after_plan_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much accounts listen in the days after they upgrade or downgrade their plan."""
    return plays_after_plan_change(read_log(spark, tables_dir))


def summarise_days(log: DataFrame, table: str) -> DataFrame:
    """Write one small row for each day of plays: sketches of its listeners and of how late its rows arrived.

    The sketches of any days can be merged, so longer periods never need the log again."""
    plays = log.where((F.col("page") == PLAY) & F.col("userId").isNotNull() & (F.col("userId") != ""))
    (plays.groupBy(date_from_millis("ts").alias("day")).agg(
        F.hll_sketch_agg("userId", 14).alias("listeners"),
        F.kll_sketch_agg_bigint(F.col("receivedTs") - F.col("ts"), 800).alias("delays"))
     .write.parquet(table))
    return log.sparkSession.read.parquet(table)


def weekly_estimates(daily: DataFrame) -> DataFrame:
    """Listeners and delivery delays of each week (from Monday, UTC), from daily summaries alone."""
    weeks = daily.groupBy(F.trunc("day", "week").alias("week")).agg(
        F.hll_sketch_estimate(F.hll_union_agg("listeners")).cast("double").alias("listeners"),
        F.kll_merge_agg_bigint("delays").alias("delays"))
    return weeks.select("week", "listeners",
                        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.5)).alias("delay_median"),
                        F.kll_sketch_get_quantile_bigint("delays", F.lit(0.99)).alias("delay_p99"))


def weekly_audience_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated listeners and delivery delays of each week, from stored daily summaries of the log."""
    return weekly_estimates(summarise_days(read_log(spark, tables_dir), fresh_dir(spark, "daily_audience")))
