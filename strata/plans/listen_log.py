"""Jobs over the music-service event log (``listen_log``).

Rows are raw client events keyed by ``userId`` (``""`` for logged-out
visitors, rarely NULL) and ordered by ``ts`` in epoch milliseconds. One
account can hold a large share of all rows, so per-user windows are computed
in time chunks (see :mod:`strata.operators.windows`) and per-value counts use
partial aggregation.

Each job comes as a DataFrame function and, where the question is a SQL one,
as SQL text that runs over a registered ``listen_log`` view. The ``*_SQL``
constants are portable reference SQL (Spark and DuckDB) stating each result.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import indicator
from strata.functions.udfs import register_for_sql, vectorized
from strata.functions.time import (
    date_from_millis, hour_from_millis, register_hour_function, HOUR_FUNCTION_NAME,
)
from strata.operators.cleaning import fill_missing
from strata.operators.profiling import column_profile
from strata.operators.relational import pivot_count, top_k, values_never_seen_in
from strata.operators.windows import count_markers_at_or_after, mean_count_per_period
from strata.session import fresh_dir, load_table, stored
from strata.sources.files import collect_capped
from strata.sources.memory import table_from_rows

log = logging.getLogger(__name__)

TABLE = "listen_log"
PLAY = "NextSong"
HOME = "Home"
DOWNGRADE = "Submit Downgrade"
UPGRADE = "Submit Upgrade"

# Declared schema of the raw log, used when it arrives as files.
LISTEN_LOG_SCHEMA = (
    "ts BIGINT, userId STRING, sessionId BIGINT, itemInSession BIGINT, page STRING, auth STRING, "
    "method STRING, status BIGINT, level STRING, artist STRING, song STRING, length DOUBLE, "
    "firstName STRING, lastName STRING, gender STRING, location STRING, userAgent STRING, "
    "registration BIGINT, receivedTs BIGINT"
)

# Page to category lookup for activity reports (exact page values).
PAGE_CATEGORIES = [
    ("NextSong", "play"),
    ("Thumbs Up", "engage"), ("Thumbs Down", "engage"), ("Add to Playlist", "engage"), ("Add Friend", "engage"),
    ("Upgrade", "account"), ("Submit Upgrade", "account"), ("Downgrade", "account"),
    ("Submit Downgrade", "account"), ("Cancel", "account"), ("Cancellation Confirmation", "account"),
    ("Roll Advert", "advert"),
]


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, TABLE)


def register_view(df: DataFrame, name: str = TABLE) -> None:
    df.createOrReplaceTempView(name)


# --------------------------------------------------------------------------
# Profiles and listings

def listen_log_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, present values and numeric or text statistics for every column."""
    return column_profile(read_log(spark, tables_dir))


PAGE_EVENTS_SQL = """
SELECT page, count(*) AS events FROM listen_log GROUP BY page ORDER BY page ASC NULLS FIRST
"""


def page_events(df: DataFrame) -> DataFrame:
    return df.groupBy("page").agg(F.count(F.lit(1)).alias("events")).orderBy(F.col("page").asc_nulls_first())


def distinct_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct page values with their event counts, NULL first, ascending."""
    return page_events(read_log(spark, tables_dir))


# --------------------------------------------------------------------------
# Cleaning

def known_user_events(df: DataFrame) -> DataFrame:
    """Rows with a non-NULL user and session whose user is not the empty
    logged-out id (a user id of spaces is kept)."""
    return df.where(F.col("userId").isNotNull() & F.col("sessionId").isNotNull() & (F.col("userId") != ""))


VALID_EVENTS_SQL = """
SELECT * FROM listen_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''
"""


def write_valid_events(df: DataFrame, target: str) -> tuple[DataFrame, int, int]:
    """Write the cleaned log to ``target``; returns (table, rows before, after)."""
    known_user_events(df).write.mode("errorifexists").parquet(target)
    table = df.sparkSession.read.parquet(target)
    before, after = df.count(), table.count()
    log.info("valid events: %s rows in, %s kept, %s dropped", before, after, before - after)
    return table, before, after


def valid_listen_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log without unknown users or sessions, written as a cleaned table and read back."""
    table, _, _ = write_valid_events(read_log(spark, tables_dir), fresh_dir(spark, "valid_listen_events"))
    return table


GAP_DEFAULTS = {"userId": "unknown", "sessionId": -1, "gender": "U"}
_TEXT_COLUMNS = ["page", "auth", "method", "level", "artist", "song", "firstName", "lastName", "location", "userAgent"]

LOG_WITHOUT_GAPS_SQL = f"""
SELECT * REPLACE (
    coalesce(userId, 'unknown') AS userId, coalesce(sessionId, -1) AS sessionId, coalesce(gender, 'U') AS gender,
    {", ".join(f"coalesce({c}, 'Missing Values') AS {c}" for c in _TEXT_COLUMNS)},
    {", ".join(f"coalesce({c}, 0) AS {c}" for c in ["ts", "itemInSession", "status", "registration", "receivedTs"])},
    CASE WHEN length IS NULL OR isnan(length) THEN 0 ELSE length END AS length)
FROM listen_log
"""


def listen_log_without_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with every missing value filled, from defaults per column and then by type, for consumers that refuse NULL."""
    filled = read_log(spark, tables_dir)
    for value in (GAP_DEFAULTS, "Missing Values", 0):
        filled = fill_missing(filled, value)
    return stored(filled, "listen_log_without_gaps")


# --------------------------------------------------------------------------
# Activity by hour

PLAYS_PER_HOUR_SQL = """
SELECT CAST(((ts % 86400000) + 86400000) % 86400000 // 3600000 AS INTEGER) AS hour, count(*) AS plays
FROM listen_log WHERE page = 'NextSong' GROUP BY 1 ORDER BY 1
"""

PLAYS_PER_HOUR_SPARK_SQL = f"""
SELECT {HOUR_FUNCTION_NAME}(ts) AS hour, count(*) AS plays
FROM listen_log WHERE page = 'NextSong'
GROUP BY {HOUR_FUNCTION_NAME}(ts) ORDER BY hour
"""


def plays_per_hour(df: DataFrame) -> DataFrame:
    """Plays per UTC hour of day; hours without plays are absent."""
    return (
        df.where(F.col("page") == PLAY)
        .groupBy(hour_from_millis("ts").alias("hour"))
        .agg(F.count(F.lit(1)).alias("plays"))
        .orderBy("hour")
    )


def hourly_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Song plays per UTC hour of day, hours without plays omitted."""
    return plays_per_hour(read_log(spark, tables_dir))


def hourly_plays_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same as SQL text, calling the hour function registered for SQL."""
    register_view(read_log(spark, tables_dir))
    register_hour_function(spark)
    return spark.sql(PLAYS_PER_HOUR_SPARK_SQL)


def capped_hourly_export(spark: SparkSession, tables_dir: str, cap: int = 24) -> DataFrame:
    """Hourly plays delivered as local rows (at most ``cap``, else an error),
    returned as a DataFrame built from exactly the delivered rows."""
    result = plays_per_hour(read_log(spark, tables_dir))
    rows = collect_capped(result, cap, order=["hour"])
    return spark.createDataFrame(rows, result.schema)


# --------------------------------------------------------------------------
# Support views

def user_events_in_order(df: DataFrame, user: str) -> DataFrame:
    return (
        df.where(F.col("userId") == user)
        .select("ts", "userId", "sessionId", "itemInSession", "firstName", "page", "level", "song")
        .orderBy("ts", "sessionId", "itemInSession")
    )


def user_timeline(spark: SparkSession, tables_dir: str, user: str = "7") -> DataFrame:
    """One account's events in time order for support and inspection."""
    return user_events_in_order(read_log(spark, tables_dir), user)


# --------------------------------------------------------------------------
# Questions also answered in SQL

UNVISITED_PAGES_SQL = """
SELECT page FROM listen_log
GROUP BY page
HAVING max(CASE WHEN userId = '' THEN 1 ELSE 0 END) = 0
"""


def unvisited_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages that logged-out visitors (user id ``""``) never visited."""
    df = read_log(spark, tables_dir)
    return values_never_seen_in(df, "page", F.col("userId") == "")


def unvisited_pages_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_view(read_log(spark, tables_dir))
    return spark.sql(UNVISITED_PAGES_SQL)


FEMALE_USERS_SQL = """
SELECT count(DISTINCT userId) AS female_users FROM listen_log WHERE gender = 'F'
"""


def female_user_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-NULL users whose events record gender F."""
    df = read_log(spark, tables_dir)
    return df.where(F.col("gender") == "F").agg(F.count_distinct("userId").alias("female_users"))


def female_user_count_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_view(read_log(spark, tables_dir))
    return spark.sql(FEMALE_USERS_SQL)


def artist_plays(df: DataFrame) -> DataFrame:
    """(artist, plays) over play rows with an artist, names compared exactly."""
    return (
        df.where((F.col("page") == PLAY) & F.col("artist").isNotNull())
        .groupBy("artist").agg(F.count(F.lit(1)).alias("plays"))
    )


TOP_ARTIST_SQL = """
SELECT artist, count(*) AS plays FROM listen_log
WHERE page = 'NextSong' AND artist IS NOT NULL
GROUP BY artist ORDER BY plays DESC, artist ASC LIMIT 1
"""


def top_artist_plays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most played artist (ties to the smallest name) and its plays."""
    plays = artist_plays(read_log(spark, tables_dir))
    return top_k(plays, [F.col("plays").desc(), F.col("artist").asc()], 1)


def top_artist_plays_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    register_view(read_log(spark, tables_dir))
    return spark.sql(TOP_ARTIST_SQL)


TOP_ARTISTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY plays DESC, artist ASC) AS INTEGER) AS position, artist, plays
FROM (SELECT artist, count(*) AS plays FROM listen_log
      WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist) AS t
ORDER BY plays DESC, artist ASC LIMIT 10
"""


def top_artists(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played artists with their 1-based position."""
    plays = artist_plays(read_log(spark, tables_dir))
    ranked = top_k(plays, [F.col("plays").desc(), F.col("artist").asc()], k, position_col="position")
    return ranked.select("position", "artist", "plays")


# --------------------------------------------------------------------------
# Songs between home visits (the log's flagship question)

MEAN_SONGS_BETWEEN_HOME_SQL = """
WITH marked AS (
    SELECT userId, ts,
           CASE WHEN page = 'Home' THEN 1 ELSE 0 END AS home,
           CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END AS play
    FROM listen_log WHERE page IN ('NextSong', 'Home')
), periods AS (
    SELECT userId, play,
           sum(home) OVER (PARTITION BY userId ORDER BY ts DESC
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM marked
), counts AS (
    SELECT userId, period, sum(play) AS plays FROM periods GROUP BY userId, period HAVING sum(play) > 0
)
SELECT avg(plays) AS mean_songs, count(*) AS periods FROM counts
"""

MEAN_SONGS_BETWEEN_HOME_ROWS_SQL = """
WITH marked AS (
    SELECT userId, ts, sessionId, itemInSession,
           CASE WHEN page = 'Home' THEN 1 ELSE 0 END AS home,
           CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END AS play
    FROM listen_log WHERE page IN ('NextSong', 'Home')
), periods AS (
    SELECT userId, play,
           sum(home) OVER (PARTITION BY userId
                           ORDER BY ts DESC, sessionId DESC NULLS LAST, itemInSession DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM marked
), counts AS (
    SELECT userId, period, sum(play) AS plays FROM periods GROUP BY userId, period HAVING sum(play) > 0
)
SELECT avg(plays) AS mean_songs, count(*) AS periods FROM counts
"""


# The same two questions cut into hours, so that no window holds all events of a busy account.
_SONGS_BY_HOUR = """
WITH marked AS (
    SELECT userId, ts, sessionId, itemInSession, floor(ts / 3600000) AS hour,
           CASE WHEN page = 'Home' THEN 1 ELSE 0 END AS home,
           CASE WHEN page = 'NextSong' THEN 1 ELSE 0 END AS play
    FROM listen_log WHERE page IN ('NextSong', 'Home')
), hours AS (
    SELECT userId, hour, coalesce(sum(homes) OVER (PARTITION BY userId ORDER BY hour DESC
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later
    FROM (SELECT userId, hour, sum(home) AS homes FROM marked GROUP BY userId, hour) AS t
), periods AS (
    SELECT m.userId, m.play,
           h.later + sum(m.home) OVER (PARTITION BY m.userId, m.hour ORDER BY {order}
                                       {frame} BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS period
    FROM marked m JOIN hours h ON m.userId IS NOT DISTINCT FROM h.userId AND m.hour IS NOT DISTINCT FROM h.hour
), counts AS (
    SELECT userId, period, sum(play) AS plays FROM periods GROUP BY userId, period HAVING sum(play) > 0
)
SELECT avg(plays) AS mean_songs, count(*) AS periods FROM counts
"""
SONGS_BETWEEN_HOME_BY_HOUR_SQL = _SONGS_BY_HOUR.format(order="m.ts DESC", frame="RANGE")
SONGS_BETWEEN_HOME_ROWS_BY_HOUR_SQL = _SONGS_BY_HOUR.format(
    order="m.ts DESC, m.sessionId DESC NULLS LAST, m.itemInSession DESC", frame="ROWS")


def mean_plays_between_markers(
    df: DataFrame,
    marker_page: str = HOME,
    counted_page: str = PLAY,
    by_row: bool = False,
    chunk_width: int = 3_600_000,
) -> DataFrame:
    """Mean number of ``counted_page`` events per (user, period), where a row's
    period is the number of the user's ``marker_page`` events at or after it
    in descending time. Periods with no counted event are left out; runs
    before the first and after the last marker count too. The empty and the
    NULL user id are users of their own.

    With ``by_row`` equal times do not share a period: rows are ordered by
    ts, sessionId (NULL last) and itemInSession, all descending.
    """
    rows = df.where(F.col("page").isin(marker_page, counted_page)).select(
        "userId", "ts", "sessionId", "itemInSession", "page"
    )
    ties = [F.col("sessionId").desc_nulls_last(), F.col("itemInSession").desc()] if by_row else None
    tagged = count_markers_at_or_after(
        rows, ["userId"], "ts", indicator(F.col("page") == marker_page), "period",
        chunk_width=chunk_width, tie_order=ties,
    )
    stats = mean_count_per_period(tagged, ["userId"], "period", F.col("page") == counted_page)
    return stats.select(F.col("mean").alias("mean_songs"), F.col("pairs").alias("periods"))


def mean_songs_between_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean songs played per (user, period between home visits); equal times share a period."""
    return mean_plays_between_markers(read_log(spark, tables_dir))


def mean_songs_between_home_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship mean counted event by event, so home visits with equal times split periods."""
    return mean_plays_between_markers(read_log(spark, tables_dir), by_row=True)


def mean_songs_between_home_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship question as SQL text over a registered view."""
    register_view(read_log(spark, tables_dir))
    return spark.sql(SONGS_BETWEEN_HOME_BY_HOUR_SQL)


def mean_songs_between_home_rows_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event-by-event flagship question as SQL text over a registered view."""
    register_view(read_log(spark, tables_dir))
    return spark.sql(SONGS_BETWEEN_HOME_ROWS_BY_HOUR_SQL)


SQL_VIEW_ANSWERS_SQL = f"""
SELECT question, item, answer AS sql_value, answer AS job_value FROM (
    SELECT 'hourly_plays' AS question, CAST(hour AS VARCHAR) AS item, CAST(plays AS DOUBLE) AS answer
    FROM ({PLAYS_PER_HOUR_SQL}) AS h
    UNION ALL SELECT 'top_artist_plays', artist, CAST(plays AS DOUBLE) FROM ({TOP_ARTIST_SQL}) AS a
    UNION ALL SELECT 'mean_songs_between_home', 'mean_songs', mean_songs FROM ({MEAN_SONGS_BETWEEN_HOME_SQL}) AS m
    UNION ALL SELECT 'mean_songs_between_home', 'periods', CAST(periods AS DOUBLE)
    FROM ({MEAN_SONGS_BETWEEN_HOME_SQL}) AS p) AS answers
"""


def _answers(hours: DataFrame, artist: DataFrame, songs: DataFrame, value: str) -> DataFrame:
    """The three questions' answers as (question, item, value) rows."""

    def answer(question: str, item: F.Column, amount: str) -> F.Column:
        return F.struct(F.lit(question).alias("question"), item.cast("string").alias("item"),
                        F.col(amount).cast("double").alias(value))

    question = "mean_songs_between_home"
    return (
        hours.select(F.inline(F.array(answer("hourly_plays", F.col("hour"), "plays"))))
        .union(artist.select(F.inline(F.array(answer("top_artist_plays", F.col("artist"), "plays")))))
        .union(songs.select(F.inline(F.array(*[answer(question, F.lit(c), c) for c in ("mean_songs", "periods")]))))
    )


def listen_log_sql_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly, artist and flagship answers from SQL text over a registered view, beside those of the
    DataFrame jobs. Both sides are computed from the log; equal columns show that the two forms agree."""
    by_sql = _answers(hourly_plays_sql(spark, tables_dir), top_artist_plays_sql(spark, tables_dir),
                      mean_songs_between_home_sql(spark, tables_dir), "sql_value")
    by_job = _answers(hourly_plays(spark, tables_dir), top_artist_plays(spark, tables_dir),
                      mean_songs_between_home(spark, tables_dir), "job_value")
    return by_sql.join(by_job, ["question", "item"], "full")


# --------------------------------------------------------------------------
# A caller's own functions

USER_FUNCTIONS_SQL = """
SELECT sessionId, itemInSession, ts, page,
       CAST(((ts % 86400000) + 86400000) % 86400000 // 3600000 AS VARCHAR) AS hour,
       CAST(((registration % 86400000) + 86400000) % 86400000 // 3600000 AS VARCHAR) AS registered_hour,
       CAST(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS INTEGER) AS downgraded,
       CAST(sessionId AS VARCHAR) AS session_text,
       CASE WHEN length IS NULL THEN 'null' WHEN isnan(length) THEN 'nan' ELSE 'number' END AS length_kind
FROM listen_log
"""


def _hour_text(ms: int) -> str:
    return str(ms // 3_600_000 % 24)


def _is_downgrade(page: str | None) -> int:
    return int(page == DOWNGRADE)


def _kind_of_number(value: float | None) -> str:
    return "null" if value is None else "nan" if value != value else "number"


def listen_log_user_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Python functions applied to every event, some as columns and some from SQL text: hours as text,
    a downgrade flag, session numbers as text and what kind of value a length is."""
    hour_text = register_for_sql(spark, "hour_text", _hour_text)
    register_for_sql(spark, "show_number", str, "string")
    register_for_sql(spark, "kind_of_number", _kind_of_number, "string", sees_null=True)
    flag = vectorized(_is_downgrade, "int", sees_null=True)
    return read_log(spark, tables_dir).select(
        "sessionId", "itemInSession", "ts", "page", hour_text("ts").alias("hour"),
        F.expr("hour_text(registration)").alias("registered_hour"), flag("page").alias("downgraded"),
        F.expr("show_number(sessionId)").alias("session_text"), F.expr("kind_of_number(length)").alias("length_kind"),
    )


# --------------------------------------------------------------------------
# Lifecycle phases

DOWNGRADE_PHASES_SQL = """
SELECT userId, sessionId, itemInSession, ts, page, level,
       CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS downgraded,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (PARTITION BY userId ORDER BY ts DESC
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM listen_log WHERE userId IS NOT NULL AND sessionId IS NOT NULL AND userId <> ''
"""


def tag_phases(df: DataFrame, marker_page: str = DOWNGRADE, chunk_width: int = 3_600_000) -> DataFrame:
    """Tag each valid event with how many of the user's ``marker_page`` events
    happen at or after it (equal times included); 0 after the last one."""
    rows = known_user_events(df).select("userId", "sessionId", "itemInSession", "ts", "page", "level")
    rows = rows.withColumn("downgraded", indicator(F.col("page") == marker_page))
    tagged = count_markers_at_or_after(rows, ["userId"], "ts", F.col("downgraded"), "phase", chunk_width)
    return tagged.select("userId", "sessionId", "itemInSession", "ts", "page", "level", "downgraded", "phase")


def downgrade_phases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Phase-tagged valid events, written as a table and read back."""
    target = fresh_dir(spark, "downgrade_phases")
    tag_phases(read_log(spark, tables_dir)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


USER_PHASE_TIMELINE_SQL = """
SELECT ts, userId, sessionId, itemInSession, firstName, page, level,
       CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END AS downgraded,
       sum(CASE WHEN page = 'Submit Downgrade' THEN 1 ELSE 0 END)
           OVER (ORDER BY ts DESC RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS phase
FROM listen_log
WHERE userId = '7' AND sessionId IS NOT NULL
ORDER BY ts, sessionId, itemInSession
"""


def phase_timeline(df: DataFrame, user: str, chunk_width: int = 3_600_000) -> DataFrame:
    """One account's valid events in time order, each with its lifecycle phase
    (the account's downgrades at or after it). The user filter reaches the
    scan; the phase count runs in time chunks, so even the busiest account is
    spread over many tasks."""
    rows = known_user_events(df).where(F.col("userId") == user).select(
        "ts", "userId", "sessionId", "itemInSession", "firstName", "page", "level",
        indicator(F.col("page") == DOWNGRADE).alias("downgraded"),
    )
    tagged = count_markers_at_or_after(rows, ["userId"], "ts", F.col("downgraded"), "phase", chunk_width)
    return tagged.select(
        "ts", "userId", "sessionId", "itemInSession", "firstName", "page", "level", "downgraded", "phase"
    ).orderBy("ts", "sessionId", "itemInSession")


def user_phase_timeline(spark: SparkSession, tables_dir: str, user: str = "7") -> DataFrame:
    """One account's timeline for support, tagged with its lifecycle phase."""
    return phase_timeline(read_log(spark, tables_dir), user)


# --------------------------------------------------------------------------
# Category and level reports

PAGE_CATEGORY_COUNTS_SQL = """
WITH lookup(page, category) AS (VALUES
    ('NextSong', 'play'), ('Thumbs Up', 'engage'), ('Thumbs Down', 'engage'),
    ('Add to Playlist', 'engage'), ('Add Friend', 'engage'), ('Upgrade', 'account'),
    ('Submit Upgrade', 'account'), ('Downgrade', 'account'), ('Submit Downgrade', 'account'),
    ('Cancel', 'account'), ('Cancellation Confirmation', 'account'), ('Roll Advert', 'advert'))
SELECT coalesce(k.category, 'other') AS category, count(*) AS events,
       count(DISTINCT CASE WHEN l.userId <> '' THEN l.userId END) AS users
FROM listen_log l LEFT JOIN lookup k ON l.page = k.page
GROUP BY 1
"""


def page_category_counts(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Events and distinct known users per category of a (page, category)
    lookup; unknown or NULL pages fall in 'other'. The lookup is a fixed,
    hand-made table, so broadcasting it is bounded by construction."""
    joined = df.select("page", "userId").join(F.broadcast(lookup), on="page", how="left")
    category = F.coalesce(F.col("category"), F.lit("other")).alias("category")
    user = F.when(F.col("userId") != "", F.col("userId"))
    return joined.groupBy(category).agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct(user).alias("users")
    )


def page_category_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and known users per page category, from a hand-made lookup joined to the whole log."""
    lookup = table_from_rows(spark, PAGE_CATEGORIES, "page STRING, category STRING")
    return page_category_counts(read_log(spark, tables_dir), lookup)


LEVEL_PAGE_PIVOT_SQL = """
SELECT page,
       CASE WHEN count(*) FILTER (WHERE level = 'free') > 0 THEN count(*) FILTER (WHERE level = 'free') END AS free,
       CASE WHEN count(*) FILTER (WHERE level = 'paid') > 0 THEN count(*) FILTER (WHERE level = 'paid') END AS paid
FROM listen_log GROUP BY page
"""


def level_page_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event counts per page with one column per subscription level."""
    return pivot_count(read_log(spark, tables_dir), "page", "level", ["free", "paid"], ["free", "paid"])


# --------------------------------------------------------------------------
# Approximate statistics

def approx_daily_listeners(spark: SparkSession, tables_dir: str, rsd: float = 0.02) -> DataFrame:
    """Distinct listening users per UTC day estimated with HyperLogLog++
    (relative standard deviation ``rsd``); sketches merge map-side, so a busy
    day or user costs no more than a quiet one."""
    df = read_log(spark, tables_dir)
    plays = df.where((F.col("page") == PLAY) & F.col("userId").isNotNull() & (F.col("userId") != ""))
    return plays.groupBy(date_from_millis("ts").alias("day")).agg(
        F.approx_count_distinct("userId", rsd).cast("double").alias("listeners")
    )


def approx_session_length_quantiles(
    spark: SparkSession, tables_dir: str, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of events per session (rank error about
    1/accuracy), from a mergeable quantile sketch over session sizes."""
    df = read_log(spark, tables_dir)
    sizes = df.where(F.col("sessionId").isNotNull()).groupBy("sessionId").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(q) for q in quantiles])
    est = sizes.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(F.inline(F.arrays_zip(qs.alias("q"), F.col("v").alias("events"))))
