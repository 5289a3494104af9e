"""Jobs about the artists named in the event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.pairs import pairs_within
from strata.plans.listen_log import PLAY, read_log
from strata.session import stored

ARTIST_SPELLINGS_SQL = """
WITH s AS (SELECT artist AS spelling, lower(trim(artist, ' ')) AS name, count(*) AS spelling_plays
           FROM listen_log WHERE page = 'NextSong' AND artist IS NOT NULL GROUP BY artist)
SELECT spelling, first_value(spelling) OVER (PARTITION BY name ORDER BY spelling_plays DESC, spelling) AS artist,
       spelling_plays, CAST(sum(spelling_plays) OVER (PARTITION BY name) AS BIGINT) AS artist_plays
FROM s
"""


def merge_spellings(log: DataFrame) -> DataFrame:
    """Map every artist value to the most played spelling that differs only in case or outer spaces.

    Plays are counted by spelling first, map-side, so the windows hold only the few spellings of one name."""
    spellings = (log.where((F.col("page") == PLAY) & F.col("artist").isNotNull())
                 .groupBy(F.col("artist").alias("spelling")).agg(F.count(F.lit(1)).alias("spelling_plays")))
    same = Window.partitionBy(F.lower(F.trim("spelling")))
    most_played = F.first("spelling").over(same.orderBy(F.desc("spelling_plays"), "spelling"))
    return spellings.select("spelling", most_played.alias("artist"), "spelling_plays",
                            F.sum("spelling_plays").over(same).alias("artist_plays"))


def artist_spelling_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists logged under several spellings, each mapped to one name, so that their plays add up."""
    return merge_spellings(read_log(spark, tables_dir))

RELATED_ARTISTS_SQL = """
WITH m AS (SELECT DISTINCT sessionId, artist FROM listen_log
           WHERE page = 'NextSong' AND sessionId IS NOT NULL AND artist IS NOT NULL),
n AS (SELECT artist, count(*) AS sessions FROM m GROUP BY artist),
p AS (SELECT a.artist, b.artist AS related_artist, count(*) AS shared_sessions
      FROM m AS a JOIN m AS b ON a.sessionId = b.sessionId AND a.artist <> b.artist GROUP BY a.artist, b.artist),
s AS (SELECT p.*, shared_sessions / (x.sessions + y.sessions - shared_sessions) AS similarity
      FROM p JOIN n AS x ON p.artist = x.artist JOIN n AS y ON p.related_artist = y.artist),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, related_artist) AS INTEGER) AS position
      FROM s)
SELECT artist, position, related_artist, shared_sessions, similarity FROM r WHERE position <= 10
"""


def closest_by_sessions(log: DataFrame, k: int = 10, part_size: int = 200) -> DataFrame:
    """For every artist the ``k`` artists with the largest share of common sessions, ties by name.

    The share is that of the sessions holding both among those holding either. An artist that
    shares no session has no row.
    """
    plays = log.where((F.col("page") == PLAY) & F.col("sessionId").isNotNull() & F.col("artist").isNotNull())
    plays = stored(plays.select("sessionId", "artist").distinct(), "session_artists")
    sessions = plays.groupBy("artist").agg(F.count(F.lit(1)).alias("sessions"))
    shared = pairs_within(plays, ["sessionId"], "artist", part_size).groupBy("first", "second").agg(
        F.count(F.lit(1)).alias("shared_sessions"))
    either = F.col("a.sessions") + F.col("b.sessions") - F.col("shared_sessions")
    scored = (shared.join(sessions.alias("a"), F.col("first") == F.col("a.artist"))
              .join(sessions.alias("b"), F.col("second") == F.col("b.artist"))
              .select("first", "second", "shared_sessions", (F.col("shared_sessions") / either).alias("similarity")))
    both = F.explode(F.array(F.struct(F.col("first").alias("artist"), F.col("second").alias("related_artist")),
                             F.struct(F.col("second").alias("artist"), F.col("first").alias("related_artist"))))
    seen = scored.select(both.alias("pair"), "shared_sessions", "similarity").select("pair.*", "shared_sessions", "similarity")
    order = Window.partitionBy("artist").orderBy(F.col("similarity").desc(), "related_artist")
    return seen.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "artist", "position", "related_artist", "shared_sessions", "similarity")


def related_artists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten artists closest to each artist by the sessions they share."""
    return closest_by_sessions(read_log(spark, tables_dir))
