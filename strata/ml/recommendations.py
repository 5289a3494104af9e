"""Artists that listeners have not played yet, learned from what all listeners play."""

from __future__ import annotations

import logging

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import MILLIS_PER_DAY
from strata.operators.relational import positions
from strata.plans.listen_log import PLAY, known_user_events, read_log
from strata.session import fresh_dir, stored

log = logging.getLogger(__name__)

TRAINED_UNTIL = 20_767 * MILLIS_PER_DAY  # 2026-11-10
PLAY_KEY = ["userId", "sessionId", "itemInSession", "ts", "artist"]
LISTS = 10


def numbered_plays(plays: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((user, item, userId, artist, n), (item, artist, plays)): how often each user played each artist.

    Both get whole numbers, artists by falling plays."""
    counts = stored(plays.groupBy("userId", "artist").agg(F.count(F.lit(1)).alias("n")), "play_counts")
    users = positions(counts.select("userId").distinct(), [F.col("userId")], "user")
    artists = counts.groupBy("artist").agg(F.sum("n").alias("plays"))
    artists = stored(positions(artists, [F.col("plays").desc(), F.col("artist")], "item"), "artists")
    numbered = counts.join(users, "userId").join(artists.drop("plays"), "artist")
    return stored(numbered.withColumns({"user": F.col("user").cast("int"), "item": F.col("item").cast("int")}), "numbered_plays"), artists


def fit_tastes(counts: DataFrame, path: str) -> ALSModel:
    """Ten numbers for every user and artist, whose products are near 1 for what was played; saved under ``path``.

    A pair weighs one more than its plays, so frequent ones count most."""
    als = ALS(rank=10, implicitPrefs=True, alpha=1.0, regParam=0.3, maxIter=12, seed=5, userCol="user", itemCol="item",
              ratingCol="n", checkpointInterval=-1)
    als.fit(counts.select("user", "item", "n")).write().save(path)
    return ALSModel.load(path)


def unplayed_favourites(model: ALSModel, counts: DataFrame, k: int = LISTS) -> DataFrame:
    """(user, item, score, position): the ``k`` artists with the highest score that a user has not played.

    A user who played p artists needs the k + p best to be sure of k new ones. Users are served in
    bands of similar p, so that the few who played nearly everything don't lengthen all lists."""
    played = stored(counts.groupBy("user").agg(F.collect_set("item").alias("played")), "played")
    most = played.agg(F.max(F.size("played"))).first()[0] or 0
    lists, low = None, 0
    while low < most:
        high = max(50, 8 * low)
        band = played.where((F.size("played") > low) & (F.size("played") <= high))
        best = model.recommendForUserSubset(band.select("user"), k + min(high, most)).join(band, "user")
        fresh = F.slice(F.filter("recommendations", lambda r: ~F.array_contains("played", r["item"])), 1, k)
        found = best.select("user", F.posexplode(fresh).alias("at", "r")).select(
            "user", "r.item", F.col("r.rating").cast("double").alias("score"), (F.col("at") + 1).alias("position"))
        lists, low = found if lists is None else lists.unionByName(found), high
    return lists


def most_played_unplayed(counts: DataFrame, artists: int, k: int = LISTS) -> DataFrame:
    """(user, item): the ``k`` most played artists that a user has not played. Artists are numbered by falling plays."""
    played = counts.groupBy("user").agg(F.collect_set("item").alias("played"))
    first = F.sequence(F.lit(1), F.least(F.size("played") + k, F.lit(artists)))
    return played.select("user", F.explode(F.slice(F.array_except(first, "played"), 1, k)).alias("item"))


def artist_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten new artists for every listener, by a saved model of all plays before 2026-11-10.

    Logs how many later plays the lists meet, beside those met by the most played artists."""
    plays = known_user_events(read_log(spark, tables_dir)).where((F.col("page") == PLAY) & F.col("artist").isNotNull())
    plays = plays.select(*PLAY_KEY).distinct()
    counts, artists = numbered_plays(plays.where(F.col("ts") < TRAINED_UNTIL))
    if counts.isEmpty():
        return spark.createDataFrame([], "userId string, position int, artist string, score double")
    model = fit_tastes(counts, fresh_dir(spark, "artist_model"))
    lists = stored(unplayed_favourites(model, counts), "artist_lists")
    users = counts.select("user", "userId").distinct()
    log.info("later plays met by the lists: %s, by the most played artists: %s",
             *met_later(plays, users, artists, lists, most_played_unplayed(counts, artists.count())))
    return lists.join(users, "user").join(artists, "item").select("userId", "position", "artist", "score")


def met_later(plays: DataFrame, users: DataFrame, artists: DataFrame, *lists: DataFrame) -> list[int]:
    """Plays since the training ended of the artists on each set of lists (user, item)."""
    later = plays.where(F.col("ts") >= TRAINED_UNTIL).groupBy("userId", "artist").agg(F.count(F.lit(1)).alias("n"))
    later = stored(later.join(users, "userId").join(artists, "artist").select("user", "item", "n"), "later_plays")
    return [later.join(found.select("user", "item"), ["user", "item"]).agg(F.sum("n")).first()[0] or 0 for found in lists]
