"""Hot keys: one user holds a third of a made-up log, one customer a third of all purchases on one day.

The rows are generated for the test: 30,000 events over about eight hours,
every third one from the same user, with a home visit every seventh event.
"""
from pyspark.sql import functions as F

from strata.operators.windows import count_markers_at_or_after, day_gaps, running_by_day
from strata.plans import listen_log as L

HOUR = 3_600_000


def skewed_log(spark):
    ids = spark.range(30_000)
    return ids.select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("u"), (F.col("id") % 500).cast("string")))
        .alias("userId"),
        (F.lit(1_790_000_000_000) + F.col("id") * 1000).alias("ts"),
        (F.col("id") % 50).alias("sessionId"),
        F.col("id").alias("itemInSession"),
        F.when(F.col("id") % 7 == 0, F.lit("Home")).otherwise(F.lit("NextSong")).alias("page"),
    )


def test_hot_user_answer_matches_the_plain_window(spark):
    log = skewed_log(spark)
    chunked = L.mean_plays_between_markers(log, chunk_width=HOUR).first()
    log.createOrReplaceTempView("listen_log")
    plain = spark.sql(L.MEAN_SONGS_BETWEEN_HOME_SQL).first()
    assert chunked["periods"] == plain["periods"]
    assert abs(chunked["mean_songs"] - plain["mean_songs"]) < 1e-12


def test_no_window_group_holds_the_whole_hot_user(spark):
    log = skewed_log(spark)
    hot_rows = log.where(F.col("userId") == "hot").count()
    groups = log.groupBy("userId", F.floor(F.col("ts") / HOUR)).count()
    largest = groups.agg(F.max("count")).first()[0]
    # the row-level window runs per (user, hour): the hot user is spread over every hour
    assert largest <= hot_rows / 4
    tagged = count_markers_at_or_after(log, ["userId"], "ts", (F.col("page") == "Home").cast("int"), "period", HOUR)
    assert tagged.count() == log.count()


def busy_customer(spark):
    """Made-up purchases: every third one by the same customer on the same day."""
    hot = F.col("id") % 3 == 0
    return spark.range(3_000).select(
        F.col("id").alias("purchase_id"),
        F.when(hot & (F.col("id") > 30), F.lit("hot")).otherwise(F.concat(F.lit("c"), (F.col("id") % 7).cast("string"))).alias("customer"),
        F.date_add(F.lit("2026-01-01").cast("date"), F.when(hot, 5).otherwise(F.col("id") % 11).cast("int")).alias("day"),
        F.when(F.col("id") % 13 != 0, F.col("id") * 7919 % 101).alias("price"),
    )


def test_busy_day_cut_into_id_ranges_matches_the_plain_windows(spark):
    rows = busy_customer(spark)
    rows.createOrReplaceTempView("busy_purchases")
    plain = {r["purchase_id"]: r for r in spark.sql("""
        SELECT purchase_id, sum(price) OVER upto AS s, count(price) OVER upto AS n, max(price) OVER upto AS m,
               max(price) OVER (PARTITION BY customer ORDER BY day, purchase_id ROWS 1 PRECEDING) AS last2,
               datediff(day, lag(day) OVER in_order) AS since, datediff(lead(day) OVER in_order, day) AS until
        FROM busy_purchases
        WINDOW upto AS (PARTITION BY customer ORDER BY day RANGE UNBOUNDED PRECEDING),
               in_order AS (PARTITION BY customer ORDER BY day, purchase_id)""").collect()}
    running = running_by_day(rows, "customer", "day", "price", "purchase_id", id_width=100).collect()
    gaps = day_gaps(rows, "customer", "day", "purchase_id").collect()
    assert len(running) == len(gaps) == len(plain) == 3_000
    for r in running:
        p = plain[r["purchase_id"]]
        assert (r["sum_to_date"], r["items_to_date"], r["max_to_date"], r["max_of_last2"]) == (p["s"], p["n"], p["m"], p["last2"])
    for r in gaps:
        assert (r["days_from_last"], r["days_to_next"]) == (plain[r["purchase_id"]]["since"], plain[r["purchase_id"]]["until"])
