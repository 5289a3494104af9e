"""Streaming jobs and the incremental merge on small hand-made logs.

All rows below are made up for the tests: a handful of sessions whose events
are re-sent, arrive late, or lack an event identity.
"""
import os
import uuid

import pytest
from pyspark.sql import functions as F

from strata.plans import log_merge as M
from strata.plans.listen_log import LISTEN_LOG_SCHEMA
from strata.streaming import listen_log as S
from tests.test_plans import plan_of

DAY = 86_400_000
HOUR = 3_600_000
T0 = 1_790_000_000_000  # an arbitrary epoch millisecond in 2026


def row(ts, session, item, page="NextSong", artist="A", received=None, user="u1"):
    return (ts, user, session, item, page, "Logged In", "PUT", 200, "free", artist, "song", 200.0,
            "F", "L", "F", "X", "ua", 1, received if received is not None else ts + 1000)


def write_batch(spark, folder, rows, mtime):
    """Write one arrival file and give it a modification time, so the file
    source reads batches in arrival order."""
    tmp = os.path.join(folder + "_staging", uuid.uuid4().hex)
    spark.createDataFrame(rows, LISTEN_LOG_SCHEMA).coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    for name in os.listdir(tmp):
        if name.endswith(".parquet"):
            target = os.path.join(folder, f"{mtime:06d}-{name}")
            os.rename(os.path.join(tmp, name), target)
            os.utime(target, (1_700_000_000 + mtime, 1_700_000_000 + mtime))


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


BATCH_1 = [row(T0, 1, 0), row(T0 + 10, 1, 1, artist="B"), row(T0 + HOUR, 2, 0, page="Home", artist=None)]
BATCH_2 = [row(T0, 1, 0, received=T0 + DAY),                            # re-sent copy of (1, 0, T0)
           row(T0 + 2 * HOUR, 3, 0, artist="B", received=T0 + 2 * DAY)]
BATCH_3 = [row(T0 + 5, 4, 0, received=T0 + 3 * DAY),                    # late, within the allowance
           row(T0 + 7, 5, 0, received=T0 + 5 * DAY),                    # later than 4 days: ignored hourly
           row(T0 + 3 * HOUR, None, 0, artist="C", received=T0 + 3 * DAY + 4 * HOUR)]


def test_landing_is_exactly_once_across_restarts(spark, work):
    src, table, ckpt = f"{work}/src", f"{work}/table", f"{work}/ckpt"
    write_batch(spark, src, BATCH_1, 1)
    write_batch(spark, src, BATCH_2, 2)
    S.land_log(S.arrivals(spark, src), table, ckpt).awaitTermination()
    assert spark.read.parquet(table).count() == len(BATCH_1) + len(BATCH_2)
    write_batch(spark, src, BATCH_3, 3)
    S.land_log(S.arrivals(spark, src), table, ckpt).awaitTermination()
    S.land_log(S.arrivals(spark, src), table, ckpt).awaitTermination()  # nothing new: no change
    out = spark.read.parquet(table)
    assert out.count() == len(BATCH_1) + len(BATCH_2) + len(BATCH_3)
    assert out.where(F.col("event_date") != F.to_date(F.timestamp_millis("ts"))).count() == 0


def test_hourly_counts_dedupe_and_allowance(spark, work):
    src = f"{work}/src"
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3], start=1):
        write_batch(spark, src, b, i)
    q = S.upsert_sink(S.hourly_play_counts(S.arrivals(spark, src)), f"{work}/sink", f"{work}/ckpt")
    q.awaitTermination()
    got = {r["window_start"]: r["plays"] for r in S.read_upsert_sink(spark, f"{work}/sink", ["window_start"]).collect()}
    # hour T0: (1,0) once, (1,1), (4,0); (5,0) arrived too late; hour +2: (3,0); hour +3: (NULL,0)
    assert sorted(got.values()) == [1, 1, 3]
    q2 = S.upsert_sink(S.hourly_play_counts(S.arrivals(spark, src)), f"{work}/sink", f"{work}/ckpt")
    q2.awaitTermination()
    again = {r["window_start"]: r["plays"] for r in S.read_upsert_sink(spark, f"{work}/sink", ["window_start"]).collect()}
    assert again == got


def test_artist_counts_count_resent_events_once(spark, work):
    src = f"{work}/src"
    for i, b in enumerate([BATCH_1, BATCH_2, BATCH_3], start=1):
        write_batch(spark, src, b, i)
    S.upsert_sink(S.artist_play_counts(S.arrivals(spark, src)), f"{work}/sink", f"{work}/ckpt").awaitTermination()
    got = {r["artist"]: r["plays"] for r in S.read_upsert_sink(spark, f"{work}/sink", ["artist"]).collect()}
    assert got == {"A": 3, "B": 2, "C": 1}


def _brute_force_merge(rows):
    best = {}
    for r in rows:
        if r[2] is None or r[3] is None:
            continue
        key = (r[2], r[3])
        rank = (r[18], r[0], r[4])
        if key not in best or rank > best[key][0]:
            best[key] = (rank, r)
    return sorted(v[1] for v in best.values())


def test_merge_keeps_latest_row_and_is_rerunnable(spark, work):
    rows = BATCH_1 + BATCH_2 + BATCH_3 + [row(T0, 1, 0, page="Thumbs Up", received=T0 + DAY)]
    log = spark.createDataFrame(rows, LISTEN_LOG_SCHEMA)
    expected = _brute_force_merge(rows)
    arrived = F.floor(F.col("receivedTs") / F.lit(DAY))
    days = [r[0] for r in log.select(arrived).distinct().collect()]
    # One day at a time, days again and out of order, then all days at once: always the same table.
    for day in [*days, days[0], days[-1]]:
        M.merge_arrivals(log.where(arrived == day), f"{work}/curated")
    M.merge_arrivals(log, f"{work}/at_once")
    for root in (f"{work}/curated", f"{work}/at_once"):
        assert sorted(tuple(r) for r in M.curated_table(spark, root).select(*log.columns).collect()) == expected
        assert spark.read.parquet(f"{root}/quarantine").count() == 1


def test_merge_shuffles_every_row_once(spark, work):
    log = spark.createDataFrame(BATCH_1 + BATCH_2 + BATCH_3, LISTEN_LOG_SCHEMA)
    M.merge_arrivals(log, f"{work}/curated")
    written = M.winners(M.dealt_for_days(log.withColumn("arrived", F.col("receivedTs") % 3), "arrived"), ["arrived", "slice", *M.EVENT_ID])
    for rows in (M.curated_table(spark, f"{work}/curated"), written):
        above, *below = plan_of(rows).split("Exchange")
        assert len(below) == 1 and "Aggregate" in above and "Aggregate" not in below[0]


def test_arrival_steps_cover_the_log_once(spark):
    log = spark.createDataFrame(BATCH_1 + BATCH_2 + BATCH_3, LISTEN_LOG_SCHEMA)
    steps = list(M.arrival_steps(log, single_days=2))
    assert len(steps) == 3 and sum(s.count() for s in steps) == log.count()
    assert [s.count() for s in M.arrival_steps(log.limit(0))] == [0]


def test_visits_survive_restarts_late_events_and_exact_pauses(spark, work):
    half = HOUR // 2
    first = [row(T0, 1, 0), row(T0 + half, 1, 1), row(T0 + 2 * half - 1, 1, 2, page="Home"), row(T0, 2, 0, user="u2"), row(T0, 3, 0, user="")]
    second = [row(T0, 1, 0, received=T0 + DAY),                                   # sent again
              row(T0 + half - 1, 1, 3, received=T0 + 3 * DAY),                    # late: joins the first two visits
              row(T0 + 1, 9, 0, user="u2", received=T0 + 5 * DAY),                # too late to count
              row(T0 + 9 * DAY, 4, 0, user="u2")]
    for i, rows in enumerate((first, second)):
        write_batch(spark, f"{work}/src", rows, i)
        S.write_visits(S.arrivals(spark, f"{work}/src"), f"{work}/out", f"{work}/ckpt").awaitTermination()
    S.close_log(spark, f"{work}/src")
    S.write_visits(S.arrivals(spark, f"{work}/src"), f"{work}/out", f"{work}/ckpt").awaitTermination()
    S.write_visits(S.arrivals(spark, f"{work}/src"), f"{work}/out", f"{work}/ckpt").awaitTermination()

    def times(df):
        return sorted((r.userId, r.s - T0, r.e - T0, r.events, r.plays) for r in df.select(
            "userId", F.unix_millis("visit_start").alias("s"), F.unix_millis("visit_end").alias("e"), "events", "plays").collect())

    expected = [("u1", 0, 2 * half - 1, 4, 3), ("u2", 0, 0, 1, 1), ("u2", 9 * DAY, 9 * DAY, 1, 1)]
    assert times(spark.read.parquet(f"{work}/out")) == expected
    assert times(S.visits(spark.createDataFrame(first + second, LISTEN_LOG_SCHEMA))) == expected
