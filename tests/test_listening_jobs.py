"""Jobs over the event log that relate artists, report days and score listeners, on small made-up logs."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.ml import downgrades as D
from strata.operators.windows import latest_at_or_before
from strata.plans import artists as A
from strata.plans import daily_report as R
from strata.plans import listeners as N
from strata.plans.listen_log import read_log
from strata.plans.log_merge import dealt_for_days
from strata.session import fresh_dir
from tests.helpers import assert_same_rows, duck_rows
from tests.test_plans import plan_of

DAY = 86_400_000
CASES = [(A.related_artists, A.RELATED_ARTISTS_SQL), (R.daily_listening_report, R.DAILY_REPORT_SQL),
         (N.listening_after_plan_change, N.PLAYS_AFTER_CHANGE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_job_matches_reference_sql(spark, tables_dir, odd_dir, job, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    found = job(spark, folder)
    assert_same_rows(found, duck_rows(folder, sql), columns=found.columns)


def test_related_artists_with_one_very_long_session(spark):
    rng = random.Random(1)
    sessions = {s: {f"a{rng.randrange(60)}" for _ in range(rng.randrange(1, 9))} for s in range(80)}
    sessions[80] = {f"a{i}" for i in range(90)}
    rows = [(s, a, "NextSong") for s, artists in sessions.items() for a in artists for _ in range(rng.randrange(1, 3))]
    log = spark.createDataFrame(rows + [(None, "a1", "NextSong"), (1, None, "NextSong"), (1, "zz", "Home")],
                                "sessionId long, artist string, page string")
    held = defaultdict(set)
    for s, artists in sessions.items():
        for a in artists:
            held[a].add(s)
    expected = []
    for a in held:
        near = sorted((-len(held[a] & held[b]) / len(held[a] | held[b]), b) for b in held if b != a and held[a] & held[b])
        expected += [(a, i, b, len(held[a] & held[b]), -score) for i, (score, b) in enumerate(near[:10], 1)]
    for part_size in (7, 200):
        assert sorted(map(tuple, A.closest_by_sessions(log, part_size=part_size).collect())) == sorted(expected)
    assert A.closest_by_sessions(log.limit(0)).count() == 0


def test_report_is_the_same_by_single_days_and_at_once(spark, odd_dir):
    log, root = read_log(spark, odd_dir), fresh_dir(spark, "report_test")
    late = log.where(F.col("receivedTs") - F.col("ts") > DAY)
    R.apply_arrivals(log, f"{root}/at_once")
    arrived = F.floor(F.col("receivedTs") / F.lit(DAY))
    days = sorted(r[0] for r in log.select(arrived).distinct().collect())
    step = max(1, len(days) // 4)
    for some in [days[i : i + step] for i in range(0, len(days), step)] + [days[:2]]:
        R.apply_arrivals(log.where(arrived.isin(some)), f"{root}/in_steps")
    assert late.count() > 0
    reports = [spark.read.parquet(f"{root}/{name}/report") for name in ("at_once", "in_steps")]
    assert_same_rows(*reports, columns=reports[0].columns)


def test_report_reduces_events_only_after_dealing_them(spark, tables_dir):
    log = read_log(spark, tables_dir).withColumn("day", F.col("ts") % 3)
    above, *below = plan_of(R.single_events(dealt_for_days(log, "day"), "day")).split("Exchange")
    # An aggregate below the shuffle would hold the events of a whole file split.
    assert len(below) == 1 and "Aggregate" in above and "Aggregate" not in below[0]


def test_latest_value_equals_a_plain_window(spark):
    rng = random.Random(2)
    # One user has nine tenths of the rows; many share a time.
    rows = [("busy" if rng.random() < 0.9 else f"u{rng.randrange(4)}", rng.randrange(5000), rng.choice([None] * 8 + [1, 2]), i)
            for i in range(1500)] + [(None, 5, 1, -1), ("u0", None, 1, -2)]
    df = spark.createDataFrame(rows, "user string, ts long, change int, id long")
    held = F.when(F.col("change").isNotNull(), F.struct("ts", "change"))
    plain = df.withColumn("latest", F.max(held).over(
        Window.partitionBy("user").orderBy("ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    found = latest_at_or_before(df, "user", "ts", "change", "latest", chunk_width=100)
    known = "user is not null and ts is not null"
    assert_same_rows(found.where(known).select("id", "latest.*"), plain.where(known).select("id", "latest.*"))


def test_weekly_estimates_stay_within_their_errors(spark, odd_dir, tables_dir):
    for folder in (odd_dir, tables_dir):
        exact = duck_rows(folder, """
            SELECT CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(ts / 86400000) AS INTEGER)) AS DATE) AS week,
                   count(DISTINCT userId) AS listeners, list(receivedTs - ts ORDER BY receivedTs - ts) AS delays
            FROM listen_log WHERE page = 'NextSong' AND userId <> '' GROUP BY week""")
        found = {r.week: r for r in N.weekly_audience_estimates(spark, folder).collect()}
        assert len(found) == len(exact)
        for week, listeners, delays in exact.itertuples(index=False):
            row = found[week.date()]
            assert abs(row.listeners - listeners) <= 0.05 * listeners
            for q, value in ((0.5, row.delay_median), (0.99, row.delay_p99)):
                low, high = np.searchsorted(delays, value, "left") + 1, np.searchsorted(delays, value, "right")
                near = 0.01 * len(delays) + 1
                assert low <= high and low - near <= q * len(delays) <= high + near


def test_risk_model_minimises_the_stated_loss(spark, tables_dir):
    taught = D.labelled_features(read_log(spark, tables_dir), *D.PERIODS[:3])
    rows = taught.toPandas()
    model = D.risk_pipeline().fit(taught)
    x = np.column_stack([*(np.log1p(rows[c]) for c in D.COUNTS), rows.paid_share])
    spread = x.std(axis=0, ddof=1)
    x = x[:, spread > 0] / spread[spread > 0]
    weights = np.zeros(x.shape[1] + 1)
    ones = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([0.2] * x.shape[1] + [0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-ones @ weights))
        slope = ones.T @ (p - rows.label) / len(x) + penalty @ weights
        weights -= np.linalg.solve((ones * (p * (1 - p))[:, None]).T @ ones / len(x) + penalty, slope)
    found = {r.userId: r.p for r in model.transform(taught).select("userId", D.positive_score().alias("p")).collect()}
    assert 0 < rows.label.sum() < len(rows)
    np.testing.assert_allclose([found[u] for u in rows.userId], 1 / (1 + np.exp(-ones @ weights)), atol=1e-4)


def test_risk_without_any_downgrade_is_zero(spark, tables_dir):
    folder = fresh_dir(spark, "calm_log")
    read_log(spark, tables_dir).where("page <> 'Submit Downgrade'").write.parquet(f"{folder}/listen_log.parquet")
    rows = D.downgrade_risk_scores(spark, folder).collect()
    assert rows and all(r.probability == 0.0 and r.label == 0 for r in rows)


def test_period_reaches_the_scan(spark, tables_dir):
    features = N.user_features(read_log(spark, tables_dir), "2026-10-21", "2026-11-10")
    plan = spark._jvm.PythonSQLUtils.explainString(features._jdf.queryExecution(), "formatted")
    assert "GreaterThanOrEqual(ts,1792540800000)" in plan and "LessThan(ts,1794268800000)" in plan


def bundles_by_subsets(baskets, least):
    owners = defaultdict(set)
    for (customer, _), products in baskets.items():
        for size in range(2, len(products) + 1):
            for some in combinations(sorted(products), size):
                owners[some].add(customer)
    return sorted((list(k), len(v)) for k, v in owners.items() if len(v) >= least)


def test_bundles_match_all_subsets(spark):
    from strata.plans.customers import bundles

    rng = random.Random(7)
    baskets = {(f"c{c}", f"2026-01-{d:02}"): {f"p{rng.randrange(9)}" for _ in range(rng.randrange(1, 7))}
               for c in range(6) for d in range(1, 5)}
    rows = [(c, d, p) for (c, d), products in baskets.items() for p in products for _ in range(2)]
    table = spark.createDataFrame(rows, "customer string, purchase_date string, product string")
    for least in (2, 4):
        expected = bundles_by_subsets(baskets, least)
        assert sorted(map(tuple, bundles(table, least).collect())) == expected and max(len(p) for p, _ in expected) >= (3 if least == 2 else 2)
    assert bundles(table.limit(0)).count() == 0
