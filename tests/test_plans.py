"""Physical-plan checks: filters reach the scan, columns are pruned, no Python
runs in SQL-only jobs, no window gathers a whole table into one task, and
profiles read the table once."""
import re

import pytest

from strata.plans import flights as FL
from strata.plans import listen_log as LL
from strata.plans import passengers as PS
from strata.plans import purchases as PU
from strata.plans import staff as ST


def plan_of(df) -> str:
    df.collect()  # the final plan of adaptive execution is known only then
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


SQL_ONLY_JOBS = [
    LL.mean_songs_between_home, LL.mean_songs_between_home_rows, LL.downgrade_phases, LL.hourly_plays,
    LL.unvisited_pages, LL.page_category_lookup, LL.level_page_pivot, LL.listen_log_profile,
    PU.customer_running_totals, PU.purchase_gaps, PU.moving_price_stats, PU.product_revenue_ranks,
    PU.customer_product_sets, FL.carrier_dow_delay_pivot, FL.carrier_one_hot, FL.flights_delay_enrich,
    PS.passenger_features, ST.staff_department_full_join,
]


@pytest.mark.parametrize("job", SQL_ONLY_JOBS, ids=[j.__name__ for j in SQL_ONLY_JOBS])
def test_no_python_and_no_unpartitioned_window(spark, tables_dir, job):
    plan = plan_of(job(spark, tables_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    for line in plan.splitlines():
        if re.search(r"\bWindow \[", line):
            # operator output ends with ", [partition keys], [order keys]"
            assert not re.search(r"\], \[\], \[", line), f"unpartitioned window: {line[:200]}"


def test_flagship_reads_three_columns_and_pushes_the_page_filter(spark, tables_dir):
    plan = plan_of(LL.mean_songs_between_home(spark, tables_dir))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans
    for s in scans:
        assert "ReadSchema: struct<ts:bigint,userId:string,page:string>" in s
        assert "PushedFilters: [In(page, [Home,NextSong])]" in s


def test_range_filter_is_pushed_into_the_scan(spark, tables_dir):
    plan = plan_of(FL.flight_range_filters(spark, tables_dir))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    assert "PushedFilters: [IsNotNull(delay), Or(And(LessThanOrEqual(mon,6),LessThanOrEqual(dom,5))" in scan


def test_null_profile_is_one_scan(spark, tables_dir):
    plan = plan_of(PS.passenger_null_profile(spark, tables_dir))
    assert plan.count("FileScan parquet") == 1


def test_hot_user_windows_are_split_by_time_chunk(spark, tables_dir):
    plan = plan_of(LL.mean_songs_between_home(spark, tables_dir))
    windows = [line for line in plan.splitlines() if re.search(r"\bWindow \[", line)]
    # the row-level window is partitioned by (user, chunk), never by user alone
    assert any("__chunk" in w.split("], [")[-2] for w in windows)


def test_passengers_are_not_shuffled_for_their_features(spark, tables_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # less than the passengers, more than their groups
    try:
        df = PS.build_features(PS.read_passengers(spark, tables_dir))
        df.collect()
        plans = df._jdf.queryExecution().executedPlan().toString()  # the first plan and the final one
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in plans
    assert "SortMergeJoin" not in plans and "ShuffledHashJoin" not in plans
