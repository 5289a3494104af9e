import pandas as pd
from pyspark.sql import functions as F

from strata.functions.numeric import bucket_ranges, guarded_log, share_of_total
from strata.operators.cleaning import fill_missing, replace_values
from strata.sources.memory import table_from_pandas, table_from_rows


def test_tables_from_rows_and_pandas(spark):
    t = table_from_rows(spark, [("a", 1), ("b", None)], "k STRING, v INT")
    assert [tuple(r) for r in t.orderBy("k").collect()] == [("a", 1), ("b", None)]
    frame = pd.DataFrame({"x": [1, 2]}, index=[10, 20])
    p = table_from_pandas(spark, frame, "x LONG")
    assert p.columns == ["x"] and sorted(r["x"] for r in p.collect()) == [1, 2]


def test_fill_from_a_column_map_and_replace(spark):
    df = spark.createDataFrame([(None, None, "x"), (1, "s", "y")], "a INT, b STRING, c STRING")
    filled = fill_missing(df, {"a": 7, "b": "z"}).orderBy("c").collect()
    assert (filled[0]["a"], filled[0]["b"]) == (7, "z") and filled[1]["a"] == 1
    recoded = replace_values(df, {"x": "q", "y": "q"}, ["c"]).select("c").distinct().collect()
    assert [r["c"] for r in recoded] == ["q"]


def test_numeric_rules_on_edge_values(spark):
    df = spark.createDataFrame([(v,) for v in [-1, 0, 1, 10, 20, None]], "d INT")
    rows = df.select("d", bucket_ranges("d", [0, 10, 20], [1, 2], 3).alias("band"),
                     guarded_log("d").alias("lg")).collect()
    bands = {r["d"]: r["band"] for r in rows}
    assert bands == {-1: 3, 0: 1, 1: 1, 10: 2, 20: 3, None: 3}
    logs = {r["d"]: r["lg"] for r in rows}
    assert logs[-1] == -1.0 and logs[0] == 0.0 and logs[1] == 0.0 and logs[None] is None
    zero = spark.createDataFrame([(1,), (-1,)], "d INT")
    total = zero.agg(F.sum("d")).scalar()
    assert all(r[0] is None for r in zero.select(share_of_total("d", total)).collect())


def test_set_difference_treats_null_as_a_value(spark):
    from strata.operators.relational import null_safe_except
    a = spark.createDataFrame([("x",), (None,), ("y",), ("y",)], "p STRING")
    b = spark.createDataFrame([("y",), ("z",)], "p STRING")
    assert sorted((r["p"] or "") for r in null_safe_except(a, b).collect()) == ["", "x"]
    c = spark.createDataFrame([(None,)], "p STRING")
    assert [r["p"] for r in null_safe_except(a, c).collect() if r["p"] is None] == []


def test_group_values_use_the_full_key_list(spark):
    from strata.operators.relational import attach_group_values
    # two customers share a price; values must not leak between them
    rows = [("a", 10, "p1"), ("a", 10, "p2"), ("b", 10, "p3"), ("a", 5, "p1"), ("a", 5, "p1")]
    df = spark.createDataFrame(rows, "customer STRING, price INT, product STRING")
    sets = attach_group_values(df, ["customer", "price"], "product", "products")
    got = {(r["customer"], r["price"]): r["products"] for r in sets.collect()}
    assert got == {("a", 10): ["p1", "p2"], ("b", 10): ["p3"], ("a", 5): ["p1"]}
    lists = attach_group_values(df, ["customer"], "price", "prices", distinct=False)
    assert {r["customer"]: r["prices"] for r in lists.collect()} == {"a": [5, 5, 10, 10], "b": [10]}
    assert sets.count() == df.count()


def test_time_helpers_are_utc_and_exact(spark):
    from strata.functions.time import (
        date_from_millis, days_between, epoch_seconds_of_date, hour_from_millis, timestamp_from_millis,
    )
    # 2026-03-01 23:59:59.999 UTC, one millisecond before midnight, and a moment before 1970
    ms = [1_772_409_599_999, 1_772_409_600_000, -1]
    df = spark.createDataFrame([(m,) for m in ms], "ms BIGINT")
    rows = df.select(
        hour_from_millis("ms").alias("h"), date_from_millis("ms").cast("string").alias("d"),
        epoch_seconds_of_date(date_from_millis("ms")).alias("s"), timestamp_from_millis("ms").alias("t"),
    ).collect()
    assert [r["h"] for r in rows] == [23, 0, 23]
    assert [r["d"] for r in rows] == ["2026-03-01", "2026-03-02", "1969-12-31"]
    assert [r["s"] for r in rows] == [1_772_323_200, 1_772_409_600, -86_400]
    gaps = spark.createDataFrame([("2026-03-01", "2026-02-27")], "a STRING, b STRING").select(
        days_between(F.to_date("a"), F.to_date("b")).alias("n"), days_between(F.to_date("b"), F.to_date("a")).alias("m"))
    assert tuple(gaps.first()) == (2, -2)


def test_fill_and_drop_follow_type_and_threshold_rules(spark):
    from strata.operators.cleaning import drop_missing
    df = spark.createDataFrame([(None, None, None), (1, None, "x"), (None, None, None)], "a INT, b STRING, c STRING")
    filled = fill_missing(df, "z", subset=["a", "b"]).collect()
    assert all(r["a"] is None or r["a"] == 1 for r in filled) and all(r["b"] == "z" for r in filled)
    # thresh decides alone: how="all" would keep the second row either way, thresh=3 drops every row
    assert drop_missing(df, how="all", thresh=3).count() == 0
    assert drop_missing(df, how="any", thresh=2).count() == 1
