"""Round trips for the file sources and sinks on small hand-made rows.

The texts below are made up for the tests: they hold separators, quotes,
line breaks, leading and trailing spaces, and empty versus missing values.
"""
import pytest
from pyspark.errors import AnalysisException

from strata.session import fresh_dir
from strata.sources import files as FS

AWKWARD = [
    (1, 'he said "hi"; then left', 0),
    (2, "line one\nline two", 1),
    (3, "", 0),
    (4, None, 1),
    (5, "  padded  ", 0),
    (6, "semi;colon, comma", 1),
]
SCHEMA = "msg_id BIGINT, text STRING, label INT"


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    df = spark.createDataFrame(AWKWARD, SCHEMA)
    FS.write_csv(df, str(tmp_path / "csv"), sep=";")
    back = FS.read_csv(spark, str(tmp_path / "csv"), schema=SCHEMA, sep=";", multiline=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(AWKWARD, key=lambda r: r[0])


def test_csv_to_parquet_refuses_an_existing_target(spark, tmp_path):
    df = spark.createDataFrame([(1, 2, None, "AA", 10, "SFO", 300, 9.0, 60, None)], FS.FLIGHTS_SCHEMA)
    FS.write_csv(df, str(tmp_path / "csv"))
    out = FS.csv_to_parquet(spark, str(tmp_path / "csv"), str(tmp_path / "pq"), FS.FLIGHTS_SCHEMA)
    assert [tuple(r) for r in out.collect()] == [(1, 2, None, "AA", 10, "SFO", 300, 9.0, 60, None)]
    with pytest.raises(AnalysisException):
        FS.csv_to_parquet(spark, str(tmp_path / "csv"), str(tmp_path / "pq"), FS.FLIGHTS_SCHEMA)
    again = FS.csv_to_parquet(spark, str(tmp_path / "csv"), str(tmp_path / "pq"), FS.FLIGHTS_SCHEMA, overwrite=True)
    assert again.count() == 1


def test_json_lines_ingest_sets_malformed_lines_aside(spark, tmp_path):
    lines = [
        '{"a": 1, "b": "x"}',
        '{"a": null, "b": ""}',
        '{"b": "only b", "extra": 5}',
        "not json",
        "[1, 2]",
        "",
        '{"a": 2,',
    ]
    src = tmp_path / "in.jsonl"
    src.write_text("\n".join(lines) + "\n", encoding="utf-8")
    res = FS.ingest_json_lines(spark, str(src), str(tmp_path / "t"), str(tmp_path / "q"), "a BIGINT, b STRING")
    got = sorted((tuple(r) for r in res.table.collect()), key=repr)
    assert got == sorted([(1, "x"), (None, ""), (None, "only b")], key=repr)
    bad = sorted(r["value"] for r in spark.read.text(str(tmp_path / "q")).collect())
    assert bad == sorted(["not json", "[1, 2]", "", '{"a": 2,'])
    assert (res.rows_written, res.rows_quarantined) == (3, 4)


def test_delimited_export_writes_null_as_empty_field(spark, tmp_path):
    df = spark.createDataFrame([(1, None, 13.75), (2, "b", 9.0)], "i INT, s STRING, d DOUBLE")
    lines = sorted(r["line"] for r in FS.export_delimited_lines(df, str(tmp_path / "txt")).collect())
    assert lines == ["1,,13.75", "2,b,9.0"]


def test_capped_collect_refuses_more_than_the_cap(spark):
    df = spark.range(5)
    assert len(FS.collect_capped(df, 5)) == 5
    with pytest.raises(ValueError):
        FS.collect_capped(df, 4)


def test_compaction_keeps_rows(spark, tmp_path):
    df = spark.range(100).repartition(9)
    before, after, out = FS.compact(df, str(tmp_path / "c"), 2)
    assert before == 9 and after <= 2
    assert sorted(r["id"] for r in out.collect()) == list(range(100))


def test_database_credentials_come_from_configuration(spark):
    from strata.sources.jdbc import jdbc_properties
    # made-up credentials set for the test only
    spark.conf.set("spark.strata.jdbc.user", "reader")
    spark.conf.set("spark.strata.jdbc.password", "not-a-real-secret")
    try:
        props = jdbc_properties(spark, driver="org.example.Driver")
        assert props == {"user": "reader", "password": "not-a-real-secret", "driver": "org.example.Driver"}
    finally:
        spark.conf.unset("spark.strata.jdbc.user")
        spark.conf.unset("spark.strata.jdbc.password")
    assert jdbc_properties(spark) == {}


def test_command_line_conversion(spark, tmp_path):
    import os
    import subprocess
    import sys

    df = spark.createDataFrame([(1, 2, 3, "AA", 10, "SFO", 300, 9.5, 60, -4)], FS.FLIGHTS_SCHEMA)
    FS.write_csv(df, str(tmp_path / "csv"))
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    cmd = [sys.executable, "-m", "strata.cli", "flights-csv-to-parquet",
           "--input", str(tmp_path / "csv"), "--output", str(tmp_path / "pq")]
    first = subprocess.run(cmd, cwd=repo, capture_output=True, text=True, timeout=300)
    assert first.returncode == 0 and "wrote 1 rows" in first.stdout
    assert [tuple(r) for r in spark.read.parquet(str(tmp_path / "pq")).collect()] == [
        (1, 2, 3, "AA", 10, "SFO", 300, 9.5, 60, -4)]
    second = subprocess.run(cmd, cwd=repo, capture_output=True, text=True, timeout=300)
    assert second.returncode != 0


def test_json_lines_with_anything_after_the_object_are_set_aside(spark):
    # Lines made up for the test.
    lines = ['{"a":1}', '{"a":3}{"a":4}', '{"a":2} trailing', '  {"a":5}  ', '{"a":6},"b":{"a":7}',
             '{"a":3}} {"a":4}', '{"a":7}}garbage', '{"a":8}] []', '{"a":9}}', '{"a":9}}{']
    source, out = fresh_dir(spark, "json_source"), fresh_dir(spark, "json_out")
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(source)
    result = FS.ingest_json_lines(spark, source, f"{out}/table", f"{out}/bad", "a long")
    assert sorted(r.a for r in result.table.collect()) == [1, 5]
    assert sorted(r.value for r in spark.read.text(f"{out}/bad").collect()) == sorted([lines[1], lines[2], *lines[4:]])


def test_csv_value_that_does_not_parse_fails_the_conversion(spark):
    source = fresh_dir(spark, "bad_csv")
    spark.createDataFrame([("n,t",), ("1,a",), ("x1,b",)], "value string").coalesce(1).write.text(source)
    with pytest.raises(Exception, match="(?i)malformed|parse"):
        FS.csv_to_parquet(spark, source, fresh_dir(spark, "bad_parquet"), "n int, t string")


def test_csv_round_trip_keeps_line_breaks_and_splits_other_files(spark):
    plain = spark.createDataFrame([("a", "x,y"), ("b", ""), ("c", None)], "k string, v string")
    broken = plain.unionAll(spark.createDataFrame([("d", "two\nlines"), ("e", 'a "b"\r\n')], "k string, v string"))
    for rows, whole in ((plain, False), (broken, True)):
        back = FS.csv_round_trip(rows, fresh_dir(spark, "csv_breaks"))
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
        options = back._jdf.queryExecution().analyzed().collectLeaves().head().relation().options()
        assert options.get("multiLine").get() == str(whole).lower()
