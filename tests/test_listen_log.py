import pytest
from pyspark.sql import functions as F

from strata.plans import listen_log as L
from tests.helpers import assert_same_rows, duck_rows

SQL_CASES = [
    (L.distinct_pages, L.PAGE_EVENTS_SQL, True),
    (L.hourly_plays, L.PLAYS_PER_HOUR_SQL, True),
    (L.unvisited_pages, L.UNVISITED_PAGES_SQL, False),
    (L.female_user_count, L.FEMALE_USERS_SQL, False),
    (L.top_artist_plays, L.TOP_ARTIST_SQL, False),
    (L.top_artists, L.TOP_ARTISTS_SQL, True),
    (L.mean_songs_between_home, L.MEAN_SONGS_BETWEEN_HOME_SQL, False),
    (L.mean_songs_between_home_rows, L.MEAN_SONGS_BETWEEN_HOME_ROWS_SQL, False),
    (L.page_category_lookup, L.PAGE_CATEGORY_COUNTS_SQL, False),
    (L.level_page_pivot, L.LEVEL_PAGE_PIVOT_SQL, False),
    (L.downgrade_phases, L.DOWNGRADE_PHASES_SQL, False),
    (L.valid_listen_events, L.VALID_EVENTS_SQL, False),
    (L.user_phase_timeline, L.USER_PHASE_TIMELINE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_matches_reference_sql(spark, tables_dir, odd_dir, job, sql, ordered, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), ordered=ordered)


@pytest.mark.parametrize("df_job,sql_job", [
    (L.hourly_plays, L.hourly_plays_sql),
    (L.unvisited_pages, L.unvisited_pages_sql),
    (L.female_user_count, L.female_user_count_sql),
    (L.top_artist_plays, L.top_artist_plays_sql),
    (L.mean_songs_between_home, L.mean_songs_between_home_sql),
    (L.mean_songs_between_home_rows, L.mean_songs_between_home_rows_sql),
])
def test_dataframe_and_sql_agree(spark, odd_dir, df_job, sql_job):
    assert_same_rows(df_job(spark, odd_dir), sql_job(spark, odd_dir))


def _events(spark, rows):
    schema = "userId STRING, ts BIGINT, sessionId BIGINT, itemInSession BIGINT, page STRING"
    return spark.createDataFrame(rows, schema)


def test_tied_home_visits_share_a_period_only_by_time(spark):
    rows = [
        ("1", 10, 1, 0, "NextSong"), ("1", 20, 1, 1, "Home"), ("1", 20, 1, 2, "NextSong"),
        ("1", 30, 1, 3, "Home"), ("1", 40, 1, 4, "NextSong"),
        ("2", 10, 2, 0, "Home"),
        ("3", 10, 3, 0, "NextSong"), ("3", 15, 3, 1, "Logout"),
        (None, 5, None, 0, "NextSong"), ("", 5, 9, 0, "NextSong"),
    ]
    df = _events(spark, rows)
    by_time = L.mean_plays_between_markers(df).collect()[0]
    # user 1: periods 2 -> {10, 20} two plays, 0 -> {40} one play; users 3, NULL and "" one each
    assert by_time["periods"] == 5 and by_time["mean_songs"] == pytest.approx(6 / 5)
    by_row = L.mean_plays_between_markers(df, by_row=True).collect()[0]
    # ordering (ts desc, item desc): the play at ts 20 (item 2) precedes the home at ts 20 (item 1)
    assert by_row["periods"] == 6 and by_row["mean_songs"] == pytest.approx(1.0)


@pytest.mark.parametrize("width", [1, 7, 10_000])
def test_chunk_width_never_changes_the_answer(spark, odd_dir, width):
    df = L.read_log(spark, odd_dir)
    base = L.mean_plays_between_markers(df, chunk_width=86_400_000 * 365)
    assert_same_rows(L.mean_plays_between_markers(df, chunk_width=width * 60_000), base)
    phases = L.tag_phases(df, chunk_width=width * 60_000)
    ref = L.tag_phases(df, chunk_width=86_400_000 * 365)
    assert_same_rows(phases, ref)


def test_capped_export_refuses_large_results(spark, tables_dir):
    rows = L.capped_hourly_export(spark, tables_dir).collect()
    assert [r["hour"] for r in rows] == sorted(r["hour"] for r in rows)
    with pytest.raises(ValueError):
        L.capped_hourly_export(spark, tables_dir, cap=3)


def test_user_timeline_is_in_time_order(spark, tables_dir):
    rows = L.user_timeline(spark, tables_dir).collect()
    keys = [(r["ts"], r["sessionId"], r["itemInSession"]) for r in rows]
    assert keys == sorted(keys) and all(r["userId"] == "7" for r in rows)
    expected = duck_rows(tables_dir, "SELECT count(*) AS n FROM listen_log WHERE userId = '7'")
    assert len(rows) == int(expected["n"][0])


def test_approximate_listeners_within_tolerance(spark, tables_dir):
    approx = {r["day"]: r["listeners"] for r in L.approx_daily_listeners(spark, tables_dir).collect()}
    exact = duck_rows(tables_dir, """
        SELECT CAST(to_timestamp(ts / 1000) AS DATE) AS day, count(DISTINCT userId) AS n FROM listen_log
        WHERE page = 'NextSong' AND userId IS NOT NULL AND userId <> '' GROUP BY 1""")
    assert len(approx) == len(exact)
    for day, n in zip(exact["day"], exact["n"]):
        assert abs(approx[day.date() if hasattr(day, "date") else day] - n) <= 0.1 * n


def test_session_quantiles_within_rank_bound(spark, tables_dir):
    sizes = sorted(duck_rows(tables_dir, """
        SELECT count(*) AS n FROM listen_log WHERE sessionId IS NOT NULL GROUP BY sessionId""")["n"].tolist())
    n = len(sizes)
    for r in L.approx_session_length_quantiles(spark, tables_dir).collect():
        lo = sum(1 for s in sizes if s < r["events"])
        hi = sum(1 for s in sizes if s <= r["events"])
        target = r["q"] * n
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_profile_covers_every_column(spark, tables_dir):
    prof = {r["column_name"]: r for r in L.listen_log_profile(spark, tables_dir).collect()}
    assert len(prof) == 19
    exp = duck_rows(tables_dir, """
        SELECT count(*) AS rows, count(length) AS present, avg(length) AS mean, stddev_samp(length) AS sd,
               min(userId) AS mn, max(userId) AS mx FROM listen_log""").iloc[0]
    assert prof["length"]["present"] == exp["present"]
    assert prof["length"]["mean"] == pytest.approx(exp["mean"])
    assert prof["length"]["stddev"] == pytest.approx(exp["sd"])
    assert prof["userId"]["min_text"] == exp["mn"] and prof["userId"]["max_text"] == exp["mx"]
    assert prof["userId"]["mean"] is None


def test_hour_function_is_callable_from_sql(spark):
    from strata.functions.time import register_hour_function
    name = register_hour_function(spark)
    got = spark.sql(f"SELECT {name}(CAST(id AS BIGINT) * 3600000 + 5) AS h FROM range(30)").agg(F.max("h")).first()[0]
    assert got == 23


def test_sql_answers_equal_job_answers(spark, tables_dir):
    out = L.listen_log_sql_views(spark, tables_dir)
    assert_same_rows(out, duck_rows(tables_dir, L.SQL_VIEW_ANSWERS_SQL))
    assert out.where(~F.col("sql_value").eqNullSafe(F.col("job_value"))).count() == 0


def test_user_functions_see_the_stored_values(spark, odd_dir):
    assert_same_rows(L.listen_log_user_functions(spark, odd_dir), duck_rows(odd_dir, L.USER_FUNCTIONS_SQL))
