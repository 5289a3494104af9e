import pytest

from strata.plans import listen_log as L
from strata.plans import listeners as N
from tests.helpers import assert_same_rows, duck_rows

CASES = [
    (N.listener_retention, N.RETENTION_SQL), (N.listener_features, N.LISTENER_FEATURES_SQL),
    (L.listen_log_without_gaps, L.LOG_WITHOUT_GAPS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_job_matches_reference_sql(spark, tables_dir, odd_dir, job, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(job(spark, folder), duck_rows(folder, sql), columns=job(spark, folder).columns)


def test_retention_starts_at_one(spark, tables_dir):
    rows = N.listener_retention(spark, tables_dir).collect()
    assert rows and all(r["retention"] == 1 if r["weeks_later"] == 0 else 0 < r["retention"] <= 1 for r in rows)


def test_filled_log_has_no_gaps(spark, odd_dir):
    filled = L.listen_log_without_gaps(spark, odd_dir)
    assert filled.count() == L.read_log(spark, odd_dir).count() == filled.dropna().count()
