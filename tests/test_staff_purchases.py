import pytest
from pyspark.sql import functions as F

from strata.plans import purchases as P
from strata.plans import staff as S
from tests.helpers import assert_same_rows, duck_rows

SQL_CASES = [
    (S.staff_drop_any_missing, S.STAFF_NO_MISSING_SQL),
    (S.staff_drop_empty_rows, S.STAFF_NOT_EMPTY_SQL),
    (S.staff_drop_sparse_rows, S.STAFF_AT_LEAST_FOUR_PRESENT_SQL),
    (S.staff_drop_missing_subset, S.STAFF_WITH_EXPERIENCE_SQL),
    (S.staff_fill_missing, S.STAFF_FILLED_SQL),
    (S.staff_impute_mean, S.STAFF_MEAN_IMPUTED_SQL),
    (S.department_salary_stats, S.DEPARTMENT_SALARY_SQL),
    (S.staff_department_inner_join, S.STAFF_DEPARTMENT_INNER_SQL),
    (S.staff_department_left_join, S.STAFF_DEPARTMENT_LEFT_SQL),
    (S.staff_department_right_join, S.STAFF_DEPARTMENT_RIGHT_SQL),
    (S.staff_department_full_join, S.STAFF_DEPARTMENT_FULL_SQL),
    (S.staff_without_department, S.STAFF_WITHOUT_DEPARTMENT_SQL),
    (S.staff_badge_labels, S.STAFF_BADGE_SQL),
    (P.purchase_date_validation, P.VALID_PURCHASES_SQL),
    (P.customer_running_totals, P.CUSTOMER_RUNNING_TOTALS_SQL),
    (P.purchase_gaps, P.PURCHASE_GAPS_SQL),
    (P.moving_price_stats, P.MOVING_PRICE_STATS_SQL),
    (P.product_revenue_ranks, P.PRODUCT_REVENUE_RANKS_SQL),
    (P.top_products_per_category, P.TOP_PRODUCTS_SQL),
    (P.customer_product_sets, P.CUSTOMER_PRODUCT_SETS_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_matches_reference_sql(spark, tables_dir, odd_dir, job, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    assert_same_rows(job(spark, folder), duck_rows(folder, sql))


def test_salary_regression_matches_closed_form(spark, tables_dir):
    assert_same_rows(S.salary_experience_regression(spark, tables_dir),
                     duck_rows(tables_dir, S.SALARY_REGRESSION_SQL), rel=1e-6)


def test_strict_dates(spark):
    from strata.functions.time import strict_iso_date
    # made-up date strings covering each way a day can be malformed
    days = ["2026-02-28", "2024-02-29", "2026-02-29", "2026-2-28", " 2026-01-01", "2026-01-01 ",
            "2026/01/01", "01-02-2026", "", None, "2026-13-01", "0000-01-01"]
    df = spark.createDataFrame([(d,) for d in days], "day string")
    got = [r[0] for r in df.select(strict_iso_date("day").cast("string")).collect()]
    assert got == ["2026-02-28", "2024-02-29"] + [None] * 10


def test_rows_split_between_typed_and_quarantine(spark, odd_dir):
    df = P.read_purchases(spark, odd_dir)
    valid, bad = P.split_by_date_validity(df)
    assert valid.count() + bad.count() == df.count()


def test_running_mean_rounds_half_up_exactly(spark):
    rows = [(1, "a", "2026-01-01", 1), (2, "a", "2026-01-01", 2), (3, "a", "2026-01-02", None),
            (4, "a", "2026-01-03", 0), (5, "b", "2026-01-05", None)]
    df = spark.createDataFrame(rows, "purchase_id long, customer string, purchase_date string, price long")
    df = df.withColumn("purchase_date", F.to_date("purchase_date"))
    from strata.operators.windows import running_by_day
    out = {r["purchase_id"]: r for r in running_by_day(df, "customer", "purchase_date", "price", "purchase_id").collect()}
    assert out[1]["avg_to_date"] == 1.5 and out[2]["avg_to_date"] == 1.5
    assert out[4]["avg_to_date"] == 1.0 and out[4]["items_to_date"] == 3
    assert out[3]["max_of_last2"] == 2 and out[4]["max_of_last2"] == 0
    assert out[5]["avg_to_date"] is None and out[5]["items_to_date"] == 0 and out[5]["sum_to_date"] is None


def test_append_batch_keeps_every_row(spark, odd_dir):
    df = P.read_purchases(spark, odd_dir)
    valid, bad = P.split_by_date_validity(df)
    out = P.append_by_position(valid, bad.select("purchase_id", "customer", "day", "product", "category", "price"),
                               date_columns=("purchase_date",))
    assert out.count() == df.count()
    assert out.columns == P.TYPED_COLUMNS
    assert out.where(F.col("purchase_date").isNull()).count() == bad.count()
