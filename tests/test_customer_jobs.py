import pytest

from strata.plans import customers as C
from strata.plans import staff as S
from tests.helpers import assert_same_rows, duck_rows

CASES = [(C.customer_monthly_statements, C.MONTHLY_STATEMENTS_SQL), (C.customer_value_groups, C.VALUE_GROUPS_SQL),
         (C.category_daily_revenue, C.DAILY_REVENUE_SQL), (S.pay_plan_costs, S.PAY_PLAN_COSTS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tables", "odd"])
def test_job_matches_reference_sql(spark, tables_dir, odd_dir, job, sql, which):
    folder = tables_dir if which == "tables" else odd_dir
    found = job(spark, folder)
    assert_same_rows(found, duck_rows(folder, sql), columns=found.columns)


def test_statements_hold_every_purchase_of_a_busy_customer(spark):
    # Made-up purchases: one customer makes a third of them.
    rows = [(i, "busy" if i % 3 == 0 else f"c{i % 50}", f"p{i % 7}", None if i % 11 == 0 else i % 40, f"2026-{1 + i % 5:02}-{1 + i % 28:02}")
            for i in range(3000)]
    table = spark.createDataFrame(rows, "purchase_id long, customer string, product string, price long, day string")
    found = C.monthly_statements(table.withColumn("purchase_date", table.day.cast("date"))).collect()
    assert sorted(i.purchase_id for r in found for i in r["items"]) == list(range(3000))
    assert all([(i.purchase_date, i.purchase_id) for i in r["items"]] == sorted((i.purchase_date, i.purchase_id) for i in r["items"])
               for r in found)
    busy = sorted((r.month, r.spent, r.spent_to_date) for r in found if r.customer == "busy")
    assert len(busy) == 5 and sum(b[1] for b in busy) == busy[-1][2]


def test_group_sizes_differ_by_at_most_one(spark):
    for customers in (1, 3, 6, 11):
        table = spark.createDataFrame([(f"c{i:02}", None, i % 3) for i in range(customers)], "customer string, purchase_date date, price long")
        sizes = [r["count"] for r in C.value_groups(table).groupBy("value_group").count().orderBy("value_group").collect()]
        assert sum(sizes) == customers and max(sizes) - min(sizes) <= 1 and sizes == sorted(sizes, reverse=True)
