"""Jobs about shop customers: statements, value groups, bundles, and revenue series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.time import epoch_seconds_of_date
from strata.operators.pairs import pairs_within
from strata.operators.relational import near_equal_group, ordered_lists, positions
from strata.plans.purchases import VALID_DAY_SQL, read_purchases, valid_distinct_purchases
from strata.session import stored

_VALID = f"""
v AS (SELECT DISTINCT purchase_id, customer, CAST(day AS DATE) AS purchase_date, product, category, price
      FROM purchases WHERE {VALID_DAY_SQL})
"""

MONTHLY_STATEMENTS_SQL = f"""
WITH {_VALID}, m AS (
    SELECT customer, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
           list(struct_pack(purchase_id := purchase_id, purchase_date := purchase_date, product := product, price := price)
                ORDER BY purchase_date, purchase_id) AS items,
           CAST(coalesce(sum(price), 0) AS BIGINT) AS spent
    FROM v GROUP BY ALL)
SELECT *, CAST(sum(spent) OVER (PARTITION BY customer ORDER BY month) AS BIGINT) AS spent_to_date FROM m
"""


def monthly_statements(purchases: DataFrame) -> DataFrame:
    """Every customer's purchases of each month in order, with the month's total and the total to date."""
    rows = purchases.withColumn("month", F.trunc("purchase_date", "month").cast("date"))
    listed = ordered_lists(rows, ["customer", "month"], ["purchase_date", "purchase_id"],
                           ["purchase_id", "purchase_date", "product", "price"], "items")
    prices = F.transform("items", lambda i: F.coalesce(i["price"], F.lit(0)))
    spent = F.aggregate(prices, F.lit(0).cast("long"), lambda a, b: a + b)
    # The window holds a customer's months, not purchases.
    to_date = Window.partitionBy("customer").orderBy("month")
    return listed.withColumn("spent", spent).withColumn("spent_to_date", F.sum("spent").over(to_date))


def customer_monthly_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A statement for every customer and month: all purchases in order, spent that month and to date."""
    return monthly_statements(valid_distinct_purchases(
        read_purchases(spark, tables_dir), ["purchase_id", "customer", "purchase_date", "product", "price"]))


VALUE_GROUPS_SQL = f"""
WITH {_VALID}, c AS (
    SELECT customer, max(purchase_date) AS last_purchase, count(*) AS purchases, CAST(coalesce(sum(price), 0) AS BIGINT) AS spent
    FROM v GROUP BY customer)
SELECT *, CAST(ntile(4) OVER (ORDER BY last_purchase DESC, customer) AS INTEGER) AS recency_group,
       CAST(ntile(4) OVER (ORDER BY purchases DESC, customer) AS INTEGER) AS frequency_group,
       CAST(ntile(4) OVER (ORDER BY spent DESC, customer) AS INTEGER) AS value_group
FROM c
"""


def value_groups(purchases: DataFrame, groups: int = 4) -> DataFrame:
    """Customers in near-equal groups by latest purchase, number of purchases and money spent, best first."""
    found = stored(purchases.groupBy("customer").agg(
        F.max("purchase_date").alias("last_purchase"), F.count(F.lit(1)).alias("purchases"),
        F.coalesce(F.sum("price"), F.lit(0)).alias("spent")), "customer_values")
    customers = found.count()
    for measure, name in [("last_purchase", "recency_group"), ("purchases", "frequency_group"), ("spent", "value_group")]:
        placed = positions(found, [F.col(measure).desc(), F.col("customer")], name)
        found = placed.withColumn(name, near_equal_group(F.col(name), customers, groups))
    return found


def customer_value_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer's group from 1 (best) to 4 by recency, frequency and value."""
    return value_groups(valid_distinct_purchases(read_purchases(spark, tables_dir),
                                                 ["purchase_id", "customer", "purchase_date", "price"]))


def bundles(purchases: DataFrame, min_customers: int = 2) -> DataFrame:
    """Every set of products that enough customers have each had whole in a basket of one day.

    Sets grow by one product at a time. A larger set extends one that is common enough by a
    product that follows its last and is common enough together with it, so only what can still
    be common is looked at. The loop ends with the largest common set."""
    basket = ["customer", "purchase_date"]

    def common(sets: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """(common sets with their customers, the baskets that hold one)."""
        sets = stored(sets, name)
        counted = sets.select("products", "customer").distinct().groupBy("products").agg(F.count(F.lit(1)).alias("customers"))
        counted = stored(counted.where(F.col("customers") >= min_customers), f"common_{name}")
        return counted, stored(sets.join(counted.select("products"), "products", "left_semi"), f"held_{name}")

    pairs = pairs_within(purchases, basket, "product").select(*basket, F.array("first", "second").alias("products"))
    found, held = common(pairs, "pairs")
    steps = held.select(*basket, F.get("products", F.lit(0)).alias("last"), F.get("products", F.lit(1)).alias("next"))
    result = found
    while not held.isEmpty():
        larger = (held.withColumn("last", F.element_at("products", -1)).join(steps, [*basket, "last"])
                  .select(*basket, F.array_append("products", F.col("next")).alias("products")))
        found, held = common(larger, "sets")
        result = result.unionByName(found)
    return result


def products_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sets of products that at least two customers bought together on one day."""
    return bundles(valid_distinct_purchases(read_purchases(spark, tables_dir), ["customer", "purchase_date", "product"]))


DAILY_REVENUE_SQL = f"""
WITH {_VALID}, d AS (SELECT unnest(generate_series(min(purchase_date), max(purchase_date), INTERVAL 1 DAY))::DATE AS day FROM v),
s AS (SELECT category, purchase_date, count(*) AS purchases, coalesce(sum(price), 0) AS revenue FROM v GROUP BY ALL),
g AS (SELECT c.category, d.day, coalesce(s.purchases, 0) AS purchases, CAST(coalesce(s.revenue, 0) AS BIGINT) AS revenue
      FROM (SELECT DISTINCT category FROM v) AS c CROSS JOIN d
      LEFT JOIN s ON s.category = c.category AND s.purchase_date = d.day)
SELECT category, day, CAST(epoch(day) AS BIGINT) AS unix_time, purchases, revenue,
       avg(revenue) OVER (PARTITION BY category ORDER BY day ROWS BETWEEN 30 PRECEDING AND CURRENT ROW) AS mean_30d
FROM g
"""


def daily_revenue(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Purchases and revenue of each category on every day of the series, with the mean over the ``days`` before and the day."""
    sold = stored(purchases.groupBy("category", F.col("purchase_date").alias("day")).agg(
        F.count(F.lit(1)).alias("purchases"), F.coalesce(F.sum("price"), F.lit(0)).alias("revenue")), "daily_revenue")
    first, last = (sold.agg(f("day").alias("day")).scalar() for f in (F.min, F.max))
    empty = sold.select("category").distinct().select("category", F.explode(F.sequence(first, last)).alias("day"))
    series = sold.unionByName(empty.select("*", F.lit(0).cast("long").alias("purchases"), F.lit(0).cast("long").alias("revenue")))
    series = series.groupBy("category", "day").agg(F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue"))
    recent = Window.partitionBy("category").orderBy("day").rowsBetween(-days, Window.currentRow)
    return series.select("category", "day", epoch_seconds_of_date("day").alias("unix_time"), "purchases", "revenue",
                         F.avg("revenue").over(recent).alias(f"mean_{days}d"))


def category_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily revenue of each category without missing days, with a 30-day moving average."""
    return daily_revenue(valid_distinct_purchases(read_purchases(spark, tables_dir),
                                                  ["purchase_id", "purchase_date", "category", "price"]))
