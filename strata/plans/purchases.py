"""Jobs over shop ``purchases``: date validation, per-customer history and
product rankings.

One customer can make a large share of all purchases, so per-customer
running, moving and neighbour statistics are computed from per-(customer,
day) aggregates (see :mod:`strata.operators.windows`), never from one window
holding all of that customer's rows.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.time import strict_iso_date
from strata.operators.relational import attach_group_values, rank_columns
from strata.operators.windows import day_gaps, moving_day_stats, running_by_day
from strata.session import fresh_dir, load_table

log = logging.getLogger(__name__)

TYPED_COLUMNS = ["purchase_id", "customer", "purchase_date", "product", "category", "price"]

# Reference SQL: a day is valid when it is 'YYYY-MM-DD' naming a real date.
VALID_DAY_SQL = """
    regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND substr(day, 1, 4) <> '0000'
    AND try_strptime(day, '%Y-%m-%d') IS NOT NULL
"""

VALID_PURCHASES_SQL = f"""
SELECT purchase_id, customer, CAST(day AS DATE) AS purchase_date, product, category, price
FROM purchases WHERE {VALID_DAY_SQL}
"""


def read_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "purchases")


def typed_purchases(df: DataFrame) -> DataFrame:
    """All rows with ``purchase_date`` parsed strictly (NULL when invalid) and
    the raw ``day`` kept."""
    return df.withColumn("purchase_date", strict_iso_date("day"))


def split_by_date_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid typed rows, quarantined rows with their raw day text)."""
    typed = typed_purchases(df)
    valid = typed.where(F.col("purchase_date").isNotNull()).select(*TYPED_COLUMNS)
    quarantined = typed.where(F.col("purchase_date").isNull()).drop("purchase_date")
    return valid, quarantined


def validate_purchase_dates(df: DataFrame, typed_target: str, quarantine_target: str) -> DataFrame:
    """Write valid rows as a typed table and the rest to quarantine; every
    input row lands in exactly one of them. Returns the typed table."""
    valid, quarantined = split_by_date_validity(df)
    valid.write.mode("errorifexists").parquet(typed_target)
    quarantined.write.mode("errorifexists").parquet(quarantine_target)
    spark = df.sparkSession
    table = spark.read.parquet(typed_target)
    log.info("purchase dates: %s valid, %s quarantined",
             table.count(), spark.read.parquet(quarantine_target).count())
    return table


def purchase_date_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases with a real ISO date, typed; the rest go to a quarantine table."""
    root = fresh_dir(spark, "purchase_date_validation")
    return validate_purchase_dates(read_purchases(spark, tables_dir), f"{root}/typed", f"{root}/quarantine")


def valid_distinct_purchases(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid-dated purchases, each purchase once. Repeats are exact copies,
    so a hash-based ``distinct`` over the needed columns removes them with
    map-side de-duplication."""
    valid, _ = split_by_date_validity(df)
    return valid.select(*(columns or TYPED_COLUMNS)).distinct()


def append_by_position(table: DataFrame, batch: DataFrame, date_columns: tuple[str, ...] = ()) -> DataFrame:
    """Append ``batch`` to ``table`` by column position, converting each batch
    column to the table's type and name. ``date_columns`` (table names) are
    parsed strictly from ISO text, NULL when invalid, instead of cast."""
    if len(batch.columns) != len(table.columns):
        raise ValueError("batch and table differ in width")
    converted = []
    for src, field in zip(batch.columns, table.schema.fields):
        c = F.col(f"`{src}`")
        c = strict_iso_date(c) if field.name in date_columns else c.cast(field.dataType)
        converted.append(c.alias(field.name))
    return table.unionAll(batch.select(*converted))


# --------------------------------------------------------------------------
# Customer history

_VALID_DISTINCT = f"""
v AS (SELECT DISTINCT purchase_id, customer, CAST(day AS DATE) AS purchase_date, price
      FROM purchases WHERE {VALID_DAY_SQL})
"""

CUSTOMER_RUNNING_TOTALS_SQL = f"""
WITH {_VALID_DISTINCT}, w AS (
    SELECT purchase_id, customer, purchase_date, price,
           sum(price) OVER (PARTITION BY customer ORDER BY purchase_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
           count(price) OVER (PARTITION BY customer ORDER BY purchase_date
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n,
           max(price) OVER (PARTITION BY customer ORDER BY purchase_date
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mx,
           max(price) OVER (PARTITION BY customer ORDER BY purchase_date, purchase_id
                            ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS m2
    FROM v)
SELECT purchase_id, customer, purchase_date, price,
       CASE WHEN n > 0 THEN sign(s) * CAST((abs(s) * 200 + n) // (n * 2) AS DOUBLE) / 100.0 END AS avg_to_date,
       CAST(s AS BIGINT) AS sum_to_date, mx AS max_to_date, n AS items_to_date, m2 AS max_of_last2
FROM w
"""

PURCHASE_GAPS_SQL = f"""
WITH {_VALID_DISTINCT}
SELECT purchase_id, customer, purchase_date,
       CAST(purchase_date - lag(purchase_date) OVER w AS INTEGER) AS days_from_last,
       CAST(lead(purchase_date) OVER w - purchase_date AS INTEGER) AS days_to_next
FROM v WINDOW w AS (PARTITION BY customer ORDER BY purchase_date, purchase_id)
"""

MOVING_PRICE_STATS_SQL = f"""
WITH {_VALID_DISTINCT}
SELECT purchase_id, customer, purchase_date, price,
       avg(price) OVER (PARTITION BY customer ORDER BY purchase_date
                        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND CURRENT ROW) AS mean_30d,
       stddev_samp(price) OVER (PARTITION BY customer ORDER BY purchase_date
                        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 15 DAYS FOLLOWING) AS stddev_45d
FROM v
"""


def customer_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running mean, sum, maximum and count of each customer's prices to date,
    and the larger price of each purchase and the one before it."""
    v = valid_distinct_purchases(read_purchases(spark, tables_dir), ["purchase_id", "customer", "purchase_date", "price"])
    return running_by_day(v, "customer", "purchase_date", "price", "purchase_id")


def purchase_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since each customer's previous purchase and until the next one."""
    v = valid_distinct_purchases(read_purchases(spark, tables_dir), ["purchase_id", "customer", "purchase_date"])
    return day_gaps(v, "customer", "purchase_date", "purchase_id")


def moving_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price over the past 30 days and price spread from 30 days before
    to 15 days after each purchase, per customer."""
    v = valid_distinct_purchases(read_purchases(spark, tables_dir), ["purchase_id", "customer", "purchase_date", "price"])
    return moving_day_stats(v, "customer", "purchase_date", "price")


# --------------------------------------------------------------------------
# Product rankings and sets

PRODUCT_REVENUE_RANKS_SQL = """
WITH r AS (
    SELECT category, product, sum(price) AS revenue
    FROM (SELECT DISTINCT purchase_id, category, product, price FROM purchases) AS d
    GROUP BY category, product)
SELECT category, product, CAST(revenue AS BIGINT) AS revenue,
       CAST(rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS rank,
       CAST(dense_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS INTEGER) AS dense_rank,
       CAST(ntile(4) OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product ASC) AS INTEGER) AS quartile,
       percent_rank() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST) AS percent_rank
FROM r
"""

TOP_PRODUCTS_SQL = f"""
SELECT category, product, revenue, rank FROM ({PRODUCT_REVENUE_RANKS_SQL}) AS ranked WHERE rank <= 2
"""

CUSTOMER_PRODUCT_SETS_SQL = """
WITH d AS (SELECT DISTINCT purchase_id, customer, product, price FROM purchases WHERE price IS NOT NULL),
p AS (SELECT customer, list_sort(list(DISTINCT price)) AS all_prices FROM d GROUP BY customer)
SELECT d.customer, d.price, list_sort(list(DISTINCT d.product)) AS products, p.all_prices
FROM d JOIN p ON d.customer = p.customer
GROUP BY d.customer, d.price, p.all_prices
"""


def product_revenues(df: DataFrame) -> DataFrame:
    """Revenue (sum of non-NULL prices, each purchase once) per product."""
    once = df.select("purchase_id", "category", "product", "price").distinct()
    return once.groupBy("category", "product").agg(F.sum("price").alias("revenue"))


def product_revenue_ranks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank, dense rank, quartile and percent rank of products by revenue
    within their category (the window runs over products, not purchases)."""
    rev = product_revenues(read_purchases(spark, tables_dir))
    order = [F.col("revenue").desc_nulls_last()]
    ranked = rank_columns(rev, ["category"], order, order + [F.col("product").asc()], 4)
    return ranked.select(
        "category", "product", "revenue", F.col("rank").cast("int"), F.col("dense_rank").cast("int"),
        F.col("quartile").cast("int"), "percent_rank",
    )


def top_products_per_category(spark: SparkSession, tables_dir: str, n: int = 2) -> DataFrame:
    """Products ranked at most ``n`` in their category, ties kept (planned
    with a per-partition group limit ahead of the shuffle)."""
    ranked = product_revenue_ranks(spark, tables_dir)
    return ranked.where(F.col("rank") <= n).select("category", "product", "revenue", "rank")


def customer_product_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (customer, price): the sorted distinct products bought at that
    price and all distinct prices the customer paid. Sets are built by
    grouped aggregation with map-side de-duplication, and their size is
    bounded by distinct products or prices, not by purchases."""
    d = (read_purchases(spark, tables_dir).where(F.col("price").isNotNull())
         .select("purchase_id", "customer", "product", "price").distinct())
    per_price = d.groupBy("customer", "price").agg(F.sort_array(F.collect_set("product")).alias("products"))
    return attach_group_values(per_price, ["customer"], "price", "all_prices")
