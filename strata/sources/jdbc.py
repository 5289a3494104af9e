"""Database tables read in parallel range slices.

Credentials never appear in code: they come from the session configuration
(``spark.strata.jdbc.user`` / ``spark.strata.jdbc.password``) or from the
caller's properties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_properties(spark: SparkSession, driver: str | None = None) -> dict[str, str]:
    props = {}
    for key in ("user", "password"):
        value = spark.conf.get(f"spark.strata.jdbc.{key}", None)
        if value is not None:
            props[key] = value
    if driver:
        props["driver"] = driver
    return props


def read_table_partitioned(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    lower: int,
    upper: int,
    partitions: int,
    properties: dict[str, str] | None = None,
) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel queries, each covering a
    stride of ``column`` between ``lower`` and ``upper`` (rows outside the
    bounds still land in the first or last slice, and NULLs in the first).
    Filters and projections on the result are pushed into the SQL sent."""
    props = dict(jdbc_properties(spark))
    props.update(properties or {})
    return spark.read.jdbc(
        url=url, table=table, column=column, lowerBound=lower, upperBound=upper,
        numPartitions=partitions, properties=props,
    )
