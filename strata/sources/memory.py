"""Small tables built in the driver, such as lookups and parameter grids.

These are for data whose size is fixed by the caller (a hand-made lookup, a
list of grid points), never for data that grows with the input.
"""

from __future__ import annotations

from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession


def table_from_rows(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    """A table from tuples under a DDL schema such as ``"page STRING, n INT"``."""
    return spark.createDataFrame(list(rows), ddl)


def table_from_pandas(spark: SparkSession, frame: pd.DataFrame, ddl: str | None = None) -> DataFrame:
    """A table from a pandas frame (Arrow transfer); the index is dropped."""
    frame = frame.reset_index(drop=True)
    return spark.createDataFrame(frame, ddl) if ddl else spark.createDataFrame(frame)
