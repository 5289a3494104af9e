"""Time expressions over epoch milliseconds and ISO date text.

All of them are plain Catalyst expressions (integer arithmetic, no Python), so
they stay inside whole-stage code generation and do not depend on the session
time zone: an hour or a date of an epoch value is always its UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

MILLIS_PER_HOUR = 3_600_000
MILLIS_PER_DAY = 86_400_000

# Name and body of the SQL function that gives the UTC hour of epoch millis.
HOUR_FUNCTION_NAME = "hour_of_millis"
HOUR_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION {name}(ms BIGINT) RETURNS INT "
    "RETURN CAST(pmod(ms, 86400000L) DIV 3600000L AS INT)"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_from_millis(ms: str | Column) -> Column:
    """UTC hour of day (0-23) of epoch milliseconds; NULL stays NULL."""
    return (F.pmod(_col(ms), F.lit(MILLIS_PER_DAY)) / F.lit(MILLIS_PER_HOUR)).cast("long").cast("int")


def day_number_from_millis(ms: str | Column) -> Column:
    """Days since 1970-01-01 of epoch milliseconds (floor, so negatives work)."""
    c = _col(ms)
    return ((c - F.pmod(c, F.lit(MILLIS_PER_DAY))) / F.lit(MILLIS_PER_DAY)).cast("long").cast("int")


def date_from_millis(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(day_number_from_millis(ms))


def timestamp_from_millis(ms: str | Column) -> Column:
    return F.timestamp_millis(_col(ms))


def register_hour_function(spark: SparkSession, name: str = HOUR_FUNCTION_NAME) -> str:
    """Make ``name(ms)`` callable from SQL in this session.

    It is a SQL-bodied function, so the optimizer inlines it: SQL text that
    calls it plans exactly like the DataFrame expression.
    """
    spark.sql(HOUR_FUNCTION_SQL.format(name=name))
    return name


ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def strict_iso_date(text: str | Column) -> Column:
    """Date of exactly ten-character 'YYYY-MM-DD' text naming a real date, else NULL.

    Other separators or field orders, single-digit fields, surrounding spaces,
    impossible dates (2026-02-30) and year 0000 all give NULL.
    """
    t = _col(text)
    parsed = F.try_to_date(t, "yyyy-MM-dd")
    ok = t.rlike(ISO_DATE_PATTERN) & (F.substring(t, 1, 4) != F.lit("0000"))
    return F.when(ok, parsed)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end`` (dates)."""
    return F.datediff(_col(end), _col(start))


def epoch_seconds_of_date(d: str | Column) -> Column:
    """Epoch seconds at UTC midnight of a date."""
    return F.unix_date(_col(d)).cast("long") * F.lit(86_400)
