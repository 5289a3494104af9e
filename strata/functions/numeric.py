"""Numeric rules expressed as Catalyst expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_ranges(c: str | Column, edges: Sequence[float], labels: Sequence[int], otherwise: int) -> Column:
    """Label half-open ranges [edges[i], edges[i+1]) with labels[i].

    Values outside every range, including NULL and negatives below the first
    edge, take ``otherwise``. Unlike ``Bucketizer`` there is always a catch-all.
    """
    if len(labels) != len(edges) - 1:
        raise ValueError("need one label per range")
    x = _col(c)
    expr = None
    for lo, hi, label in zip(edges[:-1], edges[1:], labels):
        cond = (x >= F.lit(lo)) & (x < F.lit(hi))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(otherwise))


def guarded_log(c: str | Column) -> Column:
    """Natural log of positive values; zero and negatives pass unchanged (as
    double); NULL stays NULL."""
    x = _col(c).cast("double")
    return F.when(x > 0, F.ln(x)).otherwise(x)


def indicator(condition: Column) -> Column:
    """1 where the condition is true, else 0 (also when it is unknown)."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def share_of_total(c: str | Column, total: Column) -> Column:
    """``c / total``; NULL when either is NULL or the total is 0."""
    return F.try_divide(_col(c).cast("double"), F.when(total != 0, total.cast("double")))
