"""Whiten embeddings with exact integer statistics.

Vectors are read as integers, a fixed number of steps to the unit. Their cross-products come from
bits: every dimension is shifted to start at 0, its binary digits are packed across rows into
machine words, and the number of ones that two digits share, weighted by their places, adds up to
the exact sum of products. Only these sums, one for each pair of dimensions, reach the driver;
they are centred as integers, so the covariance has no rounding error before its eigenvectors are
taken.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEPS = 256
SUMS = "i int, j int, total decimal(38,0)"
WHITENED = "deviation decimal(38,0), whitened array<double>"


def usable(vector: Column) -> Column:
    """Whether a vector is there, has entries, and holds only finite ones."""
    entry_ok = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.coalesce(vector.isNotNull() & (F.size(vector) > 0) & entry_ok, F.lit(False))


def in_steps(vector: Column, steps: int = STEPS) -> Column:
    """Entries as whole steps, rounded down."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * steps))


def shared_ones(rows: np.ndarray) -> tuple[list[list[int]], list[int]]:
    """Exact sums of products of every two columns of an integer matrix, and the columns' sums."""
    n, width = rows.shape
    least = rows.min(axis=0)
    shifted = (rows - least).astype(np.uint64)
    digits = [max(1, int(top).bit_length()) for top in shifted.max(axis=0)]
    planes = np.zeros((sum(digits), -(-n // 64) * 8), np.uint8)
    column, place = np.repeat(np.arange(width), digits), np.concatenate([np.arange(d) for d in digits])
    for k, (c, p) in enumerate(zip(column.tolist(), place.tolist(), strict=True)):
        packed = np.packbits((shifted[:, c] >> np.uint64(p) & np.uint64(1)).astype(np.uint8))
        planes[k, : len(packed)] = packed
    words = planes.view(np.uint64)
    # counts[i, j, s]: ones shared by digits of columns i and j whose places add up to s.
    counts = np.zeros((width, width, 2 * max(digits)), np.int64)
    for k in range(len(words)):
        ones = np.bitwise_count(words[k] & words).sum(axis=1, dtype=np.int64)
        np.add.at(counts, (column[k], column, place[k] + place), ones)
    weights = np.array([1 << s for s in range(counts.shape[2])], object)
    used = [s for s in range(counts.shape[2]) if counts[:, :, s].any()]
    products = (counts[:, :, used].astype(object) * weights[used]).sum(axis=2) if used else np.zeros((width, width), object)
    shift = least.astype(object)
    above = np.array([sum(int(v) << int(p) for v, p in zip(np.bitwise_count(words[column == c]).sum(axis=1, dtype=np.int64),
                                                         place[column == c], strict=True)) for c in range(width)], object)
    # Undo the shift: (u + a)(v + b) = uv + av + bu + ab.
    total = products + np.outer(shift, above) + np.outer(above, shift) + n * np.outer(shift, shift)
    return total.tolist(), (above + n * shift).tolist()


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Upper triangle of the cross-products; sums stand in row -1 and the number of rows at (-1, -1)."""
    n, products, sums = 0, None, None
    for batch in batches:
        if not len(batch):
            continue
        found, totals = shared_ones(_matrix(batch.column(0)))
        if products is not None and len(totals) != len(sums):
            raise ValueError("vectors of different lengths have no common covariance")
        products = np.array(found, object) + (0 if products is None else products)
        sums = np.array(totals, object) + (0 if sums is None else sums)
        n += len(batch)
    if n:
        i, j = np.triu_indices(len(sums))
        values = [n, *sums.tolist(), *products[i, j].tolist()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1] * (1 + len(sums)) + i.tolist(), pa.int32()), pa.array([-1, *range(len(sums)), *j.tolist()], pa.int32()),
             pa.array([Decimal(v) for v in values], pa.decimal128(38, 0))], names=["i", "j", "total"])


def _matrix(vectors: pa.Array) -> np.ndarray:
    lengths = np.diff(vectors.offsets.to_numpy())
    if (lengths != lengths[0]).any():
        raise ValueError("vectors of different lengths have no common covariance")
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass(frozen=True)
class Whitening:
    """``rows`` distinct vectors with ``sums``; unit ``axes`` (columns) by falling ``variances``.

    ``identity_error`` is the largest deviation of the whitened covariance from the identity.
    """

    rows: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, vector_col: str, components: int) -> Whitening | None:
    """Fit on every distinct vector of whole numbers once; None without any.

    Components without variance are left out, so there may be fewer than asked for.
    """
    distinct = vectors.select(F.col(f"`{vector_col}`").alias("x")).distinct()
    found = distinct.mapInArrow(_sums, SUMS).groupBy("i", "j").agg(F.sum("total").alias("total"), F.count("*")).collect()
    totals = {(r.i, r.j): int(r.total) for r in found}
    if not totals:
        return None
    n, width = totals[-1, -1], max(r.j for r in found) + 1
    sums = [totals[-1, j] for j in range(width)]
    covariance = np.empty((width, width))
    for i in range(width):
        for j in range(i, width):
            covariance[i, j] = covariance[j, i] = (n * totals[i, j] - sums[i] * sums[j]) / (n * n)
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1], axes[:, ::-1]
    kept = np.flatnonzero(variances > max(variances[0], 0) * width * np.finfo(float).eps)[:components]
    variances, axes = variances[kept], axes[:, kept]
    scaled = axes / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(kept))).max(initial=0.0)
    return Whitening(n, tuple(sums), axes, variances, variances / np.trace(covariance), float(error))


def whiten(vectors: DataFrame, model: Whitening, vector_col: str) -> DataFrame:
    """(doc, deviation, whitened) for every row: ``doc`` is the whole input row.

    ``deviation`` is the squared distance from the mean, times the squared number of distinct
    vectors, exact; ``whitened`` holds a value for each component.
    """
    held = vectors.select(F.struct(*[F.col(f"`{c}`") for c in vectors.columns]).alias("doc"),
                          F.col(f"`{vector_col}`").alias("x"))
    sums = np.array(model.sums, object)
    mean = np.array([s / model.rows for s in model.sums])
    scaled = model.axes / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            x = _matrix(batch.column(1))
            largest = model.rows * max(abs(int(x.min())), abs(int(x.max()))) + max(map(abs, model.sums))
            exact = np.int64 if largest * largest * x.shape[1] < 1 << 63 else object
            apart = x.astype(exact) * model.rows - sums.astype(exact)
            deviation = (apart * apart).sum(axis=1).tolist()
            values = (x - mean) @ scaled
            ends = np.arange(len(x) + 1, dtype=np.int32) * values.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([Decimal(d) for d in deviation], pa.decimal128(38, 0)),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))], names=["doc", "deviation", "whitened"])

    return held.mapInArrow(run, f"doc {held.schema['doc'].dataType.simpleString()}, {WHITENED}")
