"""Text quality by naive Bayes support vectors.

The features of a text are its byte n-grams, present or not. Each is scaled by how much
more often good texts have it than bad ones (the log-count ratio of the two classes), and a
linear hinge-loss model is fitted on the scaled features by dual coordinate descent.
The model learns from a bounded number of labelled rows, chosen by a hash of their ids, so no text is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.batches import annotate, text_slices
from strata.llm.shingles import text_buffers
from strata.session import fresh_dir

NGRAM_BYTES = 4
FEATURE_BITS = 17
FEATURES = 1 << FEATURE_BITS


@dataclass(frozen=True)
class QualityModel:
    """Score of a text: ``1 / (1 + exp(-(slope * margin + offset)))``, the margin being the mean weight of its features."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float


class _Features:
    """Distinct hashed n-grams of one text after another."""

    def __init__(self) -> None:
        self._last = np.zeros(FEATURES, np.int64)

    def __call__(self, data: np.ndarray) -> np.ndarray:
        if len(data) < NGRAM_BYTES:
            data = np.concatenate([data, np.zeros(NGRAM_BYTES - len(data), np.uint8)]) if len(data) else data
        if not len(data):
            return np.empty(0, np.int64)
        n = len(data) - NGRAM_BYTES + 1
        grams = np.zeros(n, np.uint32)
        for k in range(NGRAM_BYTES):
            grams |= data[k : k + n].astype(np.uint32) << np.uint32(8 * k)
        slots = (grams * np.uint32(2654435761)) >> np.uint32(32 - FEATURE_BITS)
        places = np.arange(n)
        self._last[slots] = places
        return slots[self._last[slots] == places].astype(np.int64)


def _each_text(texts: pa.Array) -> Iterator[np.ndarray]:
    data, offsets = text_buffers(texts)
    for a, b in zip(offsets[:-1], offsets[1:], strict=True):
        yield data[a:b]


def _descend(rows: list[np.ndarray], labels: np.ndarray, ratios: np.ndarray, epochs: int, cost: float,
             ) -> tuple[np.ndarray, float]:
    """Dual coordinate descent for the hinge loss over scaled indicators of unit length."""
    weights, bias = np.zeros(FEATURES), 0.0
    duals = np.zeros(len(rows))
    scales = np.array([1 / np.sqrt(max(1, len(r))) for r in rows])
    norms = np.array([s * s * (ratios[r] ** 2).sum() + 1 for r, s in zip(rows, scales, strict=True)])
    # The rarer class weighs more, so that both count the same in all.
    costs = cost * np.where(labels > 0, 0.5 / max((labels > 0).mean(), 1e-9), 0.5 / max((labels < 0).mean(), 1e-9))
    random = np.random.Generator(np.random.PCG64(11))
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            row, y = rows[i], labels[i]
            gradient = y * (scales[i] * weights[row] @ ratios[row] + bias) - 1
            new = min(max(duals[i] - gradient / norms[i], 0.0), costs[i])
            if new != duals[i]:
                weights[row] += (new - duals[i]) * y * scales[i] * ratios[row]
                bias += (new - duals[i]) * y
                duals[i] = new
    return weights * ratios, bias


def _calibrated(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the margins, by Newton's method with soft labels."""
    wanted = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    at = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(slope, x.T @ (wanted - p) - 1e-6 * at)
        at = at + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return max(float(at[0]), 1e-6), float(at[1])


def _fit(counts: np.ndarray, totals: np.ndarray, rows: list[np.ndarray], good: np.ndarray, epochs: int, cost: float,
         ) -> QualityModel:
    share = (counts + 1) / (totals + 2)[:, None]
    ratios = np.log(share[1] / share[0])
    if good.all() or not good.any():
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 1.0, 20.0 if good.any() else -20.0 if len(good) else 0.0)
    # A fifth of the sample stays out of the descent: it sets the curve from margin to score.
    apart = np.arange(len(rows)) % 5 == 0
    if len(set(good[apart])) < 2 or len(set(good[~apart])) < 2:
        apart[:] = False
    seen = np.flatnonzero(~apart)
    weights, bias = _descend([rows[i] for i in seen], np.where(good[seen], 1.0, -1.0), ratios, epochs, cost)
    held = np.flatnonzero(apart) if apart.any() else seen
    margins = np.array([weights[rows[i]].sum() / np.sqrt(max(1, len(rows[i]))) + bias for i in held])
    return QualityModel(weights.astype(np.float32), float(bias), *_calibrated(margins, good[held]))


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
    taught_rows: int = 200_000, sample_rows: int = 8_000, epochs: int = 6, cost: float = 1.0,
) -> QualityModel:
    """Learn from the texts of ``docs`` that ``labels`` marks 1 (good) or 0 (bad).

    Class counts of the n-grams come from all labelled rows, or from about ``taught_rows`` of them where there are
    more. At most ``sample_rows`` of those take part in the descent, in one task. Both samples are the rows with
    the lowest hashes of their ids. Rows without an id or a label are not used; repeated labels count once.
    Without any labels every text scores 0.5; with one class, all texts score as that class.
    """
    spark = docs.sparkSession
    marked = (labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("good"))
              .where("id is not null and good in (0, 1)").distinct().withColumn("place", F.xxhash64("id")))
    hashes = (1 << 64) - 1
    highest = min(hashes, hashes * taught_rows // max(1, marked.count())) - (1 << 63)
    taught = marked.where(F.col("place") <= F.lit(highest))
    last = taught.select("place").orderBy("place").limit(sample_rows).agg(F.max("place")).first()[0]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    # About taught_rows short rows, however many labels there are: small enough to send to every executor.
    learned = texts.join(F.broadcast(taught), "id").select("text", "good", (F.col("place") <= F.lit(last)).alias("chosen"), "place")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts, totals = _Features(), np.zeros((2, FEATURES), np.int64), np.zeros(2, np.int64)
        names = ["feature", "bad", "good", "place", "ngrams"]
        for batch in batches:
            good, chosen, places = (batch.column(i).to_pylist() for i in (1, 2, 3))
            out: tuple[list, list, list] = ([], [], [])
            for a, b in text_slices(batch.column(0)):
                for i, data in enumerate(_each_text(batch.column(0).slice(a, b - a)), a):
                    own = features(data)
                    counts[good[i], own] += 1
                    totals[good[i]] += 1
                    if chosen[i]:
                        for column, value in zip(out, (good[i], places[i], own.astype(np.int32).tobytes()), strict=True):
                            column.append(value)
            none = pa.nulls(len(out[0]), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [none, none, pa.array(out[0], pa.int64()), pa.array(out[1], pa.int64()), pa.array(out[2], pa.binary())],
                names=names)
        found = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(found, -1)), pa.array(np.append(counts[0, found], totals[0])),
             pa.array(np.append(counts[1, found], totals[1])), pa.nulls(len(found) + 1, pa.int64()),
             pa.nulls(len(found) + 1, pa.binary())], names=names)

    folder = fresh_dir(spark, "quality_features")
    learned.mapInArrow(gather, "feature long, bad long, good long, place long, ngrams binary").write.parquet(folder)
    gathered = spark.read.parquet(folder)
    counted = (gathered.where("feature is not null").groupBy("feature")
               .agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
               .select("feature", "bad", "good", F.lit(None).cast("long").alias("place"),
                       F.lit(None).cast("binary").alias("ngrams")))
    sample = gathered.where("feature is null")

    def fit(table: pa.Table) -> pa.Table:
        known = table.filter(pc.is_valid(table["feature"]))
        at = known["feature"].to_numpy()
        both = np.stack([known["bad"].to_numpy(), known["good"].to_numpy()])
        counts, totals = np.zeros((2, FEATURES)), both[:, at == -1].sum(axis=1)
        counts[:, at[at >= 0]] = both[:, at >= 0]
        rows = table.filter(pc.is_null(table["feature"])).sort_by("place")
        ngrams = [np.frombuffer(x, np.int32) for x in rows["ngrams"].to_pylist()]
        model = _fit(counts, totals, ngrams, rows["good"].to_numpy() == 1, epochs, cost)
        return pa.table({"weights": pa.array([model.weights.tobytes()], pa.binary()), "bias": [model.bias],
                         "slope": [model.slope], "offset": [model.offset]})

    # One group of bounded size: at most sample_rows texts and one row for each hashed n-gram.
    row = (sample.unionByName(counted).groupBy(F.lit(0).alias("all"))
           .applyInArrow(fit, "weights binary, bias double, slope double, offset double").first())
    if row is None:
        return QualityModel(np.zeros(FEATURES, np.float32), 0.0, 1.0, 0.0)
    return QualityModel(np.frombuffer(row["weights"], np.float32), row["bias"], row["slope"], row["offset"])


def score_quality(
    docs: DataFrame, model: QualityModel, text_col: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """(doc, score) for every row: the chance, from 0 to 1, that its whole text is good.

    A null or empty text has no n-grams and scores what the model's bias says.
    """

    def make():
        features = _Features()

        def score(texts: pa.Array) -> pa.Array:
            margins = np.empty(len(texts))
            for i, data in enumerate(_each_text(texts)):
                own = features(data)
                margins[i] = model.weights[own].sum(dtype=np.float64) / np.sqrt(max(1, len(own))) + model.bias
            return pa.array(1 / (1 + np.exp(-np.clip(model.slope * margins + model.offset, -500, 500))))

        return score

    return annotate(docs, text_col, make, "double", keep).withColumnRenamed("result", "score")
