"""Feature preparation for MLlib pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, StringIndexerModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import blank_punctuation_and_digits, lower_words


def as_vector(c: str | Column) -> Column:
    """Dense MLlib vector from an array<double> column."""
    return array_to_vector(F.col(c) if isinstance(c, str) else c)


def fit_frequency_indexer(train: DataFrame, columns: Sequence[str], suffix: str = "_raw") -> StringIndexerModel:
    """Index each column by falling frequency on the training rows (ties by
    value); values unseen at fit time get the extra index k."""
    return StringIndexer(
        inputCols=list(columns), outputCols=[f"{c}{suffix}" for c in columns],
        handleInvalid="keep", stringOrderType="frequencyDesc",
    ).fit(train)


def one_hot_stages(indexer: StringIndexerModel, columns: Sequence[str], suffix: str = "_raw") -> list:
    """Stages after a fitted indexer that one-hot encode each column dropping
    its last (least frequent) category; unseen values share the last
    category's all-zero encoding, so no slot depends on data never seen."""
    clamps = ", ".join(
        f"least({c}{suffix}, {len(labels) - 1}D) AS {c}_idx" for c, labels in zip(columns, indexer.labelsArray)
    )
    return [
        indexer,
        SQLTransformer(statement=f"SELECT *, {clamps} FROM __THIS__"),
        OneHotEncoder(inputCols=[f"{c}_idx" for c in columns], outputCols=[f"{c}_vec" for c in columns],
                      dropLast=True),
    ]


def index_stages(indexer: StringIndexerModel, columns: Sequence[str], suffix: str = "_raw") -> list:
    """Stages that expose frequency indexes as ``<col>_idx`` (unseen values
    get index k)."""
    renames = ", ".join(f"{c}{suffix} AS {c}_idx" for c in columns)
    return [indexer, SQLTransformer(statement=f"SELECT *, {renames} FROM __THIS__")]


class MessageWords(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: clean a text column (punctuation and digits blanked,
    spaces merged) and split it into lower-case words at each whitespace
    character, dropping trailing empty words. Runs as Spark SQL expressions;
    saved and loaded with the rest of a pipeline.

    NULL text gives no words (an empty array) so that later JVM stages never
    see a NULL, whatever order Spark evaluates filters in."""

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "words"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        text = blank_punctuation_and_digits(F.col(self.getInputCol()))
        words = F.coalesce(lower_words(text), F.array().cast("array<string>"))
        return dataset.withColumn(self.getOutputCol(), words)
