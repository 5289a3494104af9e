"""Model evaluation that runs on the cluster and returns only metrics."""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def positive_score(col: str = "probability") -> Column:
    """Second entry of a probability or raw-prediction vector."""
    return vector_to_array(F.col(col))[1]


def roc_auc(df: DataFrame, score: str, label: str) -> float:
    """Exact area under the ROC curve (no binning; equal scores count one
    half). ``score`` is a double column or a vector column whose second entry
    is the positive score. MLlib sorts and sums the curve in parallel; only
    the area comes back."""
    data = df.select(F.col(score), F.col(label).cast("double").alias(label))
    return auc_evaluator(label, score).evaluate(data)


def auc_evaluator(label: str = "label", score: str = "probability") -> BinaryClassificationEvaluator:
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC", numBins=0)


def rmse_evaluator(label: str = "label") -> RegressionEvaluator:
    return RegressionEvaluator(labelCol=label, predictionCol="prediction", metricName="rmse")


def accuracy_of(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """One row: accuracy, error and rows."""
    hit = F.when(F.col(label).cast("double") == F.col(prediction), F.lit(1.0)).otherwise(F.lit(0.0))
    out = df.agg(F.avg(hit).alias("accuracy"), F.count(F.lit(1)).alias("rows"))
    return out.select("accuracy", (F.lit(1.0) - F.col("accuracy")).alias("error"), "rows")


def confusion_matrix(df: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    return df.groupBy(F.col(label).alias("label"), F.col(prediction).alias("prediction")).agg(
        F.count(F.lit(1)).alias("rows")
    )
