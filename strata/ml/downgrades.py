"""Who is likely to leave the paid plan: learn from one period who downgrades in the next."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.ml.evaluation import positive_score, roc_auc
from strata.plans.listen_log import DOWNGRADE, known_user_events, read_log
from strata.plans.listeners import user_features, within_days
from strata.session import fresh_dir, stored

log = logging.getLogger(__name__)

# Three periods of twenty days: features come from one, labels from the next.
PERIODS = ["2026-10-01", "2026-10-21", "2026-11-10", "2026-11-30"]
COUNTS = ["events", "sessions", "active_days", "plays", "artists", "thumbs_up", "thumbs_down", "downgrades"]


def labelled_features(events: DataFrame, start: str, middle: str, end: str) -> DataFrame:
    """Features of every user active from ``start`` to ``middle``; ``label`` is 1 if they downgrade before ``end``."""
    later = within_days(known_user_events(events), middle, end).where(F.col("page") == DOWNGRADE)
    leavers = later.select("userId").distinct().withColumn("label", F.lit(1))
    return user_features(events, start, middle).join(leavers, "userId", "left").fillna(0, ["label"])


def risk_pipeline(penalty: float = 0.1) -> Pipeline:
    """Logistic regression on logarithms of counts and the share of paid events.

    It minimises mean log loss plus ``penalty`` times the sum of squared weights of features
    scaled to unit deviation. The solver halves its own penalty and scales features itself;
    constant ones get no weight."""
    logs = ", ".join(f"ln(1 + {c}) AS log_{c}" for c in COUNTS)
    return Pipeline(stages=[
        SQLTransformer(statement=f"SELECT *, {logs} FROM __THIS__"),
        VectorAssembler(inputCols=[*(f"log_{c}" for c in COUNTS), "paid_share"], outputCol="features"),
        LogisticRegression(regParam=2 * penalty, elasticNetParam=0.0, standardization=True, maxIter=500, tol=1e-10),
    ])


def downgrade_risk_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listener's risk of downgrading in the coming period, by a saved model of the period before."""
    events = read_log(spark, tables_dir)
    taught = stored(labelled_features(events, *PERIODS[:3]), "downgrade_training")
    scored = labelled_features(events, *PERIODS[1:])
    labels = [r.label for r in taught.select("label").distinct().collect()]
    if len(labels) < 2:
        # Nothing to tell apart: everyone gets the one outcome seen, 0 where there was none.
        return scored.select("userId", F.lit(float(max(labels, default=0))).alias("probability"), "label")
    path = fresh_dir(spark, "downgrade_model")
    risk_pipeline().fit(taught).write().save(path)
    found = PipelineModel.load(path).transform(scored)
    found = stored(found.select("userId", positive_score("probability").alias("probability"), "label"), "downgrade_risks")
    log.info("area under the ROC curve of downgrade risks: %s", roc_auc(found, "probability", "label"))
    return found
