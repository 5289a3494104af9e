"""Survival classifiers over the passenger feature table.

The feature table is built and persisted once; its vector form is cached and
shared by every model fitted in the same job.
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier, GBTClassifier, LinearSVC, LogisticRegression, NaiveBayes, RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.ml.evaluation import accuracy_of, positive_score
from strata.ml.features import as_vector
from strata.plans.passengers import read_passengers, write_features
from strata.session import fresh_dir

MODEL_SEED = 11
MODEL_NAMES = ["logistic_regression", "decision_tree", "random_forest", "boosted_trees", "naive_bayes", "linear_svm"]


def classifier(name: str):
    """The estimator for each model name, with its fixed settings."""
    if name == "logistic_regression":
        return LogisticRegression(maxIter=100, regParam=0.0, threshold=0.5)
    if name == "decision_tree":
        return DecisionTreeClassifier(impurity="gini", maxDepth=5, maxBins=32, seed=MODEL_SEED)
    if name == "random_forest":
        return RandomForestClassifier(numTrees=20, maxDepth=5, impurity="gini", seed=MODEL_SEED)
    if name == "boosted_trees":
        return GBTClassifier(maxIter=20, stepSize=0.1, maxDepth=5, lossType="logistic", seed=MODEL_SEED)
    if name == "naive_bayes":
        return NaiveBayes(modelType="multinomial", smoothing=1.0)
    if name == "linear_svm":
        return LinearSVC(maxIter=100, regParam=0.0)
    raise ValueError(f"unknown model {name}")


def model_rows(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(train, test) vectors: rows with complete features, test being
    PassengerId % 5 = 4. Both are cached for the fits that follow."""
    rows = features.where(F.col("features").isNotNull()).select(
        "PassengerId", "Survived", F.col("Survived").cast("double").alias("label"),
        as_vector("features").alias("features"),
    )
    train = rows.where(F.col("PassengerId") % 5 != 4).cache()
    test = rows.where(F.col("PassengerId") % 5 == 4).cache()
    return train, test


def feature_rows(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    features = write_features(read_passengers(spark, tables_dir), fresh_dir(spark, "survival_features"))
    return model_rows(features)


def predictions(name: str, train: DataFrame, test: DataFrame) -> DataFrame:
    """Held-out predictions of one model: PassengerId, Survived, the survival
    probability (a signed margin ``score`` for the SVM) and the prediction."""
    scored = classifier(name).fit(train).transform(test)
    if name == "linear_svm":
        return scored.select("PassengerId", "Survived", positive_score("rawPrediction").alias("score"), "prediction")
    return scored.select("PassengerId", "Survived", positive_score("probability").alias("probability"), "prediction")


def survival_predictions(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    train, test = feature_rows(spark, tables_dir)
    return predictions(name, train, test)


def survival_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out survival probabilities and predictions of logistic regression."""
    return survival_predictions(spark, tables_dir, "logistic_regression")


def survival_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out survival predictions of a depth-5 Gini tree (leaf survivor share)."""
    return survival_predictions(spark, tables_dir, "decision_tree")


def survival_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out survival predictions of a seeded 20-tree random forest."""
    return survival_predictions(spark, tables_dir, "random_forest")


def survival_boosted_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out survival predictions of 20 rounds of gradient-boosted trees."""
    return survival_predictions(spark, tables_dir, "boosted_trees")


def survival_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out survival posteriors of multinomial naive Bayes (smoothing 1)."""
    return survival_predictions(spark, tables_dir, "naive_bayes")


def survival_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out margins and predictions of a linear SVM trained on hinge loss."""
    return survival_predictions(spark, tables_dir, "linear_svm")


def compare_survival_classifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy and error of the six classifiers, all fitted on the same
    persisted feature table."""
    train, test = feature_rows(spark, tables_dir)
    parts = []
    for name in MODEL_NAMES:
        acc = accuracy_of(predictions(name, train, test), "Survived")
        parts.append(acc.select(F.lit(name).alias("model"), "accuracy", "error", F.col("rows").alias("test_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()  # six one-row metric tables, evaluated once
    train.unpersist()
    test.unpersist()
    return spark.createDataFrame(rows, out.schema)
