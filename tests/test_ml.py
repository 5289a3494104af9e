import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.ml import survival as SV


@pytest.fixture(scope="module")
def sf01(tables_dir):
    return os.path.join(os.path.dirname(tables_dir), "sf0.01")


@pytest.fixture(scope="module")
def survival_rows(spark, sf01):
    return SV.feature_rows(spark, sf01)


def _majority_share(test):
    pos = test.agg(F.avg("label")).first()[0]
    return max(pos, 1 - pos)


@pytest.mark.parametrize("name,margin", [
    ("logistic_regression", 0.05), ("decision_tree", 0.05), ("random_forest", 0.05), ("boosted_trees", 0.05),
    ("linear_svm", 0.0),
])
def test_survival_models_beat_the_majority(survival_rows, name, margin):
    train, test = survival_rows
    pred = SV.predictions(name, train, test)
    acc = pred.agg(F.avg((F.col("Survived").cast("double") == F.col("prediction")).cast("double"))).first()[0]
    assert acc >= _majority_share(test) + margin
    assert pred.count() == test.count()


def test_naive_bayes_matches_closed_form(survival_rows):
    train, test = survival_rows
    tr = train.select("label", "features").toPandas()
    x = np.stack(tr["features"].map(lambda v: v.toArray()))
    y = tr["label"].to_numpy()
    log_prior = np.log(np.array([(y == c).sum() + 1.0 for c in (0, 1)]) / (len(y) + 2.0))
    sums = np.stack([x[y == c].sum(axis=0) for c in (0, 1)])
    theta = np.log((sums + 1.0) / (sums.sum(axis=1, keepdims=True) + x.shape[1]))
    te = test.select("PassengerId", "features").toPandas()
    xt = np.stack(te["features"].map(lambda v: v.toArray()))
    logits = xt @ theta.T + log_prior
    post = np.exp(logits[:, 1] - np.logaddexp(logits[:, 0], logits[:, 1]))
    got = SV.predictions("naive_bayes", train, test).toPandas().set_index("PassengerId").loc[te["PassengerId"]]
    assert np.allclose(got["probability"].to_numpy(), post, atol=1e-9)
    assert (got["prediction"].to_numpy() == (post > 0.5).astype(float)).all()


def test_compare_classifiers_lists_six_models(spark, sf01):
    rows = SV.compare_survival_classifiers(spark, sf01).collect()
    assert sorted(r["model"] for r in rows) == sorted(SV.MODEL_NAMES)
    assert all(0 <= r["accuracy"] <= 1 and abs(r["error"] - (1 - r["accuracy"])) < 1e-12 for r in rows)
