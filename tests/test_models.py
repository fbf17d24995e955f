"""Model tests: the logistic fit is the penalised minimiser, the forest learns,
splits are complete and stratified, and saved models score identically."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnwise.operators import evaluation, modeling
from churnwise.plans import model_queries, training
from churnwise.sources.schemas import MODEL_FEATURES


@pytest.fixture(scope="module")
def fitted(spark, data_root):
    return model_queries.fitted(spark, os.path.join(data_root, "sf0.01"))


def _newton(x, y, c=1.0, iters=50):
    """Minimise 0.5|w|^2 + C * sum(logloss) with an unpenalised intercept."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1.0 / (1.0 + np.exp(-xa @ w))
        grad = c * xa.T @ (p - y) + reg @ w
        hess = c * (xa.T * (p * (1 - p))) @ xa + reg
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.max(np.abs(step)) < 1e-12:
            break
    return w


def test_logistic_matches_direct_solve(spark, fitted):
    build, trained = fitted
    scaled, _ = training.model_matrix(build.features)
    train_ids = trained.split.where("split = 'train'").select("customer_id")
    rows = scaled.join(train_ids, "customer_id").select("churn", *MODEL_FEATURES).toPandas()
    x = rows[MODEL_FEATURES].to_numpy(dtype=float)
    y = rows["churn"].to_numpy(dtype=float)
    expected = _newton(x, y)
    got = np.array([c for _, c in modeling.logistic_coefficients(trained.models["logistic_regression"])])
    close = np.abs(got - expected) <= np.maximum(1e-4, 1e-3 * np.abs(expected))
    assert close.all(), list(zip(["intercept", *MODEL_FEATURES], got, expected))


def test_forest_learns_the_label(fitted):
    _, trained = fitted
    scored = modeling.positive_probability(trained.models["random_forest"], trained.test)
    assert evaluation.roc_auc(scored) > 0.65


def test_probabilities_are_probabilities(fitted):
    _, trained = fitted
    preds = training.holdout_predictions(trained)
    bad = preds.where((F.col("probability") < 0) | (F.col("probability") > 1)).count()
    assert bad == 0
    assert preds.where((F.col("probability") > 0.5) != (F.col("prediction") == 1)).count() == 0


def test_split_is_complete_disjoint_and_stratified(fitted):
    build, trained = fitted
    split = trained.split
    assert split.count() == build.features.count() == split.select("customer_id").distinct().count()
    for label, n in split.groupBy("churn").count().collect():
        test = split.where((F.col("churn") == label) & (F.col("split") == "test")).count()
        assert test == int(np.floor(0.2 * n + 0.5))


def test_split_ignores_partitioning(spark, fitted):
    build, trained = fitted
    again = modeling.stratified_split(build.features.select("customer_id", "churn").repartition(7))
    a = {r.customer_id: r.split for r in trained.split.collect()}
    b = {r.customer_id: r.split for r in again.collect()}
    assert a == b


def test_saved_models_score_identically_and_subset_equals_full(spark, fitted, scratch):
    build, trained = fitted
    rows = training.comparison_rows(trained)
    training.save_artifacts(spark, scratch, trained, training.pick_best(rows)[0], build.dictionary)
    saved = training.load_artifacts(spark.newSession(), scratch)
    for name in modeling.MODEL_NAMES:
        before = modeling.positive_probability(trained.models[name], trained.test).select("customer_id", "probability")
        after = modeling.positive_probability(saved.models[name], trained.test).select(
            "customer_id", F.col("probability").alias("after")
        )
        assert before.join(after, "customer_id").where("probability <> after").count() == 0
    full = training.score(build.features, saved).collect()
    some = [r.customer_id for r in full[:5]]
    subset = {r.customer_id: r.churn_probability for r in training.score(build.features, saved, some).collect()}
    assert subset == {r.customer_id: r.churn_probability for r in full if r.customer_id in subset}
    assert len(subset) == 5


def test_scaler_can_be_fitted_on_training_rows_only(spark, fitted):
    build, trained = fitted
    train_only = training.train_models(build.features, num_trees=5, max_depth=3, fit_scaler_on="train")
    train_ids = trained.split.where("split = 'train'").select("customer_id")
    matrix = modeling.select_model_features(build.features).join(train_ids, "customer_id", "left_semi")
    expected = modeling.fit_scaler(matrix)
    assert train_only.scaler.means["income"] == pytest.approx(expected.means["income"])
    assert train_only.scaler.means["income"] != pytest.approx(trained.scaler.means["income"])


def test_scores_follow_a_new_delivery(spark, small_dir, scratch):
    """The models saved for a folder are not used once its transactions have changed."""
    import shutil

    from churnwise.plans import model_registry

    for name in model_registry.TRAINED_ON:
        shutil.copyfile(os.path.join(small_dir, f"{name}.parquet"), f"{scratch}/{name}.parquet")
    model_registry.remember(spark, scratch, "models", "features")
    assert model_registry.recall(spark, scratch).models == "models"
    spark.read.parquet(f"{scratch}/support_tickets.parquet").limit(3).toPandas().to_parquet(f"{scratch}/support_tickets.parquet")
    assert model_registry.recall(spark, scratch) is None


def test_a_forest_on_millions_of_rows_grows_in_few_tasks(spark, monkeypatch):
    tasks = []
    monkeypatch.setattr(training.modeling, "fit_pipeline", lambda rows, estimator: tasks.append(rows.rdd.getNumPartitions()))
    train = spark.createDataFrame([("C1", 1)], "customer_id string, churn long")
    for rows in (10_000, 4_800_000, 50_000_000):
        training.fit_models(train, rows)
    assert tasks[1::2] == [11, 24, 100]
