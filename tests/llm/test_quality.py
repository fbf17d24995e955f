"""The factorisation machine: pair sums against a plain double loop, odd texts, and held-out labels."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from llm.corpus import read_table
from llm.quality import STATISTICS, FactorisationMachine, fit_quality, keep_good, quality_score, score_documents


def test_linear_time_score_equals_all_pairs():
    draw = np.random.default_rng(5)
    features = np.array([1, 4, STATISTICS + 2, STATISTICS + 7, STATISTICS + 9])
    model = FactorisationMachine(features, draw.normal(size=5), draw.normal(size=(5, 3)), 0.25)
    owner, feature = np.array([0, 0, 0, 0, 2, 2]), np.array([1, STATISTICS + 2, STATISTICS + 7, STATISTICS + 8, 4, 3])
    x = np.array([1, 0.5**0.5, 0.5**0.5])
    expected = 0.25 + (model.weights[[0, 2, 3]] * x).sum()
    for i, a in enumerate([0, 2, 3]):
        for j, b in enumerate([0, 2, 3][:i]):
            expected += model.vectors[a] @ model.vectors[b] * x[i] * x[j]
    np.testing.assert_allclose(model.score(owner, feature, 3), [expected, 0.25, 0.25 + model.weights[1]], rtol=1e-6)


def test_odd_rows_and_missing_labels(spark):
    """Null, empty and very long texts, null metadata and a clashing column, made up for the test."""
    texts = [None, "", "plain words " * 5, "LOUD!! WORDS!! " * 5, "x" * 5_000_000, "a b " * 1_500_000]
    docs = spark.createDataFrame([(i, t, None if i % 2 else 9, "kept") for i, t in enumerate(texts)], "doc_id long, text string, n_chars long, score string")
    unlabelled = fit_quality(docs.withColumn("quality", F.lit(None).cast("int")))
    scores = docs.select("doc_id", quality_score(unlabelled, spark, F.col("text"), F.col("n_chars")).alias("p")).collect()
    assert [r["p"] for r in scores] == [0.5] * len(texts)
    assert keep_good(docs, unlabelled).select("doc_id", "score").collect() == docs.select("doc_id", "score").collect()
    assert keep_good(docs, unlabelled, 0.6).collect() == [] == keep_good(docs.limit(0), unlabelled).collect()


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = score_documents(spark, folder).where("held_out").join(read_table(spark, folder, "labels"), "doc_id").groupBy("quality", "predicted").count().collect()
    counts = {(r["quality"], r["predicted"]): r["count"] for r in scored}
    good, poor = counts.get((1, 1), 0) / (counts.get((1, 1), 0) + counts.get((1, 0), 0)), counts.get((0, 0), 0) / (counts.get((0, 0), 0) + counts.get((0, 1), 0))
    assert good >= 0.98 and poor >= 0.85, counts
