"""Toxicity scores from a sparse linear model over word n-grams and skip-grams.

The model is a logistic regression trained with FTRL-proximal: every feature
has its own learning rate, and an L1 penalty keeps all weights at zero but
those of telling words, so the whole model is small enough to broadcast.
A feature is a word, two adjacent words, or two words with one between them,
hashed; it counts once per text however often it occurs.

Null and empty texts get the score of a text without telling words. Every
input row gives one output row with all its columns.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table
from llm.hashing import MARKS, WORD_BASE, Words, mix, pieces

FEATURE_BITS = 20
#: The model is fitted on about so many labelled texts at most, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
THRESHOLD = 0.7
ALPHA, BETA, L1, L2 = 1.0, 1.0, 16.0, 0.1
#: Toxic texts are rare, so each counts as several.
TOXIC_WEIGHT = 3
PASSES = 8
BIAS = 0  # the feature that every text has


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text, feature) pairs of a batch, repeats included."""
    words = Words(texts, lower=True, separators=MARKS)
    h, owner = words.hashes, np.repeat(np.arange(len(texts)), np.diff(words.first))
    out = [(owner, mix(h))]
    for gap in (1, 2):
        if len(h) > gap:
            same = owner[gap:] == owner[:-gap]
            out.append((owner[gap:][same], mix(h[:-gap] * WORD_BASE + h[gap:] + np.uint64(gap))[same]))
    features = np.concatenate([f for _, f in out]) >> np.uint64(64 - FEATURE_BITS)
    return np.concatenate([o for o, _ in out]), np.maximum(features, 1).astype(np.int64)


def distinct_pairs(owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.unique(owner << FEATURE_BITS | feature)
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


def feature_lists(texts: pa.Array) -> pa.Array:
    """Each text's distinct features as little-endian 32-bit integers."""
    out = []
    for _, piece in pieces(texts):
        owner, feature = distinct_pairs(*text_features(piece))
        cuts = np.searchsorted(owner, np.arange(len(piece) + 1))
        out += [feature[a:b].astype("<i4").tobytes() for a, b in zip(cuts[:-1], cuts[1:])]
    return pa.array(out, pa.binary())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def follow_regularised_leader(examples: list[tuple[np.ndarray, int]]) -> np.ndarray:
    """Weights after PASSES over (features, label) examples, in the order given."""
    z, n = np.zeros(1 << FEATURE_BITS), np.zeros(1 << FEATURE_BITS)

    def weights(z: np.ndarray, n: np.ndarray, l1: np.ndarray | float) -> np.ndarray:
        return np.where(np.abs(z) <= l1, 0, (np.sign(z) * l1 - z) / ((BETA + np.sqrt(n)) / ALPHA + L2))

    for _ in range(PASSES):
        for features, label in examples:
            own_z, own_n = z[features], n[features]
            penalty = np.where(features == BIAS, 0, L1)
            w = weights(own_z, own_n, penalty)
            g = (sigmoid(w.sum()) - label) * (TOXIC_WEIGHT if label else 1)
            rate = (np.sqrt(own_n + g * g) - np.sqrt(own_n)) / ALPHA
            z[features] = own_z + g - rate * w
            n[features] = own_n + g * g
    out = weights(z, n, L1)
    out[BIAS] = weights(z[:1], n[:1], 0)[0]
    return out


def fit_toxicity(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit on rows of (doc_id, text, toxic); rows without a label are left out.

    A bounded sample is chosen by a hash of doc_id; one task takes it in hash
    order. Without any labelled row all weights are zero.
    """
    known = labelled.where(F.col("toxic").isNotNull())
    share = min(1.0, training_rows / max(1, known.select("toxic").count()))
    place = F.xxhash64("doc_id")
    sample = known.where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20))
    examples = sample.select(place.alias("place"), F.col("toxic").cast("int").alias("toxic"), F.arrow_udf(feature_lists, "binary")(F.col("text")).alias("features"))

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"place": [], "toxic": [], "features": []}), *frames]).sort_values(["place", "toxic", "features"])
        w = follow_regularised_leader([(np.append(BIAS, np.frombuffer(f, "<i4")), int(t)) for f, t in zip(rows["features"], rows["toxic"])])
        at = np.flatnonzero(w)
        yield pd.DataFrame({"feature": at, "weight": w[at]})

    model = examples.repartition(1).mapInPandas(train, "feature int, weight double").toPandas()
    out = np.zeros(1 << FEATURE_BITS)
    out[model["feature"].to_numpy(int)] = model["weight"]
    return out


def toxicity_score(text: Column, weights: np.ndarray, spark: SparkSession) -> Column:
    """The probability that ``text`` is toxic."""
    at = np.flatnonzero(weights)
    shared = spark.sparkContext.broadcast((at, weights[at]))  # at most 2 ** FEATURE_BITS entries
    kept: list[np.ndarray] = []

    def score(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(np.zeros(1 << FEATURE_BITS))
            kept[0][shared.value[0]] = shared.value[1]
        w, out = kept[0], np.zeros(len(texts))
        for start, piece in pieces(texts):
            owner, feature = text_features(piece)
            telling = w[feature] != 0
            owner, feature = distinct_pairs(owner[telling], feature[telling])
            out[start : start + len(piece)] = np.bincount(owner, w[feature], len(piece))
        return pa.array(sigmoid(out + w[BIAS]))

    return F.arrow_udf(score, "double")(text)


def training_half(doc_id: Column) -> Column:
    """The documents whose labels may be learned."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(3)) != 1


def learned_weights(spark: SparkSession, folder: str) -> np.ndarray:
    """A model from the labels of the training documents of a folder."""
    labels = read_table(spark, folder, "labels").where(training_half(F.col("doc_id"))).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    return fit_toxicity(read_table(spark, folder, "documents").select("doc_id", "text").join(labels, "doc_id"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out of training."""
    docs = read_table(spark, folder, "documents")
    scored = docs.select("doc_id", F.coalesce(~training_half(F.col("doc_id")), F.lit(False)).alias("held_out"), toxicity_score(F.col("text"), learned_weights(spark, folder), spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(docs: DataFrame, weights: np.ndarray, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""
    return docs.where(toxicity_score(F.col("text"), weights, docs.sparkSession) < threshold)
