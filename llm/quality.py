"""Quality scores from a factorisation machine over words, text structure and metadata.

A text is described by its distinct words, hashed; by statistics of its
structure, such as the shares of capitals, marks and repeated words, each cut
into steps; and by steps of numeric metadata columns. Every such feature has a
weight and a short vector, and each pair of features adds the inner product of
their vectors, so that, say, capitals can count for less in a short text. The
sum over all pairs is half the squared sum of the vectors less the sum of their
squares, which takes one pass over the features.

Null and empty texts are scored by their structure and metadata. Null metadata
is a step of its own. Very long texts are read in parts and described whole.
Every input row gives one output row; equal rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table
from llm.hashing import MARKS, Words, segments, text_bytes

WORD_BITS = 17
#: Features below STATISTICS describe structure and metadata, the others are words.
STATISTICS = 1 << 10
STEPS = 24
FACTORS = 8
#: The model is fitted on about so many labelled texts at most, chosen by a hash of their ids.
TRAINING_ROWS = 10_000
#: Words in fewer training texts than this are left out.
LEAST_TEXTS = 5
THRESHOLD = 0.3
PASSES, BATCH, RATE, PENALTY = 5, 256, 0.05, 1e-4
METADATA = ("n_chars",)

#: Kinds of bytes that are counted: other, capitals, small letters, digits, marks, white space, line ends, beyond ASCII.
KINDS = 8
KIND = np.zeros(256, np.uint8)
KIND[MARKS] = 4
KIND[[0x20, 0x09, 0x0B, 0x0C, 0x0D]] = 5
KIND[0x0A] = 6
KIND[65:91], KIND[97:123], KIND[48:58], KIND[128:] = 1, 2, 3, 7


def steps(values: np.ndarray, finest: float) -> np.ndarray:
    """Cut values from 0 up into steps that double in width from ``finest`` on, two to a doubling."""
    return np.minimum(np.log2(1 + np.maximum(values, 0) / finest) * 2, STEPS - 1).astype(np.int64)


def describe(texts: pa.Array, metadata: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a batch, in order."""
    n, seen = len(texts), [np.zeros(0, np.int64)]
    counts, n_words = np.zeros((n, KINDS)), np.zeros(n)
    for owner, segment in segments(texts):
        raw, offsets = text_bytes(segment)
        cells = np.repeat(np.arange(len(owner)) * KINDS, np.diff(offsets)) + KIND[raw]
        np.add.at(counts, owner, np.bincount(cells, minlength=len(owner) * KINDS).reshape(-1, KINDS))
        words = Words(segment, lower=True, separators=MARKS)
        each = np.diff(words.first)
        np.add.at(n_words, owner, each)
        feature = STATISTICS + (words.hashes >> np.uint64(64 - WORD_BITS)).astype(np.int64)
        seen.append(np.unique(np.repeat(owner, each) << 20 | feature))
    pairs = np.unique(np.concatenate(seen))
    letters, size = counts[:, 1] + counts[:, 2] + counts[:, 7], counts.sum(axis=1)
    distinct = np.bincount(pairs >> 20, minlength=n)
    values = [
        steps(size, 8), steps(n_words, 2),
        steps(letters / np.maximum(n_words, 1), 0.5),
        *(steps(part / np.maximum(whole, 1), 0.002) for part, whole in (
            (counts[:, 1], letters), (counts[:, 3], size), (counts[:, 4], size), (counts[:, 5], size),
            (counts[:, 6], size), (counts[:, 0], size), (n_words - distinct, n_words))),
    ]
    values += [np.where(np.isnan(v), STEPS, steps(np.nan_to_num(v), 8)) for v in metadata]
    width = STEPS + 1
    own = [np.arange(n) << 20 | (i * width + v) for i, v in enumerate(values)]
    pairs = np.sort(np.concatenate([*own, pairs]))
    return pairs >> 20, pairs & ((1 << 20) - 1)


def feature_values(owner: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
    """1 for statistics; the words of a text share a length of 1, so that long texts weigh no more."""
    word = feature >= STATISTICS
    each = np.bincount(owner[word], minlength=n)
    return np.where(word, 1 / np.sqrt(np.maximum(each, 1))[owner], 1.0).astype(np.float32)


@dataclass
class FactorisationMachine:
    """``features`` in order, with a weight and a vector each, and the constant term."""

    features: np.ndarray
    weights: np.ndarray
    vectors: np.ndarray
    constant: float

    def known(self, owner: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pairs whose feature the model knows, as (text, place in ``features``)."""
        if not len(self.features):
            return owner[:0], feature[:0]
        at = np.minimum(np.searchsorted(self.features, feature), len(self.features) - 1)
        hit = self.features[at] == feature
        return owner[hit], at[hit]

    def score(self, owner: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        """The log-odds of ``n`` texts, in time linear in their features."""
        owner, at = self.known(owner, feature)
        x = feature_values(owner, self.features[at], n)
        total = self.constant + np.bincount(owner, self.weights[at] * x, n)
        for vector in self.vectors.T:
            part = vector[at] * x
            total += (np.bincount(owner, part, n) ** 2 - np.bincount(owner, part**2, n)) / 2
        return total


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))


def fit_machine(examples: list[np.ndarray], labels: np.ndarray) -> FactorisationMachine:
    """Fit on the feature lists of labelled texts with adaptive gradient steps; both labels weigh alike."""
    owner = np.repeat(np.arange(len(examples)), [len(e) for e in examples])
    feature = np.concatenate([np.zeros(0, np.int64), *examples]).astype(np.int64)
    names, texts = np.unique(feature, return_counts=True)
    names = names[(texts >= LEAST_TEXTS) | (names < STATISTICS)]
    draw = np.random.default_rng(0)
    model = FactorisationMachine(names, np.zeros(len(names), np.float32), draw.normal(0, 0.05, (len(names), FACTORS)).astype(np.float32), 0.0)
    if len(np.unique(labels)) < 2:
        model.vectors[:] = 0
        model.constant = 0.0 if not len(labels) else 4.0 * (2 * labels[0] - 1)
        return model
    owner, at = model.known(owner, feature)
    x = feature_values(owner, names[at], len(examples))
    cuts = np.searchsorted(owner, np.arange(len(examples) + 1))
    table = np.column_stack([model.weights, model.vectors]).astype(np.float64)
    past, past_constant = np.full_like(table, 1e-6), 1e-6
    balance = np.where(labels == 1, 0.5 / np.mean(labels == 1), 0.5 / np.mean(labels == 0))
    for _ in range(PASSES):
        order = draw.permutation(len(examples))
        for chosen in np.array_split(order, -(-len(order) // BATCH)):
            rows = np.concatenate([np.arange(cuts[i], cuts[i + 1]) for i in chosen])
            text = np.repeat(np.arange(len(chosen)), cuts[chosen + 1] - cuts[chosen])
            used, place = np.unique(at[rows], return_inverse=True)
            own, xs = table[used][place], x[rows]
            part = own * xs[:, None]
            sums = np.stack([np.bincount(text, column, len(chosen)) for column in part.T], axis=1)
            squares = np.bincount(text, (part[:, 1:] ** 2).sum(axis=1), len(chosen))
            guess = probability(model.constant + sums[:, 0] + ((sums[:, 1:] ** 2).sum(axis=1) - squares) / 2)
            slope = (guess - labels[chosen]) * balance[chosen] / len(chosen)
            sums[:, 0] = 1
            part[:, 0] = 0
            each = (slope[text] * xs)[:, None] * (sums[text] - part)
            step = np.stack([np.bincount(place, column, len(used)) for column in each.T], axis=1) + PENALTY / len(chosen) * table[used]
            past[used] += step**2
            table[used] -= RATE * step / np.sqrt(past[used])
            past_constant += slope.sum() ** 2
            model.constant -= RATE * slope.sum() / np.sqrt(past_constant)
    model.weights, model.vectors = table[:, 0].astype(np.float32), table[:, 1:].astype(np.float32)
    return model


def feature_lists(texts: pa.Array, *metadata: pa.Array) -> pa.Array:
    """Each text's distinct features as little-endian 32-bit integers."""
    owner, feature = describe(texts, numbers(metadata))
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    packed = feature.astype("<i4")
    return pa.array([packed[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())


def numbers(columns: Sequence[pa.Array]) -> list[np.ndarray]:
    """Columns as doubles, with NaN for null."""
    return [np.asarray(c.cast(pa.float64()).fill_null(float("nan"))) for c in columns]


def fit_quality(labelled: DataFrame, metadata: Sequence[str] = METADATA, training_rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Fit on rows of (doc_id, text, quality) and the metadata columns; rows without a label are left out.

    A bounded sample is chosen by a hash of doc_id and fitted in one task.
    Without labels every text scores one half.
    """
    known = labelled.where(F.col("quality").isNotNull())
    share = min(1.0, training_rows / max(1, known.select("quality").count()))
    place = F.xxhash64("doc_id")
    sample = known.where(F.pmod(place, F.lit(1 << 20)) < share * (1 << 20))
    listed = F.arrow_udf(feature_lists, "binary")(F.col("text"), *[F.col(c).cast("double") for c in metadata])
    examples = sample.select(place.alias("place"), F.col("quality").cast("int").alias("quality"), listed.alias("features"))

    def train(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"place": [], "quality": [], "features": []}), *frames]).sort_values(["place", "quality", "features"])
        model = fit_machine([np.frombuffer(f, "<i4") for f in rows["features"]], rows["quality"].to_numpy(np.float64))
        parts = [model.features.astype("<i4"), model.weights.astype("<f4"), model.vectors.astype("<f4")]
        yield pd.DataFrame([[*(p.tobytes() for p in parts), model.constant]], columns=["features", "weights", "vectors", "constant"])

    row = examples.repartition(1).mapInPandas(train, "features binary, weights binary, vectors binary, constant double").first()
    if row is None:  # no labelled row at all
        return fit_machine([], np.zeros(0))
    vectors = np.frombuffer(row["vectors"], "<f4").reshape(-1, FACTORS)
    return FactorisationMachine(np.frombuffer(row["features"], "<i4"), np.frombuffer(row["weights"], "<f4"), vectors, row["constant"])


def quality_score(model: FactorisationMachine, spark: SparkSession, text: Column, *metadata: Column) -> Column:
    """The probability that ``text`` is of good quality; ``metadata`` as in the fit."""
    shared = spark.sparkContext.broadcast(model)  # at most 2 ** WORD_BITS + STATISTICS features

    def score(texts: pa.Array, *columns: pa.Array) -> pa.Array:
        return pa.array(probability(shared.value.score(*describe(texts, numbers(columns)), len(texts))))

    return F.arrow_udf(score, "double")(text, *[m.cast("double") for m in metadata])


def training_part(doc_id: Column) -> Column:
    """The documents whose labels may be learned."""
    return F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) != 0


def learned_quality(spark: SparkSession, folder: str) -> FactorisationMachine:
    """A model from the labels of the training documents of a folder."""
    labels = read_table(spark, folder, "labels").where(training_part(F.col("doc_id"))).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return fit_quality(read_table(spark, folder, "documents").select("doc_id", "text", *METADATA).join(labels, "doc_id"))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether its label was held out of training."""
    held_out = F.coalesce(~training_part(F.col("doc_id")), F.lit(False))
    score = quality_score(learned_quality(spark, folder), spark, F.col("text"), *map(F.col, METADATA))
    scored = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def keep_good(docs: DataFrame, model: FactorisationMachine, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``; needs the metadata columns of the fit."""
    return docs.where(quality_score(model, docs.sparkSession, F.col("text"), *map(F.col, METADATA)) >= threshold)
