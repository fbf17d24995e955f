"""Language identification in two steps: the language family, then the language within it.

Linear support vector machines over hashed byte n-grams decide both. One
machine per family tells it from the others; inside a family every pair of
languages has a machine of its own, trained on these two alone, and the
language that wins most pairs is taken. Close relatives are thus told apart by
what separates them and not by what separates them from everyone else.

A text that is null or has no letter is ``und`` (undetermined) with score 0.
Every input row gives one output row with all its columns.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table
from llm.hashing import LOWER, pieces, text_bytes

#: ISO 639-1 codes by family; a language that is not listed is a family of its own.
FAMILIES = {
    "germanic": "af da de en fy is lb nl no nb nn sv yi",
    "romance": "ca es fr gl it la oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "indic": "bn gu hi mr ne pa si ur",
    "turkic": "az kk ky tr tt uz",
    "uralic": "et fi hu",
    "semitic": "am ar he mt",
    "malayic": "id ms jv su",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}
DIMENSION = 1 << 12
#: The machines are fitted on about so many texts of each language at most, chosen by a hash of their ids.
TRAINING_ROWS = 400
UNDETERMINED = "und"
PENALTY = 10.0
PASSES = 30


def profiles(texts: pa.Array) -> np.ndarray:
    """Each text's unit vector of damped byte bigram and trigram counts."""
    out = np.zeros((len(texts), DIMENSION), np.float32)
    for start, piece in pieces(texts):
        raw, offsets = text_bytes(piece)
        b = LOWER[raw].astype(np.uint32)
        b[b < 0x41] = 0x20  # digits and marks tell nothing of a language
        two = (b[:-1] << 8 | b[1:]) * np.uint32(0x9E3779B1)
        three = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(0x85EBCA77)
        shift = np.uint32(32 - 12)
        for i, (a, z) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
            counts = np.bincount(two[a : max(a, z - 1)] >> shift, minlength=DIMENSION) + np.bincount(three[a : max(a, z - 2)] >> shift, minlength=DIMENSION)
            out[start + i] = np.sqrt(counts)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def support_vector_machine(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a linear machine for labels of -1 and 1, by dual coordinate descent."""
    w, alpha = np.zeros(x.shape[1]), np.zeros(len(x))
    order = np.random.default_rng(0)
    for _ in range(PASSES):
        for i in order.permutation(len(x)):
            new = min(max(alpha[i] + 1 - y[i] * (x[i] @ w), 0), PENALTY)  # every profile has length 1
            w += (new - alpha[i]) * y[i] * x[i]
            alpha[i] = new
    return w


@dataclass(frozen=True)
class LanguageModel:
    """Languages by family, and the weights that separate them."""

    families: dict[str, list[str]]
    family_weights: np.ndarray  # one column per family
    pair_weights: dict[tuple[str, str], np.ndarray]

    def predict(self, texts: pa.Array) -> tuple[list[str], list[float]]:
        x = profiles(texts)
        sure = lambda margin: 1 / (1 + np.exp(-4 * margin))
        names = list(self.families)
        margins = x @ self.family_weights
        best = margins.argmax(1) if names else np.zeros(len(x), int)
        langs, scores = [UNDETERMINED] * len(x), np.zeros(len(x))
        for k, name in enumerate(names):
            own = np.flatnonzero(best == k)
            members = self.families[name]
            wins, least = np.zeros((len(own), len(members))), np.ones((len(own), len(members)))
            for a, b in combinations(range(len(members)), 2):
                p = sure(x[own] @ self.pair_weights[members[a], members[b]])
                for i, q in ((a, p), (b, 1 - p)):
                    wins[:, i] += q >= 0.5
                    least[:, i] = np.minimum(least[:, i], q)
            pick = (wins + least / 2).argmax(1)
            scores[own] = sure(margins[own, k]) * least[np.arange(len(own)), pick]
            for i, j in zip(own.tolist(), pick.tolist()):
                langs[i] = members[j]
        letter = regex.compile(r"\p{L}")
        for i, text in enumerate(texts):
            if not letter.search(text.as_py() or ""):
                langs[i], scores[i] = UNDETERMINED, 0.0
        return langs, scores.tolist()


def fit_languages(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> LanguageModel:
    """Fit on rows of (doc_id, text, lang); rows without text or lang are left out."""
    known = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, training_rows / n))]) if counts else F.lit(None)
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20)) if counts else known.limit(0)
    packed = F.arrow_udf(lambda texts: pa.array([p.tobytes() for p in profiles(texts)], pa.binary()), "binary")
    sample = chosen.select("lang", packed("text").alias("profile")).toPandas().sort_values(["lang", "profile"])
    x = np.stack([np.frombuffer(p, np.float32) for p in sample["profile"]]).astype(float) if len(sample) else np.zeros((0, DIMENSION))
    lang = sample["lang"].to_numpy()
    families: dict[str, list[str]] = {}
    for code in sorted(set(lang)):
        families.setdefault(FAMILY_OF.get(code.lower(), code), []).append(code)
    side = lambda inside: np.where(inside, 1.0, -1.0)
    family_weights = [support_vector_machine(x, side(np.isin(lang, members))) for members in families.values()]
    pairs = {}
    for members in families.values():
        for a, b in combinations(members, 2):
            own = np.isin(lang, (a, b))
            pairs[a, b] = support_vector_machine(x[own], side(lang[own] == a))
    return LanguageModel(families, np.stack(family_weights, 1) if families else np.zeros((DIMENSION, 0)), pairs)


def predicted_language(text: Column, model: LanguageModel, spark: SparkSession) -> Column:
    """A struct of the language of ``text`` and a score from 0 to 1."""
    shared = spark.sparkContext.broadcast(model)  # DIMENSION numbers for each family and pair

    def predict(texts: pa.Array) -> pa.Array:
        parts = [shared.value.predict(piece) for _, piece in pieces(texts)]
        langs = [x for p in parts for x in p[0]]
        scores = [x for p in parts for x in p[1]]
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(predict, "lang string, score double")(text)


def identify_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out of training."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predicted_language(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
