"""Personal data, found by labelers that vote and a classifier that learns from them.

Patterns propose spans. Four kinds have firm rules (e-mail and IP addresses,
payment cards, international phone numbers) and always count. Looser patterns
(national phone numbers, spelled-out addresses, identity numbers) propose more
spans than are true, and nobody has labelled them. So three labelers vote on
every span: its shape, the words before it (a gazetteer of cues), and what
touches it. Expectation-maximisation estimates from their agreement how far
each can be trusted, and a logistic regression trained on the resulting
probabilities decides which loose spans stay.

Everything runs as DataFrame functions; the driver only sees the counts of the
few vote patterns. A null text is empty. Every input row gives one output row;
repeated rows and null ids are kept as they are.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table, stored


@dataclass(frozen=True)
class Kind:
    """How spans of a kind are proposed and judged.

    Patterns start only where a match can start (the look-behinds), so that a
    long run of characters is searched once and not again from each of them.
    """

    name: str
    pattern: str
    shape: str  # what a typical span looks like
    cues: str  # words that announce one
    hint: str = ""  # what a text must hold for the pattern to be worth trying


LOCAL = "A-Za-z0-9._%+-"
BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
BASE_KINDS = (
    Kind("email", rf"(?:(?<![{LOCAL}])|\G)[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", r"\.[A-Za-z]{2,6}$", "mail|contact|write|address", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", r"^[0-9]{1,3}(\.[0-9]{1,3}){3}$", "ip|host|server|client|address", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++", r"^[0-9]{4}([ -]?[0-9]{4}){3}$", "card|visa|credit|pay|account"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", r"^\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]", "phone|tel|call|mobile|fax", "+"),
)
LOOSE_KINDS = (
    Kind("spelled_email", r"(?<![A-Za-z0-9._-])[A-Za-z0-9._-]{2,40} ?[\[(]at[\])] ?[A-Za-z0-9-]{2,40}(?:(?: ?[\[(]dot[\])] ?|\.)[A-Za-z0-9-]{2,20})++", r"[A-Za-z]{2,6}$", "mail|contact|write|address", "at"),
    Kind("national_phone", r"(?<![0-9+(). -])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", r"^\([0-9]{3}\)|-", "phone|tel|call|mobile|fax", "-"),
    Kind("identity_number", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", r"^[0-8]", "ssn|social|security|identity|id", "-"),
)
LABELERS = ("shape", "cue", "border")
#: Sixteen digits or more, which few texts have; others cannot hold a card.
LONG_NUMBER = r"[0-9](?:[ -]?[0-9]){15}"
EM_ROUNDS = 50

SPAN = "struct<kind string, start int, end int, shape int, cue int, border int>"


def luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    n = F.length(digits)

    def add(total: Column, i: Column) -> Column:
        d = F.substring(digits, n - i + 1, F.lit(1)).cast("int")
        doubled = F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        return total + F.when(i % 2 == 0, doubled).otherwise(d)

    return F.aggregate(F.sequence(F.lit(1), n), F.lit(0), add) % 10 == 0


def valid(kind: Kind, found: Column) -> Column:
    """The rules beyond the pattern that a span must keep."""
    if kind.name == "ip":
        return found.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    digits = F.regexp_replace(found, "[^0-9]", "")
    if kind.name == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(F.lit(False))
    if kind.name == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def spans_of(kind: Kind, text: Column) -> Column:
    """The spans of a kind in ``text``, with the votes of the labelers.

    The pieces between the matches give their places: a match starts after all
    earlier pieces and matches.
    """
    found = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    between = F.split(text, kind.pattern, -1)

    def add(state: Column, pair: Column) -> Column:
        start = state["end"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        vote = lambda yes: F.when(yes, 1).otherwise(0)
        before = F.lower(F.right(pair["gap"], F.lit(24)))
        span = F.struct(
            F.lit(kind.name).alias("kind"), start.cast("int").alias("start"), end.cast("int").alias("end"),
            vote(pair["match"].rlike(kind.shape)).alias("shape"),
            vote(before.rlike(rf"\b(?:{kind.cues})\b")).alias("cue"),
            vote((pair["gap"] == "") | pair["gap"].rlike(r"[\s:(,;]$")).alias("border"),
        )
        kept = F.when(valid(kind, pair["match"]), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.cast("int").alias("end"), kept.alias("spans"))

    pairs = F.zip_with(F.slice(between, F.lit(1), F.size(found)), found, lambda gap, match: F.struct(gap.alias("gap"), match.alias("match")))
    start = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{SPAN}>").alias("spans"))
    worth = text.rlike(LONG_NUMBER) if kind.name == "card" else F.contains(text, F.lit(kind.hint))
    return F.when(worth, F.aggregate(pairs, start, add, lambda s: s["spans"])).otherwise(F.array().cast(f"array<{SPAN}>"))


def propose_spans(text: Column) -> Column:
    """All spans of all kinds, by kind as listed and then by start."""
    whole = F.coalesce(text.cast("string"), F.lit(""))
    return reduce(F.concat, [spans_of(kind, whole) for kind in BASE_KINDS + LOOSE_KINDS])


def estimate_truth(patterns: dict[tuple[int, ...], int]) -> dict[tuple[int, ...], float]:
    """How likely a span is true for each pattern of votes, by expectation-maximisation.

    Two unknown numbers per labeler, how often it votes for true and for false
    spans, and the share of true spans are fitted to the counts of the patterns.
    """
    share, hit, miss = 0.5, [0.8] * len(LABELERS), [0.3] * len(LABELERS)
    truth: dict[tuple[int, ...], float] = {}
    for _ in range(EM_ROUNDS):
        for votes in patterns:
            odds = lambda rates: math.prod(r if v else 1 - r for v, r in zip(votes, rates))
            true, false = share * odds(hit), (1 - share) * odds(miss)
            truth[votes] = true / (true + false)
        # one more span of each vote and truth keeps every rate inside (0, 1)
        rate = lambda k, weight: (1 + sum(n * weight(v) for v, n in patterns.items() if v[k])) / (2 + sum(n * weight(v) for v, n in patterns.items()))
        hit = [rate(k, lambda v: truth[v]) for k in range(len(LABELERS))]
        miss = [rate(k, lambda v: 1 - truth[v]) for k in range(len(LABELERS))]
        share = (1 + sum(n * truth[v] for v, n in patterns.items())) / (2 + sum(patterns.values()))
    return truth


def learned_score(spans: DataFrame) -> tuple[float, list[float]]:
    """Intercept and weights of the span classifier, from the votes on all spans of a corpus."""
    counts = spans.groupBy(*LABELERS).count().collect()  # at most 8 rows
    patterns = {tuple(r[x] for x in LABELERS): r["count"] for r in counts}
    if not patterns:
        return 0.0, [0.0] * len(LABELERS)
    truth = estimate_truth(patterns)
    rows = [(*map(float, v), label, n * p) for v, n in patterns.items() for label, p in ((1.0, truth[v]), (0.0, 1 - truth[v]))]
    table = spans.sparkSession.createDataFrame(rows, [*LABELERS, "label", "weight"]).coalesce(1)
    model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=30).fit(VectorAssembler(inputCols=[*LABELERS], outputCol="features").transform(table))
    return float(model.intercept), [float(x) for x in model.coefficients]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): the array ``spans`` of (kind, start, end) in characters, end exclusive."""
    proposed = stored(docs.select("doc_id", propose_spans(F.col("text")).alias("spans")), "personal-data")
    intercept, weights = learned_score(proposed.select(F.explode("spans").alias("s")).select("s.*"))
    score = lambda s: reduce(lambda a, b: a + b, [s[x] * w for x, w in zip(LABELERS, weights)], F.lit(intercept))
    firm = [kind.name for kind in BASE_KINDS]
    kept = F.filter("spans", lambda s: s["kind"].isin(firm) | (score(s) > 0))
    return proposed.select("doc_id", F.transform(kept, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def report_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: firm counts, a checksum of the firm spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    names = [kind.name for kind in BASE_KINDS]
    count = lambda name: F.size(F.filter("spans", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    firm = F.filter("spans", lambda s: s["kind"].isin(names))
    return found.select("doc_id", *map(count, names), F.sha2(joined_spans(firm), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
