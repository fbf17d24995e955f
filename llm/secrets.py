"""Secret scan: a trigram index picks the texts in which each rule can match at all.

From every rule's regular expression follow the strings of which a match must
hold one; their trigrams are looked up in an inverted index of each block of
texts, and only the documents left after intersecting the postings are
searched with the expression. A rule without such strings (hexadecimal runs)
searches every text. Blocks are indexed where they are read, so nothing is
shuffled.

A null text is empty. Every input row gives one output row with all its
columns; repeated rows and null ids are kept as they are.
"""

from __future__ import annotations

import re
import re._constants as op
import re._parser as parser
from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from llm.corpus import read_table
from llm.hashing import LOWER, pieces, text_bytes


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and how long the group that holds the secret must be."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


#: The base rules, in the order of their report.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # whole runs only: starting inside a run would search it again from every character
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
#: Formats that are secrets by themselves, without a name before them.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("host_token", r"(?<![A-Za-z0-9])gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"(?<![A-Za-z0-9])xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)
RULES = BASE_RULES + FORMAT_RULES
#: Character sets and repeats with more strings than this count as any text.
MOST_STRINGS = 16

SPANS = "array<struct<kind string, start int, end int>>"


def strings_of(item: tuple) -> set[str] | None:
    """The few strings, in lower case, that a parsed part can match; None if there are many."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.ASSERT_NOT or kind is op.AT:
        return {""}
    if kind is op.SUBPATTERN:
        return joined(value[-1])
    if kind is op.BRANCH:
        parts = [joined(x) for x in value[1]]
        return None if None in parts else set().union(*parts)
    if kind is op.MAX_REPEAT and value[1] is not op.MAXREPEAT and value[1] <= 2:
        one = joined(value[2])
        return None if one is None else {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
    return None


def joined(items) -> set[str] | None:
    out = {""}
    for item in items:
        more = strings_of(item)
        if more is None or len(out) * len(more) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in more}
    return out


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What a text must hold to match: every clause, of each one alternative, of that all trigrams."""
    clauses, run = [], {""}

    def close() -> None:
        if min(map(len, run)) >= 3:
            clauses.append([{s[i : i + 3] for i in range(len(s) - 2)} for s in sorted(run)])

    for item in parser.parse(pattern, re.ASCII):
        more = strings_of(item)
        if more is None or len(run) * len(more) > MOST_STRINGS:
            close()
            run = more or {""}
        else:
            run = {a + b for a in run for b in more}
    close()
    return clauses


class TrigramIndex:
    """Postings of the asked trigrams over a block of texts, in lower-case ASCII."""

    def __init__(self, texts: pa.Array, trigrams: dict[str, int], wanted: np.ndarray):
        raw, offsets = text_bytes(texts)
        low = LOWER[raw].astype(np.uint32)
        codes = low[:-2] << 16 | low[1:-1] << 8 | low[2:]
        found = wanted[codes]
        at = np.flatnonzero(found)
        text = np.searchsorted(offsets, at, side="right") - 1
        whole = at + 3 <= offsets[text + 1]
        pairs = np.unique(found[at[whole]].astype(np.int64) * len(texts) + text[whole])
        self.postings = {t: pairs[np.searchsorted(pairs, i * len(texts)) : np.searchsorted(pairs, (i + 1) * len(texts))] - i * len(texts) for t, i in trigrams.items()}

    def candidates(self, query: list[list[set[str]]], count: int) -> np.ndarray:
        out = np.arange(count)
        for clause in query:
            either = [np.zeros(0, np.int64)]
            for alternative in clause:
                both = None
                for trigram in alternative:
                    both = self.postings[trigram] if both is None else np.intersect1d(both, self.postings[trigram], assume_unique=True)
                either.append(both)
            out = np.intersect1d(out, np.concatenate(either))
        return out


class Scanner:
    """The rules with their trigram queries, ready for any number of blocks."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(rule, re.compile(rule.pattern, re.ASCII), trigram_query(rule.pattern)) for rule in rules]
        asked = sorted({t for _, _, query in self.rules for clause in query for alternative in clause for t in alternative})
        self.trigrams = {t: i + 1 for i, t in enumerate(asked)}
        self.wanted = np.zeros(1 << 24, np.uint16)
        for t, i in self.trigrams.items():
            self.wanted[ord(t[0]) << 16 | ord(t[1]) << 8 | ord(t[2])] = i

    def scan(self, texts: pa.Array) -> list[list[dict]]:
        """The spans of each text, by start and then by the order of the rules."""
        out: list[list[dict]] = []
        for _, piece in pieces(texts):
            index = TrigramIndex(piece, self.trigrams, self.wanted)
            spans: list[list[tuple]] = [[] for _ in range(len(piece))]
            for order, (rule, pattern, query) in enumerate(self.rules):
                for i in index.candidates(query, len(piece)).tolist():
                    for m in pattern.finditer(piece[i].as_py() or ""):
                        if len(m[rule.group]) >= rule.least:
                            spans[i].append((m.start(), order, m.end(), rule.kind))
            out += [[{"kind": kind, "start": start, "end": end} for start, _, end, kind in sorted(x)] for x in spans]
        return out


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """An array of (kind, start, end) in characters, end exclusive."""
    kept: list[Scanner] = []

    def scan(texts: pa.Array) -> pa.Array:
        if not kept:
            kept.append(Scanner(rules))
        return pa.array(kept[0].scan(texts), pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))

    return F.arrow_udf(scan, SPANS)(text)


def joined_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with ``secrets``, the spans found in ``text``, in place of any column of that name."""
    return docs.withColumn("secrets", secret_spans(F.col("text").cast("string")))


def redact_secrets(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret replaced by ``mark``; overlapping spans give one mark."""

    def piece(state: Column, span: Column) -> Column:
        text, done = state["text"], state["done"]
        gap = F.substring("text", done + 1, F.greatest(span["start"] - done, F.lit(0)))
        fresh = span["start"] >= done
        return F.struct(
            F.when(fresh, F.concat(text, gap, F.lit(mark))).otherwise(text).alias("text"),
            F.greatest(done, span["end"]).alias("done"),
        )

    found = docs.select(F.struct("*").alias("row"), F.col("text").cast("string").alias("text")).withColumn("secrets", secret_spans(F.col("text")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("done"))
    rest = lambda s: F.concat(s["text"], F.expr("text").substr(s["done"] + 1, F.length("text")))
    redacted = F.when(F.size("secrets") > 0, F.aggregate("secrets", start, piece, rest)).otherwise(F.col("text"))
    return found.select(F.col("row").withField("text", redacted).alias("row")).select("row.*")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: base counts, a checksum of the base spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    kinds = [rule.kind for rule in BASE_RULES]
    base = F.filter("secrets", lambda s: s["kind"].isin(kinds))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, kinds), F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("secrets")).alias("spans"))
