"""Periodic runs against a search that tries every period at every place."""

from __future__ import annotations

import hashlib
import random
import re
from fractions import Fraction

from llm import hashing
from llm.periodic_runs import collapse_runs, periodic_runs, report_runs
from pyspark.sql import functions as F


def brute_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found, n = {}, len(words)
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                found.setdefault((i, j + q - i), q)  # the smallest period comes first
            i = j + 1
    return sorted((s, length, q) for (s, length), q in found.items())


def brute_report(text: str | None) -> tuple:
    words = re.findall("[^\x20\x09-\x0D]+", text or "")
    runs = brute_runs(words)
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=None)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    return (
        len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
        digest("".join(f"{s},{length},{q}\n" for s, length, q in runs)),
        digest(" ".join(w for i, w in enumerate(words) if i not in gone)),
    )


def made_up_texts() -> list[str | None]:
    """Random words of small alphabets, nested repetitions, and odd cases, made up for the test."""
    draw = random.Random(7)
    texts: list[str | None] = [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "é" * 3000, "x\u00a0y " * 9]
    for _ in range(300):
        parts = []
        for _ in range(draw.randint(1, 5)):
            unit = [draw.choice("abcdefgh"[: draw.randint(1, 8)]) for _ in range(draw.randint(1, 12))]
            parts += (unit * draw.randint(1, 9))[: draw.randint(1, 90)]
        texts.append(draw.choice([" ", "\n", "  "]).join(parts))
    inner = ["a", "b"] * 5 + ["c"]
    return texts + [" ".join(inner * 6), " ".join(str(i % 700) for i in range(3000))]


def test_runs_match_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(texts)] + [(4, texts[4], "kept")], "doc_id long, text string, runs string")
    rows = report_runs(docs).collect()
    assert len(rows) == len(texts) + 1
    for row in rows:
        assert tuple(row)[1:] == brute_report(texts[row["doc_id"]]), texts[row["doc_id"]]


def test_collapse_keeps_other_columns_and_rows(spark):
    docs = spark.createDataFrame([(None, "a b a b a b a b c", "x"), (1, None, None)], "doc_id long, text string, collapsed string")
    assert sorted(map(tuple, collapse_runs(docs).collect()), key=str) == [(1, "", None), (None, "a b c", "x")]
    assert collapse_runs(docs.limit(0)).collect() == []


def test_long_texts_are_cut_between_words(spark, monkeypatch):
    """Segments of a few bytes find the same runs as whole texts."""
    import pyarrow as pa

    from llm.periodic_runs import describe_runs

    texts = pa.array(made_up_texts(), pa.string())
    whole = describe_runs(texts).to_pylist()
    monkeypatch.setattr(hashing, "PIECE_BYTES", 16)
    assert describe_runs(texts).to_pylist() == whole
    assert spark.createDataFrame([("a a a a a a",)], "text string").select(periodic_runs(F.col("text"))["runs"]).first()[0][0]["length"] == 6
