"""Repeated passages against a search that looks at every window."""

import hashlib
import random
from collections import Counter

import pyarrow as pa

from llm.byte_repeats import LENGTH, deduplicate_documents as deduplicate_bytes, drop_repeated_bytes
from llm.corpus import read_table
from llm.repeats import GRAMS, PLACE, RepeatFinder, Stretches, keyed, word_units
from llm.word_repeats import WINDOW, deduplicate_documents as deduplicate_words, drop_repeated_words

SCHEMA = "doc_id long, text string, slice string"


def made_up_corpus(seed, count=60):
    """Random texts of few words, with passages copied between them, and odd rows."""
    draw = random.Random(seed)
    passages = [" ".join(draw.choices("abcdefgh", k=draw.randint(5, 30))) for _ in range(6)]
    rows = []
    for i in range(count):
        parts = [draw.choice(passages) if draw.random() < 0.5 else " ".join(draw.choices("abcdéfgh", k=draw.randint(0, 12))) for _ in range(draw.randint(0, 4))]
        rows.append((i, draw.choice([" ", "\n", "  "]).join(parts), "x"))
    return rows + [(count, None, None), (None, passages[0], "x"), (count + 1, "", "x"), (count + 2, "a " * 300, "x"), (count + 3, passages[1], "x"), (count + 3, passages[1], "x")]


def words_by_brute_force(rows, window):
    order = sorted(range(len(rows)), key=lambda i: -1 if rows[i][0] is None else rows[i][0])
    first, out = {}, {}
    split = [(r[1] or "").encode().split() for r in rows]
    place = lambda i, s: (-1 if rows[i][0] is None else rows[i][0], s)
    for i in order:
        for s in range(len(split[i]) - window + 1):
            first.setdefault(tuple(split[i][s : s + window]), place(i, s))
    for i in order:
        gone = set()
        for s in range(len(split[i]) - window + 1):
            if first[tuple(split[i][s : s + window])] != place(i, s):
                gone |= set(range(s, s + window))
        out.setdefault(rows[i][0], []).append((len(split[i]), len(gone), b" ".join(w for k, w in enumerate(split[i]) if k not in gone)))
    return out


def bytes_by_brute_force(rows, length):
    data = [(r[1] or "").encode() for r in rows]
    counts = Counter(x[s : s + length] for x in data for s in range(len(x) - length + 1))
    out = {}
    for r, x in zip(rows, data):
        gone = bytearray(len(x))
        for s in range(len(x) - length + 1):
            if counts[x[s : s + length]] > 1:
                gone[s : s + length] = b"\1" * length
        runs = len([1 for part in bytes(gone).split(b"\0") if part])
        out.setdefault(r[0], []).append((len(x), sum(gone), runs, bytes(c for c, g in zip(x, gone) if not g)))
    return out


def by_document(frame):
    out = {}
    for r in frame.collect():
        out.setdefault(r[0], []).append(tuple(bytes(x) if isinstance(x, bytearray) else x for x in r[1:]))
    return out


def test_words_match_brute_force(spark):
    for seed in range(3):
        rows = made_up_corpus(seed)
        assert by_document(drop_repeated_words(spark.createDataFrame(rows, SCHEMA), 6)) == words_by_brute_force(rows, 6)


def test_bytes_match_brute_force(spark):
    for seed in range(3):
        rows = made_up_corpus(seed)
        assert by_document(drop_repeated_bytes(spark.createDataFrame(rows, SCHEMA), 15)) == bytes_by_brute_force(rows, 15)


def test_a_passage_in_every_document_is_sent_once_a_slice():
    """Made-up texts around one passage: what a slice sends about the passage does not grow with its documents."""
    draw = random.Random(5)
    passage = " ".join(draw.choices("abcdefgh", k=40))
    sent = {}
    for count in (50, 500):
        texts = [" ".join([*(str(draw.random()) for _ in range(3)), passage, str(draw.random())]) for _ in range(count)]
        table = pa.table({"doc": list(range(count)), "slice": [0] * count, "text": texts})
        own = Stretches.of(RepeatFinder(word_units, 6, 3, True), table)
        inside = {k for k, n in Counter(own.records["key"].view("i8").tolist()).items() if n >= count // 2}
        sent[count] = sum(k in inside for k in own.send()["key"].to_pylist())
    assert 0 < sent[500] <= 2 * sent[50]


def test_rows_follow_the_text_and_not_the_slices(spark):
    """More slices only repeat what several of them share; each sampled gram is sent as one row."""
    rows = [(i, " ".join(random.Random(i).choices("abcdefghijklmnopqrstuvwxyz", k=60)), "x") for i in range(200)]
    docs, finder, sent = spark.createDataFrame(rows, SCHEMA), RepeatFinder(word_units, 20, 10, True), {}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for partitions in (2, 16):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        sent[partitions] = keyed(docs).groupBy("slice").applyInArrow(lambda t: Stretches.of(finder, t).send(), GRAMS + PLACE).count()
    spark.conf.set("spark.sql.shuffle.partitions", before)
    assert 0 < sent[2] == sent[16]


def test_hot_passages_match_brute_force(spark):
    """Made-up texts that share one passage, more in each slice than it sends surroundings for."""
    draw = random.Random(7)
    passage = " ".join(draw.choices("abcdefgh", k=25))
    rows = [(i, " ".join([*draw.choices("abcdefgh", k=8), passage[draw.choice([0, 0, 6]) :], *draw.choices("abcdefgh", k=8)]), "x") for i in range(600)]
    docs = spark.createDataFrame(rows, SCHEMA)
    assert by_document(drop_repeated_words(docs, 10)) == words_by_brute_force(rows, 10)
    assert by_document(drop_repeated_bytes(docs, 24)) == bytes_by_brute_force(rows, 24)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert drop_repeated_words(empty).count() == drop_repeated_bytes(empty).count() == 0


def test_whole_table(spark, small_dir):
    rows = [(r.doc_id, r.text) for r in read_table(spark, small_dir, "documents").collect()]
    hashed = lambda out: {k: [(*x[:-1], hashlib.sha256(x[-1]).hexdigest()) for x in v] for k, v in out.items()}
    assert by_document(deduplicate_words(spark, small_dir)) == hashed(words_by_brute_force(rows, WINDOW))
    assert by_document(deduplicate_bytes(spark, small_dir)) == hashed(bytes_by_brute_force(rows, LENGTH))
