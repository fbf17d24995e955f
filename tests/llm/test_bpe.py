"""Byte-level BPE against the tokenizer library itself."""

import hashlib
import os
import random
import struct

import pytest
import tiktoken

from llm.bpe import RANKS_FILE, Vocabulary, encode_documents, tokenize_documents
from llm.corpus import read_table

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def expected(library, text):
    ids = library.encode_ordinary(text or "")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    return len(ids), sha(struct.pack(f"<{len(ids)}I", *ids)), sha((text or "").encode())


def test_odd_texts(spark, vocabulary, library):
    texts = [None, "", " ", "\n\n x", "it's  we'll 'sup ''s !'s", "a" * 5000, "é中　\x85 12³", "<|endoftext|>", "same", "same"]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(9, "same", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words string")
    got = sorted(encode_documents(docs, vocabulary).collect(), key=lambda r: r.doc_id or 0)
    assert [tuple(r)[1:] for r in got] == [expected(library, t) for _, t, _ in rows]


def test_equal_rows_in_separate_partitions(spark, vocabulary, library):
    text = "a row of several words that was delivered twice, in 2 files"
    docs = spark.createDataFrame(spark.sparkContext.parallelize([(1, text)] * 2, 2), "doc_id long, text string")
    assert [tuple(r) for r in encode_documents(docs, vocabulary).collect()] == [(1, *expected(library, text))] * 2


def test_empty_table(spark, vocabulary):
    assert encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_ids_decode_to_the_text(spark, vocabulary, library):
    docs = spark.createDataFrame([(1, "Round trip, naïve 東京")], "doc_id long, text string")
    row = encode_documents(docs, vocabulary, with_ids=True).first()
    assert library.decode(row.ids) == "Round trip, naïve 東京"


def test_whole_table(spark, small_dir, library):
    texts = {r.doc_id: r.text for r in read_table(spark, small_dir, "documents").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in tokenize_documents(spark, small_dir).collect()}
    assert got == {k: expected(library, t) for k, t in texts.items()}


def test_characters_of_all_planes(spark, vocabulary, library):
    """Rare and unassigned characters between letters, numbers and blanks, made up for the test."""
    draw = random.Random(11)
    texts = ["".join(draw.choice(["a", "1", " ", "'s", chr(draw.choice([draw.randrange(0x20, 0xD800), draw.randrange(0xE000, 0x110000)]))]) for _ in range(400)) for _ in range(120)]
    texts.append("a\U0003d167b 1\U0003d1672 \U0003d167")
    got = encode_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), vocabulary).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == {i: expected(library, t) for i, t in enumerate(texts)}
