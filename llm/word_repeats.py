"""Substring deduplication on words: drop the passages that an earlier document already holds.

The corpus is taken as a de Bruijn graph of word sequences. To keep the graph
small its nodes are sampled: the GRAM words with the smallest hash in every
window. An edge is the stretch of text around a node. Where all occurrences of
a node continue alike, the path does not branch and is settled as a whole from
the source coordinates of its first occurrence; where they branch, the windows
of WINDOW words at the branch are compared one by one.

Null and empty texts have no words. Every input row gives one output row; rows
that repeat both id and text are one document, so neither removes the other,
and a null id counts as the smallest. Texts of any length are taken whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from llm.corpus import read_table
from llm.repeats import RepeatFinder, report_repeats, word_units

WINDOW, GRAM = 20, 10


def keep_words(texts: pa.Array, offsets: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    sums = np.append(0, np.cumsum(removed))
    kept = []
    for text, a, b in zip(texts, offsets[:-1].tolist(), offsets[1:].tolist()):
        words = text.as_py().encode().split()  # splits at the same six characters
        kept.append(b" ".join(w for w, gone in zip(words, removed[a:b].tolist()) if not gone) if sums[a] < sums[b] else b" ".join(words))
    return {
        "n_words": pa.array(np.diff(offsets), pa.int64()),
        "n_removed": pa.array(np.diff(sums[offsets]), pa.int64()),
        "kept": pa.array(kept, pa.binary()),
    }


def digest_words(texts: pa.Array, offsets: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    columns = keep_words(texts, offsets, removed)
    columns["kept_sha256"] = pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in columns.pop("kept")], pa.string())
    return columns


def drop_repeated_words(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row of (doc_id, text): n_words, n_removed and the kept words as UTF-8, joined by blanks."""
    return report_repeats(docs, RepeatFinder(word_units, window, max(1, window // 2), True), keep_words, "n_words long, n_removed long, kept binary")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a checksum of what every document keeps."""
    finder = RepeatFinder(word_units, WINDOW, GRAM, True)
    return report_repeats(read_table(spark, folder, "documents"), finder, digest_words, "n_words long, n_removed long, kept_sha256 string")
