"""Exact substring deduplication on bytes: drop every long string that occurs more than once.

A string of LENGTH bytes is looked up by the GRAM bytes inside it with the
smallest hash, which equal strings share. Strings whose sampled bytes occur once
are unique. The others are told apart by a hash of their whole surroundings, and
where these differ, string by string; see ``llm.repeats``.

Null and empty texts have no bytes. Every input row gives one output row; rows
that repeat both id and text count as two documents and remove each other.
Texts of any length are taken whole.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from llm.corpus import read_table
from llm.hashing import text_bytes
from llm.repeats import RepeatFinder, byte_units, report_repeats

LENGTH, GRAM = 400, 200


def keep_bytes(texts: pa.Array, offsets: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    raw, _ = text_bytes(texts)
    sums = np.append(0, np.cumsum(removed))
    heads = removed.copy()
    heads[1:] &= ~removed[:-1]
    cuts = offsets[:-1][np.diff(offsets) > 0]
    heads[cuts] = removed[cuts]  # a run ends with its document
    runs = np.append(0, np.cumsum(heads))
    kept, places = raw[~removed].tobytes(), (offsets - sums[offsets]).tolist()
    return {
        "n_bytes": pa.array(np.diff(offsets), pa.int64()),
        "n_removed": pa.array(np.diff(sums[offsets]), pa.int64()),
        "n_spans": pa.array(np.diff(runs[offsets]), pa.int64()),
        "kept": pa.array([kept[a:b] for a, b in zip(places[:-1], places[1:])], pa.binary()),
    }


def digest_bytes(texts: pa.Array, offsets: np.ndarray, removed: np.ndarray) -> dict[str, pa.Array]:
    columns = keep_bytes(texts, offsets, removed)
    columns["kept_sha256"] = pa.array([hashlib.sha256(x.as_py()).hexdigest() for x in columns.pop("kept")], pa.string())
    return columns


def drop_repeated_bytes(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per row of (doc_id, text): n_bytes, n_removed, n_spans removed runs, and the kept bytes."""
    finder = RepeatFinder(byte_units, length, max(1, length // 2), False)
    return report_repeats(docs, finder, keep_bytes, "n_bytes long, n_removed long, n_spans long, kept binary")


def deduplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and a checksum of what every document keeps."""
    finder = RepeatFinder(byte_units, LENGTH, GRAM, False)
    return report_repeats(read_table(spark, folder, "documents"), finder, digest_bytes, "n_bytes long, n_removed long, n_spans long, kept_sha256 string")
