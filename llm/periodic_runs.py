"""Periodic runs: stretches of a text that repeat a few words over and over.

A run is a longest stretch of words with a smallest period q, at least 4 * q
and at least 6 words long. Its words q apart are equal, so it shares
length - q words with itself, moved by q. That guaranteed overlap is the
length of the k-grams that are indexed: 5 words for a period of 1, and 3 * Q
for all periods from Q up to 2 * Q. A k-gram no shorter than the period comes
back after exactly one period, so only an occurrence and the next one in the
same text form a seed, however often a phrase occurs.

Seeds are extended along their diagonal, the lag between both occurrences. The
furthest place covered so far is kept per lag: a seed inside it belongs to the
run that is already being extended and starts no other.

Positions whose k-gram occurs once are dropped before the next longer k-gram,
so ordinary prose is sorted once. Words are compared by 64-bit hashes within one
text. Null and empty texts have no words and no runs. Texts of any length are
taken whole: a text needs about 100 bytes of memory a word. Every input row
gives one output row with all its columns; repeated rows are judged alike.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from llm.hashing import WORD_BASE, WORD_BASE_INVERSE, Words, mix, pieces, powers, prefix_hashes, segments

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN = "struct<start:bigint,length:bigint,period:bigint>"


def word_sequence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, and the n + 1 word offsets of the texts."""
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts) + 1, np.int64)
    for owner, segment in segments(texts):
        words = Words(segment)
        hashes.append(words.hashes)
        np.add.at(counts, owner + 1, np.diff(words.first))
    return np.concatenate(hashes), np.cumsum(counts)


def covered_diagonals(place: np.ndarray, lag: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last seed of every diagonal stretch, given seeds in order of lag and place.

    A seed next to the furthest one covered on its lag extends that stretch;
    any other opens a new one.
    """
    opens = np.ones(len(place), bool)
    opens[1:] = (lag[1:] != lag[:-1]) | (place[1:] != place[:-1] + 1)
    first = np.flatnonzero(opens)
    return first, np.append(first[1:], len(place)) - 1 if len(first) else first


def find_runs(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """All runs of all texts as rows (start, length, period), start counted over the batch, in that order."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    end, salt = offsets[1:][text], mix(text.astype(np.uint64) + np.uint64(1))
    sums, inverse = prefix_hashes(hashes, WORD_BASE), powers(WORD_BASE_INVERSE, len(hashes) + 1)
    place, found, least = np.arange(len(hashes)), [np.zeros((0, 3), np.int64)], 1
    while len(place):
        k = LEAST_WORDS - 1 if least == 1 else (LEAST_PERIODS - 1) * least
        place = place[place + k <= end[place]]
        grams = mix((sums[place + k] - sums[place]) * inverse[place]) ^ salt[place]
        order = np.argsort(grams, kind="stable")
        grams, ordered = grams[order], place[order]
        again = grams[1:] == grams[:-1]
        lag = ordered[1:] - ordered[:-1]
        seed = np.flatnonzero(again & (lag >= least) & (lag < 2 * least))
        seed = seed[np.lexsort((ordered[seed], lag[seed]))]
        seed_place, seed_lag = ordered[seed], lag[seed]
        first, last = covered_diagonals(seed_place, seed_lag)
        period = seed_lag[first]
        length = seed_place[last] - seed_place[first] + k + period
        long = length >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
        found.append(np.stack([seed_place[first], length, period], axis=1)[long])
        repeated = np.zeros(len(ordered), bool)
        repeated[1:] = again
        repeated[:-1] |= again
        place = np.sort(ordered[repeated])
        least *= 2
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def later_periods(runs: np.ndarray, n_words: int) -> np.ndarray:
    """Which words lie in a run behind its first period."""
    steps = np.zeros(n_words + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return np.cumsum(steps[:-1]) > 0


def describe_runs(texts: pa.Array) -> pa.Array:
    """(runs, collapsed) of every text."""
    all_runs, counts, collapsed = [np.zeros((0, 3), np.int64)], [], []
    for _, piece in pieces(texts):
        hashes, offsets = word_sequence(piece)
        runs = find_runs(hashes, offsets)
        dropped = later_periods(runs, len(hashes))
        owner = np.searchsorted(offsets, runs[:, 0], side="right") - 1
        counts.append(np.bincount(owner, minlength=len(piece)))
        runs[:, 0] -= offsets[owner]
        all_runs.append(runs)
        for i, text in enumerate(piece):
            words = (text.as_py() or "").encode().split()  # splits at the same six characters
            if counts[-1][i]:
                words = [w for w, gone in zip(words, dropped[offsets[i] : offsets[i + 1]].tolist()) if not gone]
            collapsed.append(b" ".join(words).decode())
    runs = np.concatenate(all_runs)
    rows = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in range(3)], ["start", "length", "period"])
    places = np.append(0, np.cumsum(np.concatenate([np.zeros(0, np.int64), *counts])))
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(places, pa.int32()), rows), pa.array(collapsed, pa.string())], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """``runs``, an array of (start, length, period) in words, and ``collapsed``, the text with one period of each run."""
    return F.arrow_udf(describe_runs, f"struct<runs:array<{RUN}>,collapsed:string>")(text)


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with one period kept of every run; words are joined by single blanks."""
    return docs.withColumn(text, periodic_runs(F.col(text))["collapsed"])


def report_runs(docs: DataFrame) -> DataFrame:
    """Per row of (doc_id, text): the number of runs, the run with most periods, and checksums.

    Of runs with equally many periods the first counts, then the one with the
    shortest period; they are compared as exact fractions.
    """

    def denser(best: Column, run: Column) -> Column:
        return F.when(best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best)

    found = docs.select("doc_id", periodic_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    best = F.aggregate("runs", F.lit(None).cast(RUN), denser)
    return found.select("doc_id", "runs", "collapsed", best.alias("best")).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.floor(1000 * F.col("best.length") / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
