"""Find the windows of a corpus that repeat, without a row per position.

A window is ``span`` consecutive units (words or bytes) of one document. There
are as many windows as units, far too many to shuffle, so they meet in steps:

1. Each window samples the ``gram`` units inside it with the smallest hash.
   Equal windows sample equal grams at equal places, and neighbouring windows
   share theirs, so few are sent. A gram that occurs once in the corpus settles
   all windows that sampled it: they are unique.
2. With each gram goes a hash of its surroundings, the stretch that those
   windows cover. Surroundings that occur again settle all of their windows too.
3. Only where grams agree but surroundings differ (a copy begins, ends or was
   edited there) are single windows sent and compared.

Documents are first brought together in slices by their own hash. A slice sends
each different gram, surroundings or window once, with its first place, however
many of its documents share it; Spark deals the rows by the hash of the gram or
window. So a passage that a third of all documents share costs one row a slice,
and the windows at its ends, which differ in each document, spread over all
tasks. Rows grow with the text, whatever the number of slices. Only repeats are
answered: an answer names the slice and the number of the row in what it sent,
which the slice finds again from its texts.

Texts count as equal when two 64-bit hashes agree: that of the gram and that of
the surroundings or window around it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from llm.corpus import slice_count, stored
from llm.hashing import BASE, BASE_INVERSE, Words, mix, pieces, powers, prefix_hashes, sliding_min, text_bytes

GRAMS = "slice int, record int, key long, around long, crowded boolean"
WINDOWS = "slice int, record int, key long, hash long"
#: Goes along where the first occurrence counts.
PLACE = ", doc long, start int"
#: Different surroundings of one gram that a slice sends; of more, it sends only that they differ.
CROWD = 4
#: Answers about surroundings: they occur elsewhere; their single windows have to be compared.
AGAIN, ASK = 1, 2


def answers(found: pa.Table, step: int, sent: int) -> np.ndarray:
    """The answer to each of the ``sent`` rows of a step, 0 where none came."""
    out = np.zeros(sent, np.uint8)
    own = found["step"].to_numpy() == step
    out[found["record"].to_numpy()[own]] = found["verdict"].to_numpy()[own]
    return out


def changes(*keys: np.ndarray) -> np.ndarray:
    """Where sorted records differ from the one before."""
    out = np.ones(len(keys[0]), bool)
    out[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return out


@dataclass(frozen=True)
class Units:
    """A batch of documents as units with hashes: where each document starts, and their running sums."""

    values: np.ndarray
    first: np.ndarray

    def sums(self) -> tuple[np.ndarray, np.ndarray]:
        return prefix_hashes(self.values, BASE), powers(BASE_INVERSE, len(self.values) + 1)


def byte_units(texts: pa.Array) -> Units:
    raw, offsets = text_bytes(texts)
    return Units(raw.astype(np.uint64) + np.uint64(1), offsets)


def word_units(texts: pa.Array) -> Units:
    words = Words(texts)
    return Units(words.hashes, words.first)


@dataclass(frozen=True)
class RepeatFinder:
    """Windows of ``span`` units that occur elsewhere; with ``earlier``, only those that occurred before.

    Before means in a document with a smaller id, or at an earlier start of the same one.
    """

    units: Callable[[pa.Array], Units]
    span: int
    gram: int
    earlier: bool

    def sample(self, texts: pa.Array) -> dict[str, np.ndarray]:
        """The sampled grams of a batch: hash, surroundings, document, first window and number of windows."""
        units = self.units(texts)
        sums, inverse = units.sums()
        n = len(units.values)
        if n < self.span:
            return {f: np.zeros(0, np.uint64 if f in ("key", "around") else np.int64) for f in ("key", "around", "text", "start", "count")}
        grams = mix((sums[self.gram :] - sums[: -self.gram]) * inverse[: n - self.gram + 1])
        # the place in the low bits: the leftmost of equal grams is taken, and is read off the minimum
        low = np.uint64((1 << int(n).bit_length()) - 1)
        place = sliding_min((grams & ~low) | np.arange(len(grams), dtype=np.uint64), self.span - self.gram + 1) & low
        text = np.repeat(np.arange(len(texts)), np.diff(units.first))[: len(place)]
        inside = np.arange(len(place)) + self.span <= units.first[text + 1]
        starts = np.flatnonzero(inside)
        place, text = place[starts].astype(np.int64), text[starts]
        new = np.ones(len(starts), bool)
        new[1:] = (place[1:] != place[:-1]) | (text[1:] != text[:-1])
        head = np.flatnonzero(new)
        count = np.diff(np.append(head, len(starts)))
        a, at = starts[head], place[head]
        b = a + count - 1 + self.span
        around = mix((sums[b] - sums[a]) * inverse[a]) ^ mix(((at - a) << 20 | count).astype(np.uint64))
        return {"key": grams[at], "around": around, "text": text[head], "start": a - units.first[text[head]], "count": count}

    def windows(self, texts: pa.Array, text: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The hash of each asked window, and the record that asked for it."""
        units = self.units(texts)
        sums, inverse = units.sums()
        owner = np.repeat(np.arange(len(text)), count)
        a = np.repeat(units.first[text] + start - (np.cumsum(count) - count), count) + np.arange(len(owner))
        return mix((sums[a + self.span] - sums[a]) * inverse[a]), owner

    def repeated(self, group: np.ndarray, records: dict[str, np.ndarray]) -> np.ndarray:
        """Which records have an equal one elsewhere, or earlier; ``group`` numbers equal records."""
        if not self.earlier:
            return np.bincount(group)[group] > 1
        doc, start = records["doc"], records["start"]
        order = np.lexsort((start, doc, group))
        lead = order[changes(group[order])]
        first = np.zeros(len(lead), np.int64)
        first[group[lead]] = lead
        return (doc != doc[first[group]]) | (start != start[first[group]])

    def again(self, *same: str) -> Column:
        """``repeated`` for the rows of all slices, of which those with equal columns ``same`` are equal."""
        group = Window.partitionBy(*same)
        return F.rank().over(group.orderBy("doc", "start")) > 1 if self.earlier else F.count("*").over(group) > 1

    def rows(self, source: int, places: dict[str, np.ndarray], **values: np.ndarray) -> pa.Table:
        """What a slice sends, numbered; ``places`` hold the document and start of each row."""
        n = len(places["start"])
        columns = {"slice": np.full(n, source, np.int32), "record": np.arange(n, dtype=np.int32)}
        columns |= {f: v.view(np.int64) if v.dtype == np.uint64 else v for f, v in values.items()}
        return pa.table(columns | ({"doc": places["doc"], "start": places["start"].astype(np.int32)} if self.earlier else {}))


@dataclass(frozen=True)
class Stretches:
    """The sampled grams of a slice of documents, sorted so that equal ones lie together, the first place first."""

    finder: RepeatFinder
    texts: pa.Table
    records: dict[str, np.ndarray]
    #: The number of each record's surroundings, and for each of these its first record and whether its gram is crowded.
    kind: np.ndarray
    head: np.ndarray
    crowded: np.ndarray
    #: Which surroundings are sent.
    sent: np.ndarray

    @classmethod
    def of(cls, finder: RepeatFinder, texts: pa.Table) -> Stretches:
        found = []
        for first, piece in pieces(texts["text"]):
            found.append(finder.sample(piece))
            found[-1]["text"] = found[-1]["text"] + first
        r = {f: np.concatenate([x[f] for x in found]) for f in found[0]}
        r["doc"] = texts["doc"].to_numpy()[r["text"]]
        order = np.lexsort((r["start"], r["doc"], r["around"], r["key"]))
        r = {f: v[order] for f, v in r.items()}
        new = changes(r["key"], r["around"])
        head = np.flatnonzero(new)
        new_gram = changes(r["key"][head])
        gram = np.cumsum(new_gram) - 1
        crowded = np.bincount(gram)[gram] > CROWD
        return cls(finder, texts, r, np.cumsum(new) - 1, head, crowded, np.flatnonzero(~crowded | new_gram))

    def send(self) -> pa.Table:
        first = {f: v[self.head[self.sent]] for f, v in self.records.items()}
        return self.finder.rows(self.texts["slice"][0].as_py(), first, key=first["key"], around=first["around"], crowded=self.crowded[self.sent])

    def settle(self, found: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Which records are repeated as a whole, and which have to compare their windows."""
        verdict = np.zeros(len(self.head), np.uint8)
        verdict[self.sent] = answers(found, 0, len(self.sent))
        verdict[self.crowded] = ASK
        verdict = verdict[self.kind]
        again = self.finder.repeated(self.kind, self.records) | (verdict & AGAIN > 0)
        speaks = ~again
        speaks[self.head] = True  # windows that are settled here still count for others
        return again, (verdict & ASK > 0) & speaks

    def windows(self, asks: np.ndarray) -> dict[str, np.ndarray]:
        """The windows of the asking records by hash, the first place first."""
        r, out = self.records, []
        for first, piece in pieces(self.texts["text"]):
            own = np.flatnonzero(asks & (r["text"] >= first) & (r["text"] < first + len(piece)))
            hashes, owner = self.finder.windows(piece, r["text"][own] - first, r["start"][own], r["count"][own])
            step = np.arange(len(owner)) - np.searchsorted(owner, owner)
            out.append({"hash": hashes, "key": r["key"][own][owner], "text": r["text"][own][owner], "doc": r["doc"][own][owner], "start": r["start"][own][owner] + step})
        w = {f: np.concatenate([x[f] for x in out]) for f in out[0]}
        order = np.lexsort((w["start"], w["doc"], w["key"], w["hash"]) if self.finder.earlier else (w["key"], w["hash"]))
        return {f: v[order] for f, v in w.items()}


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` as (doc_id, text) with the slice of each document; a null id sorts first."""
    slices = slice_count(docs.sparkSession)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    number = F.coalesce("doc_id", F.lit(-(1 << 63)))
    return rows.select("doc_id", "text", number.alias("doc"), F.pmod(F.xxhash64(number, "text"), F.lit(slices)).cast("int").alias("slice"))


def find_repeats(docs: DataFrame, finder: RepeatFinder) -> DataFrame:
    """The answers about all grams and windows that the slices of keyed ``docs`` send: slice, step, record, verdict."""
    place = PLACE if finder.earlier else ""

    def send(texts: pa.Table) -> pa.Table:
        return Stretches.of(finder, texts).send()

    def ask(texts: pa.Table, found: pa.Table) -> pa.Table:
        own = Stretches.of(finder, texts)
        windows = own.windows(own.settle(found)[1])
        first = np.flatnonzero(changes(windows["hash"], windows["key"]))
        windows = {f: v[first] for f, v in windows.items()}
        return finder.rows(texts["slice"][0].as_py(), windows, key=windows["key"], hash=windows["hash"])

    gram, same = Window.partitionBy("key"), Window.partitionBy("key", "around", "crowded")
    # each different surroundings of a branching gram are asked for once at least
    speaks = ~F.col("again") if finder.earlier else F.col("slice") == F.min("slice").over(same)
    branching = F.max("crowded").over(gram) | (F.min("around").over(gram) != F.max("around").over(gram))
    grams = docs.groupBy("slice").applyInArrow(send, GRAMS + place).repartition("key")
    grams = grams.withColumn("again", finder.again("key", "around", "crowded")).withColumn("speaks", speaks).withColumn("branching", branching)
    verdict = F.when(F.col("again"), AGAIN).otherwise(0) + F.when(F.col("branching") & F.col("speaks"), ASK).otherwise(0)
    settled = grams.where(~F.col("crowded")).select("slice", F.lit(0).alias("step"), "record", verdict.alias("verdict"))
    settled = stored(settled.where("verdict > 0"), "repeats")

    windows = docs.groupBy("slice").cogroup(settled.groupBy("slice")).applyInArrow(ask, WINDOWS + place)
    compared = windows.withColumn("again", finder.again("hash", "key")).where("again")
    return settled.union(compared.select("slice", F.lit(1), "record", F.lit(AGAIN)))


def report_repeats(docs: DataFrame, finder: RepeatFinder, report: Callable[[pa.Array, np.ndarray, np.ndarray], dict[str, list]], result: str) -> DataFrame:
    """Call ``report`` with texts, their unit offsets and which units lie in repeated windows.

    Returns doc_id and the columns of ``report``, a row for each row of ``docs``.
    """
    rows = keyed(docs)
    found = find_repeats(rows, finder)

    def finish(texts: pa.Table, found: pa.Table) -> pa.Table:
        own = Stretches.of(finder, texts)
        again, asks = own.settle(found)
        runs = {f: own.records[f][again] for f in ("text", "start", "count")}
        windows = own.windows(asks)
        new = changes(windows["hash"], windows["key"])
        group = np.cumsum(new) - 1
        elsewhere = answers(found, 1, int(new.sum())) > 0
        hits = np.flatnonzero(finder.repeated(group, windows) | elsewhere[group])
        windows["count"] = np.ones(len(group), np.int64)
        runs = {f: np.concatenate([v, windows[f][hits]]) for f, v in runs.items()}
        out = []
        for first, piece in pieces(texts["text"]):
            offsets = finder.units(piece).first
            here = (runs["text"] >= first) & (runs["text"] < first + len(piece))
            start = offsets[runs["text"][here] - first] + runs["start"][here]
            edges = np.bincount(start, minlength=offsets[-1] + 1) - np.bincount(start + runs["count"][here] - 1 + finder.span, minlength=offsets[-1] + 1)
            columns = report(piece, offsets, np.cumsum(edges)[:-1] > 0)
            out.append(pa.table({"doc_id": texts["doc_id"].slice(first, len(piece)), **columns}))
        return pa.concat_tables(out)

    return rows.groupBy("slice").cogroup(found.groupBy("slice")).applyInArrow(finish, f"doc_id long, {result}")
