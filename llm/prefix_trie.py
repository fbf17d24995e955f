"""The prefix trie of conversations: which openings are shared, by how many, and what sharing them would save.

Conversations are put in lexicographic order of their turns and cut into
ranges, so that the conversations below any node of the trie lie next to each
other. Within a range, the longest common prefix of each conversation with the
one before is kept in a sparse table of range minima. Every prefix then finds
how far its conversations reach to the left and to the right by its own binary
search over that table, without a stack or any order among the prefixes. All
measures of a node are sums over its interval.

Only nodes on the path to a range's first or last conversation can reach into
the next range. They are few, whatever the number of conversations, and are
added up over the ranges. A group of equal conversations is cut like any other
stretch, as ids break ties.

Turns are told apart by 128-bit digests of role and text. Null role and text
are empty, a null turn comes first, and turns of equal number are ordered by
their digests. Repeated rows are turns of their own. Rows without conv_id belong
to no conversation and are left out. Other columns are ignored. An empty table
has no nodes. A range must fit into a task's memory, at about 200 bytes a turn.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.session import storage_root
from llm.corpus import stored

#: A turn in a conversation's key: a digest of role and text, and the bytes of the text.
CODE = np.dtype([("high", "<u8"), ("low", "<u8"), ("size", ">u4")])
#: Turns that are searched in one task, about.
RANGE_TURNS = 500_000
#: Ids of equal conversations that travel in one row.
IDS_PER_ROW = 10_000
NO_IDS = hashlib.sha256(b"").hexdigest()
MEASURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE = f"conv_id long, depth long, parent_conv_id long, {MEASURES}, ends_sha256 string"
#: Nodes as a range sees them: ``node`` and ``above`` name a node and its parent where these reach into other ranges.
FOUND = f"{NODE}, node binary, above binary, range int, row int, ends binary"


def conversation_keys(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """(conv_id, key) with the codes of a conversation's turns in order, one after the other."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    code = F.concat(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)), F.lpad(F.hex(F.octet_length(text)), 8, "0"))
    coded = turns.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), F.struct("turn", code.alias("code")).alias("turn"))
    keys = coded.groupBy("conv_id").agg(F.unhex(F.array_join(F.transform(F.sort_array(F.collect_list("turn")), lambda t: t["code"]), "")).alias("key"))
    if conversations is None:
        return keys
    named = conversations.where(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    return named.join(keys, "conv_id", "left").select("conv_id", F.coalesce("key", F.lit(b"")).alias("key"))


class RangeMinimum:
    """Minima over any stretch of an array, from one row for each power of two."""

    def __init__(self, values: np.ndarray):
        self.rows = [values]
        while 2 << (len(self.rows) - 1) <= len(values):
            last, span = self.rows[-1], 1 << (len(self.rows) - 1)
            self.rows.append(np.minimum(last[:-span], last[span:]))

    def minimum(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The smallest value from each ``first`` to its ``last``, both included."""
        level = np.frexp((last - first + 1).astype(float))[1] - 1
        out = np.empty(len(first), self.rows[0].dtype)
        for i in np.unique(level):
            at = level == i
            out[at] = np.minimum(self.rows[i][first[at]], self.rows[i][last[at] - (1 << i) + 1])
        return out

    def reach(self, place: np.ndarray, least: np.ndarray, right: bool) -> np.ndarray:
        """How many values next to ``place`` are at least ``least``: from it on to the right, or before it to the left."""
        steps = np.zeros(len(place), np.int64)
        for i in reversed(range(len(self.rows))):
            row, span = self.rows[i], 1 << i
            start = place + steps if right else place - steps - span
            inside = (start >= 0) & (start < len(row))
            steps += span * (inside & (row[np.clip(start, 0, len(row) - 1)] >= least))
        return steps


def common_turns(a: np.ndarray, b: np.ndarray) -> int:
    """The number of turns that two conversations begin with alike."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(a[:n] != b[:n])
    return int(differ[0]) if len(differ) else n


def neighbours_in_common(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For every conversation but the first, the turns that it begins with like the one before."""
    shared = np.minimum(np.diff(offsets)[1:], np.diff(offsets)[:-1])
    if not shared.sum():
        return shared
    pair = np.repeat(np.arange(len(shared)), shared)
    turn = np.arange(len(pair)) - np.repeat(np.cumsum(shared) - shared, shared)
    differ = codes[offsets[1:-1][pair] + turn] != codes[offsets[:-2][pair] + turn]
    out = shared.copy()
    np.minimum.at(out, pair[differ], turn[differ])
    return out


def path_names(codes: np.ndarray, depth: int) -> list[bytes]:
    """Names of the nodes from the root to ``depth`` on the path of a conversation."""
    path = hashlib.md5()
    names = [path.digest()]
    for code in codes[:depth]:
        path.update(code.tobytes())
        names.append(path.digest())
    return names


def search_range(ids: np.ndarray, keys: pa.Array, before: bytes | None, after: bytes | None, number: int) -> list[pa.RecordBatch]:
    """The nodes of one range of conversations in order; ``before`` and ``after`` are the keys next to it."""
    m = len(ids)
    joined = b"".join(keys.to_pylist())
    codes = np.frombuffer(joined, CODE)
    offsets = np.append(0, np.cumsum([len(k.as_py()) // CODE.itemsize for k in keys])).astype(np.int64)
    length, bytes_before = np.diff(offsets), np.append(0, np.cumsum(codes["size"].astype(np.int64)))
    common = np.zeros(m + 1, np.int64)
    common[1:-1] = neighbours_in_common(codes, offsets)
    common[0] = -1 if before is None else common_turns(np.frombuffer(before, CODE), codes[: length[0]])
    common[-1] = -1 if after is None else common_turns(np.frombuffer(after, CODE), codes[offsets[-2] :])

    # the prefixes: each at the conversation that has it first in this range
    known = np.append(-1, common[1:-1])
    opened = length - known
    first = np.repeat(np.arange(m), opened)
    depth = np.arange(len(first)) - np.repeat(np.cumsum(opened) - opened, opened) + known[first] + 1
    inner = RangeMinimum(common[1:-1]) if m > 1 else None
    last = first + (inner.reach(first, depth, True) if inner else 0)
    # the parent lies at the conversation to which the prefix without its last turn reaches back
    above = first - (inner.reach(first, depth - 1, False) if inner else 0)
    smallest = RangeMinimum(ids)
    n = last - first + 1

    def total(values: np.ndarray) -> np.ndarray:
        sums = np.append(0, np.cumsum(values))
        return sums[last + 1] - sums[first]

    size = bytes_before[offsets[1:]] - bytes_before[offsets[:-1]]
    up_to = lambda conversation, turns: bytes_before[offsets[conversation] + np.maximum(turns, 0)] - bytes_before[offsets[conversation]]
    new = size - up_to(np.arange(m), common[:-1])  # bytes of turns that open a node, over all ranges
    own_new = size[first] - up_to(first, np.maximum(depth - 1, common[first]))
    saved = total(size) - n * up_to(first, depth - 1) - (total(new) - new[first] + own_new)
    # a child opens where a conversation goes on and shares no more than this prefix with the one before
    parent = np.full(len(first), -1)
    start_of = np.cumsum(opened) - opened
    below = depth > 0
    parent[below] = (start_of[above] + depth - 1 - (known[above] + 1))[below]
    children = np.bincount(parent[below & (depth > common[first])], minlength=len(first))
    leaves = total(common[1:] < length)

    reaches = ((first == 0) & (depth <= common[0])) | ((last == m - 1) & (depth <= common[-1]))
    names = np.full(len(first), None, object)
    for conversation, deepest in ((0, common[0]), (m - 1, common[-1])):
        path = np.array(path_names(codes[offsets[conversation] : offsets[conversation + 1]], max(0, int(deepest))), object)
        on_path = reaches & (first <= conversation) & (last >= conversation) & (depth <= deepest)
        names[on_path] = path[depth[on_path]]

    digest, ends = np.full(len(first), NO_IDS, object), []
    distinct = np.append(np.flatnonzero(known < length), m)  # the others equal the one before
    for a, b in zip(distinct[:-1].tolist(), distinct[1:].tolist()):
        node = start_of[a] + length[a] - (known[a] + 1)
        if reaches[node]:
            ends += [(names[node], i, ",".join(map(str, ids[i : min(b, i + IDS_PER_ROW)].tolist())).encode()) for i in range(a, b, IDS_PER_ROW)]
        else:
            digest[node] = hashlib.sha256(",".join(map(str, ids[a:b].tolist())).encode()).hexdigest()
    smallest_id = smallest.minimum(first, last)
    columns = {
        "conv_id": smallest_id, "depth": depth,
        "parent_conv_id": pa.array(np.where(below, smallest_id[parent], 0), mask=~below),
        "n_convs": n, "n_children": children, "n_leaves": leaves, "saved_tokens": saved,
        "ends_sha256": pa.array(digest, pa.string()),
        "node": pa.array(names, pa.binary()), "above": pa.array(np.where(below, names[parent], None), pa.binary()),
        "range": pa.array(np.full(len(first), number), pa.int32()), "row": pa.nulls(len(first), pa.int32()), "ends": pa.nulls(len(first), pa.binary()),
    }
    nodes = pa.RecordBatch.from_pydict(columns)
    if not ends:
        return [nodes]
    extra = {f.name: pa.nulls(len(ends), f.type) for f in nodes.schema}
    extra |= {
        "node": pa.array([e[0] for e in ends], pa.binary()), "range": pa.array([number] * len(ends), pa.int32()),
        "row": pa.array([e[1] for e in ends], pa.int32()), "ends": pa.array([e[2] for e in ends], pa.binary()),
    }
    return [nodes, pa.RecordBatch.from_pydict(extra)]


def digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One checksum of the joined ids of each node; rows come in order of node and ids."""
    node, running = None, None

    def result() -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [running.hexdigest()]})

    for batch in batches:
        for name, ids in zip(batch["node"].to_pylist(), batch["ends"].to_pylist()):
            if running is None or name != node:
                if running is not None:
                    yield result()
                node, running = name, hashlib.sha256(ids)
            else:
                running.update(b"," + ids)
    if running is not None:
        yield result()


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, range_turns: int = RANGE_TURNS) -> DataFrame:
    """One row for every distinct beginning of the conversations in (conv_id, turn, role, text), the empty one included.

    ``conversations`` may name more conv_ids, which have no turns. Returns
    conv_id, the smallest with that beginning; depth in turns; parent_conv_id;
    n_convs with that beginning; n_children; n_leaves below it; saved_tokens, the
    UTF-8 bytes of text that a cache of shared beginnings would not repeat below
    it; and ends_sha256 of the conv_ids that end there.
    """
    spark = turns.sparkSession
    storage_root(spark)
    keys = stored(conversation_keys(turns, conversations), "conversations")
    size = keys.agg(F.sum(F.length("key") / CODE.itemsize + 1)).first()[0] or 0
    ranges = max(1, math.ceil(size / range_turns))
    ordered = keys.repartitionByRange(ranges, "key", "conv_id").sortWithinPartitions("key", "conv_id").checkpoint()
    placed = ordered.withColumn("range", F.spark_partition_id())
    # two keys of each range, whatever the number of conversations
    edges = sorted(placed.groupBy("range").agg(F.min("key").alias("first"), F.max("key").alias("last")).collect())
    before = {b["range"]: bytes(a["last"]) for a, b in zip(edges[:-1], edges[1:])}
    after = {a["range"]: bytes(b["first"]) for a, b in zip(edges[:-1], edges[1:])}
    sides = spark.sparkContext.broadcast((before, after))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [b for b in batches if len(b)]
        if parts:
            rows = pa.Table.from_batches(parts)
            number = rows["range"][0].as_py()
            yield from search_range(rows["conv_id"].to_numpy(), rows["key"].combine_chunks(), sides.value[0].get(number), sides.value[1].get(number), number)

    found = stored(placed.mapInArrow(search, FOUND), "trie")
    nodes = found.where(F.col("conv_id").isNotNull())
    inner = nodes.where(F.col("node").isNull())
    shared = nodes.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("above").alias("above"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    ends = found.where(F.col("ends").isNotNull()).select("node", "range", "row", "ends").repartition("node").sortWithinPartitions("node", "range", "row")
    digests = ends.select("node", "ends").mapInArrow(digest_ends, "node binary, ends_sha256 string")
    shared = stored(shared.join(digests, "node", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(NO_IDS))), "shared_nodes")
    # at most the turns of two conversations for each range
    parents = F.broadcast(shared.select(F.col("node").alias("above"), F.col("conv_id").alias("above_id")))
    order = [f.split()[0] for f in NODE.split(", ")]
    every = inner.select(*order, "above").unionByName(shared.withColumn("parent_conv_id", F.lit(None).cast("long")).select(*order, "above"))
    return every.join(parents, "above", "left").withColumn("parent_conv_id", F.coalesce("above_id", "parent_conv_id")).select(*order)
