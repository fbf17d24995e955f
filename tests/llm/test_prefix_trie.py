"""The conversation trie against a dictionary of all prefixes."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from llm.prefix_trie import RangeMinimum, conversation_trie


def brute_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv_id, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv_id)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    children = {p: sum(len(q) == len(p) + 1 for q in below[p]) for p in members}
    return sorted((
        min(ids), len(p), min(members[p[:-1]]) if p else None, len(ids), children[p],
        sum(children[q] == 0 for q in below[p]),
        sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q),
        hashlib.sha256(",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(p)).encode()).hexdigest(),
    ) for p, ids in members.items())


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    """Short turns from a small stock, with a group of equal conversations, made up for the test."""
    draw = random.Random(3)
    out = {i: [(draw.choice(["user", "assistant"]), draw.choice(["", "hé", "b", "long text"])) for _ in range(draw.randint(0, 6))] for i in range(120)}
    out |= {i: [("user", "b"), ("assistant", "same")] for i in range(500, 560)}
    return out | {i: [("user", "b"), ("assistant", "same"), ("user", str(i % 3))] for i in range(600, 640)}


@pytest.mark.parametrize("range_turns", [20, 100_000])
def test_trie_matches_brute_force(spark, range_turns):
    conversations = made_up_conversations()
    rows = [(c, i if i else None, r or None, t or None, 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 0, "user", "no conversation", 1)], "conv_id long, turn long, role string, text string, depth long")
    ids = spark.createDataFrame([(c,) for c in conversations] + [(3,), (None,)], "conv_id long")
    got = conversation_trie(turns, ids, range_turns)
    assert got.columns == ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    assert sorted(map(tuple, got.collect()), key=lambda r: tuple(x if x is not None else -1 for x in r)) == sorted(brute_trie(conversations), key=lambda r: tuple(x if x is not None else -1 for x in r))


def test_only_the_root_and_nothing_at_all(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(turns).collect() == []
    root = conversation_trie(turns, spark.createDataFrame([(5,), (12,)], "conv_id long")).collect()
    assert list(map(tuple, root)) == [(5, 0, None, 2, 0, 1, 0, hashlib.sha256(b"5,12").hexdigest())]


def test_range_minimum():
    draw = np.random.default_rng(1)
    values = draw.integers(0, 6, 37)
    table = RangeMinimum(values)
    for place in range(38):
        for least in range(7):
            right = next((i for i in range(place, 37) if values[i] < least), 37) - place
            left = place - next((i + 1 for i in reversed(range(place)) if values[i] < least), 0)
            assert table.reach(np.array([place]), np.array([least]), True)[0] == right
            assert table.reach(np.array([place]), np.array([least]), False)[0] == left
