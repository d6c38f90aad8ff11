"""The conversation trie against one built from plain tuples, in shards of every size."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from tripflow.llm.prefix_trie import DoubleArray, build, paths, trie
from tripflow.llm.queries import trie_summary


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = defaultdict(set), defaultdict(list)
    for c in sorted(conversations):
        turns = tuple(conversations[c])
        ends[turns].append(c)
        for d in range(len(turns) + 1):
            members[turns[:d]].add(c)
    children = defaultdict(int)
    for node in members:
        if node:
            children[node[:-1]] += 1
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for d in range(len(node) + 1):
            leaves[node[:d]] += not children[node]
            saved[node[:d]] += (len(own) - 1) * len(node[-1][1].split()) if node else 0
    return {(min(own), len(node), min(members[node[:-1]]) if node else None, len(own), children[node], leaves[node],
             saved[node], sha256(",".join(map(str, ends[node])).encode()).hexdigest()) for node, own in members.items()}


def rows_of(conversations: dict) -> list[tuple]:
    return [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]


# conversations made up for the test
def made_up(rng: random.Random) -> dict[int, list[tuple[str, str]]]:
    turn = lambda: (rng.choice(["user", "assistant"]), " ".join(rng.choice("ab") for _ in range(rng.randint(0, 3))))
    greeting = [("user", "hello there"), ("assistant", "hello")]
    out = {c: [turn() for _ in range(rng.randint(0, 6))] for c in range(60)}
    out |= {c: list(greeting) for c in range(100, 160)}                   # one conversation that many share
    out |= {c: greeting + [turn() for _ in range(rng.randint(1, 4))] for c in range(200, 230)}
    return out | {500: greeting * 40}


@pytest.mark.parametrize("shard_turns", [1, 7, 60, 1 << 20])
def test_nodes_equal_plain_ones(spark, shard_turns):
    conversations = made_up(random.Random(shard_turns))
    turns = spark.createDataFrame(rows_of(conversations), "conv_id long, place long, role string, text string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    got = [tuple(r) for r in trie_summary(turns, ids, shard_turns).collect()]
    assert len(got) == len(set(got)) and set(got) == plain_trie(conversations)


def test_double_array_finds_just_what_it_holds():
    rng = random.Random(3)
    rows = sorted({tuple(rng.randint(1, 40) for _ in range(rng.randint(1, 4))) for _ in range(300)})
    size = np.array([len(r) for r in rows])
    own = build(size, np.cumsum(size) - size, np.array([t for r in rows for t in r]))
    held = {r[:d] for r in rows for d in range(len(r) + 1)}
    assert (own.check != -1).sum() == len(held)
    for _ in range(3000):
        node, path = np.array([0]), ()
        while node[0] >= 0:
            assert path in held
            path += (rng.randint(1, 41),)
            node = own.step(node, np.array(path[-1:]))
        assert path not in held


def test_many_siblings_share_slots():
    own = DoubleArray()
    own.add(np.zeros(1000, np.int64), np.arange(1, 1001))
    children = own.step(np.zeros(1000, np.int64), np.arange(1, 1001))
    own.add(np.repeat(np.sort(children), 2), np.tile([5, 900], 1000))
    assert own.top < 6000


def test_odd_rows(spark):
    schema = "conv_id long, place long, role string, text string, node string"
    rows = [(None, 1, "user", "a", "x"), (1, None, None, None, "x"), (1, 0, "user", "a b", "x"), (1, 0, "user", "a b", "x")]
    df = spark.createDataFrame(rows, schema)
    got = sorted(trie_summary(df, df.select("conv_id")).collect(), key=lambda r: r["depth"])
    assert [(r["depth"], r["n_convs"], r["n_children"], r["parent_conv_id"]) for r in got] == [
        (0, 1, 1, None), (1, 1, 1, 1), (2, 1, 1, 1), (3, 1, 0, 1)]
    assert trie_summary(df.limit(0), df.limit(0).select("conv_id")).collect() == []
    nodes, ends = trie(paths(df, "conv_id", "place", ["role", "text"], df["place"] * 0))
    assert nodes.count() == 4 and [r["ends"] for r in ends.collect()] == [[1]]
