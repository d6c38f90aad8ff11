"""The trie of all conversation beginnings, with totals for every node.

Conversations that start with the same turns share a path from the root. Sorted by their
turns they are dealt into shards, each a stretch of the trie. A shard packs its part into
a double array: the child of node s by turn t lies in slot BASE[s] + t, and CHECK there
names s. Turns have dense numbers, given in the order in which the trie is grown, so that
siblings lie close together. Walking the conversations through the arrays gives the nodes.

Only nodes on the paths of a shard's first and last conversation can go on in another
shard. These few upper nodes are merged over all shards, and their totals passed up the
paths on which they lie. A conversation that very many share is cut between shards too.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

#: Turns that one double array takes; it bounds a task's memory, not the result.
SHARD_TURNS = 1 << 20
FREE, ROOT = -1, 0
_TRIES = 64


class DoubleArray:
    """BASE and CHECK, grown level by level."""

    def __init__(self):
        self.base, self.check = np.zeros(1024, np.int64), np.full(1024, FREE, np.int64)
        self.check[ROOT] = -2       # taken, and no node's child
        self.low = self.top = 1     # below `low` all slots are taken, from `top` on none

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, FREE, np.int64)]

    def _free(self, n: int) -> np.ndarray:
        """The first n free slots."""
        span = 2 * n + 64
        while True:
            self._reserve(self.low + span)
            found = np.flatnonzero(self.check[self.low:self.low + span] == FREE)
            if len(found) >= n:
                return found[:n] + self.low
            span *= 2

    def _fit(self, turns: np.ndarray) -> int:
        """A base under which the slots of all `turns` (ascending) are free."""
        spread = turns - turns[0]
        starts = self._free(max(1, min(_TRIES, (1 << 20) // len(turns))))
        self._reserve(max(int(starts[-1]), self.top) + int(spread[-1]) + 1)
        fits = (self.check[starts[:, None] + spread] == FREE).all(1)
        return int(starts[fits.argmax()] if fits.any() else self.top) - int(turns[0])

    def add(self, nodes: np.ndarray, turns: np.ndarray) -> None:
        """Gives `nodes` children by `turns`: distinct pairs, sorted; all children of a node at once."""
        first = np.flatnonzero(np.r_[True, nodes[1:] != nodes[:-1]])
        count = np.diff(np.r_[first, len(nodes)])
        for at, k in zip(first[count > 1].tolist(), count[count > 1].tolist()):
            own, node = turns[at:at + k], nodes[at]
            self.base[node] = base = self._fit(own)
            self.check[base + own] = node
            self.top = max(self.top, base + int(own[-1]) + 1)
        single = first[count == 1]
        if len(single):             # an only child fits any free slot
            slots = self._free(len(single))
            self.base[nodes[single]] = slots - turns[single]
            self.check[slots] = nodes[single]
            self.low = int(slots[-1]) + 1
            self.top = max(self.top, self.low)

    def step(self, nodes: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """The children of `nodes` by `turns`, FREE where there is none."""
        slots = self.base[nodes] + turns
        inside = (slots > ROOT) & (slots < len(self.check))
        return np.where(inside & (self.check[np.where(inside, slots, ROOT)] == nodes), slots, FREE)


def dense(a: np.ndarray, b: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """A number from 1 on for each turn (a, b), in the order of first use, upper levels first."""
    order = np.lexsort((b, a))
    new = np.r_[True, (a[order][1:] != a[order][:-1]) | (b[order][1:] != b[order][:-1])]
    same = np.empty(len(a), np.int64)
    same[order] = np.cumsum(new) - 1
    by_level = np.argsort(depth, kind="stable")
    _, first = np.unique(same[by_level], return_index=True)
    number = np.empty(len(first), np.int64)
    number[np.argsort(first)] = np.arange(1, len(first) + 1)
    return number[same]


def _mixed(h: np.ndarray, x: np.ndarray) -> np.ndarray:
    """A hash of a path from that of the path before (h) and the next turn's (x)."""
    z = h * np.uint64(0x9E3779B97F4A7C15) + x + np.uint64(1)
    z = (z ^ z >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ z >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return z ^ z >> np.uint64(31)


def _levels(size: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each depth from 1 on with the conversations that reach it."""
    active, depth = np.flatnonzero(size > 0), 1
    while len(active):
        yield depth, active
        active, depth = active[size[active] > depth], depth + 1


def build(size: np.ndarray, start: np.ndarray, turn: np.ndarray) -> DoubleArray:
    """The double array of conversations with `size` turns from `start` on."""
    trie, at = DoubleArray(), np.full(len(size), ROOT)
    most = int(turn.max(initial=0)) + 1
    for depth, active in _levels(size):
        turns = turn[start[active] + depth - 1]
        edges = np.unique(at[active] * most + turns)
        trie.add(edges // most, edges % most)
        at[active] = trie.step(at[active], turns)
    return trie


def shard_nodes(conversation: np.ndarray, size: np.ndarray, a: np.ndarray, b: np.ndarray, words: np.ndarray) -> dict:
    """Columns of the nodes of one shard, whose conversations are sorted by their turns, then id.

    Nodes that may go on elsewhere are `shared`: their totals leave out themselves and each
    other. `side` tells whose path they are listed for, the first conversation's (0) or the
    last one's (1); what is on both counts in the first.
    """
    start = np.cumsum(size) - size
    depth_of = np.arange(len(a)) - np.repeat(start, size)
    turn = dense(a, b, depth_of)
    trie = build(size, start, turn)
    at, last = np.full(len(size), ROOT), len(size) - 1
    number = np.zeros(len(trie.check), np.int64)       # of a slot's node
    key = np.zeros((1, 2), np.uint64)
    keys, levels, parents = [key], [np.zeros(1, np.int64)], [np.full(1, -1)]
    counts, least, weight = [np.array([len(size)])], [np.array([conversation.min()])], [np.zeros(1, np.int64)]
    ends_at, sides, n = np.zeros(len(size), np.int64), [[0], [0]], 1
    upper, key_of = 0, key
    for depth, active in _levels(size):
        place = start[active] + depth - 1
        before = number[at[active]]
        at[active] = trie.step(at[active], turn[place])
        first = np.flatnonzero(np.r_[True, at[active][1:] != at[active][:-1]])
        own = np.arange(n, n + len(first))
        number[at[active][first]] = own
        h = key_of[before[first] - upper]
        key_of = np.c_[_mixed(h[:, 0], a[place[first]].view(np.uint64)), _mixed(h[:, 1], b[place[first]].view(np.uint64))]
        keys.append(key_of), levels.append(np.full(len(first), depth)), parents.append(before[first])
        counts.append(np.diff(np.r_[first, len(active)]))
        least.append(np.minimum.reduceat(conversation[active], first)), weight.append(words[place[first]])
        ends_at[active] = number[at[active]]
        if active[0] == 0:
            sides[0].append(n)
        if active[-1] == last:
            sides[1].append(n + len(first) - 1)
        upper, n = n, n + len(first)
    keys, depth, parent, members, least, weight = map(np.concatenate, (keys, levels, parents, counts, least, weight))
    shared = np.zeros(n, bool)
    shared[sides[0] + sides[1]] = True
    every_child = np.bincount(parent[1:], minlength=n)
    leaves = np.where(shared, 0, every_child == 0).astype(np.int64)
    saved = np.where(shared, 0, (members - 1) * weight)
    for low, high in reversed(list(zip(np.cumsum([len(x) for x in levels]), np.cumsum([len(x) for x in levels])[1:]))):
        np.add.at(leaves, parent[low:high], leaves[low:high])
        np.add.at(saved, parent[low:high], saved[low:high])
    order = np.argsort(ends_at, kind="stable")
    n_ends = np.bincount(ends_at, minlength=n)
    own_children = np.bincount(parent[1:][~shared[1:]], minlength=n)

    # the second path's nodes once more, to pass totals along it; those on both have no values of their own there
    again = np.array([i for i in sides[1] if i in set(sides[0])], np.int64) if sides[0] != sides[1] else np.empty(0, np.int64)
    rows = np.r_[np.arange(n), again]
    fresh = np.arange(len(rows)) < n
    only = lambda values: np.where(fresh, values[rows], 0)
    side = np.where(fresh & ~np.isin(rows, np.setdiff1d(sides[1], sides[0])), 0, 1)
    known = fresh & (parent[rows] >= 0) & ~shared[parent[rows]]
    binary = lambda k: pa.array([bytes(x) for x in k], pa.binary())
    raw = np.ascontiguousarray(keys).view("V16").ravel()
    return {
        "node": binary(raw[rows]), "parent": pa.array([None if p < 0 else bytes(raw[p]) for p in parent[rows]], pa.binary()),
        "shared": pa.array(shared[rows]), "side": pa.array(side.astype(np.int32)), "depth": pa.array(depth[rows]),
        "conv_id": pa.array(least[rows]), "parent_conv_id": pa.array(least[parent[rows]], mask=~known),
        "n_convs": pa.array(only(members)), "n_children": pa.array(only(own_children)), "n_leaves": pa.array(only(leaves)),
        "saved_tokens": pa.array(only(saved)), "words": pa.array(weight[rows]),
        "ends": pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(only(n_ends))], pa.int32()), pa.array(conversation[order])),
    }


SHARD = ("node binary, parent binary, shared boolean, side int, depth long, conv_id long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, words long, ends array<long>, shard long")


def paths(turns: DataFrame, conversation: str, order: str, content: list[str], words: Column,
          also: DataFrame | None = None) -> DataFrame:
    """(conversation, path): each conversation's turns in order, as hashes of `content` with their `words`.

    Turns are equal if all `content` columns are. Equal places in `order` go by hash, null ones
    come first. `also` lists conversations (one column) that may have no turns. Rows without a
    conversation are left out. A conversation's hashes are held by one task.
    """
    named = lambda df, name: df.where(df[name].isNotNull()).withColumn("conversation", df[name].cast("long"))
    turn = F.struct(F.col(order).alias("place"), F.xxhash64(*content).alias("a"),
                    F.xxhash64(F.lit("second"), *reversed(content)).alias("b"), F.coalesce(words.cast("long"), F.lit(0)).alias("words"))
    rows = named(turns, conversation).select("conversation", turn.alias("turn"))
    if also is not None:
        rows = rows.unionByName(named(also, also.columns[0]).select("conversation"), allowMissingColumns=True)
    return rows.groupBy("conversation").agg(F.transform(
        F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["a"], t["b"], t["words"])).alias("path"))


def trie(conversation_paths: DataFrame, shard_turns: int = SHARD_TURNS) -> tuple[DataFrame, DataFrame]:
    """The trie's nodes, and the conversations that end at each.

    Nodes: node (an id), conv_id (the smallest conversation through it), depth, parent_conv_id,
    n_convs, n_children, and over the node and all below it n_leaves and saved_tokens: the
    words of each node's turn times its conversations but one. Ends: node, conv_id and `ends`,
    ascending ids; a node with very many has several rows, in the order of conv_id. Without
    conversations there is no node, not even the root.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, turns, shard = [], 0, TaskContext.get().partitionId() << 32

        def give() -> pa.RecordBatch:
            whole = pa.Table.from_batches(held).combine_chunks()
            path = whole["path"].combine_chunks()
            path = path if isinstance(path, pa.Array) else path.chunk(0)
            a, b, words = (x.to_numpy(zero_copy_only=False) for x in path.flatten().flatten())
            size = path.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            out = shard_nodes(whole["conversation"].to_numpy(), size, a, b, words)
            return pa.RecordBatch.from_pydict(out | {"shard": pa.array(np.full(len(out["node"]), shard))})

        for batch in batches:
            at = 0
            ends = np.cumsum(batch.column("path").value_lengths().to_numpy(zero_copy_only=False) + 1)
            while at < batch.num_rows:
                done = int(ends[at - 1]) if at else 0
                n = max(1, int(np.searchsorted(ends, done + shard_turns - turns, side="right")) - at)
                held.append(batch.slice(at, n))
                at += n
                turns += int(ends[at - 1]) - done
                if turns >= shard_turns or at < batch.num_rows:
                    yield give()
                    held, turns, shard = [], 0, shard + 1
        if held:
            yield give()

    known = stored(conversation_paths, "paths")
    parts = stored(known.repartitionByRange("path", "conversation").sortWithinPartitions("path", "conversation")
                   .mapInArrow(pack, SHARD), "trie")
    nodes = ["conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    own = parts.where("not shared").select("node", "parent", "parent_conv_id", *nodes)
    upper = stored(_merged(parts.where("shared")).select("node", "parent", F.lit(None).cast("long").alias("parent_conv_id"),
                                                         *nodes), "upper-nodes")
    names = upper.select(F.col("node").alias("parent"), F.col("conv_id").alias("name"))
    below_upper = own.where("parent_conv_id is null").unionByName(upper).join(names, "parent", "left")
    return (own.where("parent_conv_id is not null").select("node", "parent_conv_id", *nodes)
            .unionByName(below_upper.select("node", F.col("name").alias("parent_conv_id"), *nodes)),
            parts.where(F.size("ends") > 0).select("node", F.get("ends", F.lit(0)).alias("conv_id"), "ends"))


def _merged(shared: DataFrame) -> DataFrame:
    """One row for each shared node, with totals over all shards."""
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    once = shared.groupBy("node").agg(
        *[F.first(c).alias(c) for c in ("parent", "depth", "words")], F.min("conv_id").alias("conv_id"), *sums,
        F.min(F.struct("shard", "side")).alias("owner"))
    kin = once.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kin"))
    once = stored(once.join(kin, "node", "left").withColumn("n_children", F.col("n_children") + F.coalesce("kin", F.lit(0))),
                  "shared-nodes")
    # each node counts on one of the paths that it lies on, for all nodes above it there
    counted = F.col("owner") == F.struct("shard", "side")
    upwards = Window.partitionBy("shard", "side").orderBy(F.desc("depth"))
    leaf, saving = (F.col("n_children") == 0).cast("long"), (F.col("n_convs") - 1) * F.col("words")
    more = (shared.select("node", "shard", "side", "depth")
            .join(once.select("node", "owner", leaf.alias("leaf"), saving.alias("saving")), "node")
            .select("node", *[F.sum(F.when(counted, F.col(c)).otherwise(0)).over(upwards).alias(c) for c in ("leaf", "saving")])
            .groupBy("node").agg(F.sum("leaf").alias("leaf"), F.sum("saving").alias("saving")))
    return once.join(more, "node").withColumns({"n_leaves": F.col("n_leaves") + F.col("leaf"),
                                                "saved_tokens": F.col("saved_tokens") + F.col("saving")})


def digests(ends: DataFrame) -> DataFrame:
    """(node, sha256) of each node's ends as decimal numbers joined by commas, read piece by piece."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, digest = None, None
        for batch in batches:
            out = []
            for own, ids in zip(batch["node"], batch["ends"]):
                text = ",".join(map(str, ids.tolist())).encode()
                if own == node:
                    digest.update(b"," + text)
                    continue
                if node is not None:
                    out.append((node, digest.hexdigest()))
                node, digest = own, sha256(text)
            yield pd.DataFrame(out, columns=["node", "sha256"])
        if node is not None:
            yield pd.DataFrame([(node, digest.hexdigest())], columns=["node", "sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInPandas(read, "node binary, sha256 string")
