"""SimHash fingerprints and links between fingerprints that differ in few bits.

Fingerprints that agree in enough of their bit blocks meet in a bucket; within a
bucket they are compared bit-sliced. Bit b of 64 fingerprints lies in one machine
word (a bit plane), so that one operation compares a bit of a query with 64 others.
Carry-save counters, also one bit per fingerprint and word, add up the differences;
a word is dropped once all its fingerprints are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 64
SEED = 42
ALL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Fingerprints compared in one go; larger buckets are dealt out as pairs of parts.
MAX_PART = 4096
_HASHES_AT_ONCE = 1 << 14
_WORDS_AT_ONCE = 1 << 19


def fingerprint(text: str | None, shingle: int) -> int:
    """The text's fingerprint as a signed 64-bit number; 0 without words.

    A-Z are lower-cased and ASCII white space parts words. A bit is set if more than
    half of the XXH64 hashes of all shingles (repeats included) have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    spans = zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - size + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at:at + _HASHES_AT_ONCE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    set_bits = (2 * counts > len(hashes)).astype(np.uint8)
    return int(np.packbits(set_bits, bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle: int) -> Column:
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")
    return of(text)


def union(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Gives linked positions one label, the smallest among theirs; `label` is changed in place."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label[:] = label[label]


def _beyond(planes: np.ndarray, words: np.ndarray, query: np.ndarray, radius: int):
    """For pairs of a query and a word of 64 others: (pairs left, bits of those beyond the radius)."""
    left = np.arange(len(words))
    n_counters = int(radius).bit_length()
    start = (1 << n_counters) - 1 - radius      # so that the counters overflow at radius + 1
    counters = [np.full(len(words), ALL if start >> k & 1 else 0, np.uint64) for k in range(n_counters)]
    over = np.zeros(len(words), np.uint64)
    for bit in range(BITS):
        carry = planes[bit][words[left]] ^ (np.uint64(0) - (query[left] >> np.uint64(bit) & np.uint64(1)))
        for k in range(n_counters):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        over |= carry
        if bit % 8 == 7:
            near = over != ALL
            if not near.all():
                left, over, counters = left[near], over[near], [c[near] for c in counters]
        if not len(left):
            break
    return left, over


def forest(values: np.ndarray, group: np.ndarray, side: np.ndarray, radius: int):
    """Links that join what is within `radius` bits, directly or not, in the same group.

    `group` ascends. `side` 0 is compared with itself if a group has no other side, else
    with side 1. Returns the positions of both ends; a tree of links stands for each cluster.
    """
    n = len(values)
    label = np.arange(n)
    if n < 2:
        return label[:0], label[:0]
    first = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    size = np.diff(np.r_[first, n])
    g = np.repeat(np.arange(len(first)), size)
    # lay each group's positions out in words of 64
    word_from = np.r_[0, np.cumsum((size + 63) // 64)]
    lane = np.arange(n) - first[g]
    slot = word_from[g] * 64 + lane
    at_slot = np.full(word_from[-1] * 64, -1)
    at_slot[slot] = np.arange(n)
    lanes = np.zeros(word_from[-1] * 64, np.uint64)
    lanes[slot] = values.view(np.uint64)
    planes = np.empty((BITS, word_from[-1]), np.uint64)
    for bit in range(BITS):
        ones = (lanes >> np.uint64(bit) & np.uint64(1)).astype(np.uint8)
        planes[bit] = np.packbits(ones, bitorder="little").view(np.uint64)
    two_sided = np.maximum.reduceat(side, first)[g] > 0
    queries = np.flatnonzero(~two_sided | (side == 0))
    n_words = np.diff(word_from)[g[queries]]
    cuts = np.searchsorted(np.cumsum(n_words), np.arange(0, n_words.sum() + _WORDS_AT_ONCE, _WORDS_AT_ONCE))
    for lo, hi in zip(cuts, np.r_[cuts[1:], len(queries)]):
        q, k = queries[lo:hi], n_words[lo:hi]
        if not len(q):
            continue
        owner = np.repeat(q, k)
        words = np.arange(len(owner)) - np.repeat(np.cumsum(k) - k, k) + word_from[g[owner]]
        left, over = _beyond(planes, words, values.view(np.uint64)[owner], radius)
        for part in range(0, len(left), _HASHES_AT_ONCE):
            some = left[part:part + _HASHES_AT_ONCE]
            near = np.unpackbits(~over[part:part + _HASHES_AT_ONCE].view(np.uint8), bitorder="little")
            hit = np.flatnonzero(near)
            a, b = owner[some[hit // 64]], at_slot[words[some[hit // 64]] * 64 + hit % 64]
            real = (b >= 0) & (a != b)
            union(label, a[real], b[real])
    ends = np.flatnonzero(label != np.arange(n))
    return ends, label[ends]


def _blocks(radius: int) -> list[list[tuple[int, int]]]:
    """Bit ranges (from, width) of each index: radius + 2 blocks, of which any two must agree."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    ranges = [(int(a), int(b - a)) for a, b in zip(edges, edges[1:])]
    return [list(c) for c in combinations(ranges, 2)]


def links(distinct: DataFrame, radius: int, max_part: int = MAX_PART) -> DataFrame:
    """Links (a, b) that connect all values of column `fingerprint` within `radius` bits.

    `distinct` holds every value once. Of radius + 2 bit blocks, at most `radius` hold a
    difference, so two near fingerprints agree in at least two blocks and meet in that
    pair's index. Buckets beyond `max_part` are dealt out as pairs of parts, each
    compared in a task of its own. Each comparison returns trees, never all pairs.
    """
    value = F.col("fingerprint")
    bits = lambda at, width: F.shiftrightunsigned(value, at).bitwiseAND((1 << width) - 1)
    keys = F.array(*[F.struct(F.lit(i).alias("index"), (F.shiftleft(bits(*x), y[1]) + bits(*y)).alias("key"))
                     for i, (x, y) in enumerate(_blocks(radius))])
    keyed = distinct.select("fingerprint", F.inline(keys))
    crowded = (keyed.groupBy("index", "key").count().where("count > 1")
               .select("index", "key", F.ceil(F.col("count") / max_part).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    dealt = (keyed.join(crowded, ["index", "key"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("index", "key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     F.struct("fingerprint", (F.col("own") > F.col("other")).cast("byte").alias("side")).alias("f")))
    groups = dealt.groupBy("index", "key", "low", "high").agg(F.collect_list("f").alias("f")).select(
        F.col("f.fingerprint").alias("value"), F.col("f.side").alias("side"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            sizes = np.fromiter((len(v) for v in batch["value"]), np.int64, len(batch))
            values = np.concatenate(batch["value"].to_list()).astype(np.int64)
            sides = np.concatenate(batch["side"].to_list()).astype(np.int8)
            a, b = forest(values, np.repeat(np.arange(len(sizes)), sizes), sides, radius)
            yield pd.DataFrame({"a": values[a], "b": values[b]})

    return groups.mapInPandas(compare, "a long, b long").distinct()
