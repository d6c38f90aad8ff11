"""SimHash groups against a comparison of all pairs."""

from __future__ import annotations

import re

import numpy as np
import xxhash

from tripflow.llm import simhash
from tripflow.llm.near_duplicates import group

SCHEMA = "doc_id long, text string, fingerprint string"


def plain_fingerprint(text, k=3):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    w = re.findall(r"[^\x20\x09-\x0D]+", lower)
    if not w:
        return 0
    parts = [" ".join(w[i:i + k]) for i in range(max(1, len(w) - k + 1))]
    hashes = [xxhash.xxh64_intdigest(p.encode(), 42) for p in parts]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(values, radius):
    """Smallest position reachable from each value."""
    root = list(range(len(values)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if bin(a ^ values[j]).count("1") <= radius:
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [find(i) for i in range(len(values))]


def test_forest_joins_what_all_pairs_join():
    rng = np.random.default_rng(5)
    for radius in (0, 1, 3, 6):
        centres = rng.integers(0, 2**63, 12, dtype=np.uint64)
        flips = [sum(1 << int(b) for b in set(rng.integers(0, 64, 4))) for _ in range(300)]
        values = np.array([int(centres[i % 12]) ^ f for i, f in enumerate(flips)], np.uint64).view(np.int64)
        group_of = np.sort(rng.integers(0, 3, 300))
        a, b = simhash.forest(values, group_of, np.zeros(300, np.int8), radius)
        label = np.arange(300)
        simhash.union(label, a, b)
        unsigned = values.view(np.uint64).tolist()
        for g in range(3):
            at = np.flatnonzero(group_of == g)
            want = [at[i] for i in plain_groups([unsigned[i] for i in at], radius)]
            assert label[at].tolist() == want
        assert len(a) <= 300


def test_groups_equal_all_pairs_with_odd_rows(spark):
    rng = np.random.default_rng(7)
    vocabulary = [f"w{i}" for i in range(400)]
    base = [[vocabulary[i] for i in rng.integers(0, 400, 120)] for _ in range(12)]
    texts = []
    for words in base:  # copies with up to two changed words, made up for the test
        for n in range(7):
            copy = list(words)
            for at in rng.integers(0, 120, n % 3):
                copy[at] = vocabulary[rng.integers(0, 400)]
            texts.append("\t ".join(copy).upper() if n == 3 else " ".join(copy))
    texts += [None, "", " \n", "one", "One two", "word " * 5000, "Ünï ÉCOLE x", "ünï École x"]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(3, texts[3], "clash"), (None, texts[0], "clash")]
    got = {(r["doc_id"], r["fingerprint"]): r["component_id"]
           for r in group(spark.createDataFrame(rows, SCHEMA)).collect()}
    values = [plain_fingerprint(t) for t in texts]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    want = {(i, signed(v)): g for i, (v, g) in enumerate(zip(values, plain_groups(values, 3)))}
    want[(None, signed(values[0]))] = want[(0, signed(values[0]))]
    assert got == want
    assert len(set(want.values())) < len(texts) - 20


def test_crowded_buckets_are_split_without_losing_links(spark):
    values = [(1 << a | 1 << b) for a in range(40) for b in range(a)]
    df = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    edges = simhash.links(df, 2, max_part=50).collect()
    at = {v: i for i, v in enumerate(values)}
    label = np.arange(len(values))
    simhash.union(label, np.array([at[e["a"]] for e in edges]), np.array([at[e["b"]] for e in edges]))
    assert label.tolist() == plain_groups(values, 2)


def test_empty_table(spark):
    assert group(spark.createDataFrame([], SCHEMA)).collect() == []
