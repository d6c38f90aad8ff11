"""Periodic runs against a direct search of all periods."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tripflow.llm.periodic_runs import SuffixTree, find, periodic_runs, runs
from tripflow.llm.queries import run_digests


def plain_runs(words: list, min_length: int, min_periods: int) -> list[tuple[int, int, int]]:
    n, out = len(words), []
    for p in range(1, n // min_periods + 1):
        i = 0
        while i < n - p:
            j = i
            while j < n - p and words[j] == words[j + p]:
                j += 1
            own = words[i:j + p]
            if len(own) >= max(min_length, min_periods * p) and not any(
                    own[q:] == own[:-q] for q in range(1, p)):
                out.append((i, len(own), p))
            i = j + 1
    return sorted(out, key=lambda r: (r[0], r[2]))


def test_all_runs_of_short_rows():
    rng = random.Random(1)
    for _ in range(1500):
        row = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(0, 60))]
        assert [tuple(r) for r in find(np.array(row, np.int64), 2, 2).tolist()] == plain_runs(row, 2, 2)


def looping_text(rng: random.Random) -> list[str]:
    words = []
    for _ in range(rng.randint(0, 5)):
        words += [f"w{rng.randrange(9)}" for _ in range(rng.randint(0, 30))]
        part = [f"w{rng.randrange(9)}" for _ in range(rng.randint(1, 25))]
        words += (part * 12)[:rng.randint(len(part), 12 * len(part))]
    return words


def test_long_runs_of_texts():
    rng, some = random.Random(2), 0
    for _ in range(400):
        words = looping_text(rng)
        want = plain_runs(words, 24, 3)
        some += len(want)
        assert [tuple(r) for r in runs(words).tolist()] == want
    assert some > 300


def test_shared_lengths():
    row = [int(c) for c in "0110100110010110" * 12]
    tree = SuffixTree(row)
    a, b = (x.ravel() for x in np.meshgrid(np.arange(len(row)), np.arange(len(row) + 1)))
    a, b = a[a != b], b[a != b]
    plain = [next((k for k in range(len(row)) if max(i, j) + k == len(row) or row[i + k] != row[j + k]), 0)
             for i, j in zip(a.tolist(), b.tolist())]
    assert tree.shared(a, b).tolist() == plain


def test_shorter_runs_are_refused():
    with pytest.raises(ValueError):
        runs(["a"], min_length=10)


def test_odd_rows_and_digests(spark):
    from hashlib import sha256
    digest = lambda t: sha256(t.encode()).hexdigest()
    long_ = "x y z " * 20000
    rows = [(1, None, "r"), (2, " \n", "r"), (None, "a b", "r"), (3, "a " * 30, "r"), (3, "a " * 30, "r"), (4, long_, "r"),
            (5, "a " * 24 + "b c d " * 8 + "\x85 e", "r")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = run_digests(periodic_runs(df)).collect()
    by_id = {r["doc_id"]: r for r in got}
    assert len(got) == 7
    for i in (1, 2):
        assert by_id[i]["n_runs"] == 0 and by_id[i]["start"] is None and by_id[i]["exponent_milli"] is None
        assert by_id[i]["runs_sha256"] == by_id[i]["collapsed_sha256"] == digest("")
    assert by_id[None]["collapsed_sha256"] == digest("a b")
    assert tuple(by_id[3])[1:6] == (1, 0, 30, 1, 30000) and by_id[3]["collapsed_sha256"] == digest("a")
    assert tuple(by_id[4])[1:6] == (1, 0, 60000, 3, 20000000)
    assert by_id[5]["runs_sha256"] == digest("0,24,1\n24,24,3\n")
    assert by_id[5]["collapsed_sha256"] == digest("a b c d \x85 e")
    assert periodic_runs(df.limit(0)).collect() == []
