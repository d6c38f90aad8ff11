"""Benchmark passages in documents, against a direct search of all windows."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripflow.llm.decontamination import RADIUS, leaks, within, without_leaks

SCHEMA = "doc_id long, text string, item_id string"


def plain_leaks(documents, items, least=0.8):
    cut = lambda t: re.findall(r"[^\W_]+", (t or "").lower())
    runs = lambda w: Counter(tuple(w[i:i + 5]) for i in range(len(w) - 4))
    out = set()
    for doc_id, text, _ in documents:
        w = cut(text)
        for item_id, item in items:
            b = cut(item)
            if 0 < len(b) < 5 and any(w[i:i + len(b)] == b for i in range(len(w))):
                out.add((doc_id, item_id))
            for at in range(max(1, len(w) - len(b) + 1)):
                x, y = runs(w[at:at + len(b)]), runs(b)
                if y and sum((x & y).values()) >= least * max(1, sum((x | y).values())):
                    out.add((doc_id, item_id))
    return out


def test_equals_a_search_of_all_windows(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(4))
    prose = lambda n: [word() for _ in range(n)]
    items = [(i, " ".join(prose(rng.randint(12, 60)))) for i in range(20)]
    items += [(20, items[0][1]), (21, "Too short, here"), (22, None), (23, ""), (24, "short")]
    documents = [(0, None, "x"), (1, "", "x"), (2, items[3][1], "x"), (3, "it is too short; here", "x")]
    for i in range(4, 60):  # passages made up for the test: plain, shouted, or with a word or two changed
        passage = items[i % 20][1].split()
        for _ in range(i % 4 - 1):
            passage[rng.choice([0, 1, -1, len(passage) // 2])] = word()
        text = " ".join(prose(rng.randint(0, 200)) + passage + prose(rng.randint(0, 50)))
        documents.append((i, text.upper().replace(" ", ",\n ") if i % 3 else text, "x"))
    documents += [(100 + i, " ".join(prose(150)), "x") for i in range(20)] + [documents[4]]
    df = spark.createDataFrame(documents, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain_leaks(documents, items)
    got = leaks(df, benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == want and len(want) > 30
    assert len(got) == len(want)
    blocks = leaks(df, benchmark, max_broadcast_rows=100).collect()
    assert sorted(map(str, blocks)) == sorted(map(str, got))
    left = {r["doc_id"] for r in without_leaks(df, benchmark).collect()}
    assert left == {d[0] for d in documents} - {d for d, _ in want}


def test_passages_with_another_ending(spark):
    rng = random.Random(6)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]
    items = [(i, words(50)) for i in range(40)]
    documents = [(i, " ".join(item[:-5] + words(5)), "x") for i, item in items]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    got = leaks(spark.createDataFrame(documents, SCHEMA), benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in got) == [(i, i) for i in range(40)]


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    item = spark.createDataFrame([(1, "one two three four five six")], "item_id long, text string")
    assert leaks(none, item).collect() == []
    assert leaks(spark.createDataFrame([(1, "a b c d e f", "x")], SCHEMA), item.limit(0)).collect() == []


def test_all_fingerprints_within_the_radius_meet(spark):
    rng = random.Random(8)
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    items = [rng.getrandbits(64) for _ in range(30)]
    prints = [i ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 24))) for i in items for _ in range(30)]
    windows = spark.createDataFrame([(7, signed(x)) for x in set(prints)], "size int, print long")
    known = spark.createDataFrame([(i, 7, signed(x)) for i, x in enumerate(items)], "item long, size int, item_print long")
    got = [(r["print"], r["item"]) for r in within(windows, known, RADIUS).select("print", "item").collect()]
    want = {(signed(p), i) for p in prints for i, x in enumerate(items) if (p ^ x).bit_count() <= RADIUS}
    assert len(got) == len(want) and set(got) == want and len(want) > 500


def test_recall_on_cut_and_edited_passages(spark):
    """At least 99% of the changed passages that are similar enough are found."""
    rng = random.Random(9)
    words = lambda n: ["".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(n)]
    items = [(i, words(rng.randint(15, 80))) for i in range(60)]
    documents = []
    for i, item in items:
        for k in range(12):
            left, right = rng.randint(0, len(item) // 10), rng.randint(0, len(item) // 12)
            middle = item[left:len(item) - right]
            documents.append((100 * i + k, " ".join(words(9) + words(left) + middle + words(right) + words(9)), "x"))
    of_item = dict(items)       # others share no shingle with it
    want = set().union(*[plain_leaks([d], [(d[0] // 100, " ".join(of_item[d[0] // 100]))]) for d in documents])
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in leaks(spark.createDataFrame(documents, SCHEMA), benchmark).collect()}
    assert got <= want and len(got) >= 0.99 * len(want) and len(want) > 400
