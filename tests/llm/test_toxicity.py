"""Held-out accuracy of the toxicity classifier, and its odd cases."""

from __future__ import annotations

import random
import zlib

from pyspark.sql import functions as F

from tripflow.llm import toxicity

SCHEMA = "id long, text string, score string"
#: Stand in for insults; made up for the test.
BAD = ["grumblewort", "snarkfang", "vilethorn"]


def made_up(n, seed=3):
    """(id, text, toxic): one text in eight has one to four bad words among ordinary ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice(["an", "the", "or", "in", "sh", "ed"]) for _ in range(rng.randint(1, 4))) for _ in range(500)]
    for i in range(n):
        words, toxic = [rng.choice(vocabulary) for _ in range(rng.randint(5, 300))], int(rng.random() < 0.125)
        for _ in range(toxic * rng.randint(1, 4)):
            words.insert(rng.randint(0, len(words)), rng.choice(BAD) + rng.choice(["", "s", ",", "."]))
        yield i, " ".join(words), toxic


def test_held_out_accuracy(spark):
    rows = list(made_up(3000))
    df = spark.createDataFrame([(i, t, "clash") for i, t, _ in rows], SCHEMA)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows if i % 2], "id long, toxic int")
    model = toxicity.fit(df, labels.where(~toxicity.held_out(F.col("id"))))
    scored = df.select("id", toxicity.held_out(F.col("id")).alias("out"), toxicity.score(F.col("text"), model).alias("s"))
    truth = {i: y for i, _, y in rows}
    got = [(r["s"] >= 0.3, truth[r["id"]]) for r in scored.collect() if r["out"]]
    assert all(r["out"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in scored.collect())
    right = sum(p and y for p, y in got)
    assert right >= 0.95 * sum(y for _, y in got) and right >= 0.95 * sum(p for p, _ in got)


def test_odd_rows_and_no_positives(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (None, "text", "x"), (1, "w " * 50000, "x")], SCHEMA)
    for labels in ([], [(1, 0), (2, None), (None, 0)], [(1, 1), (1, 1), (2, 0)]):
        model = toxicity.fit(df, spark.createDataFrame(labels, "id long, toxic int"))
        assert all(0 <= r["s"] <= 1 for r in df.select(toxicity.score(F.col("text"), model).alias("s")).collect())
    assert df.limit(0).select(toxicity.score(F.col("text"), model)).collect() == []
