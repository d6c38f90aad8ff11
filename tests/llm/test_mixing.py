"""Source targets and balanced sampling against plain calculations."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tripflow.llm.mixing import flight, mix, sample
from tripflow.llm.text import word_count

SCHEMA = "doc_id long, text string, source string, size string"


def plain_targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """Hands out what is left by weight until no source is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, free, out = share * sum(sizes.values()), set(order), {}
    while free:
        total = sum(weight[s] for s in free)
        full = [s for s in free if left * weight[s] / total > most * sizes[s]]
        if not full:
            return out | {s: left * weight[s] / total for s in free}
        for s in full:
            out[s] = most * sizes[s]
            free.discard(s)
        left = share * sum(sizes.values()) - sum(out.values())
    return out


def test_flight_keeps_both_totals():
    rng = random.Random(3)
    size = [rng.randint(0, 900) for _ in range(500)]
    moved = flight([0.3] * 500, size)
    assert sum(0 < p < 1 for p in moved) <= 2
    assert abs(sum(moved) - 150) < 1e-6
    assert abs(sum(p * s for p, s in zip(moved, size)) - 0.3 * sum(size)) < 1e-3


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(4)
    names = ["b", "a", "é", "Z", None, "tiny"]
    rows = [(i, "w " * rng.randint(0, 60), names[min(5, int(rng.random() ** 2 * 6))], "clash") for i in range(3000)]
    rows += [(3000, None, "empty", "clash"), (3001, "", "empty", "clash")] + rows[:3]
    df = spark.createDataFrame(rows, SCHEMA)
    got = mix(df, word_count(F.col("text"))).collect()
    assert len(got) == len(rows)
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = plain_targets(sizes)
    taken = {}
    for r in got:
        assert 0 <= r["copies"] <= 2
        assert abs(r["target"] - want[r["source"]]) < 1e-6 and r["source_size"] == sizes[r["source"]]
        taken[r["source"]] = taken.get(r["source"], 0) + r["copies"] * r["size"]
    assert all(abs(taken[s] - want[s]) <= 60 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix(df.repartition(5), word_count(F.col("text"))).collect()))


def test_parts_of_a_large_source_meet_again(spark):
    units = spark.range(2000).select("id", F.lit("s").alias("source"), (F.col("id") % 97).alias("size"),
                                     F.lit(0.4).cast("double").alias("chance"))
    got = sample(units, part=100).collect()
    assert len(got) == 2000 and {r["chance"] for r in got} == {0.0, 1.0}
    assert abs(sum(r["chance"] for r in got) - 800) <= 2
    assert abs(sum(r["chance"] * r["size"] for r in got) - 0.4 * sum(r["size"] for r in got)) <= 97


def test_empty_table(spark):
    assert mix(spark.createDataFrame([], SCHEMA), word_count(F.col("text"))).collect() == []
