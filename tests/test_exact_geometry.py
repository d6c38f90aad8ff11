"""Sides of points very near an edge against fractions, and areas of rings that cross."""

from __future__ import annotations

import math
import random
from fractions import Fraction as Q

import pytest
from pyspark.sql import functions as F
from tripflow.functions.geometry import ring_edges, side, strictly_inside


def near_edge(rng: random.Random, low: float, high: float) -> tuple:
    ax, ay, bx, by = (rng.uniform(low, high) for _ in range(4))
    t = rng.random()
    px, py = ax + t * (bx - ax), ay + t * (by - ay)
    for _ in range(rng.randint(0, 2)):
        px = math.nextafter(px, rng.choice([-1e9, 1e9]))
    return ax, ay, bx, by, px, py


def test_sides_equal_those_in_fractions(spark):
    rng = random.Random(4)
    rows = [near_edge(rng, *box) for box in ((-122.3, -122.0), (-1.0, 1.0), (30.0, 70.0), (-180, 180)) for _ in range(5000)]
    rows += [(0.0, 0.0, 3.0, 1.5, 2.0, 1.0), (-122.5, 37.25, -122.25, 37.5, -122.375, 37.375)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "i int, ax double, ay double, bx double, by double, px double, py double")
    e = F.struct("ax", "ay", "bx", "by")
    got = {r.i: r.s for r in df.select("i", F.transform(F.array(e), lambda x: side(x, F.col("px"), F.col("py")))[0].alias("s")).collect()}
    rounded_wrong = 0
    for i, (ax, ay, bx, by, px, py) in enumerate(rows):
        exact = (Q(bx) - Q(ax)) * (Q(py) - Q(ay)) - (Q(by) - Q(ay)) * (Q(px) - Q(ax))
        sign = lambda v: (v > 0) - (v < 0)
        assert sign(got[i]) == sign(exact), rows[i]
        rounded_wrong += sign((bx - ax) * (py - ay) - (by - ay) * (px - ax)) != sign(exact)
    assert rounded_wrong > 20


def test_inside_near_a_slanted_border(spark):
    rng = random.Random(5)
    ring = [(-122.21, 37.31), (-122.013, 37.297), (-122.08, 37.441)]
    rows = []
    for i in range(3000):
        (ax, ay), (bx, by) = rng.choice(list(zip(ring, ring[1:] + ring[:1])))
        t = rng.random()
        rows.append((i, ax + t * (bx - ax), ay + t * (by - ay)))
    edges = ring_edges(F.array(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in ring])))
    df = spark.createDataFrame(rows, "i int, x double, y double")
    got = {r.i for r in df.where(strictly_inside(F.col("x"), F.col("y"), edges)).collect()}
    turn = lambda a, b, p: (Q(b[0]) - Q(a[0])) * (Q(p[1]) - Q(a[1])) - (Q(b[1]) - Q(a[1])) * (Q(p[0]) - Q(a[0]))
    want = {i for i, *p in rows if all(turn(a, b, p) > 0 for a, b in zip(ring, ring[1:] + ring[:1]))}
    assert got == want and 100 < len(want) < 2900


def box(x, y, w, h=None):
    return [(x, y), (x + w, y), (x + w, y + (h or w)), (x, y + (h or w))]
