"""The zone index against a test of every point with every zone."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tripflow.functions.geometry import ring_edges, strictly_inside
from tripflow.operators.spatial import build_zone_index, join_zone_ids, join_zones
from tripflow.sources.zones import ZONE_COLUMNS, usable_zones


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h), (x, y)]


def layer_of_many_sizes():
    """One zone over everything with a hole, a block of tiny zones, slanted ones and copies over one another."""
    rng = random.Random(5)
    zones = [("a", [box(-10.0, -10.0, 20.0, 20.0), box(2.0, 2.0, 4.0, 4.0)])]
    zones += [("a", [box(1 + i / 64, 1 + j / 64, 1 / 64, 1 / 64)]) for i in range(12) for j in range(12)]
    zones += [("a", [[(x, y), (x + 3, y + 0.5), (x + 1, y + 2)]]) for x, y in
              [(rng.uniform(-9, 6), rng.uniform(-9, 7)) for _ in range(20)]]
    zones += [("a", [box(-8.0, -8.0, 5.0, 5.0)])] * 15
    return zones + [("b", [box(100.0, 0.0, 1.0, 1.0)])]


@pytest.fixture(scope="module")
def zones(spark):
    rows = [(i, layer, str(i // 2), [[tuple(map(float, p)) for p in r] for r in rings], "EPSG:4326")
            for i, (layer, rings) in enumerate(layer_of_many_sizes())]
    return usable_zones(spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in ZONE_COLUMNS.items()))).cache()


@pytest.fixture(scope="module")
def points(spark):
    rng = random.Random(6)
    spots = [(rng.uniform(-11, 11), rng.uniform(-11, 11)) for _ in range(1500)]
    spots += [(rng.uniform(1, 1.2), rng.uniform(1, 1.2)) for _ in range(500)]
    spots += [(1 + i / 128, 1 + j / 128) for i in range(8) for j in range(8)]     # on edges, vertices and cell borders
    spots += [(-10.0, 0.0), (10.0, 10.0), (None, 1.0), (float("nan"), 1.0), (2.0, 3.0), (-3.0, -5.0)]
    rows = [(i, x, y, "a") for i, (x, y) in enumerate(spots)] + [(9000, 100.5, 0.5, "b"), (9001, 100.5, 0.5, "a"), (9002, 0.0, 0.0, None)]
    return spark.createDataFrame(rows, "id long, x double, y double, at string")


@pytest.mark.parametrize("limit", [0, 10**9], ids=["shuffled", "broadcast"])
def test_same_as_testing_every_zone(zones, points, limit):
    index = build_zone_index(zones, broadcast_limit=limit)
    assert index.broadcast == (limit > 0)
    every = points.crossJoin(F.broadcast(zones.select("layer", "zone_id", "centroid_id", ring_edges(F.col("geometry")).alias("e"))))
    want = sorted(tuple(r) for r in every.where((F.col("at") == F.col("layer")) & strictly_inside(
        F.col("x"), F.col("y"), F.col("e"))).select("id", "zone_id", "centroid_id").collect())
    got = [tuple(r) for r in join_zones(points, index, "x", "y", F.col("at"), "_").select("id", "_zone_id", "_centroid_id").collect()]
    assert sorted(r for r in got if r[1] is not None) == want
    assert sorted(r[0] for r in got if r[1] is None) == sorted({r.id for r in points.collect()} - {r[0] for r in want})
    ids = join_zone_ids(points, index, "x", "y", F.col("at"), "cid").select("id", "cid").collect()
    assert sorted(map(tuple, ids)) == sorted({(i, c) for i, _, c in want})


def test_cells_follow_the_zones_around_them(zones):
    index = build_zone_index(zones, aim=1000)
    assert max(index.grids["a"].depths.values()) >= 3 and min(index.grids["a"].depths.values()) <= 1
    big = index.cells.where("zone_id = 0").groupBy("whole").agg(F.count("*").alias("n"), F.max(F.size("edges")).alias("edges"))
    found = {r.whole: r for r in big.collect()}
    assert found[True].n > found[False].n and found[True].edges == 0
    assert index.cells.count() < 40 * zones.count()


def test_no_zones(spark, zones, points):
    index = build_zone_index(zones.limit(0))
    assert join_zones(points, index, "x", "y", F.col("at"), "_").where("_zone_id is null").count() == points.count()
