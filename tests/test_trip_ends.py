"""Trip ends on the map: nearest zones against a search of all edges, densities, moves between zones."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tripflow.operators.nearest import nearest_zones
from tripflow.plans import trip_ends
from tripflow.plans.od import od_all_flows
from tripflow.plans.tables import TripTables
from tripflow.sources.zones import ZONE_COLUMNS, usable_zones

POINT = "id int, lng double, lat double, layer string"


def search_all(edges, x, y):
    """Nearest centroid id and distance, by measuring every edge."""
    a, b, ids = edges[:, :2], edges[:, 2:4], edges[:, 4]
    d = b - a
    square = (d * d).sum(1)
    t = np.clip(((np.array([x, y]) - a) * d).sum(1) / np.where(square > 0, square, 1), 0, 1)
    far = np.hypot(*(np.array([x, y]) - a - t[:, None] * d).T)
    far[far < 1e-9] = 0
    return int(ids[far <= far.min() + 1e-9].min()), far.min()


def test_nearest_zone_equals_a_search_of_all_edges(spark, small_dir):
    usable = TripTables(spark, small_dir).usable(["internal", "external"])
    edges = {layer: [] for layer in ("internal", "external")}
    for r in usable.collect():
        edges[r.layer] += [(e.ax, e.ay, e.bx, e.by, r.centroid_id) for e in r.edges]
    edges = {k: np.array(v) for k, v in edges.items()}
    rng = random.Random(3)
    points = []
    for spread in (0.05, 0.3, 3, 60, 1e6):
        points += [(rng.gauss(-122.13, spread), rng.gauss(37.34, spread), rng.choice(list(edges))) for _ in range(80)]
    corner = edges["internal"][5]
    points += [(0.0, 0.0, "internal"), (37.3, -122.1, "external"), (corner[0], corner[1], "internal")]
    df = spark.createDataFrame([(i, *map(float, p[:2]), p[2]) for i, p in enumerate(points)], POINT)
    for limit in (2_000_000, 0):        # broadcast, and a shuffle join
        got = {r.id: r for r in nearest_zones(df, usable, "lng", "lat", "layer", limit).collect()}
        assert len(got) == len(points)
        for i, (x, y, layer) in enumerate(points):
            zone, far = search_all(edges[layer], x, y)
            assert got[i].nearest_zone == zone and math.isclose(got[i].distance, far, rel_tol=1e-9, abs_tol=1e-12), points[i]


def test_points_and_layers_without_an_answer(spark):
    ring = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0)]]
    zones = spark.createDataFrame([(1, "internal", "7", ring, "EPSG:4326"), (2, "internal", "5", ring, "EPSG:4326")],
                                  ", ".join(f"{c} {t}" for c, t in ZONE_COLUMNS.items()))
    points = [(1, None, 0.0, "internal"), (2, math.nan, 0.0, "internal"), (3, math.inf, 0.0, "internal"),
              (4, 3.0, 0.5, "external"), (5, 3.0, 0.5, "internal"), (5, 3.0, 0.5, "internal"), (6, 1.0, 0.5, "internal")]
    got = nearest_zones(spark.createDataFrame(points, POINT), usable_zones(zones), "lng", "lat", "layer").collect()
    assert sorted((r.id, r.nearest_zone, r.distance) for r in got if r.id > 4) == [(5, 5, 2.0), (5, 5, 2.0), (6, 5, 0.0)]
    assert [(r.nearest_zone, r.distance) for r in got if r.id <= 4] == [(None, None)] * 4


def test_every_end_without_a_zone_is_listed(spark, odd_dir):
    got = trip_ends.unzoned_end_nearest_zone(spark, odd_dir)
    od = od_all_flows(spark, odd_dir)
    want = {(r.flow, r.OBJECTID, end) for end, zone in (("origin", "CentroidID_O"), ("destination", "CentroidID_D"))
            for r in od.where(F.col(zone).isNull()).collect()}
    rows = [(r.flow, r.OBJECTID, r.end) for r in got.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == want


def test_density_of_cells_adds_up(spark):
    points = [(-0.25, 0.25, 1), (-0.25, 0.25, 1), (0.5, 0.5, 1), (-180.0, 90.0, 1), (181.0, 0.0, 1), (None, 1.0, 1), (math.nan, 1.0, 1)]
    found = trip_ends.density(spark.createDataFrame(points, "x double, y double, n int"), [], ["n"], deepest=1).collect()
    assert {(r.level, r.cell_x, r.cell_y): r.n for r in found} == {
        (0, -1, 0): 2, (0, 0, 0): 1, (0, -180, 90): 1, (1, -1, 0): 2, (1, 1, 1): 1, (1, -360, 180): 1}


def test_density_counts_ends_one_by_one(spark, odd_dir):
    legs = TripTables(spark, odd_dir).legs
    found = trip_ends.leg_end_density_map(spark, odd_dir).groupBy("level").agg(F.sum("starts").alias("s"), F.sum("ends").alias("e"))
    usable = lambda node: legs.where(F.col(f"{node}_lng").between(-180, 180) & F.col(f"{node}_lat").between(-90, 90)).count()
    assert {(r.s, r.e) for r in found.collect()} == {(usable("start_node"), usable("end_node"))}
    assert found.count() == 13


def test_shifts_add_up_to_the_stored_rows(spark, odd_dir):
    box = lambda x0, x1: [[(float(x), float(y)) for x, y in ((x0, 0), (x1, 0), (x1, 1), (x0, 1), (x0, 0))]]

    class Tables(TripTables):
        zones = spark.createDataFrame(
            [(1, "internal", "1", box(0, 1), "EPSG:4326"), (2, "internal", "2", box(0.5, 1), "EPSG:4326"),
             (3, "internal", "2", box(0.5, 1), "EPSG:4326"), (4, "external", "9", box(2, 3), "EPSG:4326")],
            ", ".join(f"{c} {t}" for c, t in ZONE_COLUMNS.items()))

    stored = [("internal", 0.2, 0.7, "1.0", "1"), ("internal", 0.2, 0.7, "1", "1"), ("starting", 0.2, 2.5, "n/a", None),
              ("ending", 0.2, None, "9", "1"), ("elsewhere", 0.2, 0.2, "1", "1")]
    rows = spark.createDataFrame([(f, x0, 0.5, x1, 0.5, o, d) for f, x0, x1, o, d in stored],
                                 "flow string, start_node_lng double, start_node_lat double, end_node_lng double, "
                                 "end_node_lat double, CentroidID_O string, CentroidID_D string")
    found = trip_ends.zone_shifts(rows, Tables(spark, "unused")).collect()
    assert {(r.flow, r.end, r.old_zone, r.new_zone): r.trip_ends for r in found} == {
        ("internal", "origin", 1, 1): 2, ("internal", "destination", 1, 1): 2, ("internal", "destination", 1, 2): 2,
        ("starting", "origin", None, 1): 1, ("starting", "destination", None, 9): 1,
        ("ending", "origin", 9, None): 1, ("ending", "destination", 1, None): 1}
