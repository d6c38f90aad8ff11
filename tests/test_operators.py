"""Operators on small rows built here, checked against brute force in Python."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tripflow.functions.attributes import coerce_zone_id, normalize_purpose
from tripflow.functions.geometry import ring_edges, strictly_inside
from tripflow.functions.timebins import floor_interval, local_label, parse_start_time
from tripflow.operators.numbering import expand_copies, number_lines, number_rows
from tripflow.plans.quality import latest_versions


def test_number_rows_matches_sorted_positions(spark):
    # A file with one line loaded many times, spread over chunks and blocks.
    rows = []
    for f in ("a.csv", "b.csv"):
        for line in range(1, 40):
            copies = 25 if (f, line) == ("a.csv", 7) else (2 if line % 5 == 0 else 1)
            rows += [("internal", f, line, line * 10)] * copies
    rows += [("starting", "c.csv", 3, 1), ("starting", "c.csv", 1, 2)]
    df = spark.createDataFrame(rows, "flow string, file_name string, line_no long, leg_id long")
    lines = number_lines(df, chunk_lines=4)
    got = sorted(tuple(r) for r in expand_copies(lines, block=3)
                 .select("flow", "OBJECTID", "file_name", "line_no").collect())
    want = []
    for flow in ("internal", "starting"):
        mine = sorted((r[1], r[2]) for r in rows if r[0] == flow)
        want += [(flow, i + 1, f, n) for i, (f, n) in enumerate(mine)]
    assert got == sorted(want)
    assert number_rows(df).count() == len(rows)


def test_parse_start_time_odd_texts(spark):
    texts = ["2024-10-28 07:15:00", " 2024-10-28T07:15:00.123456Z\t", "2024-10-28 07:15:00.5-07:00",
             "2024-10-28 07:15:00+00:00", "NaT", "unknown", "", None, "2024-02-30 00:00:00",
             "10/28/2024 07:15", "2024-10-28 24:00:00", "2024-10-28 07:15:00.1234567"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.ts for r in df.select(parse_start_time(F.col("t")).alias("ts")).collect()]
    base = dt.datetime(2024, 10, 28, 7, 15)
    assert got == [base, base.replace(microsecond=123456), base.replace(microsecond=500000), base,
                   None, None, None, None, None, None, None, base.replace(microsecond=123456)]


def test_interval_label_keeps_repeated_local_hour_apart(spark):
    # 2024-11-03 08:30 and 09:30 UTC are both 01:30 local, before and after the clock change.
    df = spark.createDataFrame([("2024-11-03 08:37:00",), ("2024-11-03 09:31:59",)], "t string")
    iv = floor_interval(parse_start_time(F.col("t")))
    got = [r.l for r in df.select(local_label(iv).alias("l")).collect()]
    assert got == ["2024-11-03 01:30:00-07:00", "2024-11-03 01:30:00-08:00"]


def test_zone_id_and_purpose_cleaning(spark):
    df = spark.createDataFrame([("17",), ("17.0",), (" 17 ",), ("00017",), ("58.5",), ("n/a",), ("",),
                                (None,)], "c string")
    got = [r.v for r in df.select(coerce_zone_id(F.col("c")).alias("v")).collect()]
    assert got == [17, 17, 17, 17, None, None, None, None]
    p = spark.createDataFrame([("  Work ",), ("WORK",), (None,), ("other: café",), ("home\t base",)], "p string")
    assert [r.v for r in p.select(normalize_purpose(F.col("p")).alias("v")).collect()] == \
        ["work", "work", "unknown", "other", "home base"]


def _inside_bruteforce(px, py, rings):
    inside = False
    for ring in rings:
        pts = ring if ring[0] == ring[-1] else ring + [ring[0]]
        for (ax, ay), (bx, by) in zip(pts, pts[1:]):
            cross = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
            if cross == 0 and min(ax, bx) <= px <= max(ax, bx) and min(ay, by) <= py <= max(ay, by):
                return False
            if (ay > py) != (by > py) and px < ax + (py - ay) * (bx - ax) / (by - ay):
                inside = not inside
    return inside


def test_strictly_inside_with_hole_and_boundary_points(spark):
    outer = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]  # open ring, counter-clockwise
    hole = [(1.0, 1.0), (1.0, 3.0), (3.0, 3.0), (3.0, 1.0), (1.0, 1.0)]  # clockwise, closed
    rings = [outer, hole]
    pts = [(0.5, 0.5), (2.0, 2.0), (0.0, 2.0), (4.0, 4.0), (1.0, 2.0), (3.5, 2.0), (5.0, 1.0), (2.0, 0.0)]
    geom = [[{"x": x, "y": y} for x, y in r] for r in rings]
    df = spark.createDataFrame([(x, y, geom) for x, y in pts],
                               "px double, py double, g array<array<struct<x:double,y:double>>>")
    got = [r.v for r in df.select(strictly_inside(F.col("px"), F.col("py"),
                                                  ring_edges(F.col("g"))).alias("v")).collect()]
    assert got == [_inside_bruteforce(x, y, rings) for x, y in pts]
    assert got == [True, False, False, False, False, True, False, False]


def test_latest_versions_is_order_free(spark):
    t1, t2 = dt.datetime(2024, 11, 1), dt.datetime(2024, 11, 5)
    rows = [(1, "a.csv", 1, t1, "x"), (1, "b_resend.csv", 4, t2, "y"), (1, "a.csv", 1, t1, "x"),
            (2, "a.csv", 2, t1, "z")]
    schema = "leg_id long, file_name string, line_no long, received_at timestamp_ntz, v string"
    df = spark.createDataFrame(rows, schema)
    got = {r.leg_id: r.v for r in latest_versions(df).collect()}
    again = {r.leg_id: r.v for r in latest_versions(spark.createDataFrame(rows[::-1], schema)).collect()}
    assert got == again == {1: "y", 2: "z"}
