"""Comparison with stored copies, and matrices derived from the 15-minute matrices, on rows made here."""

from __future__ import annotations

import os

import pytest

from tripflow.plans import golden
from tripflow.operators.matrix import left_out_for_time
from tripflow.sources.legs import COORDS

OD = "flow string, OBJECTID long, leg_id long, start_time string, " + ", ".join(f"{c} double" for c in COORDS) \
     + ", CentroidID_O string, CentroidID_D string"


def od_row(leg, time="2024-10-28 15:00:00", o="1", d="2", lat=37.3, flow="internal", place=1):
    return flow, place, leg, time, lat, -122.1, 37.4, -122.2, o, d


def test_od_differences_follow_multisets_and_rounding(spark):
    ours = [od_row(1), od_row(1), od_row(2), od_row(3, lat=37.3), od_row(4, time=None), od_row(5, lat=None), od_row(6)]
    theirs = [od_row(1, place=9), od_row(1, o="1.0"), od_row(2), od_row(2), od_row(3, lat=37.30001), od_row(4, time=" "),
              od_row(5), od_row(7)]
    found = golden.od_differences(spark.createDataFrame(ours, OD), spark.createDataFrame(theirs, OD))
    assert {(r.leg_id, r.generated, r.golden) for r in found.collect()} == {(2, 1, 2), (5, 1, 1), (6, 1, 0), (7, 0, 1)}


def test_matrix_differences_add_up_parts_and_keep_odd_ids(spark):
    cells = "flow string, CentroidID_O string, CentroidID_D string, dt_15 string, count long"
    ours = spark.createDataFrame([("internal", "1", "2", "a", 5), ("internal", "1", "3", "a", 1)], cells)
    theirs = spark.createDataFrame([("internal", "1.0", "2", "a", 2), ("internal", "01", "2", "a", 3),
                                    ("internal", "n/a", "2", "a", 4)], cells)
    found = golden.matrix_differences(ours, theirs).collect()
    assert {tuple(r) for r in found} == {("internal", 1, 3, "a", 1, 0), ("internal", None, 2, "a", 0, 4)}


def test_a_copy_without_a_column_is_a_difference_and_no_error(spark, scratch_dir):
    ours = spark.createDataFrame([od_row(1), od_row(2, flow="ending")], OD)
    path = os.path.join(scratch_dir, "golden.csv")
    ours.where("flow = 'internal'").drop("flow", "end_node_lat").write.option("header", True).csv(path)
    stored = golden.stored_od(spark, path, "internal")
    report = {r.flow: r for r in golden.verdicts(ours, stored, golden.od_differences(ours, stored)).collect()}
    assert report["internal"].missing_columns == ["end_node_lat"] and report["internal"].golden_rows == 1
    assert not report["internal"].agrees and report["ending"].differing_keys == 1
    same = {r.flow: r.agrees for r in golden.verdicts(ours, ours, golden.od_differences(ours, ours)).collect()}
    assert same == {"internal": True, "ending": True}


def test_left_out_rows_are_zoned_and_have_no_time(spark):
    rows = [od_row(1), od_row(2, time="NaT"), od_row(3, time=None), od_row(4, time=None, o=None)]
    assert {r.leg_id for r in left_out_for_time(spark.createDataFrame(rows, OD)).collect()} == {2, 3}
