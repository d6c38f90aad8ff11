"""Wide matrix CSV: layout of the written file, exact round trip, and rejection of bad zone ids."""

from __future__ import annotations

import glob
import os
import re

import pytest

from helpers import assert_same_multiset, spark_rows
from tripflow.plans import od
from tripflow.sources.matrix_csv import read_wide_csv, write_wide_csv


def test_roundtrip_equals_matrix(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "wide")
    got = od.matrix_csv_roundtrip(spark, small_dir, path)
    want = od.matrix_15min_int_int(spark, small_dir)
    assert_same_multiset(spark_rows(got, want.columns), spark_rows(want), "roundtrip")
    lines = [ln.rstrip("\n") for f in sorted(glob.glob(f"{path}/part-*")) for ln in open(f)]
    n = len(lines[1].split(",")) - 2
    assert lines[0] == ",," + ",".join(["count"] * n)
    assert lines[2] == "CentroidID_O,CentroidID_D" + "," * n
    keys = [tuple(int(v) for v in ln.split(",")[:2]) for ln in lines[3:]]
    assert keys == sorted(keys)


def test_reader_accepts_decimal_ids_and_rejects_fractions(spark, scratch_dir):
    good = os.path.join(scratch_dir, "good")
    os.makedirs(good)
    with open(os.path.join(good, "m.csv"), "w") as f:
        f.write(",,count,count\ndt_15,,a,b\nCentroidID_O,CentroidID_D,,\n4.0,5,0,3\n6,7,2,0\n")
    rows = sorted(tuple(r) for r in read_wide_csv(spark, good).collect())
    assert rows == [(4, 5, "b", 3), (6, 7, "a", 2)]
    bad = os.path.join(scratch_dir, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "m.csv"), "w") as f:
        f.write(",,count\ndt_15,,a\nCentroidID_O,CentroidID_D,\n4.5,5,1\n")
    with pytest.raises(Exception, match="whole number"):
        read_wide_csv(spark, bad).collect()


def test_gaps_are_written_as_zeros_and_cells_are_read_without_their_line(spark, scratch_dir):
    cells = [(1, 2, "b", 5, 1), (1, 2, "d", 10, 3), (1, 3, "a", 7, 0), (1, 3, "b", 1, 1), (0, 9, "e", 2, 4), (2, 1, "c", 4, 2)]
    path = os.path.join(scratch_dir, "gaps")
    write_wide_csv(spark.createDataFrame(cells, "CentroidID_O long, CentroidID_D long, dt_15 string, count long, interval_utc int"), path)
    lines = [ln.rstrip("\n") for f in sorted(glob.glob(f"{path}/part-*")) for ln in open(f)]
    assert lines[1:] == ["dt_15,,a,b,c,d,e", "CentroidID_O,CentroidID_D,,,,,",
                         "0,9,0,0,0,0,2", "1,2,0,5,0,10,0", "1,3,7,1,0,0,0", "2,1,0,0,4,0,0"]
    got = read_wide_csv(spark, path)
    assert sorted(map(tuple, got.collect())) == sorted(c[:4] for c in cells)
    # a line has a field for each interval: copied to every cell it would take time with their square
    carried = re.findall(r"Generate explode.*, \[([^\[\]]*)\], false", got._jdf.queryExecution().executedPlan().toString())
    assert [re.sub(r"#\d+L?", "", c) for c in carried] == ["CentroidID_O, CentroidID_D"]
