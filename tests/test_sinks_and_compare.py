"""OD CSV round trip, table comparison by key, and the approximate aggregates' error bounds."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from helpers import assert_same_multiset, spark_rows
from tripflow.operators.compare import compare_tables
from tripflow.plans import od, stats
from tripflow.plans.od import od_unnumbered
from tripflow.operators.matrix import countable
from tripflow.plans.tables import TripTables
from tripflow.sources.legs import read_trip_legs
from tripflow.sources.od_csv import read_od_csv, write_od_csv


def test_od_csv_roundtrip_has_no_differences(spark, odd_dir, scratch_dir):
    table = od.od_int_ext(spark, odd_dir)
    path = os.path.join(scratch_dir, "od")
    write_od_csv(table, path)
    back = read_od_csv(spark, path)
    key = ["OBJECTID", "CentroidID_O", "CentroidID_D"]
    # CSV cannot tell an empty start time from a missing one; both are invalid times.
    table = table.withColumn("start_time", F.when(F.col("start_time") != "", F.col("start_time")))
    assert compare_tables(table, back, key).count() == 0


def test_compare_reports_missing_extra_and_different(spark):
    a = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0)], "k long, v double")
    b = spark.createDataFrame([(1, 1.0 + 1e-12), (2, 2.5), (4, 4.0)], "k long, v double")
    got = {r.k: r.status for r in compare_tables(a, b, ["k"], rel=1e-9).collect()}
    assert got == {2: "different", 3: "missing", 4: "extra"}


def test_compare_holds_all_rows_of_a_key_against_each_other(spark):
    rows = lambda *r: spark.createDataFrame(r, "k long, v double")
    nan = float("nan")
    assert compare_tables(rows((1, 4.0), (1, 12.0), (2, nan)), rows((2, nan), (1, 12.0), (1, 4.0)), ["k"], rel=1e-9).count() == 0
    got = compare_tables(rows((1, 4.0), (1, 12.0), (2, nan)), rows((1, 4.0), (1, 99.0), (1, 99.0), (2, 5.0)), ["k"], rel=1e-9)
    assert sorted((r["k"], r["copy"], r["status"]) for r in got.collect()) == [
        (1, 2, "different"), (1, 3, "extra"), (2, 1, "different")]


def test_compare_reports_columns_that_one_side_lacks(spark):
    a = spark.createDataFrame([(1, 1.0, "x")], "k long, v double, old string")
    b = spark.createDataFrame([(1, 1.0, "x")], "k long, v double, new string")
    assert {(r["k"], r["column"], r["status"]) for r in compare_tables(a, b, ["k"]).collect()} == {
        (None, "old", "missing column"), (None, "new", "extra column")}


def test_leg_files_may_order_their_columns_differently(spark, small_dir, scratch_dir):
    legs = TripTables(spark, small_dir).legs
    names = legs.columns
    for part, columns in enumerate((names, names[::-1])):
        (legs.where(F.col("line_no") % 2 == part).select(*columns).coalesce(1)
         .write.mode("append").option("header", True).csv(os.path.join(scratch_dir, "legs.csv")))
    back = read_trip_legs(spark, os.path.join(scratch_dir, "legs.csv"))
    places = ["file_name", "line_no", "start_node_lat", "start_node_lng", "end_node_lat", "end_node_lng"]
    assert_same_multiset(spark_rows(back, places), spark_rows(legs, places), "legs")


def test_approx_distinct_within_bounds(spark, small_dir):
    got = {(r.flow, r.CentroidID_O, r.CentroidID_D): r.distinct_legs
           for r in stats.approx_distinct_legs_per_pair(spark, small_dir).collect()}
    exact = (countable(od_unnumbered(TripTables(spark, small_dir), od.FLOWS))
             .groupBy("flow", "CentroidID_O", "CentroidID_D").agg(F.count_distinct("leg_id").alias("n")))
    want = {(r.flow, r.CentroidID_O, r.CentroidID_D): r.n for r in exact.collect()}
    assert got.keys() == want.keys()
    for k, n in want.items():
        assert got[k] == n if n < 100 else abs(got[k] - n) <= 0.05 * n
