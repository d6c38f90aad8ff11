"""The release check: its files against the tables, differing copies, and a run against its own files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tripflow.plans import golden, od, quality


def test_differences_are_counted_and_reported(spark, small_dir, scratch_dir):
    got = {(r.flow, r.table): r for r in golden.release_check(spark, small_dir, f"{scratch_dir}/out").collect()}
    assert len(got) == 6
    shapes = {(r.flow, r.table): (r.n_rows, r.n_columns) for r in quality.od_table_shape(spark, small_dir).collect()}
    assert {k: (r.n_rows, r.n_columns) for k, r in got.items()} == shapes
    keys = {(r["flow"], r["table"]): r["count"] for r in
            golden.golden_differences(spark, small_dir).groupBy("flow", "table").count().collect()}
    assert {k: r.differing for k, r in got.items()} == {k: keys.get(k, 0) for k in got}
    assert all(r.equal == (r.differing == 0) and r.golden_rows > 0 for r in got.values())
    stored = spark.read.parquet(f"{small_dir}/od_golden.parquet")
    assert got["internal", "od"].golden_rows == stored.where("flow = 'internal'").count()
    assert got["internal", "od"].golden_columns == 9
    head = spark.read.text(f"{scratch_dir}/out/internal_od").first()[0]
    assert head == "OBJECTID,leg_id,start_time,start_node_lat,start_node_lng,end_node_lat,end_node_lng,CentroidID_O,CentroidID_D"


def test_a_run_equals_its_own_copies_and_survives_a_missing_column(spark, small_dir, scratch_dir):
    folder = f"{scratch_dir}/data"
    os.makedirs(folder)
    for name in ("trip_legs", "zones"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{folder}/{name}.parquet")
    today = od.od_all_flows(spark, small_dir)
    text = lambda c: F.concat(F.col(c).cast("string"), F.lit(".0")).alias(c)
    today.withColumns({c: text(c) for c in ("CentroidID_O", "CentroidID_D")}).write.parquet(f"{folder}/od_golden.parquet")
    (od.matrix_all_flows(spark, small_dir).where("flow <> 'ending'").drop("CentroidID_O")
     .write.parquet(f"{folder}/matrix_golden.parquet"))
    got = {(r.flow, r.table): r for r in golden.release_check(spark, folder).collect()}
    assert all(got[f, "od"].equal and got[f, "od"].n_rows == got[f, "od"].golden_rows for f in od.FLOWS)
    assert not any(got[f, "matrix"].equal for f in od.FLOWS) and got["ending", "matrix"].golden_rows == 0
