"""Generated OD tables and matrices against stored known-good copies.

A difference is a result, never an error: columns that a copy lacks read as null, zone
ids that are no whole numbers too, and the report says which columns were missing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.attributes import coerce_zone_id
from tripflow.operators.lineage import checkpointed
from tripflow.operators.matrix import interval_counts
from tripflow.operators.od import OD_COLUMNS
from tripflow.plans.incremental import scratch_root
from tripflow.plans.od import FLOWS, matrix_all_flows, od_all_flows
from tripflow.plans.quality import reconcile_sides, trimmed
from tripflow.sources.legs import COORDS
from tripflow.sources.matrix_csv import read_wide_csv, write_wide_csv
from tripflow.sources.od_csv import read_od_csv, write_od_csv

#: Stored copies round their coordinates.
COORD_TOLERANCE = 1e-5
CELL = ["flow", "CentroidID_O", "CentroidID_D", "dt_15"]
_TYPES = {"OBJECTID": "bigint", "leg_id": "bigint", "count": "bigint"} | dict.fromkeys(COORDS, "double")


def stored_od(spark: SparkSession, path: str, flow: str | None = None) -> DataFrame:
    """A stored OD table, Parquet or CSV with a header, as it stands; `flow` tags a copy of one flow."""
    reader = spark.read.option("header", True).option("enforceSchema", False)
    found = reader.csv(path) if path.rstrip("/").lower().endswith(".csv") else spark.read.parquet(path)
    return found if flow is None else found.withColumn("flow", F.lit(flow))


def stored_matrix(spark: SparkSession, path: str, flow: str | None = None) -> DataFrame:
    """A stored matrix, Parquet in long form or CSV in wide form; `flow` tags a copy of one flow."""
    is_csv = path.rstrip("/").lower().endswith(".csv")
    found = read_wide_csv(spark, path, strict=False) if is_csv else spark.read.parquet(path)
    return found if flow is None else found.withColumn("flow", F.lit(flow))


def _readable(stored: DataFrame, columns: list[str]) -> DataFrame:
    """`columns` of a stored table in their types; absent ones are null."""
    def column(name: str):
        if name not in stored.columns:
            return F.lit(None).cast(_TYPES.get(name, "bigint" if name.startswith("Centroid") else "string"))
        if name.startswith("Centroid"):
            return coerce_zone_id(F.col(name).cast("string"))
        return F.col(name).try_cast(_TYPES.get(name, "string"))
    return stored.select(*[column(c).alias(c) for c in columns])


def od_differences(generated: DataFrame, golden: DataFrame) -> DataFrame:
    """(flow, leg_id, generated, golden): legs whose OD rows differ, with the number of rows.

    The rows of a leg agree as multisets of start time and zones; each coordinate must come
    near one on the other side. OBJECTID doesn't count, as each export numbers its own rows.
    """
    def side(df: DataFrame) -> DataFrame:
        rows = trimmed(_readable(df, ["flow", *OD_COLUMNS]))
        return rows.withColumn("start_time", F.when(F.col("start_time") != "", F.col("start_time")))
    found = reconcile_sides(side(generated), side(golden), ["start_time", "CentroidID_O", "CentroidID_D"],
                            "zones_or_time", COORD_TOLERANCE, relative=True, by=("flow", "leg_id"))
    return found.select("flow", "leg_id", F.col("rows_a").alias("generated"), F.col("rows_b").alias("golden"))


def matrix_differences(generated: DataFrame, golden: DataFrame) -> DataFrame:
    """(flow, CentroidID_O, CentroidID_D, dt_15, generated, golden): cells whose summed counts differ."""
    def side(df: DataFrame, ours: bool) -> DataFrame:
        count, none = F.coalesce("count", F.lit(0)), F.lit(0).cast("bigint")
        return _readable(df, [*CELL, "count"]).select(
            *CELL, (count if ours else none).alias("generated"), (none if ours else count).alias("golden"))
    both = side(generated, True).unionByName(side(golden, False))
    summed = both.groupBy(*CELL).agg(F.sum("generated").alias("generated"), F.sum("golden").alias("golden"))
    return summed.where(F.col("generated") != F.col("golden"))


def verdicts(generated: DataFrame, golden: DataFrame, differences: DataFrame) -> DataFrame:
    """One row per flow: rows and columns of both sides, missing and extra columns, and whether all agree."""
    def rows(df: DataFrame, name: str) -> DataFrame:
        return _readable(df, ["flow"]).select("flow", F.lit(name).alias("of"))
    counted = rows(generated, "generated").union(rows(golden, "golden")).union(rows(differences, "differences"))
    n = lambda name: F.count_if(F.col("of") == name)
    names = lambda these, other: F.array(*[F.lit(c) for c in these.columns if c not in other.columns]).cast("array<string>")
    missing, extra = names(generated, golden), names(golden, generated)
    return counted.groupBy("flow").agg(
        n("generated").alias("generated_rows"), n("golden").alias("golden_rows"),
        F.lit(len(generated.columns)).alias("generated_columns"), F.lit(len(golden.columns)).alias("golden_columns"),
        missing.alias("missing_columns"), extra.alias("extra_columns"), n("differences").alias("differing_keys"),
        ((n("differences") == 0) & (F.size(missing) == 0) & (F.size(extra) == 0)).alias("agrees"))


def golden_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Every leg and matrix cell in which today's tables differ from the stored ones of `folder`."""
    path = folder.rstrip("/")
    od = od_differences(od_all_flows(spark, folder), stored_od(spark, f"{path}/od_golden.parquet"))
    matrix = matrix_differences(matrix_all_flows(spark, folder), stored_matrix(spark, f"{path}/matrix_golden.parquet"))
    both = od.withColumn("table", F.lit("od")).unionByName(
        matrix.withColumn("table", F.lit("matrix")), allowMissingColumns=True)
    return both.select("table", "flow", "leg_id", "CentroidID_O", "CentroidID_D", "dt_15", "generated", "golden")


def release_check(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes today's OD tables and wide matrices as CSV files and says whether they equal the stored copies.

    One row per flow and table. What counts is what the files hold when read back, and the
    matrices are made from the OD files. `path` is where the files go, by default a new folder.
    A difference is reported and never stops the run.
    """
    root, source = path or scratch_root(spark, "release"), folder.rstrip("/")
    today = checkpointed(od_all_flows(spark, folder))
    tables, matrices = [], []
    for flow in FLOWS:
        write_od_csv(today.where(F.col("flow") == flow), f"{root}/{flow}_od")
        table = read_od_csv(spark, f"{root}/{flow}_od")
        write_wide_csv(checkpointed(interval_counts(table)), f"{root}/{flow}_matrix")
        tables.append(table.withColumn("flow", F.lit(flow)))
        matrices.append(read_wide_csv(spark, f"{root}/{flow}_matrix").withColumn("flow", F.lit(flow)))
    od, matrix = (reduce(DataFrame.unionByName, parts) for parts in (tables, matrices))
    od_copy = stored_od(spark, f"{source}/od_golden.parquet")
    matrix_copy = stored_matrix(spark, f"{source}/matrix_golden.parquet")

    def shape(df: DataFrame, rows, columns) -> DataFrame:
        return df.groupBy("flow").agg(rows.cast("bigint").alias("rows"), columns.cast("bigint").alias("columns"))

    pairs, intervals = F.count_distinct(F.struct("CentroidID_O", "CentroidID_D")), F.count_distinct("dt_15")
    width = lambda df: F.lit(len([c for c in df.columns if c != "flow"]))
    every = F.count(F.lit(1))
    checked = [
        ("od", shape(od, every, width(od)), shape(_readable(od_copy, ["flow"]), every, width(od_copy)),
         od_differences(od, od_copy)),
        ("matrix", shape(matrix, pairs, intervals), shape(_readable(matrix_copy, CELL), pairs, intervals),
         matrix_differences(matrix, matrix_copy)),
    ]
    found = []
    for name, ours, stored, differences in checked:
        flows = spark.createDataFrame([(f, name) for f in FLOWS], "flow string, table string")
        n = differences.groupBy("flow").agg(every.alias("differing"))
        found.append(flows.join(ours.toDF("flow", "n_rows", "n_columns"), "flow", "left")
                     .join(stored.toDF("flow", "golden_rows", "golden_columns"), "flow", "left").join(n, "flow", "left"))
    return reduce(DataFrame.unionByName, found).fillna(0).withColumn("equal", F.col("differing") == 0)
