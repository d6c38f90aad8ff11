"""Readers for trip legs: delivered leg files and the leg point-shapefile export.

Columns are selected by name and cast to declared types, so files with extra
or reordered columns read the same. Parquet and CSV inputs are both accepted;
CSV is read as text first and cast by name afterwards.
"""

from __future__ import annotations

from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geometry import point
from tripflow.functions.timebins import parse_start_time

# Declared schema of a delivered leg row.
LEG_COLUMNS = {
    "leg_id": "bigint",
    "flow": "string",
    "start_time": "string",
    "start_node_id": "bigint",
    "start_node_lat": "double",
    "start_node_lng": "double",
    "end_node_id": "bigint",
    "end_node_lat": "double",
    "end_node_lng": "double",
    "mode": "string",
    "purpose": "string",
    "file_name": "string",
    "line_no": "bigint",
    "received_at": "timestamp_ntz",
}

COORDS = ["start_node_lat", "start_node_lng", "end_node_lat", "end_node_lng"]

# Ten-character field names of the point-shapefile export and their full names.
SHAPEFILE_FIELD_NAMES = {
    "start_node": "start_node_lat",
    "start_no00": "start_node_lng",
    "end_node_l": "end_node_lat",
    "end_node00": "end_node_lng",
}


def _csv_by_header(spark: SparkSession, path: str, **options) -> list[DataFrame]:
    """The CSV files of a folder as text columns, one DataFrame for each different header.

    The headers come from one pass over the files' first blocks; their number is that of the files.
    """
    lines = spark.read.text(path).where(F.col("_metadata.file_block_start") == 0)
    first = lines.select(F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("at"))
    headers = first.groupBy("file").agg(F.min_by("value", "at").alias("header"))
    groups = headers.groupBy("header").agg(F.sort_array(F.collect_list("file")).alias("files")).collect()
    paths = [[unquote(f) for f in g["files"]] for g in groups] if len(groups) > 1 else [path]
    return [spark.read.options(header=True, enforceSchema=False, **options).csv(p) for p in paths]


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV files as text columns, matched by name: files may order their columns differently."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), _csv_by_header(spark, path))


def read_leg_csv(spark: SparkSession, path: str, flow: str) -> DataFrame:
    """The legs of one flow from a folder of plain CSV files, with `flow`, `file_name` and `line_no`.

    Columns are found by each file's own header; a file without a needed one raises
    ValueError. Empty start times and coordinates that are empty or NaN become null.
    `line_no` puts a file's lines in order, with gaps: it is the start of the block that
    a task reads plus the line's place in the task. A file's blocks but the last are as large
    as a task's share and so have a task each, and no line is shorter than a byte.
    """
    types = {c: LEG_COLUMNS[c] for c in ("leg_id", "start_time", *COORDS)}

    def lines(part: DataFrame) -> DataFrame:
        place = F.col("_metadata.file_block_start") + F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        keys = [F.lit(flow).alias("flow"), F.col("_metadata.file_name").alias("file_name"), place.alias("line_no")]
        typed = select_typed(part.select("*", *keys), {"flow": "string", "file_name": "string", "line_no": "bigint", **types})
        return typed.withColumns({"start_time": F.nullif("start_time", F.lit("")), **{c: nan_to_null(c) for c in COORDS}})

    return reduce(DataFrame.unionByName, map(lines, _csv_by_header(spark, path, escape='"')))


def _read_any(spark: SparkSession, path: str, fmt: str | None) -> DataFrame:
    fmt = fmt or ("csv" if path.rstrip("/").lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        return _read_csv(spark, path)
    return spark.read.format(fmt).load(path)


def select_typed(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Select `columns` by name with their declared types; missing names raise."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"input lacks columns {missing}")
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in columns.items()])


def read_trip_legs(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Delivered leg rows with the declared leg schema, every row kept."""
    return select_typed(_read_any(spark, path, fmt), LEG_COLUMNS)


def with_start_ts(legs: DataFrame, col: str = "start_time", out: str = "start_ts") -> DataFrame:
    """Adds the parsed UTC start time (NULL for text that is not a valid time)."""
    return legs.withColumn(out, parse_start_time(F.col(col)))


def nan_to_null(col: str):
    c = F.col(col)
    return F.when(~F.isnan(c), c).alias(col)


def rename_shapefile_fields(df: DataFrame) -> DataFrame:
    """Repairs truncated shapefile field names; names absent are ignored."""
    return df.withColumnsRenamed({k: v for k, v in SHAPEFILE_FIELD_NAMES.items() if k in df.columns})


def read_leg_points(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Leg point-shapefile export with full field names and a trimmed start_time.

    Output: FID, leg_id, start_time, the four coordinates (from the attribute
    table), point_x and point_y (from the geometry).
    """
    raw = rename_shapefile_fields(_read_any(spark, path, fmt))
    need = ["FID", "leg_id", "start_time", *COORDS, "geometry"]
    missing = [c for c in need if c not in raw.columns]
    if missing:
        raise ValueError(f"leg point export lacks columns {missing}")
    return raw.select(
        F.col("FID").cast("bigint").alias("FID"),
        F.col("leg_id").cast("bigint").alias("leg_id"),
        F.regexp_replace(F.col("start_time"), r"^\s+|\s+$", "").alias("start_time"),
        *[F.col(c).cast("double").alias(c) for c in COORDS],
        F.col("geometry.x").alias("point_x"),
        F.col("geometry.y").alias("point_y"),
    )


def endpoints(legs: DataFrame, keep: list[str]) -> DataFrame:
    """Two rows per leg row: end 'O' (start point) and 'D' (end point).

    `point` is struct<x = lng, y = lat>, NULL when a coordinate is NULL or NaN,
    and carries the declared coordinate system in its column metadata.
    """
    from tripflow import WGS84
    o = point(F.col("start_node_lng"), F.col("start_node_lat"))
    d = point(F.col("end_node_lng"), F.col("end_node_lat"))
    out = legs.select(*keep, F.explode(F.array(
        F.struct(F.lit("O").alias("end"), o.alias("point")),
        F.struct(F.lit("D").alias("end"), d.alias("point")))).alias("_e"))
    out = out.select(*keep, "_e.end", "_e.point")
    return out.withMetadata("point", {"crs": WGS84})
