"""OD tables and 15-minute matrices over a data folder.

Each function takes (spark, folder) and returns a DataFrame; nothing is
collected except per-layer grid statistics and interval label lists.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.timebins import parse_start_time
from tripflow.operators.lineage import checkpointed
from tripflow.operators.matrix import daily_counts, interval_counts, left_out_for_time, wide_matrix
from tripflow.operators.numbering import expand_copies, number_lines, number_rows
from tripflow.operators.od import FLOW_LAYERS, OD_COLUMNS, od_rows, zone_destinations, zone_origins
from tripflow.operators.spatial import build_zone_index, join_zones
from tripflow.plans.tables import TripTables
from tripflow.sources.legs import COORDS, nan_to_null, read_leg_csv
from tripflow.sources.zones import require_crs, usable_zones

FLOWS = ["internal", "starting", "ending"]
LEG_FIELDS = ["flow", "file_name", "line_no", "leg_id", "start_time", *COORDS]


def _layers(flows: list[str]) -> list[str]:
    return sorted({layer for f in flows for layer in FLOW_LAYERS[f]})


# ---------------------------------------------------------------- numbering

def leg_object_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Source-order OBJECTID of every leg row, per flow."""
    legs = TripTables(spark, folder).legs.select("flow", "file_name", "line_no", "leg_id")
    return number_rows(legs).select("flow", "OBJECTID", "file_name", "line_no", "leg_id")


def legs_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Typed leg rows with OBJECTID, raw start_time, parsed start_ts and NaN-free coordinates."""
    legs = TripTables(spark, folder).legs.select(*LEG_FIELDS)
    out = number_rows(legs)
    return out.select("flow", "OBJECTID", "leg_id", "start_time",
                      parse_start_time(F.col("start_time")).alias("start_ts"),
                      *[nan_to_null(c) for c in COORDS])


def leg_endpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Two points per leg row, end 'O' and 'D', x = longitude and y = latitude."""
    from tripflow.sources.legs import endpoints
    legs = number_rows(TripTables(spark, folder).legs.select(*LEG_FIELDS))
    return endpoints(legs, ["flow", "OBJECTID", "leg_id"])


# ---------------------------------------------------------------- OD tables

def od_lines(t: TripTables, flows: list[str]) -> DataFrame:
    """Line-level OD rows (first_id, copies) of the given flows, after the crs check."""
    index = t.index(_layers(flows))
    lines = number_lines(t.legs_of(*flows).select(*LEG_FIELDS))
    return od_rows(lines, index)


def od_table(spark: SparkSession, folder: str, flow: str) -> DataFrame:
    """The nine-column OD table of one flow."""
    t = TripTables(spark, folder)
    return expand_copies(od_lines(t, [flow])).select(*OD_COLUMNS)


def od_int_int(spark: SparkSession, folder: str) -> DataFrame:
    return od_table(spark, folder, "internal")


def od_int_ext(spark: SparkSession, folder: str) -> DataFrame:
    return od_table(spark, folder, "starting")


def od_ext_int(spark: SparkSession, folder: str) -> DataFrame:
    return od_table(spark, folder, "ending")


def od_all_flows(spark: SparkSession, folder: str) -> DataFrame:
    """All three OD tables in one pass, tagged by flow; OBJECTID is per flow."""
    t = TripTables(spark, folder)
    return expand_copies(od_lines(t, FLOWS)).select("flow", *OD_COLUMNS)


def od_from_csv(spark: SparkSession, folders: dict[str, str], zones: DataFrame) -> DataFrame:
    """OD tables from plain leg CSV files: `folders` names the folder of each flow.

    OBJECTID counts a flow's lines by file name, then by their place in the file.
    """
    layers = _layers(list(folders))
    require_crs(zones, layers)
    legs = reduce(DataFrame.unionByName, [read_leg_csv(spark, path, flow) for flow, path in folders.items()])
    rows = od_rows(number_lines(legs), build_zone_index(usable_zones(zones, layers)))
    return expand_copies(rows).select("flow", *OD_COLUMNS)


def od_unnumbered(t: TripTables, flows: list[str]) -> DataFrame:
    """OD rows of every leg row without OBJECTIDs: no numbering shuffle at all."""
    index = t.index(_layers(flows))
    return od_rows(t.legs_of(*flows).select(*LEG_FIELDS), index)


def origin_zone_join(spark: SparkSession, folder: str) -> DataFrame:
    """Start point of every leg row joined to the records containing it, per flow's layer."""
    t = TripTables(spark, folder)
    index = t.index(["internal", "external"])
    lines = number_lines(t.legs.select(*LEG_FIELDS))
    return expand_copies(zone_origins(lines, index)).select("flow", "OBJECTID", "leg_id", "CentroidID_O")


def destination_zone_join(spark: SparkSession, folder: str) -> DataFrame:
    """End point of every leg row joined to the records containing it, per flow's layer."""
    t = TripTables(spark, folder)
    index = t.index(["internal", "external"])
    lines = number_lines(t.legs.select(*LEG_FIELDS))
    return expand_copies(zone_destinations(lines, index)).select("flow", "OBJECTID", "leg_id",
                                                                 "CentroidID_D")


def endpoint_zone_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Every (endpoint, usable record of any layer) containing it; unmatched endpoints absent."""
    t = TripTables(spark, folder)
    usable = usable_zones(t.zones)
    layers = [r.layer for r in usable.select("layer").distinct().collect()]
    index = build_zone_index(usable)
    lines = number_lines(t.legs.select(*LEG_FIELDS))
    ends = lines.select("flow", "file_name", "line_no", "first_id", "copies", F.explode(F.array(
        F.struct(F.lit("O").alias("end"), F.col("start_node_lng").alias("x"),
                 F.col("start_node_lat").alias("y")),
        F.struct(F.lit("D").alias("end"), F.col("end_node_lng").alias("x"),
                 F.col("end_node_lat").alias("y")))).alias("_e")).select(
        "flow", "first_id", "copies", "_e.end", "_e.x", "_e.y")
    ends = ends.withColumn("_layer", F.explode(F.array(*[F.lit(x) for x in layers])))
    hit = join_zones(ends, index, "x", "y", F.col("_layer"), "_m_", how="inner")
    return expand_copies(hit).select("flow", "OBJECTID", "end", F.col("_layer").alias("layer"),
                                     F.col("_m_zone_id").alias("zone_id"),
                                     F.col("_m_centroid_id").alias("centroid_id"))


# ---------------------------------------------------------------- matrices

def matrix_for(t: TripTables, flows: list[str]) -> DataFrame:
    """Long 15-minute matrix per flow: zoning and partial counts run map-side."""
    return interval_counts(od_unnumbered(t, flows), by=["flow"])


def _matrix_one(spark: SparkSession, folder: str, flow: str) -> DataFrame:
    m = matrix_for(TripTables(spark, folder), [flow])
    return m.select("CentroidID_O", "CentroidID_D", "dt_15", "count")


def matrix_15min_int_int(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix_one(spark, folder, "internal")


def matrix_15min_int_ext(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix_one(spark, folder, "starting")


def matrix_15min_ext_int(spark: SparkSession, folder: str) -> DataFrame:
    return _matrix_one(spark, folder, "ending")


def matrix_all_flows(spark: SparkSession, folder: str) -> DataFrame:
    return matrix_for(TripTables(spark, folder), FLOWS).select(
        "flow", "CentroidID_O", "CentroidID_D", "dt_15", "count")


def matrix_15min_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Internal 15-minute matrix, one row per zone pair and one column per interval.

    The long matrix, which is small beside the legs, is stored: labels and cells both come from it.
    """
    long = checkpointed(matrix_for(TripTables(spark, folder), ["internal"]))
    return wide_matrix(long).orderBy("CentroidID_O", "CentroidID_D")


def od_counts_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per flow, origin, destination and US/Pacific calendar day."""
    od = od_unnumbered(TripTables(spark, folder), FLOWS)
    return daily_counts(od, by=["flow"])


def matrix_left_out_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Fully zoned OD rows that no matrix counts, as their start time is missing or unreadable."""
    lines = od_lines(TripTables(spark, folder), FLOWS)
    return expand_copies(left_out_for_time(lines)).select(
        "flow", "OBJECTID", "leg_id", "start_time", "CentroidID_O", "CentroidID_D")


def matrix_csv_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes the internal matrix as the wide three-header CSV, reads it back in long form."""
    from tripflow.plans.incremental import scratch_root
    from tripflow.sources.matrix_csv import read_wide_csv, write_wide_csv
    path = path or f"{scratch_root(spark, 'matrix-csv')}/matrix_15min_int_int"
    write_wide_csv(checkpointed(matrix_for(TripTables(spark, folder), ["internal"])), path)
    return read_wide_csv(spark, path)


def od_csv_roundtrip(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Writes the internal-to-external OD table as nine-column CSV and reads it back by name."""
    from tripflow.plans.incremental import scratch_root
    from tripflow.sources.od_csv import read_od_csv, write_od_csv
    path = path or f"{scratch_root(spark, 'od-csv')}/od_int_ext"
    write_od_csv(od_int_ext(spark, folder), path)
    return read_od_csv(spark, path)
