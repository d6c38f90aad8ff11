"""Origin-destination rows: both ends of every leg matched to zone records.

The three leg flows use different layers at each end:

    flow       origin layer   destination layer
    internal   internal       internal
    starting   internal       external
    ending     external       internal

Each leg row yields max(m, 1) x max(n, 1) OD rows for m matching origin and
n matching destination records: two chained left spatial joins, both
map-side against the broadcast zone index, so zoning adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.spatial import ZoneIndex, join_zones

FLOW_LAYERS = {
    "internal": ("internal", "internal"),
    "starting": ("internal", "external"),
    "ending": ("external", "internal"),
}

OD_COLUMNS = ["OBJECTID", "leg_id", "start_time", "start_node_lat", "start_node_lng",
              "end_node_lat", "end_node_lng", "CentroidID_O", "CentroidID_D"]


def origin_layer(flow: Column | None = None) -> Column:
    """Layer matched against start points, per flow."""
    flow = F.col("flow") if flow is None else flow
    out = F.lit(None).cast("string")
    for f, (o, _) in FLOW_LAYERS.items():
        out = F.when(flow == f, F.lit(o)).otherwise(out)
    return out


def destination_layer(flow: Column | None = None) -> Column:
    """Layer matched against end points, per flow."""
    flow = F.col("flow") if flow is None else flow
    out = F.lit(None).cast("string")
    for f, (_, d) in FLOW_LAYERS.items():
        out = F.when(flow == f, F.lit(d)).otherwise(out)
    return out


def zone_origins(legs: DataFrame, index: ZoneIndex, layer: Column | None = None,
                 keep_record: bool = False) -> DataFrame:
    """Left spatial join of start points: adds CentroidID_O (NULL when in no zone)."""
    layer = origin_layer() if layer is None else layer
    out = join_zones(legs, index, "start_node_lng", "start_node_lat", layer, "_o_")
    out = out.withColumnRenamed("_o_centroid_id", "CentroidID_O")
    return out if keep_record else out.drop("_o_zone_id")


def zone_destinations(legs: DataFrame, index: ZoneIndex, layer: Column | None = None,
                      keep_record: bool = False) -> DataFrame:
    """Left spatial join of end points: adds CentroidID_D (NULL when in no zone)."""
    layer = destination_layer() if layer is None else layer
    out = join_zones(legs, index, "end_node_lng", "end_node_lat", layer, "_d_")
    out = out.withColumnRenamed("_d_centroid_id", "CentroidID_D")
    return out if keep_record else out.drop("_d_zone_id")


def od_rows(legs: DataFrame, index: ZoneIndex, o_layer: Column | None = None,
            d_layer: Column | None = None) -> DataFrame:
    """Legs with CentroidID_O and CentroidID_D, one row per pair of matching records."""
    return zone_destinations(zone_origins(legs, index, o_layer), index, d_layer)
