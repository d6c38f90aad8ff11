"""Zone layers: typing, validation and the coordinate-system check.

The zones table holds every layer (internal, external, taz) with its rings.
A record is usable when its CentroidID is a whole number and it has at least
one ring; other records are set aside by `zone_layer_checks`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow import WGS84
from tripflow.functions.attributes import coerce_zone_id
from tripflow.functions.geometry import edges_bbox, ring_edges

ZONE_COLUMNS = {
    "zone_id": "bigint",
    "layer": "string",
    "CentroidID": "string",
    "geometry": "array<array<struct<x:double,y:double>>>",
    "crs": "string",
}


class CrsMismatch(ValueError):
    """A layer declares a coordinate system other than the one the job works in."""


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in ZONE_COLUMNS.items()])


def zone_id_coercion(zones: DataFrame) -> DataFrame:
    """zone_id, layer, raw CentroidID text, its integer value and whether it is valid."""
    cid = coerce_zone_id(F.col("CentroidID"))
    return zones.select("zone_id", "layer", F.col("CentroidID").alias("raw"),
                        cid.alias("centroid_id"), cid.isNotNull().alias("valid"))


def usable_zones(zones: DataFrame, layers: list[str] | None = None) -> DataFrame:
    """Usable records with numeric ids, edges and bounding boxes, ready to join.

    Columns: zone_id, layer, centroid_id, n_rings, edges, xmin, ymin, xmax, ymax.
    """
    z = zones if layers is None else zones.where(F.col("layer").isin(layers))
    z = z.select("zone_id", "layer", coerce_zone_id(F.col("CentroidID")).alias("centroid_id"),
                 "geometry")
    z = z.where(F.col("centroid_id").isNotNull() & F.col("geometry").isNotNull()
                & (F.size("geometry") > 0))
    z = z.withColumn("edges", ring_edges(F.col("geometry")))
    z = z.withColumn("_bb", edges_bbox(F.col("edges")))
    return z.select("zone_id", "layer", "centroid_id", F.size("geometry").alias("n_rings"),
                    "geometry", "edges", "_bb.xmin", "_bb.ymin", "_bb.xmax", "_bb.ymax")


def require_crs(zones: DataFrame, layers: list[str], expected: str = WGS84) -> None:
    """Raises CrsMismatch when a record of `layers` declares another system (case ignored).

    Collects only the distinct declared values, a handful of rows.
    """
    bad = (zones.where(F.col("layer").isin(layers))
           .where(F.upper(F.trim(F.coalesce(F.col("crs"), F.lit("")))) != expected.upper())
           .select("layer", "crs").distinct().limit(10).collect())
    if bad:
        raise CrsMismatch(f"zone layers declare {[(r.layer, r.crs) for r in bad]}, expected {expected}")


def zone_layer_checks(zones: DataFrame, expected_crs: str = WGS84) -> DataFrame:
    """One row per record and problem it has; records without problems are absent.

    Problems: bad_id, no_geometry, open_ring, repeated_vertex,
    duplicate_record (an earlier record with the same layer, id text and
    geometry) and bad_crs.
    """
    cid = coerce_zone_id(F.col("CentroidID"))
    no_geom = F.col("geometry").isNull() | (F.size("geometry") == 0)
    open_ring = F.exists(F.coalesce(F.col("geometry"), F.array().cast(ZONE_COLUMNS["geometry"])),
                         lambda r: (F.size(r) > 0) & ((F.get(r, 0).x != F.get(r, F.size(r) - 1).x)
                                                      | (F.get(r, 0).y != F.get(r, F.size(r) - 1).y)))
    repeated = F.exists(
        F.coalesce(F.col("geometry"), F.array().cast(ZONE_COLUMNS["geometry"])),
        lambda r: F.exists(F.sequence(F.lit(1), F.greatest(F.size(r) - 1, F.lit(1))),
                           lambda i: (i < F.size(r)) & (r[i].x == r[i - 1].x) & (r[i].y == r[i - 1].y)))
    bad_crs = F.upper(F.trim(F.coalesce(F.col("crs"), F.lit("")))) != expected_crs.upper()
    # Duplicates: same layer, id text and geometry as a record with smaller zone_id.
    # The window is keyed on the record's content, so groups hold only copies.
    w = Window.partitionBy("layer", "CentroidID", F.to_json("geometry")).orderBy("zone_id")
    dup = F.row_number().over(w) > 1
    flagged = zones.select(
        "zone_id", "layer",
        F.array_compact(F.array(
            F.when(cid.isNull(), F.lit("bad_id")),
            F.when(no_geom, F.lit("no_geometry")),
            F.when(open_ring, F.lit("open_ring")),
            F.when(repeated, F.lit("repeated_vertex")),
            F.when(dup, F.lit("duplicate_record")),
            F.when(bad_crs, F.lit("bad_crs")),
        )).alias("problems"))
    return flagged.select("zone_id", "layer", F.explode("problems").alias("problem"))
