"""Access to the input tables of one data folder.

A folder holds one Parquet dataset per table: trip_legs, leg_points, zones
and study_boundary. Jobs take the folder as an argument and read only the
columns they use; Spark prunes the rest at the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.spatial import ZoneIndex, build_zone_index
from tripflow.sources.legs import read_leg_points, read_trip_legs
from tripflow.sources.zones import read_zones, require_crs, usable_zones


class TripTables:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    @cached_property
    def legs(self) -> DataFrame:
        return read_trip_legs(self.spark, self.path("trip_legs"))

    def legs_of(self, *flows: str) -> DataFrame:
        return self.legs.where(F.col("flow").isin(list(flows))) if flows else self.legs

    @cached_property
    def leg_points(self) -> DataFrame:
        return read_leg_points(self.spark, self.path("leg_points"))

    @cached_property
    def zones(self) -> DataFrame:
        return read_zones(self.spark, self.path("zones"))

    @cached_property
    def boundary(self) -> DataFrame:
        return self.spark.read.parquet(self.path("study_boundary"))

    def usable(self, layers: list[str] | None = None) -> DataFrame:
        return usable_zones(self.zones, layers)

    def index(self, layers: list[str], check_crs: bool = True) -> ZoneIndex:
        """Zone index over `layers`, after checking that they declare EPSG:4326."""
        if check_crs:
            require_crs(self.zones, layers)
        return build_zone_index(self.usable(layers))
