"""Where trips start and end: map densities, ends without a zone, and ends that changed zones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.attributes import coerce_zone_id
from tripflow.operators.lineage import checkpointed
from tripflow.operators.nearest import nearest_zones
from tripflow.operators.numbering import expand_copies, number_lines
from tripflow.operators.od import destination_layer, origin_layer
from tripflow.operators.spatial import join_zone_ids, join_zones
from tripflow.plans.od import FLOWS, LEG_FIELDS
from tripflow.plans.tables import TripTables

#: The deepest zoom level of the density map, with cells of 1/4096 degree.
DEEPEST = 12


def both_ends(rows: DataFrame, keep: list[str], **of_end: tuple[Column, Column]) -> DataFrame:
    """Two rows for each of `rows`: `keep`, `end`, x, y, and for each further name its value at that end."""
    def end(i: int, name: str, node: str) -> Column:
        return F.struct(F.lit(name).alias("end"), F.col(f"{node}_lng").alias("x"), F.col(f"{node}_lat").alias("y"),
                        *[pair[i].alias(c) for c, pair in of_end.items()])
    return rows.select(*keep, F.inline(F.array(end(0, "origin", "start_node"), end(1, "destination", "end_node"))))


def density(points: DataFrame, by: list[str], counts: list[str], deepest: int = DEEPEST) -> DataFrame:
    """Sums of `counts` over points (x, y) per map cell at zoom levels 0 to `deepest`.

    A cell of level z is 1/2^z degree wide. Points are counted once, at the deepest level;
    the others add up its cells, of which there are never more than the map has.
    """
    scale = 2.0 ** deepest
    cells = points.where(F.col("x").between(-180, 180) & F.col("y").between(-90, 90)).groupBy(
        *by, F.floor(F.col("x") * scale).alias("_x"), F.floor(F.col("y") * scale).alias("_y")).agg(
        *[F.sum(c).alias(c) for c in counts])
    levels = cells.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(deepest))))
    up = lambda c: F.floor(F.col(c) / F.pow(F.lit(2.0), deepest - F.col("level")))
    return levels.groupBy(*by, F.col("level").cast("bigint").alias("level"), up("_x").alias("cell_x"),
                          up("_y").alias("cell_y")).agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def leg_end_density_map(spark: SparkSession, folder: str) -> DataFrame:
    """Leg starts and ends per flow, zoom level and map cell; an end without usable coordinates is nowhere."""
    one, none = F.lit(1), F.lit(0)
    ends = both_ends(TripTables(spark, folder).legs, ["flow"], starts=(one, none), ends=(none, one))
    return density(ends, ["flow"], ["starts", "ends"])


def zone_shifts(stored: DataFrame, t: TripTables) -> DataFrame:
    """Trip ends of a stored OD table by the zone they had and the one they have today.

    An end in several zones today counts once for each of their ids.
    """
    old = (coerce_zone_id(F.col("CentroidID_O").cast("string")), coerce_zone_id(F.col("CentroidID_D").cast("string")))
    ends = both_ends(stored.where(F.col("flow").isin(FLOWS)), ["flow"],
                     old_zone=old, in_layer=(origin_layer(), destination_layer()))
    today = join_zone_ids(ends, t.index(["internal", "external"]), "x", "y", F.col("in_layer"), "new_zone", how="left")
    return today.groupBy("flow", "end", "old_zone", "new_zone").agg(F.count(F.lit(1)).alias("trip_ends"))


def od_zone_edition_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Which ends of the stored OD table moved to another zone since it was made."""
    t = TripTables(spark, folder)
    return zone_shifts(spark.read.parquet(t.path("od_golden")), t)


def unzoned_end_nearest_zone(spark: SparkSession, folder: str) -> DataFrame:
    """The nearest zone of each trip end without one, and how far away it is, in degrees.

    Ends on a border have distance 0; ends without finite coordinates have neither.
    """
    t = TripTables(spark, folder)
    layers = ["internal", "external"]
    ends = both_ends(number_lines(t.legs.select(*LEG_FIELDS)), ["flow", "leg_id", "first_id", "copies"],
                     in_layer=(origin_layer(), destination_layer()))
    zoned = join_zones(ends, t.index(layers), "x", "y", F.col("in_layer"), "_")
    # few of all ends, and read several times
    lost = checkpointed(zoned.where(F.col("_zone_id").isNull()).select(*ends.columns))
    found = nearest_zones(lost, t.usable(layers), "x", "y", "in_layer")
    return expand_copies(found).select("flow", "OBJECTID", "end", "leg_id", "nearest_zone", "distance")
