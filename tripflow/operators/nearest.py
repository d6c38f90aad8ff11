"""The nearest zone of points, however far away, without measuring every point against every zone.

Points are put into square cells: small ones within the layer's extent, and ones that grow
with the distance outside it. So their number is bounded by the extents, not by the points:
a few thousand for each layer. For every cell that holds points, Spark finds the edges that can be nearest
to any point of it, and each point then looks at the edges of its own cell only.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geometry import valid_xy
from tripflow.operators.lineage import checkpointed

INNER_CELLS = 64              # cells along a layer's longer side
FINENESS = 8                  # a cell outside the layer is at most this part of its distance wide
BROADCAST_LIMIT = 2_000_000   # edges in all cells
SAME = 1e-9                   # distances this near to one another are equal
CELL = ["layer", "power", "cx", "cy"]


def edge_distance(px: Column, py: Column, e: Column) -> Column:
    """Distance from (px, py) to the closest point of the edge `e`, its ends included."""
    dx, dy = e.bx - e.ax, e.by - e.ay
    square = dx * dx + dy * dy
    along = F.when(square > 0, ((px - e.ax) * dx + (py - e.ay) * dy) / square).otherwise(0.0)
    t = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return F.hypot(px - (e.ax + t * dx), py - (e.ay + t * dy))


def _outside(x: Column, y: Column) -> Column:
    """How far (x, y) is from the extent in the columns x0 to y1, the larger of both directions."""
    return F.greatest(F.col("x0") - x, x - F.col("x1"), F.col("y0") - y, y - F.col("y1"), F.lit(0.0))


def nearest_zones(points: DataFrame, usable: DataFrame, x: str, y: str, layer: str,
                  broadcast_limit: int = BROADCAST_LIMIT) -> DataFrame:
    """`points` with `nearest_zone` and `distance` to any ring edge of the records in their `layer`.

    Of several records at the same distance the least centroid id counts. Both are null for points
    with a null, NaN or infinite coordinate, and where the layer has no record. `usable` comes from `usable_zones`.
    """
    extents = usable.where(F.col("xmin").isNotNull()).groupBy("layer").agg(
        F.min("xmin").alias("x0"), F.min("ymin").alias("y0"), F.max("xmax").alias("x1"), F.max("ymax").alias("y1"))
    # a row per layer, so it is small enough to broadcast
    extents = F.broadcast(extents.withColumn("side", F.greatest(
        F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0"), F.lit(1e-6))))
    px, py = F.col(x), F.col(y)
    finite = F.coalesce(valid_xy(px, py) & (F.abs(px) < math.inf) & (F.abs(py) < math.inf), F.lit(False))
    width = F.greatest(F.col("side") / INNER_CELLS, _outside(px, py) / FINENESS)
    power = F.floor(F.log2(width)).cast("int")
    number = lambda v: F.floor(v / F.pow(F.lit(2.0), power)).cast("bigint")
    placed = points.join(extents.withColumnRenamed("layer", "_of"), F.col(layer) == F.col("_of"), "left").select(
        *points.columns, F.when(finite & F.col("_of").isNotNull(), F.struct(
            F.col("_of").alias("layer"), power.alias("power"), number(px).alias("cx"), number(py).alias("cy"))).alias("_cell"))
    cells = placed.where(F.col("_cell").isNotNull()).select("_cell.*").distinct()
    index = checkpointed(_candidates(cells.join(extents, "layer"), usable))
    size = index.agg(F.sum(F.size("edges"))).first()[0] or 0
    index = index.select(F.struct(*CELL).alias("_key"), "edges")
    if size <= broadcast_limit:
        index = F.broadcast(index)

    def distance(e: Column) -> Column:
        d = edge_distance(px, py, e)
        return F.struct(F.when(d < SAME, 0.0).otherwise(d).alias("d"), e.centroid_id.alias("id"))

    found = placed.join(index, F.col("_cell") == F.col("_key"), "left").withColumn(
        "_near", F.transform("edges", distance)).withColumn("distance", F.array_min("_near").d)
    ids = F.transform(F.filter("_near", lambda n: n.d <= F.col("distance") + SAME), lambda n: n.id)
    return found.select(*points.columns, F.array_min(ids).alias("nearest_zone"), "distance")


def _candidates(cells: DataFrame, usable: DataFrame) -> DataFrame:
    """For each cell the edges, with their record's id, that can be the nearest to a point in it.

    From a cell's middle to a point in it, the distances to two edges can drift apart by twice
    the way. Far from the layer they drift less, as both edges lie in nearly one direction.
    """
    size = F.pow(F.lit(2.0), F.col("power"))
    mx, my = (F.col("cx") + 0.5) * size, (F.col("cy") + 0.5) * size
    way = size * math.sqrt(0.5)
    gap = _outside(mx, my) - way
    drift = F.when(gap > 0, F.least(F.lit(2.0), F.col("side") * math.sqrt(2) / gap)).otherwise(2.0)
    middles = cells.select(*CELL, mx.alias("mx"), my.alias("my"), (way * drift * 1.001 + 4 * SAME).alias("slack"))
    edges = usable.select("layer", "centroid_id", F.explode("edges").alias("e")).select("layer", "centroid_id", "e.*")
    # the cells are bounded in number, the edges stay where they are
    edge = F.struct("centroid_id", "ax", "ay", "bx", "by")
    pairs = edges.join(middles, "layer").select(*CELL, "slack", edge.alias("edge"),
                                                edge_distance(F.col("mx"), F.col("my"), edge).alias("d"))
    least = pairs.groupBy(*CELL).agg(F.min("d").alias("least"))
    return pairs.join(least, CELL).where(F.col("d") <= F.col("least") + F.col("slack")).groupBy(*CELL).agg(
        F.collect_set("edge").alias("edges"))
