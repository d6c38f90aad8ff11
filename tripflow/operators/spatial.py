"""Distributed point-in-polygon join of points to zone records.

A bare containment condition would make Spark run a nested-loop join, so
each usable zone record is exploded to grid cells, and the join becomes an
equi-join on the cell followed by the exact even-odd test in the join
condition. Keeping the test in the condition (not in a later filter) is what
lets a left join keep legs that fall in no zone.

Cells come in several sizes. A layer is cut into a coarse grid of at most
TOP_CELLS + 1 cells a side, and each coarse cell is halved as often as the
records in it call for, so a huge zone doesn't coarsen the cells of the small
ones beside it. Every point lies in one cell. All sizes are powers of two in
degrees, so cell numbers are exact.

An entry of the index holds only the edges that can decide a point of its
cell. A cell that no edge touches lies wholly inside the zone, and its points
need no test, or wholly outside, and has no entry.

The zone index does not grow with the trips. It is broadcast when its size is
below `broadcast_limit`; beyond that the join is a shuffle join on the cell,
where adaptive execution splits hot cells (a transit centre can hold a tenth
of all trip starts) and points outside the layer are spread over all tasks.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.geometry import strictly_inside, valid_xy

TOP_CELLS = 16
MAX_DEPTH = 16                # halvings of a coarse cell
CELLS = 50_000                # cells to aim at; more of them leave fewer points to test
BROADCAST_LIMIT = 2_000_000   # index entries and their edges
CELL = ["layer", "depth", "cx", "cy"]


@dataclass(frozen=True)
class LayerGrid:
    """A layer's coarse grid and how often each of its cells is halved."""
    layer: str
    cells_per_degree: float  # a power of two
    xmin: float
    ymin: float
    xmax: float
    ymax: float
    depths: dict[tuple[int, int], int]

    def number(self, v: float) -> int:
        return math.floor(v * self.cells_per_degree)

    def depth(self, cx: Column, cy: Column) -> Column:
        """Halvings of the coarse cell (cx, cy)."""
        if len(set(self.depths.values())) == 1:
            return F.lit(next(iter(self.depths.values())))
        left, right, bottom, top = map(self.number, (self.xmin, self.xmax, self.ymin, self.ymax))
        listed = ",".join(str(self.depths.get((x, y), 0)) for y in range(bottom, top + 1) for x in range(left, right + 1))
        place = (cy - bottom) * (right - left + 1) + cx - left
        return F.get(F.split(F.lit(listed), ",").cast("array<int>"), place.cast("int"))


@dataclass
class ZoneIndex:
    """Cells of usable zone records, with per-layer grids."""
    cells: DataFrame  # layer, depth, cx, cy, zone_id, centroid_id, whole, edges, xmin..ymax
    grids: dict[str, LayerGrid]
    broadcast: bool

    def cell_of(self, x: Column, y: Column, layer: Column) -> Column:
        """struct<depth, cx, cy> of the point's cell in the layer named by `layer`; NULL outside the layer."""
        cell = F.lit(None).cast("struct<depth: int, cx: bigint, cy: bigint>")
        for g in self.grids.values():
            inside = (layer == F.lit(g.layer)) & F.coalesce(valid_xy(x, y), F.lit(False)) \
                & x.between(g.xmin, g.xmax) & y.between(g.ymin, g.ymax)
            depth = g.depth(F.floor(x * g.cells_per_degree), F.floor(y * g.cells_per_degree))
            scale = F.pow(F.lit(2.0), depth) * g.cells_per_degree
            cell = F.when(inside, F.struct(depth.alias("depth"), F.floor(x * scale).alias("cx"),
                                           F.floor(y * scale).alias("cy"))).otherwise(cell)
        return cell


def _per_layer(grids: dict[str, LayerGrid], value: Callable[[LayerGrid], Column]) -> Column:
    """`value(grid)` of the row's layer."""
    out = F.lit(None)
    for g in grids.values():
        out = F.when(F.col("layer") == g.layer, value(g)).otherwise(out)
    return out


def _coarse_cells(zones: DataFrame, grids: dict[str, LayerGrid]) -> DataFrame:
    """Each record in every coarse cell (tx, ty) that its bounding box meets."""
    z = zones.withColumn("_cpd", _per_layer(grids, lambda g: F.lit(g.cells_per_degree)))
    span = lambda lo, hi: F.explode(F.sequence(F.floor(F.col(lo) * F.col("_cpd")), F.floor(F.col(hi) * F.col("_cpd"))))
    return z.withColumn("tx", span("xmin", "xmax")).withColumn("ty", span("ymin", "ymax"))


def _halvings(n: int, area: float, each: float) -> int:
    """How often to halve a coarse cell that `n` records meet, whose squares add up to `area` such cells.

    At most `each` cells a record come of it, besides those along the records' rims: many
    large zones over one another don't get finer cells, many small ones do.
    """
    return min(MAX_DEPTH, max(0, math.floor(math.log(each * n / max(area, 1e-12), 4))))


def build_zone_index(usable: DataFrame, broadcast_limit: int = BROADCAST_LIMIT, aim: int = CELLS) -> ZoneIndex:
    """Index over usable zone records (output of `usable_zones`), of about `aim` cells or four a record.

    Fetches the extent of each layer and a row per coarse cell, of which a layer has at most
    (TOP_CELLS + 1) squared; the records themselves stay distributed.
    """
    zones = usable.where(F.col("xmin").isNotNull())
    grids, records = {}, 0
    for r in zones.groupBy("layer").agg(*[F.min(c).alias(c) for c in ("xmin", "ymin")],
                                        *[F.max(c).alias(c) for c in ("xmax", "ymax")],
                                        F.count(F.lit(1)).alias("n")).collect():
        records += r.n
        extent = max(r.xmax - r.xmin, r.ymax - r.ymin, 1e-9)
        grids[r.layer] = LayerGrid(r.layer, 2.0 ** math.floor(math.log2(TOP_CELLS / extent)),
                                   r.xmin, r.ymin, r.xmax, r.ymax, {})
    coarse = _coarse_cells(zones, grids)
    part = F.least(F.lit(1.0), F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")) * F.col("_cpd"))
    weight = F.size("edges") + 1
    each = max(4, min(64, aim / max(records, 1)))
    size = 0.0      # what the index can have at most, were no edge left out
    for r in coarse.groupBy("layer", "tx", "ty").agg(
            F.count(F.lit(1)).alias("n"), F.sum(part * part).alias("area"), F.sum(part * part * weight).alias("inner"),
            F.sum(part * weight).alias("rim"), F.sum(weight).alias("corners")).collect():
        depth = _halvings(r.n, r.area, each)
        grids[r.layer].depths[r.tx, r.ty] = depth
        size += 4 ** depth * r.inner + 4 * 2 ** depth * r.rim + 4 * r.corners
    cells = _cells(coarse, grids)
    if size > broadcast_limit:
        size = cells.agg(F.sum(F.size("edges") + 1)).first()[0] or 0
    return ZoneIndex(cells, grids, broadcast=size <= broadcast_limit)


def _cells(coarse: DataFrame, grids: dict[str, LayerGrid]) -> DataFrame:
    """The index entries: each record in its cells, with the edges that matter there."""
    z = coarse.withColumn("depth", _per_layer(grids, lambda g: g.depth(F.col("tx"), F.col("ty"))))
    z = z.withColumn("_parts", F.pow(F.lit(2.0), F.col("depth")).cast("bigint")).withColumn(
        "_scale", F.col("_cpd") * F.col("_parts"))
    span = lambda t, lo, hi: F.explode(F.sequence(
        F.greatest(F.col(t) * F.col("_parts"), F.floor(F.col(lo) * F.col("_scale"))),
        F.least((F.col(t) + 1) * F.col("_parts") - 1, F.floor(F.col(hi) * F.col("_scale")))))
    z = z.withColumn("cx", span("tx", "xmin", "xmax")).withColumn("cy", span("ty", "ymin", "ymax"))
    x0, y0 = F.col("cx") / F.col("_scale"), F.col("cy") / F.col("_scale")
    x1, y1 = (F.col("cx") + 1) / F.col("_scale"), (F.col("cy") + 1) / F.col("_scale")

    def misses(e):
        """True where all corners lie clearly on one side of the edge's line."""
        sides = []
        for x, y in ((x0, y0), (x1, y0), (x0, y1), (x1, y1)):
            a, b = (e.bx - e.ax) * (y - e.ay), (e.by - e.ay) * (x - e.ax)
            sides.append(F.when(F.abs(a - b) > 1e-14 * (F.abs(a) + F.abs(b)), F.signum(a - b)).otherwise(0.0))
        return F.abs(sides[0] + sides[1] + sides[2] + sides[3]) == 4

    # a ray from the cell towards +x meets no other edges
    near = F.filter("edges", lambda e: (F.greatest(e.ay, e.by) >= y0) & (F.least(e.ay, e.by) <= y1)
                    & (F.greatest(e.ax, e.bx) >= x0))
    z = z.withColumn("edges", near)
    z = z.withColumn("whole", ~F.exists("edges", lambda e: (F.least(e.ax, e.bx) <= x1) & ~misses(e)))
    z = z.where(~F.col("whole") | strictly_inside((x0 + x1) / 2, (y0 + y1) / 2, F.col("edges")))
    return z.select(*CELL, "zone_id", "centroid_id", "whole",
                    F.when(~F.col("whole"), F.col("edges")).otherwise(F.array()).alias("edges"),
                    "xmin", "ymin", "xmax", "ymax")


def _contains(entry: Callable[[str], Column], px: Column, py: Column) -> Column:
    """Whether the record whose fields `entry` gives strictly contains a point of its cell."""
    return entry("whole") | ((px > entry("xmin")) & (px < entry("xmax")) & (py > entry("ymin")) & (py < entry("ymax"))
                             & strictly_inside(px, py, entry("edges")))


def _join(points: DataFrame, index: ZoneIndex, entries: DataFrame, px: Column, py: Column, layer: Column,
          contains: Callable[[Callable[[str], Column]], Column], how: str) -> DataFrame:
    """`points` joined with the `entries` of their cells that meet `contains`; entry columns start with _z_."""
    cell = index.cell_of(px, py, layer)
    keyed = points.withColumn("_layer", layer).withColumn("_cell", cell)
    z = entries.select(*[F.col(c).alias(f"_z_{c}") for c in entries.columns])
    # Points outside the layer get a cell that no zone has. Without a null in the keys Spark has no reason
    # to work all of them out a second time in a filter; in a shuffle join, many numbers spread such points.
    other = F.lit(0)
    if index.broadcast:
        z = F.broadcast(z)
    else:
        other = F.xxhash64(*[c for c, kind in points.dtypes if "map<" not in kind])
    keys = [F.coalesce(k, none) for k, none in zip(
        [F.col("_layer"), *[F.col("_cell")[c] for c in CELL[1:]]], [F.lit(""), F.lit(-1), other, F.lit(0)])]
    keyed = keyed.select(*points.columns, *[k.alias(f"_p_{c}") for k, c in zip(keys, CELL)])
    same = [F.col(f"_p_{c}") == F.col(f"_z_{c}") for c in CELL]
    return keyed.join(z, [*same, contains(lambda name: F.col(f"_z_{name}"))], how)


def join_zones(points: DataFrame, index: ZoneIndex, x: str, y: str, layer: Column,
               prefix: str, how: str = "left") -> DataFrame:
    """Adds `{prefix}zone_id` and `{prefix}centroid_id` of every record strictly containing (x, y).

    `layer` names, per row, the layer to match against. With `how='left'` a
    point in no record appears once with NULL ids; a point in several
    records appears once per record.
    """
    px, py = F.col(x), F.col(y)
    joined = _join(points, index, index.cells, px, py, layer, lambda entry: _contains(entry, px, py), how)
    return joined.select(*points.columns,
                         F.col("_z_zone_id").alias(f"{prefix}zone_id"),
                         F.col("_z_centroid_id").alias(f"{prefix}centroid_id"))


def id_index(index: ZoneIndex) -> DataFrame:
    """The index with the records of one cell and centroid id gathered into one entry.

    A point then matches each zone id at most once, however many records with
    that id contain it, so per-id counts need no later de-duplication (which a
    stream could only do with state).
    """
    return (index.cells.groupBy(*CELL, "centroid_id")
            .agg(F.collect_list(F.struct("whole", "edges", "xmin", "ymin", "xmax", "ymax")).alias("parts")))


def join_zone_ids(points: DataFrame, index: ZoneIndex, x: str, y: str, layer: Column,
                  out: str, how: str = "inner") -> DataFrame:
    """Adds `out`, each zone id (of the layer named by `layer`) with a record strictly containing (x, y)."""
    px, py = F.col(x), F.col(y)
    contains = lambda entry: F.exists(entry("parts"), lambda p: _contains(lambda name: p[name], px, py))
    joined = _join(points, index, id_index(index), px, py, layer, contains, how)
    return joined.select(*points.columns, F.col("_z_centroid_id").alias(out))
