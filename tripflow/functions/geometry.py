"""Planar geometry on plain Spark structs and arrays.

Points are `struct<x double, y double>` (x = longitude, y = latitude) and
polygons are `array<array<struct<x, y>>>`, a list of rings: outer
boundaries, holes and further parts alike. All tests use the even-odd rule,
so ring direction does not matter. Everything is a built-in Column
expression (higher-order functions over the ring arrays), evaluated on the
executors; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088  # mean Earth radius used for great-circle lengths


def valid_xy(x: Column, y: Column) -> Column:
    """True when both coordinates are non-null and not NaN."""
    return x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)


def point(x: Column, y: Column) -> Column:
    """Point struct, NULL when either coordinate is NULL or NaN."""
    return F.when(valid_xy(x, y), F.struct(x.alias("x"), y.alias("y")))


def usable_end(lat: Column, lng: Column) -> Column:
    """True for a plausible endpoint: valid, not 0/0, lat within ±90, lng within ±180."""
    return (F.coalesce(valid_xy(lng, lat), F.lit(False))
            & ~((lat == 0) & (lng == 0))
            & (F.abs(lat) <= 90) & (F.abs(lng) <= 180))


def closed_rings(geometry: Column) -> Column:
    """Rings with the first vertex appended where the last one differs."""
    def close(r):
        first = F.get(r, 0)
        last = F.get(r, F.size(r) - 1)
        open_ring = (F.size(r) > 0) & ((first.x != last.x) | (first.y != last.y))
        return F.when(open_ring, F.concat(r, F.array(first))).otherwise(r)
    return F.transform(geometry, close)


def ring_edge_list(ring: Column) -> Column:
    """Edges of one closed ring: array<struct<ax, ay, bx, by>>."""
    n = F.greatest(F.size(ring) - 1, F.lit(0))
    return F.transform(
        F.slice(ring, 1, n),
        lambda v, i: F.struct(v.x.alias("ax"), v.y.alias("ay"),
                              ring[i + 1].x.alias("bx"), ring[i + 1].y.alias("by")),
    )


def ring_edges(geometry: Column) -> Column:
    """All edges of all rings, each ring closed: array<struct<ax, ay, bx, by>>."""
    return F.flatten(F.transform(closed_rings(geometry), ring_edge_list))


def _exact_sign(factors: Column) -> Column:
    """The sign (-1.0, 0.0, 1.0) of the exact sum of a * b over array<struct<a, b>>.

    Each product is split into its rounded value and the rest, which is a double too. The
    parts are then added up again and again, each time keeping what rounding loses, until
    nothing of the sum is lost.
    """
    high = lambda v: v * 134217729.0 - (v * 134217729.0 - v)     # the upper half of a double's digits
    def parts(f):
        a, b, p = f.a, f.b, f.a * f.b
        rest = ((high(a) * high(b) - p) + high(a) * (b - high(b)) + (a - high(a)) * high(b)) + (a - high(a)) * (b - high(b))
        return F.array(p, rest)

    def add(acc, v):
        total = acc.total + v
        lost = (acc.total - (total - (total - acc.total))) + (v - (total - acc.total))
        return F.struct(total.alias("total"), F.concat(acc.lost, F.array(lost)).alias("lost"))

    none = F.struct(F.lit(0.0).alias("total"), F.array().cast("array<double>").alias("lost"))
    again = lambda terms, _: F.aggregate(terms, none, add, lambda acc: F.concat(acc.lost, F.array(acc.total)))
    terms = F.aggregate(F.sequence(F.lit(1), F.lit(8)), F.flatten(F.transform(factors, parts)), again)
    return F.signum(F.aggregate(terms, F.lit(0.0), lambda x, v: x + v))


def side(e, px: Column, py: Column) -> Column:
    """Above, below or exactly 0 as (px, py) lies left of, right of or on the line of edge `e`.

    The cross product decides where it is larger than its rounding errors can be; near the
    line its exact value does.
    """
    left, right = (e.bx - e.ax) * (py - e.ay), (e.by - e.ay) * (px - e.ax)
    def difference(a, b):       # rounded, and what rounding lost
        d = a - b
        return d, (a - (d + (a - d))) + ((a - d) - b)
    products = ((difference(e.bx, e.ax), difference(py, e.ay)), (difference(e.ay, e.by), difference(px, e.ax)))
    exact = _exact_sign(F.array(*[F.struct(a.alias("a"), b.alias("b")) for x, y in products for a in x for b in y]))
    return F.when(F.abs(left - right) > 4e-16 * (F.abs(left) + F.abs(right)), left - right).otherwise(exact)


def strictly_inside(px: Column, py: Column, edges: Column) -> Column:
    """True when (px, py) is strictly inside the even-odd region of `edges`.

    A point on an edge or vertex is inside nothing. Crossings are counted for a ray
    towards +x with half-open edge rules. Only edges beside the point or around it need
    to know its side, and that is exact.
    """
    def step(acc, e):
        around = ((px >= F.least(e.ax, e.bx)) & (px <= F.greatest(e.ax, e.bx))
                  & (py >= F.least(e.ay, e.by)) & (py <= F.greatest(e.ay, e.by)))
        straddles = (e.ay > py) != (e.by > py)
        # an edge wholly to the left or right of the point needs no product
        crosses = straddles & (px < F.greatest(e.ax, e.bx)) & (
            (px < F.least(e.ax, e.bx)) | (F.signum(side(e, px, py)) == F.signum(e.by - e.ay)))
        return F.struct((acc.on | (around & (side(e, px, py) == 0))).alias("on"), (acc.odd != crosses).alias("odd"))

    start = F.struct(F.lit(False).alias("on"), F.lit(False).alias("odd"))
    return F.aggregate(edges, start, step, lambda acc: ~acc.on & acc.odd)


def edges_bbox(edges: Column) -> Column:
    """struct<xmin, ymin, xmax, ymax> of an edge array (NULL fields when empty)."""
    xs = F.transform(edges, lambda e: F.least(e.ax, e.bx))
    ys = F.transform(edges, lambda e: F.least(e.ay, e.by))
    xs2 = F.transform(edges, lambda e: F.greatest(e.ax, e.bx))
    ys2 = F.transform(edges, lambda e: F.greatest(e.ay, e.by))
    return F.struct(F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
                    F.array_max(xs2).alias("xmax"), F.array_max(ys2).alias("ymax"))


def ring_signed_area(ring_edges_col: Column) -> Column:
    """Shoelace signed area of one closed ring's edges (positive when counter-clockwise)."""
    return F.aggregate(ring_edges_col, F.lit(0.0),
                       lambda acc, e: acc + (e.ax * e.by - e.bx * e.ay)) / 2.0


def great_circle_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Haversine distance in km on a sphere of radius EARTH_RADIUS_KM."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dphi = p2 - p1
    dlmb = F.radians(lng2) - F.radians(lng1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def in_box(x: Column, y: Column, xmin: float, ymin: float, xmax: float, ymax: float) -> Column:
    """True when the point lies in the closed box; NULL/NaN coordinates never do."""
    return (F.coalesce(valid_xy(x, y), F.lit(False))
            & x.between(xmin, xmax) & y.between(ymin, ymax))
