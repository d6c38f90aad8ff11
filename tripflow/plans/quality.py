"""Data-quality jobs: parsing checks, quarantine, duplicates, audits and reconciliation.

Each function takes (spark, folder) and returns a DataFrame. Groups that can
be hot (one leg_id or one file may hold a large share of the rows) are only
ever aggregated with map-side combining; per-group arrays hold distinct
values, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geometry import usable_end
from tripflow.functions.timebins import (floor_interval, hours_between, local_date, local_label,
                                         parse_start_time)
from tripflow.operators.matrix import interval_counts
from tripflow.operators.numbering import collapse_copies, expand_copies, number_lines
from tripflow.operators.od import OD_COLUMNS, od_rows
from tripflow.operators.spatial import join_zones
from tripflow.plans.od import FLOWS, LEG_FIELDS, od_lines, od_unnumbered
from tripflow.plans.tables import TripTables
from tripflow.sources.legs import COORDS
from tripflow.sources.zones import require_crs
from tripflow.sources.zones import zone_id_coercion as _coercion
from tripflow.sources.zones import zone_layer_checks as _checks

COORD_TOLERANCE = 1e-7  # degrees; about 1 cm


# ---------------------------------------------------------------- zones

def zone_id_coercion(spark: SparkSession, folder: str) -> DataFrame:
    return _coercion(TripTables(spark, folder).zones)


def zone_layer_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Usable records of every layer: numeric id, rings as stored and bounding box.

    Fails with CrsMismatch when a layer declares a system other than EPSG:4326.
    """
    t = TripTables(spark, folder)
    require_crs(t.zones, [r.layer for r in t.zones.select("layer").distinct().collect()])
    u = t.usable()
    return u.select("zone_id", "layer", "centroid_id", F.col("geometry").alias("rings"),
                    "xmin", "ymin", "xmax", "ymax")


def zone_layer_checks(spark: SparkSession, folder: str) -> DataFrame:
    return _checks(TripTables(spark, folder).zones)


# ---------------------------------------------------------------- times

def start_time_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null start-time text with its UTC timestamp and validity."""
    texts = TripTables(spark, folder).legs.select("start_time").where(F.col("start_time").isNotNull())
    ts = parse_start_time(F.col("start_time"))
    return texts.distinct().select("start_time", ts.alias("start_ts"), ts.isNotNull().alias("valid"))


def interval_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid start-time text with its 15-minute interval and US/Pacific label."""
    texts = TripTables(spark, folder).legs.select("start_time").distinct()
    parsed = texts.withColumn("_ts", parse_start_time(F.col("start_time"))).where(F.col("_ts").isNotNull())
    iv = floor_interval(F.col("_ts"))
    return parsed.select("start_time", iv.alias("interval_utc"), local_label(iv).alias("dt_15"))


# ---------------------------------------------------------------- leg lines

def _quarantine_reasons() -> Column:
    return F.array_compact(F.array(
        F.when(parse_start_time(F.col("start_time")).isNull(), F.lit("bad_time")),
        F.when(~usable_end(F.col("start_node_lat"), F.col("start_node_lng")), F.lit("bad_origin")),
        F.when(~usable_end(F.col("end_node_lat"), F.col("end_node_lng")), F.lit("bad_destination"))))


def split_quarantine(legs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined lines with reasons); a line loaded twice is listed once."""
    tagged = legs.withColumn("reasons", _quarantine_reasons())
    clean = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = (tagged.where(F.size("reasons") > 0)
           .select("file_name", "line_no", "flow", "leg_id", "reasons")
           .dropDuplicates(["file_name", "line_no"]))
    return clean, bad


def leg_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return split_quarantine(TripTables(spark, folder).legs)[1]


def write_quarantine(legs: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Writes clean legs and quarantined lines to separate Parquet tables."""
    clean, bad = split_quarantine(legs)
    clean.write.mode("overwrite").parquet(clean_path)
    bad.write.mode("overwrite").parquet(quarantine_path)


def duplicate_leg_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Legs with more than one delivered row: rows, lines, versions, first and last arrival."""
    legs = TripTables(spark, folder).legs
    version = F.struct("flow", "start_time", *COORDS)
    out = legs.groupBy("leg_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct("file_name", "line_no")).alias("n_lines"),
        F.count_distinct(version).alias("n_versions"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"))
    return out.where(F.col("n_rows") > 1)


CURRENT_ORDER = ["received_at", "file_name", "line_no"]


def latest_versions(legs: DataFrame) -> DataFrame:
    """One row per leg_id: the row that sorts last by (received_at, file_name, line_no).

    `max_by` aggregates map-side, so a leg re-sent many times costs one
    partial row per input split. Merging deliveries in any order gives the
    same result, which makes this usable as an upsert.
    """
    cols = [c for c in legs.columns if c != "leg_id"]
    best = legs.groupBy("leg_id").agg(
        F.max_by(F.struct(*cols), F.struct(*CURRENT_ORDER)).alias("_v"))
    return best.select("leg_id", *[F.col("_v")[c].alias(c) for c in cols])


def legs_current_version(spark: SparkSession, folder: str) -> DataFrame:
    return latest_versions(TripTables(spark, folder).legs)


def merge_current_legs(stored: DataFrame | None, delivery: DataFrame) -> DataFrame:
    """Upsert a delivery into a current-legs table: later versions replace stored ones."""
    return latest_versions(delivery if stored is None else stored.unionByName(delivery))


def late_leg_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: arrival, rows, latest valid start and the lag between them."""
    legs = TripTables(spark, folder).legs
    per = legs.groupBy("file_name").agg(
        F.first("flow").alias("flow"), F.max("received_at").alias("received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.max(parse_start_time(F.col("start_time"))).alias("latest_start"))
    lag = hours_between(F.col("latest_start"), F.col("received_at"))
    return per.select("file_name", "flow", "received_at", "rows", "latest_start",
                      lag.alias("lag_hours"), (lag > 48).alias("late"))


def flow_summary_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per flow and US/Pacific start date: rows, distinct legs and fully zoned rows."""
    t = TripTables(spark, folder)
    lines = collapse_copies(t.legs.select(*LEG_FIELDS), ["flow", "file_name", "line_no"])
    index = t.index(["internal", "external"])
    od = od_rows(lines, index)
    per_line = od.groupBy("flow", "file_name", "line_no").agg(
        F.first("copies").alias("copies"), F.first("leg_id").alias("leg_id"),
        F.first("start_time").alias("start_time"),
        F.max((F.col("CentroidID_O").isNotNull() & F.col("CentroidID_D").isNotNull()).cast("int"))
        .alias("fully"))
    per_line = per_line.withColumn("local_date", local_date(parse_start_time(F.col("start_time"))))
    return per_line.groupBy("flow", "local_date").agg(
        F.sum("copies").cast("bigint").alias("rows"),
        F.count_distinct("leg_id").alias("distinct_legs"),
        F.sum(F.col("copies") * F.col("fully")).cast("bigint").alias("fully_zoned"))


# ---------------------------------------------------------------- OD audits

def _line_od(t: TripTables) -> DataFrame:
    return od_lines(t, FLOWS)


def multi_zone_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows whose start or end falls in more than one distinct zone id."""
    od = _line_od(TripTables(spark, folder))
    per = od.groupBy("flow", "file_name", "line_no").agg(
        F.first("first_id").alias("first_id"), F.first("copies").alias("copies"),
        F.first("leg_id").alias("leg_id"),
        F.array_sort(F.collect_set("CentroidID_O")).alias("origin_zones"),
        F.array_sort(F.collect_set("CentroidID_D")).alias("destination_zones"))
    per = per.where((F.size("origin_zones") > 1) | (F.size("destination_zones") > 1))
    return expand_copies(per).select("flow", "OBJECTID", "leg_id", "origin_zones", "destination_zones")


def unzoned_legs(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows with no zone at one or both ends, and whether a coordinate is missing there."""
    od = _line_od(TripTables(spark, folder))
    def bad(c):
        return F.col(c).isNull() | F.isnan(F.col(c))
    per = od.groupBy("flow", "file_name", "line_no").agg(
        F.first("first_id").alias("first_id"), F.first("copies").alias("copies"),
        F.first("leg_id").alias("leg_id"),
        F.max(F.col("CentroidID_O").isNull().cast("int")).alias("o_null"),
        F.max(F.col("CentroidID_D").isNull().cast("int")).alias("d_null"),
        F.max((bad("start_node_lat") | bad("start_node_lng")).cast("int")).alias("o_nocoord"),
        F.max((bad("end_node_lat") | bad("end_node_lng")).cast("int")).alias("d_nocoord"))
    per = per.where((F.col("o_null") == 1) | (F.col("d_null") == 1))
    end = (F.when((F.col("o_null") == 1) & (F.col("d_null") == 1), F.lit("both"))
           .when(F.col("o_null") == 1, F.lit("origin")).otherwise(F.lit("destination")))
    nocoord = ((F.col("o_null") == 1) & (F.col("o_nocoord") == 1)) | \
              ((F.col("d_null") == 1) & (F.col("d_nocoord") == 1))
    return expand_copies(per).select("flow", "OBJECTID", "leg_id", end.alias("unzoned_end"),
                                     nocoord.alias("no_coordinates"))


LOOKUP_FLOW = "starting"
LOOKUP_IDS = [1, 2, 3, 1000, 56705, 56706, 56707, 56708, 56709, 56710]


def lookup_od_rows(t: TripTables, flow: str, ids: list[int]) -> DataFrame:
    """Every OD row of one flow whose OBJECTID is in `ids`, each zone match included."""
    lines = od_lines(t, [flow])
    lo = F.col("first_id")
    hi = F.col("first_id") + F.col("copies") - 1
    hit = F.lit(False)
    for i in ids:
        hit = hit | ((lo <= i) & (hi >= i))
    return (expand_copies(lines.where(hit)).where(F.col("OBJECTID").isin(ids))
            .select(*OD_COLUMNS))


def od_lookup_rows(spark: SparkSession, folder: str) -> DataFrame:
    return lookup_od_rows(TripTables(spark, folder), LOOKUP_FLOW, LOOKUP_IDS)


def od_preview(spark: SparkSession, folder: str) -> DataFrame:
    """OD rows of the first five internal leg rows, every zone match included."""
    return lookup_od_rows(TripTables(spark, folder), "internal", [1, 2, 3, 4, 5])


def od_table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of each flow's OD table (9 columns) and wide matrix."""
    t = TripTables(spark, folder)
    od = od_unnumbered(t, FLOWS)
    od_shape = od.groupBy("flow").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "flow", F.lit("od").alias("table"), "n_rows", F.lit(len(OD_COLUMNS)).cast("bigint").alias("n_columns"))
    m = interval_counts(od, by=["flow"])
    m_shape = m.groupBy("flow").agg(
        F.count_distinct("CentroidID_O", "CentroidID_D").alias("n_rows"),
        F.count_distinct("dt_15").alias("n_columns")).select(
        "flow", F.lit("matrix").alias("table"), "n_rows", "n_columns")
    return od_shape.unionByName(m_shape)


def leg_flow_classification(spark: SparkSession, folder: str) -> DataFrame:
    """Each leg row's flow derived from where its ends fall, against the delivered flow."""
    t = TripTables(spark, folder)
    index = t.index(["internal", "external"])
    lines = number_lines(t.legs.select(*LEG_FIELDS))
    ends = lines.select("flow", "file_name", "line_no", "first_id", "copies", "leg_id",
                        F.explode(F.array(
                            F.struct(F.lit("O").alias("end"), F.col("start_node_lng").alias("x"),
                                     F.col("start_node_lat").alias("y")),
                            F.struct(F.lit("D").alias("end"), F.col("end_node_lng").alias("x"),
                                     F.col("end_node_lat").alias("y")))).alias("_e"))
    ends = ends.select("flow", "file_name", "line_no", "first_id", "copies", "leg_id",
                       "_e.end", "_e.x", "_e.y",
                       F.explode(F.array(F.lit("internal"), F.lit("external"))).alias("_layer"))
    hit = join_zones(ends, index, "x", "y", F.col("_layer"), "_m_", how="left")
    def flag(end, layer):
        return F.max(((F.col("end") == end) & (F.col("_layer") == layer)
                      & F.col("_m_zone_id").isNotNull()).cast("int"))
    per = hit.groupBy("flow", "file_name", "line_no").agg(
        F.first("first_id").alias("first_id"), F.first("copies").alias("copies"),
        F.first("leg_id").alias("leg_id"),
        flag("O", "internal").alias("oi"), flag("O", "external").alias("oe"),
        flag("D", "internal").alias("di"), flag("D", "external").alias("de"))
    def cls(i, e):
        return (F.when(F.col(i) == 1, F.lit("internal"))
                .when(F.col(e) == 1, F.lit("external")).otherwise(F.lit("none")))
    per = per.withColumn("origin_class", cls("oi", "oe")).withColumn("destination_class", cls("di", "de"))
    o, d = F.col("origin_class"), F.col("destination_class")
    derived = (F.when((o == "internal") & (d == "internal"), F.lit("internal"))
               .when((o == "internal") & (d == "external"), F.lit("starting"))
               .when((o == "external") & (d == "internal"), F.lit("ending"))
               .when((o == "external") & (d == "external"), F.lit("through"))
               .otherwise(F.lit("unzoned")))
    per = per.withColumn("derived_flow", derived)
    return expand_copies(per).select("flow", "OBJECTID", "leg_id", "origin_class", "destination_class",
                                     "derived_flow", (F.col("derived_flow") == F.col("flow")).alias("agrees"))


# ---------------------------------------------------------------- reconciliation

def leg_points_as_legs(points: DataFrame) -> DataFrame:
    """The point export as internal leg rows (coordinates from the attribute table)."""
    return points.select(F.lit("internal").alias("flow"), "leg_id", "start_time", *COORDS)


def _side_summary(rows: DataFrame, keys: list[str], by: list[str]) -> DataFrame:
    """Per leg (columns `by`): row count, multiset of `keys` values and distinct values of each coordinate.

    The multiset is kept as sorted (value, count) pairs and coordinates as
    sets, so a leg delivered many times still gives a short array.
    """
    norm = [F.when(~F.isnan(F.col(c)), F.col(c)).alias(c) for c in COORDS]
    base = rows.select(*by, *keys, *norm)
    by_key = base.groupBy(*by, *keys).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.collect_set(c).alias(f"_s_{c}") for c in COORDS],
        *[F.max(F.col(c).isNull().cast("int")).alias(f"_z_{c}") for c in COORDS])
    return by_key.groupBy(*by).agg(
        F.sum("_n").alias("rows"),
        F.array_sort(F.collect_list(F.struct(*keys, "_n"))).alias("multiset"),
        *[F.array_distinct(F.flatten(F.collect_list(f"_s_{c}"))).alias(f"s_{c}") for c in COORDS],
        *[F.max(f"_z_{c}").alias(f"z_{c}") for c in COORDS])


def _covered(a: Column, b: Column, tol: float, relative: bool) -> Column:
    """Whether each value in `a` comes near one in `b`; most legs have a single value on both sides."""
    reach = lambda v, w: tol * F.greatest(F.abs(v), F.abs(w)) if relative else F.lit(tol)
    near = lambda v, w: F.abs(v - w) <= reach(v, w)
    return F.when((F.size(a) == 1) & (F.size(b) == 1), near(F.get(a, F.lit(0)), F.get(b, F.lit(0)))).otherwise(
        F.forall(a, lambda v: F.exists(b, lambda w: near(v, w))))


def reconcile_sides(a: DataFrame, b: DataFrame, keys: list[str], mismatch: str,
                    tol: float = COORD_TOLERANCE, relative: bool = False,
                    by: tuple[str, ...] = ("leg_id",)) -> DataFrame:
    """Per leg in A or B that does not agree: rows_a, rows_b and the first failing check."""
    by = list(by)
    sa = _side_summary(a, keys, by).select(*by, *[F.col(c).alias(f"a_{c}") for c in
                                                  ["rows", "multiset"] + [f"s_{x}" for x in COORDS]
                                                  + [f"z_{x}" for x in COORDS]])
    sb = _side_summary(b, keys, by).select(*by, *[F.col(c).alias(f"b_{c}") for c in
                                                  ["rows", "multiset"] + [f"s_{x}" for x in COORDS]
                                                  + [f"z_{x}" for x in COORDS]])
    j = sa.join(sb, by, "full")
    ra = F.coalesce(F.col("a_rows"), F.lit(0)).cast("bigint")
    rb = F.coalesce(F.col("b_rows"), F.lit(0)).cast("bigint")
    coords_ok = F.lit(True)
    for c in COORDS:
        coords_ok = (coords_ok & (F.col(f"a_z_{c}") == F.col(f"b_z_{c}"))
                     & _covered(F.col(f"a_s_{c}"), F.col(f"b_s_{c}"), tol, relative)
                     & _covered(F.col(f"b_s_{c}"), F.col(f"a_s_{c}"), tol, relative))
    status = (F.when(rb == 0, F.lit("only_a")).when(ra == 0, F.lit("only_b"))
              .when(ra != rb, F.lit("count"))
              .when(F.col("a_multiset") != F.col("b_multiset"), F.lit(mismatch))
              .when(~coords_ok, F.lit("coords")))
    return j.select(*by, ra.alias("rows_a"), rb.alias("rows_b"), status.alias("status")) \
        .where(F.col("status").isNotNull())


def trimmed(df: DataFrame) -> DataFrame:
    return df.withColumn("start_time", F.regexp_replace(F.col("start_time"), r"^\s+|\s+$", ""))


def reconcile_leg_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Internal legs of the regular CSV files against the point export, before zoning."""
    t = TripTables(spark, folder)
    a = t.legs_of("internal").where(~F.col("file_name").endswith("_resend.csv"))
    b = leg_points_as_legs(t.leg_points)
    return reconcile_sides(trimmed(a), trimmed(b), ["start_time"], "time")


def points_od(t: TripTables) -> DataFrame:
    """OD rows of the point export under the internal-flow rules."""
    index = t.index(["internal"])
    return od_rows(leg_points_as_legs(t.leg_points), index)


def reconcile_od_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Internal OD rows from the leg files against those from the point export, leg by leg."""
    t = TripTables(spark, folder)
    a = od_unnumbered(t, ["internal"])
    b = points_od(t)
    keys = ["start_time", "CentroidID_O", "CentroidID_D"]
    return reconcile_sides(trimmed(a), trimmed(b), keys, "zones_or_time")


def reconcile_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of the internal matrix whose counts differ between leg files and point export."""
    t = TripTables(spark, folder)
    a = interval_counts(od_unnumbered(t, ["internal"])).select(
        "CentroidID_O", "CentroidID_D", "dt_15", F.col("count").alias("count_a"))
    b = interval_counts(points_od(t)).select(
        "CentroidID_O", "CentroidID_D", "dt_15", F.col("count").alias("count_b"))
    j = a.join(b, ["CentroidID_O", "CentroidID_D", "dt_15"], "full")
    j = j.select("CentroidID_O", "CentroidID_D", "dt_15",
                 F.coalesce("count_a", F.lit(0)).cast("bigint").alias("count_a"),
                 F.coalesce("count_b", F.lit(0)).cast("bigint").alias("count_b"))
    return j.where(F.col("count_a") != F.col("count_b"))


def leg_points_typed(spark: SparkSession, folder: str) -> DataFrame:
    return TripTables(spark, folder).leg_points
