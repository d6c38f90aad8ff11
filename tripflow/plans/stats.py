"""Demand summaries, approximate aggregates and balancing over a data folder.

Every summary is a grouped aggregation with map-side combining; rankings
run over per-pair totals, whose size depends on the number of zones, not
on the number of trips.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.attributes import normalize_purpose
from tripflow.functions.geometry import great_circle_km, in_box, usable_end
from tripflow.functions.timebins import epoch_seconds, local_date, local_hour, parse_start_time
from tripflow.operators.matrix import countable, daily_counts, interval_counts
from tripflow.operators.lineage import checkpointed
from tripflow.operators.numbering import collapse_copies, expand_copies, number_lines
from tripflow.operators.od import od_rows
from tripflow.operators.spatial import join_zones
from tripflow.plans.od import FLOWS, LEG_FIELDS, matrix_for, od_unnumbered
from tripflow.plans.tables import TripTables

_log = logging.getLogger(__name__)

VIEWPORT = (-122.20, 37.28, -122.05, 37.40)  # lng_min, lat_min, lng_max, lat_max of the zoomed map
TOP_PAIRS = 10
HEAVY_SHARE = 0.01
HLL_LG_K = 14  # sketch size 2^14: about 0.8% relative standard error


# ---------------------------------------------------------------- pairs and peaks

def top_od_pairs(spark: SparkSession, folder: str, k: int = TOP_PAIRS) -> DataFrame:
    """The k busiest zone pairs of each flow over the whole period."""
    m = matrix_for(TripTables(spark, folder), FLOWS)
    pairs = m.groupBy("flow", "CentroidID_O", "CentroidID_D").agg(F.sum("count").cast("bigint").alias("trips"))
    w = Window.partitionBy("flow").orderBy(F.desc("trips"), "CentroidID_O", "CentroidID_D")
    ranked = pairs.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)
    return ranked.select("flow", "rank", "CentroidID_O", "CentroidID_D", "trips")


def peak_interval_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """The busiest 15-minute interval of each zone pair; ties go to the earliest."""
    m = matrix_for(TripTables(spark, folder), FLOWS)
    order = F.struct(F.col("count"), (-epoch_seconds(F.col("interval_utc"))).alias("t"))
    best = m.groupBy("flow", "CentroidID_O", "CentroidID_D").agg(
        F.max_by(F.struct("dt_15", "count"), order).alias("_b"))
    return best.select("flow", "CentroidID_O", "CentroidID_D", "_b.dt_15", "_b.count")


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Legs and fully zoned trips by US/Pacific hour of day, per flow."""
    t = TripTables(spark, folder)
    legs = (t.legs.select("flow", parse_start_time(F.col("start_time")).alias("ts"))
            .where(F.col("ts").isNotNull())
            .groupBy("flow", local_hour(F.col("ts")).alias("local_hour"))
            .agg(F.count(F.lit(1)).alias("legs")))
    zoned = (countable(od_unnumbered(t, FLOWS))
             .groupBy("flow", local_hour(F.col("start_ts")).alias("local_hour"))
             .agg(F.count(F.lit(1)).alias("zoned_trips")))
    out = legs.join(zoned, ["flow", "local_hour"], "left")
    return out.select("flow", F.col("local_hour").cast("int"), "legs",
                      F.coalesce("zoned_trips", F.lit(0)).cast("bigint").alias("zoned_trips"))


def intrazonal_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each internal origin zone's trips that end in the same zone."""
    m = matrix_for(TripTables(spark, folder), ["internal"])
    per = m.groupBy(F.col("CentroidID_O").alias("CentroidID")).agg(
        F.sum("count").cast("bigint").alias("trips_from"),
        F.sum(F.when(F.col("CentroidID_D") == F.col("CentroidID_O"), F.col("count")).otherwise(0))
        .cast("bigint").alias("intrazonal"))
    return per.withColumn("share", F.col("intrazonal") / F.col("trips_from"))


def zone_trip_ends(spark: SparkSession, folder: str) -> DataFrame:
    """Trip starts (productions) and trip ends (attractions) per internal zone and local day.

    Every leg row with a valid start time counts once for each internal zone
    id that strictly contains its start, and once for each containing its end.
    """
    t = TripTables(spark, folder)
    index = t.index(["internal"])
    lines = collapse_copies(t.legs.select(*LEG_FIELDS), ["flow", "file_name", "line_no"])
    lines = lines.withColumn("local_date", local_date(parse_start_time(F.col("start_time")))) \
        .where(F.col("local_date").isNotNull())
    ends = lines.select("flow", "file_name", "line_no", "copies", "local_date", F.explode(F.array(
        F.struct(F.lit("start").alias("end"), F.col("start_node_lng").alias("x"), F.col("start_node_lat").alias("y")),
        F.struct(F.lit("end").alias("end"), F.col("end_node_lng").alias("x"), F.col("end_node_lat").alias("y")),
    )).alias("_e")).select("flow", "file_name", "line_no", "copies", "local_date", "_e.*")
    hit = join_zones(ends, index, "x", "y", F.lit("internal"), "_z_", how="inner")
    once = hit.dropDuplicates(["flow", "file_name", "line_no", "end", "_z_centroid_id"])
    return once.groupBy(F.col("_z_centroid_id").alias("CentroidID"), "local_date").agg(
        F.sum(F.when(F.col("end") == "start", F.col("copies")).otherwise(0)).cast("bigint").alias("origins"),
        F.sum(F.when(F.col("end") == "end", F.col("copies")).otherwise(0)).cast("bigint").alias("destinations"))


def od_by_taz(spark: SparkSession, folder: str) -> DataFrame:
    """15-minute OD counts on the travel analysis zones, every flow."""
    t = TripTables(spark, folder)
    index = t.index(["taz"])
    od = od_rows(t.legs.select(*LEG_FIELDS), index, F.lit("taz"), F.lit("taz"))
    return interval_counts(od, by=["flow"]).select("flow", "CentroidID_O", "CentroidID_D", "dt_15", "count")


# ---------------------------------------------------------------- legs

def _lengths(t: TripTables) -> DataFrame:
    legs = t.legs.where(usable_end(F.col("start_node_lat"), F.col("start_node_lng"))
                        & usable_end(F.col("end_node_lat"), F.col("end_node_lng")))
    return legs.select("flow", great_circle_km(F.col("start_node_lat"), F.col("start_node_lng"),
                                               F.col("end_node_lat"), F.col("end_node_lng")).alias("km"))


def leg_length_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Straight-line leg lengths per flow: count, mean, min and max in km."""
    return _lengths(TripTables(spark, folder)).groupBy("flow").agg(
        F.count(F.lit(1)).alias("n_legs"), F.avg("km").alias("mean_km"),
        F.min("km").alias("min_km"), F.max("km").alias("max_km"))


def approx_leg_length_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile leg length per flow (rank error ~1e-4)."""
    q = _lengths(TripTables(spark, folder)).groupBy("flow").agg(
        F.percentile_approx("km", [0.5, 0.9, 0.99], 10000).alias("q"))
    return q.select("flow", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def purpose_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows per cleaned trip purpose."""
    legs = TripTables(spark, folder).legs
    return legs.groupBy(normalize_purpose(F.col("purpose")).alias("purpose")).agg(
        F.count(F.lit(1)).alias("legs"))


def node_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Leg rows starting and ending at each network node."""
    legs = TripTables(spark, folder).legs
    ends = legs.select(F.explode(F.array(
        F.struct(F.col("start_node_id").alias("node_id"), F.lit(1).alias("s"), F.lit(0).alias("e")),
        F.struct(F.col("end_node_id").alias("node_id"), F.lit(0).alias("s"), F.lit(1).alias("e")))).alias("_n"))
    ends = ends.select("_n.*").where(F.col("node_id").isNotNull())
    return ends.groupBy("node_id").agg(F.sum("s").cast("bigint").alias("starts"),
                                       F.sum("e").cast("bigint").alias("ends"))


def approx_top_origin_nodes(spark: SparkSession, folder: str, share: float = HEAVY_SHARE) -> DataFrame:
    """Start nodes that start at least `share` of all leg rows, with their row counts.

    Counts are exact (a combining aggregation per node); only the nodes above
    the threshold are kept, compared with the total in a one-row broadcast.
    """
    legs = TripTables(spark, folder).legs
    total = legs.agg(F.count(F.lit(1)).alias("_n"))
    per = legs.where(F.col("start_node_id").isNotNull()).groupBy("start_node_id").agg(
        F.count(F.lit(1)).alias("legs"))
    return (per.crossJoin(F.broadcast(total)).where(F.col("legs") >= F.col("_n") * share)
            .select("start_node_id", "legs"))


def approx_distinct_legs_per_pair(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch estimate of distinct leg ids behind each (flow, O, D) of the matrices."""
    od = countable(od_unnumbered(TripTables(spark, folder), FLOWS))
    sk = od.groupBy("flow", "CentroidID_O", "CentroidID_D").agg(
        F.hll_sketch_agg("leg_id", HLL_LG_K).alias("_s"))
    return sk.select("flow", "CentroidID_O", "CentroidID_D",
                     F.hll_sketch_estimate("_s").cast("bigint").alias("distinct_legs"))


# ---------------------------------------------------------------- viewport

def viewport_legs(spark: SparkSession, folder: str, box=VIEWPORT) -> DataFrame:
    """Leg rows with both endpoints inside the map viewport (edges included)."""
    x0, y0, x1, y1 = box
    t = TripTables(spark, folder)
    lines = number_lines(t.legs.select(*LEG_FIELDS))
    inside = (in_box(F.col("start_node_lng"), F.col("start_node_lat"), x0, y0, x1, y1)
              & in_box(F.col("end_node_lng"), F.col("end_node_lat"), x0, y0, x1, y1))
    return expand_copies(lines.where(inside)).select(
        "flow", "OBJECTID", "leg_id", "start_node_lat", "start_node_lng", "end_node_lat", "end_node_lng")


def viewport_zones(spark: SparkSession, folder: str, box=VIEWPORT) -> DataFrame:
    """Usable zone records whose bounding box meets the viewport."""
    x0, y0, x1, y1 = box
    u = TripTables(spark, folder).usable()
    meets = (F.col("xmin") <= x1) & (F.col("xmax") >= x0) & (F.col("ymin") <= y1) & (F.col("ymax") >= y0)
    return u.where(meets).select("zone_id", "layer", "centroid_id")


# ---------------------------------------------------------------- balancing and clustering

IPF_DAY = "2024-11-05"
IPF_DATES = ("2024-10-28", "2024-11-10")
IPF_ROUNDS = 100
IPF_TOL = 1e-9
IPF_CHECK_EVERY = 10  # rounds per batch between checkpoints and convergence checks
STALL_TOL = 1e-13  # relative cell change over a batch below which fitting has converged


def _scale(cells: DataFrame, other: DataFrame, by: str, other_key: str, factor: str,
           targets: DataFrame, out: str) -> DataFrame:
    """Factor per `by` value making the margin of cells x other-factor equal its target."""
    sums = (cells.join(F.broadcast(other), other_key)
            .groupBy(by).agg(F.sum(F.col("seed") * F.col(factor)).alias("_s")))
    return sums.join(F.broadcast(targets), by).select(by, (F.col("target") / F.col("_s")).alias(out))


def ipf_balance(seed: DataFrame, row_targets: DataFrame, col_targets: DataFrame,
                rounds: int = IPF_ROUNDS, tol: float = IPF_TOL,
                check_every: int = IPF_CHECK_EVERY) -> DataFrame:
    """Iterative proportional fitting of seed cells (O, D, value) to row and column targets.

    The balanced cell is seed x a[O] x b[D]. A round scales rows (new a from
    the cells joined with b), then columns (new b from the cells joined with
    a). The factor tables have one row per zone and are broadcast; the cells
    stay distributed and are checkpointed once, so rounds never re-read the
    trips. Every `check_every` rounds the factors are checkpointed (the plan
    does not grow with the rounds) and the largest relative row-margin error
    is fetched as one number; fitting stops when it is within `tol`, or
    when the margins cannot be met and a batch no longer moves any cell
    by more than STALL_TOL (further rounds would return the same values).
    """
    cells = checkpointed(seed.select("CentroidID_O", "CentroidID_D",
                                     F.col("value").cast("double").alias("seed")))
    rows = checkpointed(row_targets.select("CentroidID_O", "target"))
    cols = checkpointed(col_targets.select("CentroidID_D", "target"))
    b = cols.select("CentroidID_D", F.lit(1.0).alias("b"))
    a = prev = None
    done = 0
    while done < rounds:
        batch = min(check_every, rounds - done)
        for i in range(batch):
            a = _scale(cells, b, "CentroidID_O", "CentroidID_D", "b", rows, "a")
            if i == batch - 1:
                a = checkpointed(a)
            b = _scale(cells, a, "CentroidID_D", "CentroidID_O", "a", cols, "b")
        done += batch
        b = checkpointed(b)
        # Columns now match exactly; the row margins carry the remaining error.
        margin = _scale(cells, b, "CentroidID_O", "CentroidID_D", "b", rows, "a_next")
        err = (margin.join(a, "CentroidID_O")
               .agg(F.max(F.abs(F.col("a") / F.col("a_next") - 1)).alias("e")).first().e)
        values = _balanced(cells, a, b)
        moved = None
        if prev is not None:
            moved = (values.join(prev.withColumnRenamed("value", "_prev"), ["CentroidID_O", "CentroidID_D"])
                     .agg(F.max(F.abs(F.col("value") / F.col("_prev") - 1)).alias("m")).first().m)
        _log.info("ipf: %d rounds, largest row error %s, largest cell change %s", done, err, moved)
        if err is None or err <= tol:
            break
        # Margins the seed's zero pattern cannot meet: the cells have reached
        # their limit when a whole batch of rounds no longer moves them.
        if moved is not None and moved <= STALL_TOL:
            break
        prev = checkpointed(values)
    return _balanced(cells, a, b)


def _balanced(cells: DataFrame, a: DataFrame, b: DataFrame) -> DataFrame:
    out = cells.join(F.broadcast(a), "CentroidID_O").join(F.broadcast(b), "CentroidID_D")
    return out.select("CentroidID_O", "CentroidID_D",
                      (F.col("seed") * F.col("a") * F.col("b")).alias("value"))


def matrix_ipf_balance(spark: SparkSession, folder: str) -> DataFrame:
    """One day's internal OD matrix balanced to the average daily trip ends of two weeks."""
    od = od_unnumbered(TripTables(spark, folder), ["internal"])
    daily = checkpointed(daily_counts(od).where(F.col("local_date").between(*IPF_DATES)))
    n_days = 14
    seed = daily.where(F.col("local_date") == IPF_DAY).where(F.col("count") > 0) \
        .select("CentroidID_O", "CentroidID_D", F.col("count").alias("value"))
    origins = seed.select("CentroidID_O").distinct()
    dests = seed.select("CentroidID_D").distinct()
    rows = daily.groupBy("CentroidID_O").agg((F.sum("count") / n_days).alias("target")) \
        .join(origins, "CentroidID_O")
    cols = daily.groupBy("CentroidID_D").agg((F.sum("count") / n_days).alias("t0")) \
        .join(dests, "CentroidID_D")
    scale = rows.agg(F.sum("target").alias("rt")).crossJoin(cols.agg(F.sum("t0").alias("ct")))
    cols = cols.crossJoin(F.broadcast(scale)).select(
        "CentroidID_D", (F.col("t0") * F.col("rt") / F.col("ct")).alias("target"))
    return ipf_balance(seed, rows, cols)


KMEANS_K = 20
KMEANS_SEED = 7


def origin_kmeans_zones(spark: SparkSession, folder: str, k: int = KMEANS_K) -> DataFrame:
    """k-means centres of internal trip origins, candidate seeds for demand-based zones.

    Runs Spark ML's distributed k-means (k-means|| initialisation) on the
    usable start points; returns each centre with the number of origins it holds.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    legs = TripTables(spark, folder).legs_of("internal")
    pts = legs.where(usable_end(F.col("start_node_lat"), F.col("start_node_lng"))).select(
        F.col("start_node_lng").alias("x"), F.col("start_node_lat").alias("y"))
    vec = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(pts)
    model = KMeans(k=k, seed=KMEANS_SEED, featuresCol="features", predictionCol="cluster").fit(vec)
    sizes = model.transform(vec).groupBy("cluster").agg(F.count(F.lit(1)).alias("n_origins"))
    centres = spark.createDataFrame(
        [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())],
        "cluster int, x double, y double")
    return centres.join(sizes, "cluster", "left").select(
        F.col("cluster").cast("bigint").alias("cluster_id"), "x", "y",
        F.coalesce("n_origins", F.lit(0)).cast("bigint").alias("n_origins"))
