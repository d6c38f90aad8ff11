"""OD matrices: trips per origin zone, destination zone and time interval.

Counting groups on the UTC interval start (a stable key: local 01:15 occurs
twice on the autumn clock change) and labels the interval in local time only
after aggregation, so the label is computed once per cell, not per trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow import LOCAL_TZ
from tripflow.functions.timebins import floor_interval, local_date, local_label, parse_start_time


def countable(od: DataFrame) -> DataFrame:
    """OD rows with both zones and a valid start time, plus `start_ts`."""
    return (od.where(F.col("CentroidID_O").isNotNull() & F.col("CentroidID_D").isNotNull())
            .withColumn("start_ts", parse_start_time(F.col("start_time")))
            .where(F.col("start_ts").isNotNull()))


def left_out_for_time(od: DataFrame) -> DataFrame:
    """Fully zoned OD rows dropped from a matrix for a missing or invalid start time."""
    return (od.where(F.col("CentroidID_O").isNotNull() & F.col("CentroidID_D").isNotNull())
            .where(parse_start_time(F.col("start_time")).isNull()))


def interval_counts(od: DataFrame, by: list[str] | None = None, minutes: int = 15,
                    tz: str = LOCAL_TZ, weight: str | None = None) -> DataFrame:
    """Long matrix: one row per (*by, O, D, interval) present, with `count`.

    `dt_15` labels the interval in `tz`; `interval_utc` is kept as the sort key.
    `weight` names a column of row multiplicities (default: each row counts 1).
    """
    by = by or []
    rows = countable(od).withColumn("interval_utc", floor_interval(F.col("start_ts"), minutes))
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    agg = rows.groupBy(*by, "CentroidID_O", "CentroidID_D", "interval_utc").agg(n.alias("count"))
    return agg.select(*by, "CentroidID_O", "CentroidID_D",
                      local_label(F.col("interval_utc"), tz).alias("dt_15"),
                      F.col("count").cast("bigint").alias("count"), "interval_utc")


def daily_counts(od: DataFrame, by: list[str] | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Trips per (*by, O, D, local calendar day)."""
    by = by or []
    rows = countable(od).withColumn("local_date", local_date(F.col("start_ts"), tz))
    return (rows.groupBy(*by, "CentroidID_O", "CentroidID_D", "local_date")
            .agg(F.count(F.lit(1)).cast("bigint").alias("count")))


def interval_labels_in_order(long: DataFrame) -> list[str]:
    """Distinct interval labels in time order (one small row per interval)."""
    rows = (long.groupBy("interval_utc", "dt_15").agg(F.lit(1))
            .orderBy("interval_utc").select("dt_15").collect())
    return [r.dt_15 for r in rows]


def wide_matrix(long: DataFrame, labels: list[str] | None = None) -> DataFrame:
    """One row per (O, D) and one count column per interval label, 0 in gaps.

    The labels are passed to `pivot` explicitly (in time order), so Spark
    does not have to discover them and the column order is fixed.
    """
    labels = labels if labels is not None else interval_labels_in_order(long)
    wide = long.groupBy("CentroidID_O", "CentroidID_D").pivot("dt_15", labels).agg(F.sum("count"))
    return wide.fillna(0, subset=labels)
