"""Structured Streaming over arriving leg files: OD rows, 15-minute OD counts, zone arrivals.

Leg files land in a folder as Parquet; `leg_stream` reads them oldest first,
a bounded number of files per micro-batch. Zoning is a stream-static join
against the broadcast zone index, so it keeps no state. Counting groups on
the UTC interval start without a watermark: a file delivered weeks late still
updates its old intervals. The state is one running count per cell, which
grows with zones x zones x intervals, never with the number of trips.

Counts are written in update mode through `foreachBatch` into a folder of
committed micro-batches (see `UpdateSink`): the newest committed value of a
key is its current count. OD rows go to Spark's file sink, whose own log makes
the output exactly-once. Both recover from their checkpoint folder after a
stop, without losing or repeating input.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tripflow.functions.timebins import floor_interval, local_label, parse_start_time
from tripflow.operators.lineage import checkpointed, stored_table
from tripflow.operators.matrix import countable
from tripflow.operators.od import od_rows
from tripflow.operators.spatial import ZoneIndex, join_zone_ids
from tripflow.sources.legs import LEG_COLUMNS

STREAM_COLUMNS = ["flow", "file_name", "line_no", "leg_id", "start_time", "CentroidID_O", "CentroidID_D"]
COUNT_KEY = ["flow", "CentroidID_O", "CentroidID_D", "interval_utc"]


def leg_schema() -> StructType:
    return StructType([StructField(c, _parse_datatype_string(t)) for c, t in LEG_COLUMNS.items()])


def leg_stream(spark: SparkSession, landing: str, files_per_trigger: int = 8) -> DataFrame:
    """Leg rows of the Parquet files under `landing` (a path or glob), oldest files first."""
    return (spark.readStream.schema(leg_schema())
            .option("maxFilesPerTrigger", files_per_trigger)
            .option("latestFirst", "false")
            .parquet(landing))


def stored_index(index: ZoneIndex) -> ZoneIndex:
    """The zone index with its cells stored, so that micro-batches don't each build it again."""
    return replace(index, cells=checkpointed(index.cells))


def stream_od(legs: DataFrame, index: ZoneIndex) -> DataFrame:
    """OD rows of streamed legs, with file_name and line_no in place of OBJECTID."""
    return od_rows(legs, stored_index(index)).select(*STREAM_COLUMNS)


def stream_interval_counts(legs: DataFrame, index: ZoneIndex) -> DataFrame:
    """Running trips per (flow, O, D, UTC interval) over fully zoned legs with a valid time."""
    rows = countable(od_rows(legs, stored_index(index))).withColumn("interval_utc", floor_interval(F.col("start_ts")))
    return rows.groupBy(*COUNT_KEY).agg(F.count(F.lit(1)).alias("count"))


def stream_arrival_counts(legs: DataFrame, index: ZoneIndex, layer: str = "internal") -> DataFrame:
    """Running legs per (zone id, UTC interval) whose end lies strictly in a zone of `layer`."""
    # the filter asks for the time, not the interval, which would read the text once for each of its parts
    timed = legs.withColumn("start_ts", parse_start_time(F.col("start_time"))).where(F.col("start_ts").isNotNull())
    timed = timed.withColumn("interval_utc", floor_interval(F.col("start_ts")))
    hit = join_zone_ids(timed.select("end_node_lng", "end_node_lat", "interval_utc"), stored_index(index),
                        "end_node_lng", "end_node_lat", F.lit(layer), "CentroidID")
    return hit.groupBy("CentroidID", "interval_utc").agg(F.count(F.lit(1)).alias("arrivals"))


class UpdateSink:
    """Folder of committed micro-batch outputs for update-mode aggregations.

    Batch N is written to data/batch=N/attempt=<id> and then recorded under
    commits/; a replayed batch that already committed is skipped, and an
    attempt that never committed is ignored by readers. Nothing is deleted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def _commits(self) -> DataFrame | None:
        return stored_table(self.spark, f"{self.path}/commits")

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        commits = self._commits()
        if commits is not None and commits.where(F.col("batch") == batch_id).limit(1).count():
            return
        attempt = f"a{uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(f"{self.path}/data/batch={batch_id}/attempt={attempt}")
        (self.spark.createDataFrame([(batch_id, attempt)], "batch long, attempt string")
         .write.mode("errorifexists").parquet(f"{self.path}/commits/commit={attempt}"))

    def current(self, key: list[str]) -> DataFrame | None:
        """Per key, the row of the newest committed batch."""
        commits = self._commits()
        if commits is None:
            return None
        good = commits.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        data = self.spark.read.parquet(f"{self.path}/data").join(F.broadcast(good), ["batch", "attempt"],
                                                                  "left_semi")
        rest = [c for c in data.columns if c not in key and c not in ("batch", "attempt")]
        best = data.groupBy(*key).agg(F.max_by(F.struct(*rest), F.col("batch")).alias("_v"))
        return best.select(*key, *[F.col("_v")[c].alias(c) for c in rest])


def start_update_stream(agg: DataFrame, sink: UpdateSink, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Runs an aggregation in update mode into `sink`, checkpointing to `checkpoint`."""
    w = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(sink.write_batch))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def start_od_row_stream(rows: DataFrame, path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Appends streamed OD rows to a Parquet table with an exactly-once file sink."""
    w = rows.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(path)


def labelled_counts(current: DataFrame, count_col: str = "count") -> DataFrame:
    """Adds the US/Pacific dt_15 label to a table of counts keyed by interval_utc."""
    return current.withColumn("dt_15", local_label(F.col("interval_utc")))
