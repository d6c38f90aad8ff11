"""Cutting lineage with reliable checkpoints in the cluster's shared folder.

Iterative jobs checkpoint their small state tables so the plan does not grow
with the number of iterations and a lost executor never forces a recompute
from the input. The folder is the one the session names in
`spark.checkpoint.dir`; nothing here picks a machine-local folder.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; raises when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint of `df` in the session's checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing has been written there yet.

    A folder with nothing but a stopped writer's temporary files counts as that. Any
    other trouble is raised: a table that can't be read is not an empty one.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if e.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
