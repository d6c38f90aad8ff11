"""OD tables as CSV: the nine-column layout with header, written and read by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.attributes import WHOLE_NUMBER_PATTERN
from tripflow.operators.od import OD_COLUMNS

OD_TYPES = {"OBJECTID": "bigint", "leg_id": "bigint", "start_time": "string",
            "start_node_lat": "double", "start_node_lng": "double",
            "end_node_lat": "double", "end_node_lng": "double"}


# Start times keep their surrounding white space both ways.
_KEEP_TEXT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_od_csv(od: DataFrame, path: str) -> None:
    """Writes the nine OD columns with a header, UTF-8, in OBJECTID order across part files."""
    (od.select(*OD_COLUMNS).orderBy("OBJECTID").write.mode("errorifexists")
     .option("header", True).option("encoding", "UTF-8").options(**_KEEP_TEXT).csv(path))


def _zone_id(c: str):
    text = F.col(c)
    return F.when(text.isNull() | (F.trim(text) == ""), F.lit(None).cast("bigint")).when(
        text.rlike(WHOLE_NUMBER_PATTERN), F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).cast("bigint")
    ).otherwise(F.raise_error(F.concat(F.lit(f"{c} is not a whole number: "), text)))


def read_od_csv(spark: SparkSession, path: str) -> DataFrame:
    """Reads an OD CSV by column name; zone ids '4' and '4.0' both read as 4, fractions fail.

    An empty start time reads back as NULL: CSV does not keep the two apart.
    """
    raw = spark.read.option("header", True).option("encoding", "UTF-8").options(**_KEEP_TEXT).csv(path)
    missing = [c for c in OD_COLUMNS if c not in raw.columns]
    if missing:
        raise ValueError(f"OD CSV lacks columns {missing}")
    return raw.select(*[F.col(c).cast(t).alias(c) for c, t in OD_TYPES.items()],
                      _zone_id("CentroidID_O").alias("CentroidID_O"),
                      _zone_id("CentroidID_D").alias("CentroidID_D"))
