"""The wide 15-minute matrix CSV: three header rows, one line per zone pair.

Layout (one count column per interval, in time order):

    ,,count,count,...
    dt_15,,<label 1>,<label 2>,...
    CentroidID_O,CentroidID_D,,...
    <O>,<D>,<count>,<count>,...      ascending O then D, 0 where absent

Writing builds each line from the pair's sparse (interval, count) list, with
no pivot; lines are range-sorted so the part files of the output folder, read
in name order, form the file. Only the interval labels (one per interval of
the period) pass through the driver. Reading keeps the three header rows as
labels, checks zone ids (whole numbers such as '4' or '4.0'; anything else
fails the job) and returns the non-zero cells in long form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.attributes import WHOLE_NUMBER_PATTERN, coerce_zone_id

HEADER_ROWS = 3


def _labels(long: DataFrame) -> list[str]:
    rows = (long.groupBy("interval_utc", "dt_15").agg(F.lit(1)).orderBy("interval_utc")
            .select("dt_15").collect())
    return [r.dt_15 for r in rows]


def _with_zeros(cells: str, n: int):
    """',count' for each of `n` intervals, from the (idx, count) list of those present, in order of idx."""
    gap = lambda after, before: F.repeat(F.lit(",0"), after - F.coalesce(before, F.lit(-1)) - 1)
    filled = F.transform(cells, lambda c, i: F.concat(
        gap(c["idx"], F.when(i > 0, F.get(cells, i - 1)["idx"])), F.lit(","), c["count"].cast("string")))
    return F.concat(F.array_join(filled, ""), gap(F.lit(n), F.element_at(cells, -1)["idx"]))


def write_wide_csv(long: DataFrame, path: str) -> list[str]:
    """Writes a long matrix (CentroidID_O, CentroidID_D, dt_15, count, interval_utc); returns the labels."""
    spark = long.sparkSession
    labels = _labels(long)
    idx = spark.createDataFrame(list(enumerate(labels)), "idx int, dt_15 string")
    cells = long.join(F.broadcast(idx), "dt_15")
    n = len(labels)
    body = cells.groupBy("CentroidID_O", "CentroidID_D").agg(
        F.array_sort(F.collect_list(F.struct("idx", "count"))).alias("cells")).withColumn("_r", F.lit(HEADER_ROWS))
    head = spark.createDataFrame([
        (0, ",," + ",".join(["count"] * n)),
        (1, "dt_15,," + ",".join(labels)),
        (2, "CentroidID_O,CentroidID_D" + "," * n),
    ], "_r int, value string").select("_r", F.lit(None).cast("bigint").alias("CentroidID_O"),
                                      F.lit(None).cast("bigint").alias("CentroidID_D"), "value")
    lines = head.unionByName(body, allowMissingColumns=True).orderBy("_r", "CentroidID_O", "CentroidID_D")
    # the long lines are made after sorting, which then moves only the pairs' sparse lists
    line = F.concat(F.concat_ws(",", "CentroidID_O", "CentroidID_D"), _with_zeros("cells", n))
    lines.select(F.coalesce("value", line).alias("value")).write.mode("errorifexists").text(path)
    return labels


def _zone_id(text):
    ok = text.rlike(WHOLE_NUMBER_PATTERN)
    value = F.regexp_extract(text, WHOLE_NUMBER_PATTERN, 1).cast("bigint")
    return F.when(ok, value).otherwise(
        F.raise_error(F.concat(F.lit("zone id is not a whole number: "), F.coalesce(text, F.lit("NULL")))))


def read_wide_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Long form (CentroidID_O, CentroidID_D, dt_15, count) of the cells above 0.

    With `strict`, a zone id that is not a whole number fails the job; else it reads as null.
    """
    zone_id = _zone_id if strict else coerce_zone_id
    raw = spark.read.text(path)
    # only the counts need the whole line cut up, which has a field for each interval
    first = F.substring_index("value", ",", 1)
    second = F.substring_index(F.substring_index("value", ",", 2), ",", -1)
    label_row = raw.where(first == "dt_15").limit(2).collect()
    if len(label_row) != 1:
        raise ValueError("matrix CSV needs exactly one 'dt_15' header row")
    labels = label_row[0].value.split(",")[2:]
    is_header = ((first == "") & (second == "")) | (first == "dt_15") | (first == "CentroidID_O")
    pairs = raw.where(~is_header).select(zone_id(first).alias("CentroidID_O"), zone_id(second).alias("CentroidID_D"), "value")
    # zeros are left out before cells become rows
    counts = F.transform(F.slice(F.split("value", ","), 3, len(labels)), lambda c, i: F.struct(i.alias("i"), c.alias("count")))
    cells = pairs.select("CentroidID_O", "CentroidID_D", F.explode(F.filter(counts, lambda c: c["count"] != "0")).alias("c"))
    lab = F.array(*[F.lit(x) for x in labels])
    out = cells.select("CentroidID_O", "CentroidID_D", F.element_at(lab, F.col("c.i") + 1).alias("dt_15"),
                       F.col("c.count").cast("bigint").alias("count"))
    return out.where(F.col("count") > 0)
