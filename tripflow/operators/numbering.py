"""Source-order row numbers (OBJECTID) without funnelling a flow through one task.

OBJECTID is a row's 1-based position among the rows of its group (the flow)
ordered by (file_name, line_no); copies of a line take consecutive numbers.
A global window would put a whole flow into one task, so numbering is done in
three distributed steps:

1. Copies are collapsed to one row per line with a `copies` count. The
   aggregation combines copies map-side, so even a line repeated a billion
   times ships only one partial row per input split.
2. Lines are cut into chunks of `chunk_lines` consecutive line numbers of one
   file. Offsets are added up in three levels, each over a few rows at a time:
   a file's offset from the totals of the files before it (as many rows as
   Spark lists files), a chunk's from those before it in the same file, and a
   line's from those before it in the same chunk.
3. `expand_copies` turns a line back into its `copies` rows. Lines with many
   copies are expanded in blocks spread over tasks, never in one task.

Work stays at the line level in between, so a spatial join run there zones
every repeated line once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LINES = 1 << 16
EXPAND_BLOCK = 1 << 16


def collapse_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per distinct `keys` with a `copies` count; other columns from one copy.

    Copies are combined map-side before the shuffle, so a hot group of copies
    does not land in one task.
    """
    payload = [c for c in df.columns if c not in keys]
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"),
                                F.first(F.struct(*payload)).alias("_row"))
    return out.select(*keys, "copies", *[F.col("_row")[c].alias(c) for c in payload])


def number_lines(df: DataFrame, group: str = "flow",
                 order: tuple[str, str] = ("file_name", "line_no"),
                 chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per distinct (group, *order) with `first_id` and `copies`.

    `first_id` is the 1-based position, within its group, of the first copy
    of the line; the copies hold first_id .. first_id + copies - 1. All other
    columns are taken from one copy (copies are expected to be identical).
    """
    file_col, line_col = order
    keys = [group, file_col, line_col]
    payload = [c for c in df.columns if c not in keys]
    lines = (df.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("copies"),
                  F.first(F.struct(*payload)).alias("_row"))
             .withColumn("_chunk", F.floor(F.col(line_col) / chunk_lines)))
    chunk_key = [group, file_col, "_chunk"]
    # Small table: one row per chunk, counted map-side from the three key columns alone.
    chunks = (df.groupBy(group, file_col, F.floor(F.col(line_col) / chunk_lines).alias("_chunk"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    before = lambda keys, by: F.coalesce(F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = (chunks.groupBy(group, file_col).agg(F.sum("_rows").alias("_rows"))
             .select(group, file_col, before([group], file_col).alias("_file_offset")))
    chunks = (chunks.select(*chunk_key, before([group, file_col], "_chunk").alias("_in_file"))
              .join(files, [group, file_col])
              .select(*chunk_key, (F.col("_file_offset") + F.col("_in_file")).alias("_chunk_offset")))
    w_chunk = (Window.partitionBy(*chunk_key).orderBy(line_col)
               .rowsBetween(Window.unboundedPreceding, -1))
    numbered = lines.withColumn("_in_chunk", F.coalesce(F.sum("copies").over(w_chunk), F.lit(0)))
    numbered = numbered.join(chunks, chunk_key, "inner")
    return numbered.select(
        *keys, "copies",
        (F.col("_chunk_offset") + F.col("_in_chunk") + 1).cast("bigint").alias("first_id"),
        *[F.col("_row")[c].alias(c) for c in payload])


def expand_copies(lines: DataFrame, out: str = "OBJECTID", block: int = EXPAND_BLOCK) -> DataFrame:
    """One row per copy: `out` runs first_id .. first_id + copies - 1.

    Drops the `first_id` and `copies` helper columns. Lines with more than
    `block` copies are expanded in blocks that are first spread over tasks.
    """
    rest = [c for c in lines.columns if c not in ("first_id", "copies")]
    small = lines.where(F.col("copies") <= block)
    small = small.select(*rest, F.explode(F.sequence(
        F.col("first_id"), F.col("first_id") + F.col("copies") - 1)).alias(out))
    big = lines.where(F.col("copies") > block)
    big = big.withColumn("_blk", F.explode(F.sequence(
        F.lit(0).cast("bigint"), F.floor((F.col("copies") - 1) / block))))
    big = big.repartition("first_id", "_blk")
    lo = F.col("first_id") + F.col("_blk") * block
    hi = F.least(lo + block, F.col("first_id") + F.col("copies")) - 1
    big = big.select(*rest, F.explode(F.sequence(lo, hi)).alias(out))
    return small.unionByName(big)


def number_rows(df: DataFrame, group: str = "flow",
                order: tuple[str, str] = ("file_name", "line_no"), out: str = "OBJECTID") -> DataFrame:
    """Every input row with its source-order number `out` within `group`."""
    return expand_copies(number_lines(df, group, order), out)
