"""From raw documents to a training mix: filters, near-duplicate removal and mixing.

Each stage takes (spark, documents, folder), works on all that the one before has kept,
and returns the documents that stay. The last one returns the mix: the documents taken,
with how often each is taken. Ids may be null or repeat: a row is known by its id and text.
Documents may have any further columns, whatever their names, and keep them unchanged.
A stage given no documents returns none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import decontamination, mixing, near_duplicates, quality, queries
from tripflow.llm.storage import stored
from tripflow.llm.text import word_count


def whole(documents: DataFrame, *names: str) -> DataFrame:
    """The columns `names` and, in `row`, all columns, out of the way of what a stage adds."""
    return documents.select(F.struct("*").alias("row"), *names)


def keyed(documents: DataFrame) -> DataFrame:
    """(row, key, text, source) with a key that is equal only for rows of one id and text."""
    return whole(documents, "text", "source",
                 F.concat_ws(" ", F.lit("id"), "doc_id", F.xxhash64("text")).alias("key"))


def good_quality(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the base rules and read like trusted text; null and empty texts go."""
    judged = quality.judge(whole(documents, "doc_id", "text"), queries.trusted(spark, folder))
    return judged.where("verdict.kept").select("row.*")


def not_toxic(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents that score below the threshold; null and empty texts score near the share of toxic ones."""
    score = queries.toxicity_score(spark, folder, documents)
    return whole(documents, score.alias("score")).where(F.col("score") < queries.TOXIC_FROM).select("row.*")


def one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each near-duplicate group, and one of its rows if it repeats.

    Texts without words, null ones included, are one group.
    """
    rows = keyed(documents)
    groups = near_duplicates.group(rows, shingle=3, radius=3, doc_id="key")
    others = stored(groups.where("doc_id <> component_id").select(F.col("doc_id").alias("key")), "near-duplicates")
    # both joins and the removal of repeats need rows of one key together: one shuffle serves them
    return (rows.select("row", "key").join(others.hint("merge"), "key", "left_anti").dropDuplicates(["key"])
            .select("row.*"))


def no_benchmark_leaks(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """Documents without a passage of the benchmark; null and empty texts stay."""
    return decontamination.without_leaks(documents, queries.table(spark, folder, "benchmark"))


def mixed_sources(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents taken, with `size`, their source's `target` and `copies`; repeated rows become one.

    Where documents have a column of such a name, the new one gets underscores at its end.
    Rows without a source are one source; texts without words may be taken, and add none.
    """
    rows = keyed(documents)
    mixed = mixing.mix(rows, word_count(F.col("text")), doc_id="key")
    taken = stored(mixed.where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(
        F.first("size").alias("size"), F.first("target").alias("target"), F.sum("copies").alias("copies")), "taken")
    used = {c.lower() for c in documents.columns}
    free = lambda name: name if name not in used else free(name + "_")
    # both sides have a row for each document, so neither is one to broadcast
    return (rows.select("row", "key").join(taken.hint("merge"), "key").dropDuplicates(["key"])
            .select("row.*", *[F.col(c).alias(free(c)) for c in ("size", "target", "copies")]))


STAGES = [
    ("quality rules", good_quality),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", no_benchmark_leaks),
    ("source mix", mixed_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of `folder`; each result is stored for the next."""
    documents = queries.table(spark, folder, "documents")
    for name, stage in STAGES:
        documents = stored(stage(spark, documents, folder), name.replace(" ", "-"))
    return documents
