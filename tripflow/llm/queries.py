"""The operators applied to a folder of tables: one Parquet dataset per table.

Each function takes (spark, folder) and returns its result for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm import (decontamination, licences, masked_lm, mixing, near_duplicates, prefix_trie, quality,
                          sentence_pieces, token_counts, toxicity, warc)
from tripflow.llm.storage import shared_path
from tripflow.llm.text import word_count

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, with their similarity and place."""
    return decontamination.leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    documents = table(spark, folder, "documents")
    return masked_lm.score(documents, *masked_lm.fit(documents))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What web archives of all pages hold for each page, read back from the archives."""
    page = F.col("page_id")
    records = warc.records(table(spark, folder, "pages"), page, F.col("url"), F.col("html"), order=page)
    archives = warc.write(warc.chunks(records), shared_path(spark, "warc"))
    return warc.read(archives, with_data=False).where("last").select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its SimHash fingerprint and the smallest id of its group."""
    grouped = near_duplicates.group(table(spark, folder, "documents"), shingle=3, radius=3)
    return grouped.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def token_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and tokens at, below and beyond every encoded length."""
    tokens = token_counts.token_count(F.col("text"), token_counts.vocabulary_path())
    return token_counts.length_histogram(table(spark, folder, "documents").select(tokens.alias("tokens")))


def licence_mentions(spark: SparkSession, folder: str) -> DataFrame:
    """Licences and licence sentences of the documents that have any."""
    return licences.scan(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document go into a mix of one and a half times the corpus."""
    mixed = mixing.mix(table(spark, folder, "documents"), word_count(F.col("text")))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def trusted(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where("quality = 1").select("doc_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Base measures of every document and whether it is kept."""
    judged = quality.judge(table(spark, folder, "documents"), trusted(spark, folder))
    return judged.select("doc_id", *[f"measures.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")],
        "verdict.kept", "verdict.log_ratio")


def toxicity_score(spark: SparkSession, folder: str, documents: DataFrame) -> Column:
    """A score for column `text`, learned from `documents` and the labels that may be learned from."""
    labels = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    ids = documents.where(~toxicity.held_out(F.col("doc_id"))).select(F.col("doc_id").alias("id"), "text")
    return toxicity.score(F.col("text"), toxicity.fit(ids, labels.select(F.col("doc_id").alias("id"), "toxic")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score; `held_out` marks those whose label was not used."""
    documents = table(spark, folder, "documents")
    scored = documents.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"),
                              toxicity_score(spark, folder, documents).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's sentence pieces and of the text that they decode to."""
    model = sentence_pieces.load(token_counts.vocabulary_path("piece_bpe_32k.model"))
    encoded = table(spark, folder, "documents").select("doc_id", sentence_pieces.encode(F.col("text"), model).alias("ids"))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(sentence_pieces.decode(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document the number of its periodic runs, the one with most periods, and digests of all."""
    best = F.aggregate("runs", F.get("runs", F.lit(0)), lambda a, b: F.when(
        a["length"] * b["period"] < b["length"] * a["period"], b).otherwise(a))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]),
                                                                F.lit("\n"))), "")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))


def trie_summary(turns: DataFrame, conversations: DataFrame, shard_turns: int = prefix_trie.SHARD_TURNS) -> DataFrame:
    """All nodes of the trie of `turns` (conv_id, place, role, text), with a digest of the conversations ending there."""
    known = prefix_trie.paths(turns, "conv_id", "place", ["role", "text"], word_count(F.col("text")), conversations)
    nodes, ends = prefix_trie.trie(known, shard_turns)
    return nodes.join(prefix_trie.digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
