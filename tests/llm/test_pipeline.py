"""Pipeline stages on rows with null and repeated ids, and the whole pipeline on a small folder."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, size string"
# texts made up for the test
PLAIN = " ".join(f"river{i} stone{i % 7} bridge{i * 3}" for i in range(40))
OTHER = " ".join(f"garden{i} lamp{i % 5} window{i * 2}" for i in range(40))


def test_near_duplicates_leave_one_row_of_each_group(spark):
    rows = [(1, PLAIN, "a", "x"), (1, PLAIN, "a", "x"), (2, PLAIN, "a", "x"), (None, PLAIN, "a", "x"),
            (2, OTHER, "b", "x"), (None, None, None, None), (7, "", "b", "x")]
    kept = pipeline.one_of_each_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(r["text"] or "" for r in kept) == {PLAIN: 1, OTHER: 1, "": 1}


def test_mix_takes_repeated_and_unnamed_rows_once_each(spark):
    rows = [(1, PLAIN, "a"), (1, PLAIN, "a"), (1, OTHER, "a"), (None, OTHER, "a"), (None, PLAIN, None), (5, None, "a")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = pipeline.mixed_sources(spark, documents, "").collect()
    assert len({(r["doc_id"], r["text"]) for r in taken}) == len(taken)
    words = Counter()
    for r in taken:
        words[r["source"]] += r["copies"] * r["size"]
    # 600 words in all; the mix has 900, of which no source gives more than twice its own
    assert abs(words["a"] - 900 * 5 / 7) <= 120 and abs(words[None] - 240) <= 120


def test_all_stages_keep_most_of_a_small_corpus(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    mix = pipeline.run(spark, small_dir)
    assert set(documents.columns) <= set(mix.columns)
    assert mix.count() == mix.select("doc_id").distinct().count() > documents.count() / 4


CLASHING = ["size", "target", "copies", "measures", "verdict", "_words", "_score", "_key", "_ngrams", "_weights", "_ratio",
            "row", "key", "score", "component_id", "fingerprint", "_leaked", "text_hash", "words", "id", "chance"]


def test_columns_of_any_name_pass_unchanged(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    named = documents.select("*", *[F.concat(F.lit(c), "doc_id").alias(c) for c in CLASHING])
    for name, stage in pipeline.STAGES:
        kept = stage(spark, named, small_dir)
        assert kept.columns[:len(named.columns)] == named.columns, name
        rows = kept.collect()
        assert len(rows) > 50 and all(r[c] == f"{c}{r['doc_id']}" for r in rows for c in CLASHING), name
        if name == "source mix":
            assert kept.columns[-3:] == ["size_", "target_", "copies_"] and all(r["copies_"] > 0 for r in rows)


def test_every_stage_takes_odd_texts_and_empty_tables(spark, small_dir):
    rows = [(1, None, "a"), (None, "", None), (3, "word " * 100_000, "a"), (4, PLAIN, None), (4, PLAIN, None), (5, OTHER, "b")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    left = {}
    for name, stage in pipeline.STAGES:
        assert stage(spark, documents.limit(0), small_dir).collect() == [], name
        left[name] = Counter(r["doc_id"] for r in stage(spark, documents, small_dir).collect())
    assert not {1, None, 3} & set(left["quality rules"])
    assert left["toxicity"] == left["benchmark decontamination"] == Counter([1, None, 3, 4, 4, 5])
    assert len(left["near duplicates"]) == 4 and max(left["near duplicates"].values()) == 1
