"""Finds passages of benchmark items in documents, exact or slightly changed.

A document is searched in windows as long as the item. Where one of its five-word
shingles occurs in an item, the window that would line up with that item gets a SimHash
fingerprint; similar texts of that kind share a shingle, so no other window matters.

Fingerprints are cut into blocks. Two that differ in at most `radius` bits differ in few
bits within some block, so an index that lists each item's blocks with up to that many
bits changed brings together all windows and items within the radius. The similarity of
their shingles, weighted by how often they occur, then decides. Everything is built from
Spark's own expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored
from tripflow.llm.text import bound, runs

SHINGLE = 5
MIN_SIMILARITY = 0.8
#: Most bits in which fingerprints may differ, and blocks that they are cut into.
RADIUS, BLOCKS = 19, 5
#: Rows of item shingles that are broadcast in one pass over the documents.
MAX_BROADCAST_ROWS = 1_000_000


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; case, punctuation and spacing don't count."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def shingles(word_list: Column) -> Column:
    return F.coalesce(runs(word_list, SHINGLE, lambda run: F.xxhash64(run)), F.array().cast("array<bigint>"))


def simhash(word_list: Column) -> Column:
    """64 bits, each set if more than half of the words' hashes have it."""
    def fingerprint(h: Column) -> Column:
        ones = lambda b: F.aggregate(h, F.lit(0), lambda n, x: n + F.getbit(x, b).cast("int"))
        return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, b: F.when(
            2 * ones(b) > F.size(h), bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), b))
        ).otherwise(bits))
    return bound(F.transform(word_list, lambda w: F.xxhash64(w)), fingerprint)


def blocks(fingerprint: Column) -> Column:
    edges = [64 * i // BLOCKS for i in range(BLOCKS + 1)]
    return F.array(*[F.shiftrightunsigned(fingerprint, a).bitwiseAND((1 << (b - a)) - 1)
                     for a, b in zip(edges, edges[1:])])


def within(windows: DataFrame, items: DataFrame, radius: int) -> DataFrame:
    """`windows` (size, print) joined to all `items` (size, item_print) of their size within `radius` bits.

    Of all blocks, one holds at most radius / BLOCKS of the differing bits, rounded down.
    A pair that meets in several blocks is kept in the first.
    """
    few = radius // BLOCKS
    widest = -(-64 // BLOCKS)
    changes = F.filter(F.sequence(F.lit(0).cast("long"), F.lit((1 << widest) - 1).cast("long")), lambda m: F.bit_count(m) <= few)
    index = (items.select("*", F.posexplode(blocks(F.col("item_print"))).alias("block", "own"))
             .select("*", F.explode(changes).alias("change"))
             .withColumn("value", F.col("own").bitwiseXOR(F.col("change"))).drop("own", "change"))
    keyed = windows.select("*", F.posexplode(blocks(F.col("print"))).alias("block", "value"))
    differ = F.col("print").bitwiseXOR(F.col("item_print"))
    first = F.array_position(F.transform(blocks(differ), lambda x: F.bit_count(x) <= few), True) - 1
    return (keyed.join(index, ["size", "block", "value"])
            .where((F.bit_count(differ) <= radius) & (F.col("block") == first)).drop("block", "value"))


def similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two shingle lists, each shingle weighted by how often it occurs."""
    times = lambda items, x: F.size(F.filter(items, lambda y: y == x))
    shared = F.aggregate(F.array_distinct(a), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x)))
    return shared / (F.size(a) + F.size(b) - shared)


def _runs_of(documents: DataFrame, n: int) -> DataFrame:
    """`documents` (words) once for each run of n words, with its place `at` and hash `shingle`."""
    w = F.col("words")
    tail = lambda i: F.slice(w, i, F.greatest(F.size(w), F.lit(1))).alias(f"w{i}")
    # runs that reach beyond the last word have nulls there and are left out
    return (documents.select("*", F.posexplode(F.arrays_zip(*[tail(i) for i in range(1, n + 1)])).alias("at", "run"))
            .where(F.col("at") <= F.size("words") - n)
            .withColumn("shingle", F.xxhash64(F.array(*[F.col(f"run.w{i}") for i in range(1, n + 1)]))).drop("run"))


def leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
          min_similarity: float = MIN_SIMILARITY, radius: int = RADIUS,
          max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """(doc_id, text_hash, item_id, similarity, first_word) for each document and item it holds.

    `benchmark` has item_id and text. `first_word` is where the most similar window starts,
    counted from 0. Items of fewer than five words are found where they stand word for word;
    null texts and those without words match nothing. A document shorter than the item is
    one window. Repeated rows are reported once, equal items each.
    """
    listed = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    ids = stored(listed.select("item_id", F.size("words").alias("size"), "words", F.xxhash64("words").alias("item")), "items")
    items = stored(ids.where(F.size("words") >= SHINGLE).dropDuplicates(["size", "item"]).select(
        "item", "size", shingles(F.col("words")).alias("item_shingles"), simhash(F.col("words")).alias("item_print")), "prints")
    known = stored(items.select("size", F.posexplode("item_shingles").alias("offset", "shingle")).distinct(), "shingles")

    texts = documents.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"),
                             plain_words(F.col(text)).alias("words"))
    placed = _runs_of(texts, SHINGLE)
    passes = max(1, -(-known.count() // max_broadcast_rows))
    start = F.greatest(F.lit(0), F.least(F.col("at") - F.col("offset"), F.size("words") - F.col("size")))
    found = [placed.join(F.broadcast(known.where(F.pmod("shingle", F.lit(passes)) == i)), "shingle")
             .select("doc_id", "text_hash", "size", start.alias("first_word"), "words")
             .select("doc_id", "text_hash", "size", "first_word",
                     F.slice("words", F.col("first_word") + 1, F.col("size")).alias("window"))
             for i in range(passes)]
    windows = stored(reduce(DataFrame.unionByName, found).distinct().select(
        "doc_id", "text_hash", "size", "first_word", simhash(F.col("window")).alias("print"),
        shingles(F.col("window")).alias("shingles")), "windows")
    near = (within(windows, items.select("item", "size", "item_print"), radius)
            .join(items.select("item", "size", "item_shingles"), ["item", "size"])
            .withColumn("similarity", similarity(F.col("shingles"), F.col("item_shingles")))
            .where(F.col("similarity") >= min_similarity)
            .select("doc_id", "text_hash", "item", "size", "similarity", "first_word"))
    for r in ids.where(F.size("words") < SHINGLE).select("size").distinct().collect():
        short = ids.where(F.size("words") == r["size"]).select("item", "size", F.xxhash64("words").alias("shingle")).distinct()
        near = near.unionByName(_runs_of(texts, r["size"]).join(short, "shingle").select(
            "doc_id", "text_hash", "item", "size", F.lit(1.0).alias("similarity"), F.col("at").alias("first_word")))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("first")))
    return (near.groupBy("doc_id", "text_hash", "item", "size").agg(best.alias("best"))
            .join(ids.select("item_id", "item", "size").distinct(), ["item", "size"])
            .select("doc_id", "text_hash", "item_id", "best.similarity", (-F.col("best.first")).alias("first_word")))


def without_leaks(documents: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id",
                  text: str = "text", **options) -> DataFrame:
    """The documents that hold no passage of `benchmark`; null texts stay."""
    found = stored(leaks(documents, benchmark, doc_id, text, **options)
                   .select(F.col("doc_id").alias("_leaked"), "text_hash").distinct(), "leaks")
    return documents.join(found, documents[doc_id].eqNullSafe(found["_leaked"])
                          & (F.xxhash64(documents[text]) == found["text_hash"]), "left_anti")
