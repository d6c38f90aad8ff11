"""Quality rules: base measures of a text and a likelihood ratio against trusted text.

The ratio compares two multinomials over hashed n-grams, one counted over trusted
documents and one over the raw corpus. A document's score is the mean, over its
n-grams, of log(p_trusted / p_raw); below a fixed threshold it is rejected. The
n-grams pair the last three characters of a word with those of the next: endings are
shared between words, so that few buckets describe rare words too, and they carry
the debris (symbols, shouting, table bars) of bad pages.

All of it is built from Spark's own expressions. Counting reads the texts once and
shuffles only bucket counts; scoring needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.text import bound, runs, words

BUCKETS = 1 << 13
#: Ids of trusted documents that are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST_IDS = 100_000
#: Least mean log ratio of a document that is kept.
MIN_LOG_RATIO = -0.1
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30


def ngram_hashes(word_list: Column) -> Column:
    """A hash for each word: of its ending and the next word's (the last word's: alone)."""
    ending = lambda w: F.substring(w, -3, 3)
    return bound(word_list, lambda a: F.transform(
        a, lambda w, i: F.xxhash64(ending(w), ending(F.get(a, i + 1)))))


def _window_starts(word_list: Column, window: int) -> Column:
    """Ascending positions of the windows of `window` words that occur twice or more."""
    hashes = runs(F.transform(word_list, lambda w: F.xxhash64(w)), window, lambda run: F.xxhash64(run))
    ordered = F.sort_array(F.transform(hashes, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
    return F.sort_array(bound(ordered, lambda s: F.filter(
        F.transform(s, lambda x, i: F.when(
            (F.get(s, i - 1)["h"] == x["h"]) | (F.get(s, i + 1)["h"] == x["h"]), x["i"])),
        lambda i: i.isNotNull())))


def repeated_words(word_list: Column, hashes: Column) -> Column:
    """Words inside eight-word windows that occur twice or more in the text.

    `hashes` are the text's n-gram hashes. Equal windows have equal hashes at their
    first, third, fifth and seventh word; only texts where such a pattern comes twice
    are searched word by word.
    """
    pairs = lambda h, step: bound(h, lambda a: F.transform(
        a, lambda x, i: F.xxhash64(x, F.get(a, i + step))))
    patterns = F.slice(pairs(pairs(hashes, 2), 4), 1, F.greatest(F.size(word_list) - 7, F.lit(0)))
    state = lambda n, last: F.struct(n.cast("int").alias("n"), last.cast("int").alias("last"))
    covered = F.aggregate(
        _window_starts(word_list, REPEAT_WINDOW), state(F.lit(0), F.lit(-REPEAT_WINDOW)),
        lambda a, i: state(a["n"] + F.least(F.lit(REPEAT_WINDOW), i - a["last"]), i), lambda a: a["n"])
    return bound(patterns, lambda p: F.when(F.size(F.array_distinct(p)) < F.size(p), covered)
                 .otherwise(0)).cast("long")


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def base_measures(documents: DataFrame, text: str = "text") -> DataFrame:
    """`documents` with the struct `measures`: counts and `base_failed`; `_ngrams` has the n-gram hashes."""
    t, w = F.col(text), F.col("_words")
    symbols = F.length(F.regexp_replace(F.coalesce(t, F.lit("")), r"[^#*$%&|<>]+", ""))
    counted = (documents.withColumn("_words", words(t)).withColumn("_ngrams", ngram_hashes(w))
               .withColumn("_repeats", repeated_words(w, F.col("_ngrams"))))
    n = F.size(w).cast("long")
    return counted.withColumn("measures", F.struct(
        n.alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        symbols.cast("long").alias("n_symbols"), repeated_lines(t).alias("n_dup_lines"),
        F.col("_repeats").alias("n_repeat_words"),
        ((n < MIN_WORDS) | (100 * F.col("_repeats") > MAX_REPEAT_PERCENT * n)).alias("base_failed"),
    )).drop("_repeats", "_words")


def log_ratios(documents: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id",
               text: str = "text", buckets: int = BUCKETS,
               max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """One row with `weights`: for each bucket, log(p_trusted / p_raw), add-one smoothed.

    Every document counts for the raw corpus, and those in `trusted_ids` (one column) for the
    trusted texts too.
    """
    name = trusted_ids.columns[0]
    trusted = (trusted_ids.select(F.col(name).alias("_trusted")).where("_trusted is not null").distinct())
    few = trusted.count() <= max_broadcast_ids
    flagged = documents.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text")).join(
        trusted.hint("broadcast" if few else "merge"), F.col("_id") == F.col("_trusted"), "left")
    w = F.col("_words")
    ending = lambda c: F.substring(c, -3, 3)
    following = F.slice(w, 2, F.greatest(F.size(w), F.lit(1)))
    counts = (flagged.select("_trusted", words(F.col("_text")).alias("_words"))
              .select("_trusted", F.inline(F.arrays_zip(w.alias("a"), following.alias("b"))))
              .groupBy(F.pmod(F.xxhash64(ending("a"), ending("b")), F.lit(buckets)).cast("int").alias("bucket"))
              .agg(F.count(F.lit(1)).alias("raw"), F.count("_trusted").alias("good")))
    every = documents.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
    listed = every.join(counts, "bucket", "left").agg(F.sort_array(F.collect_list(F.struct(
        "bucket", F.coalesce("good", F.lit(0)).alias("good"), F.coalesce("raw", F.lit(0)).alias("raw")
    ))).alias("b"), F.sum("good").alias("good"), F.sum("raw").alias("raw"))
    share = lambda n, total: F.log((n + 1) / (F.coalesce(total, F.lit(0)) + buckets))
    return listed.select(F.transform("b", lambda x: share(x["good"], F.col("good"))
                                     - share(x["raw"], F.col("raw"))).alias("weights"))


def judge(documents: DataFrame, trusted_ids: DataFrame, doc_id: str = "doc_id", text: str = "text",
          min_log_ratio: float = MIN_LOG_RATIO, buckets: int = BUCKETS,
          max_broadcast_ids: int = MAX_BROADCAST_IDS) -> DataFrame:
    """`documents` with the structs `measures` and `verdict` (`log_ratio`, `kept`).

    A document is kept if no base rule fails and its log ratio reaches
    `min_log_ratio`. Null, empty and blank texts have no words and fail. Columns
    named `measures` or `verdict` are replaced; all others, and repeated rows, stay.
    """
    weights = log_ratios(documents, trusted_ids, doc_id, text, buckets, max_broadcast_ids)
    n = F.col("measures.n_words")
    judged = (base_measures(documents, text).withColumn("_weights", weights.scalar())
              .withColumn("_ratio", F.when(n > 0, F.aggregate(
                  "_ngrams", F.lit(0.0),
                  lambda a, h: a + F.get("_weights", F.pmod(h, F.lit(buckets)))) / n)))
    kept = ~F.col("measures.base_failed") & F.coalesce(F.col("_ratio") >= min_log_ratio, F.lit(False))
    return judged.withColumn("verdict", F.struct(F.col("_ratio").alias("log_ratio"), kept.alias("kept"))
                             ).drop("_ngrams", "_weights", "_ratio")
