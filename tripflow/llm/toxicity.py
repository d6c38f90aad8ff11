"""Toxicity scores from confirmed toxic examples and unlabelled text.

Most of a corpus carries no label, and what is not marked may still be toxic. The
classifier therefore learns from positives and unlabelled documents alone, with a
risk estimate that the share of toxic texts (the class prior) corrects and that may
not fall below zero. Training takes a bounded sample; every document is scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.pu_model import BUCKET_BITS, LEVELS, LinearModel, features, train, windows
from tripflow.llm.storage import stored

#: Most positive and most unlabelled documents to learn from, and features to use.
MAX_POSITIVE, MAX_UNLABELLED, MAX_FEATURES = 5_000, 15_000, 1_000
#: A feature needs so many positives, and so many standard errors more than in unlabelled text.
MIN_POSITIVE, MIN_EXCESS = 3, 5.0


def held_out(doc_id: Column) -> Column:
    """Whether a label is kept for evaluation: crc32 of the id as text, mod 4, is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def _sample(ids: DataFrame, most: int) -> DataFrame:
    """At most `most` ids, in the order of their hashes."""
    return ids.where("id is not null").orderBy(F.xxhash64("id"), "id").limit(most).distinct()


def _feature_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per batch and feature: positive and unlabelled documents that have it."""
    for batch in batches:
        counts = np.zeros((2, LEVELS << BUCKET_BITS), np.int32)
        for text, positive in zip(batch["text"], batch["positive"]):
            counts[int(not positive), features(windows(text))] += 1
        seen = np.flatnonzero(counts.sum(0))
        yield pd.DataFrame({"feature": seen, "p": counts[0, seen], "u": counts[1, seen]})


def fit(documents: DataFrame, labels: DataFrame, max_positive: int = MAX_POSITIVE,
        max_unlabelled: int = MAX_UNLABELLED, max_features: int = MAX_FEATURES) -> LinearModel:
    """A model from `documents` (id, text) and `labels` (id, toxic: 0 or 1).

    `labels` should hold only those rows that may be learned from. The sampled ids,
    at most `max_positive` + `max_unlabelled`, are broadcast. Features are those that
    positives have most clearly more often. The class prior is the share of toxic rows
    in all of `labels`. Without a positive example every text scores the prior.
    """
    n, toxic = labels.where("toxic is not null").agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.col("toxic").cast("long")), F.lit(0))).first()
    prior = min(max(toxic / n if n else 0.0, 1e-6), 0.5)
    none = LinearModel(np.empty(0, np.int64), np.empty(0), float(np.log(prior / (1 - prior))))
    chosen = (_sample(labels.where("toxic = 1").select("id"), max_positive).withColumn("positive", F.lit(True))
              .union(_sample(documents.select("id"), max_unlabelled).withColumn("positive", F.lit(False))))
    sample = stored(documents.join(F.broadcast(chosen), "id").select("text", "positive"), "toxicity-sample")
    sizes = {r["positive"]: r["count"] for r in sample.groupBy("positive").count().collect()}
    if not sizes.get(True) or not sizes.get(False):
        return none
    n_p, n_u = sizes[True], sizes[False]
    p, u = (F.col("p") + 0.5) / (n_p + 1), (F.col("u") + 0.5) / (n_u + 1)
    excess = (p - u) / F.sqrt(u * (1 - u) / n_p)
    best = (sample.mapInPandas(_feature_counts, "feature long, p long, u long")
            .groupBy("feature").agg(F.sum("p").alias("p"), F.sum("u").alias("u"))
            .where((F.col("p") >= MIN_POSITIVE) & (excess >= MIN_EXCESS))
            .orderBy(excess.desc(), "feature").limit(max_features))
    chosen_features = np.sort(np.array([r["feature"] for r in best.collect()], np.int64))
    blank = LinearModel(chosen_features, np.zeros(len(chosen_features)), 0.0)

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"positive": batch["positive"], "at": [blank.positions(t) for t in batch["text"]]})

    rows = sample.mapInPandas(positions, "positive boolean, at array<int>").collect()
    of = lambda kind: sorted((np.array(r["at"], np.int64) for r in rows if r["positive"] == kind), key=tuple)
    return LinearModel(chosen_features, *train(of(True), of(False), len(chosen_features), prior))


def score(text: Column, model: LinearModel) -> Column:
    """The probability (0 to 1) that each text is toxic; null and empty texts score near the bias."""
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")
    return scored(text)
