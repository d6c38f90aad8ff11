"""Masked language-model scores: how well each word follows from both its sides.

A small window network predicts every word from the two words before and after it. The
sum of these conditional log-probabilities (the pseudo-likelihood) scores a document.

The network has a class for each of the most frequent words, and one for every group of
rarer words with a common ending, which often tells how a word is used. Which word of its group
it is follows from the word counts of the whole corpus, and for a word that
the corpus doesn't have, from its spelling. For training, every task
runs gradient descent over its own documents from common starting weights, and Spark
averages the results by words seen; a round takes its share of the documents, so that
after all rounds each has been used once. Scoring is one more pass.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored
from tripflow.llm.window_network import EDGE, SIDE, VOCABULARY, WindowNetwork

BLOCK = 64
ROUNDS = 2
GROUPS = 1023   # with the edge, a quarter of the network's classes
ENDING = 2      # characters
_MOST_COUNTED = 1_000_000


def group_of(word: Column) -> Column:
    """The class of a word that has none of its own, from 1 to GROUPS: words of one ending are together."""
    return F.crc32(F.right(word, F.lit(ENDING)).cast("binary")) % GROUPS + 1


@lru_cache(1 << 16)
def _group(ending: str) -> int:
    """What `group_of` gives for words of this ending."""
    return zlib.crc32(ending.encode()) % GROUPS + 1


@dataclass
class RareWords:
    """How likely each word is within its group of words without a class of their own.

    Every count gives half an occurrence to the words that the corpus doesn't have. They share
    this by their spelling, but none gets more than a word that occurs once.
    """
    counts: DataFrame    # word, n: all words of the corpus
    total: list[int]     # occurrences of the group's words, by group
    distinct: list[int]  # the group's words, by group
    spelling: list[float]  # log-probability of each byte; a blank ends the word

    def log_share(self, word: Column, n: Column) -> Column:
        """log p(word | its group); `n` is its count, null if the corpus doesn't have it."""
        of_group = lambda values: F.get(F.lit(np.log(np.array(values)).tolist()), group_of(word).cast("int"))
        byte = lambda i: F.conv(F.substring(F.hex(word), 2 * i - 1, F.lit(2)), 16, 10).cast("int")
        spelled = F.aggregate(F.sequence(F.lit(1), F.octet_length(word)), F.lit(self.spelling[ord(" ")]),
                              lambda sum_, i: sum_ + F.get(F.lit(self.spelling), byte(i)))
        unseen = F.least(F.lit(0.0), spelled + of_group([d + 1 for d in self.distinct])) + float(np.log(0.5))
        return F.when(n.isNull(), unseen).otherwise(F.log(n - 0.5)) - of_group([t + 0.5 for t in self.total])


def vocabulary(texts: DataFrame) -> tuple[list[str], np.ndarray, RareWords]:
    """The most frequent words of column `text`, lower-cased, counts by class, and all other words.

    Ties go by code point. Class 0 is the text's edge, the next ones are the groups of other words.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        give = lambda: pd.DataFrame({"word": list(found), "n": list(found.values())})
        for batch in batches:
            for text in batch["text"]:
                found.update((text or "").lower().split())
                if len(found) > _MOST_COUNTED:
                    yield give()
                    found.clear()
        if found:
            yield give()

    counts = stored(texts.select("text").mapInPandas(count, "word string, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    group = group_of(F.col("word")).alias("group")
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - GROUPS - 1).select(group, "word", "n").collect()
    total, distinct = np.zeros((2, GROUPS + 1), np.int64)
    for r in counts.groupBy(group).agg(F.sum("n").alias("n"), F.count("n").alias("words")).collect():
        total[r["group"]], distinct[r["group"]] = r["n"], r["words"]
    for r in top:
        total[r["group"]] -= r["n"]
        distinct[r["group"]] -= 1
    numbers = np.zeros(VOCABULARY)
    numbers[:GROUPS + 1] = total
    numbers[GROUPS + 1:][:len(top)] = [r["n"] for r in top]
    words = [r["word"] for r in top]
    letters = np.frombuffer("".join(w + " " for w in words).encode(), np.uint8)
    seen = np.bincount(letters, minlength=256) + 1
    return words, numbers, RareWords(counts, total.tolist(), distinct.tolist(), np.log(seen / seen.sum()).tolist())


class Reader:
    """Turns texts into one row of word classes, each text between edges."""

    def __init__(self, words: list[str]):
        self.number = {w: i + GROUPS + 1 for i, w in enumerate(words)}

    def __call__(self, texts, others: list[str] | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Word classes, and for each the position of its text.

        `others` is given each text's words without a class of their own, parted by blanks.
        """
        of, gap = self.number.get, [EDGE] * SIDE
        flat, sizes = list(gap), []
        for text in texts:
            words = (text or "").lower().split()
            ids = [of(w) or _group(w[-ENDING:]) for w in words]
            if others is not None:
                others.append(" ".join([w for w, i in zip(words, ids) if i <= GROUPS]))
            flat += ids
            flat += gap
            sizes.append(len(ids) + SIDE)
        owner = np.r_[np.zeros(SIDE, np.int64), np.repeat(np.arange(len(sizes)), sizes)]
        return np.array(flat, np.int64), owner


def fit(texts: DataFrame, rounds: int = ROUNDS) -> tuple[Reader, WindowNetwork, RareWords]:
    """The word classes, the network trained on column `text`, and the words without a class of their own.

    The network's size doesn't depend on the corpus; the table of other words grows with it.
    """
    words, counts, others = vocabulary(texts)
    reader, network = Reader(words), WindowNetwork.from_counts(counts)
    for turn in range(rounds):
        start = network

        def descend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, seen = start.copy(), 0
            for batch in batches:
                seen += own.learn(reader(batch["text"])[0])
            if seen:
                rows = own.flat(BLOCK)
                yield pd.DataFrame({"block": np.arange(len(rows)), "n": float(seen), "w": list(rows)})

        share = texts.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn).select("text")
        weighted = [F.sum(F.get("w", F.lit(i)) * F.col("n")) / F.sum("n") for i in range(BLOCK)]
        means = (share.mapInPandas(descend, "block int, n double, w array<float>")
                 .groupBy("block").agg(F.array(*weighted).alias("w")).collect())
        if means:
            network = start.from_flat(np.array([r["w"] for r in sorted(means, key=lambda r: r["block"])]))
    return reader, network, others


def score(documents: DataFrame, reader: Reader, network: WindowNetwork, others: RareWords,
          doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, log_likelihood, per_word) for every row of `documents`.

    `log_likelihood` is the sum over the text's words, `per_word` the mean. Null and empty
    texts have 0 words, the sum 0 and no mean.
    """
    @F.pandas_udf("n long, sum double, others string")
    def judged(texts: pd.Series) -> pd.DataFrame:
        without_class: list[str] = []
        flat, owner = reader(texts, without_class)
        at, logs = network.log_probabilities(flat)
        return pd.DataFrame({"n": np.bincount(owner[at], minlength=len(texts)),
                             "sum": np.bincount(owner[at], logs, len(texts)), "others": without_class})

    # ids may be null or repeat, so rows get a number, which is fixed once they are stored
    scored = stored(documents.select(F.col(doc_id).alias("doc_id"), judged(F.col(text)).alias("s"))
                    .select("doc_id", "s.*", F.monotonically_increasing_id().alias("row")), "scores")
    rare = scored.where("others <> ''").select("row", F.explode(F.split("others", " ")).alias("word"))
    shares = (rare.join(others.counts.hint("merge"), "word", "left")
              .groupBy("row").agg(F.sum(others.log_share(F.col("word"), F.col("n"))).alias("more")))
    total = F.col("sum") + F.coalesce("more", F.lit(0.0))
    return scored.drop("others").join(shares.hint("merge"), "row", "left").select(
        "doc_id", F.col("n").alias("n_words"), total.alias("log_likelihood"),
        F.when(F.col("n") > 0, total / F.col("n")).alias("per_word"))
