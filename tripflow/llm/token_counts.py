"""Token counts of a corpus for every context limit, from one exact histogram.

Documents are counted by encoded length. Sums over all longer lengths then answer, for
any limit, how many documents exceed it and how many tokens are left after truncation.
"""

from __future__ import annotations

import base64
import os

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Splits text before merging, as byte-level vocabularies of this kind expect.
PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Characters encoded at once; longer texts are cut where a word starts.
PIECE = 100_000


def vocabulary_path(name: str = "byte_bpe_50k.tiktoken") -> str:
    """The vocabulary file `name` in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Counts tokens; built from the vocabulary's bytes, so that tasks need no file."""

    def __init__(self, content: bytes):
        self.content, self._encoding = content, None

    def __getstate__(self):
        return {"content": self.content, "_encoding": None}

    def count(self, text: str | None) -> int:
        if self._encoding is None:
            import tiktoken
            ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, self.content.splitlines())}
            self._encoding = tiktoken.Encoding("counts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        text, at, total = text or "", 0, 0
        while at < len(text):
            end = at + PIECE
            # a blank between two letters starts a piece of its own, whatever is around it
            while end < len(text) and not (text[end] == " " and text[end - 1].isalpha() and text[end + 1:end + 2].isalpha()):
                end += 1
            total += len(self._encoding.encode_ordinary(text[at:end]))
            at = end
        return total


def token_count(text: Column, vocabulary: str) -> Column:
    """Tokens in each text under the rank file `vocabulary`, which the driver reads; null: 0."""
    with open(vocabulary, "rb") as f:
        encoder = Encoder(f.read())

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series([encoder.count(t) for t in texts], dtype="int64")
    return counted(text)


def length_histogram(lengths: DataFrame, length: str = "tokens") -> DataFrame:
    """One row for each length that occurs, taken as a context limit.

    `documents` and `tokens` count the documents of just that length; `longer_documents`
    those beyond it; `kept_tokens` what is left of the corpus when all are cut to the
    limit; `document_share` and `token_share` what part lies at or below it, from which
    quantiles are read. D different lengths need at least D * D / 2 tokens, so the
    histogram is tiny beside the corpus and one task may add it up.
    """
    per_length = lengths.groupBy(F.col(length).alias("length")).agg(F.count(F.lit(1)).alias("documents")).select(
        "length", "documents", (F.col("length") * F.col("documents")).alias("tokens"))
    order = Window.orderBy("length")
    upto, beyond = order.rowsBetween(Window.unboundedPreceding, 0), order.rowsBetween(1, Window.unboundedFollowing)
    every = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    below, longer = F.sum("tokens").over(upto), F.coalesce(F.sum("documents").over(beyond), F.lit(0))
    return per_length.select(
        "length", "documents", "tokens", longer.alias("longer_documents"),
        (below + longer * F.col("length")).alias("kept_tokens"),
        (F.sum("documents").over(upto) / F.sum("documents").over(every)).alias("document_share"),
        F.coalesce(F.try_divide(below, F.sum("tokens").over(every)), F.lit(1.0)).alias("token_share"))
