"""Length histograms against sums over all documents, and counts against whole-text encoding."""

from __future__ import annotations

import random

from tripflow.llm import token_counts


def test_histogram_answers_every_limit(spark):
    rng = random.Random(1)
    lengths = [rng.randint(0, 60) ** 2 for _ in range(500)] + [0, 0]
    df = spark.createDataFrame([(n,) for n in lengths], "tokens long")
    got = token_counts.length_histogram(df).collect()
    assert {r["length"] for r in got} == set(lengths)
    for r in got:
        n = r["length"]
        assert r["kept_tokens"] == sum(min(n, x) for x in lengths)
        assert r["longer_documents"] == sum(x > n for x in lengths)
        assert abs(r["document_share"] - sum(x <= n for x in lengths) / len(lengths)) < 1e-12
        assert abs(r["token_share"] - sum(x for x in lengths if x <= n) / sum(lengths)) < 1e-12
    assert token_counts.length_histogram(df.limit(0)).collect() == []


def test_long_texts_are_cut_without_changing_the_count():
    with open(token_counts.vocabulary_path(), "rb") as f:
        encoder = token_counts.Encoder(f.read())
    rng = random.Random(2)
    text = "".join(rng.choice(["the", " and", " ", "  ", "\n", "'s", "é", " 12", "...", "<|endoftext|>", "a b"]) for _ in range(3000))
    encoder.count("")
    whole = len(encoder._encoding.encode_ordinary(text))
    piece, token_counts.PIECE = token_counts.PIECE, 50
    try:
        assert encoder.count(text) == whole and encoder.count(None) == 0
    finally:
        token_counts.PIECE = piece
