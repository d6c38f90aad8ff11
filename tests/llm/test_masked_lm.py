"""Pseudo-likelihood scores on made-up text with a known word order."""

from __future__ import annotations

import random

import numpy as np

from tripflow.llm import masked_lm
from tripflow.llm.window_network import WindowNetwork


def test_ordered_text_scores_higher_than_shuffled(spark):
    rng = random.Random(1)
    cycle = [f"w{i}" for i in range(30)]
    ordered = lambda: [cycle[(k + s) % 30] for s in [rng.randint(0, 29)] for k in range(rng.randint(30, 200))]
    rows = [(i, " ".join(ordered()), "clash") for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, per_word string").repartition(4)
    model = masked_lm.fit(documents)
    fresh = [ordered() for _ in range(50)]
    tests = [(i, " ".join(w)) for i, w in enumerate(fresh)]
    tests += [(100 + i, " ".join(rng.sample(w, len(w)))) for i, w in enumerate(fresh)]
    got = {r["doc_id"]: r for r in masked_lm.score(spark.createDataFrame(tests, "doc_id long, text string"), *model).collect()}
    assert sum(got[i]["per_word"] > got[100 + i]["per_word"] for i in range(50)) == 50
    assert np.mean([got[i]["per_word"] for i in range(50)]) > -2.5 > np.log(1 / 30) + 0.5
    assert all(got[i]["n_words"] == len(fresh[i]) for i in range(50))


def test_odd_rows(spark):
    rows = [(1, None), (2, ""), (None, "a b"), (1, "a " * 30000), (1, "a b"), (1, "a b")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    model = masked_lm.fit(df)
    got = masked_lm.score(df, *model).collect()
    assert sorted(r["n_words"] for r in got) == [0, 0, 2, 2, 2, 30000]
    assert all((r["per_word"] is None) == (r["n_words"] == 0) for r in got)
    assert masked_lm.score(df.limit(0), *masked_lm.fit(df.limit(0))).collect() == []


def test_every_word_counts_however_rare(spark):
    common = [" ".join(f"w{i}" for i in range(5000))] * 6
    rows = [(i, t) for i, t in enumerate(common + ["rare rare rare", "care"])]
    model = masked_lm.fit(spark.createDataFrame(rows, "doc_id long, text string"))
    # all with one ending, so that only the words' own counts tell them apart
    texts = ["w1 rare w2", "w1 care w2", "w1 tare w2", "w1 \u00e9\u20ac#\u00e9\u20ac#re w2", "w1 care w2 care", None]
    tests = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(None, texts[0]), (0, texts[0])],
                                  "doc_id long, text string")
    rows = masked_lm.score(tests, *model).collect()
    got = {r["doc_id"]: r["log_likelihood"] for r in rows}
    assert len(rows) == 8 and got[None] == got[0] and got[5] == 0
    assert np.isclose(got[0] - got[1], np.log(2.5 / 0.5))
    assert got[1] >= got[2] > got[3] > -200
    reader, _, others = model
    words = others.counts.where(~others.counts["word"].isin(list(reader.number)))
    share = words.select("word", others.log_share(words["word"], words["n"]).alias("x")).toPandas()
    group = reader(share["word"])[0]
    share["group"] = group[group > 0]
    assert len(share) == sum(others.distinct) == 5002 - len(reader.number)
    for g, x in share.groupby("group")["x"]:
        assert len(x) == others.distinct[g]
        assert np.isclose(np.exp(x).sum(), 1 - (others.distinct[g] + 1) / 2 / (others.total[g] + 0.5))


def test_rare_words_are_predicted_from_both_sides(spark):
    """Every word ending in -ing occurs once, always between the same neighbours."""
    rng = random.Random(2)
    name = lambda: "".join(rng.choices("abcdefghij", k=7))
    frame = lambda: f"they were {name()}ing all day and saw {name()}ed birds"
    texts = [" ".join(frame() for _ in range(20)) for _ in range(600)]
    model = masked_lm.fit(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    tests = ["they were {}ing all day and saw {}ed birds", "they were {}ed all day and saw {}ing birds"]
    tests = [(i, t.format("unheard", "unseen")) for i, t in enumerate(tests)]
    got = {r["doc_id"]: r["log_likelihood"]
           for r in masked_lm.score(spark.createDataFrame(tests, "doc_id long, text string"), *model).collect()}
    assert got[0] > got[1] + 2


def test_score_is_the_plain_pseudo_likelihood(spark):
    texts = ["a b c a b d", "b a", "c"] * 5
    reader, network, others = model = masked_lm.fit(
        spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string"))
    ids = [0, 0, *(reader.number[w] for w in "abcabd"), 0, 0]
    total = 0.0
    for at in range(2, 8):
        hidden = np.tanh(sum(network.near[k][ids[at + o]] for k, o in enumerate((-2, -1, 1, 2))))
        one, two = divmod(ids[at], 64)
        first = np.exp(hidden @ network.first + network.first_bias)
        second = np.exp(hidden @ network.second + network.second_bias[one])
        total += np.log(first[one] / first.sum()) + np.log(second[two] / second.sum())
    got = masked_lm.score(spark.createDataFrame([(1, texts[0])], "doc_id long, text string"), *model).first()
    assert np.isclose(got["log_likelihood"], total, atol=1e-3)


def test_probabilities_add_up():
    network = WindowNetwork.from_counts(np.arange(4096.0))
    network.learn(np.array([0, 0, 5, 9, 5, 9, 700, 0, 0]))
    total = sum(np.exp(network.log_probabilities(np.array([0, 0, 3, w, 4, 0, 0]))[1][1]) for w in range(1, 4096))
    edge = np.exp(network._forward(np.array([0, 0, 3, 0, 4, 0, 0]), np.array([3]))[4][0, 0])
    assert 1 - edge <= total <= 1.0001
