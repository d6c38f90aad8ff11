"""Speaker recovery on made-up transcripts with known speakers."""

from __future__ import annotations

import random

from tripflow.llm.transcripts import decode, lines_of, turns

SCHEMA = "transcript long, piece long, text string, role string"


def chat(rng, n):
    """(text, role) of a made-up chat; one marker in eight is missing."""
    marks = {"user": ["User: ", "Human: ", "Q: "], "assistant": ["Assistant: ", "### AI:\n", "A: "]}
    out = []
    for i in range(n):
        role = ["user", "assistant"][i % 2]
        mark = "" if rng.random() < 0.125 else rng.choice(marks[role])
        out.append((mark + "\n".join("some words" for _ in range(rng.randint(1, 4))) + ("?" if role == "user" else "."), role))
    return out


def test_speakers_and_rendering(spark):
    rng = random.Random(1)
    rows = [(t, i, text, role) for t in range(60) for i, (text, role) in enumerate(chat(rng, 8))]
    got = turns(spark.createDataFrame(rows, SCHEMA)).collect()
    role = {(r["transcript"], r["piece"]): r["role"] for r in got if r["part"] == 0}
    assert sum(role[str(t), i] == r for t, i, _, r in rows) >= 0.97 * len(rows)
    first = next(r for r in got if r["transcript"] == "0" and r["piece"] == 0)
    assert first["rendered"].startswith("<|user|>\nsome words") and first["begins"]


def test_stretches_give_the_path_of_the_whole(spark):
    rng = random.Random(2)
    rows = [(1, i, text, "") for i, (text, _) in enumerate(chat(rng, 200))]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(map(str, turns(df, stretch=7).collect())) == sorted(map(str, turns(df).collect()))
    texts = [r[2] for r in rows]
    assert len(decode(texts)) == len(lines_of(texts))


def test_one_piece_with_all_turns_and_odd_rows(spark):
    rows = [(1, 0, "System: be brief\nUser: hi\nthere\nAssistant: hello", ""), (2, None, None, ""), (None, 1, "", ""),
            (3, 1, "x\n" * 5000, ""), (4, 1, "User: a", ""), (4, 1, "User: a", "")]
    got = turns(spark.createDataFrame(rows, SCHEMA)).collect()
    one = sorted((r["part"], r["rendered"]) for r in got if r["transcript"] == "1")
    assert one == [(0, "<|system|>\nbe brief\n"), (1, "<|user|>\nhi\nthere\n"), (2, "<|assistant|>\nhello\n")]
    assert {r["transcript"] for r in got} == {"1", "2", None, "3", "4"}
    assert turns(spark.createDataFrame([], SCHEMA)).collect() == []
