"""Base measures against plain Python, and verdicts on made-up clean and junk texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from tripflow.llm.quality import judge, log_ratios

SCHEMA = "doc_id long, text string, measures string"


def plain_measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(w[i:i + 8]) for i in range(len(w) - 7)]
    often = {x for x, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, x in enumerate(windows) if x in often for k in range(8)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), len(w) < 20 or 100 * len(covered) > 30 * len(w))


def test_measures_equal_plain_ones(spark):
    rng = random.Random(1)
    texts = [None, "", " \n\t ", "one", "a b c d e f g h", "x " * 9, "x " * 40000, "é b c d \x0b e\x0cf\rg",
             "# a\n\n# a\n b | c\n b | c\n \n \n", "Ünï 𝒳𝒴 < & >\n" * 3]
    for _ in range(150):
        few = [rng.choice("abcdefgh") * rng.randint(1, 3) for _ in range(rng.randint(1, 5))]
        texts.append("".join(rng.choice(few + ["%", "word"]) + rng.choice([" ", " ", "\n", "  ", "\t"])
                             for _ in range(rng.randint(0, 300))))
        part = " ".join(f"w{rng.randint(0, 10**6)}" for _ in range(60))
        texts.append(part + "\n" + part[:rng.randint(0, len(part))] + " end " + part[rng.randint(0, 200):])
    df = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], SCHEMA)
    for r in judge(df, df.select("doc_id").limit(0)).select("doc_id", "measures").collect():
        assert tuple(r["measures"]) == plain_measures(texts[r["doc_id"]]), repr(texts[r["doc_id"]])[:200]


def test_junk_goes_and_clean_text_stays(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choice(["ta", "lo", "mi", "re", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(300)]
    clean = lambda: [rng.choice(vocabulary) for _ in range(rng.randint(60, 200))]
    rows = [(i, " ".join(clean()), "") for i in range(400)]
    rows += [(400 + i, " ".join(w.upper() + "!!" for w in clean()), "") for i in range(60)]
    rows += [rows[0], (None, rows[1][1], "")]
    df = spark.createDataFrame(rows, SCHEMA)
    trusted = spark.createDataFrame([(i,) for i in range(0, 400, 2)] + [(None,), (0,)], "doc_id long")
    got = judge(df, trusted).select("doc_id", "verdict.kept").collect()
    assert len(got) == len(rows)
    assert all(r["kept"] == (r["doc_id"] is None or r["doc_id"] < 400) for r in got)


def test_all_trusted_documents_count(spark):
    df = spark.createDataFrame([(i, f"w{i} w{i + 1} w{i + 2}", "") for i in range(60)] + [(None, "a b", "")], SCHEMA)
    trusted = df.select("doc_id").where("doc_id < 40")
    weights = lambda **options: log_ratios(df, trusted.union(trusted), buckets=64, **options).first()["weights"]
    assert weights(max_broadcast_ids=5) == weights()


def test_empty_table(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert judge(df, df.select("doc_id")).collect() == []
