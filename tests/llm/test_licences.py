"""Licence recognition on notices, wrapped licence texts and texts without any."""

from __future__ import annotations

import re

from tripflow.llm.licences import HINTS, SENTENCES, scan

MIT = '''MIT License

Copyright (c) 2020 Someone

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
'''
BSD = " # Redistribution and use in source and binary forms, with or without modification, are permitted\n" \
      " # provided that the following conditions are met:\n #\n" \
      + "".join(f" # {i}. {SENTENCES[s][0]}\n" for i, s in enumerate(["bsd-source", "bsd-binary", "bsd-names"], 1))


def test_rules(spark):
    texts = {
        1: "no full stop\nReleased under the MIT License.\nmore text", 2: MIT, 3: BSD,
        4: "All of it. LICENSED under the  apache license, version 2.0! Then more. All rights reserved.",
        5: "You need a driving licence.", 6: None, 7: "", 8: SENTENCES["mit-notice"][0],
        9: "word " * 50000 + "\nThis work is licensed under the GNU General Public License, version 3.",
        10: "\n".join(BSD.splitlines()[:-1]),
    }
    df = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()] + [(1, texts[1], "")], "doc_id long, text string, licences string")
    rows = scan(df).collect()
    got = {r["doc_id"]: r["licences"] for r in rows}
    assert got == {1: ["MIT"], 2: ["MIT"], 3: ["BSD-3-Clause"], 4: ["All-rights-reserved", "Apache-2.0"],
                   8: [], 9: ["GPL-3.0"], 10: ["BSD-2-Clause"]}
    assert len(rows) == 8
    assert scan(df.limit(0)).collect() == []


def test_sentences_of_the_caller(spark):
    texts = [(1, "Some text.\nDedicated to the public domain."), (2, "MIT License"), (3, None), (4, "")]
    rows = scan(spark.createDataFrame(texts, "doc_id long, text string"),
                known={"public": ["Dedicated to the public domain."]}, rules=[("Public-domain", ["public"])]).collect()
    assert [tuple(r) for r in rows] == [(1, ["public"], ["Public-domain"])]


def test_every_known_sentence_is_hinted_at():
    assert all(re.search(HINTS, s) for variants in SENTENCES.values() for s in variants)
