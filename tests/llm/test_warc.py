"""Round trips through web archives."""

from __future__ import annotations

import gzip
import hashlib
import os

from pyspark.sql import functions as F

from tripflow.llm import warc

SCHEMA = "page_id long, url string, html string, chunk string"


def archive(spark, rows, folder, size=1000):
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    page = F.col("page_id")
    records = warc.records(pages, page, F.col("url"), F.col("html"), order=page)
    return warc.write(warc.chunks(records, size), folder)


def test_round_trip_with_odd_rows(spark, scratch_dir):
    same, small = "é<p>same</p>" * 200, "small" * 10
    rows = [(i, f"http://a.example/{i}?q=ä b\n", f"<html>{i}\r\n\r\nWARC/1.1\r\n" + "x" * (i * 397), "clash") for i in range(20)]
    rows += [(100 + i, None, same, "clash") for i in range(5)] + [(200 + i, "u", small, "clash") for i in range(3)]
    rows += [(300, "u", None, "clash"), (301, "u", "", "clash"), (302, "u", "long " * 100_000, "clash")]
    files = archive(spark, rows, scratch_dir)
    chunks = warc.read(files, size=700).collect()
    whole = {}
    for r in sorted(chunks, key=lambda r: (r["record_id"], r["chunk"])):
        whole[int(r["record_id"])] = whole.get(int(r["record_id"]), b"") + bytes(r["data"] or b"")
        assert len(r["data"] or b"") <= 700
    last = {int(r["record_id"]): r for r in chunks if r["last"]}
    assert set(last) == {r[0] for r in rows} and sum(r["last"] for r in chunks) == len(rows)
    for page_id, _, html, _ in rows:
        payload, r = (html or "").encode(), last[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        again = 100 <= page_id < 104
        assert (r["record_type"], r["refers_to"]) == (("revisit", "104") if again else ("response", None))
        assert whole[page_id] == (b"" if again else payload)


def test_archives_are_plain_gzip_members(spark, scratch_dir):
    archive(spark, [(1, "u", "body", ""), (2, "v", "body", "")], scratch_dir).collect()
    text = b"".join(gzip.open(os.path.join(scratch_dir, f)).read() for f in os.listdir(scratch_dir))
    assert text.count(b"WARC/1.1\r\nWARC-Type: response\r\n") == 2 and text.count(b"\r\n\r\nbody\r\n\r\n") == 2


def test_empty_table(spark, scratch_dir):
    assert warc.read(archive(spark, [], scratch_dir)).collect() == []
