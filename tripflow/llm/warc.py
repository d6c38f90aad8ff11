"""Web archives (WARC 1.1) as a table of chunks, written and read by streaming.

A payload of any length is a run of rows with the record's id and a chunk number. Tasks
pass chunks on one by one, so no record is ever held whole. Records are gzip members of
their own, as archive tools expect. Payloads that repeat are stored once; the others
become revisit records that name the one that has it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

CHUNK = 1 << 20
MIN_SHARED = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = "record_id string, uri string, record_type string, refers_to string, payload_bytes long, payload_digest string"


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def records(pages: DataFrame, record_id: Column, uri: Column, payload: Column,
            order: Column, min_shared: int = MIN_SHARED) -> DataFrame:
    """A row per page with its payload and what kind of record it becomes.

    Of the records with one payload of at least `min_shared` bytes, those with the largest
    `order` are responses and the others revisits of it. A null payload is an empty one.
    Ids should be unique; rows that repeat one with the same payload are all responses.
    """
    body = F.coalesce(payload.cast("binary"), F.lit(b""))
    listed = pages.select(record_id.cast("string").alias("record_id"), uri.cast("string").alias("uri"),
                          order.alias("order"), body.alias("payload"))
    keyed = listed.withColumn("payload_bytes", F.octet_length("payload").cast("long")).withColumn(
        "payload_digest", F.sha1("payload"))
    shared = stored(keyed.where(F.col("payload_bytes") >= min_shared).groupBy("payload_bytes", "payload_digest")
                    .agg(F.count(F.lit(1)).alias("n"), F.max("order").alias("last"),
                         F.max_by("record_id", "order").alias("stored_as"))
                    .where("n > 1").drop("n"), "shared-payloads")
    again = F.coalesce(F.col("order") < F.col("last"), F.col("last").isNotNull())
    return keyed.join(shared, ["payload_bytes", "payload_digest"], "left").select(
        "record_id", "uri", F.when(again, "revisit").otherwise("response").alias("record_type"),
        F.when(again, F.col("stored_as")).alias("refers_to"), "payload_bytes", "payload_digest",
        F.when(~again, F.col("payload")).alias("payload"))


def chunks(payloads: DataFrame, size: int = CHUNK) -> DataFrame:
    """`payloads` with `chunk` and `data` in place of `payload`: a record's rows follow each other."""
    last = F.greatest(F.lit(0), F.floor((F.octet_length("payload") - 1) / size)).cast("int")
    return payloads.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.coalesce(last, F.lit(0))))).withColumn(
        "data", F.substring(F.col("payload"), F.col("chunk") * size + 1, F.lit(size))).drop("payload")


def _head(row, date: str) -> bytes:
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {row.payload_bytes}\r\n\r\n")
    body = row.payload_bytes if row.record_type == "response" else 0
    digest = base64.b32encode(bytes.fromhex(row.payload_digest)).decode()
    lines = ["WARC/1.1", f"WARC-Type: {row.record_type}", f"WARC-Record-ID: <urn:x-record:{quote(row.record_id or '')}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + body}"]
    if row.uri is not None:
        lines.append(f"WARC-Target-URI: {quote(row.uri, safe=''';/?:@&=+$,#%[]!*'()~''')}")
    if row.record_type == "revisit":
        lines += [f"WARC-Refers-To: <urn:x-record:{quote(row.refers_to or '')}>", f"WARC-Profile: {PROFILE}"]
    return ("\r\n".join(lines) + "\r\n\r\n" + http).encode()


def write(chunk_rows: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Writes one archive per task below `folder`; returns their paths (path, n_records).

    A task that runs again writes a new file. Only files in the returned table, which is
    stored, belong to the result.
    """
    def archive(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        system, local = filesystem(path)
        out, member, n = None, None, 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                if row.chunk == 0:
                    if out is None:
                        system.create_dir(local.rpartition("/")[0], recursive=True)
                        out = system.open_output_stream(local, compression=None)
                    else:
                        out.write(member.compress(b"\r\n\r\n") + member.flush())
                    member, n = zlib.compressobj(1, wbits=31), n + 1
                    out.write(member.compress(_head(row, date)))
                out.write(member.compress(row.data or b""))
        if out is not None:
            out.write(member.compress(b"\r\n\r\n") + member.flush())
            out.close()
            yield pd.DataFrame({"path": [path], "n_records": [n]})

    return stored(chunk_rows.mapInPandas(archive, "path string, n_records long"), "archives")


def _headers(stream) -> dict[str, str]:
    found = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def _name(value: str | None) -> str | None:
    from urllib.parse import unquote
    return unquote(value.strip("<>").removeprefix("urn:x-record:")) if value else None


def _chunks_of(stream, size: int, with_data: bool) -> Iterator[tuple]:
    """Rows of every record: its fields, then chunk, last, data; sizes and digests are up to the chunk."""
    while (version := stream.readline()):
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:40]!r}")
        head = _headers(stream)
        stream.readline()
        http = _headers(stream)
        kind, left = head["warc-type"], int(http["content-length"])
        fields = (_name(head.get("warc-record-id")), head.get("warc-target-uri"), kind, _name(head.get("warc-refers-to")))
        if kind == "revisit":
            known = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:")).hex()
            yield *fields, left, known, 0, True, None
        else:
            digest, done, chunk = hashlib.sha1(), 0, 0
            while True:
                data = stream.read(min(size, left - done))
                if not data and done < left:
                    raise ValueError(f"record {fields[0]} ends early")
                digest.update(data)
                done += len(data)
                yield *fields, done, digest.hexdigest(), chunk, done == left, data if with_data else None
                chunk += 1
                if done == left:
                    break
        stream.read(4)


def read(archives: DataFrame, size: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives in column `path`.

    `payload_bytes` and `payload_digest` (hex SHA-1) cover the payload up to and including the
    chunk, so the row with `last` has those of the whole. Revisits have one row without data.
    """
    schema = f"{RECORD}, chunk int, last boolean, data binary"
    names = [f.split()[0] for f in schema.split(", ")]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for batch in batches for p in batch["path"]):
            system, local = filesystem(path)
            rows, held = [], 0
            with system.open_input_stream(local, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                for row in _chunks_of(stream, size, with_data):
                    rows.append(row)
                    held += 200 + len(row[-1] or b"")
                    if held > 8 * CHUNK:
                        yield pd.DataFrame(rows, columns=names)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    # a fixed number of tasks: Spark would judge by the length of the paths and take one
    return archives.select("path").repartition(max(1, archives.count())).mapInPandas(parse, schema)
