"""Web archives (WARC 1.1) written and read as a chunked record table.

Every task writes one compressed archive and every record is a compressed member
of its own, as crawlers write them.  Reading streams an archive: a payload comes
back as rows of record identifier and chunk number, each with the number of bytes
and the SHA-1 digest so far, so no payload is held whole and the last chunk
proves it.  A payload that an earlier record holds is written as a revisit.

Files get a new name per attempt and are listed only when their task has ended,
so a retried task leaves no half-written archive in the list.  Defined cases: a
null payload is an empty one; a null target address is left out; of equal
payloads of at least ``least_bytes`` bytes the smallest id is the response; rows
that repeat an id and a payload share one kind of record; an id may have several
payloads; a row without an id is a response with an empty record identifier; an
empty table gives no record.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import uuid
from collections.abc import Iterator
from typing import IO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revscope.llm.text import whole_text
from revscope.sources.tables import run_dir, stage

CHUNK_BYTES = 1 << 20
ID_PREFIX = "urn:record:"
CHUNKS = (
    "record_id string, record_type string, refers_to string, payload_bytes long, chunk_no int, "
    "chunk binary, bytes_so_far long, digest_so_far string, is_last boolean"
)


def _file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path and the place in it; Spark's names for S3 are understood."""
    scheme, _, place = path.partition("://")
    return fs.FileSystem.from_uri(f"s3://{place}" if scheme in ("s3a", "s3n") else path)


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode("ascii")


def _record(row: dict, date: str) -> tuple[bytes, bytes]:
    """Header block and payload bytes of one record; a revisit has no payload."""
    payload = row["payload"].encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = row["refers_to"] is not None
    body = b"" if revisit else payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{ID_PREFIX}{row['record_id']}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": "sha1:" + base32(bytes.fromhex(row["digest"])),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(http) + len(body)),
    }
    if row["uri"] is not None:
        fields["WARC-Target-URI"] = quote(row["uri"], safe="%/:?#[]@!$&'()*+,;=~")
    if revisit:
        fields["WARC-Refers-To"] = f"<{ID_PREFIX}{row['refers_to']}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + http
    return head.encode("utf-8"), body


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", uri_col: str = "url",
    payload_col: str = "html", least_bytes: int = 0,
) -> DataFrame:
    """Write one record per row into archives under ``folder``; return their ``path`` and ``records``."""
    spark = pages.sparkSession
    payload = whole_text(F.col(payload_col))
    digests = stage(
        pages.select(F.col(id_col).alias("id"), F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size")),
        run_dir(spark, "warc-digests"),
    )
    firsts = (
        digests.filter(F.col("size") >= least_bytes).groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies")).filter("copies > 1")
    )
    revisits = stage(
        digests.join(firsts, "digest").filter("id <> first_id and size >= " + str(int(least_bytes)))
        .select("id", F.unhex("digest").alias("copied"), "first_id").distinct(),
        run_dir(spark, "warc-revisits"),
    )
    rows = pages.select(
        F.col(id_col).alias("page"), F.col(uri_col).alias("uri"), payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    is_copy = (F.col("page") == F.col("id")) & (F.unhex("digest") == F.col("copied"))
    rows = rows.join(revisits, is_copy, "left").select(
        F.coalesce(F.col("page").cast("string"), F.lit("")).alias("record_id"), "uri", "payload", "digest",
        F.col("first_id").cast("string").alias("refers_to"),
    )
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, records, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for i in range(len(batch)):
                if out is None:
                    system, place = _file_system(path)
                    system.create_dir(place.rpartition("/")[0])
                    out = system.open_output_stream(place, compression=None)
                head, body = _record({n: batch.column(n)[i].as_py() for n in batch.schema.names}, date)
                with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=5, mtime=0) as member:
                    member.write(head)
                    for start in range(0, len(body), CHUNK_BYTES):
                        member.write(body[start : start + CHUNK_BYTES])
                    member.write(b"\r\n\r\n")
                records += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    return stage(rows.mapInArrow(run, "path string, records long"), run_dir(spark, "warc-files"))


def _fields(stream: IO[bytes]) -> dict[str, str]:
    """Named fields up to the next empty line."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode("utf-8").partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(stream: IO[bytes], chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """Chunk rows of every record in a decompressed archive, at most one chunk in memory."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = _fields(stream)
        left = int(header["content-length"])
        status = stream.readline()
        start = stream.tell()
        http = _fields(stream)
        left -= len(status) + stream.tell() - start
        revisit = header["warc-type"] == "revisit"
        row = {
            "record_id": header["warc-record-id"].strip("<>").removeprefix(ID_PREFIX),
            "record_type": header["warc-type"],
            "refers_to": header["warc-refers-to"].strip("<>").removeprefix(ID_PREFIX) if revisit else None,
            "payload_bytes": int(http["content-length"]),
        }
        digest, done, number = hashlib.sha1(), 0, 0
        while True:
            chunk = stream.read(min(left, chunk_bytes))
            if left and not chunk:
                raise ValueError(f"archive ends within record {row['record_id']}")
            left -= len(chunk)
            done += len(chunk)
            digest.update(chunk)
            so_far = header["warc-payload-digest"].removeprefix("sha1:") if revisit else base32(digest.digest())
            yield row | {
                "chunk_no": number, "chunk": chunk, "bytes_so_far": done, "digest_so_far": so_far, "is_last": not left
            }
            number += 1
            if not left:
                break


def read_archives(files: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """The chunked record table of the archives listed in the ``path`` column."""
    paths = files.select("path").coalesce(1).repartition(max(1, files.count()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [part.split()[0] for part in CHUNKS.split(", ")]
        kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_()}
        schema = pa.schema([(part.split()[0], kinds[part.split()[1]]) for part in CHUNKS.split(", ")])

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({n: [r[n] for r in rows] for n in names}, schema=schema)

        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, place = _file_system(path)
                with system.open_input_stream(place, compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    rows, held = [], 0
                    for row in read_records(stream, chunk_bytes):
                        rows.append(row)
                        held += len(row["chunk"])
                        if held >= 8 * chunk_bytes or len(rows) >= 1000:
                            yield batch_of(rows)
                            rows, held = [], 0
                    if rows:
                        yield batch_of(rows)

    return paths.mapInArrow(run, CHUNKS)
