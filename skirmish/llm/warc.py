"""Web archives: write pages as WARC records, and read chosen records back by byte range.

Each writing task appends gzipped records to archives of its own and reports
where every record landed.  Those index rows are stored first; a file that a
lost task left behind has none, so nobody reads it.  Readers take any part of
the index, sort it by archive and offset, and fetch neighbouring records with
one read.

Of pages with equal payloads, the one with the smallest page id is stored in
full and the others as revisits, which keep the HTTP headers only.  Null
payloads are empty.  Copies of a row are stored like the row itself, and
pages without an id are stored in full.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skirmish.llm.stages import stored
from skirmish.llm.words import slices
from skirmish.operators.joins import join_small
from skirmish.session import local_path, run_dir
from skirmish.sources.tables import table_path

# A task starts a new archive beyond this size.
ARCHIVE_BYTES = 1 << 30
# Records are fetched together when at most GAP_BYTES lie between them, up to READ_BYTES at once.
GAP_BYTES = 64 << 10
READ_BYTES = 8 << 20
# A task reads records of about TASK_BYTES, or fewer where cores would be idle.
TASK_BYTES = 128 << 20
# Repeated payloads are broadcast up to this many (about 100 bytes each), else joined by a shuffle.
BROADCAST_PAYLOADS = 200_000

_ID = "urn:page:"
_INDEX = "archive string, offset bigint, length bigint, url string, digest string, page_id bigint"
_RECORD = ("page_id bigint, url string, record_type string, refers_to bigint, payload_bytes bigint, "
           "payload_digest string, payload binary")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base 32, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def format_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None,
                  date: str) -> tuple[bytes, str]:
    """One gzipped WARC record and its payload digest."""
    digest = payload_digest(payload)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {"WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<{_ID}{'' if page_id is None else page_id}>", "WARC-Date": date,
            "WARC-Payload-Digest": f"sha1:{digest}", "Content-Type": "application/http;msgtype=response",
            "Content-Length": str(len(block))}
    if url is not None:
        head["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        head["WARC-Refers-To"] = f"<{_ID}{refers_to}>"
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0), digest


def parse_record(data: bytes) -> dict:
    """The fields of one gzipped record; a revisit has no payload, but the full payload's size and digest."""
    head, rest = gzip.decompress(data).split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[:int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    number = lambda name: int(v) if (v := fields.get(name, "")[1 + len(_ID):-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To"),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload),
            "payload_digest": (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                               else payload_digest(payload)),
            "payload": None if revisit else payload}


def _open(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(local_path(path))


def write_archives(spark: SparkSession, pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as archives into ``folder`` and
    return their stored index: archive, offset, length, url, digest, page_id."""
    date = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html"),
                         F.sha1(F.coalesce("html", F.lit(""))).alias("sha1"))
    repeated = stored(spark, pages.groupBy("sha1").agg(F.min("page_id").alias("first_id"), F.count("*").alias("n"))
                      .where("n > 1 AND first_id IS NOT NULL").select("sha1", "first_id"), "payloads")
    rows = join_small(pages, repeated, "sha1", "left", BROADCAST_PAYLOADS).select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = out = None
        try:
            for batch in slices(batches, "html"):
                index = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        system, path = _open(archive)
                        system.create_dir(path.rpartition("/")[0], recursive=True)
                        out = system.open_output_stream(path, compression=None)
                    record, digest = format_record(page_id, url, html.encode(), refers_to, date)
                    index.append((archive, out.tell(), len(record), url, digest, page_id))
                    out.write(record)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*index, strict=True), (
                        pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()), strict=True)],
                    ["archive", "offset", "length", "url", "digest", "page_id"])
        finally:
            if out is not None:
                out.close()

    return stored(spark, rows.mapInArrow(write, _INDEX), "archive-index")


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """The records that ``index`` rows point to, with their payloads unless ``payload`` is false."""

    def fetch(rows: list[dict]) -> Iterator[dict]:
        system, path = _open(rows[0]["archive"])
        start = rows[0]["offset"]
        with system.open_input_file(path) as f:
            f.seek(start)
            data = f.read(rows[-1]["offset"] + rows[-1]["length"] - start)
        for r in rows:
            record = parse_record(data[r["offset"] - start:r["offset"] - start + r["length"]])
            yield record if payload else record | {"payload": None}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                           ("refers_to", pa.int64()), ("payload_bytes", pa.int64()),
                           ("payload_digest", pa.string()), ("payload", pa.binary())])
        for batch in batches:
            run: list[dict] = []
            for row in batch.to_pylist():
                if run and (row["archive"] != run[0]["archive"]
                            or row["offset"] + row["length"] - run[0]["offset"] > READ_BYTES
                            or row["offset"] - run[-1]["offset"] - run[-1]["length"] > GAP_BYTES):
                    yield pa.RecordBatch.from_pylist(list(fetch(run)), types)
                    run = []
                run.append(row)
            if run:
                yield pa.RecordBatch.from_pylist(list(fetch(run)), types)

    # Tasks are sized by the records they read, not by the small index.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(total // TASK_BYTES, min(total >> 20, index.sparkSession.sparkContext.defaultParallelism)) + 1
    return (index.select("archive", "offset", "length").repartitionByRange(tasks, "archive", "offset")
            .sortWithinPartitions("archive", "offset").mapInArrow(read, _RECORD))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the whole ``pages`` table and list what the archives hold."""
    pages = spark.read.parquet(table_path(sf_dir, "pages"))
    index = write_archives(spark, pages, run_dir(spark, "archives"))
    return read_records(index, payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
