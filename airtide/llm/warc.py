"""Writing pages to compressed WARC files, and reading them back.

Pages are sorted by id over the tasks.  Each task rolls its files by compressed
size, writes them under temporary names, and renames whole files.  A manifest
lists the files of the archive: what a lost task left behind is not part of it.
"""

from __future__ import annotations

import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airtide.llm.common import text_of, written

ROLL_BYTES = 1 << 30
MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_ID = "urn:x-page:"
MANIFEST = "file string, records long, bytes long"
RECORD = "page_id string, url string, payload_bytes long, payload_digest string, record_type string, refers_to string"


def write(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", roll_bytes: int = ROLL_BYTES) -> str:
    """Write one record per row of ``pages(page_id, url, html)`` to ``folder`` and return it.

    ``folder`` must be new, and reachable from every task.  Of pages with equal
    payloads of ``MIN_REVISIT_BYTES`` or more the one with the smallest id is a
    response, and the others are revisits of it, without payload.  NULL html is
    an empty payload.  ``date`` is the capture date of all records, so equal
    input gives equal records.
    """
    rows = pages.select("page_id", "url", text_of("html").alias("html")).withColumns(
        {"digest": F.sha2("html", 256), "bytes": F.octet_length("html").cast("long")})
    repeated = written(rows.where(F.col("bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"), "repeated-pages")
    revisit = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))
    records = rows.join(repeated, "digest", "left").select(
        F.col("page_id").cast("string").alias("id"), "page_id", "url", "digest", "bytes",
        F.when(revisit, F.col("first").cast("string")).alias("refers_to"), F.when(~revisit, F.col("html")).alias("html"))
    ordered = records.repartitionByRange("page_id").sortWithinPartitions("page_id", "digest", "url").drop("page_id")
    ordered.mapInPandas(lambda batches: _write_files(batches, folder, date, roll_bytes), MANIFEST).write.parquet(
        f"{folder}/manifest")
    return folder


def read(spark: SparkSession, folder: str, html: bool = False) -> DataFrame:
    """The records of an archive, with their payload as ``html`` if asked for.

    Payloads are checked against their digests.  ``payload_bytes`` and
    ``payload_digest`` describe the full payload, for revisits too.
    """
    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest").select("file")
    files = manifest.repartition(max(1, manifest.count()))
    records = files.mapInPandas(lambda batches: _read_files(batches, folder, html), RECORD + ", html string" * html)
    return records.withColumns({c: F.col(c).cast("long") for c in ("page_id", "refers_to")})


def _write_files(batches: Iterator[pd.DataFrame], folder: str, date: str, roll_bytes: int) -> Iterator[pd.DataFrame]:
    store, path = FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    out, done, part = None, [], TaskContext.get().partitionId()

    def close() -> None:
        out.close()
        store.move(f"{path}/{temporary}", f"{path}/{name}")
        done.append((name, records, size))

    for rows in batches:
        for row in rows.itertuples(index=False):
            if out is None:
                name = f"pages-{part:06d}-{len(done):06d}.warc.gz"
                temporary, records, size = f"_{name}.{uuid.uuid4().hex}", 0, 0
                out = store.open_output_stream(f"{path}/{temporary}", compression=None)
            member = gzip.compress(_record(row, date), mtime=0)
            out.write(member)
            records, size = records + 1, size + len(member)
            if size >= roll_bytes:
                close()
                out = None
    if out is not None:
        close()
    yield pd.DataFrame(done, columns=["file", "records", "bytes"])


def _record(row, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row.bytes}\r\n\r\n"
    block = http.encode() + (row.html or "").encode("utf-8", "surrogatepass")
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row.url or "")
    headers = {
        "WARC-Type": "response" if row.refers_to is None else "revisit", "WARC-Date": date,
        "WARC-Record-ID": f"<{RECORD_ID}{row.id or ''}>", "WARC-Target-URI": url or f"{RECORD_ID}{row.id or ''}",
        "WARC-Payload-Digest": f"sha256:{row.digest}", "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block)),
    }
    if row.refers_to is not None:
        headers |= {"WARC-Refers-To": f"<{RECORD_ID}{row.refers_to}>", "WARC-Profile": REVISIT_PROFILE}
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()).encode() + b"\r\n" + block + b"\r\n\r\n"


def _read_files(batches: Iterator[pd.DataFrame], folder: str, html: bool) -> Iterator[pd.DataFrame]:
    store, path = FileSystem.from_uri(folder)
    columns = [c.split()[0] for c in RECORD.split(", ")] + ["html"] * html
    for batch in batches:
        for file in batch["file"]:
            rows, held = [], 0
            with store.open_input_stream(f"{path}/{file}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as data:
                while data.readline():
                    record, payload = _parsed(data)
                    rows.append((*record, payload.decode("utf-8", "surrogatepass")) if html else record)
                    held += len(payload) * html
                    if len(rows) >= 10_000 or held >= 1 << 24:
                        yield pd.DataFrame(rows, columns=columns)
                        rows, held = [], 0
            yield pd.DataFrame(rows, columns=columns)


def _parsed(data: gzip.GzipFile) -> tuple[tuple, bytes]:
    """One record after its version line."""
    headers = _headers(data)
    block = data.read(int(headers["content-length"]))
    data.read(4)
    head, _, payload = block.partition(b"\r\n\r\n")
    named = lambda key: headers.get(key, "").strip("<>").removeprefix(RECORD_ID) or None
    digest = headers["warc-payload-digest"].removeprefix("sha256:")
    kind = headers["warc-type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"payload of {headers['warc-record-id']} does not match its digest")
    size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", head)[1])
    return (named("warc-record-id"), headers["warc-target-uri"], size, digest, kind, named("warc-refers-to")), payload


def _headers(data: gzip.GzipFile) -> dict[str, str]:
    lines = iter(lambda: data.readline().rstrip(b"\r\n").decode(), "")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
