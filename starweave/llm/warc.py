"""Write web pages to WARC archives and read them back.

Each record is a gzip member of its own.  Payloads stored before become
``revisit`` records that name the first record and carry headers only.

The reader goes through an archive in order with constant memory: it inflates
member by member in small steps, frames each record by its Content-Length, and
checks block and payload against their digests.  Damaged records raise an error.

Archives are written and read through Spark's own file store by way of
``pyarrow.fs``, so any shared folder serves.

A null page is a page without content.  Rows that repeat the largest page id of
a payload are all stored in full, as a revisit could not tell them apart.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave.llm.common import read_table, texts_of
from starweave.session import checkpointed, run_dir

#: Payloads below this size are always stored in full.
MIN_REVISIT_BYTES = 1000
#: An archive is closed once it has grown beyond this size.
ARCHIVE_BYTES = 256 << 20
STEP = 1 << 16


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A gzip member with a response record, or a revisit record if ``refers_to`` is given."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": " ".join((url or "about:blank").split()),
        "WARC-Payload-Digest": sha1(payload),
        "WARC-Block-Digest": sha1(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if page_id is not None:
        head["X-Page-ID"] = str(page_id)
    if refers_to is not None:
        head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 "WARC-Refers-To": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{refers_to}')}>",
                 "X-Refers-To-Page-ID": str(refers_to)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items())
    return gzip.compress(f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n", 6, mtime=0)


def members(stream: BinaryIO, step: int = STEP) -> Iterator[bytes]:
    """The inflated gzip members of a stream, one at a time."""
    data = stream.read(step)
    while data:
        inflate, parts = zlib.decompressobj(31), []
        while not inflate.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(inflate.decompress(data))
            data = inflate.unused_data if inflate.eof else stream.read(step)
        yield b"".join(parts)
        data = data or stream.read(step)


def _headers(text: bytes) -> dict[str, str]:
    return {name.strip().lower(): value.strip() for name, _, value in
            (line.partition(":") for line in text.decode().split("\r\n")[1:])}


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes | None, int]]:
    """(headers, payload, payload size) of each record; a revisit has no payload, only its size."""
    for member in members(stream):
        head, _, rest = member.partition(b"\r\n\r\n")
        headers = _headers(head)
        block = rest[:int(headers["content-length"])]
        if not head.startswith(b"WARC/1.") or rest[len(block):] != b"\r\n\r\n":
            raise ValueError("a record doesn't end where its Content-Length says")
        if sha1(block) != headers["warc-block-digest"]:
            raise ValueError("a record's block doesn't match its digest")
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(_headers(http)["content-length"])
        if headers["warc-type"] == "revisit":
            yield headers, None, size
        elif len(payload) != size or sha1(payload) != headers["warc-payload-digest"]:
            raise ValueError("a record's payload doesn't match its digest")
        else:
            yield headers, payload, size


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system: without a scheme, it belongs to Spark's default one, not to each machine's disk."""
    parsed = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return parsed.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(parsed).toString()


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def with_references(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Pages with ``refers_to``: the largest id with the same payload, if the page itself isn't that."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha1("payload"))
    copies = (pages.filter(F.octet_length("payload") >= min_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("last_id"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("last_id")), F.col("last_id"))
    return pages.join(copies, "digest", "left").select("page_id", "url", "payload", refers.alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Write a record for each page below ``folder``; returns the ``path`` of every archive.

    A task that is run again writes archives under new names, and only those
    of the run that succeeded are returned.
    """
    folder = qualified(pages.sparkSession, folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_store(folder)
        store.create_dir(root)
        file, paths, size = None, [], 0
        for batch in batches:
            ids, urls, refers = (batch[i].to_pylist() for i in (0, 1, 3))
            for page_id, url, payload, refers_to in zip(ids, urls, texts_of(batch[2]), refers, strict=True):
                if file is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    file, size = store.open_output_stream(f"{root}/{name}"), 0
                    paths.append(f"{folder}/{name}")
                member = record(page_id, url, payload, refers_to)
                file.write(member)
                size += len(member)
                if size > archive_bytes:
                    file.close()
                    file = None
        if file:
            file.close()
        yield pa.RecordBatch.from_pydict({"path": pa.array(paths, pa.string())})

    return checkpointed(with_references(pages).mapInArrow(run, "path string"))


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all archives: page id, url, payload (null for revisits), size, digest, type, reference."""
    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()),
                        ("refers_to", pa.int64())])

    def number(value: str | None) -> int | None:
        return None if value is None else int(value)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch[0].to_pylist():
                store, name = open_store(path)
                rows: list[tuple] = []
                with store.open_input_stream(name) as stream:
                    for head, payload, size in read_records(stream):
                        digest = base64.b32decode(head["warc-payload-digest"].partition(":")[2]).hex()
                        rows.append((number(head.get("x-page-id")), head["warc-target-uri"], payload, size, digest,
                                     head["warc-type"], number(head.get("x-refers-to-page-id"))))
                        if len(rows) == 256:
                            yield to_batch(rows)
                            rows = []
                if rows:
                    yield to_batch(rows)

    def to_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*map(pa.array, zip(*rows, strict=True), fields.types)], schema=fields)

    return archives.mapInArrow(run, "page_id long, url string, payload binary, payload_bytes long,"
                                    "payload_digest string, record_type string, refers_to long")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive every page, read the archives back and describe each record."""
    archives = write_archives(read_table(spark, root, "pages"), run_dir(spark, "warc"))
    return read_archives(archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
