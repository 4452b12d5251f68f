"""Web archives (WARC 1.1) of a table of pages, written in parallel and repeatably.

Records are sorted by page over the whole table and cut into ranges, one for each
task. A task writes its range as gzip members, one for each record, and starts a
new file once the present one has reached its compressed size. Headers and digests
are made from the payload alone, so the same pages always give the same bytes.

Files are written under temporary names. The driver, which alone sees which
attempts succeeded, renames those of the successful attempts and then writes the
manifest; a file that it does not name is no part of the archive. A lost executor
thus costs a repeated task, never a torn or double file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billbook.llm.texts import utf8
from billbook.session import checkpoint_dir

MIN_REVISIT_BYTES = 1_000
FILE_BYTES = 1 << 30
RANGE_BYTES = 128 << 20
"""Payload in one task's range, by which the number of tasks is chosen."""
RECORD_DATE = "1970-01-01T00:00:00Z"
"""Pages carry no time of their own; a fixed date keeps the archives repeatable."""

RECORD_COLUMNS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
RECORD_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    + [("record_type", pa.string()), ("refers_to", pa.int64())]
)


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}')}>"


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One gzip member holding a response, or a revisit without payload that names the response it repeats."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    headers = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_id(page_id)),
        ("WARC-Date", RECORD_DATE),
        ("WARC-Target-URI", "".join((url or "").split())),
        ("WARC-Payload-Digest", f"sha1:{digest}"),
        ("X-Page-ID", "" if page_id is None else str(page_id)),
        ("X-Payload-Length", str(len(payload))),
    ]
    if refers_to is None:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
        block += payload
        headers.append(("WARC-Block-Digest", f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}"))
    else:
        block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
        headers += [
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
            ("WARC-Refers-To", _record_id(refers_to)),
            ("X-Refers-To-Page-ID", str(refers_to)),
        ]
    headers += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in headers) + "\r\n"
    return gzip.compress(head.encode() + block + b"\r\n\r\n", 4, mtime=0)


def read_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record of an archive, one at a time."""
    with gzip.GzipFile(fileobj=stream) as plain:
        while line := plain.readline():
            if not line.startswith(b"WARC/"):
                raise ValueError(f"a WARC record was expected, not {line[:40]!r}")
            headers = {}
            while (line := plain.readline().strip()) != b"":
                name, _, value = line.decode().partition(":")
                headers[name] = value.strip()
            block = plain.read(int(headers["Content-Length"]))
            if plain.read(4) != b"\r\n\r\n":
                raise ValueError("a WARC record is cut short")
            yield headers, block


def parse_record(headers: dict[str, str], block: bytes) -> dict:
    """A record's page, type and payload facts; a response's digests are made anew and must agree."""
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "response":
        payload = block.partition(b"\r\n\r\n")[2]
        if base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
            raise ValueError(f"the payload of {headers['WARC-Record-ID']} does not match its digest")
    return {
        "page_id": int(headers["X-Page-ID"]) if headers["X-Page-ID"] else None,
        "payload_bytes": int(headers["X-Payload-Length"]),
        "payload_digest": base64.b32decode(digest).hex(),
        "record_type": headers["WARC-Type"],
        "refers_to": int(headers["X-Refers-To-Page-ID"]) if "X-Refers-To-Page-ID" in headers else None,
    }


def _with_repeats(pages: DataFrame, ranges: int) -> DataFrame:
    """Pages in the order of ids, with rows that say which payloads repeat just before the pages that they concern.

    The payloads are moved once: what is known of repeats is small, and is sorted
    in among the pages instead of being joined with them.
    """
    digests = pages.select("page_id", "digest", "size").where(F.col("size") >= MIN_REVISIT_BYTES)
    last = digests.groupBy("digest").agg(F.max("page_id").alias("response"), F.count(F.lit(1)).alias("copies"))
    repeats = digests.join(last.where("copies > 1"), "digest").where("page_id < response")
    notes = repeats.select(
        "page_id", "digest", F.lit(0).alias("kind"), F.col("response"), F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload")
    ).distinct()
    rows = pages.select("page_id", "digest", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("response"), "url", "payload")
    return rows.union(notes).repartitionByRange(ranges, "page_id").sortWithinPartitions("page_id", "digest", "kind", "url")


def write_archives(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
    file_bytes: int = FILE_BYTES,
    range_bytes: int = RANGE_BYTES,
) -> list[str]:
    """Write one record for each page into new archives below ``folder``, and return their paths.

    ``folder`` must be reachable from all executors and should be new. Of pages
    with equal payloads of at least 1,000 bytes, the one with the largest id is
    the response and the others revisit it; rows that share that id are all
    responses. NULL payloads are empty. A NULL id is left blank in its record and
    never referred to, and its page is a response. An empty table gives a
    manifest without files. Other columns are ignored.
    """
    source = pages.select(F.col(id_column).cast("long").alias("page_id"), F.col(url_column).cast("string").alias("url"), utf8(payload_column).alias("payload"))
    source = source.withColumns({"digest": F.unhex(F.sha1("payload")), "size": F.octet_length("payload")})
    total = source.select(F.sum("size")).first()[0] or 0
    attempt_folder = posixpath.join(folder, "_temporary")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(attempt_folder)
        store.create_dir(base, recursive=True)
        files, out, size, first = [], None, 0, None
        known: tuple = (None, None, None)
        for batch in batches:
            for row in batch.to_pylist():
                if not row["kind"]:
                    known = (row["page_id"], row["digest"], row["response"])
                    continue
                refers_to = known[2] if known[:2] == (row["page_id"], row["digest"]) else None
                if out is None:
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, size = store.open_output_stream(posixpath.join(base, name), compression=None), 0
                    first = row["page_id"]
                record = make_record(row["page_id"], row["url"], row["payload"], refers_to)
                out.write(record)
                size += len(record)
                if size >= file_bytes:
                    out.close()
                    files.append((name, first, size))
                    out = None
        if out is not None:
            out.close()
            files.append((name, first, size))
        columns = [pa.array([f[k] for f in files], kind) for k, kind in enumerate((pa.string(), pa.int64(), pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, ["name", "first_page", "bytes"])

    ranges = max(1, -(-int(total) // range_bytes), min(int(total >> 22), pages.sparkSession.sparkContext.defaultParallelism))
    written = _with_repeats(source, ranges).mapInArrow(write, "name string, first_page long, bytes long")
    # Names of files only: one for each gigabyte or range of the archive.
    found = sorted(written.collect(), key=lambda f: (f["first_page"] is not None, f["first_page"] or 0, f["bytes"]))
    store, base = fs.FileSystem.from_uri(folder)
    store.create_dir(base, recursive=True)
    names = []
    for place, file in enumerate(found):
        names.append(f"pages-{place:06d}.warc.gz")
        store.move(posixpath.join(base, "_temporary", file["name"]), posixpath.join(base, names[-1]))
    manifest = [{"file": n, "first_page": f["first_page"], "bytes": f["bytes"]} for n, f in zip(names, found, strict=True)]
    with store.open_output_stream(posixpath.join(base, "_manifest")) as out:
        out.write(json.dumps(manifest).encode())
    store.move(posixpath.join(base, "_manifest"), posixpath.join(base, "manifest.json"))
    return [posixpath.join(folder, name) for name in names]


def read_archives(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row for each record of the given archives, each file read by one task as a stream."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                rows = []
                with store.open_input_stream(name, compression=None) as stream:
                    for headers, block in read_records(stream):
                        rows.append(parse_record(headers, block))
                        if len(rows) == 10_000:
                            yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                            rows = []
                yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)

    files = spark.createDataFrame([(path,) for path in paths], "path string")
    return files.repartition(max(1, len(paths)), "path").mapInArrow(read, RECORD_COLUMNS)


def archive_folder(spark: SparkSession) -> str:
    """A new folder's path in the shared storage that the session names for checkpoints."""
    base = checkpoint_dir(spark)
    return posixpath.join(base if ":/" in base else f"file://{base}", f"archives-{uuid.uuid4().hex}")
