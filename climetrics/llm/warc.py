"""WARC archives as a chunked record table.

Archives are written a record at a time, with its payload whole in memory, and
read a piece at a time. When read, a payload becomes rows of (record, chunk
number, bytes), each with the digest of everything up to its end, so reading
never holds a whole record, and the last chunk of a record carries the digest of
its full payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from climetrics.llm.files import commit_manifest, create_file, dealt_files, open_stream
from climetrics.llm.text import read_corpus
from climetrics.session import new_work_dir

CHUNK_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
# Payloads shorter than this are stored in full each time.
MIN_REVISIT_BYTES = 0

ID_PREFIX = "urn:record:"
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

CHUNK_FIELDS = ("record_id long, url string, record_type string, refers_to long, declared_digest string, "
                "payload_bytes long, chunk long, is_last boolean, data binary, digest string")
CHUNK_SCHEMA = pa.schema([
    ("record_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ("declared_digest", pa.string()), ("payload_bytes", pa.int64()), ("chunk", pa.int64()), ("is_last", pa.bool_()),
    ("data", pa.binary()), ("digest", pa.string())])


def _head(first: str, fields: dict[str, object]) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first, *lines, "", ""]).encode()


def _record_id(record: int | None) -> str:
    return f"<{ID_PREFIX}{'' if record is None else record}>"


def _write_record(out: pa.NativeFile, row: dict) -> None:
    """Add one record as a gzip member of its own. A revisit keeps the HTTP head and leaves out the payload."""
    payload, revisit = row["payload"] or b"", row["record_type"] == "revisit"
    http = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    url = "".join((row["url"] or "").split())
    head = _head("WARC/1.1", {
        "WARC-Type": row["record_type"],
        "WARC-Record-ID": _record_id(row["record_id"]),
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": url or None,
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
        "WARC-Profile": IDENTICAL if revisit else None,
        "WARC-Refers-To": _record_id(row["refers_to"]) if revisit else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(http) + (0 if revisit else len(payload)),
    })
    with gzip.GzipFile(fileobj=out, mode="wb", compresslevel=3, mtime=0) as member:
        member.write(head + http)
        if not revisit:
            view = memoryview(payload)
            for start in range(0, len(view), CHUNK_BYTES):
                member.write(view[start:start + CHUNK_BYTES])
        member.write(b"\r\n\r\n")


def write_archives(records: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Write rows (record_id, url, payload binary) as WARC files in ``folder``; returns (file, records).

    Of the records with an equal payload, the one with the largest id is stored
    in full and the others refer to it. Rows that share that id are all stored in
    full; so are equal payloads none of which has an id, and payloads shorter than
    ``min_revisit_bytes``. A null payload is empty, white space in a URL is
    dropped, and a null or empty URL is left out.
    """
    payload = F.coalesce("payload", F.lit("").cast("binary"))
    known = records.select("record_id", "url", payload.alias("payload"), F.unhex(F.sha1(payload)).alias("sha1"))
    stored = (known.where(F.octet_length("payload") >= min_revisit_bytes).groupBy("sha1")
              .agg(F.max("record_id").alias("full_id"), F.count("*").alias("copies")).where("copies > 1")
              .select(F.col("sha1").alias("repeated"), "full_id"))
    typed = (known.join(stored, F.expr("sha1 = repeated"), "left")
             .withColumn("refers_to", F.expr("CASE WHEN NOT (record_id <=> full_id) THEN full_id END"))
             .withColumn("record_type", F.expr("CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END"))
             .drop("repeated", "full_id"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, count = None, None, 0
        for batch in batches:
            for at in range(batch.num_rows):
                if out is None:
                    path, out = create_file(folder, ".warc.gz")
                _write_record(out, batch.slice(at, 1).to_pylist()[0])
                count += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [path], "records": pa.array([count], pa.int64())})

    return commit_manifest(typed.mapInArrow(write, "file string, records long"), folder)


def _fields(stream: gzip.GzipFile) -> dict[str, str]:
    fields = {}
    while (line := stream.readline().strip()):
        name, _, value = line.partition(b":")
        fields[name.decode().lower()] = value.decode().strip()
    return fields


def _number(identifier: str | None) -> int | None:
    digits = (identifier or "").strip("<>").removeprefix(ID_PREFIX)
    return int(digits) if digits else None


def archive_chunks(path: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[dict]:
    """The records of an archive as chunk rows, read as a stream. A record without a body has one empty chunk."""
    with open_stream(path) as source, gzip.GzipFile(fileobj=source) as stream:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            head = _fields(stream)
            start = stream.tell()
            stream.readline()
            http = _fields(stream)
            left = int(head["content-length"]) - (stream.tell() - start)
            row = {"record_id": _number(head["warc-record-id"]), "url": head.get("warc-target-uri"),
                   "record_type": head["warc-type"], "refers_to": _number(head.get("warc-refers-to")),
                   "declared_digest": head["warc-payload-digest"].removeprefix("sha1:"),
                   "payload_bytes": int(http["content-length"])}
            digest, chunk = hashlib.sha1(), 0
            while left or not chunk:
                data = stream.read(min(left, chunk_bytes))
                if left and not data:
                    raise EOFError(f"{path} ends within a record")
                left -= len(data)
                digest.update(data)
                yield row | {"chunk": chunk, "is_last": not left, "data": data,
                             "digest": base64.b32encode(digest.digest()).decode()}
                chunk += 1


def read_archives(files: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunk table of the archives named in the column ``file``.

    ``digest`` covers the payload up to the end of the chunk. Without
    ``with_data`` the bytes are read and digested but not returned.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("file").to_pylist():
                rows, held = [], 0
                for row in archive_chunks(path):
                    held += 500 + (len(row["data"]) if with_data else 0)
                    rows.append(row if with_data else row | {"data": None})
                    if held >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, CHUNK_SCHEMA)

    return dealt_files(files.select("file")).mapInArrow(read, CHUNK_FIELDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all pages as WARC archives, read them back, and return what the archives say of each page."""
    pages = read_corpus(spark, data_dir, "pages").select(
        F.col("page_id").alias("record_id"), "url", F.col("html").cast("binary").alias("payload"))
    chunks = read_archives(write_archives(pages, new_work_dir(spark, "archives")), with_data=False)
    digest = F.expr("CASE WHEN record_type = 'revisit' THEN declared_digest ELSE digest END")
    return chunks.where("is_last").select(F.col("record_id").alias("page_id"), "payload_bytes",
                                          digest.alias("payload_digest"), "record_type", "refers_to")
