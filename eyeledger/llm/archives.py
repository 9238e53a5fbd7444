"""Web archives (WARC) written and read in chunks, so that no record is ever whole in memory.

Payloads travel as rows of record, chunk number and bytes. A payload that occurs again is written
as a revisit of the page that has it first.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyeledger.llm.files import create_folder, store

CHUNK = 1 << 20
FILE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


class ArchiveWriter:
    """Streams records into one file, each a gzip member of its own."""

    def __init__(self, path: str):
        self.path = path
        system, local = store(path)
        self.out = system.open_output_stream(local, compression=None)
        self.size, self.member = 0, None

    def write(self, data: bytes) -> None:
        packed = self.member.compress(data)
        self.size += len(packed)
        self.out.write(packed)

    def begin(self, page_id: object, url: str, length: int, digest: str, refers_to: object, is_revisit: bool) -> None:
        """Record and HTTP headers. A revisit has the HTTP headers alone, with the payload's length."""
        self.member = zlib.compressobj(1, zlib.DEFLATED, 31)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
        fields = {
            "WARC-Type": "revisit" if is_revisit else "response",
            "WARC-Record-ID": f"<urn:page:{page_id}>",
            "WARC-Target-URI": "".join((url or "").split()),
            "WARC-Payload-Digest": f"sha1:{digest}",
            "Content-Type": "application/http; msgtype=response",
            "Content-Length": len(http) + (0 if is_revisit else length),
        }
        if is_revisit:
            fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": REVISIT}
        self.write("".join(["WARC/1.1\r\n", *(f"{k}: {v}\r\n" for k, v in fields.items()), "\r\n"]).encode() + http)

    def end(self) -> None:
        self.write(b"\r\n\r\n")
        self.out.write(self.member.flush())


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write all ``pages`` (page_id, url, html) to archives below ``folder``; return their paths.

    The payload is the html in UTF-8, empty for null. Among pages with equal payloads the one with
    the smallest page_id is a response, the others revisit it; rows that repeat that page are
    responses too, and so is a page without a page_id if no other has its payload. Only digests
    are gathered to find equal payloads, and a page meets its entry by its own id.
    """
    spark = pages.sparkSession
    create_folder(folder)
    whole = pages.select("page_id", F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    whole = whole.withColumn("digest", F.sha1("payload"))
    whole.select("page_id", "digest").distinct().write.parquet(f"{folder}/digests")
    digests = spark.read.parquet(f"{folder}/digests")
    digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated").drop("n")
    revisits = digests.join(repeated, "digest").where(~F.col("page_id").eqNullSafe(F.col("refers_to")))
    revisits = revisits.select(F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"), "refers_to", F.lit(True).alias("is_revisit"))
    marked = whole.join(revisits, F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("digest") == F.col("of_digest")), "left")
    last = F.greatest(F.ceil(F.octet_length("payload") / CHUNK) - 1, F.lit(0)).cast("int")
    chunks = marked.withColumn("length", F.octet_length("payload").cast("long")).withColumn("last", last)
    chunks = chunks.withColumn("chunk", F.explode(F.sequence(F.lit(0), "last"))).select(
        "page_id", "url", "length", "digest", "refers_to", F.coalesce("is_revisit", F.lit(False)), "chunk", "last", F.substring("payload", F.col("chunk") * CHUNK + 1, F.lit(CHUNK))
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = None
        for batch in batches:
            for page, url, length, digest, refers_to, is_revisit, chunk, last, data in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or ArchiveWriter(f"{folder}/pages-{uuid.uuid4().hex}.warc.gz")
                if chunk == 0:
                    out.begin(page, url, length, base32(bytes.fromhex(digest)), refers_to, is_revisit)
                if not is_revisit:
                    out.write(data)
                if chunk == last:
                    out.end()
                    if out.size > FILE_BYTES:
                        out.out.close()
                        yield pa.record_batch([pa.array([out.path])], ["path"])
                        out = None
        if out:
            out.out.close()
            yield pa.record_batch([pa.array([out.path])], ["path"])

    # The list holds the files of completed tasks alone; a repeated task's first files stay unread.
    chunks.mapInArrow(write, "path string").write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def read_records(stream: io.BufferedReader) -> Iterator[dict]:
    """Chunk rows of every record in a decompressed archive."""

    def headers() -> dict[str, str]:
        return {k: v.strip() for k, _, v in (line.partition(": ") for line in iter(lambda: stream.readline().decode().rstrip("\r\n"), ""))}

    def page(field: str | None) -> str | None:
        return field and field.removeprefix("<urn:page:").removesuffix(">")

    while start := stream.readline():
        if not start.strip():
            continue
        if not start.startswith(b"WARC/"):
            raise ValueError(f"no record at {start[:40]!r}")
        record, http = headers(), headers()
        kind, length = record["WARC-Type"], int(http["Content-Length"])
        row = {"page_id": page(record["WARC-Record-ID"]), "record_type": kind, "refers_to": page(record.get("WARC-Refers-To"))}
        if kind == "revisit":
            yield row | {"chunk": 0, "is_last": True, "bytes_so_far": length, "digest_so_far": record["WARC-Payload-Digest"].removeprefix("sha1:"), "data": None}
            continue
        digest, done, chunk = hashlib.sha1(), 0, 0
        while chunk == 0 or done < length:
            data = stream.read(min(CHUNK, length - done))
            if len(data) < min(CHUNK, length - done):
                raise EOFError(f"record {row['page_id']} ends early")
            digest.update(data)
            done += len(data)
            yield row | {"chunk": chunk, "is_last": done == length, "bytes_so_far": done, "digest_so_far": base32(digest.digest()), "data": data}
            chunk += 1


SCHEMA = pa.schema(
    [(n, pa.string()) for n in ("page_id", "record_type", "refers_to")]
    + [("chunk", pa.int32()), ("is_last", pa.bool_()), ("bytes_so_far", pa.int64()), ("digest_so_far", pa.string()), ("data", pa.binary())]
)


def read_archives(spark: SparkSession, files: DataFrame) -> DataFrame:
    """One row for each chunk of each record in ``files`` (path).

    Columns: page_id, record_type, refers_to, chunk (number), is_last, data, and the payload's bytes
    and base32 SHA-1 up to and with this chunk, so the last chunk has those of the whole payload. A
    revisit is one row without data. A page without a page_id reads ``None``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, local = store(path)
                with system.open_input_stream(local, compression=None) as raw:
                    rows, size = [], 0
                    for row in read_records(io.BufferedReader(gzip.GzipFile(fileobj=raw), CHUNK)):
                        rows.append(row)
                        size += len(row["data"] or b"")
                        if size > 8 * CHUNK or len(rows) >= 4096:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, size = [], 0
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    schema = "page_id string, record_type string, refers_to string, chunk int, is_last boolean, bytes_so_far long, digest_so_far string, data binary"
    return files.select("path").repartition(max(1, files.count()), "path").mapInArrow(read, schema)
