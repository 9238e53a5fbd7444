"""Binary files of token ids with compressed document boundaries.

A file holds the ids of consecutive documents as 16- or 32-bit integers without gaps, then the
Elias-Fano codes of the document ids and of the places where documents begin, then a fixed-size
end that says where these lie. Files are written per range of doc_id.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eyeledger.llm.elias_fano import EliasFano, encode
from eyeledger.llm.encoders import id_encoder, slices
from eyeledger.llm.files import create_folder, store
from eyeledger.llm.ranges import cut_points, range_of

END = struct.Struct("<QQQQB7s")
MAGIC = b"TOKIDS1"
BLOCK = 4 << 20


class TokenFile:
    """Writes one file; only boundaries stay in memory."""

    def __init__(self, path: str, dtype: np.dtype):
        self.path, self.dtype = path, dtype
        system, local = store(path)
        self.out = system.open_output_stream(local)
        self.docs: list[int] = []
        self.begins, self.nulls = [0], 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Documents come in ascending order of doc_id, nulls first."""
        self.out.write(ids.astype(self.dtype, copy=False).tobytes())
        self.begins.append(self.begins[-1] + len(ids))
        if doc_id is None:
            self.nulls += 1
        else:
            self.docs.append(doc_id)

    def close(self) -> tuple[str, int]:
        docs, begins = encode(np.array(self.docs, np.int64)), encode(np.array(self.begins))
        self.out.write(docs + begins)
        self.out.write(END.pack(self.begins[-1], len(docs), len(begins), self.nulls, self.dtype.itemsize, MAGIC))
        self.out.close()
        return self.path, self.begins[-1]


class TokenReader:
    """Reads a file: the boundaries at once, ids when asked for."""

    def __init__(self, path: str):
        system, local = store(path)
        self.file = system.open_input_file(local)
        size = self.file.size()
        self.n_ids, docs, begins, self.nulls, width, magic = END.unpack(self.file.read_at(END.size, size - END.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.dtype = np.dtype(f"<u{width}")
        at = self.n_ids * width
        self.docs = EliasFano(self.file.read_at(docs, at))
        self.begins = EliasFano(self.file.read_at(begins, at + docs))

    def ids(self, first: int, to: int) -> np.ndarray:
        width = self.dtype.itemsize
        return np.frombuffer(self.file.read_at((to - first) * width, first * width), self.dtype)

    def document(self, index: int) -> np.ndarray:
        """Ids of the document at a place in the file, found without decoding other boundaries."""
        return self.ids(self.begins[index], self.begins[index + 1])


def write_token_files(documents: DataFrame, tokenizer: str, folder: str, end_id: int = 1) -> DataFrame:
    """Write the ids of all ``documents`` (integer doc_id, text) below ``folder``; return the list of files.

    ``tokenizer`` is a ``tokenizers`` file that every executor can open; ``end_id`` ends each
    document. A null or empty text has that id alone, null doc_ids come first, repeated rows are
    written as often as they occur, other columns are left out. The list has range, path, n_ids
    and start (ids in earlier files). It is kept in ``folder`` too, so a repeated task's first
    files are never read.
    """
    spark = documents.sparkSession
    points = cut_points(documents, "doc_id")
    rows = documents.select(range_of(F.col("doc_id"), points).alias("range"), F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Ranges lie in task order; several small ones may share a task.
    dealt = rows.repartition("range").sortWithinPartitions("range", "doc_id", F.crc32("text"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, current = id_encoder(tokenizer), None, None

        def done() -> pa.RecordBatch:
            path, size = out.close()
            return pa.record_batch([pa.array([current], pa.int32()), pa.array([path]), pa.array([size], pa.int64())], ["range", "path", "n_ids"])

        for batch in batches:
            ranges, docs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for first, texts in slices(pc.fill_null(batch.column(2), "")):
                ids, begins = encoder.encode(texts)
                for at in range(len(texts)):
                    if ranges[first + at] != current:
                        if out:
                            yield done()
                        current = ranges[first + at]
                        out = TokenFile(f"{folder}/tokens-{current:06d}-{uuid.uuid4().hex}.bin", encoder.dtype)
                    out.add(docs[first + at], np.append(ids[begins[at] : begins[at + 1]], encoder.dtype.type(end_id)))
        if out:
            yield done()

    create_folder(folder)
    dealt.mapInArrow(write, "range int, path string, n_ids long").write.parquet(f"{folder}/files")
    files = spark.read.parquet(f"{folder}/files")
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))


def read_token_files(spark: SparkSession, files: DataFrame) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids_crc32 of every document in ``files``.

    The checksum is over the ids as little-endian 32-bit integers. Ids are read block by block.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                reader = TokenReader(path)
                begins, docs = reader.begins.values(), [None] * reader.nulls + reader.docs.values().tolist()
                sums, at = [], 0
                while at < len(docs):
                    to = max(at + 1, int(np.searchsorted(begins, begins[at] + BLOCK, side="right")) - 1)
                    ids = memoryview(reader.ids(int(begins[at]), int(begins[to])).astype("<u4")).cast("B")
                    bounds = (4 * (begins[at : to + 1] - begins[at])).tolist()
                    sums += [zlib.crc32(ids[a:b]) for a, b in zip(bounds, bounds[1:])]
                    at = to
                yield pa.record_batch(
                    [pa.array(docs, pa.int64()), pa.array(begins[:-1] + start), pa.array(np.diff(begins)), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    # A given number of partitions stays as it is; a list this small would else be read by one task.
    dealt = files.select("path", "start").repartition(max(1, files.count()), "path")
    return dealt.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
