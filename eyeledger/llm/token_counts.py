"""Token counts of documents with a shared table of frequent pieces and per-worker caches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.encoders import CACHED_LENGTH, PieceCounter, piece_counter, slices


def frequent_pieces(documents: DataFrame, size: int = 20_000) -> list[str]:
    """The most frequent pieces of text over all documents, ``size`` at most.

    Each batch reports only pieces that make up at least 1 / ``size`` of it, so at most ``size``
    counts leave a batch. A piece with that share of all text has it in some batch.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in slices(pc.fill_null(batch.column(0), "")):
                distinct, order, _ = PieceCounter.pieces(texts)
                counts = np.bincount(order, minlength=len(distinct))
                often = [i for i in np.flatnonzero(counts * size >= max(len(order), size * 2)) if len(distinct[i]) <= CACHED_LENGTH]
                yield pa.record_batch([pa.array([distinct[i] for i in often], pa.string()), pa.array(counts[often], pa.int64())], ["piece", "n"])

    counted = documents.select(F.col("text").cast("string")).mapInArrow(count, "piece string, n long")
    top = counted.groupBy("piece").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "piece").limit(size)
    return [r["piece"] for r in top.collect()]


def count_tokens(documents: DataFrame, model: str, limit: int = 4096, table_size: int = 20_000) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every document.

    ``model`` is a ``sentencepiece`` file that every executor can open. Token counts of up to
    ``table_size`` frequent pieces are broadcast, each of 64 characters at most; a worker encodes
    other pieces once and remembers them. Rows stay where they are. A null or empty text has no
    bytes and no tokens; repeated rows and ids are counted row by row; other columns are left out.
    """
    pieces = frequent_pieces(documents, table_size)
    table = documents.sparkSession.sparkContext.broadcast(dict(zip(pieces, PieceCounter(model).rare(pieces), strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model)
        counter.frequent = table.value
        for batch in batches:
            for first, texts in slices(pc.fill_null(batch.column(1), "")):
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(texts)), pc.binary_length(texts).cast(pa.int64()), pa.array(counter.count(texts), pa.int64())],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    id_type = documents.schema["doc_id"].dataType.simpleString()
    counts = documents.select("doc_id", F.col("text").cast("string")).mapInArrow(count, f"doc_id {id_type}, n_bytes long, n_tokens long")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
