"""Fingerprints whose likeness follows the edit distance of texts.

A walk over a text writes each character one or more times: at step j it stays or moves on as a
shared random bit for (j, character) says. Walks over similar texts soon fall into step again
after an edit, so the edit distance turns into a Hamming distance between what they write. A
fingerprint samples that output at random steps. Each sample's step comes from one fixed random
order of all steps, cut at the walk's end, so texts of nearly equal length are sampled alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache, reduce
from operator import or_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.encoders import release_memory, slices
from eyeledger.llm.near_duplicates import mix
from eyeledger.llm.ranges import cut_points, range_of

SAMPLES = 128
CLASSES = 64
PERIOD = 1 << 14
SLICE = 3 << 20


@lru_cache(maxsize=1)
def walk_table() -> np.ndarray:
    """For each class of characters and step (in a long period): steps until the walk moves on."""
    bits = (mix(np.arange(CLASSES * PERIOD, dtype=np.uint64)) >> np.uint64(40) & np.uint64(1)).reshape(CLASSES, PERIOD).astype(bool)
    steps = np.where(np.tile(bits, 2), np.arange(2 * PERIOD), 4 * PERIOD)
    following = np.minimum.accumulate(steps[:, ::-1], axis=1)[:, ::-1][:, :PERIOD]
    return (following - np.arange(PERIOD) + 1).astype(np.int32).ravel()


@lru_cache(maxsize=1)
def sample_steps() -> np.ndarray:
    """For each sample, the steps that come first in its random order when the walk is cut there."""
    draws = (mix(np.arange(SAMPLES * 64, dtype=np.uint64) + np.uint64(1 << 32)) >> np.uint64(11)).reshape(SAMPLES, 64) * 2.0**-53
    steps = np.zeros((SAMPLES, 64))
    for n in range(1, 64):
        steps[:, n] = np.floor((steps[:, n - 1] + 1) / np.maximum(draws[:, n], 1e-9))
    return np.minimum(steps, 2.0**62).astype(np.int64)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row a text with a byte a sample; 0 throughout for an empty text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    order = np.argsort(-sizes, kind="stable")
    codes = np.frombuffer("".join([texts[i] for i in order]).encode("utf-32-le", "surrogatepass"), np.uint32)
    hashed = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
    starts = np.concatenate(([0], np.cumsum(sizes[order])))
    rows = (hashed % CLASSES).astype(np.int32) * PERIOD
    ends = np.empty(len(codes), np.int64)
    table, at = walk_table(), np.zeros(len(texts), np.int64)
    # Texts stand from longest to shortest, so those still walking are the first ones.
    active = len(texts) - np.searchsorted(np.sort(sizes), np.arange(sizes.max(initial=0)), side="right")
    for place, count in enumerate(active.tolist()):
        here = starts[:count] + place
        at[:count] += table[rows[here] + (at[:count] & (PERIOD - 1))]
        ends[here] = at[:count]
    found = np.zeros((len(texts), SAMPLES), np.uint8)
    filled = np.flatnonzero(sizes[order] > 0)
    if len(filled):
        # The last step of each sample's order that lies within the walk, and the character written there.
        chosen = np.stack([steps[np.searchsorted(steps, at[filled], side="left") - 1] for steps in sample_steps()], axis=1)
        apart = int(at.max()) + 1
        keys = ends + np.repeat(np.arange(len(texts)), sizes[order]) * apart
        found[filled] = np.maximum(hashed[np.searchsorted(keys, (chosen + filled[:, None] * apart).ravel(), side="right")], 1).reshape(chosen.shape)
    result = np.empty_like(found)
    result[order] = found
    return result


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal samples, row by row."""
    return (a == b).mean(axis=-1)


def compare_with_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy of it that ends like the next document begins.

    ``documents`` has an integer doc_id and text; the next document is that with the next doc_id,
    after the last one the first. The last half of the text (rounded down) gives way to as many
    characters from the next text's start, or all it has. Returns doc_id, n_chars, edited_sha256,
    fingerprint and edited_fingerprint (hexadecimal), near_edited and near_next. A null text counts
    as empty. Rows without doc_id come first; rows that share one stand together. Other columns are
    left out.
    """
    points = cut_points(documents, "doc_id", rows_per_range=20_000)
    rows = documents.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = range_of(F.col("doc_id"), points)
    # The first document of a range is also shown, unseen in the result, at the end of the range before.
    before = F.pmod(own - 1, F.lit(max(1, len(points))))
    is_first = F.coalesce(F.get(F.lit(points or [0]), own) == F.col("doc_id"), F.lit(False))
    places = F.when(is_first, F.array(F.struct(own.alias("range"), F.lit(False).alias("shown")), F.struct(before.alias("range"), F.lit(True).alias("shown"))))
    places = places.otherwise(F.array(F.struct(own.alias("range"), F.lit(False).alias("shown"))))
    dealt = rows.select(F.explode(places).alias("at"), "doc_id", "text").select("at.range", "at.shown", "doc_id", "text")
    dealt = dealt.repartition("range").sortWithinPartitions("range", "shown", "doc_id", F.crc32("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            for first, texts in slices(batch.column(3), SLICE):
                part = [c.slice(first, len(texts)).to_pylist() for c in batch.columns]
                documents = ([waiting] if waiting else []) + list(zip(*part, strict=True))
                waiting = documents[-1]
                yield compared(documents[:-1], documents[1:])
            release_memory()
        if waiting:
            yield compared([waiting], [waiting])

    def compared(now: list[tuple], later: list[tuple]) -> pa.RecordBatch:
        pairs = [(d, e[3] if d[0] == e[0] else d[3]) for d, e in zip(now, later, strict=True) if not d[1]]
        texts = [d[3] for d, _ in pairs]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, (_, n) in zip(texts, pairs, strict=True)]
        prints = fingerprints([*texts, *edited, *(n for _, n in pairs)]).reshape(3, len(pairs), SAMPLES)
        return pa.record_batch(
            [
                pa.array([d[2] for d, _ in pairs], pa.int64()),
                pa.array(list(map(len, texts)), pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                *(pa.array([row.tobytes().hex() for row in prints[n]], pa.string()) for n in (0, 1)),
                *(pa.array(likeness(prints[0], prints[n]), pa.float64()) for n in (1, 2)),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return dealt.mapInArrow(run, schema)


def similar_pairs(prints: DataFrame, least: float, bands: int, width: int) -> DataFrame:
    """own, print and n: each asked fingerprint with every one alike that agrees with it in a band, itself included.

    ``prints`` has distinct fingerprints (print), their key, n and asked. However many bands two of them agree in,
    the join makes one row of them, and none if they are not alike.
    """

    def band(of: str, number: int) -> Column:
        return F.substring(of, number * width + 1, width)

    # Samples are dealt to bands in order. At first only the hash of each band is shuffled, not the fingerprints.
    parts = F.posexplode(F.array(*(F.xxhash64(F.lit(b), band("print", b)) for b in range(bands)))).alias("at", "band")
    wanted = prints.where("asked").select(parts).select("band").distinct()
    met = prints.select("key", parts).join(wanted, "band", "left_semi").join(prints, "key")
    questions = met.where("asked").select("band", "at", F.col("print").alias("own"))
    earlier = [(F.col("at") > b) & (band("own", b) == band("print", b)) for b in range(bands - 1)]
    places = F.sequence(F.lit(1), F.lit(SAMPLES))
    same = F.size(F.filter(places, lambda i: F.substring("own", i, F.lit(1)) == F.substring("print", i, F.lit(1))))
    pairs = questions.join(met.select("band", "print", "n"), "band")
    return pairs.where(~reduce(or_, earlier, F.lit(False)) & (same >= least * SAMPLES)).select("own", "print", "n")


def count_similar(fingerprinted: DataFrame, asked: str, folder: str, least: float = 0.8, bands: int = 12, width: int = 7) -> DataFrame:
    """``fingerprinted`` with n_similar: how many other documents have a fingerprint at least ``least`` like a row's own.

    It is counted for the rows that the SQL condition ``asked`` picks, against all rows, and null in the
    others. Documents with equal fingerprints count each other but are searched as one. Those that
    agree with an asked one in all ``width`` samples of a band are candidates; the whole fingerprints decide.
    With 12 bands of 7 samples, 94 % of the pairs with a likeness of exactly 0.8 agree in one, and more
    of the others. Rows without a fingerprint get null. The new ``folder`` gets one row per fingerprint.
    """
    is_asked = F.coalesce(F.expr(asked), F.lit(False)) & F.col("fingerprint").isNotNull()
    prints = fingerprinted.where("fingerprint IS NOT NULL").groupBy(F.unhex("fingerprint").alias("print"))
    prints = prints.agg(F.count(F.lit(1)).alias("n"), F.max(is_asked).alias("asked")).withColumn("key", F.xxhash64("print"))
    prints.write.option("compression", "zstd").parquet(folder)
    prints = fingerprinted.sparkSession.read.schema(prints.schema).parquet(folder)
    found = similar_pairs(prints, least, bands, width).groupBy("own").agg((F.sum("n") - 1).alias("n_similar"))
    answered = fingerprinted.where(is_asked).withColumn("own", F.unhex("fingerprint")).join(found, "own", "left").drop("own")
    return answered.unionByName(fingerprinted.where(~is_asked).withColumn("n_similar", F.lit(None).cast("long")))
