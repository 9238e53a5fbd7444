"""Near duplicates by the similarity of their sets of word shingles.

One hash of each shingle fills the bins of a signature (one-permutation hashing); empty bins borrow
from bins drawn by a fixed hash (optimal densification). Bands of the signature name buckets.
Texts with equal sets count once. In a bucket only the most central text, its center, is compared
with the others: a star instead of all pairs. Texts that stay outside the center's component may
still be linked to others that met the center; :func:`remaining_pairs` finds these few pairs, so no
link inside a bucket is lost. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.components import components
from eyeledger.llm.encoders import release_memory, slices
from eyeledger.session import run_folder

HASH_BITS = 48
BANDS, ROWS = 40, 6
BINS = BANDS * ROWS
# Bytes of text hashed at a time: hashing takes many times the memory of its text.
SLICE_BYTES = 4 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit integers."""
    values = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted 48-bit hashes of each text's distinct shingles, one text after the other, and their texts.

    A to Z are lower-cased, words are runs without ASCII white space. A text with fewer words than
    a shingle is one shingle; without words it has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    coded = lists.flatten().dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in distinct), np.uint64, len(distinct))
    order = coded.indices.to_numpy()
    texts_of = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    if "" in distinct:
        real = order != distinct.index("")
        order, texts_of = order[real], texts_of[real]
    found = hashes[order]
    counts = np.bincount(texts_of, minlength=len(texts))
    ends = np.cumsum(counts)
    # A shingle starts at each word that has enough successors, or at the first word of a short text.
    left_over = np.repeat(ends, counts) - np.arange(len(found))
    starts = (left_over >= words) | ((np.repeat(counts, counts) < words) & (left_over == np.repeat(counts, counts)))
    shingles = np.zeros(len(found), np.uint64)
    for n in range(words):
        own = np.where(left_over > n, np.roll(found, -n), np.uint64(0))
        shingles = mix(shingles * np.uint64(0x9E3779B97F4A7C15) + own + np.uint64(1))
    keys = np.unique((texts_of[starts].astype(np.uint64) << np.uint64(HASH_BITS)) | (shingles[starts] >> np.uint64(64 - HASH_BITS)))
    return keys & np.uint64((1 << HASH_BITS) - 1), (keys >> np.uint64(HASH_BITS)).astype(np.int64)


def signatures(hashes: np.ndarray, texts_of: np.ndarray, count: int) -> np.ndarray:
    """The lowest hash in each of the bins, one row a text; zeros for texts without shingles."""
    bins = ((hashes * np.uint64(BINS)) >> np.uint64(HASH_BITS)).astype(np.int64)
    places = texts_of * BINS + bins
    firsts = np.flatnonzero(np.diff(places, prepend=-1))
    table = np.zeros(count * BINS, np.uint64)
    table[places[firsts]] = hashes[firsts] + np.uint64(1)
    original = table.copy()
    some = np.zeros(count, bool)
    some[texts_of] = True
    empty = np.flatnonzero((table == 0) & np.repeat(some, BINS))
    attempt = 0
    while len(empty):
        attempt += 1
        bin_of = empty % BINS
        donors = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) % np.uint64(BINS)).astype(np.int64)
        table[empty] = original[empty - bin_of + donors[bin_of]]
        empty = empty[table[empty] == 0]
    return table.reshape(count, BINS)


def summarise(documents: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, two 64-bit digests of the shingle set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                hashes, texts_of = shingle_sets(texts, words)
                table = signatures(hashes, texts_of, len(texts))
                keys = np.tile(np.arange(BANDS, dtype=np.uint64), (len(texts), 1))
                for row in range(ROWS):
                    keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + table[:, row::ROWS])
                sums = [np.zeros(len(texts), np.uint64) for _ in range(2)]
                for n, total in enumerate(sums):
                    np.add.at(total, texts_of, mix(hashes * np.uint64(2) + np.uint64(n)))
                yield pa.record_batch(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(np.bincount(texts_of, minlength=len(texts))),
                        *(pa.array(s.view(np.int64)) for s in sums),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1) * BANDS, pa.int32()), pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
                )
        release_memory()

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def full_sets(documents: DataFrame, words: int) -> DataFrame:
    """doc_id and the hashes of all its distinct shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                hashes, texts_of = shingle_sets(texts, words)
                ends = np.concatenate(([0], np.cumsum(np.bincount(texts_of, minlength=len(texts)))))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes.view(np.int64)))
                yield pa.record_batch([batch.column(0).slice(first, len(texts)), lists], ["doc_id", "shingles"])
        release_memory()

    return documents.mapInArrow(run, "doc_id long, shingles array<long>")


def with_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Add the full sets of both texts of ``pairs`` (center, other)."""
    of = [sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"of_{c}")) for c in ("other", "center")]
    return pairs.join(of[0], "other").join(of[1], "center")


def compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Sizes of both sets and of what they share, and whether that is at least ``percent`` % of their union."""
    counted = with_sets(pairs, sets).select(
        "center", "other", F.size("of_center").alias("n_center"), F.size("of_other").alias("n_other"), F.size(F.array_intersect("of_center", "of_other")).alias("shared")
    )
    return counted.withColumn("linked", 100 * F.col("shared") >= percent * (F.col("n_center") + F.col("n_other") - F.col("shared")))


def remaining_pairs(stars: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (center, other) of texts that met the same center c and may be linked across components.

    Let y be outside c's component, so not linked to c, and x be another text that met c. If x and
    y share nothing outside c, they share at most the smaller of their parts in c. That is too
    little for a link unless x is smaller than c and y nearly linked to c: those pairs are found by
    their sizes. All other linked pairs share a shingle outside c. They share ``percent`` % of
    either set at least, so one of them is among the first (100 - ``percent``) % of either text.
    """
    component = labels.withColumnRenamed("component", "_component")
    met = stars.join(component, F.col("other") == F.col("node"), "left").withColumn("component", F.coalesce("_component", "other")).drop("node", "_component")
    met = met.join(component, F.col("center") == F.col("node"), "left").withColumn("main", F.coalesce("_component", "center")).drop("node", "_component")
    split = met.groupBy("center").agg(F.count("*").alias("n"), F.max(F.col("component") != F.col("main")).alias("open"), F.min("n_other").alias("least"))
    met = met.join(split.where("open AND n > 1").select("center", "least"), "center")
    side = ["other", "component", "n_other", "shared"]

    def across(rows: DataFrame, keys: list[str]) -> DataFrame:
        outside = rows.where("component <> main").select(*keys, *(F.col(c).alias(f"y_{c}") for c in side))
        pairs = rows.join(outside, keys).where("component <> y_component AND (component = main OR other < y_other)")
        return pairs.where(100 * F.least("n_other", "y_n_other") >= percent * F.greatest("n_other", "y_n_other"))

    # Sharing s shingles links sets of x and y shingles if (100 + percent) * s >= percent * (x + y).
    part = F.slice(F.array_sort(F.array_except("of_other", "of_center")), F.lit(1), (F.col("n_other") * (100 - percent) / 100).cast("int") + 1)
    beyond = with_sets(met, sets).select("center", "main", *side, F.explode(part).alias("shingle"))
    by_shingle = across(beyond, ["center", "shingle"])
    near = met.where((F.col("component") == F.col("main")) | ((100 + percent) * F.col("shared") >= percent * (F.col("n_other") + F.greatest("least", percent * F.col("n_other") / 100))))
    by_size = across(near, ["center"]).where((100 + percent) * F.least("shared", "y_shared") >= percent * (F.col("n_other") + F.col("y_n_other")))
    found = [F.col("other").alias("center"), F.col("y_other").alias("other")]
    return by_shingle.select(found).union(by_size.select(found)).distinct()


def group_near_duplicates(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of every row of ``documents`` (integer doc_id, text).

    Two documents are linked if their sets of ``words``-word shingles share at least ``percent`` %
    of their union. component_id is the smallest doc_id reachable over links, kept says whether it
    is the document's own. A text without words has an empty set and stands alone. Rows with the
    same doc_id count as one document; a row without doc_id joins the component of equal sets or
    has none, and is not kept. Other columns are left out. At 80 % similarity, 40 bands of 6 bins
    miss one linked pair in 190,000.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summaries = written(summarise(texts, words), "summaries")
    same_set = ["n_shingles", "set_a", "set_b"]
    whole = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = written(whole.groupBy(*same_set).agg(F.min(F.struct("doc_id", "bands")).alias("first")).select(*same_set, "first.*"), "distinct")

    # Sets of n shingles with no room for a difference can only be linked when equal.
    smallest = -(-percent // max(1, 100 - percent))
    members = first.where(F.col("n_shingles") >= smallest).select("doc_id", F.explode("bands").alias("bucket"))
    crowded = members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = written(members.join(crowded, "bucket"), "members")
    central = members.groupBy("doc_id").agg(F.sum("size").alias("met"))
    centers = members.join(central, "doc_id").groupBy("bucket").agg(F.max(F.struct("met", (-F.col("doc_id")).alias("id"))).alias("c"))
    centers = centers.select("bucket", (-F.col("c.id")).alias("center"))

    stars = members.join(centers, "bucket").where(F.col("center") != F.col("doc_id"))
    stars = written(stars.select("center", F.col("doc_id").alias("other")).distinct(), "stars")
    wanted = members.select("doc_id").distinct()
    sets = written(full_sets(texts.join(wanted, "doc_id").dropDuplicates(["doc_id"]), words), "sets")
    stars = written(compare(stars, sets, percent), "compared")
    links = stars.where("linked").select("center", "other")
    labels = components(links, "center", "other")
    rest = written(remaining_pairs(stars, labels, sets, percent), "rest")
    more = written(compare(rest, sets, percent), "more").where("linked").select("center", "other")

    # The labels already hold what the first links connect.
    groups = components(labels.select("node", "component").union(more), "node", "component") if more.take(1) else labels
    grouped = written(
        first.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(*same_set, F.coalesce("component", "doc_id").alias("component_id")), "groups"
    )
    result = summaries.join(grouped, same_set, "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    return result.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))
