"""A join of documents with similar sets of word shingles, by parts that similar sets have in common.

Cut the range of shingle hashes into more parts than two linked sets have differences. Then the sets
agree in whole parts, of about (200 / (100 - percent)) / 2 shingles each. Documents that merely quote a
common passage hardly ever agree in one, for its other shingles differ. Texts that agree in a part form a
bucket. All of a bucket are compared with one of them, its center, and pairs that this leaves open are
found by what they share besides it. Full sets confirm every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.components import components
from eyeledger.llm.encoders import release_memory, slices
from eyeledger.llm.near_duplicates import HASH_BITS, SLICE_BYTES, compare, full_sets, mix, shingle_sets, with_sets
from eyeledger.session import run_folder

# Sets are cut alike if their sizes are in one class; its largest size is about so many times its smallest.
CLASS_WIDTH = 1.35
# Spare parts, one for so many differences, so that an empty part does not count as agreement.
DIFFERENCES_PER_SPARE = 16
# Changes between two texts are kept up to so many times the length of the shortest prefix.
CHANGES = 3
# Ids or pairs of ids that may be sent to all executors at once: 16 MB at most.
SENT_ROWS = 1_000_000


def size_limits(largest: int, percent: int) -> np.ndarray:
    """The smallest size of each class up to ``largest`` and of two more. Linked sets are in one class or in neighbours."""
    limits = [1]
    while len(limits) < 3 or limits[-3] <= largest:
        limits.append(max(limits[-1] + 1, int(limits[-1] * CLASS_WIDTH), -(-limits[-1] * 100 // percent)))
    return np.array(limits)


def part_keys(hashes: np.ndarray, texts_of: np.ndarray, count: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each text's parts, one text after the other, and how many each text has. Linked texts share a key.

    A set that is large enough for a link to the next class has keys of both. Of D + s parts, sets with D
    differences agree in s at least. If a set has s empty parts, these could be all; so it also gets
    a key for each of its first shingles, one of which any linked set has among its own first.
    """
    sizes = np.bincount(texts_of, minlength=count)
    limits = size_limits(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(limits, sizes, side="right") - 1
    # A smaller set has no room for a difference: its only links are to equal sets.
    able = sizes >= -(-percent // max(1, 100 - percent))
    firsts = np.cumsum(sizes) - sizes
    keys, owners = [], []
    for classes, chosen in ((own, able), (own + 1, able & (100 * sizes >= percent * limits[own + 1]))):
        differences = 2 * (limits[classes + 1] - 1) * (100 - percent) // (100 + percent) if len(classes) else classes
        spare = 1 + differences // DIFFERENCES_PER_SPARE
        picked = np.flatnonzero(chosen[texts_of])
        found, of = hashes[picked], texts_of[picked]
        parts = ((found >> np.uint64(HASH_BITS - 32)) * (differences + spare)[of].astype(np.uint64)) >> np.uint64(32)
        starts = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(parts.astype(np.int64), prepend=-1) != 0))
        named = mix((classes[of[starts]].astype(np.uint64) << np.uint64(32)) + parts[starts])
        keys.append(mix(named + np.add.reduceat(mix(found), starts)) if len(starts) else named)
        owners.append(of[starts])
        sparse = chosen & (differences + spare - np.bincount(of[starts], minlength=count) >= spare)
        first = sparse[of] & (picked - firsts[of] <= (sizes * (100 - percent) // 100)[of])
        keys.append(mix(found[first] + (classes[of[first]].astype(np.uint64) << np.uint64(HASH_BITS))))
        owners.append(of[first])
    owners = np.concatenate(owners)
    return np.concatenate(keys)[np.argsort(owners, kind="stable")], np.bincount(owners, minlength=count)


def summarise(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """doc_id, n_shingles, two 64-bit digests of the shingle set, and the keys of its parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1), SLICE_BYTES):
                hashes, texts_of = shingle_sets(texts, words)
                sizes = np.bincount(texts_of, minlength=len(texts))
                sums = [np.zeros(len(texts), np.uint64) for _ in range(2)]
                for n, total in enumerate(sums):
                    np.add.at(total, texts_of, mix(hashes * np.uint64(2) + np.uint64(n)))
                keys, lengths = part_keys(hashes, texts_of, len(texts), percent)
                ends = pa.array(np.concatenate(([0], np.cumsum(lengths))), pa.int32())
                parts = pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64)))
                yield pa.record_batch(
                    [batch.column(0).slice(first, len(texts)), pa.array(sizes), *(pa.array(s.view(np.int64)) for s in sums), parts],
                    ["doc_id", "n_shingles", "set_a", "set_b", "parts"],
                )
        release_memory()

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_a long, set_b long, parts array<long>")


def other_prefix(percent: int) -> Column:
    """The first of ``shingles`` in another order of all shingles, as hashes. Linked sets share one of them."""
    hashed = F.array_sort(F.transform("shingles", lambda s: F.xxhash64(s)))
    return F.slice(hashed, F.lit(1), (F.floor(F.size("shingles") * (100 - percent) / 100) + 1).cast("int"))


def sent_whole(ids: DataFrame) -> DataFrame:
    """Stored rows of one or two ids, marked to be sent to all executors while they are few; else to be shuffled."""
    return F.broadcast(ids) if ids.count() <= SENT_ROWS else ids


def meet(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (center, other) with the sizes of both sets, what they share and whether that links them.

    outside is the other's shortest prefix of shingles that the center lacks; changes are all shingles
    that only one of both has, null if they are many.
    """
    length = F.floor(F.size("of_other") * (100 - percent) / 100).cast("int") + 1
    sizes = [F.size("of_center").alias("n_center"), F.size("of_other").alias("n_other"), F.size(F.array_intersect("of_center", "of_other")).alias("shared")]
    only = [F.array_sort(F.array_except("of_other", "of_center")).alias("gained"), F.array_except("of_center", "of_other").alias("lost")]

    def short(shingle: Column) -> Column:
        # Half the size; what these say is confirmed on full sets.
        return F.pmod(shingle, F.lit(1 << 31)).cast("int")

    met = with_sets(pairs, sets).select("center", "other", *sizes, *only, length.alias("length"))
    changes = F.when(F.size("gained") + F.size("lost") <= CHANGES * F.col("length"), F.transform(F.concat("gained", "lost"), short))
    met = met.select("center", "other", "n_center", "n_other", "shared", F.slice("gained", F.lit(1), F.col("length")).alias("outside"), changes.alias("changes"))
    return met.withColumn("linked", (100 + percent) * F.col("shared") >= percent * (F.col("n_center") + F.col("n_other")))


def closer_centers(stars: DataFrame, percent: int) -> DataFrame:
    """(center, closer): for centers with unlinked others, their most similar link.

    Edited copies of one text are closest to the text with the fewest edits, which is the better center.
    """
    likeness = F.col("shared") / (F.col("n_center") + F.col("n_other") - F.col("shared"))
    found = stars.groupBy("center").agg(F.max_by("other", F.struct(likeness, "other")).alias("closer"), F.max("linked").alias("any"), F.min("linked").alias("all"))
    return found.where("any AND NOT all").select("center", "closer")


def open_pairs(stars: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (center, other) of texts of different components that met the same center and may be linked.

    Two such texts share at most the smaller of their parts in the center, and what they share outside
    it. Either that part alone is enough for a link, or they share a shingle of their outside prefixes;
    after the first one in order they can share no more than what is left of either. For texts close to
    the center the changes of both tell exactly what they share, so of many edited copies only links remain.
    """
    of = labels.select("node", "component")
    met = stars.join(of.select(F.col("node").alias("other"), F.col("component").alias("own")), "other", "left")
    met = met.join(of.select(F.col("node").alias("center"), F.col("component").alias("main")), "center", "left")
    met = met.select("center", "other", "n_other", "shared", "outside", "changes", F.coalesce("own", "other").alias("own"), F.coalesce("main", "center").alias("main"))
    groups = met.groupBy("center").agg(F.count("*").alias("n"), F.max(F.col("own") != F.col("main")).alias("open"), F.min("n_other").alias("least"))
    met = met.join(groups.where("open AND n > 1").select("center", "least"), "center")

    def pairs(rows: DataFrame, keys: list[str], further: Column) -> DataFrame:
        apart = rows.where("own <> main").select(*keys, *[F.col(c).alias(f"y_{c}") for c in rows.columns if c not in keys])
        both = rows.join(apart, keys).where("own <> y_own AND (own = main OR other < y_other)")
        together = F.least("shared", "y_shared") + further
        both = both.where((100 + percent) * together >= percent * (F.col("n_other") + F.col("y_n_other")))
        differing = F.size("changes") + F.size("y_changes") - 2 * F.size(F.array_intersect("changes", "y_changes"))
        known = F.when(F.col("changes").isNotNull() & F.col("y_changes").isNotNull(), (F.col("n_other") + F.col("y_n_other") - differing) / 2)
        both = both.where(F.coalesce((100 + percent) * known >= percent * (F.col("n_other") + F.col("y_n_other")), F.lit(True)))
        return both.select(F.col("other").alias("center"), F.col("y_other").alias("other"))

    left = F.least(F.col("n_other") - F.col("shared") - F.col("place"), F.col("y_n_other") - F.col("y_shared") - F.col("y_place"))
    listed = met.select("center", "other", F.posexplode("outside").alias("place", "shingle"))
    common = listed.groupBy("center", "shingle").agg(F.count("*").alias("n")).where("n > 1").select("center", "shingle")
    # Only now, with the few shingles that another text has too, come the longer columns.
    listed = listed.join(common, ["center", "shingle"]).join(met.drop("outside", "least"), ["center", "other"])
    # Without a shingle outside, only texts that have nearly all of themselves in the center can be linked.
    smallest = F.greatest(F.col("least"), F.col("n_other") * percent / 100)
    inside = met.where((100 + percent) * F.col("shared") >= percent * (F.col("n_other") + smallest)).drop("outside", "least")
    return pairs(listed, ["center", "shingle"], left).union(pairs(inside, ["center"], F.lit(0))).distinct()


def join_similar(documents: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents`` (integer doc_id, text).

    Documents are linked if their sets of ``words``-word shingles share at least ``percent`` % of
    their union; component_id is the smallest doc_id reachable over links. The result is exact: no
    link is missed but by a collision of 48-bit hashes. A text with fewer words than a shingle is one
    shingle; one without words stands alone. Rows with the same doc_id count as one document; a row
    without doc_id joins the component of equal sets or has none. Other columns are left out.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "similarity-join")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    summaries = written(summarise(texts, words, percent), "summaries")
    same_set = ["n_shingles", "set_a", "set_b"]
    whole = summaries.where("n_shingles > 0 AND doc_id IS NOT NULL")
    first = whole.groupBy(*same_set).agg(F.min(F.struct("doc_id", "parts")).alias("first")).select(*same_set, "first.*")
    first = written(first, "distinct")

    # All texts with a part in common are compared with one of them, their center; pairs that this leaves open are
    # found by what they share besides it.
    members = first.select("doc_id", F.explode("parts").alias("bucket")).repartition("bucket")
    members = written(members.join(members.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket"), "members")
    candidates = written(members.select("doc_id").distinct(), "candidates")
    sets = full_sets(texts.join(sent_whole(candidates), "doc_id").dropDuplicates(["doc_id"]), words)
    sets = written(sets.withColumn("prefix", other_prefix(percent)), "sets")
    weight = members.groupBy("doc_id").agg(F.sum("size").alias("met"))
    centers = members.join(weight, "doc_id").groupBy("bucket").agg(F.max_by("doc_id", F.struct("met", -F.col("doc_id"))).alias("center"))
    stars = members.join(centers, "bucket").where("center <> doc_id").select("center", F.col("doc_id").alias("other")).distinct()
    stars = written(meet(sent_whole(written(stars, "stars")), sets, percent), "met")
    closer = written(closer_centers(stars, percent), "closer")
    again = stars.join(closer, "center").select(F.col("closer").alias("center"), F.explode(F.array("other", "center")).alias("other"))
    again = written(again.where("center <> other").distinct(), "again")
    again = written(meet(sent_whole(again), sets, percent), "met-again")
    links = stars.where("linked").select("center", "other").union(again.where("linked").select("center", "other"))
    labels = components(links, "center", "other")

    # The open pairs must share a shingle of their first ones in another order before their sets are compared.
    rest = written(open_pairs(stars.join(closer, "center", "left_anti").unionByName(again), labels, percent), "rest")
    for end in ("center", "other"):
        rest = rest.join(sets.select(F.col("doc_id").alias(end), F.col("prefix").alias(f"of_{end}")), end)
    rest = written(rest.where(F.arrays_overlap("of_center", "of_other")).select("center", "other"), "fewer-rest")
    more = written(compare(sent_whole(rest), sets, percent), "more").where("linked")
    groups = components(labels.select("node", "component").union(more.select("center", "other")), "node", "component") if more.take(1) else labels

    grouped = first.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    grouped = written(grouped.select(*same_set, F.coalesce("component", "doc_id").alias("component_id")), "groups")
    return summaries.join(grouped, same_set, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
