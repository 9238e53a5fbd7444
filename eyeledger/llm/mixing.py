"""Mixture of sources with a word budget for each source.

Within a source, documents stand in the order of a hash of their id. The budget is met by whole
passes over the source and a last pass that stops at the exact word.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.llm.ranges import hash_range
from eyeledger.session import run_folder

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Target size of every source from ``sizes`` (source, source_size).

    Sources in code point order, null last, take ``weights`` in turn and share the total size by
    weight. No source gets over ``most`` times its size; what it can't use goes to the others by
    weight. Sources are filled in the order in which they reach that limit: with a rising share
    per unit of weight, one is full once the share exceeds its limit divided by its weight.
    """
    order = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.get(F.lit(list(weights)), (F.row_number().over(order) - 1) % len(weights))
    limited = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    filling = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    later = filling.rowsBetween(0, Window.unboundedFollowing)
    everything = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))
    shared = limited.withColumn("share", left / F.sum("weight").over(later))
    # The first source that stays below its limit sets the share of all later ones.
    open_share = F.first(F.when(F.col("share") * F.col("weight") <= F.col("limit"), F.col("share")), True).over(everything)
    target = F.least(F.col("limit").cast("double"), open_share * F.col("weight"))
    return shared.select("source", "source_size", F.coalesce(target, F.lit(0.0)).alias("target"))


def cuts(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Where the budget of every source ends, from ``sized`` (source, text, _source, _order).

    One row a source: source_size, target, _passes (over the whole source), and for the last pass the
    order value at which it ends (_cut), the words with that value (_at_cut) and how many of them it
    takes (_inside). The order values are cut into about as many equal ranges as each holds rows.
    Sums of ranges lead to the range with the end; only its rows are summed one by one.
    """
    spark, sized = sized.sparkSession, sized.select("source", "text", "_source", "_order")
    folder = run_folder(spark, "mixture")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def end(sums: DataFrame, step: str) -> DataFrame:
        """The row of each source in whose words ``rest``, counted from the first row on, ends."""
        earlier = Window.partitionBy("_source").orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
        placed = sums.withColumn("_before", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
        inside = F.col("rest") - F.col("_before")
        return placed.withColumn("rest", inside).where((F.col("rest") >= 0) & (F.col("rest") < F.col("words"))).drop("_before")

    part = hash_range(F.col("_order"), math.ceil(math.log2(max(2, sized.count())) / 2))
    words = F.sum(word_count(F.col("text"))).alias("words")
    parts = written(sized.groupBy("source", "_source", part.alias("_part")).agg(words), "parts")

    wanted = targets(parts.groupBy("source").agg(F.sum("words").alias("source_size")), weights, most)
    whole = F.when(F.col("source_size") > 0, F.floor(F.round("target") / F.col("source_size"))).otherwise(0)
    wanted = wanted.withColumn("_passes", whole).withColumn("rest", F.round("target").cast("long") - F.col("_passes") * F.col("source_size"))
    wanted = written(wanted.select(source_key().alias("_source"), "source_size", "target", "_passes", "rest"), "targets")

    last = written(end(parts.join(wanted.select("_source", "rest"), "_source"), "_part").select("_source", "_part", "rest"), "ranges")
    rows = sized.withColumn("_part", part).join(last, ["_source", "_part"]).groupBy("_source", "_order", "rest").agg(words)
    ends = end(rows, "_order").select("_source", F.col("_order").alias("_cut"), F.col("words").alias("_at_cut"), F.col("rest").alias("_inside"))
    return written(wanted.drop("rest").join(ends, "_source", "left"), "cuts")


def source_key() -> Column:
    """A key that tells a null source from all others, so that equal keys can be joined."""
    return F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))


def mix(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """Add to each of ``documents`` (doc_id, text, source) the words that the mixture takes from it.

    New columns: size (words), source_size, target (of the source, in words) and taken, which
    counts repeated passes. A source's taken words are its target, rounded. Null and empty texts
    have size 0; a null source is a source. Columns with these names are replaced. The hash of a
    doc_id and ``seed`` sets the order, so a rerun takes the same words. Rows with the same doc_id
    stand together; if a budget ends there, each gives an equal share of its words, rounded down.
    Texts are never shuffled: each row is compared with the place where its source's budget ends.
    """
    keyed = documents.drop("size", "source_size", "target", "taken").withColumns({"_source": source_key(), "_order": F.xxhash64("doc_id", F.lit(seed))})
    placed = keyed.withColumn("size", word_count(F.col("text"))).join(cuts(keyed, weights, most), "_source")
    last = F.when(F.col("_order") < F.col("_cut"), F.col("size")).when(F.col("_order") == F.col("_cut"), F.expr("size * _inside div _at_cut"))
    taken = F.col("_passes") * F.col("size") + F.coalesce(last, F.lit(0))
    return placed.withColumn("taken", taken).drop("_source", "_order", "_passes", "_cut", "_at_cut", "_inside")


def mixed_documents(documents: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3, seed: int = 0) -> DataFrame:
    """The mixture itself: each document as often as :func:`mix` takes it, with the columns of ``documents``.

    The document at which a source's budget ends is cut behind its last word taken, and n_chars, if
    there is such a column, follows. Documents of which nothing is taken are left out.
    """
    taken = mix(documents, weights, most, seed).where("taken > 0")
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    part = (F.col("taken") % F.col("size")).cast("int")
    copies = F.concat(F.array_repeat(F.lit(0), whole), F.when(part > 0, F.array(part)).otherwise(F.array().cast("array<int>")))
    # Each word with the blanks before it, so that a cut text keeps its lines.
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.col("_cut") > 0, F.array_join(F.slice(words, F.lit(1), F.greatest("_cut", F.lit(0))), "")).otherwise(F.col("text"))
    rows = taken.withColumn("_cut", F.explode(copies)).withColumn("text", cut)
    if "n_chars" in documents.columns:
        rows = rows.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return rows.select(documents.columns)
