"""Quality rules: fixed text rules, then how much a text reads like trusted texts.

The second part compares two multinomial distributions over hashed n-grams of characters, one of
trusted documents and one of all documents, by the mean log-likelihood ratio of a text's n-grams.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANK = r"[\x20\x09-\x0D]"
SYMBOL = "[#*$%&|<>]"
# Texts are cut into pieces of this many characters. Each looks two characters further, so that a
# run of three characters starts in exactly one piece and lies wholly within it.
PIECE = 16
PIECES = rf"(?s)(?=(.{{3,{PIECE + 2}}})).{{1,{PIECE}}}"


def in_place() -> Column:
    """Always true, but no plain function of the row, so filters on a column with it stay above its projection.

    Moved below it, they would work out every expression a second time, and arrays that a lambda
    looks up once for each element.
    """
    return F.monotonically_increasing_id() >= 0


def following(values: Column) -> Column:
    """Each element's successor, null for the last one."""
    return F.slice(values, F.lit(2), F.greatest(F.size(values), F.lit(0)))


def add_text_rules(documents: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words and base_failed for ``text``.

    Words are runs without ASCII white space. n_dup_lines counts lines with a word that equal an
    earlier line. n_repeat_words counts words in windows of three words that occur again in the
    text. Texts fail with under 50 words or with over half of them in such windows. A null text
    has no words and fails.
    """
    text = F.coalesce("text", F.lit(""))
    parts, words = F.col("_parts"), F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\x0b\x0c\r")) != "")
    split = documents.withColumn("_parts", F.split(text, BLANK)).withColumn("_words", F.array_remove(parts, ""))
    windows = F.transform(words, lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)))
    hashed = split.withColumn("n_words", F.size(words).cast("long")).withColumn(
        "_windows", F.slice(windows, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
    )
    has_repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    # Columns of their own: what is used several times in one expression is worked out as often.
    placed = hashed.withColumn("_short", F.when(has_repeats, short_hashes(F.col("_windows")))).withColumn(
        "_placed", likely_repeats(F.col("_windows"), F.col("_short"))
    )
    return (
        placed.withColumns(
            {
                "word_chars": (F.length(text) - F.size(parts) + 1).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit(SYMBOL)).cast("long"),
                "_lines": lines,
                "n_repeat_words": F.when(in_place() & (F.size("_placed") > 0), repeated_words(F.col("_placed"))).otherwise(0).cast("long"),
            }
        )
        .withColumn("n_dup_lines", (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"))
        .withColumn("base_failed", (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
        .drop("_parts", "_words", "_windows", "_short", "_placed", "_lines")
    )


def short_hashes(windows: Column) -> Column:
    """Upper half of each window's hash with the window's place as lower half, sorted."""
    upper = F.lit(-1 << 32)
    return F.sort_array(F.transform(windows, lambda h, i: h.bitwiseAND(upper).bitwiseOR(i.cast("long"))))


def likely_repeats(windows: Column, short: Column) -> Column:
    """Sorted (hash, place) of all windows that share the upper half of their hash with another.

    Numbers sort much faster than pairs, and few windows are left to be compared by their whole hash.
    """
    equal = F.zip_with(short, following(short), lambda a, b: F.when(F.shiftright(a, 32) == F.shiftright(b, 32), F.array(a, b)))
    places = F.transform(F.array_distinct(F.flatten(F.filter(equal, lambda p: p.isNotNull()))), lambda v: v.bitwiseAND(F.lit((1 << 32) - 1)).cast("int"))
    return F.sort_array(F.transform(places, lambda i: F.struct(F.get(windows, i).alias("hash"), i.alias("place"))))


def repeated_words(placed: Column) -> Column:
    """Number of words in windows that occur more than once, from sorted (hash, place) of windows."""
    equal = F.zip_with(placed, following(placed), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["place"], b["place"])))
    again = F.flatten(F.filter(equal, lambda p: p.isNotNull()))
    return F.size(F.array_distinct(F.flatten(F.transform(again, lambda p: F.array(p, p + 1, p + 2)))))


def ngrams(documents: DataFrame, **kept: Column) -> DataFrame:
    """A row for each run of three characters of ``text``, blanks and line ends included: ``kept`` and gram."""
    # The filter drops nothing. Spark finishes a projection with a lambda before it explodes the
    # pieces; without one it would work out the kept columns again for each piece.
    pieces = F.filter(F.regexp_extract_all("text", F.lit(PIECES), F.lit(1)), lambda p: p.isNotNull())
    grams = F.array(*[F.substring("_piece", start, 3) for start in range(1, PIECE + 1)])
    cut = documents.select(*[c.alias(name) for name, c in kept.items()], pieces.alias("_pieces"))
    return cut.select(*kept, F.explode_outer("_pieces").alias("_piece")).select(*kept, F.explode(grams).alias("gram")).where(F.char_length("gram") == 3)


def bucket(gram: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(gram), F.lit(buckets)).cast("int")


def fit_ratios(documents: DataFrame, trusted: DataFrame, buckets: int, most_trusted: int, smoothing: float) -> list[float]:
    """Log ratio of each bucket's share among trusted documents to its share among all documents.

    All n-grams of all documents are counted. ``trusted`` (doc_id) is cut to ``most_trusted`` ids
    in the order of their hash. ``smoothing`` n-grams are added to the observed and to the expected
    count of a bucket, so rare n-grams say little.
    """
    chosen = trusted.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    marked = documents.select("doc_id", "text").join(F.broadcast(chosen.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    counts = (
        ngrams(marked, one=F.coalesce("_trusted", F.lit(0)))
        .groupBy(bucket(F.col("gram"), buckets).alias("bucket"))
        .agg(F.count("one").alias("raw"), F.sum("one").alias("target"))
    )
    totals = counts.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"))
    expected = F.col("raw") * F.col("all_target") / F.col("all_raw")
    ratio = F.log((F.col("target") + smoothing) / (expected + smoothing))
    found = {r["bucket"]: r["ratio"] for r in counts.join(F.broadcast(totals)).select("bucket", ratio.alias("ratio")).collect()}
    return [found.get(b, 0.0) for b in range(buckets)]


def judge(
    documents: DataFrame, trusted: DataFrame, threshold: float = -0.2, buckets: int = 1 << 14, most_trusted: int = 20_000, smoothing: float = 20.0
) -> DataFrame:
    """Add the text rules, ``likelihood_ratio`` and ``kept`` to ``documents`` (doc_id, text).

    likelihood_ratio is the mean log ratio of a text's n-grams, whatever its length; 0 without
    n-grams. A document is kept if it passes the text rules and reaches ``threshold``. Without
    trusted documents all ratios are 0. ``trusted`` has the doc_ids of good texts. Columns with the
    names of results are replaced; repeated rows are judged alike; a null doc_id is never trusted.
    """
    ratios = F.lit(np.array(fit_ratios(documents, trusted, buckets, most_trusted, smoothing)))
    # Rows are known by two hashes, so repeated ones share a mean.
    row = {"_row": F.xxhash64("doc_id", "text"), "_crc": F.crc32(F.coalesce("text", F.lit("")))}
    means = ngrams(documents, **row).groupBy(*row).agg(F.avg(F.get(ratios, bucket(F.col("gram"), buckets))).alias("_mean"))
    return (
        add_text_rules(documents)
        .withColumns(row)
        .join(means.hint("shuffle_hash"), [*row], "left")
        .withColumn("likelihood_ratio", F.coalesce("_mean", F.lit(0.0)))
        .withColumn("kept", ~F.col("base_failed") & (F.col("likelihood_ratio") >= threshold) & in_place())
        .drop(*row, "_mean")
    )
