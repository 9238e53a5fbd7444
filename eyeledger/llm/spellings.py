"""Spelling variants: the words of a corpus that are one edit from a more frequent word.

Two words that differ by one inserted, deleted or replaced character agree in the half before it or
in the half behind it. So each word is listed under its first half and, reversed, under its last. A
list is sorted and scanned once for each of its words: neighbours share prefixes, whose rows of the
edit matrix are kept, and a prefix that is more than one edit away ends the search below it.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.encoders import release_memory, slices
from eyeledger.session import run_folder

# What separates words: all but basic Latin letters and U+00C0 to U+00FF.
BETWEEN_WORDS = "[^A-Za-zÀ-ÿ]+"
LAST_CHARACTER = "\U0010ffff"
HELD_WORDS = 500_000
# A row of the edit matrix without a way to end at one edit.
FAR = (2, 2, 2)
SLICE_BYTES = 8 << 20


def count_words(documents: DataFrame, least_length: int) -> DataFrame:
    """word and n of all words in the texts; A to Z are lower-cased, other letters stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            return pa.record_batch([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for _, texts in slices(pc.fill_null(batch.column(0), ""), SLICE_BYTES):
                words = pc.split_pattern_regex(pc.ascii_lower(texts), BETWEEN_WORDS).flatten().value_counts()
                words = words.filter(pc.greater_equal(pc.utf8_length(words.field("values")), least_length))
                held.update(dict(zip(words.field("values").to_pylist(), words.field("counts").to_pylist(), strict=True)))
                if len(held) > HELD_WORDS:
                    yield out()
                    held.clear()
        yield out()
        release_memory()

    counted = documents.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def next_row(row: tuple[int, int, int], depth: int, character: str, word: str) -> tuple[int, int, int]:
    """The edit matrix's next row, within one column of its diagonal; 2 stands for 2 or more edits.

    A row has the edits that turn the first ``depth`` characters of another text into the first
    ``depth`` - 1, ``depth`` and ``depth`` + 1 of ``word``.
    """
    before, same, after = row
    size = len(word)
    one = two = three = 2
    if depth == 1:
        one = 1
    elif depth <= size + 1:
        one = min(before + (word[depth - 2] != character), same + 1)
    if depth <= size:
        two = min(same + (word[depth - 1] != character), one + 1, after + 1)
        if depth < size:
            three = min(after + (word[depth] != character), two + 1)
    return one if one < 2 else 2, two if two < 2 else 2, three if three < 2 else 2


def one_edit_apart(words: list[str]) -> Iterator[tuple[int, int]]:
    """Places of all pairs of words that are one edit apart, in a sorted list of distinct words."""
    for place, word in enumerate(words):
        rows, before, at = [(2, 0, 1 if word else 2)], "", place + 1
        while at < len(words):
            text = words[at]
            shared = 0
            for a, b in zip(before, text):
                if a != b:
                    break
                shared += 1
            del rows[shared + 1 :]
            row = rows[-1]
            while len(rows) <= len(text) and row != FAR:
                row = next_row(row, len(rows), text[len(rows) - 1], word)
                rows.append(row)
            if row == FAR:
                # So is every text with this prefix.
                at = bisect_left(words, text[: len(rows) - 1] + LAST_CHARACTER, at + 1)
            else:
                last = len(word) - len(text) + 1
                if 0 <= last <= 2 and row[last] == 1:
                    yield place, at
                at += 1
            before = text


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near (words one edit from it), near and near_n (the most frequent of them, then the first).

    A pair whose shorter word has 2h or 2h + 1 characters meets in a list of words with h equal
    ones: at the end only if it doesn't at the start.
    """
    length = F.length("word")
    halves = F.array_distinct(F.array((length / 2).cast("int"), ((length - 1) / 2).cast("int")))
    listed = vocabulary.select("word", "n", F.explode(halves).alias("half")).where("half > 0")
    listed = listed.select("n", "half", F.posexplode(F.array("word", F.reverse("word"))).alias("reversed", "text"))
    listed = listed.withColumn("shared", F.substring("text", F.lit(1), F.col("half")))

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("text")
        half, backwards = rows["half"][0].as_py(), rows["reversed"][0].as_py()
        texts, counts = rows["text"].to_pylist(), rows["n"].to_pylist()
        words = [t[::-1] for t in texts] if backwards else texts
        found: dict[int, list[int]] = {}
        for a, b in one_edit_apart([t[half:] for t in texts]) if len(texts) > 1 else ():
            if min(len(texts[a]), len(texts[b])) // 2 == half and not (backwards and words[a][:half] == words[b][:half]):
                found.setdefault(a, []).append(b)
                found.setdefault(b, []).append(a)
        best = [min(near, key=lambda x: (-counts[x], words[x])) for near in found.values()]
        return pa.table(
            {
                "word": pa.array([words[a] for a in found], pa.string()),
                "n_near": pa.array([len(near) for near in found.values()], pa.int64()),
                "near": pa.array([words[b] for b in best], pa.string()),
                "near_n": pa.array([counts[b] for b in best], pa.int64()),
            }
        )

    pairs = listed.groupBy("half", "reversed", "shared").applyInArrow(run, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select("word", "n_near", "best.near", (-F.col("best.less")).alias("near_n"))


def group_spellings(documents: DataFrame, least_length: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Words of the texts with their likely right spelling.

    Words are runs of Latin letters with ``least_length`` characters that occur ``least_count``
    times. For each: n (occurrences), n_near (words one edit away), form (the most frequent of
    these, ties the first in code-point order, if it occurs ``times`` times as often; else null),
    form_n, and root (the last word reached from form to form; the word itself if it has none). Null
    texts have no words; columns but text play no part.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its variants")
    spark = documents.sparkSession
    folder = run_folder(spark, "spellings")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vocabulary = written(count_words(documents, least_length).where(F.col("n") >= least_count), "vocabulary")
    is_form = F.col("near_n") >= times * F.col("n")
    words = vocabulary.join(near_words(vocabulary), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")
    )
    words = written(words, "words")

    # Each step doubles how far the roots reach. Counts grow along the way, so it ends.
    roots, step = words.where("form IS NOT NULL").select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        roots = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), f"roots-{step}")
        if not roots.where("moved").take(1):
            break
        step += 1
    return words.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
