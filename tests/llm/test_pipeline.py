"""The corpus pipeline: which documents stay, and that columns survive; some texts are made up for the test."""

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, known_languages, run
from eyeledger.llm.archives import read_archives, write_archives
from eyeledger.session import run_folder


def test_short_texts_of_a_known_language_stay(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL AND text IS NOT NULL")
    short = docs.where("doc_id % 3 = 0").withColumn("text", F.array_join(F.slice(F.split("text", " "), 1, 4), " ")).where("text RLIKE '[a-z]{4}'")
    kept = known_languages(spark, docs.where("doc_id % 3 > 0").union(short), sf001).where("doc_id % 3 = 0")
    assert kept.count() >= 0.99 * short.count()


def test_clashing_columns_keep_their_values(spark, sf0001):
    names = ["size", "score", "n_words", "lang_pred", "kept", "a.b"]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.columns == docs.columns, name
        wrong = found.where(" OR ".join(f"NOT `{n}` <=> concat('{n}', doc_id)" for n in names))
        assert found.count() > 0 and wrong.count() == 0, name


def test_run_packs_the_documents_that_stay(spark, sf0001):
    packed = run(spark, sf0001)
    assert packed.count() > 0 and packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 1024").count() == 0


def test_small_archives_are_read_by_several_tasks(spark):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(200)], "page_id long, url string, html string").repartition(20)
    files = write_archives(pages, run_folder(spark, "test-archives")).select("path")
    if files.count() < 5:
        pytest.skip("pages were written to few archives")
    records = read_archives(spark, files).withColumn("task", F.spark_partition_id())
    assert records.count() == 200 and records.select("task").distinct().count() > 1
