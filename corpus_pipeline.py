"""From raw documents to packed training sequences.

Each stage works on all documents that the one before kept, and its result is written and read
again before the next. Run it with ``run(spark, folder)``; the folder has the tables documents and
labels, and TOKENIZER_DIR names the folder of tokenizer files on every machine.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyeledger.llm.language import UNKNOWN, fit, identify
from eyeledger.llm.mixing import mixed_documents
from eyeledger.llm.near_duplicates import group_near_duplicates
from eyeledger.llm.packing import pack
from eyeledger.llm.quality import judge
from eyeledger.llm.queries import tokenizer_file
from eyeledger.session import run_folder

# A text that shares nothing with the learned languages scores about 0.5; texts in one of them score more.
# Short texts say less, so less is asked of them.
LEAST_LANGUAGE_SCORE = 0.52
TELLING_BYTES = 50

# Columns that stages read or write; all others travel beside them.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def keep_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A stage that returns the columns it was given, even those named like columns of an operator's own."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        others = [c for c in docs.columns if c not in DOCUMENT]
        if not others:
            return stage(spark, docs, sf_dir)
        own = [c for c in docs.columns if c in DOCUMENT]
        packed = docs.select(*own, F.struct(*[F.col(f"`{c}`").alias(f"c{n}") for n, c in enumerate(others)]).alias("_others"))
        kept = stage(spark, packed, sf_dir).select(*own, *[F.col(f"_others.c{n}").alias(c) for n, c in enumerate(others)])
        return kept.select([f"`{c}`" for c in docs.columns])

    return run


@keep_columns
def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that read like one of the labelled languages."""
    named = identify(docs, fit(docs))
    least = LEAST_LANGUAGE_SCORE * F.least(F.lit(1.0), F.octet_length("text") / TELLING_BYTES)
    return named.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least)).select(docs.columns)


@keep_columns
def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the text rules and read like trusted ones."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return judge(docs, trusted).where("kept").select(docs.columns)


@keep_columns
def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates; rows without doc_id belong to no group."""
    kept = group_near_duplicates(docs).where("kept").select("doc_id").distinct()
    return docs.join(kept, "doc_id").dropDuplicates(["doc_id"]).select(docs.columns).union(docs.where("doc_id IS NULL"))


@keep_columns
def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what the mixture wants, in repeated passes if needed."""
    return mixed_documents(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 1024."""
    return pack(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", known_languages),
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("mixture", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; return the packed sequences."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for step, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{step}")
        docs = spark.read.parquet(f"{folder}/{step}")
    return docs
