"""One function per corpus job: it reads the tables below a folder and returns the full result.

Tokenizer files are in the folder that the environment variable TOKENIZER_DIR names on every machine.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eyeledger.llm.archives import read_archives, write_archives
from eyeledger.llm.fingerprints import compare_with_edits, count_similar
from eyeledger.llm.language import fit, identify
from eyeledger.llm.mixing import mix
from eyeledger.llm.near_duplicates import group_near_duplicates
from eyeledger.llm.packing import pack
from eyeledger.llm.quality import judge
from eyeledger.llm.sharding import shard_rows
from eyeledger.llm.similarity_join import join_similar
from eyeledger.llm.token_counts import count_tokens
from eyeledger.llm.token_files import read_token_files, write_token_files
from eyeledger.session import run_folder


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token ids cut into pieces and packed into sequences of 1024 tokens."""
    pieces = pack(documents(spark, folder), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_file("piece_bpe_32k.model"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document among 16 equal ones, and among 17."""
    text = F.coalesce("text", F.lit(""))
    rows = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law")
    )
    return shard_rows(rows, "doc_id", [1.0] * 16).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token files and read back: place, length and checksum of each."""
    files = write_token_files(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), run_folder(spark, "token-files"))
    return read_token_files(spark, files)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mixture of sources takes from every document."""
    rows = documents(spark, folder).select("doc_id", "text", "source")
    return mix(rows).select("doc_id", "size", "source_size", "target", "taken")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Text rules and likeness to trusted texts for every document."""
    good = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1")
    judged = judge(documents(spark, folder).select("doc_id", "text"), good)
    rules = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "likelihood_ratio")
    return judged.select("doc_id", *rules)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a third of the documents is never learned from."""
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    rows = documents(spark, folder).withColumn("held_out", F.coalesce(fold == 1, F.lit(False)))
    model = fit(rows.where(~F.col("held_out")))
    return identify(rows.select("doc_id", "held_out", "text"), model).select("doc_id", "held_out", "lang_pred", "score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, by two-word shingles."""
    return group_near_duplicates(documents(spark, folder), words=2)


def similar_document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every document whose three-word shingles agree to 90 % with another's."""
    return join_similar(documents(spark, folder), words=3, percent=90)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives and read back: length, digest and kind of every record."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    id_type = pages.schema["page_id"].dataType
    records = read_archives(spark, write_archives(pages, run_folder(spark, "archives"))).where("is_last")
    return records.select(
        F.col("page_id").try_cast(id_type).alias("page_id"),
        F.col("bytes_so_far").alias("payload_bytes"),
        F.col("digest_so_far").alias("payload_digest"),
        "record_type",
        F.col("refers_to").try_cast(id_type).alias("refers_to"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of a copy edited with text of the next one.

    For every twentieth doc_id, n_similar counts the other documents with a like fingerprint.
    """
    out = run_folder(spark, "fingerprints")
    compared = compare_with_edits(documents(spark, folder))
    compared.write.option("compression", "zstd").parquet(f"{out}/documents")
    stored = spark.read.schema(compared.schema).parquet(f"{out}/documents")
    return count_similar(stored, "doc_id % 20 = 0", f"{out}/prints")
