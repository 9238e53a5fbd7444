"""Language identification with character n-gram kernels.

Two texts are as similar as the share of hashed 1- to 3-grams of characters that they have in
common. A bounded set of labelled texts gives landmarks (Nystroem), on which one ridge regression
a language is fitted. The kernel is a product of presence vectors, so landmarks and regression
weights fold into one matrix, and a batch of texts is scored by one product with it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.llm.encoders import release_memory, slices

BUCKETS = 1 << 15
BLOCK = 128
UNKNOWN = "und"


def presence(texts: list[str]) -> np.ndarray:
    """One row a text: its hashed 1-, 2- and 3-grams as 0 or 1, scaled to length 1."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends, rows = np.cumsum(sizes), np.repeat(np.arange(len(texts)) * BUCKETS, sizes)
    found = np.zeros(len(texts) * BUCKETS, np.float32)
    grams = np.zeros(len(codes), np.uint32)
    for n in range(1, 4):
        # Multiplying by an odd number and keeping high bits spreads n-grams over the buckets.
        grams = (grams[: len(codes) - n + 1] + codes[n - 1 :] + np.uint32(n)) * np.uint32(0x9E3779B1)
        inside = np.ones(len(grams), bool)
        for back in range(1, n):
            cut = ends - back
            inside[cut[(cut >= 0) & (cut < len(grams)) & (cut >= ends - sizes)]] = False
        found[(rows[: len(grams)] + (grams >> np.uint32(17)))[inside]] = 1
    found = found.reshape(len(texts), BUCKETS)
    return found / np.sqrt(np.maximum(found.sum(1, keepdims=True), 1))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Best language and its score from 0 to 1; ``und`` with score 0 for texts without a letter."""
        lettered = pc.fill_null(pc.match_substring_regex(texts, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if self.languages:
            lower = pc.utf8_lower(pc.fill_null(texts, "")).to_pylist()
            for at in range(0, len(lower), BLOCK):
                values = presence(lower[at : at + BLOCK]) @ self.weights
                names[at : at + BLOCK] = np.array(self.languages, object)[values.argmax(1)]
                scores[at : at + BLOCK] = np.clip((values.max(1) + 1) / 2, 0, 1)
        return np.where(lettered, names, UNKNOWN).tolist(), np.where(lettered, scores, 0.0)


def fit(labelled: DataFrame, per_language: int = 500, landmarks: int = 256, ridge: float = 1e-2) -> LanguageModel:
    """Fit on at most ``per_language`` different texts of each language of ``labelled`` (text, lang).

    The texts with the lowest hashes are taken, each once however many copies there are. Rows
    without text or lang are left out.
    """
    order = Window.partitionBy("lang").orderBy("_hash")
    usable = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", "text", F.xxhash64("text").alias("_hash"))
    chosen = usable.select("lang", "_hash").distinct().withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= per_language)
    texts_once = usable.join(F.broadcast(chosen), ["lang", "_hash"]).groupBy("_n", "lang").agg(F.min("text").alias("text"))
    rows = texts_once.orderBy("_n", "lang").collect()
    languages = sorted({r["lang"] for r in rows})
    if not rows:
        return LanguageModel([], np.zeros((BUCKETS, 0), np.float32))
    texts = pc.utf8_lower(pa.array([r["text"] for r in rows], pa.large_string())).to_pylist()
    marks = presence(texts[:landmarks]).astype(np.float64)
    kernel = np.concatenate([presence(texts[at : at + BLOCK]) @ marks.T for at in range(0, len(texts), BLOCK)])
    values, vectors = np.linalg.eigh(kernel[: len(marks)])
    useful = values > 1e-6 * values.max()
    root = vectors[:, useful] / np.sqrt(values[useful])
    mapped = kernel @ root
    wanted = np.where(np.array([r["lang"] for r in rows])[:, None] == np.array(languages), 1.0, -1.0)
    solved = np.linalg.solve(mapped.T @ mapped + ridge * len(texts) * np.eye(mapped.shape[1]) / mapped.shape[1], mapped.T @ wanted)
    return LanguageModel(languages, (marks.T @ (root @ solved)).astype(np.float32))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add lang_pred and score to ``documents`` from their whole ``text`` alone.

    A null text or one without a letter is ``und`` with score 0. Columns with these names are
    replaced; all others are kept as they are.
    """
    kept = documents.drop("lang_pred", "score")
    place = kept.columns.index("text")
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(place)):
                names, scores = shared.value.predict(texts)
                own = batch.slice(first, len(texts))
                yield pa.record_batch([*own.columns, pa.array(names, pa.string()), pa.array(scores)], [*own.schema.names, "lang_pred", "score"])
        release_memory()

    schema = kept.select("*", F.lit("").alias("lang_pred"), F.lit(0.0).alias("score")).schema
    return kept.mapInArrow(run, schema)
