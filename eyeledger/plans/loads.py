"""Loading exported files: typed rows on one side, records that can't be read in a table of their own.

A file is parsed once, with declared types, and landed as Parquet. Later steps read that copy: which
records are broken then can't depend on the columns that a report happens to select.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from eyeledger.functions.dates import date_from_month_name
from eyeledger.functions.people import phone_key
from eyeledger.params import DEFAULTS
from eyeledger.plans.reviews import approximate_date, resolve_labels
from eyeledger.sources.files import BROKEN, read_csv, read_json, with_broken
from eyeledger.sources.schemas import PHONE_ORDERS, STORE_REVIEWS

# A scraped document: a store's name and a list of its reviews.
REVIEW_DOCUMENT = StructType(
    [STORE_REVIEWS["store"], StructField("reviews", ArrayType(StructType([f for f in STORE_REVIEWS.fields if f.name != "store"])))]
)


def land(parsed: DataFrame, folder: str) -> DataFrame:
    """Write parsed records to the new ``folder`` and read them back."""
    parsed.write.parquet(folder)
    return parsed.sparkSession.read.schema(parsed.schema).parquet(folder)


def with_store(rows: DataFrame, label: str, stores: DataFrame) -> DataFrame:
    """Add ``pos``, the code of the store that the text in ``label`` names, NULL if it names none."""
    codes = resolve_labels(rows.select(F.col(label).alias("label")), stores).select(F.col("label").alias("_label"), F.col("pos_code").alias("pos"))
    return rows.join(codes, F.col(label) == F.col("_label"), "left").drop("_label")


def load_reviews(spark: SparkSession, documents: str, stores: DataFrame, folder: str) -> DataFrame:
    """One typed, dated row per distinct review in the JSON documents (one a line) below ``documents``.

    ``folder`` is new and gets two tables: ``landed``, all documents as parsed, and ``broken``, the
    text of those that are no JSON, hold mistyped fields or have no list of reviews.
    """
    parsed = land(read_json(spark, documents, with_broken(REVIEW_DOCUMENT), multi_line=False), f"{folder}/landed")
    fits = F.col(BROKEN).isNull() & F.col("reviews").isNotNull()
    text = F.coalesce(BROKEN, F.to_json(F.struct("store")))
    parsed.filter(~fits).select(text.alias("document")).write.parquet(f"{folder}/broken")
    reviews = parsed.filter(fits).select("store", F.explode("reviews").alias("r")).select("store", "r.*").distinct()
    return with_store(reviews, "store", stores).select(
        "store",
        "pos",
        "author",
        "stars",
        "relative_date",
        F.coalesce(F.startswith("relative_date", F.lit("Edytowano: ")), F.lit(False)).alias("edited"),
        approximate_date("relative_date", "scraped_at").alias("review_date"),
        "text",
        "scraped_at",
    )


def load_phone_orders(spark: SparkSession, files: str, stores: DataFrame, folder: str, exclude=DEFAULTS.excluded_stores) -> DataFrame:
    """One typed row per order in the CSV files below ``files``, without those of excluded stores.

    ``folder`` is new and gets two tables: ``landed``, all lines as parsed, and ``rejected``: lines
    with missing, extra or mistyped fields (reason ``broken``) and orders on no real day (``date``).
    """
    parsed = land(read_csv(spark, files, with_broken(PHONE_ORDERS), multi_line=True), f"{folder}/landed")
    filled = parsed.select(*(F.nullif(f.name, F.lit("")).alias(f.name) if isinstance(f.dataType, StringType) else f.name for f in parsed.schema))
    dated = filled.withColumn("order_date", date_from_month_name("year", "month_name", "day"))
    reason = F.when(F.col(BROKEN).isNotNull(), "broken").when(F.col("order_date").isNull(), "date")
    rejected = dated.withColumn("reason", reason).filter("reason IS NOT NULL")
    rejected.select("reason", "order_number", F.coalesce(BROKEN, F.to_json(F.struct(*PHONE_ORDERS.names))).alias("line")).write.parquet(f"{folder}/rejected")
    orders = dated.filter(F.col(BROKEN).isNull() & F.col("order_date").isNotNull()).drop(BROKEN).distinct()
    orders = with_store(orders, "sale_team", stores).filter(~F.coalesce(F.col("pos").isin(*exclude), F.lit(False)))
    return orders.select(
        "order_number", "order_date", phone_key("phone").alias("phone"), "sale_team", "pos", "revenue", "is_returning", "zip", "city", "sex"
    )
