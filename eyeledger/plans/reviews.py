"""Store labels and review text: resolving free-text store names, review summaries, complaint topics.

Phone-order exports and scraped reviews name stores by display text
("Galeria Czarna", "Brzozowiec - Park Wolny", "Lunetta Grabin Forum
Grabińskie", upper case variants). Labels are normalised (trimmed,
lower-cased, Polish letters folded) and resolved by an equi-join on
candidate keys against the store directory, so resolution is a hash join
rather than a pairwise text comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.functions import fold_polish, pct
from eyeledger.params import DEFAULTS


def resolve_labels(labels: DataFrame, stores: DataFrame, brand: str = DEFAULTS.brand) -> DataFrame:
    """``(label, pos_code)`` for distinct ``label`` values; NULL when no store matches.

    A label matches a store when, after normalisation, it equals the salon
    name, its text after the last ``' - '`` equals the salon name, or it
    equals ``'<brand> <city> <salon name>'``.
    """
    distinct = labels.select("label").distinct()
    label_keys = distinct.select(
        "label",
        F.explode(
            F.array(
                F.struct(fold_polish("label").alias("key"), F.lit("full").alias("kind")),
                F.struct(fold_polish(F.substring_index("label", " - ", -1)).alias("key"), F.lit("tail").alias("kind")),
            )
        ).alias("k"),
    ).select("label", "k.key", F.col("k.kind").alias("label_kind"))
    store_keys = stores.select(
        "pos_code",
        F.explode(
            F.array(
                F.struct(fold_polish("salon_name").alias("key"), F.lit("salon").alias("kind")),
                F.struct(
                    F.concat_ws(" ", F.lit(brand.lower()), fold_polish("city"), fold_polish("salon_name")).alias("key"),
                    F.lit("branded").alias("kind"),
                ),
            )
        ).alias("k"),
    ).select("pos_code", F.col("k.key").alias("key"), F.col("k.kind").alias("store_kind"))
    matches = (
        label_keys.join(store_keys, "key", "inner")
        .filter(~((F.col("label_kind") == "tail") & (F.col("store_kind") == "branded")))
        .groupBy("label")
        .agg(F.min("pos_code").alias("pos_code"))
    )
    return distinct.join(matches, "label", "left")


def store_label_resolution(
    phone_orders: DataFrame, reviews: DataFrame, stores: DataFrame, brand: str = DEFAULTS.brand
) -> DataFrame:
    """Resolve the store labels of phone-order exports and reviews to store codes."""
    labels = (
        phone_orders.filter(F.col("sale_team").isNotNull())
        .select(F.lit("phone_orders").alias("source"), F.col("sale_team").alias("label"))
        .unionByName(
            reviews.filter(F.col("store").isNotNull()).select(
                F.lit("store_reviews").alias("source"), F.col("store").alias("label")
            )
        )
        .distinct()
    )
    return labels.join(resolve_labels(labels, stores, brand), "label", "left").select("source", "label", "pos_code")


# Relative dates of scraped reviews: optional edit prefix, optional count, unit, 'temu' (ago).
RELATIVE_DATE = r"^(Edytowano: )?((\d+) )?(\S+) temu$"


def approximate_date(relative: str, scraped: str):
    """Scrape date minus the amount in a Polish 'N units ago' text; NULL when the text fits no unit."""
    n = F.coalesce(F.nullif(F.regexp_extract(F.col(relative), RELATIVE_DATE, 3), F.lit("")).try_cast("int"), F.lit(1))
    unit = F.regexp_extract(F.col(relative), RELATIVE_DATE, 4)
    day = F.col(scraped)
    return (
        F.when(unit.startswith("godzin"), day)
        .when(unit.startswith("dzie") | (unit == "dni"), F.date_sub(day, n))
        .when(unit.startswith("tydzie") | unit.startswith("tygodni"), F.date_sub(day, n * 7))
        .when(unit.startswith("miesi"), F.add_months(day, -n))
        .when((unit == "rok") | unit.startswith("lat"), F.add_months(day, -n * 12))
    )


def resolved_reviews(reviews: DataFrame, stores: DataFrame, brand: str = DEFAULTS.brand) -> DataFrame:
    r = reviews.distinct()
    resolved = resolve_labels(r.select(F.col("store").alias("label")), stores, brand).filter(F.col("pos_code").isNotNull())
    return r.join(resolved, r["store"] == resolved["label"], "inner").drop("label").withColumnRenamed("pos_code", "pos")


def review_summary(reviews: DataFrame, stores: DataFrame, brand: str = DEFAULTS.brand) -> DataFrame:
    """Per store and approximate month: review count, rated count, mean stars and share of 1-2 star reviews."""
    r = resolved_reviews(reviews, stores, brand).withColumn("_date", approximate_date("relative_date", "scraped_at"))
    agg = r.filter(F.col("_date").isNotNull()).groupBy("pos", F.trunc("_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("stars").alias("rated"),
        F.avg("stars").alias("avg_stars"),
        F.count(F.when(F.col("stars").isin(1, 2), F.lit(1))).alias("_neg"),
    )
    return agg.select("pos", "month", "reviews", "rated", "avg_stars", pct("_neg", "rated").alias("negative_pct"))


# Complaint topics and the lower-case text fragments that mark them.
COMPLAINT_TOPICS = [
    ("waiting", ("oczekiwani", "tygodniami")),
    ("staff", ("niemił",)),
    ("price", ("drogo", "cena")),
    ("fit", ("źle dobran",)),
    ("cancellation", ("odwołan", "oddzwoni")),
    ("complaint", ("reklamacj",)),
]


def complaint_topics(reviews: DataFrame, stores: DataFrame, brand: str = DEFAULTS.brand, topics=COMPLAINT_TOPICS) -> DataFrame:
    """Share of negative reviews per store that mention each complaint topic."""
    neg = resolved_reviews(reviews, stores, brand).filter(F.col("stars").isin(1, 2) & F.col("text").isNotNull())
    text = F.lower(F.col("text"))
    hits = F.array_compact(
        F.array(
            *[
                F.when(F.exists(F.array(*[F.lit(w) for w in words]), lambda w: text.contains(w)), F.lit(topic))
                for topic, words in topics
            ]
        )
    )
    totals = neg.groupBy("pos").agg(F.count(F.lit(1)).alias("_negative"))
    per_topic = (
        neg.select("pos", F.explode(hits).alias("topic"))
        .groupBy("pos", "topic")
        .agg(F.count(F.lit(1)).alias("reviews"))
    )
    return per_topic.join(totals, "pos").select("pos", "topic", "reviews", pct("reviews", "_negative").alias("share_pct"))
