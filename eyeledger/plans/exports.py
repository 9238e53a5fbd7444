"""Hand-offs to front ends: nested JSON documents per city and delimited report files.

Both are written by Spark, one output folder per city, so no report
passes through the driver. A city's document holds month-sorted series;
each series is bounded by the number of months, so building it with
``collect_list`` per city is safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.plans import marketing, marts


def _series(df: DataFrame, name: str, *measures: str) -> DataFrame:
    """``(city, <name>)``: an array of ``struct(month, measures...)`` sorted by month."""
    return df.groupBy("city").agg(F.array_sort(F.collect_list(F.struct("month", *measures))).alias(name))


def city_documents(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    footfall: DataFrame,
    stores: DataFrame,
    ad_regions: DataFrame,
    region_cities: DataFrame,
) -> DataFrame:
    """``(city, document)``: one JSON document per store city with its monthly series and customer profile."""
    ev = marts.events_monthly(bookings, stores).filter(F.col("city").isNotNull())
    ev = ev.groupBy("city", "month").agg(
        F.sum("total").alias("bookings"), F.sum("done").alias("done"), F.sum("canceled").alias("canceled")
    )
    sa = marts.sales_monthly(lines, stores).filter(F.col("city").isNotNull())
    sa = sa.groupBy("city", "month").agg(
        F.sum("revenue_gross").alias("revenue"),
        F.sum("glasses_revenue").alias("glasses_revenue"),
        F.sum("glasses_lines").alias("glasses_lines"),
    )
    tr = marts.traffic_monthly(footfall, stores).filter(F.col("city").isNotNull())
    tr = tr.groupBy("city", "month").agg(F.sum("total_entries").alias("entries"), F.sum("total_passing").alias("passing"))
    ad = marketing.ad_spend_monthly_city(ad_regions, region_cities)
    profile = marts.customers_city(customers)
    profile = profile.select("city", F.struct(*[c for c in profile.columns if c != "city"]).alias("customers"))
    cities = stores.select("city").distinct()
    doc = (
        cities.join(_series(ev, "bookings", "bookings", "done", "canceled"), "city", "left")
        .join(_series(sa, "sales", "revenue", "glasses_revenue", "glasses_lines"), "city", "left")
        .join(_series(tr, "traffic", "entries", "passing"), "city", "left")
        .join(_series(ad, "ad_spend", "meta_spend", "google_spend", "total_spend"), "city", "left")
        .join(profile, "city", "left")
    )
    body = F.struct("city", "bookings", "sales", "traffic", "ad_spend", "customers")
    return doc.select("city", F.to_json(body).alias("document"))


def write_city_documents(documents: DataFrame, path: str) -> None:
    """One JSON file per city folder (``city=<name>``), replacing earlier output."""
    (
        documents.repartition("city")
        .select("city", F.col("document").alias("value"))
        .write.mode("overwrite")
        .partitionBy("city")
        .text(path)
    )


# Display headers of the monthly visit report export.
EVENTS_HEADERS = {
    "pos": "Store",
    "month": "Month",
    "total": "Visits",
    "done": "Done",
    "canceled": "Canceled",
    "absent": "Absent",
    "done_rate": "Done rate",
    "cancel_rate": "Cancel rate",
}


# Polish display headers of the lens mix export.
LENS_MIX_HEADERS = {
    "month": "Miesiąc",
    "attribute": "Cecha soczewki",
    "name": "Nazwa",
    "lines": "Liczba par",
    "share_pct": "Udział %",
    "revenue": "Przychód",
    "avg_price": "Średnia cena",
}


def labelled(df: DataFrame, labels: dict[str, str], keep: tuple[str, ...] = ("city",)) -> DataFrame:
    """The labelled columns under their display headers, plus ``keep`` columns unchanged."""
    return df.select(*keep, *[F.col(c).alias(h) for c, h in labels.items()])


def export_delimited(df: DataFrame, path: str, sep: str = ",", partition_by: str = "city") -> None:
    """Write a report as delimited text with a header row, one folder per ``partition_by`` value."""
    (
        df.repartition(partition_by)
        .write.mode("overwrite")
        .partitionBy(partition_by)
        .option("header", True)
        .option("sep", sep)
        .csv(path)
    )
