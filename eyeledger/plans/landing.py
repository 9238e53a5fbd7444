"""Preparing the landed tables: a quality check with a quarantine table, and the table of real bookings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.functions import parse_date, parse_timestamp, pct
from eyeledger.operators.clean import known_client, visits
from eyeledger.operators.lookup import with_store_attr
from eyeledger.params import DEFAULTS
from eyeledger.plans.bookings import with_client_kind

# Sale teams that are no stores but valid: the e-shop and the foreign e-shop.
ONLINE_TEAMS = ("eSH", "eKV")


def landing_issues(
    bookings: DataFrame, lines: DataFrame, customers: DataFrame, footfall: DataFrame, stores: DataFrame
) -> dict[str, tuple[DataFrame, dict[str, Column]]]:
    """For each landed table its distinct rows with their number (``copies``), and the issues a row may have."""

    def distinct(table: DataFrame) -> DataFrame:
        return table.groupBy(*table.columns).agg(F.count(F.lit(1)).alias("copies"))

    def with_known_store(table: DataFrame, store: str) -> DataFrame:
        codes = stores.select(F.col("pos_code").alias("_code")).distinct()
        return table.join(codes, F.col(store) == F.col("_code"), "left").withColumn("_known", F.col("_code").isNotNull()).drop("_code")

    def nobody(client: str) -> Column:
        return ~F.coalesce(known_client(client, DEFAULTS.walk_in_client), F.lit(False))

    latest = bookings.groupBy(F.col("event_id").alias("_event")).agg(F.max("exported_at").alias("_latest"))
    events = distinct(bookings)
    events = events.join(latest, F.col("event_id") == F.col("_event"), "left").drop("_event")
    age = F.col("age")
    return {
        "exam_bookings": (
            with_known_store(events, "pos"),
            {
                "superseded": F.col("exported_at") < F.col("_latest"),
                "exam_time": parse_timestamp("exam_datetime").isNull(),
                "store": ~F.col("_known"),
                "client": (F.coalesce("slot_type", F.lit("")) == "") & nobody("client_id"),
            },
        ),
        "order_lines": (
            with_known_store(distinct(lines), "sale_team"),
            {
                "store": ~F.col("_known") & ~F.coalesce(F.col("sale_team").isin(*ONLINE_TEAMS), F.lit(False)),
                "client": nobody("client_unique_id"),
                "price": F.col("product_price_gross_in_pln").isNull(),
            },
        ),
        "customer_profiles": (distinct(customers), {"age": age.isNull() | F.isnan(age) | (age < 10) | (age > 100)}),
        "footfall": (with_known_store(distinct(footfall), "team_name"), {"store": ~F.col("_known"), "entries": F.coalesce("entries", F.lit(-1)) < 0}),
    }


def landing_quality(
    bookings: DataFrame, lines: DataFrame, customers: DataFrame, footfall: DataFrame, stores: DataFrame, quarantine: str
) -> DataFrame:
    """Rows that reports would drop, merge or misread, counted per table and issue.

    They are written to ``quarantine``, a new folder: table_name, issue, row (as JSON) and copies, the
    number of identical failing rows that it stands for. Each landed table is grouped once for all
    its issues, so a row that is repeated very often is one row from there on.
    """
    tables = {"exam_bookings": bookings, "order_lines": lines, "customer_profiles": customers, "footfall": footfall}
    spark, listed = bookings.sparkSession, []
    for name, (rows, issues) in landing_issues(bookings, lines, customers, footfall, stores).items():
        failing = [F.when(F.col("copies") > 1, F.struct(F.lit("repeated").alias("issue"), (F.col("copies") - 1).alias("copies")))]
        failing += [F.when(test, F.struct(F.lit(issue).alias("issue"), "copies")) for issue, test in issues.items()]
        found = rows.select(F.explode(F.array_compact(F.array(*failing))).alias("f"), F.struct(*tables[name].columns).alias("row"))
        found = found.select(F.lit(name).alias("table_name"), "f.issue", F.to_json("row", {"ignoreNullFields": "false"}).alias("row"), "f.copies")
        found.write.mode("append").partitionBy("table_name").parquet(quarantine)
        listed += [(name, issue) for issue in ("repeated", *issues)]
    counted = spark.read.schema("issue string, row string, copies long, table_name string").parquet(quarantine)
    counted = counted.groupBy("table_name", "issue").agg(F.sum("copies").alias("failing"))
    checked = None
    for name, table in tables.items():
        count = table.agg(F.count(F.lit(1)).alias("checked")).select(F.lit(name).alias("table_name"), "checked")
        checked = count if checked is None else checked.unionByName(count)
    every = spark.createDataFrame(listed, "table_name string, issue string")
    return every.join(checked, "table_name").join(counted, ["table_name", "issue"], "left").select(
        "table_name", "issue", "checked", F.coalesce("failing", F.lit(0)).alias("failing"), pct(F.coalesce("failing", F.lit(0)), "checked").alias("failing_pct")
    )


def enrich_bookings(
    bookings: DataFrame, customers: DataFrame, stores: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """All real bookings with store, area, customer kind and lead time, one row each."""
    real = with_client_kind(visits(bookings, exclude=exclude), "client_id", customers)
    real = with_store_attr(real, "pos", stores, "city", "area", "location_type").withColumn("registration_date", parse_date("registration_date"))
    return real.select(
        "event_id",
        "client_id",
        "kind",
        "pos",
        "city",
        "area",
        "location_type",
        "source",
        "status_post",
        "registration_date",
        F.col("exam_ts").alias("exam_datetime"),
        F.datediff("exam_date", "registration_date").alias("lead_time_days"),
        F.year("exam_date").alias("year"),
        "month",
    )


def store_enriched_bookings(enriched: DataFrame, path: str, table: str = "enriched_bookings", buckets: int = 64) -> DataFrame:
    """Write the bookings to ``path`` as ``table``, replacing an earlier one, and read it.

    Rows are dealt to ``buckets`` by client, so joins and groups by client read it without a shuffle.
    """
    spark = enriched.sparkSession
    dealt = enriched.repartition(buckets, "client_id")
    dealt.write.mode("overwrite").bucketBy(buckets, "client_id").sortBy("client_id").option("path", path).format("parquet").saveAsTable(table)
    return spark.table(table)
