"""Analyses per person: bookings, sales and profiles of one phone number are one person.

Booking and sales systems hash a phone number as it was typed, with or without the country code, so
one person may have three client ids. The phone orders hold numbers in clear; each gives the two
other spellings' hashes as aliases of the person. Facts get their person before they are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import pct, safe_div
from eyeledger.functions.people import phone_key, phone_spellings
from eyeledger.operators.clean import known_client, sale_lines, visits
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"
EVERYWHERE = "ALL"


def persons_by_phone(phone_orders: DataFrame) -> DataFrame:
    """``(phone, person_id)``: each nine-digit number of the phone orders and its hash."""
    numbers = phone_orders.select(phone_key("phone").alias("phone")).filter(F.col("phone").rlike(r"^[0-9]{9}$")).distinct()
    return numbers.withColumn("person_id", F.md5("phone"))


def with_person(facts: DataFrame, client: str, phone_orders: DataFrame) -> DataFrame:
    """Facts of known clients with their ``person_id``; rows of nobody (no client id, walk-ins) are left out."""
    other_spellings = F.slice(phone_spellings("phone"), 2, 2)
    aliases = persons_by_phone(phone_orders).select(F.explode(other_spellings).alias("_spelling"), F.col("person_id").alias("_person"))
    aliases = aliases.select(F.md5("_spelling").alias("_alias"), "_person")
    known = facts.filter(known_client(client, DEFAULTS.walk_in_client))
    joined = known.join(aliases, F.col(client) == F.col("_alias"), "left")
    return joined.withColumn("person_id", F.coalesce("_person", client)).drop("_alias", "_person")


def person_figures(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    phone_orders: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """One row per person with a visit, a sale line or a profile; also the stores of the last exam and order."""
    past = F.col("exam_date") <= F.lit(as_of)
    seen = (
        with_person(visits(bookings, exclude=exclude), "client_id", phone_orders)
        .groupBy("person_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_if(F.col("status_post") == "done").alias("done"),
            F.max(F.when(past, F.struct("exam_ts", "event_id", "exam_date", "status_post", "pos"))).alias("last"),
            F.min(F.when(~past, F.col("exam_date"))).alias("next_exam"),
        )
        .select("person_id", "visits", "done", "next_exam", F.struct("last.exam_date", "last.status_post", "last.pos").alias("last"))
    )
    bought = (
        with_person(sale_lines(lines, exclude_teams=exclude_teams), "client_unique_id", phone_orders)
        .groupBy("person_id")
        .agg(
            F.count_distinct("order_number").alias("orders"),
            F.sum(PRICE).alias("revenue"),
            F.max("order_date").alias("last_order"),
            # Of the latest day's stores the first by name.
            F.min_by("sale_team", F.struct(F.datediff(F.lit(as_of), "order_date"), "sale_team")).alias("last_team"),
        )
    )
    consent = [F.bool_and(F.coalesce(f"consent_marketing_{c}", F.lit(False))).alias(f"{c}_ok") for c in ("sms", "email")]
    known = (
        with_person(customers, "unique_id", phone_orders)
        .groupBy("person_id")
        .agg(F.when(F.bool_or(F.col("customer_type") == "NOWY"), "new").otherwise("returning").alias("kind"), *consent)
    )
    parts = seen.unionByName(bought, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    # Each person has at most one row in each part.
    one = parts.groupBy("person_id").agg(*[F.any_value(c, ignoreNulls=True).alias(c) for c in parts.columns if c != "person_id"])
    return one.select(
        "person_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("visits", "done")],
        F.col("last.exam_date").alias("last_exam"),
        F.col("last.status_post").alias("last_status"),
        "next_exam",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        "last_order",
        F.coalesce("kind", F.lit("unknown")).alias("kind"),
        *[F.coalesce(c, F.lit(False)).alias(c) for c in ("sms_ok", "email_ok")],
        F.col("last.pos").alias("last_pos"),
        "last_team",
    )


def client_360(
    bookings: DataFrame, lines: DataFrame, customers: DataFrame, phone_orders: DataFrame, as_of: date = DEFAULTS.as_of
) -> DataFrame:
    """Every person's exams, orders, kind and consent: the base for win-back and rebooking lists."""
    return person_figures(bookings, lines, customers, phone_orders, as_of).drop("last_pos", "last_team")


def winback_contacts(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    phone_orders: DataFrame,
    as_of: date = DEFAULTS.as_of,
    lapsed_months: int = 12,
) -> DataFrame:
    """Persons to write to: consent to texts, no exam booked ahead, and a reason (the audience)."""
    lapsed = F.col("last_exam") < F.add_months(F.lit(as_of), -lapsed_months)
    audience = (
        F.when(F.col("last_status") == "canceled", "cancelled")
        .when((F.col("last_status") == "done") & lapsed, "lapsed")
        .when((F.col("visits") == 0) & (F.col("orders") > 0), "buyers_no_exam")
    )
    chosen = person_figures(bookings, lines, customers, phone_orders, as_of).withColumn("audience", audience)
    chosen = chosen.filter(F.col("sms_ok") & F.col("next_exam").isNull() & F.col("audience").isNotNull())
    buyer = F.col("audience") == "buyers_no_exam"
    return chosen.join(persons_by_phone(phone_orders), "person_id", "left").select(
        "person_id",
        "audience",
        F.when(buyer, F.col("last_order")).otherwise(F.col("last_exam")).alias("since"),
        F.when(buyer, F.col("last_team")).otherwise(F.col("last_pos")).alias("pos"),
        "phone",
        "orders",
        "revenue",
    )


def exam_to_order(
    bookings: DataFrame,
    lines: DataFrame,
    phone_orders: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Completed exams per store and month, and the glasses orders that followed in the same year.

    An order belongs to the person's latest exam up to its day. Exams and orders are first reduced to
    one row per person and day; the exam is then carried forward over at most 366 rows, however many
    exams or orders a person has. Nothing is paired.
    """
    exams = with_person(visits(bookings, since=since, exclude=exclude).filter("status_post = 'done'"), "client_id", phone_orders)
    glasses = with_person(sale_lines(lines, exclude_teams=exclude_teams).filter("is_glasses = 1"), "client_unique_id", phone_orders)
    orders = glasses.groupBy("person_id", "order_number").agg(F.min("order_date").alias("day"), F.sum(PRICE).alias("value"))

    exam_days = exams.groupBy("person_id", F.col("exam_date").alias("day")).agg(F.max(F.struct("exam_ts", "event_id", "pos")).alias("exam"))
    order_days = orders.groupBy("person_id", "day").agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"))
    days = exam_days.unionByName(order_days, allowMissingColumns=True).groupBy("person_id", "day")
    days = days.agg(*[F.any_value(c, ignoreNulls=True).alias(c) for c in ("exam", "orders", "value")])
    so_far = Window.partitionBy("person_id", F.year("day")).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    followed = days.withColumn("exam", F.last("exam", ignorenulls=True).over(so_far)).filter("orders > 0 AND exam IS NOT NULL")
    per_exam = followed.groupBy("exam.event_id", "exam.pos", F.to_date("exam.exam_ts").alias("exam_date")).agg(
        F.sum("orders").alias("orders"), F.sum("value").alias("revenue"), F.min("day").alias("first")
    )
    bought = per_exam.groupBy("pos", F.trunc("exam_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("bought"),
        F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.sum(F.datediff("first", "exam_date")).alias("days"),
    )
    done = exams.groupBy("pos", "month").agg(F.count(F.lit(1)).alias("done"))
    measures = ("done", "bought", "orders", "revenue", "days")
    both = done.unionByName(bought, allowMissingColumns=True).groupBy("pos", "month").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    return both.select(
        "pos",
        "month",
        "done",
        "bought",
        pct("bought", "done").alias("conversion_pct"),
        "orders",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        safe_div("revenue", "done").alias("revenue_per_done"),
        safe_div("days", "bought").alias("mean_days"),
    )


def key_overlap(
    bookings: DataFrame,
    lines: DataFrame,
    phone_orders: DataFrame,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
    log_entries: int = 15,
) -> DataFrame:
    """About how many persons book at one store and buy at another, for all pairs of stores.

    Each store's persons become one Theta sketch of fixed size; pairs of stores are then formed from
    the sketches, of which there are as many as stores. With 2 ** 15 entries counts are within 2 %.
    """

    def sketches(facts: DataFrame, store: str) -> DataFrame:
        each = facts.filter(F.col(store).isNotNull()).groupBy(store).agg(F.theta_sketch_agg("person_id", log_entries).alias(f"in_{store}"))
        together = each.agg(F.theta_union_agg(f"in_{store}", log_entries).alias(f"in_{store}"), F.count(F.lit(1)).alias("stores"))
        return each.unionByName(together.filter("stores > 0").select(F.lit(EVERYWHERE).alias(store), f"in_{store}"))

    booked = sketches(with_person(visits(bookings, exclude=exclude), "client_id", phone_orders), "pos")
    bought = sketches(with_person(sale_lines(lines, exclude_teams=exclude_teams), "client_unique_id", phone_orders), "sale_team")
    return booked.crossJoin(bought).select(
        "pos",
        "sale_team",
        F.theta_sketch_estimate("in_pos").alias("booked"),
        F.theta_sketch_estimate("in_sale_team").alias("bought"),
        F.theta_sketch_estimate(F.theta_intersection("in_pos", "in_sale_team")).alias("common"),
    )
