"""Reporting marts: the store-by-period tables the dashboards read.

Each mart is one lazy plan: pruned scan, filters pushed to Parquet, a
single partial/final aggregation on the reporting grain, and a broadcast
lookup of the store city. Measures that the old SQL expressed with
``FILTER`` clauses are conditional aggregates inside the same ``agg``, so
every mart reads its fact table once.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.functions import (
    age_group,
    cents,
    div_half_even,
    div_half_up,
    exact_mean,
    month_start,
    not_blank,
    quarter_start,
    round_half_up,
)
from eyeledger.operators.clean import DISTINCT_MARK, known_client, sale_lines, visits
from eyeledger.operators.lookup import with_city
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"

# Booking outcomes and channels counted by the monthly visit mart.
STATUSES = ("done", "canceled", "absent")
SOURCES = ("website", "showroom", "helpline", "docplanner")

# Lens offers, product categories and lens indexes of the monthly sales mart.
OFFERS = {"blue_block": "Blue Block", "relax": "Relax", "classic": "Classic", "sun": "Sun"}
CATEGORIES = {"zerowki": "Zerówki", "korekcja": "Korekcja", "progresywne": "Progresywne"}
INDEX_STANDARD = "1.5"
INDEX_MID = "1.6"
INDEX_PREMIUM = ("1.67", "1.74")

CUSTOMER_NEW = "NOWY"
CUSTOMER_RETURNING = "STARY"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _sum_if(cond: Column, value: Column) -> Column:
    # No otherwise(): a filtered sum over no rows stays NULL.
    return F.sum(F.when(cond, value))


def events_monthly(
    bookings: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Monthly exam visits per store: outcomes, booking channels, done and cancel rates.

    NULL store codes stay as their own group, as in the source report.
    """
    v = visits(bookings, since=since, exclude=exclude, keep_null_pos=True)
    agg = v.groupBy("pos", "month").agg(
        F.count(F.lit(1)).alias("total"),
        *[_count_if(F.col("status_post") == s).alias(s) for s in STATUSES],
        *[_count_if(F.col("source") == s).alias(f"source_{s}") for s in SOURCES],
    )
    return with_city(agg, "pos", stores).select(
        "pos",
        "city",
        "month",
        "total",
        *STATUSES,
        *[f"source_{s}" for s in SOURCES],
        div_half_even("done", "total", 4).alias("done_rate"),
        div_half_even("canceled", "total", 4).alias("cancel_rate"),
    )


def money(c: str) -> Column:
    """A summed amount in the reports' money type."""
    return F.col(c).cast("decimal(28,2)").alias(c)


def sales_monthly(
    lines: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Monthly sales per sale team: revenue by offer and category, lens mix, glasses line value."""
    s = sale_lines(lines, since=since, exclude_teams=exclude_teams, keep_null_team=True)
    price = F.col(PRICE)
    glasses = F.col("is_glasses") == 1
    construction = F.col("product_construction")
    index = F.col("product_index")
    agg = s.groupBy("sale_team", "month").agg(
        F.count(F.lit(1)).alias("order_lines"),
        F.count_distinct("order_number").alias("unique_orders"),
        F.sum(price).alias("revenue_gross"),
        _count_if(glasses).alias("glasses_lines"),
        _sum_if(glasses, price).alias("glasses_revenue"),
        *[_sum_if(glasses & (F.col("product_offer") == v), price).alias(f"{k}_revenue") for k, v in OFFERS.items()],
        *[_sum_if(F.col("product_category") == v, price).alias(f"{k}_revenue") for k, v in CATEGORIES.items()],
        _count_if(glasses & (construction == "Asfera")).alias("asfera_count"),
        _count_if(glasses & (construction == "Sfera")).alias("sfera_count"),
        _sum_if(glasses & (construction == "Asfera"), price).alias("asfera_revenue"),
        _count_if(glasses & (index == INDEX_STANDARD)).alias("index_15_count"),
        _count_if(glasses & (index == INDEX_MID)).alias("index_16_count"),
        _count_if(glasses & index.isin(*INDEX_PREMIUM)).alias("index_premium_count"),
    )
    aov = F.when(
        F.col("glasses_lines") > 0,
        div_half_even(cents("glasses_revenue"), "glasses_lines", 2, num_places=2),
    ).otherwise(F.lit(0.0))
    return with_city(agg, "sale_team", stores).select(
        "sale_team",
        "city",
        "month",
        "order_lines",
        "unique_orders",
        money("revenue_gross"),
        "glasses_lines",
        money("glasses_revenue"),
        aov.alias("avg_order_value"),
        *[money(f"{k}_revenue") for k in OFFERS],
        *[money(f"{k}_revenue") for k in CATEGORIES],
        "asfera_count",
        "sfera_count",
        money("asfera_revenue"),
        "index_15_count",
        "index_16_count",
        "index_premium_count",
    )


def traffic_monthly(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """Monthly footfall per counter team; no date floor and no exclusions."""
    agg = (
        footfall.distinct()
        .withColumn("month", month_start("visit_date"))
        .groupBy("team_name", "month")
        .agg(
            F.sum("entries").alias("total_entries"),
            F.sum("passing").alias("total_passing"),
            F.count("entries").alias("_readings"),
        )
    )
    return with_city(agg, "team_name", stores).select(
        "team_name",
        "city",
        "month",
        "total_entries",
        "total_passing",
        div_half_up("total_entries", "_readings", 2).alias("avg_hourly_entries"),
    )


def customers_city(customers: DataFrame) -> DataFrame:
    """Customer base per home city: types, mean lifetime value, sex and consent shares, mean age."""
    c = customers.filter(not_blank("city"))
    known_sex = F.col("sex").isin("female", "male")
    agg = c.groupBy("city").agg(
        F.count(F.lit(1)).alias("total_customers"),
        _count_if(F.col("customer_type") == CUSTOMER_NEW).alias("new_customers"),
        _count_if(F.col("customer_type") == CUSTOMER_RETURNING).alias("returning_customers"),
        exact_mean(F.when(F.col("orders_amount") > 0, F.col("orders_amount"))).alias("avg_order_value"),
        _count_if(F.col("sex") == "female").alias("_female"),
        _count_if(F.col("sex") == "male").alias("_male"),
        _count_if(known_sex).alias("_known_sex"),
        F.avg(F.when(F.col("age").between(10, 100), F.col("age"))).alias("_avg_age"),
        _count_if(F.col("consent_marketing_email")).alias("_email"),
        _count_if(F.col("consent_marketing_sms")).alias("_sms"),
    )
    return agg.select(
        "city",
        "total_customers",
        "new_customers",
        "returning_customers",
        "avg_order_value",
        div_half_up(F.col("_female") * 100, "_known_sex", 1).alias("female_pct"),
        div_half_up(F.col("_male") * 100, "_known_sex", 1).alias("male_pct"),
        round_half_up("_avg_age", 1).alias("avg_age"),
        div_half_up(F.col("_email") * 100, "total_customers", 1).alias("consent_email_pct"),
        div_half_up(F.col("_sms") * 100, "total_customers", 1).alias("consent_sms_pct"),
    )


def eligible_customers(customers: DataFrame) -> DataFrame:
    """Customers usable for demographics: age 18-80, sex female or male, with an age band."""
    return (
        customers.filter(F.col("age").between(18, 80) & F.col("sex").isin("female", "male"))
        .select("unique_id", "age", "sex")
        .withColumn("age_group", age_group("age"))
    )


def demographics_temporal(
    bookings: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Visits per store, exam year, age band and sex of the matched customer.

    ``bookings`` counts distinct events, ``done`` counts joined rows, so a
    client id with two eligible profiles doubles its done count.
    """
    v = visits(bookings, since=since, exclude=exclude, keep_null_pos=False).filter(known_client("client_id"))
    joined = v.join(eligible_customers(customers), v["client_id"] == F.col("unique_id"), "inner").filter(
        F.col("age_group").isNotNull()
    )
    agg = joined.groupBy("pos", F.year("exam_ts").alias("year"), "age_group", "sex").agg(
        F.count_distinct("event_id").alias("bookings"),
        _count_if(F.col("status_post") == "done").alias("done"),
    )
    return with_city(agg, "pos", stores).select("pos", "city", "year", "age_group", "sex", "bookings", "done")


def demographic_lines(
    lines: DataFrame,
    customers: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Glasses lines of identified clients joined to their eligible customer profile rows."""
    s = sale_lines(lines, since=since, exclude_teams=exclude_teams, keep_null_team=False).filter(
        (F.col("is_glasses") == 1) & known_client("client_unique_id")
    )
    return s.join(eligible_customers(customers), s["client_unique_id"] == F.col("unique_id"), "inner").filter(
        F.col("age_group").isNotNull()
    )


def sales_demographics(
    lines: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Glasses orders, mean line price and revenue per team, year, age band and sex."""
    joined = demographic_lines(lines, customers, since, exclude_teams)
    agg = joined.groupBy(
        F.col("sale_team").alias("pos"), F.year("order_date").alias("year"), "age_group", "sex"
    ).agg(
        F.count_distinct("order_number").alias("orders"),
        F.count(PRICE).alias("_priced"),
        F.sum(PRICE).alias("_revenue"),
    )
    return with_city(agg, "pos", stores).select(
        "pos",
        "city",
        "year",
        "age_group",
        "sex",
        "orders",
        div_half_even(cents("_revenue"), "_priced", 2, num_places=2).alias("avg_price"),
        F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)").alias("total_revenue"),
    )


def product_trends(
    lines: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
    min_lines: int = 3,
) -> DataFrame:
    """Frame models per store and quarter with at least ``min_lines`` lines (no top-k cut)."""
    s = sale_lines(lines, since=since, exclude_teams=exclude_teams, keep_null_team=False).filter(
        (F.col("is_glasses") == 1) & not_blank("product_name")
    )
    agg = (
        s.groupBy(F.col("sale_team").alias("pos"), quarter_start("order_date").alias("quarter"), "product_name")
        .agg(F.count(F.lit(1)).alias("qty"), F.sum(PRICE).alias("_revenue"), F.count(PRICE).alias("_priced"))
        .filter(F.col("qty") >= min_lines)
    )
    return with_city(agg, "pos", stores).select(
        "pos",
        "city",
        "quarter",
        "product_name",
        "qty",
        F.col("_revenue").cast("decimal(28,2)").alias("revenue"),
        div_half_up(cents("_revenue"), "_priced", 2, num_places=2).cast("decimal(28,2)").alias("avg_price"),
    )


def geo_coverage(customers: DataFrame, min_customers: int = 5) -> DataFrame:
    """Customers per two-character postal prefix and home city, for groups of at least ``min_customers``."""
    return (
        customers.filter(not_blank("zip") & not_blank("city"))
        .groupBy(F.substring("zip", 1, 2).alias("zip_prefix"), "city")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            _count_if(F.col("customer_type") == CUSTOMER_RETURNING).alias("returning_customers"),
            exact_mean(F.when(F.col("orders_amount") > 0, F.col("orders_amount"))).alias("avg_order_value"),
        )
        .filter(F.col("customers") >= min_customers)
    )


# ---------------------------------------------------------------- raw copies


EVENTS_RAW_COLUMNS = (
    "event_id",
    "registration_date",
    "registration_datetime",
    "exam_datetime",
    "source",
    "status_post",
    "source_cancellation",
    "cancellation_datetime",
    "pos",
    "client_id",
    "client_name",
    "prescription_id",
    "remote_examination",
)


def events_raw(
    bookings: DataFrame,
    first_year: int = 2020,
    last_year: int = 2026,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Current, typed booking visits with exam in ``first_year``..``last_year``."""
    from eyeledger.functions import parse_date, parse_timestamp

    v = visits(
        bookings,
        since=date(first_year, 1, 1),
        until=date(last_year + 1, 1, 1),
        exclude=exclude,
        keep_null_pos=False,
    )
    return v.select(
        "event_id",
        parse_date("registration_date").alias("registration_date"),
        parse_timestamp("registration_datetime").alias("registration_datetime"),
        F.col("exam_ts").alias("exam_datetime"),
        "source",
        "status_post",
        "source_cancellation",
        parse_timestamp("cancellation_datetime").alias("cancellation_datetime"),
        "pos",
        "client_id",
        "client_name",
        "prescription_id",
        "remote_examination",
    )


def sales_raw(
    lines: DataFrame,
    first_year: int = 2023,
    last_year: int = 2026,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Distinct order lines of the domestic teams dated ``first_year``..``last_year``, all 27 columns."""
    return sale_lines(
        lines,
        since=date(first_year, 1, 1),
        until=date(last_year + 1, 1, 1),
        exclude_teams=exclude_teams,
        keep_null_team=False,
    ).select(*[c for c in lines.columns if c != DISTINCT_MARK])


def customers_raw(customers: DataFrame) -> DataFrame:
    """Snapshot rows of new and returning customers; other and NULL types are left out."""
    return customers.filter(F.col("customer_type").isin(CUSTOMER_NEW, CUSTOMER_RETURNING))


def city_mapping(stores: DataFrame) -> DataFrame:
    """The store dimension as published to the reports."""
    return stores.select("pos_code", "city", "salon_name", "location_type", "opened_date", "closed_date")
