"""Customer analyses: phone-order linking, lifetime value, retention, customer mix.

Phone orders carry raw phone numbers while bookings carry an MD5 hash of
one of three spellings of the number. Linking hashes every spelling of
every order phone (three rows per order, via ``explode``) and equi-joins
them to the distinct booking client hashes: a shuffle join on a uniformly
distributed key, with no pairwise comparison. Only hashes leave this
module, never phone numbers or names.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import exact_mean, not_blank, pct, safe_div
from eyeledger.functions.people import phone_key, phone_spellings
from eyeledger.operators.clean import current_bookings, domestic_stores, known_client, sale_lines, visits
from eyeledger.operators.measures import change_pct, exact_nearest_rank, share_within, with_totals
from eyeledger.plans.bookings import totals_by_kind, with_client_kind
from eyeledger.plans.marts import demographic_lines
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ------------------------------------------------------------------ phone links


def booking_clients(bookings: DataFrame) -> DataFrame:
    """Distinct identified client hashes of the current bookings."""
    return current_bookings(bookings).filter(known_client("client_id")).select("client_id").distinct()


def phone_booking_links(phone_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """``(order_number, client_id, phone_key)`` for phone orders whose number hashes to a booking client."""
    spelled = (
        phone_orders.filter(F.col("phone").isNotNull())
        .select("order_number", phone_key("phone").alias("phone_key"))
        .distinct()
        .select("order_number", "phone_key", F.explode(phone_spellings("phone_key")).alias("_spelling"))
        .select("order_number", "phone_key", F.md5(F.col("_spelling")).alias("client_id"))
    )
    return spelled.join(booking_clients(bookings), "client_id", "inner").select(
        "order_number", "client_id", "phone_key"
    ).distinct()


def match_rate(
    phone_orders: DataFrame, bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """How many booking client hashes and bookings the phone orders match."""
    links = phone_booking_links(phone_orders, bookings)
    linked_ids = links.select("client_id").distinct().withColumn("_linked", F.lit(True))
    v = visits(bookings, exclude=exclude, keep_null_pos=True).select("client_id")
    flagged = v.join(linked_ids, "client_id", "left")
    counts = flagged.agg(
        _count_if(F.col("_linked")).alias("matched_bookings"), F.count(F.lit(1)).alias("total_bookings")
    )
    hashes = links.agg(F.count_distinct("client_id").alias("matched_hashes"))
    return with_totals(hashes, counts).select(
        "matched_hashes",
        "matched_bookings",
        "total_bookings",
        pct("matched_bookings", "total_bookings").alias("match_pct"),
    )


def _distinct_orders(phone_orders: DataFrame) -> DataFrame:
    return phone_orders.distinct()


def exam_aov_uplift(phone_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """Order value of phone-order clients with an eye exam against those without."""
    linked = phone_booking_links(phone_orders, bookings).select("order_number").distinct().withColumn("_exam", F.lit(True))
    o = _distinct_orders(phone_orders).filter(F.col("revenue").isNotNull()).join(linked, "order_number", "left")
    with_exam = F.coalesce(F.col("_exam"), F.lit(False))
    agg = o.agg(
        exact_mean(F.when(with_exam, F.col("revenue"))).alias("aov_with_exam"),
        exact_mean(F.when(~with_exam, F.col("revenue"))).alias("aov_without_exam"),
        _count_if(with_exam).alias("orders_with_exam"),
        _count_if(~with_exam).alias("orders_without_exam"),
    )
    return agg.select(
        "aov_with_exam",
        "aov_without_exam",
        change_pct("aov_with_exam", "aov_without_exam").alias("uplift_pct"),
        "orders_with_exam",
        "orders_without_exam",
    )


def client_ltv(phone_orders: DataFrame, bookings: DataFrame) -> DataFrame:
    """``(phone_key, ltv)``: revenue of each matched client's distinct linked orders."""
    links = phone_booking_links(phone_orders, bookings).select("phone_key", "order_number").distinct()
    orders = _distinct_orders(phone_orders).select("order_number", "revenue")
    return (
        links.join(orders, "order_number", "inner")
        .groupBy("phone_key")
        .agg(F.coalesce(F.sum("revenue"), F.lit(0)).alias("ltv"))
    )


def customer_ltv(
    phone_orders: DataFrame, bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """Lifetime revenue per matched client: mean, top-decile and top-percentile thresholds, revenue per done exam."""
    ltv = client_ltv(phone_orders, bookings)
    p90 = exact_nearest_rank(ltv, "ltv", 0.9).withColumnRenamed("ltv", "p90")
    p99 = exact_nearest_rank(ltv, "ltv", 0.99).withColumnRenamed("ltv", "p99")
    summary = ltv.agg(
        F.count(F.lit(1)).alias("clients"),
        exact_mean("ltv").alias("mean_ltv"),
        F.sum("ltv").alias("_total"),
    )
    linked_ids = phone_booking_links(phone_orders, bookings).select("client_id").distinct()
    done = (
        visits(bookings, since=DEFAULTS.since, exclude=exclude, keep_null_pos=True)
        .filter(F.col("status_post") == "done")
        .join(linked_ids, "client_id", "left_semi")
        .agg(F.count(F.lit(1)).alias("_done"))
    )
    return with_totals(with_totals(with_totals(summary, p90), p99), done).select(
        "clients",
        "mean_ltv",
        F.col("p90").cast("double").alias("p90_ltv"),
        F.col("p99").cast("double").alias("p99_ltv"),
        safe_div("_total", "_done").alias("revenue_per_done"),
    )


def booking_conversion(
    phone_orders: DataFrame, bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """Per year, share of examined matched clients who also bought by phone order that year."""
    links = phone_booking_links(phone_orders, bookings)
    done = (
        visits(bookings, since=DEFAULTS.since, exclude=exclude, keep_null_pos=True)
        .filter(F.col("status_post") == "done")
        .select("client_id", F.year("exam_ts").alias("year"))
        .distinct()
    )
    examined = done.join(links.select("client_id", "phone_key"), "client_id", "inner").select("phone_key", "year").distinct()
    buyers = (
        links.select("order_number", "phone_key")
        .join(_distinct_orders(phone_orders).select("order_number", "year"), "order_number", "inner")
        .select("phone_key", "year")
        .distinct()
        .withColumn("_bought", F.lit(True))
    )
    return (
        examined.join(buyers, ["phone_key", "year"], "left")
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("examined"), _count_if(F.col("_bought")).alias("bought"))
        .select(F.col("year").cast("int"), "examined", "bought", pct("bought", "examined").alias("conversion_pct"))
    )


def winback_audiences(
    phone_orders: DataFrame,
    bookings: DataFrame,
    as_of: date = DEFAULTS.as_of,
    rates: dict[str, float] | None = None,
    lapsed_months: int = 12,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Sizes and estimated value of three win-back audiences."""
    rates = rates or {"buyers_no_exam": 0.05, "lapsed": 0.10, "cancelled": 0.15}
    links = phone_booking_links(phone_orders, bookings)
    linked_orders = links.select("order_number").distinct()
    orders = _distinct_orders(phone_orders)
    no_exam = (
        orders.filter(F.col("phone").isNotNull())
        .join(linked_orders, "order_number", "left_anti")
        .agg(F.count_distinct(phone_key("phone")).alias("size"))
        .select(F.lit("buyers_no_exam").alias("audience"), "size")
    )
    v = (
        visits(bookings, since=DEFAULTS.since, exclude=exclude, keep_null_pos=True)
        .filter(known_client("client_id") & (F.col("exam_date") <= F.lit(as_of)))
    )
    last = v.groupBy("client_id").agg(
        F.max_by(F.struct("status_post", "exam_date"), F.struct("exam_ts", "event_id")).alias("last")
    )
    cutoff = F.add_months(F.lit(as_of), -lapsed_months)
    states = last.agg(
        _count_if((F.col("last.status_post") == "done") & (F.col("last.exam_date") < cutoff)).alias("lapsed"),
        _count_if(F.col("last.status_post") == "canceled").alias("cancelled"),
    )
    per_state = states.select(
        F.explode(
            F.array(
                F.struct(F.lit("lapsed").alias("audience"), F.col("lapsed").alias("size")),
                F.struct(F.lit("cancelled").alias("audience"), F.col("cancelled").alias("size")),
            )
        ).alias("a")
    ).select("a.*")
    revenue = linked_orders.join(orders, "order_number", "inner").agg(F.sum("revenue").cast("double").alias("_rev"))
    n_visits = v.agg(F.count(F.lit(1)).alias("_visits"))
    rpb = with_totals(revenue, n_visits).select(safe_div("_rev", "_visits").alias("_rpb"))
    rate_col = F.create_map(*[x for k, r in rates.items() for x in (F.lit(k), F.lit(float(r)))])
    return with_totals(no_exam.unionByName(per_state), rpb).select(
        "audience",
        F.col("size").cast("long").alias("size"),
        rate_col[F.col("audience")].alias("rate"),
        (F.col("size") * rate_col[F.col("audience")] * F.col("_rpb")).alias("value"),
    )


# ------------------------------------------------------------------ customer mix


def new_vs_returning(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Monthly visits, revenue and glasses order value by new, returning and unknown customers."""
    v = visits(bookings, since=since, exclude=exclude, keep_null_pos=True)
    vis = totals_by_kind(v, "client_id", customers, ["month"], {"bookings": F.count(F.lit(1))})
    s = sale_lines(lines, since=since, exclude_teams=exclude_teams, keep_null_team=True)
    glasses = F.col("is_glasses") == 1
    sal = totals_by_kind(
        s,
        "client_unique_id",
        customers,
        ["month"],
        {
            "revenue": F.sum(PRICE),
            "_g_rev": F.sum(F.when(glasses, F.col(PRICE))),
            "_g_lines": _count_if(glasses),
        },
    )
    both = (
        vis.unionByName(sal, allowMissingColumns=True)
        .groupBy("month", "kind")
        .agg(
            F.coalesce(F.sum("bookings"), F.lit(0)).cast("long").alias("bookings"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.sum("_g_rev").alias("_g_rev"),
            F.coalesce(F.sum("_g_lines"), F.lit(0)).alias("_g_lines"),
        )
    )
    by_month = Window.partitionBy("month")
    return both.select(
        "month",
        "kind",
        "bookings",
        "revenue",
        safe_div(F.col("_g_rev").cast("double"), "_g_lines").alias("aov"),
        pct("bookings", F.sum("bookings").over(by_month)).alias("bookings_share_pct"),
        pct(F.col("revenue"), F.sum("revenue").over(by_month)).alias("revenue_share_pct"),
    )


def demographic_shift(
    lines: DataFrame,
    customers: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Yearly age and sex mix of glasses buyers, its shift, order value per band, women aged 25-44."""
    j = demographic_lines(lines, customers, since, exclude_teams).withColumn("year", F.year("order_date"))
    groups = j.groupBy("year", "age_group", "sex").agg(
        F.count_distinct("order_number").alias("orders"), F.sum(PRICE).alias("_revenue")
    )
    women = (F.col("sex") == "female") & F.col("age").between(25, 44)
    years = j.groupBy("year").agg(
        F.count_distinct("order_number").alias("_year_orders"),
        F.count_distinct(F.when(women, F.col("order_number"))).alias("_women"),
    )
    shares = groups.join(years, "year", "inner").withColumn("share_pct", pct("orders", "_year_orders"))
    prior = shares.select(
        (F.col("year") + 1).alias("year"), "age_group", "sex", F.col("share_pct").alias("_prior_share")
    )
    return shares.join(prior, ["year", "age_group", "sex"], "left").select(
        F.col("year").cast("int"),
        "age_group",
        "sex",
        "orders",
        "share_pct",
        (F.col("share_pct") - F.col("_prior_share")).alias("shift_pts"),
        safe_div(F.col("_revenue").cast("double"), "orders").alias("aov"),
        pct("_women", "_year_orders").alias("women_25_44_pct"),
    )


def customer_retention(lines: DataFrame, walk_in: str = DEFAULTS.walk_in_client) -> DataFrame:
    """Share of new buyers, by year of first order, who came back with a later order."""
    per_client = (
        lines.filter(known_client("client_unique_id", walk_in))
        .groupBy("client_unique_id")
        .agg(F.min("order_date").alias("first_date"), F.max("order_date").alias("last_date"))
    )
    return (
        per_client.groupBy(F.year("first_date").cast("int").alias("first_year"))
        .agg(
            F.count(F.lit(1)).alias("new_clients"),
            _count_if(F.col("last_date") > F.col("first_date")).alias("returned_clients"),
        )
        .withColumn("retention_pct", pct("returned_clients", "new_clients"))
    )


# Lifetime order-count buckets: label, lowest count, highest count (None = open-ended).
ORDER_BUCKETS = [("1", 1, 1), ("2", 2, 2), ("3", 3, 3), ("4-5", 4, 5), ("6+", 6, None)]


def order_frequency(customers: DataFrame) -> DataFrame:
    """Distribution of customers' lifetime order counts per home city."""
    n = F.when(F.col("orders").rlike(r"^[0-9]+$"), F.col("orders").try_cast("long"))
    bucket = None
    for label, lo, hi in ORDER_BUCKETS:
        cond = n >= lo if hi is None else n.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    c = customers.filter(not_blank("city")).withColumn("bucket", bucket).filter(F.col("bucket").isNotNull())
    agg = c.groupBy("city", "bucket").agg(F.count(F.lit(1)).alias("customers"))
    return agg.withColumn("share_pct", share_within("customers", "city"))


# ------------------------------------------------------------------ daily tables


def store_visit_counts(v: DataFrame, period: Column, customers: DataFrame, stores: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Visits, outcomes and customer kinds per ``period`` and store of the directory."""
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"), "area")
    kinded = with_client_kind(v.join(dim, "pos", "inner"), "client_id", customers)
    return kinded.groupBy(period, "pos", "area").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_if(F.col("status_post") == "done").alias("done"),
        _count_if(F.col("status_post") == "canceled").alias("canceled"),
        _count_if(F.col("kind") == "new").alias("new_bookings"),
        _count_if(F.col("kind") == "returning").alias("returning_bookings"),
        _count_if(F.col("kind") == "unknown").alias("unknown_bookings"),
    )


def store_sales(s: DataFrame, period: Column, stores: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Revenue, distinct orders and glasses lines per ``period`` and store of the directory."""
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("sale_team"), "area")
    return (
        s.join(dim, "sale_team", "inner")
        .groupBy(period, "sale_team", "area")
        .agg(
            F.coalesce(F.sum(PRICE), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.count_distinct("order_number").alias("orders"),
            _count_if(F.col("is_glasses") == 1).alias("glasses_lines"),
        )
    )


def daily_events(
    bookings: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    days: int = 90,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Daily visits per store for the last ``days`` days and all booked future days."""
    v = visits(bookings, since=as_of - timedelta(days=days), exclude=exclude, keep_null_pos=False)
    return store_visit_counts(v, F.col("exam_date").alias("day"), customers, stores, exclude)


def daily_sales(
    lines: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    days: int = 90,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Daily revenue, orders and glasses lines per store for the last ``days`` days."""
    s = sale_lines(lines, since=as_of - timedelta(days=days))
    return store_sales(s, F.col("order_date").alias("day"), stores, exclude)


def weekly_drilldown(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    days: int = 90,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Weekly visits and sales per store for all time before the daily tables begin; weeks start on Monday."""
    until = as_of - timedelta(days=days)
    v = visits(bookings, until=until, exclude=exclude, keep_null_pos=False)
    seen = store_visit_counts(v, F.trunc("exam_date", "week").alias("week"), customers, stores, exclude)
    sold = store_sales(sale_lines(lines, until=until), F.trunc("order_date", "week").alias("week"), stores, exclude)
    counts = [c for c in (*seen.columns, *sold.columns) if c not in ("week", "pos", "sale_team", "area")]
    both = seen.unionByName(sold.withColumnRenamed("sale_team", "pos"), allowMissingColumns=True)
    return both.groupBy("week", "pos", "area").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(28,2)" if c == "revenue" else "long").alias(c) for c in counts]
    )


def age_city_matrix(
    lines: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Glasses revenue per market area and age band, its share of the area, order count and order value."""
    from eyeledger.functions import cents, div_half_even
    from eyeledger.plans.marts import sales_demographics

    rows = sales_demographics(lines, customers, stores, since, exclude_teams)
    areas = stores.select(F.col("pos_code").alias("pos"), "area")
    cells = rows.join(areas, "pos", "inner").groupBy("area", "age_group").agg(
        F.sum("total_revenue").alias("revenue"), F.sum("orders").alias("orders")
    )
    area_total = F.sum("revenue").over(Window.partitionBy("area"))
    return cells.select(
        "area",
        "age_group",
        F.col("revenue").cast("decimal(28,2)").alias("revenue"),
        F.coalesce(div_half_even(cents("revenue") * 100, cents(area_total), 1), F.lit(0.0)).alias("pct_of_area"),
        F.col("orders").cast("long").alias("orders"),
        div_half_even(cents("revenue"), "orders", 2, num_places=2).alias("aov"),
    )
