"""Booking, capacity and store-performance analyses.

All of them start from the current real visits (see
:func:`eyeledger.operators.clean.visits`), aggregate to store x period
first, and only then join dimensions or compare periods. Period-over-period
comparisons are equi-joins on shifted period keys, never ``lag`` over a
possibly gappy series. Per-client sequences (cancellation chains, moves
between stores) are windows partitioned by client, which Spark sorts
externally, so a heavy client spills instead of failing.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import is_blank, parse_date, parse_timestamp, pct, safe_div
from eyeledger.operators.clean import (
    current_bookings,
    domestic_stores,
    known_client,
    sale_lines,
    visits,
)
from eyeledger.operators.measures import (
    add_months,
    change_pct,
    iso_weekday,
    median_from_counts,
    share_within,
    trailing_months,
)
from eyeledger.operators.sequence import with_next_and_count, with_previous
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _in_range(c: str | Column, start: date, end: date) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return (col >= F.lit(start)) & (col < F.lit(end))


def store_visits(bookings: DataFrame, stores: DataFrame, exclude: Sequence[str], since: date | None = None) -> DataFrame:
    """Visits at stores of the directory other than ``exclude``, with the store's city, area and format."""
    v = visits(bookings, since=since, exclude=exclude, keep_null_pos=False)
    dim = domestic_stores(stores, exclude).select(
        F.col("pos_code").alias("pos"), "city", "area", "location_type", "opened_date", "closed_date"
    )
    return v.join(dim, "pos", "inner")


def client_kind(customers: DataFrame) -> DataFrame:
    """``(unique_id, kind)``: 'new' when any profile row is type NOWY, else 'returning'."""
    return customers.groupBy("unique_id").agg(
        F.when(F.max((F.col("customer_type") == "NOWY").cast("int")) == 1, F.lit("new"))
        .otherwise(F.lit("returning"))
        .alias("kind")
    )


def with_client_kind(df: DataFrame, key: str, customers: DataFrame) -> DataFrame:
    """Attach ``kind`` (new, returning, unknown) to rows keyed by a client hash.

    Rows whose key is NULL or empty can match nothing; they bypass the join,
    so they are not all hashed to one reducer.
    """
    kinds = client_kind(customers)
    keyed = df.filter(known_client(key))
    joined = keyed.join(kinds, keyed[key] == kinds["unique_id"], "left").drop("unique_id")
    joined = joined.withColumn("kind", F.coalesce(F.col("kind"), F.lit("unknown")))
    return joined.unionByName(df.filter(~known_client(key)).withColumn("kind", F.lit("unknown")))


def totals_by_kind(
    df: DataFrame, key: str, customers: DataFrame, groups: Sequence[str], sums: dict[str, Column]
) -> DataFrame:
    """Additive measures per ``groups`` and client kind, pre-aggregated per client before the kind lookup.

    Facts are first summed per (groups, client): map-side combining shrinks
    the join input to one row per client and group, and a heavy client key
    (walk-in sales) to one row per group. ``sums`` maps output names to
    additive aggregate expressions (sums and counts).
    """
    per_client = df.groupBy(*groups, key).agg(*[expr.alias(name) for name, expr in sums.items()])
    kinded = with_client_kind(per_client, key, customers)
    return kinded.groupBy(*groups, "kind").agg(*[F.sum(name).alias(name) for name in sums])


# ------------------------------------------------------------------ headline figures


def kpi_summary(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Headline figures of the last 12 complete months against the 12 months before."""
    cur_start, cur_end = trailing_months(as_of, 12)
    pri_start, pri_end = trailing_months(as_of, 12, back=1)
    s = sale_lines(lines, since=pri_start, until=cur_end, exclude_teams=exclude_teams, keep_null_team=False)
    price = F.col(PRICE)
    glasses = F.col("is_glasses") == 1
    metrics_lines = []
    for tag, start, end in (("current", cur_start, cur_end), ("prior", pri_start, pri_end)):
        inside = _in_range("order_date", start, end)
        metrics_lines += [
            F.sum(F.when(inside, price)).cast("double").alias(f"revenue_{tag}"),
            (
                F.sum(F.when(inside & glasses, price)).cast("double") / _count_if(inside & glasses)
            ).alias(f"aov_{tag}"),
            pct(
                _count_if(inside & glasses & (F.col("product_construction") == "Asfera")),
                _count_if(inside & glasses & F.col("product_construction").isin("Asfera", "Sfera")),
            ).alias(f"premium_share_{tag}"),
        ]
    v = visits(bookings, since=pri_start, until=cur_end, exclude=exclude, keep_null_pos=False)
    return _kpi_rows(s, v, customers, metrics_lines, as_of, [])


def _kpi_rows(
    s: DataFrame, v: DataFrame, customers: DataFrame, metrics_lines: list[Column], as_of: date, keys: Sequence[str]
) -> DataFrame:
    """Headline metric rows ``(keys..., metric, current, prior, change_pct)`` from prepared lines and visits.

    Visits are counted per client and period first, so the customer-kind
    lookup joins one row per client instead of one per visit.
    """
    cur_start, cur_end = trailing_months(as_of, 12)
    pri_start, pri_end = trailing_months(as_of, 12, back=1)
    line_totals = s.groupBy(*keys).agg(*metrics_lines)
    periods = (("current", cur_start, cur_end), ("prior", pri_start, pri_end))
    per_client = v.groupBy(*keys, "client_id").agg(
        *[_count_if(_in_range("exam_date", start, end)).alias(f"_{tag}") for tag, start, end in periods]
    )
    kinded = with_client_kind(per_client, "client_id", customers)
    is_new = F.col("kind") == "new"
    metrics_visits = []
    for tag, _, _ in periods:
        n = F.col(f"_{tag}")
        metrics_visits += [
            F.coalesce(F.sum(n), F.lit(0)).cast("double").alias(f"bookings_{tag}"),
            _count_if(is_new & (n > 0)).cast("double").alias(f"new_clients_{tag}"),
            pct(F.coalesce(F.sum(F.when(is_new, n)), F.lit(0)), F.coalesce(F.sum(n), F.lit(0))).alias(f"new_share_{tag}"),
        ]
    visit_totals = kinded.groupBy(*keys).agg(*metrics_visits)

    def as_rows(totals: DataFrame, names: Sequence[str]) -> DataFrame:
        stacked = F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(n).alias("metric"),
                        F.col(f"{n}_current").alias("current"),
                        F.col(f"{n}_prior").alias("prior"),
                    )
                    for n in names
                ]
            )
        )
        return totals.select(*keys, stacked.alias("m")).select(*keys, "m.*")

    rows = as_rows(line_totals, ["revenue", "aov", "premium_share"]).unionByName(
        as_rows(visit_totals, ["bookings", "new_clients", "new_share"])
    )
    return rows.select(*keys, "metric", "current", "prior", change_pct("current", "prior").alias("change_pct"))


def kpi_by_city(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """The headline figures of ``kpi_summary`` for every store city at once.

    The city is a grouping key, not a filter: one pass over the facts gives
    every city's figures, each equal to the network figures computed on that
    city's facts alone.
    """
    cur_start, cur_end = trailing_months(as_of, 12)
    pri_start, pri_end = trailing_months(as_of, 12, back=1)
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"), "city")
    s = sale_lines(lines, since=pri_start, until=cur_end)
    s = s.join(dim.withColumnRenamed("pos", "sale_team"), "sale_team", "inner")
    price = F.col(PRICE)
    glasses = F.col("is_glasses") == 1
    metrics_lines = []
    for tag, start, end in (("current", cur_start, cur_end), ("prior", pri_start, pri_end)):
        inside = _in_range("order_date", start, end)
        metrics_lines += [
            F.sum(F.when(inside, price)).cast("double").alias(f"revenue_{tag}"),
            (F.sum(F.when(inside & glasses, price)).cast("double") / _count_if(inside & glasses)).alias(f"aov_{tag}"),
            pct(
                _count_if(inside & glasses & (F.col("product_construction") == "Asfera")),
                _count_if(inside & glasses & F.col("product_construction").isin("Asfera", "Sfera")),
            ).alias(f"premium_share_{tag}"),
        ]
    v = visits(bookings, since=pri_start, until=cur_end).join(dim, "pos", "inner")
    return _kpi_rows(s, v, customers, metrics_lines, as_of, ["city"])


# ------------------------------------------------------------------ trends and store cards


def booking_trends(
    bookings: DataFrame, stores: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """Monthly visits with year-on-year change for the network, each city and each store."""
    v = store_visits(bookings, stores, exclude)
    rolled = v.rollup("month", "city", "pos").agg(F.count(F.lit(1)).alias("bookings"), F.grouping_id().alias("_g"))
    # grouping_id bits: month=4, city=2, pos=1. 0 = store, 1 = city, 3 = network, 7 = grand total (dropped).
    levels = rolled.filter(F.col("_g").isin(0, 1, 3)).select(
        F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "city").otherwise("network").alias("level"),
        F.when(F.col("_g") == 0, F.col("pos")).when(F.col("_g") == 1, F.col("city")).otherwise(F.lit("all")).alias("name"),
        "month",
        "bookings",
    )
    prior = levels.select(
        "level", "name", F.add_months("month", 12).alias("month"), F.col("bookings").alias("prior_year")
    )
    out = levels.join(prior, ["level", "name", "month"], "left").withColumn(
        "prior_year", F.coalesce("prior_year", F.lit(0)).cast("long")
    )
    return out.select("level", "name", "month", "bookings", "prior_year", change_pct("bookings", "prior_year").alias("yoy_pct"))


def store_summary(
    bookings: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Store cards: 12-month revenue and visits against the year before, with a label."""
    cur_start, cur_end = trailing_months(as_of, 12)
    pri_start, _ = trailing_months(as_of, 12, back=1)
    s = sale_lines(lines, since=pri_start, until=cur_end)
    rev = s.groupBy(F.col("sale_team").alias("pos")).agg(
        F.sum(F.when(F.col("order_date") >= F.lit(cur_start), F.col(PRICE))).alias("revenue_12m"),
        F.sum(F.when(F.col("order_date") < F.lit(cur_start), F.col(PRICE))).alias("revenue_prior"),
    )
    v = visits(bookings, since=pri_start, until=cur_end, exclude=exclude, keep_null_pos=False)
    vis = v.groupBy("pos").agg(
        _count_if(F.col("exam_date") >= F.lit(cur_start)).alias("bookings_12m"),
        _count_if(F.col("exam_date") < F.lit(cur_start)).alias("bookings_prior"),
    )
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"), "city")
    cards = (
        dim.join(rev, "pos", "left")
        .join(vis, "pos", "left")
        .select(
            "pos",
            "city",
            F.coalesce("revenue_12m", F.lit(0)).cast("decimal(28,2)").alias("revenue_12m"),
            F.coalesce("revenue_prior", F.lit(0)).cast("decimal(28,2)").alias("revenue_prior"),
            F.coalesce("bookings_12m", F.lit(0)).cast("long").alias("bookings_12m"),
            F.coalesce("bookings_prior", F.lit(0)).cast("long").alias("bookings_prior"),
        )
    )
    # One row per directory store: ranking them is bounded by the size of the store dimension.
    top = Window.orderBy(F.col("revenue_12m").desc(), F.col("pos").asc())
    return cards.withColumn(
        "label",
        F.when(F.row_number().over(top) == 1, "top")
        .when(F.col("bookings_12m") > F.col("bookings_prior"), "growing")
        .when(F.col("bookings_12m") < F.col("bookings_prior"), "declining")
        .otherwise("flat"),
    )


def source_mix(bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """Share of each booking channel per store and month."""
    v = visits(bookings, exclude=exclude, keep_null_pos=False)
    channel = F.coalesce(F.lower(F.trim("source")), F.lit("unknown"))
    agg = v.groupBy("pos", "month", channel.alias("channel")).agg(F.count(F.lit(1)).alias("visits"))
    return agg.withColumn("share_pct", share_within("visits", "pos", "month"))


# Lead-time buckets in days: label, lowest day, highest day (None = open-ended).
LEAD_BUCKETS = [("0", 0, 0), ("1", 1, 1), ("2-3", 2, 3), ("4-7", 4, 7), ("8-14", 8, 14), ("15+", 15, None)]


def lead_bucket(days: Column) -> Column:
    out = None
    for label, lo, hi in LEAD_BUCKETS:
        cond = days >= lo if hi is None else days.between(lo, hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out


def lead_time_distribution(bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """Days from registration to exam per store in fixed buckets, with the median."""
    v = (
        visits(bookings, exclude=exclude, keep_null_pos=False)
        .withColumn("reg_date", parse_date("registration_date"))
        .filter(F.col("reg_date").isNotNull())
        .withColumn("lead", F.datediff("exam_date", "reg_date"))
        .filter(F.col("lead") >= 0)
    )
    hist = v.groupBy("pos", "lead").agg(F.count(F.lit(1)).alias("n"))
    med = median_from_counts(hist, ["pos"], "lead", "n").withColumnRenamed("median", "median_days")
    buckets = hist.groupBy("pos", lead_bucket(F.col("lead")).alias("bucket")).agg(F.sum("n").alias("visits"))
    return (
        buckets.withColumn("share_pct", share_within("visits", "pos"))
        .join(med, "pos", "left")
        .select("pos", "bucket", "visits", "share_pct", F.col("median_days").cast("double"))
    )


# ------------------------------------------------------------------ per-client sequences


def cancellation_chains(bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """Runs of consecutive cancelled visits per client, who cancelled, what came next and when.

    The per-client order is handled by range-partitioned sequence steps
    (previous row, next row, running count of chain starts), so a client
    with very many visits is spread over several tasks.
    """
    v = visits(bookings, exclude=exclude).filter(known_client("client_id"))
    canceled = F.coalesce(F.col("status_post") == "canceled", F.lit(False))
    base = v.select(
        "client_id",
        "event_id",
        "exam_ts",
        "exam_date",
        "status_post",
        "source_cancellation",
        F.to_date(parse_timestamp("cancellation_datetime")).alias("cancel_date"),
        parse_date("registration_date").alias("reg_date"),
    ).withColumn("is_cancel", canceled)
    order_cols = ["exam_ts", "event_id"]
    with_prev = with_previous(base, "client_id", order_cols, ["is_cancel"]).withColumn(
        "_starts", F.col("is_cancel") & ~F.coalesce(F.col("prev_is_cancel"), F.lit(False))
    )
    seq = (
        with_next_and_count(with_prev, "client_id", order_cols, ["event_id", "status_post", "reg_date"], "_starts")
        .withColumnRenamed("running__starts", "chain")
        .withColumn("_has_next", F.col("next_event_id").isNotNull())
        .withColumnRenamed("next_status_post", "_next_status")
        .withColumnRenamed("next_reg_date", "_next_reg")
    )
    order = F.struct("exam_ts", "event_id")
    chains = seq.filter("is_cancel").groupBy("client_id", "chain").agg(
        F.min("exam_ts").alias("chain_start"),
        F.count(F.lit(1)).alias("length"),
        F.max_by("source_cancellation", order).alias("cancelled_by"),
        F.max_by(F.coalesce("cancel_date", "exam_date"), order).alias("_last_date"),
        F.max_by("_has_next", order).alias("_has_next"),
        F.max_by("_next_status", order).alias("next_status"),
        F.max_by("_next_reg", order).alias("_next_reg"),
    )
    return chains.select(
        "client_id",
        "chain_start",
        "length",
        "cancelled_by",
        F.when(F.col("_has_next"), F.col("next_status")).alias("next_status"),
        F.when(F.col("_has_next"), F.datediff("_next_reg", "_last_date")).cast("int").alias("days_to_rebook"),
    )


def done_visits(bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    return visits(bookings, exclude=exclude).filter((F.col("status_post") == "done") & known_client("client_id"))


def returning_clients(bookings: DataFrame) -> DataFrame:
    """Completed exams per client with the first and last exam and the mean gap between exams."""
    return (
        done_visits(bookings)
        .groupBy("client_id")
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.min("exam_date").alias("first_exam"),
            F.max("exam_date").alias("last_exam"),
        )
        .withColumn(
            "mean_gap_days",
            F.when(
                F.col("visits") > 1, F.datediff("last_exam", "first_exam").cast("double") / (F.col("visits") - 1)
            ),
        )
    )


def store_movement(bookings: DataFrame) -> DataFrame:
    """Moves of clients between stores from one completed exam to the next."""
    v = done_visits(bookings).filter(F.col("pos").isNotNull()).select("client_id", "exam_ts", "event_id", "pos")
    # Previous visit per client across range partitions: a heavy client is split over several tasks.
    ordered = with_previous(v, "client_id", ["exam_ts", "event_id"], ["pos"])
    pairs = ordered.select("client_id", F.col("prev_pos").alias("from_pos"), F.col("pos").alias("to_pos"))
    return (
        pairs.filter(F.col("from_pos").isNotNull())
        .groupBy("from_pos", "to_pos")
        .agg(F.count(F.lit(1)).alias("moves"), F.count_distinct("client_id").alias("clients"))
    )


# ------------------------------------------------------------------ openings


def monthly_store_visits(bookings: DataFrame, stores: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """``(pos, month, bookings)`` for stores of the directory, all dates."""
    return store_visits(bookings, stores, exclude).groupBy("pos", "month").agg(F.count(F.lit(1)).alias("bookings"))


def new_store_impact(
    bookings: DataFrame,
    stores: DataFrame,
    opened_since: date = date(2020, 2, 1),
    window_months: int = 6,
    relocation_days: int = 92,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Visits of same-city and other-city stores in the months before and after each opening."""
    dim = domestic_stores(stores, exclude).select(
        F.col("pos_code").alias("pos"), "city", "opened_date", "closed_date"
    )
    openings = dim.filter(F.col("opened_date") >= F.lit(opened_since)).withColumn(
        "m_open", F.trunc("opened_date", "month")
    )
    closed = dim.select(F.col("city").alias("_c_city"), F.col("closed_date").alias("_c_closed"))
    relocations = openings.join(
        closed,
        (openings["city"] == closed["_c_city"])
        & (closed["_c_closed"] >= F.date_sub(openings["opened_date"], relocation_days))
        & (closed["_c_closed"] <= openings["opened_date"]),
        "left_semi",
    )
    openings = openings.join(relocations.select("pos"), "pos", "left_anti")
    before_start = F.add_months("m_open", -window_months)
    after_end = F.add_months("m_open", window_months)
    peers = dim.select(
        F.col("pos").alias("peer"),
        F.col("city").alias("peer_city"),
        F.col("opened_date").alias("peer_opened"),
        F.col("closed_date").alias("peer_closed"),
    )
    # Openings x directory stores: both sides are the store dimension.
    pairs = openings.join(
        peers,
        (peers["peer"] != openings["pos"])
        & (peers["peer_opened"] <= before_start)
        & (peers["peer_closed"].isNull() | (peers["peer_closed"] >= after_end)),
        "inner",
    ).withColumn("same_city", F.col("peer_city") == F.col("city"))
    monthly = monthly_store_visits(bookings, stores, exclude).select(
        F.col("pos").alias("peer"), F.col("month"), "bookings"
    )
    joined = pairs.join(
        monthly,
        (pairs["peer"] == monthly["peer"]) & (monthly["month"] >= before_start) & (monthly["month"] < after_end),
        "left",
    ).drop(monthly["peer"])
    before = joined["month"] < joined["m_open"]
    per_group = joined.groupBy("pos", "city", "opened_date").agg(
        *[
            expr
            for flag, name in ((True, "same"), (False, "other"))
            for expr in (
                F.sum(F.when((F.col("same_city") == flag) & before, F.col("bookings"))).alias(f"_{name}_b"),
                F.sum(F.when((F.col("same_city") == flag) & ~before, F.col("bookings"))).alias(f"_{name}_a"),
                F.count_distinct(F.when(F.col("same_city") == flag, F.col("peer"))).alias(f"_{name}_n"),
            )
        ]
    )
    out = openings.select("pos", "city", "opened_date").join(per_group, ["pos", "city", "opened_date"], "left")
    cols = ["pos", "city", "opened_date"]
    for name in ("same", "other"):
        n = F.col(f"_{name}_n") * F.lit(window_months)
        b = safe_div(F.coalesce(F.col(f"_{name}_b"), F.lit(0)), n)
        a = safe_div(F.coalesce(F.col(f"_{name}_a"), F.lit(0)), n)
        out = out.withColumn(f"{name}_before", b).withColumn(f"{name}_after", a)
        out = out.withColumn(f"{name}_change_pct", change_pct(f"{name}_after", f"{name}_before"))
        cols += [f"{name}_before", f"{name}_after", f"{name}_change_pct"]
    return out.select(*cols)


def store_ramp(
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    opened_since: date = date(2020, 2, 1),
    mature_months: int = 24,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Visits of newer stores by months since opening, against mature stores in the same month."""
    last_month = add_months(date(as_of.year, as_of.month, 1), -1)
    dim = domestic_stores(stores, exclude).select(
        F.col("pos_code").alias("pos"),
        F.trunc("opened_date", "month").alias("m_open"),
        F.trunc("closed_date", "month").alias("m_close"),
        "closed_date",
    )
    end = F.least(F.coalesce("m_close", F.lit(last_month)), F.lit(last_month))
    store_months = dim.filter(F.col("m_open") <= end).select(
        "pos", "m_open", "closed_date", F.explode(F.sequence("m_open", end, F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    monthly = monthly_store_visits(bookings, stores, exclude)
    filled = store_months.join(monthly, ["pos", "month"], "left").withColumn(
        "bookings", F.coalesce("bookings", F.lit(0)).cast("long")
    )
    months_open = F.months_between("month", "m_open").cast("int")
    mature = (
        filled.filter(
            (months_open >= mature_months)
            & (F.col("closed_date").isNull() | (F.col("closed_date") >= F.add_months("month", 1)))
        )
        .groupBy("month")
        .agg(F.avg("bookings").alias("mature_mean"))
    )
    ramping = filled.join(dim.filter(F.col("m_open") >= F.lit(opened_since)).select("pos"), "pos", "left_semi")
    return (
        ramping.join(mature, "month", "left")
        .select(
            "pos",
            "month",
            months_open.alias("months_open"),
            "bookings",
            "mature_mean",
            safe_div("bookings", "mature_mean").alias("ratio"),
        )
    )


def format_comparison(
    bookings: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Mall against street stores: visits, done rate, revenue, glasses order value, store count."""
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"), "location_type")
    v = visits(bookings, since=since).join(dim, "pos", "inner")
    vis = v.groupBy("location_type", "month", "pos").agg(
        F.count(F.lit(1)).alias("bookings"), _count_if(F.col("status_post") == "done").alias("done")
    )
    s = sale_lines(lines, since=since)
    s = s.join(dim, s["sale_team"] == dim["pos"], "inner").drop("sale_team")
    glasses = F.col("is_glasses") == 1
    sal = s.groupBy("location_type", "month", "pos").agg(
        F.sum(PRICE).alias("revenue"),
        F.sum(F.when(glasses, F.col(PRICE))).alias("g_revenue"),
        _count_if(glasses).alias("g_lines"),
    )
    both = vis.unionByName(sal, allowMissingColumns=True)
    rolled = (
        both.rollup("location_type", "month")
        .agg(
            F.coalesce(F.sum("bookings"), F.lit(0)).cast("long").alias("bookings"),
            F.coalesce(F.sum("done"), F.lit(0)).alias("_done"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
            F.sum("g_revenue").alias("_g_revenue"),
            F.coalesce(F.sum("g_lines"), F.lit(0)).alias("_g_lines"),
            F.count_distinct("pos").alias("stores"),
            F.grouping_id().alias("_g"),
        )
        .filter(F.col("_g") < 3)
    )
    return rolled.select(
        "location_type",
        "month",
        "bookings",
        safe_div("_done", "bookings").alias("done_rate"),
        "revenue",
        safe_div(F.col("_g_revenue").cast("double"), "_g_lines").alias("aov"),
        "stores",
    )


def time_profile(bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """Visits by ISO weekday and hour of the exam across the network."""
    v = visits(bookings, exclude=exclude, keep_null_pos=True)
    agg = v.groupBy(iso_weekday("exam_date").alias("weekday"), F.hour("exam_ts").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"), _count_if(F.col("status_post") == "done").alias("done")
    )
    # The total is over the at most 168 rows of the result, so the export is read once.
    return agg.select("weekday", "hour", "visits", "done", share_within("visits").alias("share_pct"))


# ------------------------------------------------------------------ capacity


def capacity_utilization(
    bookings: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exams_per_day: int = DEFAULTS.exams_per_day,
    days_per_month: int = DEFAULTS.days_per_month,
    target: float = DEFAULTS.capacity_target,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Monthly visits per store and for the network against exam capacity and its target."""
    capacity = exams_per_day * days_per_month
    target_visits = int(round(capacity * target))
    v = store_visits(bookings, stores, exclude, since=since)
    per_store = v.groupBy("month", "pos").agg(F.count(F.lit(1)).alias("bookings"))
    rolled = (
        per_store.rollup("month", "pos")
        .agg(
            F.sum("bookings").alias("bookings"),
            F.count(F.lit(1)).alias("stores"),
            F.grouping_id().alias("_g"),
        )
        .filter(F.col("_g") < 3)
    )
    return rolled.select(
        F.when(F.col("_g") == 1, F.lit("ALL")).otherwise(F.col("pos")).alias("pos"),
        "month",
        F.col("bookings").cast("long").alias("bookings"),
        (F.col("stores") * capacity).cast("long").alias("capacity"),
        (F.col("stores") * target_visits).cast("long").alias("target"),
        pct("bookings", F.col("stores") * capacity).alias("utilization_pct"),
        pct("bookings", F.col("stores") * target_visits).alias("target_pct"),
    )


def working_days(start: date, days: int) -> int:
    """Monday-to-Saturday days among the ``days`` days after ``start``."""
    return sum(1 for i in range(1, days + 1) if (start + timedelta(days=i)).weekday() < 6)


def open_stores(stores: DataFrame, as_of: date, exclude: Sequence[str]) -> DataFrame:
    return domestic_stores(stores, exclude).filter(
        F.col("closed_date").isNull() | (F.col("closed_date") > F.lit(as_of))
    )


def fill_rate(
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    horizon_days: int = 28,
    exams_per_day: int = DEFAULTS.exams_per_day,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Share of exam capacity already booked per store for the coming weeks, with a traffic-light band."""
    capacity = exams_per_day * working_days(as_of, horizon_days)
    v = visits(bookings, exclude=exclude, keep_null_pos=False).filter(
        (F.col("exam_date") > F.lit(as_of)) & (F.col("exam_date") <= F.lit(as_of + timedelta(days=horizon_days)))
    )
    planned = v.groupBy("pos").agg(F.count(F.lit(1)).alias("planned"))
    dim = open_stores(stores, as_of, exclude).select(F.col("pos_code").alias("pos"))
    out = dim.join(planned, "pos", "left").select(
        "pos",
        F.coalesce("planned", F.lit(0)).cast("long").alias("planned"),
        F.lit(capacity).cast("long").alias("capacity"),
    )
    fill = pct("planned", "capacity")
    return out.withColumn("fill_pct", fill).withColumn(
        "band",
        F.when(F.col("fill_pct") < 40, "red").when(F.col("fill_pct") <= 60, "yellow").otherwise("green"),
    )


def booking_velocity(
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Bookings registered per store in the trailing 7, 14 and 30 days, with the week-on-week change."""
    b = (
        current_bookings(bookings)
        .filter(is_blank("slot_type"))
        .withColumn("reg_date", parse_date("registration_date"))
        .filter(F.col("reg_date").isNotNull() & (F.col("reg_date") <= F.lit(as_of)))
        .filter(F.col("reg_date") > F.lit(as_of - timedelta(days=30)))
    )

    def within(days: int, skip: int = 0) -> Column:
        hi = as_of - timedelta(days=skip)
        lo = hi - timedelta(days=days - 1)
        return _count_if(F.col("reg_date").between(F.lit(lo), F.lit(hi)))

    counts = b.groupBy("pos").agg(
        within(7).alias("last_7"), within(14).alias("last_14"), within(30).alias("last_30"), within(7, 7).alias("prev_7")
    )
    s = stores.filter(F.col("opened_date") <= F.lit(as_of))
    dim = open_stores(s, as_of, exclude).select(F.col("pos_code").alias("pos"))
    out = dim.join(counts, "pos", "left").select(
        "pos", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("last_7", "last_14", "last_30", "prev_7")]
    )
    return out.withColumn("wow_pct", change_pct("last_7", "prev_7")).withColumn(
        "trend",
        F.when(F.col("last_7") > F.col("prev_7"), "speeding up")
        .when(F.col("last_7") < F.col("prev_7"), "slowing down")
        .otherwise("steady"),
    )


def slot_outlook(
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    horizon_days: int = 28,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Booked visits against empty calendar slots per store and day for the coming weeks."""
    b = (
        current_bookings(bookings)
        .withColumn("exam_date", F.to_date(parse_timestamp("exam_datetime")))
        .filter((F.col("exam_date") > F.lit(as_of)) & (F.col("exam_date") <= F.lit(as_of + timedelta(days=horizon_days))))
        .filter(is_blank("slot_type") | (F.col("slot_type") == "empty"))
    )
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"))
    booked = is_blank("slot_type")
    agg = b.join(dim, "pos", "inner").groupBy("pos", F.col("exam_date").alias("day")).agg(
        _count_if(booked).alias("booked"),
        _count_if(F.col("slot_type") == "empty").alias("empty_slots"),
        _count_if(booked & (F.col("source") == "website")).alias("booked_website"),
    )
    return agg.withColumn("fill_pct", pct("booked", F.col("booked") + F.col("empty_slots")))


def capacity_alerts(
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    low_fill: float = 40.0,
    high_fill: float = 80.0,
    velocity_drop: float = -20.0,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Alerts per store: low or high future fill, or bookings falling week on week."""
    fill = fill_rate(bookings, stores, as_of, exclude=exclude).select("pos", "fill_pct")
    vel = booking_velocity(bookings, stores, as_of, exclude=exclude).select("pos", "wow_pct")
    alerts = fill.join(vel, "pos", "full").select(
        "pos",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(F.col("fill_pct") < low_fill, F.struct(F.lit("low_fill").alias("alert"), F.col("fill_pct").alias("value"))),
                    F.when(F.col("fill_pct") > high_fill, F.struct(F.lit("high_fill").alias("alert"), F.col("fill_pct").alias("value"))),
                    F.when(F.col("wow_pct") < velocity_drop, F.struct(F.lit("velocity_drop").alias("alert"), F.col("wow_pct").alias("value"))),
                )
            )
        ).alias("a"),
    )
    return alerts.select("pos", "a.alert", "a.value")


def city_vs_network(
    bookings: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Each store city's visits, revenue and glasses order value against the mean and maximum over cities."""
    start, end = trailing_months(as_of, 12)
    excluded_cities = stores.filter(F.col("pos_code").isin(*exclude)).select("city")
    dim = (
        domestic_stores(stores, exclude)
        .join(excluded_cities, "city", "left_anti")
        .select(F.col("pos_code").alias("pos"), "city")
    )
    vis = (
        visits(bookings, since=start, until=end)
        .join(dim, "pos", "inner")
        .groupBy("city")
        .agg(F.count(F.lit(1)).cast("double").alias("bookings"))
    )
    s = sale_lines(lines, since=start, until=end)
    s = s.join(dim, s["sale_team"] == dim["pos"], "inner")
    glasses = F.col("is_glasses") == 1
    sal = s.groupBy("city").agg(
        F.sum(PRICE).cast("double").alias("revenue"),
        (F.sum(F.when(glasses, F.col(PRICE))).cast("double") / _count_if(glasses)).alias("aov"),
    )
    cities = (
        dim.select("city")
        .distinct()
        .join(vis, "city", "left")
        .join(sal, "city", "left")
        .withColumn("bookings", F.coalesce("bookings", F.lit(0.0)))
        .withColumn("revenue", F.coalesce("revenue", F.lit(0.0)))
    )
    long = cities.select(
        "city",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in ("bookings", "revenue", "aov")]
            )
        ).alias("m"),
    ).select("city", "m.metric", "m.value")
    by_metric = Window.partitionBy("metric")
    return (
        long.withColumn("network_mean", F.avg("value").over(by_metric))
        .withColumn("network_max", F.max("value").over(by_metric))
        .withColumn("index", safe_div("value", "network_mean"))
    )



# ------------------------------------------------------------------ levels and grains


def booking_rollup(
    bookings: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Monthly visits and done rate per store, market area and network in one table (one aggregation)."""
    from eyeledger.functions import div_half_even

    v = store_visits(bookings, stores, exclude, since=since)
    rolled = v.rollup("month", "area", "pos").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_if(F.col("status_post") == "done").alias("done"),
        F.grouping_id().alias("_g"),
    )
    # grouping_id bits: month=4, area=2, pos=1. 0 = store, 1 = area, 3 = network, 7 = grand total (dropped).
    return rolled.filter(F.col("_g").isin(0, 1, 3)).select(
        F.when(F.col("_g") == 0, "store").when(F.col("_g") == 1, "area").otherwise("network").alias("level"),
        "area",
        "pos",
        "month",
        "bookings",
        "done",
        div_half_even("done", "bookings", 4).alias("done_rate"),
    )


# Calendar grains of the drill-down, coarse to fine.
GRAINS = ("year", "quarter", "month", "day")


def time_drilldown(bookings: DataFrame, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """Visits, done visits and distinct clients per year, quarter, month and day, each from the facts."""
    v = visits(bookings, exclude=exclude, keep_null_pos=True)
    starts = F.array(
        *[
            F.struct(F.lit(g).alias("grain"), (F.col("exam_date") if g == "day" else F.trunc("exam_date", g)).alias("period_start"))
            for g in GRAINS
        ]
    )
    long = v.select(F.explode(starts).alias("p"), "status_post", "client_id").select("p.*", "status_post", "client_id")
    return long.groupBy("grain", "period_start").agg(
        F.count(F.lit(1)).alias("bookings"),
        _count_if(F.col("status_post") == "done").alias("done"),
        F.count_distinct(F.when(known_client("client_id"), F.col("client_id"))).alias("clients"),
    )


def trailing_booking_totals(
    bookings: DataFrame,
    stores: DataFrame,
    windows: Sequence[int] = (7, 14, 30),
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Per store and calendar day, bookings registered in the trailing 7, 14 and 30 days (missing days count 0)."""
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"))
    daily = (
        current_bookings(bookings)
        .filter(is_blank("slot_type"))
        .withColumn("day", parse_date("registration_date"))
        .filter(F.col("day").isNotNull())
        .join(dim, "pos", "inner")
        .groupBy("pos", "day")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spans = daily.groupBy("pos").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    spine = spans.select("pos", F.explode(F.sequence("_first", "_last")).alias("day"))
    dense = spine.join(daily, ["pos", "day"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    # The spine has one row per day, so a frame of k rows is a window of k calendar days.
    by_day = Window.partitionBy("pos").orderBy("day")
    return dense.select(
        "pos",
        "day",
        *[F.sum("n").over(by_day.rowsBetween(1 - k, 0)).cast("long").alias(f"reg_{k}d") for k in windows],
    )
