"""Strategy views built from the other analyses: unit economics, city scorecards, dips, actions.

These combine per-city or per-year aggregates (a few dozen rows each), so
they are plain joins of small aggregates; the heavy lifting happens in the
fact aggregations they call.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import mean_per_line, money_sum, pct, safe_div
from eyeledger.operators.clean import domestic_stores, known_client, sale_lines, visits
from eyeledger.operators.measures import add_months, change_pct, trailing_months, with_totals
from eyeledger.plans.customers import phone_booking_links
from eyeledger.plans.marketing import ad_spend_monthly_city, brand_city_clicks, city_clicks, store_city_dim
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"
MICROS = 1_000_000


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def scaling_lever(
    phone_orders: DataFrame,
    bookings: DataFrame,
    ad_days: DataFrame,
    years: Sequence[int] = (2024, 2025),
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Per year: matched revenue per booking, ad cost per booking, margin; growth rate and next-year projection."""
    years = sorted(years)
    in_years = F.col("year").isin(*years)
    linked = phone_booking_links(phone_orders, bookings).select("order_number").distinct()
    revenue = (
        phone_orders.distinct()
        .join(linked, "order_number", "left_semi")
        .filter(in_years)
        .groupBy("year")
        .agg(F.sum("revenue").cast("double").alias("_revenue"))
    )
    vis = (
        visits(bookings, exclude=exclude, keep_null_pos=True)
        .withColumn("year", F.year("exam_ts"))
        .filter(in_years)
        .groupBy("year")
        .agg(F.count(F.lit(1)).alias("_visits"))
    )
    cost = (
        ad_days.distinct()
        .withColumn("year", F.year("day"))
        .filter(in_years)
        .groupBy("year")
        .agg((F.sum("cost_micros") / F.lit(float(MICROS))).alias("_cost"))
    )
    per_year = (
        vis.join(revenue, "year", "left")
        .join(cost, "year", "left")
        .select(
            F.col("year").cast("int").alias("year"),
            safe_div("_revenue", "_visits").alias("revenue_per_booking"),
            safe_div("_cost", "_visits").alias("cpa"),
        )
        .withColumn("margin", F.col("revenue_per_booking") - F.col("cpa"))
    )
    span = years[-1] - years[0]
    growth = per_year.agg(
        F.max_by("revenue_per_booking", F.when(F.col("year") == years[0], 1)).alias("_first"),
        F.max_by("revenue_per_booking", F.when(F.col("year") == years[-1], 1)).alias("_last"),
    ).select(
        F.when(
            (F.col("_first") > 0) & F.lit(span > 0), F.pow(F.col("_last") / F.col("_first"), F.lit(1.0 / max(span, 1))) - 1
        ).alias("cagr"),
        "_last",
    )
    actual = with_totals(per_year, growth).select(
        "year", F.lit(False).alias("projected"), "revenue_per_booking", "cpa", "margin", "cagr"
    )
    projected = growth.select(
        F.lit(years[-1] + 1).cast("int").alias("year"),
        F.lit(True).alias("projected"),
        (F.col("_last") * (F.lit(1.0) + F.col("cagr"))).alias("revenue_per_booking"),
        F.lit(None).cast("double").alias("cpa"),
        F.lit(None).cast("double").alias("margin"),
        "cagr",
    )
    return actual.unionByName(projected)


def cpa_headroom(
    phone_orders: DataFrame,
    bookings: DataFrame,
    ad_days: DataFrame,
    years: Sequence[int] = (2024, 2025),
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Break-even ad cost per booking from projected revenue per booking and the done rate, and the headroom.

    The done rate is applied although revenue per booking is already spread
    over all bookings, so the break-even is deliberately conservative.
    """
    last = sorted(years)[-1]
    lever = scaling_lever(phone_orders, bookings, ad_days, years, exclude)
    figures = lever.agg(
        F.max(F.when(F.col("projected"), F.col("revenue_per_booking"))).alias("projected"),
        F.max(F.when(~F.col("projected") & (F.col("year") == last), F.col("cpa"))).alias("current_cpa"),
    )
    done = (
        visits(bookings, exclude=exclude, keep_null_pos=True)
        .filter(F.year("exam_ts") == last)
        .agg(safe_div(_count_if(F.col("status_post") == "done"), F.count(F.lit(1))).alias("done_rate"))
    )
    return with_totals(figures, done).select(
        "projected",
        "done_rate",
        "current_cpa",
        (F.col("projected") * F.col("done_rate")).alias("break_even_cpa"),
    ).withColumn("headroom", F.col("break_even_cpa") - F.col("current_cpa"))


def _city_glasses_aov(lines: DataFrame, dim: DataFrame, start: date, end: date) -> DataFrame:
    s = sale_lines(lines, since=start, until=end).filter(F.col("is_glasses") == 1)
    return (
        s.join(dim.withColumnRenamed("pos", "sale_team"), "sale_team", "inner")
        .groupBy("city")
        .agg(mean_per_line(PRICE).alias("aov"))
    )


def growth_potential(
    bookings: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exams_per_day: int = DEFAULTS.exams_per_day,
    days_per_month: int = DEFAULTS.days_per_month,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Score per store city from unused exam capacity and the gap to the best city's glasses order value."""
    start, end = trailing_months(as_of, 12)
    monthly_capacity = exams_per_day * days_per_month
    dim_full = store_city_dim(stores, exclude).join(
        stores.select(F.col("pos_code").alias("pos"), "opened_date", "closed_date"), "pos"
    )
    months = dim_full.select(
        "city",
        "opened_date",
        "closed_date",
        F.explode(F.sequence(F.lit(start), F.lit(add_months(end, -1)), F.expr("INTERVAL 1 MONTH"))).alias("month"),
    )
    open_whole = (F.col("opened_date") <= F.col("month")) & (
        F.col("closed_date").isNull() | (F.col("closed_date") >= F.add_months("month", 1))
    )
    capacity = months.filter(open_whole).groupBy("city").agg((F.count(F.lit(1)) * monthly_capacity).alias("capacity"))
    dim = dim_full.select("pos", "city")
    vis = visits(bookings, since=start, until=end).join(dim, "pos", "inner").groupBy("city").agg(
        F.count(F.lit(1)).alias("_visits")
    )
    aov = _city_glasses_aov(lines, dim, start, end)
    per_city = (
        capacity.filter(F.col("capacity") > 0)
        .join(vis, "city", "left")
        .join(aov, "city", "left")
        .withColumn("utilization", F.coalesce("_visits", F.lit(0)) / F.col("capacity"))
        .withColumn("unused", F.greatest(F.lit(0.0), F.lit(1.0) - F.col("utilization")))
    )
    best = per_city.agg(F.max("aov").alias("_best"))
    return (
        with_totals(per_city, best)
        .withColumn("aov_gap", safe_div(F.col("_best") - F.col("aov"), "_best"))
        .select(
            "city",
            "utilization",
            "unused",
            "aov",
            "aov_gap",
            (F.lit(0.5) * F.col("unused") + F.lit(0.5) * F.col("aov_gap")).alias("score"),
            (F.col("unused") * F.col("aov_gap")).alias("score_product"),
        )
    )


SCORECARD_METRICS = ("bookings", "growth_pct", "aov", "premium_pct", "cpa", "brand_clicks")


def city_scorecard(
    bookings: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    ad_regions: DataFrame,
    region_cities: DataFrame,
    search_terms: DataFrame,
    as_of: date = DEFAULTS.as_of,
    brand: str = DEFAULTS.brand,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Per store city: volume, growth, order value, premium share, ad cost per booking, brand searches, indexed to the mean."""
    start, end = trailing_months(as_of, 12)
    p_start, _ = trailing_months(as_of, 12, back=1)
    dim = store_city_dim(stores, exclude, drop_excluded_city=True)
    cities = dim.select("city").distinct()
    vis = (
        visits(bookings, since=p_start, until=end)
        .join(dim, "pos", "inner")
        .groupBy("city")
        .agg(
            _count_if(F.col("exam_date") >= F.lit(start)).alias("_cur"),
            _count_if(F.col("exam_date") < F.lit(start)).alias("_prior"),
        )
    )
    s = sale_lines(lines, since=start, until=end).filter(F.col("is_glasses") == 1)
    sal = (
        s.join(dim.withColumnRenamed("pos", "sale_team"), "sale_team", "inner")
        .groupBy("city")
        .agg(
            mean_per_line(PRICE).alias("aov"),
            _count_if(F.col("product_construction") == "Asfera").alias("_asf"),
            _count_if(F.col("product_construction") == "Sfera").alias("_sf"),
        )
    )
    spend = (
        ad_spend_monthly_city(ad_regions, region_cities, as_of)
        .filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
        .groupBy("city")
        .agg(money_sum("total_spend").alias("_spend"))
    )
    clicks = (
        brand_city_clicks(search_terms, stores, brand)
        .filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
        .groupBy("city")
        .agg(F.sum("brand_clicks").alias("_clicks"))
    )
    wide = (
        cities.join(vis, "city", "left")
        .join(sal, "city", "left")
        .join(spend, "city", "left")
        .join(clicks, "city", "left")
        .select(
            "city",
            F.coalesce("_cur", F.lit(0)).cast("double").alias("bookings"),
            change_pct(F.coalesce("_cur", F.lit(0)), F.coalesce("_prior", F.lit(0))).alias("growth_pct"),
            "aov",
            pct("_asf", F.col("_asf") + F.col("_sf")).alias("premium_pct"),
            safe_div(F.coalesce("_spend", F.lit(0.0)), F.coalesce("_cur", F.lit(0))).alias("cpa"),
            F.coalesce("_clicks", F.lit(0)).cast("double").alias("brand_clicks"),
        )
    )
    long = wide.select(
        "city",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).alias("value")) for m in SCORECARD_METRICS])).alias(
            "m"
        ),
    ).select("city", "m.metric", "m.value")
    mean = F.avg("value").over(Window.partitionBy("metric"))
    return long.withColumn("network_mean", mean).withColumn("index", safe_div("value", "network_mean"))


def city_retention_organic(
    lines: DataFrame,
    search_terms: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    brand: str = DEFAULTS.brand,
    walk_in: str = DEFAULTS.walk_in_client,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Per store city: share of buyers who came back, and clicks on searches without the brand, indexed to the mean.

    A buyer belongs to each city that sold to them on their first day; they may come back anywhere.
    """
    start, end = trailing_months(as_of, 12)
    network = domestic_stores(stores, exclude)
    dim = network.select(F.col("pos_code").alias("sale_team"), "city")
    client = Window.partitionBy("client_unique_id")
    buyers = (
        lines.filter(known_client("client_unique_id", walk_in))
        .join(dim, "sale_team", "left")
        .groupBy("client_unique_id", "city")
        .agg(F.min("order_date").alias("_first_here"), F.max("order_date").alias("_last_here"))
        .withColumns({"_first": F.min("_first_here").over(client), "_last": F.max("_last_here").over(client)})
        .filter(F.col("city").isNotNull() & (F.col("_first_here") == F.col("_first")))
        .groupBy("city")
        .agg(pct(_count_if(F.col("_last") > F.col("_first")), F.count(F.lit(1))).alias("retention_pct"))
    )
    clicks = city_clicks(search_terms, network, ~F.col("_q").contains(brand)).filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
    clicks = clicks.groupBy("city").agg(F.sum("clicks").alias("organic_clicks"))
    wide = network.select("city").distinct().join(buyers, "city", "left").join(clicks, "city", "left")
    values = {"retention_pct": F.col("retention_pct"), "organic_clicks": F.coalesce("organic_clicks", F.lit(0)).cast("double")}
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.alias("value")) for m, v in values.items()]))
    long = wide.select("city", rows.alias("m")).select("city", "m.*")
    mean = F.avg("value").over(Window.partitionBy("metric"))
    return long.withColumn("network_mean", mean).withColumn("index", safe_div("value", "network_mean"))


def compare_cities(scorecard: DataFrame, a: str, b: str) -> DataFrame:
    """The scorecard metrics of two cities side by side, with differences."""
    pair = scorecard.filter(F.col("city").isin(a, b)).groupBy("metric").agg(
        F.max(F.when(F.col("city") == a, F.col("value"))).alias("value_a"),
        F.max(F.when(F.col("city") == b, F.col("value"))).alias("value_b"),
    )
    metrics = scorecard.select("metric").distinct()
    return (
        metrics.join(pair, "metric", "left")
        .withColumn("delta", F.col("value_a") - F.col("value_b"))
        .withColumn("delta_pct", change_pct("value_a", "value_b"))
    )


DIP_DIMENSIONS = ("pos", "source", "status_post")


def dip_diagnosis(
    bookings: DataFrame, month: date = date(2025, 8, 1), exclude: Sequence[str] = DEFAULTS.excluded_stores
) -> DataFrame:
    """Each store, channel and status segment's share of the change in visits from the month before to ``month``."""
    m = date(month.year, month.month, 1)
    marks = {"before": add_months(m, -1), "during": m, "after": add_months(m, 1), "year_ago": add_months(m, -12)}
    v = visits(bookings, exclude=exclude, keep_null_pos=True).filter(F.col("month").isin(*marks.values()))
    segs = F.array(
        *[F.struct(F.lit(d).alias("dimension"), F.coalesce(F.col(d), F.lit("unknown")).alias("segment")) for d in DIP_DIMENSIONS]
    )
    long = v.select("month", F.explode(segs).alias("s")).select("month", "s.dimension", "s.segment")
    agg = long.groupBy("dimension", "segment").agg(
        *[_count_if(F.col("month") == F.lit(d)).alias(k) for k, d in marks.items()]
    )
    change = F.col("during") - F.col("before")
    total = F.sum(change).over(Window.partitionBy("dimension"))
    return agg.select(
        "dimension", "segment", "before", "during", "after", "year_ago", change.alias("change")
    ).withColumn("share_of_change_pct", pct("change", total))


# What to do about each scorecard metric.
ACTIONS = {
    "bookings": "Fill more exam slots: open extra hours and run local campaigns",
    "growth_pct": "Win back the visits lost since last year",
    "aov": "Train staff on lens upgrades to lift glasses order value",
    "premium_pct": "Offer aspheric lenses first",
    "cpa": "Cut or retarget ads: a booking costs more than in the network",
}


def city_sales(lines: DataFrame, stores: DataFrame, as_of: date = DEFAULTS.as_of, exclude: Sequence[str] = DEFAULTS.excluded_stores) -> DataFrame:
    """Per store city over the last 12 months: revenue, glasses_revenue, shaped_lines and premium_gap.

    shaped_lines are glasses with aspheric or spherical lenses, premium_gap is how much more a line
    with aspheric ones brings on average, 0 if it brings less.
    """
    start, end = trailing_months(as_of, 12)
    dim = store_city_dim(stores, exclude, drop_excluded_city=True).withColumnRenamed("pos", "sale_team")
    glasses, build = F.col("is_glasses") == 1, F.col("product_construction")

    def of(kind: str) -> Column:
        return F.when(glasses & (build == kind), F.col(PRICE))

    return (
        sale_lines(lines, since=start, until=end)
        .join(dim, "sale_team", "inner")
        .groupBy("city")
        .agg(
            F.sum(PRICE).cast("double").alias("revenue"),
            F.sum(F.when(glasses, F.col(PRICE))).cast("double").alias("glasses_revenue"),
            _count_if(glasses & build.isin("Asfera", "Sfera")).alias("shaped_lines"),
            F.greatest(F.avg(of("Asfera")) - F.avg(of("Sfera")), F.lit(0)).cast("double").alias("premium_gap"),
        )
    )


def action_items(scorecard: DataFrame, sales: DataFrame, step: float = 0.05) -> DataFrame:
    """Three to five recommendations per city, the one that brings most money first.

    Each impact is what a year would bring if that metric alone changed. Visits rise by ``step``.
    Order value and premium share reach the network's mean, or rise by ``step`` where they are near
    or above it. Visits lost since last year come back, and ad cost per booking falls to the mean;
    cities that are not behind there don't get that advice. ``sales`` is from :func:`city_sales`.
    """
    value, mean = F.col("value"), F.col("network_mean")
    visits_of_city = F.max(F.when(F.col("metric") == "bookings", value)).over(Window.partitionBy("city"))
    points = F.least(F.greatest(mean - value, F.lit(100 * step)), 100 - value)
    impacts = {
        "bookings": F.coalesce(F.col("revenue") * step, F.lit(0.0)),
        "growth_pct": F.when((value < 0) & (value > -100), F.col("revenue") * -value / (100 + value)),
        "aov": F.coalesce(F.col("glasses_revenue") * F.greatest(safe_div(mean, value) - 1, F.lit(step)), F.lit(0.0)),
        "premium_pct": F.coalesce(F.col("shaped_lines") * points / 100 * F.col("premium_gap"), F.lit(0.0)),
        "cpa": F.when(value > mean, (value - mean) * F.col("_visits")),
    }
    advice = [
        F.when(F.col("metric") == m, F.struct(F.lit(ACTIONS[m]).alias("action"), impact.alias("revenue_impact"))) for m, impact in impacts.items()
    ]
    rank = F.row_number().over(Window.partitionBy("city").orderBy(F.col("revenue_impact").desc(), "metric"))
    return (
        scorecard.withColumn("_visits", visits_of_city)
        .join(sales, "city", "left")
        .select("city", "metric", "value", "index", F.coalesce(*advice).alias("_advice"))
        .select("city", "metric", "value", "index", "_advice.*")
        .filter(F.col("revenue_impact").isNotNull())
        .select("city", rank.cast("int").alias("rank"), "metric", "action", "value", "index", "revenue_impact")
    )
