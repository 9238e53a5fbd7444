"""Advertising, search and strategy analyses.

Ad spend arrives at campaign x region x month grain. Regions map to store
cities through a small mapping table (a region may reach two cities, which
then share its spend equally). Spend, visits and sales are each aggregated
to city x month before they meet, so every join here is between
aggregates whose size is bounded by cities x months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import fold_polish, money_sum, pct, safe_div
from eyeledger.operators.clean import domestic_stores, sale_lines, visits
from eyeledger.operators.measures import add_months, change_pct, month_floor, rank_top, trailing_months, with_totals
from eyeledger.plans.bookings import totals_by_kind
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"
MICROS = 1_000_000


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


# ------------------------------------------------------------------ spend


def nested_region_filter(ad_regions: DataFrame, region_cities: DataFrame) -> DataFrame:
    """Regional rows with spend, without counties whose province is reported for the same campaign and month."""
    rows = ad_regions.distinct().filter(F.col("spend") > 0)
    parents = region_cities.filter(F.col("parent_region").isNotNull()).select(
        "platform", "region", "parent_region"
    ).distinct()
    children = rows.join(parents, ["platform", "region"], "inner")
    covered = rows.select(
        "platform", "campaign_id", F.col("region").alias("parent_region"), F.col("month").alias("_p_month")
    )
    dropped = children.join(
        covered,
        (children["platform"] == covered["platform"])
        & (children["campaign_id"] == covered["campaign_id"])
        & (children["parent_region"] == covered["parent_region"])
        & children["month"].eqNullSafe(covered["_p_month"]),
        "left_semi",
    ).select("platform", "campaign_id", "region", "month")
    keys = ["platform", "campaign_id", "region"]
    return rows.join(
        dropped,
        [rows[k] == dropped[k] for k in keys] + [rows["month"].eqNullSafe(dropped["month"])],
        "left_anti",
    )


def spread_spend(ad_regions: DataFrame, as_of: date = DEFAULTS.as_of, months: int = 3) -> DataFrame:
    """Split each undated (90-day total) row evenly over the calendar months before the month of ``as_of``."""
    first = add_months(month_floor(as_of), -months)
    totals = ad_regions.filter(F.col("month").isNull()).distinct()
    return totals.select(
        "platform",
        "campaign_id",
        "region",
        F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_i"),
        (F.col("spend").cast("double") / F.lit(float(months))).alias("spend"),
    ).select("platform", "campaign_id", "region", F.add_months(F.lit(first), F.col("_i")).alias("month"), "spend")


def region_shares(region_cities: DataFrame) -> DataFrame:
    """``(platform, region, city, share)``: a region mapped to k cities gives each 1/k."""
    mapped = region_cities.filter(F.col("city").isNotNull()).select("platform", "region", "city").distinct()
    k = Window.partitionBy("platform", "region")
    return mapped.withColumn("share", F.lit(1.0) / F.count(F.lit(1)).over(k))


def city_spend_rows(ad_regions: DataFrame, region_cities: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Mapped spend per platform, city and calendar month (undated totals spread over three months)."""
    rows = ad_regions.distinct()
    dated = rows.filter(F.col("month").isNotNull()).select(
        "platform", "region", "month", F.col("spend").cast("double").alias("spend")
    )
    spread = spread_spend(ad_regions, as_of).select("platform", "region", "month", "spend")
    both = dated.unionByName(spread)
    return both.join(region_shares(region_cities), ["platform", "region"], "inner").select(
        "platform", "city", "month", (F.col("spend") * F.col("share")).alias("spend")
    )


def ad_spend_monthly_city(ad_regions: DataFrame, region_cities: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Monthly ad spend per store city by platform."""
    # Exact sums in any row order; the last places only hold what thirds leave over.
    r = city_spend_rows(ad_regions, region_cities, as_of).withColumn("spend", F.col("spend").cast("decimal(28,10)"))

    def spent(platform: str) -> Column:
        return F.round(F.coalesce(F.sum(F.when(F.col("platform") == platform, F.col("spend"))), F.lit(0)), 7)

    agg = r.groupBy("city", "month").agg(spent("meta").alias("_meta"), spent("google").alias("_google"))
    return agg.select(
        "city",
        "month",
        F.bround("_meta", 2).cast("double").alias("meta_spend"),
        F.bround("_google", 2).cast("double").alias("google_spend"),
        F.bround(F.col("_meta") + F.col("_google"), 2).cast("double").alias("total_spend"),
    )


def account_cost(ad_days: DataFrame) -> DataFrame:
    """Account-level cost per platform and month, in currency."""
    return (
        ad_days.distinct()
        .groupBy("platform", F.trunc("day", "month").alias("month"))
        .agg((F.sum("cost_micros") / F.lit(float(MICROS))).alias("account_cost"))
    )


def ad_efficiency(ad_days: DataFrame) -> DataFrame:
    """Monthly spend, reach and cost ratios per campaign, with the change in spend from the previous month."""
    agg = (
        ad_days.distinct()
        .groupBy("platform", "campaign_id", F.trunc("day", "month").alias("month"))
        .agg(
            (F.sum("cost_micros") / F.lit(float(MICROS))).alias("spend"),
            F.sum("impressions").alias("impressions"),
            F.sum("clicks").alias("clicks"),
            F.sum("conversions").alias("conversions"),
        )
    )
    prev = agg.select(
        "platform", "campaign_id", F.add_months("month", 1).alias("month"), F.col("spend").alias("_prev")
    )
    return agg.join(prev, ["platform", "campaign_id", "month"], "left").select(
        "platform",
        "campaign_id",
        "month",
        "spend",
        "impressions",
        "clicks",
        "conversions",
        safe_div(F.col("spend") * 1000, "impressions").alias("cpm"),
        safe_div("spend", "clicks").alias("cpc"),
        pct("clicks", "impressions").alias("ctr_pct"),
        safe_div("spend", "conversions").alias("cost_per_conversion"),
        change_pct("spend", "_prev").alias("spend_mom_pct"),
    )


def normalize_regional_spend(ad_regions: DataFrame, ad_days: DataFrame, region_cities: DataFrame) -> DataFrame:
    """Scale over-attributed regional spend so each platform-month sums to the account cost."""
    regional = (
        nested_region_filter(ad_regions, region_cities)
        .filter(F.col("month").isNotNull())
        .groupBy("platform", "region", "month")
        .agg(F.sum("spend").alias("_regional"))
        .withColumn("regional_spend", F.col("_regional").cast("double"))
    )
    by_pm = Window.partitionBy("platform", "month")
    # Totals of decimal amounts: exact, so the factor does not depend on row order.
    with_sum = regional.withColumn("_regional_total", F.sum("_regional").over(by_pm).cast("double"))
    joined = with_sum.join(account_cost(ad_days), ["platform", "month"], "left")
    return joined.select(
        "platform",
        "region",
        "month",
        "regional_spend",
        safe_div("account_cost", "_regional_total").alias("factor"),
    ).withColumn("normalized_spend", F.col("regional_spend") * F.col("factor"))


def spend_coverage(ad_regions: DataFrame, ad_days: DataFrame, region_cities: DataFrame) -> DataFrame:
    """Share of account spend that maps to a store city and share that does not, per platform."""
    norm = normalize_regional_spend(ad_regions, ad_days, region_cities).filter(F.col("factor").isNotNull())
    mapped_regions = region_cities.filter(F.col("city").isNotNull()).select("platform", "region").distinct()
    flagged = norm.join(mapped_regions.withColumn("_mapped", F.lit(True)), ["platform", "region"], "left")
    mapped = flagged.groupBy("platform").agg(
        F.coalesce(F.sum(F.when(F.col("_mapped"), F.col("normalized_spend"))), F.lit(0.0)).alias("mapped_spend")
    )
    months = norm.select("platform", "month").distinct().join(account_cost(ad_days), ["platform", "month"], "inner")
    account = months.groupBy("platform").agg(F.sum("account_cost").alias("account_spend"))
    return account.join(mapped, "platform", "left").select(
        "platform",
        "account_spend",
        F.coalesce("mapped_spend", F.lit(0.0)).alias("mapped_spend"),
        (F.col("account_spend") - F.coalesce("mapped_spend", F.lit(0.0))).alias("unmapped_spend"),
        pct(F.coalesce("mapped_spend", F.lit(0.0)), "account_spend").alias("mapped_pct"),
    )


# ------------------------------------------------------------------ cost per booking


def store_city_dim(stores: DataFrame, exclude: Sequence[str], drop_excluded_city: bool = False) -> DataFrame:
    """``(pos, city)`` of directory stores other than ``exclude`` (optionally also without their cities)."""
    dim = domestic_stores(stores, exclude)
    if drop_excluded_city:
        dim = dim.join(stores.filter(F.col("pos_code").isin(*exclude)).select("city"), "city", "left_anti")
    return dim.select(F.col("pos_code").alias("pos"), "city")


def city_monthly_visits(
    bookings: DataFrame,
    stores: DataFrame,
    since: date | None = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """``(city, month, bookings)``: visits at directory stores by store city."""
    return (
        visits(bookings, since=since)
        .join(store_city_dim(stores, exclude), "pos", "inner")
        .groupBy("city", "month")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )


def cpa(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Ad cost per booking per city and month, and per city over its months with bookings."""
    spend = ad_spend_monthly_city(ad_regions, region_cities, as_of).select("city", "month", "total_spend")
    monthly = city_monthly_visits(bookings, stores, since, exclude).join(spend, ["city", "month"], "left").select(
        "city", "month", "bookings", F.coalesce("total_spend", F.lit(0.0)).alias("spend")
    )
    rolled = (
        monthly.rollup("city", "month")
        .agg(F.sum("bookings").alias("bookings"), money_sum("spend").alias("spend"), F.grouping_id().alias("_g"))
        .filter(F.col("_g") < 3)
    )
    return rolled.select(
        "city", "month", F.col("bookings").cast("long"), "spend", safe_div("spend", "bookings").alias("cpa")
    )


def cpa_new_customers(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Ad cost per new-customer booking per city, new-customer order value and return on ad spend."""
    start, end = trailing_months(as_of, 12)
    spend = (
        ad_spend_monthly_city(ad_regions, region_cities, as_of)
        .filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
        .groupBy("city")
        .agg(money_sum("total_spend").alias("spend"))
    )
    dim = store_city_dim(stores, exclude)
    v = visits(bookings, since=start, until=end).join(dim, "pos", "inner")
    vis = (
        totals_by_kind(v, "client_id", customers, ["city"], {"new_bookings": F.count(F.lit(1))})
        .filter(F.col("kind") == "new")
        .select("city", "new_bookings")
    )
    s = sale_lines(lines, since=start, until=end).filter(F.col("is_glasses") == 1)
    s = s.join(dim.withColumnRenamed("pos", "sale_team"), "sale_team", "inner")
    aov = (
        totals_by_kind(s, "client_unique_id", customers, ["city"], {"_sum": F.sum(PRICE), "_lines": F.count(F.lit(1))})
        .filter(F.col("kind") == "new")
        .select("city", (F.col("_sum").cast("double") / F.col("_lines")).alias("new_aov"))
    )
    out = (
        spend.join(vis, "city", "full")
        .join(aov, "city", "left")
        .select(
            "city",
            F.coalesce("spend", F.lit(0.0)).alias("spend"),
            F.coalesce("new_bookings", F.lit(0)).cast("long").alias("new_bookings"),
            "new_aov",
        )
        .filter((F.col("spend") > 0) | (F.col("new_bookings") > 0))
    )
    return out.select(
        "city",
        "spend",
        "new_bookings",
        safe_div("spend", "new_bookings").alias("new_cpa"),
        F.lit(0.0).alias("returning_cpa"),
        "new_aov",
    ).withColumn("roas", safe_div("new_aov", "new_cpa"))


def city_ad_volume(
    ad_regions: DataFrame, region_cities: DataFrame, start: date | None = None, end: date | None = None
) -> DataFrame:
    """``(city, month, impressions, clicks)`` of dated regional rows, shared over mapped cities."""
    rows = ad_regions.distinct().filter(F.col("month").isNotNull())
    if start is not None:
        rows = rows.filter((F.col("month") >= F.lit(start)) & (F.col("month") < F.lit(end)))
    return rows.join(region_shares(region_cities), ["platform", "region"], "inner").select(
        "city",
        "month",
        (F.col("impressions") * F.col("share")).alias("impressions"),
        (F.col("clicks") * F.col("share")).alias("clicks"),
    )


FUNNEL_STAGES = ("impressions", "clicks", "bookings", "done", "orders", "revenue")


def funnel(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    lines: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Stage totals from ad impressions to revenue per store city, with each stage's rate from the previous."""
    start, end = trailing_months(as_of, 12)
    dim = store_city_dim(stores, exclude, drop_excluded_city=True)
    ads = city_ad_volume(ad_regions, region_cities, start, end).groupBy("city").agg(
        F.sum("impressions").alias("impressions"), F.sum("clicks").alias("clicks")
    )
    vis = (
        visits(bookings, since=start, until=end)
        .join(dim, "pos", "inner")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("bookings"), _count_if(F.col("status_post") == "done").alias("done"))
    )
    s = sale_lines(lines, since=start, until=end)
    sal = (
        s.join(dim.withColumnRenamed("pos", "sale_team"), "sale_team", "inner")
        .groupBy("city")
        .agg(F.count_distinct("order_number").alias("orders"), F.sum(PRICE).alias("revenue"))
    )
    cities = dim.select("city").distinct()
    wide = cities.join(ads, "city", "left").join(vis, "city", "left").join(sal, "city", "left")
    stages = F.array(
        *[
            F.struct(F.lit(i + 1).alias("step"), F.lit(name).alias("stage"), F.coalesce(F.col(name).cast("double"), F.lit(0.0)).alias("value"))
            for i, name in enumerate(FUNNEL_STAGES)
        ]
    )
    long = wide.select("city", F.explode(stages).alias("s")).select("city", "s.step", "s.stage", "s.value")
    prev = F.lag("value").over(Window.partitionBy("city").orderBy("step"))
    return long.withColumn("rate", safe_div(F.col("value"), prev))


# ------------------------------------------------------------------ search


def brand_city_clicks(
    search_terms: DataFrame, stores: DataFrame, brand: str = DEFAULTS.brand, exclude: Sequence[str] = ()
) -> DataFrame:
    """``(city, month, brand_clicks)`` of dated queries naming the brand and a store city."""
    cities = stores
    if exclude:
        cities = store_city_dim(stores, exclude, drop_excluded_city=True).withColumnRenamed("pos", "pos_code")
    return city_clicks(search_terms, cities, F.col("_q").contains(brand)).withColumnRenamed("clicks", "brand_clicks")


def city_clicks(search_terms: DataFrame, stores: DataFrame, wanted: Column) -> DataFrame:
    """``(city, month, clicks)`` of dated queries naming a city of ``stores``; ``wanted`` tests the folded text ``_q``."""
    city_keys = stores.select("city", fold_polish("city").alias("_key")).distinct()
    q = search_terms.filter(F.col("month").isNotNull()).select(fold_polish("query").alias("_q"), "month", "clicks").filter(wanted)
    # Every query is tested against each store city. Spark broadcasts the cities after a check of their size.
    matched = q.join(city_keys, F.col("_q").contains(F.col("_key")), "inner")
    return matched.groupBy("city", "month").agg(F.sum("clicks").alias("clicks"))


def pearson(x: str | Column, y: str | Column) -> list[Column]:
    """``n`` and sample Pearson ``r`` of complete pairs; r is NULL for fewer than 3 pairs or a constant series."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xs, ys = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    n = F.count(xs)
    sxx = F.sum(xs * xs) - F.sum(xs) * F.sum(xs) / n
    syy = F.sum(ys * ys) - F.sum(ys) * F.sum(ys) / n
    sxy = F.sum(xs * ys) - F.sum(xs) * F.sum(ys) / n
    # Clipped to [-1, 1] against rounding; greatest/least skip NULLs, so clip inside the guard.
    r = F.when(
        (n >= 3) & (sxx > 0) & (syy > 0),
        F.least(F.greatest(sxy / F.sqrt(sxx * syy), F.lit(-1.0)), F.lit(1.0)),
    )
    return [n.alias("n"), r.alias("r")]


def brand_barometer(
    search_terms: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    brand: str = DEFAULTS.brand,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Monthly brand-plus-city search clicks per store city, the monthly change, correlation with next month's visits."""
    clicks = brand_city_clicks(search_terms, stores, brand)
    prev = clicks.select("city", F.add_months("month", 1).alias("month"), F.col("brand_clicks").alias("_prev"))
    nxt = city_monthly_visits(bookings, stores, since, exclude).select(
        "city", F.add_months("month", -1).alias("month"), F.col("bookings").alias("_next_visits")
    )
    corr = clicks.join(nxt, ["city", "month"], "inner").groupBy("city").agg(*pearson("brand_clicks", "_next_visits"))
    return (
        clicks.join(prev, ["city", "month"], "left")
        .join(corr.select("city", F.col("r").alias("corr_next")), "city", "left")
        .select("city", "month", "brand_clicks", change_pct("brand_clicks", "_prev").alias("mom_pct"), "corr_next")
    )


def brand_gap(
    search_terms: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    brand: str = DEFAULTS.brand,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Store cities whose share of brand searches lags their share of visits."""
    dim = store_city_dim(stores, exclude, drop_excluded_city=True)
    cities = dim.select("city").distinct()
    clicks = brand_city_clicks(search_terms, stores, brand).join(cities, "city", "left_semi").groupBy("city").agg(
        F.sum("brand_clicks").alias("_clicks")
    )
    vis = city_monthly_visits(bookings, stores, since, exclude).join(cities, "city", "left_semi").groupBy("city").agg(
        F.sum("bookings").alias("_visits")
    )
    per_city = cities.join(clicks, "city", "left").join(vis, "city", "left").fillna(0, ["_clicks", "_visits"])
    totals = per_city.agg(F.sum("_clicks").alias("_all_clicks"), F.sum("_visits").alias("_all_visits"))
    return with_totals(per_city, totals).select(
        "city",
        pct("_clicks", "_all_clicks", 0.0).alias("search_share"),
        pct("_visits", "_all_visits", 0.0).alias("booking_share"),
    ).withColumn("gap_pts", F.col("booking_share") - F.col("search_share"))


def targeting_accuracy(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Each city's share of mapped ad spend against its share of visits."""
    spend = ad_spend_monthly_city(ad_regions, region_cities, as_of).groupBy("city").agg(money_sum("total_spend").alias("_spend"))
    vis = city_monthly_visits(bookings, stores, since, exclude).groupBy("city").agg(F.sum("bookings").alias("_visits"))
    both = spend.join(vis, "city", "full").fillna(0, ["_spend", "_visits"])
    totals = both.agg(money_sum("_spend").alias("_all_spend"), F.sum("_visits").alias("_all_visits"))
    return with_totals(both, totals).select(
        "city",
        pct("_spend", "_all_spend", 0.0).alias("spend_share"),
        pct("_visits", "_all_visits", 0.0).alias("booking_share"),
    ).withColumn("diff_pts", F.col("spend_share") - F.col("booking_share"))


def organic_health(search_terms: DataFrame, brand: str = DEFAULTS.brand) -> DataFrame:
    """Monthly organic clicks, click-through rate, brand share of clicks and fall from the running peak."""
    branded = F.lower(F.col("query")).contains(brand.lower())
    per_month = (
        search_terms.filter(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
            F.sum(F.when(branded, F.col("clicks"))).alias("_brand"),
        )
    )
    # One row per month: the running peak is a window over a calendar-sized table.
    peak = F.max("clicks").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.withColumn("_peak", peak).select(
        "month",
        "clicks",
        "impressions",
        pct("clicks", "impressions").alias("ctr_pct"),
        pct(F.coalesce("_brand", F.lit(0)), "clicks").alias("brand_share_pct"),
        pct(F.col("_peak") - F.col("clicks"), "_peak").alias("fall_from_peak_pct"),
    )


def top_nonbrand_queries(search_terms: DataFrame, brand: str = DEFAULTS.brand, k: int = 10) -> DataFrame:
    """The ``k`` non-brand queries with the most clicks, with impression-weighted mean position."""
    per_query = (
        search_terms.filter(~F.lower(F.col("query")).contains(brand.lower()))
        .groupBy("query")
        .agg(
            F.sum("clicks").alias("clicks"),
            F.sum("impressions").alias("impressions"),
            F.sum(F.col("position") * F.col("impressions")).alias("_pos_weight"),
        )
        .withColumn("position", safe_div("_pos_weight", "impressions"))
    )
    top = rank_top(per_query, [F.col("clicks").desc(), F.col("query").asc()], k)
    return top.select("rank", "query", "clicks", "impressions", "position")
