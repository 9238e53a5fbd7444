"""Statistics over city x month series: correlations, autocorrelation, anomalies, forecasts, sketches.

Every statistic is an aggregate of sums over a group (n, sums, sums of
squares and products), so it runs as one partial/final aggregation per
city. Months are matched by calendar (equi-joins on shifted month keys),
never by position, so a missing month cannot pair two wrong months.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import quarter_start, safe_div
from eyeledger.operators.clean import known_client, sale_lines, visits
from eyeledger.operators.measures import add_months, month_floor, with_totals
from eyeledger.plans.marketing import ad_spend_monthly_city, city_ad_volume, city_monthly_visits, pearson, store_city_dim
from eyeledger.plans.marts import traffic_monthly
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"


def city_monthly_entries(footfall: DataFrame, stores: DataFrame) -> DataFrame:
    """``(city, month, entries)``: footfall of counter teams that are directory store codes."""
    t = traffic_monthly(footfall, stores).filter(F.col("city").isNotNull())
    return t.groupBy("city", "month").agg(F.sum("total_entries").alias("entries"))


def pearson_by_city(
    footfall: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Per store city, correlation between monthly footfall entries and monthly exam visits."""
    pairs = city_monthly_entries(footfall, stores).join(
        city_monthly_visits(bookings, stores, since, exclude), ["city", "month"], "inner"
    )
    return pairs.groupBy("city").agg(*pearson("entries", "bookings"))


def lagged_correlation(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    footfall: DataFrame,
    stores: DataFrame,
    lags: Sequence[int] = (0, 1, 2),
) -> DataFrame:
    """Correlation of monthly ad impressions with footfall entries ``lag`` months later, per city."""
    impressions = city_ad_volume(ad_regions, region_cities).groupBy("city", "month").agg(
        F.sum("impressions").alias("impressions")
    )
    entries = city_monthly_entries(footfall, stores)
    shifted = impressions.select(
        "city", F.explode(F.array(*[F.lit(k) for k in lags])).alias("lag"), "month", "impressions"
    ).withColumn("month", F.expr("add_months(month, lag)"))
    pairs = shifted.join(entries, ["city", "month"], "inner")
    return pairs.groupBy("city", F.col("lag").cast("int").alias("lag")).agg(*pearson("impressions", "entries"))


def differenced_pairs(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """``(city, month, dx, dy)``: month-on-month changes of ad spend (x) and visits (y), both present."""

    def diff(df: DataFrame, value: str, out: str) -> DataFrame:
        prev = df.select("city", F.add_months("month", 1).alias("month"), F.col(value).alias("_prev"))
        return df.join(prev, ["city", "month"], "inner").select(
            "city", "month", (F.col(value).cast("double") - F.col("_prev")).alias(out)
        )

    spend = ad_spend_monthly_city(ad_regions, region_cities, as_of).select("city", "month", "total_spend")
    vis = city_monthly_visits(bookings, stores, since, exclude)
    return diff(spend, "total_spend", "dx").join(diff(vis, "bookings", "dy"), ["city", "month"], "inner")


def t_two_sided_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of Pearson ``r`` under Student's t with ``n - 2`` degrees of freedom.

    Uses the regularised incomplete beta ``I(df / (df + t^2); df / 2, 1 / 2)`` of
    the Commons Math library that ships with Spark, called on the JVM.
    """
    df = (n - 2).cast("double")
    t2 = df * r * r / (F.lit(1.0) - r * r)
    x = df / (df + t2)
    beta = F.call_function(
        "reflect",
        F.lit("org.apache.commons.math3.special.Beta"),
        F.lit("regularizedBeta"),
        x,
        df / 2,
        F.lit(0.5),
    ).cast("double")
    return F.when(r.isNull(), F.lit(None).cast("double")).when(F.abs(r) >= 1.0, F.lit(0.0)).otherwise(beta)


def differenced_correlation(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    alpha: float = 0.05,
    min_pairs: int = 3,
    as_of: date = DEFAULTS.as_of,
) -> DataFrame:
    """Correlation of month-on-month changes in ad spend and visits, with a Bonferroni-corrected test."""
    pairs = differenced_pairs(ad_regions, region_cities, bookings, stores, as_of)
    stats = pairs.groupBy("city").agg(*pearson("dx", "dy")).filter(F.col("n") >= min_pairs)
    stats = stats.withColumn(
        "t", F.when(F.abs(F.col("r")) < 1, F.col("r") * F.sqrt(F.col("n") - 2) / F.sqrt(1 - F.col("r") * F.col("r")))
    ).withColumn("p", t_two_sided_p(F.col("r"), F.col("n")))
    tests = stats.agg(F.count("p").alias("_tests"))
    return with_totals(stats, tests).withColumn("threshold", F.lit(alpha) / F.col("_tests")).select(
        "city", "n", "r", "t", "p", "threshold", (F.col("p") < F.col("threshold")).alias("significant")
    )


def durbin_watson(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    min_pairs: int = 3,
    as_of: date = DEFAULTS.as_of,
) -> DataFrame:
    """Durbin-Watson statistic of residuals of differenced visits regressed on differenced ad spend."""
    pairs = differenced_pairs(ad_regions, region_cities, bookings, stores, as_of)
    fit = pairs.groupBy("city").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("dx").alias("_mx"),
        F.avg("dy").alias("_my"),
        (F.sum(F.col("dx") * F.col("dx")) - F.sum("dx") * F.sum("dx") / F.count(F.lit(1))).alias("_sxx"),
        (F.sum(F.col("dx") * F.col("dy")) - F.sum("dx") * F.sum("dy") / F.count(F.lit(1))).alias("_sxy"),
    ).filter(F.col("n") >= min_pairs)
    fit = fit.withColumn("slope", F.when(F.col("_sxx") > 0, F.col("_sxy") / F.col("_sxx"))).withColumn(
        "intercept", F.col("_my") - F.col("slope") * F.col("_mx")
    )
    resid = pairs.join(fit.select("city", "slope", "intercept"), "city", "inner").withColumn(
        "e", F.col("dy") - F.col("intercept") - F.col("slope") * F.col("dx")
    )
    by_city = Window.partitionBy("city").orderBy("month")
    resid = resid.withColumn("_de", F.col("e") - F.lag("e").over(by_city))
    sums = resid.groupBy("city").agg(F.sum(F.col("_de") * F.col("_de")).alias("_num"), F.sum(F.col("e") * F.col("e")).alias("_den"))
    return fit.join(sums, "city", "left").select(
        "city", "n", "slope", "intercept", F.when(F.col("slope").isNotNull(), safe_div("_num", "_den")).alias("dw")
    )


def zscore_anomalies(
    bookings: DataFrame,
    stores: DataFrame,
    threshold: float = 2.0,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Months whose visit count lies more than ``threshold`` standard deviations from the city's mean."""
    m = city_monthly_visits(bookings, stores, since, exclude)
    by_city = Window.partitionBy("city")
    x = F.col("bookings").cast("double")
    n = F.count(x).over(by_city)
    sx, sxx = F.sum(x).over(by_city), F.sum(x * x).over(by_city)
    # Sample deviation from sums: exact sums of integer counts, so the result does not depend on row order.
    scored = (
        m.withColumn("mean", sx / n)
        .withColumn("sd", F.when(n > 1, F.sqrt((sxx - sx * sx / n) / (n - 1))))
        .withColumn("z", F.when(F.col("sd") > 0, (F.col("bookings") - F.col("mean")) / F.col("sd")))
    )
    return scored.filter(F.abs(F.col("z")) > threshold).select(
        "city", "month", F.col("bookings").alias("visits"), "mean", "sd", "z"
    )


def seasonal_forecast(
    bookings: DataFrame,
    stores: DataFrame,
    first_month: date = DEFAULTS.since,
    as_of: date = DEFAULTS.as_of,
    horizon: int = 6,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Visits forecast per city: least-squares linear trend times a calendar-month seasonal factor."""
    last = add_months(month_floor(as_of), -1)
    vis = city_monthly_visits(bookings, stores, first_month, exclude).filter(F.col("month") <= F.lit(last))
    cities = store_city_dim(stores, exclude).select("city").distinct()
    spine = cities.select(
        "city", F.explode(F.sequence(F.lit(first_month), F.lit(last), F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    t_of = F.months_between("month", F.lit(first_month)).cast("int")
    series = spine.join(vis, ["city", "month"], "left").select(
        "city", "month", t_of.alias("t"), F.coalesce("bookings", F.lit(0)).cast("double").alias("y")
    )
    t, y = F.col("t").cast("double"), F.col("y")
    n = F.count(F.lit(1))
    slope = (n * F.sum(t * y) - F.sum(t) * F.sum(y)) / (n * F.sum(t * t) - F.sum(t) * F.sum(t))
    # Least squares from sums of integer months and counts: exact sums, order-independent result.
    fit = series.groupBy("city").agg(slope.alias("b"), F.sum(y).alias("_sy"), F.sum(t).alias("_st"), n.alias("_n")).select(
        "city", "b", ((F.col("_sy") - F.col("b") * F.col("_st")) / F.col("_n")).alias("a")
    )
    trended = series.join(fit, "city").withColumn("trend", F.col("a") + F.col("b") * F.col("t"))
    factors = (
        trended.filter(F.col("trend") > 0)
        .groupBy("city", F.month("month").alias("cal_month"))
        .agg(F.avg(F.col("y") / F.col("trend")).alias("factor"))
    )
    future = fit.select(
        "city",
        "a",
        "b",
        F.explode(
            F.sequence(F.lit(add_months(last, 1)), F.lit(add_months(last, horizon)), F.expr("INTERVAL 1 MONTH"))
        ).alias("month"),
    ).withColumn("trend", F.col("a") + F.col("b") * t_of)
    return (
        future.join(factors, (future["city"] == factors["city"]) & (F.month(future["month"]) == factors["cal_month"]), "left")
        .select(
            future["city"],
            "month",
            "trend",
            F.coalesce("factor", F.lit(1.0)).alias("factor"),
        )
        .withColumn("forecast", F.col("trend") * F.col("factor"))
    )


# ------------------------------------------------------------------ sketches


def client_reach_approx(
    bookings: DataFrame,
    lines: DataFrame,
    lg_config_k: int = 14,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    walk_in: str = DEFAULTS.walk_in_client,
) -> DataFrame:
    """Approximate distinct clients per store code and month across bookings and sales.

    A DataSketches HLL sketch per group: exact while a group is small (list
    and set modes), about 1.04 / sqrt(2^k) relative standard error beyond, a
    fixed-size buffer per group whatever its size, and mergeable, so the
    sketches could be stored and rolled up to coarser grains.
    """
    v = visits(bookings, since=since, exclude=exclude, keep_null_pos=False).filter(known_client("client_id", walk_in))
    ids = v.select(F.col("pos"), "month", F.col("client_id").alias("id"))
    s = lines.filter(known_client("client_unique_id", walk_in) & F.col("sale_team").isNotNull()).select(
        F.col("sale_team").alias("pos"), F.trunc("order_date", "month").alias("month"), F.col("client_unique_id").alias("id")
    )
    sketches = ids.unionByName(s).groupBy("pos", "month").agg(F.hll_sketch_agg("id", lg_config_k).alias("_sketch"))
    return sketches.select("pos", "month", F.hll_sketch_estimate("_sketch").alias("clients"))


def order_value_quantiles_approx(lines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of order value per sale team and quarter (bounded-memory sketch)."""
    orders = (
        sale_lines(lines)
        .groupBy("order_number", "sale_team", quarter_start("order_date").alias("quarter"))
        .agg(F.coalesce(F.sum(PRICE), F.lit(0)).cast("double").alias("value"))
    )
    q = F.percentile_approx("value", [0.5, 0.9], accuracy)
    return (
        orders.groupBy("sale_team", "quarter")
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select("sale_team", "quarter", "orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
