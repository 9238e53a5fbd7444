"""How things develop over time: age bands by area, ad spend and exam capacity, repeat purchases, booking states."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import pct, safe_div
from eyeledger.operators.clean import exclude_values, known_client, sale_lines, visits
from eyeledger.operators.measures import change_pct, month_floor, trailing_months
from eyeledger.params import DEFAULTS
from eyeledger.plans.marketing import ad_spend_monthly_city
from eyeledger.plans.marts import demographic_lines

PRICE = "product_price_gross_in_pln"


def age_city_trend(lines: DataFrame, customers: DataFrame, stores: DataFrame, as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Glasses revenue per market area, age band and month, and for the last twelve complete months (month NULL).

    Both are compared with the same months a year earlier. A line is dealt to its month and to its
    twelve-month period, each named by its last month, so one aggregation and one join serve both.
    """
    (start, end), (earlier, _) = trailing_months(as_of), trailing_months(as_of, back=1)
    of_year = F.when(F.col("month") >= F.lit(start), F.add_months(F.lit(end), -1)).otherwise(F.add_months(F.lit(start), -1))
    in_year = (F.col("month") >= F.lit(earlier)) & (F.col("month") < F.lit(end))
    periods = F.array(F.struct(F.lit(1).alias("months"), F.col("month").alias("last")), F.when(in_year, F.struct(F.lit(12).alias("months"), of_year.alias("last"))))
    areas = stores.select(F.col("pos_code").alias("sale_team"), "area")
    dealt = demographic_lines(lines, customers).join(areas, "sale_team").withColumn("period", F.explode(F.array_compact(periods)))
    cells = dealt.groupBy("area", "age_group", "period.months", "period.last").agg(
        F.coalesce(F.sum(PRICE), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("order_number").alias("orders"),
        F.count_distinct("client_unique_id").alias("clients"),
    )
    before = cells.select("area", "age_group", "months", F.add_months("last", 12).alias("last"), F.col("revenue").alias("_before"))
    whole = F.sum("revenue").over(Window.partitionBy("area", "months", "last"))
    compared = cells.withColumn("share_pct", pct("revenue", whole)).join(before, ["area", "age_group", "months", "last"], "left")
    return compared.filter((F.col("months") == 1) | (F.col("last") >= F.lit(start))).select(
        "area",
        "age_group",
        F.when(F.col("months") == 1, F.col("last")).alias("month"),
        "revenue",
        "orders",
        "clients",
        safe_div("revenue", "orders").alias("aov"),
        "share_pct",
        change_pct("revenue", "_before").alias("yoy_pct"),
    )


def spend_fill_correlation(
    ad_regions: DataFrame,
    region_cities: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    amount: float = 5000.0,
) -> DataFrame:
    """How ad spend of a month goes with the share of exam capacity filled in the next, per city and platform.

    ``effect_5k_pts`` is the change in percentage points that the least-squares line gives for ``amount`` more.
    """
    cities = stores.filter(exclude_values("pos_code", list(exclude), keep_null=False)).select(F.col("pos_code").alias("pos"), "city")
    per_store = visits(bookings, since=DEFAULTS.since, until=month_floor(as_of), exclude=exclude, keep_null_pos=False).groupBy("pos", "month").count()
    capacity = F.count(F.lit(1)) * (DEFAULTS.exams_per_day * DEFAULTS.days_per_month)
    fill = per_store.join(cities, "pos").groupBy("city", "month").agg(pct(F.sum("count"), capacity).alias("fill"))
    spend = ad_spend_monthly_city(ad_regions, region_cities, as_of).select(
        "city",
        F.add_months("month", 1).alias("month"),
        F.explode(F.create_map(F.lit("meta"), "meta_spend", F.lit("google"), "google_spend")).alias("platform", "spend"),
    )
    varied = (F.count(F.lit(1)) >= 3) & (F.min("spend") < F.max("spend")) & (F.min("fill") < F.max("fill"))
    r = safe_div(F.covar_samp("spend", "fill"), F.stddev_samp("spend") * F.stddev_samp("fill"))
    return spend.join(fill, ["city", "month"]).groupBy("city", "platform").agg(
        F.count(F.lit(1)).alias("n"),
        F.when(varied, r).alias("r"),
        F.when(varied, amount * F.regr_slope("fill", "spend")).alias("effect_5k_pts"),
    )


def repurchase_curve(lines: DataFrame, as_of: date = DEFAULTS.as_of, walk_in: str = DEFAULTS.walk_in_client) -> DataFrame:
    """Share of glasses buyers back within each number of months, by year of the first purchase and for all (NULL).

    A Kaplan-Meier estimate: a buyer counts as at risk only for as many months as the data follow
    them. Of a client only the distinct days of purchase are gathered.
    """
    bought = sale_lines(lines).filter((F.col("is_glasses") == 1) & (F.col("order_date") <= F.lit(as_of)) & known_client("client_unique_id", walk_in))
    days = bought.groupBy("client_unique_id").agg(F.array_sort(F.collect_set("order_date")).alias("days"))
    start, back = F.get("days", F.lit(0)), F.get("days", F.lit(1))
    end = F.coalesce(back, F.lit(as_of))
    span = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start) - (F.day(end) < F.day(start)).cast("int")
    spans = days.select(F.year(start).alias("year"), span.alias("months"), back.isNotNull().cast("int").alias("returned"))
    # From here on there is one row per year and number of months, however many clients there are.
    ended = spans.groupBy("year", "months").agg(F.count(F.lit(1)).alias("ended"), F.sum("returned").alias("returned"))
    ended = ended.select(F.explode(F.array(F.col("year"), F.lit(None))).alias("first_year"), "months", "ended", "returned")
    ended = ended.groupBy("first_year", "months").agg(F.sum("ended").alias("ended"), F.sum("returned").alias("returned"))
    every = ended.groupBy("first_year").agg(F.max("months").alias("last")).select("first_year", F.explode(F.sequence(F.lit(0), "last")).alias("months"))
    same = F.col("e.first_year").eqNullSafe(F.col("o.first_year")) & (F.col("e.months") == F.col("o.months"))
    rows = every.alias("e").join(ended.alias("o"), same, "left").select("e.first_year", "e.months", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("ended", "returned")))
    up, down = Window.partitionBy("first_year").orderBy("months"), Window.partitionBy("first_year").orderBy(F.desc("months"))
    rows = rows.withColumn("at_risk", F.sum("ended").over(down))
    stayed = F.product(1 - F.col("returned") / F.col("at_risk")).over(up)
    return rows.select("first_year", "months", "at_risk", "returned", (100 * (1 - stayed)).alias("returned_pct"))


def booking_history(bookings: DataFrame) -> DataFrame:
    """Every state of each booking with the time from which and to which (NULL: still) it held.

    Consecutive exports of a booking that agree in everything but their time are one state.
    """
    values = [c for c in bookings.columns if c not in ("event_id", "exported_at")]
    order = Window.partitionBy("event_id").orderBy("exported_at")
    state = F.struct(*values)
    first = F.row_number().over(order) == 1
    marked = bookings.distinct().withColumn("_new", first | ~F.lag(state).over(order).eqNullSafe(state))
    states = marked.filter("_new").withColumn("valid_to", F.lead("exported_at").over(order))
    return states.select("event_id", F.col("exported_at").alias("valid_from"), "valid_to", *values)
