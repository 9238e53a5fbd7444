"""Product analyses: model rankings, lens mix, premium share, ticket build-up, floor productivity."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import exact_mean, not_blank, pct, quarter_start, safe_div
from eyeledger.operators.clean import domestic_stores, sale_lines
from eyeledger.operators.measures import rank_top, share_within, trailing_months, with_totals
from eyeledger.plans import marts
from eyeledger.plans.bookings import totals_by_kind
from eyeledger.params import DEFAULTS

PRICE = "product_price_gross_in_pln"


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def named_glasses(
    lines: DataFrame,
    since: date | None,
    until: date | None = None,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
    keep_null_team: bool = True,
) -> DataFrame:
    return sale_lines(lines, since=since, until=until, exclude_teams=exclude_teams, keep_null_team=keep_null_team).filter(
        (F.col("is_glasses") == 1) & not_blank("product_name")
    )


def product_ranking(
    lines: DataFrame,
    as_of: date = DEFAULTS.as_of,
    k: int = 10,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Top frame models of the last 12 months by line count; shares are taken before the cut."""
    start, end = trailing_months(as_of, 12)
    g = named_glasses(lines, start, end, exclude_teams)
    per_model = g.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("qty"), F.sum(PRICE).alias("_revenue"), exact_mean(PRICE).alias("avg_price")
    )
    totals = g.agg(F.count(F.lit(1)).alias("_all_qty"), F.sum(PRICE).alias("_all_revenue"))
    shares = with_totals(per_model, totals).select(
        "product_name",
        "qty",
        pct("qty", "_all_qty").alias("qty_pct"),
        F.col("_revenue").cast("decimal(28,2)").alias("revenue"),
        pct(F.col("_revenue"), F.col("_all_revenue")).alias("revenue_pct"),
        "avg_price",
    )
    top = rank_top(shares, [F.col("qty").desc(), F.col("revenue").desc(), F.col("product_name").asc()], k)
    return top.select("rank", "product_name", "qty", "qty_pct", "revenue", "revenue_pct", "avg_price")


def product_velocity(
    lines: DataFrame,
    since: date = DEFAULTS.since,
    k: int = 10,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Quarterly network rank of frame models, movement from the previous quarter, streak at number one."""
    g = named_glasses(lines, since, exclude_teams=exclude_teams, keep_null_team=False)
    per_q = g.groupBy(quarter_start("order_date").alias("quarter"), "product_name").agg(
        F.count(F.lit(1)).alias("qty")
    )
    by_q = Window.partitionBy("quarter").orderBy(F.col("qty").desc(), F.col("product_name").asc())
    ranked = per_q.withColumn("rank", F.row_number().over(by_q).cast("int"))
    prev = ranked.select(
        F.add_months("quarter", 3).alias("quarter"), "product_name", F.col("rank").alias("prev_rank")
    )
    tops = ranked.filter(F.col("rank") == 1).select("quarter", "product_name")
    q_index = (F.year("quarter") * 4 + (F.month("quarter") - 1) / 3).cast("int")
    by_model = Window.partitionBy("product_name").orderBy("quarter")
    runs = (
        tops.withColumn("_island", q_index - F.row_number().over(by_model))
        .withColumn(
            "top_run",
            F.row_number().over(Window.partitionBy("product_name", "_island").orderBy("quarter")).cast("int"),
        )
        .select("quarter", "product_name", "top_run")
    )
    out = ranked.filter(F.col("rank") <= k).join(prev, ["quarter", "product_name"], "left").join(
        runs, ["quarter", "product_name"], "left"
    )
    return out.select(
        "quarter",
        "product_name",
        "qty",
        "rank",
        "prev_rank",
        F.when(F.col("prev_rank").isNull(), "new")
        .when(F.col("rank") < F.col("prev_rank"), "rising")
        .when(F.col("rank") > F.col("prev_rank"), "falling")
        .otherwise("steady")
        .alias("movement"),
        F.coalesce("top_run", F.lit(0)).cast("int").alias("top_run"),
    )


def glasses_at_stores(
    lines: DataFrame, stores: DataFrame, since: date | None, until: date | None, exclude: Sequence[str]
) -> DataFrame:
    """Distinct glasses lines of directory stores (not excluded), with the store city."""
    s = sale_lines(lines, since=since, until=until).filter(F.col("is_glasses") == 1)
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("sale_team"), "city")
    return s.join(dim, "sale_team", "inner")


def premium_share(
    lines: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Share of premium aspheric lenses among glasses per store city and month, on two bases."""
    g = glasses_at_stores(lines, stores, since, None, exclude)
    agg = g.groupBy("city", "month").agg(
        _count_if(F.col("product_construction") == "Asfera").alias("asfera"),
        _count_if(F.col("product_construction") == "Sfera").alias("sfera"),
        F.count(F.lit(1)).alias("glasses_lines"),
    )
    return agg.withColumn("premium_pct", pct("asfera", F.col("asfera") + F.col("sfera"))).withColumn(
        "premium_pct_all", pct("asfera", "glasses_lines")
    )


# Lens attributes whose mix is reported.
MIX_ATTRIBUTES = ("product_offer", "product_index", "product_coat")


def product_mix(
    lines: DataFrame,
    customers: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Share of glasses lines and mean price by lens offer, index and coating, per customer kind."""
    g = sale_lines(lines, since=since, exclude_teams=exclude_teams).filter(F.col("is_glasses") == 1)
    attrs = F.array(
        *[F.struct(F.lit(a).alias("attribute"), F.coalesce(F.col(a), F.lit("unknown")).alias("value")) for a in MIX_ATTRIBUTES]
    )
    long = g.select("client_unique_id", F.explode(attrs).alias("a"), F.col(PRICE)).select(
        "client_unique_id", F.col("a.attribute").alias("attribute"), F.col("a.value").alias("value"), F.col(PRICE)
    )
    per_kind = totals_by_kind(
        long,
        "client_unique_id",
        customers,
        ["attribute", "value"],
        {"lines": F.count(F.lit(1)), "_price_sum": F.sum(PRICE), "_priced": F.count(PRICE)},
    )
    # Each line counts once for its own kind and once for 'all'.
    both = per_kind.select(
        F.explode(F.array(F.col("kind"), F.lit("all"))).alias("kind"), "attribute", "value", "lines", "_price_sum", "_priced"
    )
    agg = both.groupBy("kind", "attribute", "value").agg(
        F.sum("lines").alias("lines"),
        (F.sum("_price_sum").cast("double") / F.sum("_priced")).alias("avg_price"),
    )
    return agg.select(
        "kind", "attribute", "value", "lines", share_within("lines", "kind", "attribute").alias("share_pct"), "avg_price"
    )


def ticket_waterfall(
    lines: DataFrame,
    since: date = DEFAULTS.since,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Average order ticket built up from glasses lines and other lines."""
    s = sale_lines(lines, since=since, exclude_teams=exclude_teams).filter(F.col(PRICE).isNotNull())
    glasses = F.col("is_glasses") == 1
    t = s.agg(
        F.count_distinct("order_number").alias("_orders"),
        F.sum(F.when(glasses, F.col(PRICE))).cast("double").alias("_g"),
        F.sum(F.when(F.col("is_glasses") == 0, F.col(PRICE))).cast("double").alias("_o"),
        F.sum(PRICE).cast("double").alias("_t"),
    )
    g = F.coalesce(F.col("_g"), F.lit(0.0)) / F.col("_orders")
    o = F.coalesce(F.col("_o"), F.lit(0.0)) / F.col("_orders")
    tt = F.coalesce(F.col("_t"), F.lit(0.0)) / F.col("_orders")
    steps = F.array(
        F.struct(F.lit(1).alias("step"), F.lit("glasses").alias("component"), g.alias("value"), g.alias("running")),
        F.struct(F.lit(2).alias("step"), F.lit("other").alias("component"), o.alias("value"), (g + o).alias("running")),
        F.struct(F.lit(3).alias("step"), F.lit("ticket").alias("component"), tt.alias("value"), tt.alias("running")),
    )
    return t.filter(F.col("_orders") > 0).select(F.explode(steps).alias("s")).select("s.*")


def space_productivity(
    lines: DataFrame,
    bookings: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
) -> DataFrame:
    """Monthly glasses revenue and exam visits per square metre of sales floor per store."""
    sales = marts.sales_monthly(lines, stores, since=since).select(
        F.col("sale_team").alias("pos"), "month", "glasses_revenue"
    )
    exams = marts.events_monthly(bookings, stores, since=since).select("pos", "month", F.col("total").alias("bookings"))
    dim = domestic_stores(stores, exclude).filter(F.col("m2_sala").isNotNull()).select(
        F.col("pos_code").alias("pos"), "m2_sala"
    )
    both = sales.join(exams, ["pos", "month"], "full").join(dim, "pos", "inner")
    out = both.select(
        "pos",
        "month",
        F.coalesce("glasses_revenue", F.lit(0)).cast("decimal(28,2)").alias("glasses_revenue"),
        F.coalesce("bookings", F.lit(0)).cast("long").alias("bookings"),
        "m2_sala",
    ).filter((F.col("glasses_revenue") != 0) | (F.col("bookings") != 0))
    return out.withColumn("revenue_per_m2", safe_div(F.col("glasses_revenue").cast("double"), "m2_sala")).withColumn(
        "bookings_per_m2", safe_div("bookings", "m2_sala")
    )


# Names that readers outside the data team know, by lens attribute and code.
LENS_NAMES = {
    "construction": {"Sfera": "Standard", "Asfera": "Premium"},
    "index": {"1.5": "Basic", "1.6": "Slim", "1.67": "Ultra-Slim", "1.74": "Invisible"},
    "offer": {"Blue Block": "Digital Protection", "Relax": "Comfort Vision", "Classic": "Essential"},
}


def lens_mix(
    lines: DataFrame,
    stores: DataFrame,
    since: date = DEFAULTS.since,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    names: dict[str, dict[str, str]] = LENS_NAMES,
) -> DataFrame:
    """Glasses lines per city, month, lens attribute and business name; codes with the same name count together."""
    g = glasses_at_stores(lines, stores, since, None, exclude)
    code = {a: F.col(f"product_{a}") for a in names} | {"index": F.translate("product_index", ",", ".")}
    # Codes without a name keep their own text.
    written = {a: F.when(F.col(f"product_{a}") == "", None).otherwise(F.col(f"product_{a}")) for a in names}

    def name(attribute: str) -> Column:
        known = F.create_map(*[F.lit(x) for pair in names[attribute].items() for x in pair])
        return F.coalesce(F.try_element_at(known, code[attribute]), written[attribute], F.lit("unknown"))

    each = F.explode(F.array(*[F.struct(F.lit(a).alias("attribute"), name(a).alias("name")) for a in names]))
    named = g.select("city", "month", PRICE, each.alias("lens")).groupBy("city", "month", "lens.attribute", "lens.name")
    mix = named.agg(F.count(F.lit(1)).alias("lines"), F.sum(PRICE).alias("revenue"), exact_mean(PRICE).alias("avg_price"))
    return mix.select(
        "city",
        "month",
        "attribute",
        "name",
        "lines",
        pct("lines", F.sum("lines").over(Window.partitionBy("city", "month", "attribute"))).alias("share_pct"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        "avg_price",
    )
