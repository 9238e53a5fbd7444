"""Headline figures for every scope a reader may choose: network, city or store, customer kind and period.

Every visit and line is first dealt to the periods it falls into, then summed per store, period and
client. Only these sums meet the customer kinds and the store directory, so one pass over each fact
table serves all scopes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.functions import pct, safe_div
from eyeledger.operators.clean import domestic_stores, sale_lines, visits
from eyeledger.operators.measures import change_pct
from eyeledger.operators.prepare import period_bounds
from eyeledger.params import DEFAULTS
from eyeledger.plans.bookings import PRICE, open_stores, totals_by_kind, with_client_kind, working_days

KINDS = ("all", "new", "returning")
# Differences of shares are stated in points, all others in per cent.
SHARES = ("premium_share", "new_share")
SCOPE = ("level", "name", "kind")


def year_before(day: date) -> date:
    return date(day.year - 1, 3, 1) if (day.month, day.day) == (2, 29) else day.replace(year=day.year - 1)


def scope_periods(as_of: date) -> dict[str, tuple[date, date]]:
    """``[start, end)`` of the periods on offer: 3, 6 and 12 complete months, year to date, three whole years."""
    named = {"3m": "last_3", "6m": "last_6", "12m": "last_12", "ytd": "ytd"}
    named |= {str(y): f"year:{y}" for y in range(as_of.year - 2, as_of.year + 1)}
    return {label: period_bounds(name, as_of) for label, name in named.items()}


def in_periods(facts: DataFrame, day: str, periods: Sequence[tuple[str, str, date, date]]) -> DataFrame:
    """One row per fact and period (label, side, start, end) that holds its ``day``."""
    held = [
        F.when((F.col(day) >= F.lit(start)) & (F.col(day) < F.lit(end)), F.struct(F.lit(label).alias("period"), F.lit(side).alias("side")))
        for label, side, start, end in periods
    ]
    return facts.withColumn("_held", F.explode(F.array_compact(F.array(*held)))).select("*", "_held.*").drop("_held")


def in_scopes(rows: DataFrame, stores: DataFrame) -> DataFrame:
    """One row per row (pos, kind) and scope that it counts for; unknown stores count for the network alone."""
    known = rows.join(stores, "pos", "left")

    def scope(level: str, name: Column) -> Column:
        return F.when(name.isNotNull(), F.struct(F.lit(level).alias("level"), name.alias("name")))

    scopes = F.array(scope("network", F.lit("all")), scope("city", F.col("city")), scope("store", F.when(F.col("city").isNotNull(), F.col("pos"))))
    return (
        known.withColumn("_scope", F.explode(F.array_compact(scopes)))
        .withColumn("_kind", F.explode(F.array(F.lit("all"), F.col("kind"))))
        .filter(F.col("_kind").isin(*KINDS))
        .withColumn("is_new", F.col("kind") == "new")
        .drop("kind", "city", "pos")
        .select("*", "_scope.*", F.col("_kind").alias("kind"))
        .drop("_scope", "_kind")
    )


def scoped_kpi_summary(
    bookings: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    stores: DataFrame,
    as_of: date = DEFAULTS.as_of,
    horizon_days: int = 28,
    exams_per_day: int = DEFAULTS.exams_per_day,
    exclude: Sequence[str] = DEFAULTS.excluded_stores,
    exclude_teams: Sequence[str] = DEFAULTS.excluded_teams,
) -> DataFrame:
    """Headline figures of every scope, customer kind and period, beside the same dates a year earlier.

    A scope without facts has rows too: its sums and counts are 0, its ratios NULL. ``fill_rate``
    looks ``horizon_days`` ahead whatever the period and has no prior value.
    """
    periods = scope_periods(as_of)
    sides = [(p, "current", start, end) for p, (start, end) in periods.items()]
    sides += [(p, "prior", year_before(start), year_before(end)) for p, (start, end) in periods.items()]
    ahead = ("ahead", "current", as_of + timedelta(days=1), as_of + timedelta(days=horizon_days + 1))
    directory = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"), "city")

    def reach(dealt: Sequence[tuple]) -> dict[str, date]:
        return {"since": min(d[2] for d in dealt), "until": max(d[3] for d in dealt)}

    sold = sale_lines(lines, **reach(sides), exclude_teams=exclude_teams, keep_null_team=False)
    glasses, build = F.col("is_glasses") == 1, F.col("product_construction")
    sums = {
        "revenue": F.sum(PRICE),
        "_glasses_revenue": F.sum(F.when(glasses, F.col(PRICE))),
        "_glasses": F.count(F.when(glasses, 1)),
        "_premium": F.count(F.when(glasses & (build == "Asfera"), 1)),
        "_shaped": F.count(F.when(glasses & build.isin("Asfera", "Sfera"), 1)),
    }
    dealt = in_periods(sold.withColumnRenamed("sale_team", "pos"), "order_date", sides)
    per_store = totals_by_kind(dealt, "client_unique_id", customers, ["pos", "period", "side"], sums)
    by_scope = [*SCOPE, "period", "side"]
    sales = in_scopes(per_store, directory).groupBy(by_scope).agg(*[F.sum(name).alias(name) for name in sums])

    seen = visits(bookings, **reach([*sides, ahead]), exclude=exclude, keep_null_pos=False)
    per_client = in_periods(seen, "exam_date", [*sides, ahead]).groupBy("pos", "period", "side", "client_id").agg(F.count("*").alias("n"))
    kinded = with_client_kind(per_client, "client_id", customers)
    exams = (
        in_scopes(kinded.filter(F.col("period") != "ahead"), directory)
        .groupBy(by_scope)
        .agg(
            F.sum("n").alias("bookings"),
            F.sum(F.when(F.col("is_new"), F.col("n")).otherwise(0)).alias("_new"),
            F.count_distinct(F.when(F.col("is_new"), F.col("client_id"))).alias("new_clients"),
        )
    )

    # Every open store counts with its capacity once per kind, with or without visits ahead.
    opened = open_stores(stores, as_of, exclude).select(F.col("pos_code").alias("pos"))
    planned = kinded.filter(F.col("period") == "ahead").join(opened, "pos", "left_semi").select("pos", "kind", "n")
    planned = in_scopes(planned, directory).groupBy(*SCOPE).agg(F.sum("n").alias("_planned"))
    capacity = in_scopes(opened.withColumn("kind", F.lit("none")), directory).groupBy("level", "name")
    capacity = capacity.agg((F.count("*") * exams_per_day * working_days(as_of, horizon_days)).alias("_capacity"))

    places = in_scopes(directory.select("pos", F.lit("none").alias("kind")), directory).select("level", "name")
    network = stores.sparkSession.createDataFrame([("network", "all")], "level string, name string")
    frame = places.union(network).distinct().withColumn("kind", F.explode(F.array(*map(F.lit, KINDS))))
    filled = frame.join(capacity, ["level", "name"], "left").join(planned, [*SCOPE], "left")
    filled = filled.select(*SCOPE, pct(F.coalesce("_planned", F.lit(0)), "_capacity").alias("fill_rate"))

    every = filled.withColumn("period", F.explode(F.array(*map(F.lit, periods)))).withColumn("side", F.explode(F.array(F.lit("current"), F.lit("prior"))))
    figures = every.join(sales, by_scope, "left").join(exams, by_scope, "left")
    values = {
        "revenue": F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)),
        "bookings": F.coalesce(F.col("bookings").cast("double"), F.lit(0.0)),
        "aov": safe_div(F.col("_glasses_revenue").cast("double"), "_glasses"),
        "premium_share": pct("_premium", "_shaped"),
        "new_clients": F.coalesce(F.col("new_clients").cast("double"), F.lit(0.0)),
        "new_share": pct("_new", "bookings"),
        "fill_rate": F.when(F.col("side") == "current", F.col("fill_rate")),
    }
    metrics = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("double").alias("value")) for m, v in values.items()]))
    long = figures.select(*by_scope, metrics.alias("m")).select(*by_scope, "m.*")

    def on(side: str) -> Column:
        return F.max(F.when(F.col("side") == side, F.col("value"))).alias(side)

    change = F.when(F.col("metric").isin(*SHARES), F.col("current") - F.col("prior")).otherwise(change_pct("current", "prior"))
    return long.groupBy(*SCOPE, "period", "metric").agg(on("current"), on("prior")).withColumn("change", change)
