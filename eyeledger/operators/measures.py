"""Shares, period arithmetic, ranks and order statistics over aggregated data.

These run after a fact table has been aggregated to a reporting grain, so
windows here see one row per (entity, period), never raw facts.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import pct


def month_floor(d: date) -> date:
    return date(d.year, d.month, 1)


def add_months(d: date, months: int) -> date:
    total = d.year * 12 + (d.month - 1) + months
    return date(total // 12, total % 12 + 1, 1)


def trailing_months(as_of: date, months: int = 12, back: int = 0) -> tuple[date, date]:
    """``[start, end)`` of ``months`` complete calendar months before the month of ``as_of``.

    ``back`` shifts the window further into the past by whole windows
    (``back=1`` gives the same months a year earlier for ``months=12``).
    """
    end = add_months(month_floor(as_of), -months * back)
    return add_months(end, -months), end


def share_within(value: str, *partition: str) -> Column:
    """``100 * value / sum(value)`` within the partition (NULL on a zero total)."""
    return pct(F.col(value), F.sum(value).over(Window.partitionBy(*partition)))


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Attach the columns of a one-row global aggregate to every row.

    ``totals`` must be an aggregate without grouping keys: Spark knows it is
    one row, so broadcasting it is size-safe and the large side is not
    shuffled.
    """
    return df.join(F.broadcast(totals), how="inner", on=F.lit(True))


def median_from_counts(counts: DataFrame, keys: Sequence[str], value: str, weight: str) -> DataFrame:
    """Exact median per group from a histogram ``(keys, value, weight)``.

    The mean of the two middle values for an even total. Works from value
    counts, so a group with billions of rows costs one row per distinct
    value instead of a buffer of all its values.
    """
    w_cum = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy(*keys)
    ranked = counts.withColumn("_cum", F.sum(weight).over(w_cum)).withColumn("_total", F.sum(weight).over(w_all))
    lo_rank = F.floor((F.col("_total") + 1) / 2)
    hi_rank = F.floor(F.col("_total") / 2) + 1
    return ranked.groupBy(*keys).agg(
        (
            (F.min(F.when(F.col("_cum") >= lo_rank, F.col(value))) + F.min(F.when(F.col("_cum") >= hi_rank, F.col(value))))
            / F.lit(2.0)
        ).alias("median")
    )


def exact_nearest_rank(df: DataFrame, value: str, q: float) -> DataFrame:
    """One row ``(value)``: the smallest value with at least ``q`` of the rows at or below it.

    Two passes over histograms, so no step sorts the rows in one task: a
    histogram by whole units (``floor(value)``) finds the unit holding the
    target rank, then only that unit's distinct values are ranked. The
    single-partition windows see one row per whole unit of the value range
    and one row per distinct value inside one unit. Meant for amounts such
    as money, whose distinct values inside one unit are few.
    """
    v = F.col(value)
    n_rows = df.agg(F.count(v).alias("_n"))
    target = n_rows.select(F.ceil(F.col("_n") * F.lit(q) - F.lit(1e-9)).cast("long").alias("_k"), "_n")
    units = df.filter(v.isNotNull()).groupBy(F.floor(v).alias("_unit")).agg(F.count(F.lit(1)).alias("_c"))
    # One row per whole unit: the cumulative count is bounded by the value range, not by the rows.
    by_unit = Window.orderBy("_unit").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    located = with_totals(units.withColumn("_cum", F.sum("_c").over(by_unit)), target).filter(
        (F.col("_cum") >= F.col("_k")) & (F.col("_cum") - F.col("_c") < F.col("_k"))
    ).select("_unit", (F.col("_k") - (F.col("_cum") - F.col("_c"))).alias("_r"))
    inside = df.filter(v.isNotNull()).select(v.alias("_v"), F.floor(v).alias("_unit")).join(
        F.broadcast(located), "_unit", "inner"
    )
    values = inside.groupBy("_v", "_r").agg(F.count(F.lit(1)).alias("_c"))
    by_value = Window.orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        values.withColumn("_cum", F.sum("_c").over(by_value))
        .filter(F.col("_cum") >= F.col("_r"))
        .agg(F.min("_v").alias(value))
    )


def rank_top(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank.

    ``orderBy(...).limit(k)`` plans as a distributed top-k (each partition
    keeps its best ``k``); only those ``k`` rows are then numbered.
    """
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def iso_weekday(c: str | Column) -> Column:
    """ISO day of the week, 1 = Monday ... 7 = Sunday."""
    col = F.col(c) if isinstance(c, str) else c
    return ((F.dayofweek(col) + 5) % 7 + 1).cast("int")


def change_pct(current: str | Column, prior: str | Column) -> Column:
    """``100 * (current - prior) / prior``, NULL when prior is 0 or NULL."""
    cur = F.col(current) if isinstance(current, str) else current
    pri = F.col(prior) if isinstance(prior, str) else prior
    return F.when(pri.isNotNull() & (pri != 0), F.lit(100.0) * (cur - pri) / pri)
