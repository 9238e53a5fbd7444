"""Reusable preparation steps: period and scope cuts, enrichment, relabelling, reshaping.

These are the filters and reshapes a dashboard applies on top of the
reports ("last 6 months", "this city only", "new customers", "age by city
grid"), written as DataFrame operations so the cut is applied to the facts
before aggregation rather than to pre-aggregated numbers.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from eyeledger.functions import parse_date
from eyeledger.operators.clean import visits
from eyeledger.operators.measures import add_months, month_floor
from eyeledger.params import DEFAULTS


def period_bounds(period: str, as_of: date) -> tuple[date | None, date | None]:
    """``[start, end)`` of a named period relative to ``as_of``.

    ``last_N`` is the N complete calendar months before the month of
    ``as_of``; ``ytd`` runs from 1 January through ``as_of``; ``year:YYYY``
    is a calendar year; ``months:YYYY-MM..YYYY-MM`` an inclusive month range;
    ``all`` has no bounds.
    """
    if period == "all":
        return None, None
    if m := re.fullmatch(r"last_(\d+)", period):
        end = month_floor(as_of)
        return add_months(end, -int(m.group(1))), end
    if period == "ytd":
        return date(as_of.year, 1, 1), date.fromordinal(as_of.toordinal() + 1)
    if m := re.fullmatch(r"year:(\d{4})", period):
        y = int(m.group(1))
        return date(y, 1, 1), date(y + 1, 1, 1)
    if m := re.fullmatch(r"months:(\d{4})-(\d{2})\.\.(\d{4})-(\d{2})", period):
        first = date(int(m.group(1)), int(m.group(2)), 1)
        last = date(int(m.group(3)), int(m.group(4)), 1)
        return first, add_months(last, 1)
    raise ValueError(f"unknown period {period!r}")


def period_filter(df: DataFrame, col: str, period: str = "last_12", as_of: date = DEFAULTS.as_of) -> DataFrame:
    """Rows whose date (or timestamp) column falls in the named period (relative to an explicit ``as_of``)."""
    start, end = period_bounds(period, as_of)
    d = F.to_date(F.col(col))
    if start is not None:
        df = df.filter(d >= F.lit(start))
    if end is not None:
        df = df.filter(d < F.lit(end))
    return df


def scope_filter(
    df: DataFrame,
    stores: DataFrame,
    key: str,
    store: str | None = None,
    city: str | None = None,
    kind: str | None = None,
    kind_col: str = "kind",
) -> DataFrame:
    """Facts of one store, else of one city's stores, else of the whole network; optionally one customer kind."""
    if store is not None:
        df = df.filter(F.col(key) == F.lit(store))
    elif city is not None:
        codes = stores.filter(F.col("city") == F.lit(city)).select(F.col("pos_code").alias(key))
        df = df.join(codes, key, "left_semi")
    if kind is not None:
        df = df.filter(F.col(kind_col) == F.lit(kind))
    return df


def enrich_bookings(bookings: DataFrame, stores: DataFrame) -> DataFrame:
    """Current visits with store city, area and format, lead time in days, exam month and year."""
    v = visits(bookings)
    dim = stores.select(F.col("pos_code").alias("pos"), "city", "area", "location_type")
    return v.join(dim, "pos", "left").select(
        "*",
        F.datediff("exam_date", parse_date("registration_date")).alias("lead_days"),
        F.year("exam_date").alias("year"),
    )


def relabel(df: DataFrame, col: str, labels: Mapping[str, str], alias: str | None = None) -> DataFrame:
    """Replace codes by business names; codes without a label keep their text."""
    mapping = F.create_map(*[x for k, v in labels.items() for x in (F.lit(k), F.lit(v))])
    return df.withColumn(alias or col, F.coalesce(F.try_element_at(mapping, F.col(col)), F.col(col)))


def null_missing(df: DataFrame) -> DataFrame:
    """Floating-point NaN becomes NULL, so every engine downstream sees one kind of missing value."""
    out: list[Column] = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (DoubleType, FloatType)):
            out.append(F.when(F.isnan(c), F.lit(None)).otherwise(c).alias(field.name))
        else:
            out.append(c)
    return df.select(*out)


def key_overlap(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """Distinct keys present on both sides (an ``INTERSECT`` of the key columns)."""
    return a.select(key).filter(F.col(key).isNotNull()).intersect(b.select(key).filter(F.col(key).isNotNull()))


def crosstab(
    df: DataFrame, row: str, col: str, values: Sequence[str], measure: Column, total: str = "total"
) -> DataFrame:
    """A ``row`` x ``col`` grid of ``measure`` for the listed column values, with a total column.

    Listing the values avoids the extra job Spark runs to discover them and
    fixes the column order.
    """
    grid = df.groupBy(row).pivot(col, list(values)).agg(measure)
    totals = df.groupBy(row).agg(measure.alias(total))
    return grid.join(totals, row, "left")
