"""Cleaning of the landed facts into the rows every report counts.

* **Current bookings.** The calendar export re-sends a booking whenever its
  status settles, and sometimes sends the same row twice. The current state
  of a booking is its row with the latest ``exported_at``. This is a
  ``row_number() = 1`` per ``event_id``: Spark plans it as a partial
  ``WindowGroupLimit`` before the shuffle, so only one row per booking and
  map task crosses the network, and ``event_id`` is near-unique so there is
  no hot key.
* **Visits.** A current booking whose slot is a real visit (``slot_type``
  NULL or empty) with a parsable exam time.
* **Sale lines.** The sales report repeats whole lines; identical rows
  count once. Two genuinely different lines may agree on every projected
  column, so the distinct runs on the full row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.functions import is_blank, month_start, not_blank, parse_date, parse_timestamp


def latest_per_key(df: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """Keep one row per key: the one with the greatest ``order_col``."""
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return df.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


# Marker columns of inputs that were cleaned once and stored (see ``stage_current_bookings``):
# the cleaning steps pass such inputs through instead of deduplicating them again.
CURRENT_MARK = "_current"
DISTINCT_MARK = "_distinct_line"


def current_bookings(bookings: DataFrame) -> DataFrame:
    """The latest export of every booking (identical repeats collapse with it)."""
    if CURRENT_MARK in bookings.columns:
        return bookings.drop(CURRENT_MARK)
    return latest_per_key(bookings, "event_id", "exported_at")


def stage_current_bookings(bookings: DataFrame) -> DataFrame:
    """Current bookings with the marker that lets later steps skip the deduplication."""
    return current_bookings(bookings).withColumn(CURRENT_MARK, F.lit(True))


def stage_distinct_lines(lines: DataFrame) -> DataFrame:
    """Distinct order lines with the marker that lets later steps skip the distinct."""
    return lines.distinct().withColumn(DISTINCT_MARK, F.lit(True))


def exclude_values(c: str | Column, values: Sequence[str], keep_null: bool) -> Column:
    """Predicate removing listed codes; NULL codes are kept or dropped on request."""
    col = F.col(c) if isinstance(c, str) else c
    if not values:
        return F.lit(True) if keep_null else col.isNotNull()
    if keep_null:
        return ~F.coalesce(col.isin(*values), F.lit(False))
    return col.isNotNull() & ~col.isin(*values)


def visits(
    bookings: DataFrame,
    since: date | None = None,
    until: date | None = None,
    exclude: Sequence[str] = (),
    keep_null_pos: bool = True,
) -> DataFrame:
    """Current real exam visits with typed time columns.

    Adds ``exam_ts`` (timestamp), ``exam_date``, ``month``; ``since`` is an
    inclusive floor and ``until`` an exclusive ceiling on the exam date.
    """
    v = (
        current_bookings(bookings)
        .filter(is_blank("slot_type"))
        .withColumn("exam_ts", parse_timestamp("exam_datetime"))
        .filter(F.col("exam_ts").isNotNull())
        .withColumn("exam_date", F.to_date("exam_ts"))
        .withColumn("month", month_start("exam_ts"))
    )
    if since is not None:
        v = v.filter(F.col("exam_ts") >= F.lit(since).cast("timestamp_ntz"))
    if until is not None:
        v = v.filter(F.col("exam_ts") < F.lit(until).cast("timestamp_ntz"))
    if exclude or not keep_null_pos:
        v = v.filter(exclude_values("pos", list(exclude), keep_null_pos))
    return v


def with_registration_date(df: DataFrame) -> DataFrame:
    return df.withColumn("reg_date", parse_date("registration_date"))


def sale_lines(
    lines: DataFrame,
    since: date | None = None,
    until: date | None = None,
    exclude_teams: Sequence[str] = (),
    keep_null_team: bool = True,
) -> DataFrame:
    """Distinct order lines, optionally within ``[since, until)`` and without some teams."""
    out = lines
    if since is not None:
        out = out.filter(F.col("order_date") >= F.lit(since))
    if until is not None:
        out = out.filter(F.col("order_date") < F.lit(until))
    if exclude_teams or not keep_null_team:
        out = out.filter(exclude_values("sale_team", list(exclude_teams), keep_null_team))
    # Filters first so they reach the Parquet scan; the distinct then shuffles fewer rows.
    out = out.drop(DISTINCT_MARK) if DISTINCT_MARK in out.columns else out.distinct()
    return out.withColumn("month", month_start("order_date"))


def known_client(c: str | Column, walk_in: str | None = None) -> Column:
    """A client id that identifies a person: not NULL, not '', optionally not the walk-in hash."""
    col = F.col(c) if isinstance(c, str) else c
    cond = not_blank(col)
    if walk_in is not None:
        cond = cond & (col != F.lit(walk_in))
    return cond


def domestic_stores(stores: DataFrame, exclude: Sequence[str]) -> DataFrame:
    """Store directory rows other than the excluded (foreign) stores."""
    return stores.filter(exclude_values("pos_code", list(exclude), keep_null=False))
