"""Date and time expressions.

Booking exports carry their dates as text. They are parsed exactly once,
strictly: text that is not in the canonical layout becomes NULL instead of
being guessed at, so ``'31.01.2024 10:00'`` or ``'n/a'`` never turns into a
wrong date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Canonical text layouts of the booking export.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_timestamp(c: str | Column) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text to a zone-less timestamp; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(TIMESTAMP_TEXT), c.try_cast("timestamp_ntz"))


def parse_date(c: str | Column) -> Column:
    """'YYYY-MM-DD' text to a date; anything else (including impossible days) is NULL."""
    c = _col(c)
    return F.when(c.rlike(DATE_TEXT), c.try_cast("date"))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def quarter_start(c: str | Column) -> Column:
    """First day of the quarter of a date or timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "quarter")


# Polish month names (nominative), January to December.
POLISH_MONTHS = (
    "styczeń",
    "luty",
    "marzec",
    "kwiecień",
    "maj",
    "czerwiec",
    "lipiec",
    "sierpień",
    "wrzesień",
    "październik",
    "listopad",
    "grudzień",
)


def date_from_month_name(year: str | Column, month_name: str | Column, day: str | Column | int = 1) -> Column:
    """A date from a year, a Polish month name (any case, trimmed) and a day; NULL for an unknown name or day."""
    names = F.array(*[F.lit(m) for m in POLISH_MONTHS])
    month = F.array_position(names, F.lower(F.trim(_col(month_name)))).cast("int")
    d = F.lit(day) if isinstance(day, int) else _col(day)
    return F.when(month > 0, F.try_make_timestamp_ntz(_col(year), month, d, F.lit(0), F.lit(0), F.lit(0))).cast("date")
