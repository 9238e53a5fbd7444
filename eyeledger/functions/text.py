"""Text predicates and normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Polish letters and the base letters they fold to, in alphabet order.
POLISH_LETTERS = "ąćęłńóśźżĄĆĘŁŃÓŚŹŻ"
BASE_LETTERS = "acelnoszzACELNOSZZ"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """NULL or the empty string (no trimming: a single space is not blank)."""
    c = _col(c)
    return c.isNull() | (c == "")


def not_blank(c: str | Column) -> Column:
    """Neither NULL nor the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def blank(c: str | Column) -> Column:
    """Alias of :func:`is_blank`, reads better in ``filter`` calls."""
    return is_blank(c)


def fold_polish(c: str | Column) -> Column:
    """Trim, lower-case and map Polish letters to their base letters."""
    return F.translate(F.lower(F.trim(_col(c))), POLISH_LETTERS, BASE_LETTERS)
