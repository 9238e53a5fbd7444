"""Ratios and rounding.

Two rounding rules appear in the reports: half to even (what a pandas
post-processing step produces) and half away from zero (what a SQL
``numeric`` round produces). Both are written as explicit arithmetic on
doubles so that the result does not depend on how a double prints.
Decimal columns use Spark's exact decimal rounding instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: str | Column, places: int) -> Column:
    """Banker's rounding of a double: ``rint(x * 10^n) / 10^n``."""
    scale = float(10**places)
    return F.rint(_col(c).cast("double") * F.lit(scale)) / F.lit(scale)


def round_half_up(c: str | Column, places: int) -> Column:
    """Round a double half away from zero: ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``."""
    x = _col(c).cast("double")
    scale = float(10**places)
    return F.signum(x) * F.floor(F.abs(x) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_div(num: str | Column, den: str | Column, default: Column | float | None = None) -> Column:
    """``num / den`` as a double; ``default`` (NULL unless given) on a zero or NULL denominator."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    out = F.when(d.isNotNull() & (d != 0), n / d)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(float(default)))
    return out


def pct(num: str | Column, den: str | Column, default: Column | float | None = None) -> Column:
    """``100 * num / den`` with the same zero handling as :func:`safe_div`."""
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    out = F.when(d.isNotNull() & (d != 0), F.lit(100.0) * n / d)
    if default is not None:
        out = out.otherwise(default if isinstance(default, Column) else F.lit(float(default)))
    return out


def cents(c: str | Column) -> Column:
    """A ``decimal(.., 2)`` amount as a whole number of hundredths (exact)."""
    return (_col(c) * F.lit(100)).cast("long")


def div_half_even(num: str | Column, den: str | Column, places: int, num_places: int = 0) -> Column:
    """Exact ``num / 10^num_places / den`` rounded half to even to ``places`` decimals.

    ``num`` and ``den`` are integers (``num_places = 2`` for an amount in
    hundredths). The quotient is formed in integers, the remainder compared
    with half of ``den``, so a tie such as 1/160 at four places rounds by the
    rule and not by the binary image of a double. NULL on a zero or NULL
    denominator.
    """
    n = _col(num).cast("long") * F.lit(10 ** (places - num_places))
    d = _col(den).cast("long")
    m = F.pmod(n, d)
    q = F.floor((n - m) / d)
    bump = F.when(m * 2 > d, F.lit(1)).when(m * 2 < d, F.lit(0)).otherwise(F.pmod(q, F.lit(2)))
    return F.when(d.isNotNull() & (d != 0), (q + bump) / F.lit(float(10**places)))


def div_half_up(num: str | Column, den: str | Column, places: int, num_places: int = 0) -> Column:
    """Exact ``num / 10^num_places / den`` rounded half away from zero, for integer inputs."""
    n = _col(num).cast("long") * F.lit(10 ** (places - num_places))
    d = _col(den).cast("long")
    sign = F.signum(n) * F.signum(d)
    q = F.floor((F.abs(n) * 2 + F.abs(d)) / (F.abs(d) * 2))
    return F.when(d.isNotNull() & (d != 0), sign * q / F.lit(float(10**places)))


def money_sum(c: str | Column) -> Column:
    """Sum of amounts already rounded to hundredths, added as decimals: exact and independent of row order."""
    return F.sum(_col(c).cast("decimal(18,2)")).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of a decimal column as a double: exact decimal sum, one division."""
    col = _col(c)
    return F.sum(col).cast("double") / F.count(col)


def mean_per_line(c: str | Column) -> Column:
    """Order value: the exact sum over all rows of the group, those without an amount included."""
    return F.sum(_col(c)).cast("double") / F.count(F.lit(1))
