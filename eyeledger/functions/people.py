"""Customer attributes: age bands and phone-number spellings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the demographic reports, with inclusive bounds; above 55 is '55+'.
AGE_BANDS = [("18-25", 18, 25), ("26-35", 26, 35), ("36-45", 36, 45), ("46-55", 46, 55)]
OLDEST_BAND = "55+"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_group(c: str | Column) -> Column:
    """Band of an age; ages between bands (such as 25.5) and under 18 get NULL."""
    age = _col(c)
    out = None
    for label, lo, hi in AGE_BANDS:
        cond = (age >= lo) & (age <= hi)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.when(age > AGE_BANDS[-1][2], F.lit(OLDEST_BAND))


def phone_key(c: str | Column, country: str = "48", local_digits: int = 9) -> Column:
    """A phone number reduced to its national digits.

    Spaces and hyphens are removed; one leading ``+48`` or ``48`` is stripped
    when exactly ``local_digits`` digits remain, otherwise the text is kept.
    """
    p = F.regexp_replace(_col(c), r"[ \-]", "")
    pattern = rf"^\+?{country}(\d{{{local_digits}}})$"
    return F.when(p.rlike(pattern), F.regexp_extract(p, pattern, 1)).otherwise(p)


def phone_spellings(key: str | Column, country: str = "48") -> Column:
    """The three spellings a booking system may have hashed: local, ``48`` + local, ``+48`` + local."""
    k = _col(key)
    return F.array(k, F.concat(F.lit(country), k), F.concat(F.lit("+" + country), k))
