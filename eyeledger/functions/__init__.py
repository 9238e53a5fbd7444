"""Column expressions shared by every analysis.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from eyeledger.functions.dates import (
    month_start,
    parse_date,
    parse_timestamp,
    quarter_start,
)
from eyeledger.functions.numbers import (
    cents,
    div_half_even,
    div_half_up,
    exact_mean,
    mean_per_line,
    money_sum,
    pct,
    round_half_even,
    round_half_up,
    safe_div,
)
from eyeledger.functions.text import blank, fold_polish, is_blank, not_blank
from eyeledger.functions.people import age_group, phone_spellings

__all__ = [
    "age_group",
    "blank",
    "cents",
    "div_half_even",
    "div_half_up",
    "exact_mean",
    "mean_per_line",
    "money_sum",
    "fold_polish",
    "is_blank",
    "month_start",
    "not_blank",
    "parse_date",
    "parse_timestamp",
    "pct",
    "phone_spellings",
    "quarter_start",
    "round_half_even",
    "round_half_up",
    "safe_div",
]
