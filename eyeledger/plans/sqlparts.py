"""Shared pieces of the reference SQL (DuckDB dialect) that tests compare reports with.

The reference statements restate each report's rules independently of the
Spark code, over views named like the landed tables.
"""

from __future__ import annotations

# Latest export per booking, then real visits with a strictly parsed exam time.
CURRENT_BOOKINGS = """cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY exported_at DESC) AS rn
    FROM exam_bookings) WHERE rn = 1
)"""

VISITS = (
    CURRENT_BOOKINGS
    + """,
vis AS (
  SELECT *, CAST(exam_ts AS DATE) AS exam_date, CAST(date_trunc('month', exam_ts) AS DATE) AS month
  FROM (
    SELECT *, CASE WHEN regexp_full_match(exam_datetime, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                   THEN TRY_CAST(exam_datetime AS TIMESTAMP) END AS exam_ts
    FROM cur WHERE slot_type IS NULL OR slot_type = '')
  WHERE exam_ts IS NOT NULL
)"""
)

# Distinct order lines with their month.
LINES = """lines AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM (SELECT DISTINCT * FROM order_lines)
)"""

REG_DATE = (
    "CASE WHEN regexp_full_match(registration_date, '\\d{4}-\\d{2}-\\d{2}') "
    "THEN TRY_CAST(registration_date AS DATE) END"
)


def half_even(num: str, den: str, places: int, num_places: int = 0) -> str:
    """Exact integer ``num / 10^num_places / den`` rounded half to even, as a DOUBLE."""
    n = f"(CAST({num} AS BIGINT) * {10 ** (places - num_places)})"
    d = f"CAST({den} AS BIGINT)"
    m = f"((({n} % {d}) + {d}) % {d})"
    q = f"(({n} - {m}) // {d})"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE CAST({q} + CASE WHEN 2 * {m} > {d} THEN 1 "
        f"WHEN 2 * {m} < {d} THEN 0 ELSE ((({q}) % 2) + 2) % 2 END AS DOUBLE) / {float(10**places)} END)"
    )


def half_up(num: str, den: str, places: int, num_places: int = 0) -> str:
    """Exact integer ``num / 10^num_places / den`` rounded half away from zero, as a DOUBLE."""
    n = f"(CAST({num} AS BIGINT) * {10 ** (places - num_places)})"
    d = f"CAST({den} AS BIGINT)"
    return (
        f"(CASE WHEN {d} IS NULL OR {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"CAST((2 * abs({n}) + abs({d})) // (2 * abs({d})) AS DOUBLE) / {float(10**places)} END)"
    )


def double_half_up(x: str, places: int) -> str:
    """A DOUBLE rounded half away from zero by ``sign(x) * floor(|x| * 10^n + 0.5) / 10^n``."""
    s = float(10**places)
    return f"(sign({x}) * floor(abs({x}) * {s} + 0.5) / {s})"


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS BIGINT)"


def money_sum(x: str) -> str:
    """Sum of cent-rounded amounts as decimals, returned as DOUBLE."""
    return f"CAST(sum(CAST({x} AS DECIMAL(18,2))) AS DOUBLE)"


def exact_mean(x: str) -> str:
    """Decimal mean as DOUBLE: exact sum, one division."""
    return f"(CAST(sum({x}) AS DOUBLE) / count({x}))"
