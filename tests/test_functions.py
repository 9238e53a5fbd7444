"""Column functions on hand-made rows, including the odd ones the exports contain."""

import datetime as dt
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from eyeledger.functions import (
    age_group,
    cents,
    div_half_even,
    div_half_up,
    fold_polish,
    parse_date,
    parse_timestamp,
    round_half_up,
)
from eyeledger.functions.dates import date_from_month_name
from eyeledger.functions.people import phone_key, phone_spellings
from eyeledger.plans.reviews import approximate_date


def one_column(spark, values, dtype):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_timestamps_parse_only_in_the_canonical_layout(spark):
    values = ["2025-01-31 10:15:00", "n/a", "31.01.2024 10:00", "2025-02-30 10:00:00", "2025-01-31", None, " 2025-01-31 10:15:00"]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_timestamp("v")).collect()]
    assert got == [dt.datetime(2025, 1, 31, 10, 15), None, None, None, None, None, None]


def test_dates_parse_only_in_the_canonical_layout(spark):
    values = ["2025-01-31", "2025-13-01", "31.01.2025", "2025-01-31 10:00:00", None]
    got = [r[0] for r in one_column(spark, values, "string").select(parse_date("v")).collect()]
    assert got == [dt.date(2025, 1, 31), None, None, None, None]


def test_age_bands_are_inclusive_and_drop_fractions_between_bands(spark):
    ages = [17.0, 18.0, 25.0, 25.5, 26.0, 45.0, 55.0, 55.5, 56.0, 80.0, None]
    got = [r[0] for r in one_column(spark, ages, "double").select(age_group("v")).collect()]
    assert got == [None, "18-25", "18-25", None, "26-35", "36-45", "46-55", "55+", "55+", "55+", None]


@pytest.mark.parametrize(
    "num,den,places",
    [(1, 160, 4), (3, 160, 4), (1, 32, 4), (2, 3, 4), (-1, 160, 4), (101, 2, 0), (103, 2, 0), (5, 0, 2), (7, 9, 2)],
)
def test_half_even_division_is_exact(spark, num, den, places):
    got = spark.range(1).select(div_half_even(F.lit(num), F.lit(den), places)).first()[0]
    if den == 0:
        assert got is None
        return
    q = Fraction(num, den) * 10**places
    floor = q.numerator // q.denominator
    rem = q - floor
    want = floor + (1 if rem > Fraction(1, 2) or (rem == Fraction(1, 2) and floor % 2 == 1) else 0)
    assert got == want / 10**places


@pytest.mark.parametrize("num,den,places", [(1, 8, 2), (-1, 8, 2), (5, 2, 0), (-5, 2, 0), (2, 3, 1), (1, 0, 1)])
def test_half_up_division_rounds_away_from_zero(spark, num, den, places):
    got = spark.range(1).select(div_half_up(F.lit(num), F.lit(den), places)).first()[0]
    if den == 0:
        assert got is None
        return
    q = abs(Fraction(num, den)) * 10**places
    magnitude = (q.numerator * 2 + q.denominator) // (2 * q.denominator)
    assert got == (1 if num * den > 0 else -1) * magnitude / 10**places


def test_decimal_cents_and_double_half_up(spark):
    df = spark.createDataFrame([(Decimal("1234.56"), 2.675), (Decimal("-0.05"), -2.5)], "m decimal(18,2), x double")
    rows = df.select(cents("m").alias("c"), round_half_up("x", 0).alias("r")).collect()
    assert [r["c"] for r in rows] == [123456, -5]
    assert [r["r"] for r in rows] == [3.0, -3.0]


def test_polish_folding(spark):
    got = one_column(spark, ["  Łódź Świerkowo ", "ZAGÓRZ Wielki", None], "string").select(fold_polish("v")).collect()
    assert [r[0] for r in got] == ["lodz swierkowo", "zagorz wielki", None]


def test_phone_keys_and_spellings(spark):
    # Made-up phone numbers for the test.
    phones = ["900000123", "48900000123", "+48 900 000 123", "+48-900-000-123", "481234567", "12345", None]
    got = [r[0] for r in one_column(spark, phones, "string").select(phone_key("v")).collect()]
    assert got == ["900000123", "900000123", "900000123", "900000123", "481234567", "12345", None]
    sp = spark.range(1).select(phone_spellings(F.lit("900000123"))).first()[0]
    assert sp == ["900000123", "48900000123", "+48900000123"]


def test_polish_month_names(spark):
    df = spark.createDataFrame([(2024, "styczeń", 5), (2024, " Grudzień ", 31), (2024, "luty", 30), (2024, "foo", 1)], "y int, m string, d int")
    got = [r[0] for r in df.select(date_from_month_name("y", "m", "d")).collect()]
    assert got == [dt.date(2024, 1, 5), dt.date(2024, 12, 31), None, None]


def test_relative_review_dates(spark):
    rows = [
        ("2 miesiące temu", dt.date(2026, 3, 31)),
        ("Edytowano: 3 miesiące temu", dt.date(2026, 4, 12)),
        ("rok temu", dt.date(2026, 4, 12)),
        ("6 lat temu", dt.date(2026, 4, 12)),
        ("tydzień temu", dt.date(2026, 4, 12)),
        ("3 tygodnie temu", dt.date(2026, 4, 12)),
        ("dzień temu", dt.date(2026, 4, 12)),
        ("5 dni temu", dt.date(2026, 4, 12)),
        ("godzinę temu", dt.date(2026, 4, 12)),
        ("wczoraj", dt.date(2026, 4, 12)),
    ]
    df = spark.createDataFrame(rows, "rel string, scraped date")
    got = [r[0] for r in df.select(approximate_date("rel", "scraped")).collect()]
    assert got == [
        dt.date(2026, 1, 31),
        dt.date(2026, 1, 12),
        dt.date(2025, 4, 12),
        dt.date(2020, 4, 12),
        dt.date(2026, 4, 5),
        dt.date(2026, 3, 22),
        dt.date(2026, 4, 11),
        dt.date(2026, 4, 7),
        dt.date(2026, 4, 12),
        None,
    ]
