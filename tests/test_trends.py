"""Developments over time, on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from eyeledger.plans import trends
from tests.test_persons import booking, landed, line


def test_buyers_are_at_risk_only_while_they_are_followed(spark):
    bought = [
        line("1", "back", date(2026, 1, 31), "1"),
        line("2", "back", date(2026, 3, 30), "1"),  # one whole month later
        line("3", "back", date(2026, 4, 1), "1"),
        line("4", "new", date(2026, 4, 10), "1"),
        line("5", "waits", date(2026, 1, 12), "1"),
        line("6", "waits", date(2026, 4, 13), "1"),  # after the day of the export
        line("7", "", date(2025, 1, 1), "1"),
        line("8", "lens", date(2025, 1, 1), "1", glasses=0),
    ]
    found = {(r[0], r[1]): tuple(r)[2:] for r in trends.repurchase_curve(landed(spark, "order_lines", *bought, bought[0])).collect()}
    curve = {0: (3, 0, 0.0), 1: (2, 1, 50.0), 2: (1, 0, 50.0), 3: (1, 0, 50.0)}
    assert found == {(year, months): row for year in (2026, None) for months, row in curve.items()}


def test_states_of_a_booking_follow_each_other(spark):
    def exported(day, status):
        return booking(1, "c", "2025-01-01 10:00:00", status) | {"exported_at": datetime(2026, 3, day)}

    rows = [exported(1, None), exported(2, None), exported(3, "done"), exported(5, None), exported(5, None)]
    found = trends.booking_history(landed(spark, "exam_bookings", *rows[::-1])).orderBy("valid_from").collect()
    days = [(r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["status_post"]) for r in found]
    assert days == [(1, 3, None), (3, 5, "done"), (5, None, None)]


def test_an_area_is_compared_with_the_same_months_a_year_earlier(spark):
    bought = [line("1", "c", date(2024, 5, 1), "100"), line("2", "c", date(2025, 5, 2), "150"), line("3", "c", date(2026, 4, 2), "7"), line("4", "old", date(2025, 5, 2), "50")]
    profiles = [{"unique_id": c, "age": a, "sex": "female", "zip": "00-001", "city": "Town"} for c, a in (("c", 30.0), ("old", 70.0))]
    found = trends.age_city_trend(landed(spark, "order_lines", *bought), landed(spark, "customer_profiles", *profiles), landed(spark, "store_directory", {"pos_code": "AAA", "area": "north"}))
    found = {(r["age_group"], r["month"]): (float(r["revenue"]), r["share_pct"], r["yoy_pct"]) for r in found.collect()}
    assert found == {
        ("26-35", date(2024, 5, 1)): (100.0, 100.0, None),
        ("26-35", date(2025, 5, 1)): (150.0, 75.0, 50.0),
        ("26-35", date(2026, 4, 1)): (7.0, 100.0, None),
        ("26-35", None): (150.0, 75.0, 50.0),
        ("55+", date(2025, 5, 1)): (50.0, 25.0, None),
        ("55+", None): (50.0, 25.0, None),
    }


def test_spend_is_paired_with_the_fill_of_the_next_month(spark):
    spend = [{"platform": "meta", "campaign_id": 1, "region": "R", "month": date(2025, m, 1), "spend": Decimal(1000 * m)} for m in (1, 2, 3, 5)]
    exams = [booking(100 * m + i, "c", f"2025-0{m}-01 10:00:00") for m, n in ((2, 1), (3, 2), (4, 3), (5, 9)) for i in range(n)]
    stores = landed(spark, "store_directory", {"pos_code": "AAA", "city": "Town"})
    regions = landed(spark, "region_cities", {"platform": "meta", "region": "R", "city": "Town"})
    found = trends.spend_fill_correlation(landed(spark, "ad_region_spend", *spend), regions, landed(spark, "exam_bookings", *exams), stores)
    found = {r["platform"]: r for r in found.collect()}
    assert found["meta"]["n"] == 3 and found["meta"]["r"] == pytest.approx(1.0)
    assert found["meta"]["effect_5k_pts"] == pytest.approx(5 * 100 / 520)
    assert (found["google"]["n"], found["google"]["r"], found["google"]["effect_5k_pts"]) == (3, None, None)
