"""Analyses per person, on rows made up for the tests."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from eyeledger import jobs
from eyeledger.params import md5_hex
from eyeledger.plans import persons
from eyeledger.sources.schemas import LANDED

PHONE = "600100200"
SPELLINGS = [md5_hex(p + PHONE) for p in ("", "48", "+48")]


def landed(spark, name, *rows):
    return spark.createDataFrame(list(rows), LANDED[name])


def booking(event_id, client, exam, status="done", pos="AAA"):
    return {"event_id": event_id, "client_id": client, "exam_datetime": exam, "status_post": status, "pos": pos, "exported_at": datetime(2026, 4, 1)}


def line(order, client, day, price, glasses=1, team="AAA"):
    price = None if price is None else Decimal(price)
    return {"order_number": order, "client_unique_id": client, "order_date": day, "product_price_gross_in_pln": price, "is_glasses": glasses, "sale_team": team}


@pytest.fixture(scope="module")
def phone_orders(spark):
    return landed(spark, "phone_orders", {"phone": "+48 600-100-200", "order_number": "9"}, {"phone": None, "order_number": "8"}, {"phone": "12", "order_number": "7"})


def test_all_spellings_of_a_phone_are_one_person(spark, phone_orders):
    exams = [booking(i, c, f"2025-0{i + 1}-05 10:00:00") for i, c in enumerate(SPELLINGS)]
    exams += [booking(7, "", "2025-01-05 10:00:00"), booking(8, None, "2025-01-05 10:00:00"), booking(9, md5_hex(""), "2025-01-05 10:00:00")]
    exams += [booking(10, SPELLINGS[1], "2026-05-01 09:00:00", None)]
    lines = [line("1", SPELLINGS[2], date(2025, 3, 9), "10.50"), line("2", SPELLINGS[0], date(2025, 3, 10), None), line("3", "other", date(2024, 1, 1), "1")]
    profiles = [{"unique_id": c, "customer_type": t, "consent_marketing_sms": ok} for c, t, ok in ((SPELLINGS[0], "STARY", True), (SPELLINGS[1], "NOWY", None))]
    found = persons.client_360(
        landed(spark, "exam_bookings", *exams), landed(spark, "order_lines", *lines), landed(spark, "customer_profiles", *profiles), phone_orders
    )
    found = {r["person_id"]: r for r in found.collect()}
    assert set(found) == {SPELLINGS[0], "other"}
    one = found[SPELLINGS[0]]
    assert (one["visits"], one["done"], one["last_exam"], one["next_exam"]) == (4, 3, date(2025, 3, 5), date(2026, 5, 1))
    assert (one["orders"], one["revenue"], one["last_order"]) == (2, Decimal("10.50"), date(2025, 3, 10))
    assert (one["kind"], one["sms_ok"]) == ("new", False)


def test_an_order_counts_for_the_latest_exam_before_it(spark, phone_orders):
    exams = [
        booking(1, SPELLINGS[0], "2025-01-10 10:00:00"),
        booking(2, SPELLINGS[1], "2025-03-10 10:00:00", pos=None),
        booking(3, SPELLINGS[1], "2025-03-10 11:00:00", pos="BBB"),
        booking(4, SPELLINGS[1], "2025-04-01 11:00:00", "canceled"),
    ]
    lines = [
        line("early", SPELLINGS[2], date(2025, 1, 9), "100"),
        line("first", SPELLINGS[2], date(2025, 1, 10), "200"),
        line("third", SPELLINGS[0], date(2025, 3, 10), "300"),
        line("third", SPELLINGS[0], date(2025, 3, 12), "30"),
        line("again", SPELLINGS[0], date(2025, 5, 1), None),
        line("accessory", SPELLINGS[0], date(2025, 5, 1), "5", glasses=0),
        line("next year", SPELLINGS[0], date(2026, 1, 1), "400"),
    ]
    found = persons.exam_to_order(landed(spark, "exam_bookings", *exams), landed(spark, "order_lines", *lines), phone_orders)
    found = {(r["pos"], r["month"].month): (r["done"], r["bought"], r["orders"], r["revenue"], r["mean_days"]) for r in found.collect()}
    assert found == {("AAA", 1): (1, 1, 1, 200, 0.0), (None, 3): (1, 0, 0, 0, None), ("BBB", 3): (1, 1, 2, 330, 0.0)}


def test_overlap_is_near_the_exact_counts(spark, sf001):
    t = jobs._landed(spark, sf001)
    booked = persons.with_person(persons.visits(t.bookings, exclude=("KVX",)), "client_id", t.phone_orders).select("pos", "person_id").distinct().collect()
    bought = persons.with_person(persons.sale_lines(t.lines, exclude_teams=("eKV", "KVX")), "client_unique_id", t.phone_orders)
    bought = bought.select("sale_team", "person_id").distinct().collect()
    sides = [{}, {}]
    for side, rows in zip(sides, (booked, bought)):
        for store, person in rows:
            if store is not None:
                side.setdefault(store, set()).add(person)
        side["ALL"] = set().union(*side.values())
    found = {(r["pos"], r["sale_team"]): r for r in jobs.key_overlap(spark, sf001).collect()}
    assert set(found) == {(a, b) for a in sides[0] for b in sides[1]}
    for (a, b), r in found.items():
        x, y = sides[0][a], sides[1][b]
        assert abs(r["booked"] - len(x)) <= 0.05 * len(x) and abs(r["bought"] - len(y)) <= 0.05 * len(y)
        assert abs(r["common"] - len(x & y)) <= 0.05 * len(x | y)


def test_overlap_of_no_rows_is_empty(spark, phone_orders):
    assert persons.key_overlap(landed(spark, "exam_bookings"), landed(spark, "order_lines"), phone_orders).collect() == []
