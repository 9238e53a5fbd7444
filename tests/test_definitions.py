"""Rules that several reports share, on rows made up for these tests."""

from datetime import date, datetime
from decimal import Decimal

from eyeledger.functions import mean_per_line
from eyeledger.plans.bookings import returning_clients
from eyeledger.plans.marketing import ad_spend_monthly_city
from eyeledger.sources.schemas import LANDED


def landed(spark, table, rows):
    """Rows with the declared columns; those not given are NULL."""
    schema = LANDED[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def test_a_line_without_a_price_counts_in_the_order_value(spark):
    lines = spark.createDataFrame([(Decimal("300.00"),), (None,), (Decimal("600.00"),)], "price decimal(18,2)")
    assert lines.agg(mean_per_line("price")).first()[0] == 300.0


def test_visits_to_the_foreign_store_are_no_returns(spark):
    row = {"status_post": "done", "client_id": "a", "exported_at": datetime(2026, 4, 12)}
    rows = [
        row | {"event_id": 1, "pos": "BRZ", "exam_datetime": "2022-03-01 10:00:00"},
        row | {"event_id": 2, "pos": "KVX", "exam_datetime": "2024-03-01 10:00:00"},
    ]
    got = returning_clients(landed(spark, "exam_bookings", rows)).collect()
    assert [(r["client_id"], r["visits"], r["last_exam"]) for r in got] == [("a", 1, date(2022, 3, 1))]


def test_half_a_cent_of_ad_spend_rounds_to_even_in_any_order(spark):
    spends = [Decimal("0.01"), Decimal("33.30"), Decimal("0.02"), Decimal("1000000.02"), Decimal("0.10")]
    for order in (spends, spends[::-1]):
        rows = [{"platform": "meta", "campaign_id": i, "region": "R", "month": date(2026, 1, 1), "spend": s} for i, s in enumerate(order)]
        cities = [{"platform": "meta", "region": "R", "city": c} for c in ("A", "B")]
        got = ad_spend_monthly_city(landed(spark, "ad_region_spend", rows), landed(spark, "region_cities", cities)).collect()
        # 1000033.45 / 2 = 500016.725
        assert {r["meta_spend"] for r in got} == {500016.72}
