"""Landing checks, stored bookings, matrix history and lens names, on rows made up for the tests."""

import json
from datetime import date, datetime

from pyspark.sql import functions as F

from eyeledger import jobs
from eyeledger.plans import landing, workbooks
from eyeledger.session import run_folder
from tests.test_persons import booking, landed


def test_failing_rows_are_kept_with_their_issue(spark):
    good = booking(1, "c", "2025-01-01 10:00:00")
    old = good | {"exported_at": datetime(2026, 3, 1), "exam_datetime": "n/a"}
    stores = landed(spark, "store_directory", {"pos_code": "AAA"})
    folder = run_folder(spark, "test-quarantine")
    tables = [landed(spark, "exam_bookings", good, good, good, old), landed(spark, "order_lines"), landed(spark, "customer_profiles", {"unique_id": "u", "age": float("nan")})]
    found = landing.landing_quality(*tables, landed(spark, "footfall", {"team_name": "aaa", "entries": 0}), stores, folder)
    found = {(r["table_name"], r["issue"]): (r["checked"], r["failing"], r["failing_pct"]) for r in found.collect()}
    assert len(found) == 14
    assert {k: v for k, v in found.items() if v[1]} == {
        ("exam_bookings", "repeated"): (4, 2, 50.0),
        ("exam_bookings", "superseded"): (4, 1, 25.0),
        ("exam_bookings", "exam_time"): (4, 1, 25.0),
        ("customer_profiles", "age"): (1, 1, 100.0),
        ("footfall", "store"): (1, 1, 100.0),
    }
    assert found["order_lines", "price"] == (0, 0, None)
    kept = spark.read.parquet(folder).filter("issue = 'repeated'").collect()
    assert [(r["copies"], json.loads(r["row"])["event_id"]) for r in kept] == [(2, 1)]


def test_clients_are_joined_to_stored_bookings_without_a_shuffle(spark, sf0001):
    stored = jobs.enrich_bookings(spark, sf0001)
    joined = stored.hint("merge").join(stored.groupBy("client_id").agg(F.count("*").alias("n")), "client_id")
    joined.collect()
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
    assert jobs.enrich_bookings(spark, sf0001).count() == joined.count() + stored.filter("client_id IS NULL").count()


def matrix(workbook, kind, exported, *rows):
    return [
        {"workbook_id": workbook, "kind": kind, "exported_on": exported, "row_no": r, "col_no": c, "cell": cell}
        for r, row in enumerate(rows)
        for c, cell in enumerate(row)
    ]


def test_latest_matrix_with_a_value_wins(spark):
    cells = matrix(1, "basket", date(2025, 1, 1), [None, "2023", "2024", "Total"], [None, "Value", "Value", "x"], ["Forum", "1 044,25", "7", "9"], ["Total", "1", "1", "1"])
    cells += matrix(2, "basket", date(2025, 2, 1), ["", "2023", "2024"], ["City - FORUM", None, "brak"], ["forum", "8.5", " "])
    cells += matrix(3, "lens", date(2025, 2, 1), [None, "2023", "2023.1", "2023.11", "2023.12"], ["Forum", "1", "2", "3", "4"])
    stores = landed(spark, "store_directory", {"pos_code": "AAA", "salon_name": "Forum", "city": "City"}, {"pos_code": "KVX", "salon_name": "Far", "city": "Away"})
    history = workbooks.matrix_history(landed(spark, "sheet_cells", *cells[::-1], cells[5]), stores)
    found = {(r["kind"], r["period"]): (r["value"], r["exported_on"].month, r["workbooks"]) for r in history.collect()}
    assert found == {
        ("basket", date(2023, 1, 1)): (8.5, 2, 2),
        ("basket", date(2024, 1, 1)): (7.0, 1, 1),
        ("lens", date(2023, 1, 1)): (1.0, 2, 1),
        ("lens", date(2023, 2, 1)): (2.0, 2, 1),
        ("lens", date(2023, 12, 1)): (3.0, 2, 1),
    }
    changes = {(r["measure"], r["period"]): r["change_pct"] for r in workbooks.basket_lens_trends(history).collect()}
    assert changes["lens_volume", date(2023, 2, 1)] == 100.0 and changes["lens_volume", date(2023, 12, 1)] is None
