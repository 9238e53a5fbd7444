"""Loading exported files, on documents and lines made up for the tests."""

import json
from datetime import date
from decimal import Decimal

from eyeledger.plans.loads import load_phone_orders, load_reviews
from eyeledger.session import run_folder
from tests.test_persons import landed

STORES = ({"pos_code": "AAA", "salon_name": "Forum", "city": "Town"}, {"pos_code": "KVX", "salon_name": "Far", "city": "Away"})


def written(spark, text):
    folder = run_folder(spark, "test-files")
    spark.createDataFrame([(text,)], "value string").write.text(folder)
    return folder


def test_reviews_are_typed_and_broken_documents_kept(spark):
    review = {"author": "A", "stars": 5, "relative_date": "Edytowano: miesiąc temu", "text": 'two\nlines, "quoted" 👓', "scraped_at": "2026-03-31"}
    good = [{"store": "Town - FORUM", "reviews": [review, review, {**review, "text": "", "stars": None}]}, {"store": "?", "reviews": [{"author": "B", "relative_date": "kiedyś"}]}]
    broken = ['{"store": "Forum", "reviews": [{"auth', "<html>", json.dumps({"store": "Forum", "reviews": [{"author": "C", "stars": "five"}]}), '{"store":"Forum"}']
    files, folder = written(spark, "\n".join([*map(json.dumps, good), *broken])), run_folder(spark, "test-reviews")
    found = load_reviews(spark, files, landed(spark, "store_directory", *STORES), folder)
    assert found.count() == 3
    found = {(r["author"], r["text"]): r for r in found.collect()}
    one = found["A", review["text"]]
    assert (one["pos"], one["stars"], one["edited"], one["review_date"], one["scraped_at"]) == ("AAA", 5, True, date(2026, 2, 28), date(2026, 3, 31))
    assert found["A", ""]["stars"] is None
    assert [found["B", None][c] for c in ("pos", "edited", "review_date")] == [None, False, None]
    assert {r["document"] for r in spark.read.parquet(f"{folder}/broken").collect()} == set(broken)


def test_orders_are_typed_and_broken_lines_kept(spark):
    lines = [
        "phone,order_number,sale_team,revenue,zip,is_returning,city,year,month_name,day,sex",
        '+48 600-100-200,1,Forum,10.50,00-001,true,"Łódź, ""B""\nx ",2025, MAJ ,31,female',
        '+48 600-100-200,1,Forum,10.50,00-001,true,"Łódź, ""B""\nx ",2025, MAJ ,31,female',
        ',2,unknown,,"",,,2024,luty,29,',
        "600100200,3,Away - FAR,1,,true,,2025,maj,1,male",
        "600100200,4,Forum,1,,true,,2025,luty,30,male",
        "600100200,5,Forum",
        "600100200,6,Forum,1,,true,,2025,maj,1,male,more",
        "600100200,7,Forum,ten,,true,,2025,maj,1,male",
    ]
    folder = run_folder(spark, "test-orders")
    found = load_phone_orders(spark, written(spark, "\n".join(lines)), landed(spark, "store_directory", *STORES), folder)
    assert found.count() == 2
    found = {r["order_number"]: tuple(r)[1:] for r in found.collect()}
    assert found == {
        "1": (date(2025, 5, 31), "600100200", "Forum", "AAA", Decimal("10.50"), True, "00-001", 'Łódź, "B"\nx ', "female"),
        "2": (date(2024, 2, 29), None, "unknown", None, None, None, None, None, None),
    }
    rejected = spark.read.parquet(f"{folder}/rejected").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in rejected} == {"broken": 3, "date": 1}
