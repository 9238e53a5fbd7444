"""Figures by scope, week and city against plain counts over the same tables."""

from collections import defaultdict
from datetime import date, timedelta

import duckdb
import pytest

from eyeledger import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, sf001, odd):
    return {"sf0.01": sf001, "odd": odd}[request.param]


@pytest.fixture(scope="module")
def facts(folder):
    """Visits and lines with store city and customer kind, straight from the tables."""
    db = duckdb.connect()
    for name in ("exam_bookings", "order_lines", "customer_profiles", "store_directory"):
        db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
    db.sql("""CREATE VIEW kinds AS SELECT unique_id, CASE WHEN bool_or(customer_type = 'NOWY') THEN 'new' ELSE 'returning' END AS kind
              FROM customer_profiles WHERE unique_id <> '' GROUP BY unique_id""")
    db.sql("""CREATE TABLE seen AS SELECT client_id, pos, city, coalesce(kind, 'unknown') AS kind, CAST(try_cast(exam_datetime AS TIMESTAMP) AS DATE) AS day, status_post
              FROM (SELECT * FROM exam_bookings QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY exported_at DESC) = 1) b
              LEFT JOIN kinds ON client_id = unique_id LEFT JOIN store_directory ON pos = pos_code
              WHERE coalesce(slot_type, '') = '' AND try_cast(exam_datetime AS TIMESTAMP) IS NOT NULL AND pos <> 'KVX'""")
    db.sql("""CREATE TABLE sold AS SELECT l.*, city, coalesce(kind, 'unknown') AS kind FROM (SELECT DISTINCT * FROM order_lines) l
              LEFT JOIN kinds ON client_unique_id = unique_id LEFT JOIN store_directory ON sale_team = pos_code WHERE sale_team NOT IN ('eKV', 'KVX')""")
    return db


def test_scoped_figures_equal_plain_counts(spark, folder, facts):
    rows = jobs.scoped_kpi_summary(spark, folder).collect()
    got = {(r["level"], r["name"], r["kind"], r["period"], r["metric"]): r for r in rows}
    stores = facts.sql("SELECT pos_code, city FROM store_directory WHERE pos_code <> 'KVX'").fetchall()
    assert len(got) == len(rows) == (1 + len(stores) + len({c for _, c in stores})) * 3 * 7 * 7

    for r in jobs.kpi_summary(spark, folder).collect():
        own = got["network", "all", "all", "12m", r["metric"]]
        assert own["current"] == pytest.approx(r["current"]) and own["prior"] == pytest.approx(r["prior"])

    periods = {"3m": ("2026-01-01", "2026-04-01"), "ytd": ("2026-01-01", "2026-04-13"), "2025": ("2025-01-01", "2026-01-01")}
    pos, city = stores[0]
    for level, name, where in (("store", pos, f"= '{pos}'"), ("city", city, None), ("network", "all", "IS NOT NULL")):
        for kind in ("all", "new", "returning"):
            for period, (start, end) in periods.items():
                of_kind = "true" if kind == "all" else f"kind = '{kind}'"
                seen_in, sold_in = (f"city = '{city}'",) * 2 if where is None else (f"pos {where}", f"sale_team {where}")
                bookings, clients = facts.sql(
                    f"SELECT count(*), count(DISTINCT client_id) FILTER (kind = 'new') FROM seen WHERE {seen_in} AND {of_kind} AND day >= '{start}' AND day < '{end}'"
                ).fetchall()[0]
                revenue, glasses, lines = facts.sql(
                    f"""SELECT coalesce(sum(product_price_gross_in_pln), 0), sum(product_price_gross_in_pln) FILTER (is_glasses = 1), count(*) FILTER (is_glasses = 1)
                        FROM sold WHERE {sold_in} AND {of_kind} AND order_date >= '{start}' AND order_date < '{end}'"""
                ).fetchall()[0]
                wanted = {"bookings": bookings, "new_clients": clients, "revenue": float(revenue), "aov": float(glasses) / lines if lines and glasses is not None else None}
                for metric, value in wanted.items():
                    found = got[level, name, kind, period, metric]["current"]
                    assert found == (value if value is None else pytest.approx(value)), (level, name, kind, period, metric)

    filled = {r["pos"]: r["fill_pct"] for r in jobs.fill_rate(spark, folder).collect()}
    for pos, _ in stores:
        row = got["store", pos, "all", "3m", "fill_rate"]
        assert row["prior"] is None and row["current"] == (pytest.approx(filled[pos]) if pos in filled else None)


def test_weeks_and_days_share_all_visits(spark, folder, facts):
    weekly, daily = jobs.weekly_drilldown(spark, folder).collect(), jobs.daily_events(spark, folder).collect()
    assert len({(r["week"], r["pos"]) for r in weekly}) == len(weekly) and all(r["week"].weekday() == 0 for r in weekly)
    visits = defaultdict(int)
    for r in (*weekly, *daily):
        visits[r["pos"]] += r["bookings"]
    assert {p: n for p, n in visits.items() if n} == dict(facts.sql("SELECT pos, count(*) FROM seen WHERE city IS NOT NULL GROUP BY pos").fetchall())
    sales = facts.sql("""SELECT date_trunc('week', order_date)::DATE, sale_team, count(DISTINCT order_number), coalesce(sum(product_price_gross_in_pln), 0)
                         FROM sold WHERE city IS NOT NULL AND order_date < '2026-01-12' GROUP BY ALL""").fetchall()
    found = {(r["week"], r["pos"]): (r["orders"], r["revenue"]) for r in weekly if r["orders"]}
    assert found == {(week, team): (orders, revenue) for week, team, orders, revenue in sales}


def test_returning_buyers_belong_to_the_cities_of_their_first_day(spark):
    from eyeledger.plans.strategy import city_retention_organic

    # Made up for the test: "a" buys in two cities on one day and comes back elsewhere; "b" never returns.
    first = date(2025, 5, 1)
    lines = [("a", "S1", first), ("a", "S2", first), ("a", "X", first + timedelta(9)), ("b", "S1", first), ("", "S2", first)]
    stores = [("S1", "Łąka"), ("S2", "Bór"), ("S3", "Nowe"), ("KVX", "Far")]
    terms = [("okulary laka", date(2025, 6, 1), 4), ("lunetta łąka", date(2025, 6, 1), 9), ("bór laka", date(2026, 3, 1), 2), ("bór", date(2026, 4, 1), 7)]
    got = city_retention_organic(
        spark.createDataFrame(lines, "client_unique_id string, sale_team string, order_date date"),
        spark.createDataFrame(terms, "query string, month date, clicks long"),
        spark.createDataFrame(stores, "pos_code string, city string"),
    )
    found = {(r["city"], r["metric"]): (r["value"], r["network_mean"], r["index"]) for r in got.collect()}
    assert found["Łąka", "retention_pct"] == (50.0, 75.0, pytest.approx(2 / 3)) and found["Bór", "retention_pct"][0] == 100.0
    assert found["Nowe", "retention_pct"] == (None, 75.0, None) and found["Nowe", "organic_clicks"][0] == 0.0
    assert found["Łąka", "organic_clicks"][0] == 6.0 and found["Bór", "organic_clicks"][0] == 2.0 and len(found) == 6
