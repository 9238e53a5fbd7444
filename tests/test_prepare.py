"""Period and scope cuts, enrichment, relabelling and reshaping, and the small file sources."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from eyeledger.operators.clean import visits
from eyeledger.operators.prepare import (
    crosstab,
    enrich_bookings,
    key_overlap,
    null_missing,
    period_bounds,
    period_filter,
    relabel,
    scope_filter,
)
from eyeledger.plans import marts
from eyeledger.session import run_folder
from eyeledger.sources.files import read_csv, read_json
from eyeledger.sources.schemas import STORE_DIRECTORY
from eyeledger.sources.tables import Landed

AS_OF = dt.date(2026, 4, 12)


@pytest.mark.parametrize(
    "period,start,end",
    [
        ("last_3", dt.date(2026, 1, 1), dt.date(2026, 4, 1)),
        ("last_12", dt.date(2025, 4, 1), dt.date(2026, 4, 1)),
        ("ytd", dt.date(2026, 1, 1), dt.date(2026, 4, 13)),
        ("year:2025", dt.date(2025, 1, 1), dt.date(2026, 1, 1)),
        ("months:2025-11..2026-01", dt.date(2025, 11, 1), dt.date(2026, 2, 1)),
        ("all", None, None),
    ],
)
def test_period_bounds(period, start, end):
    assert period_bounds(period, AS_OF) == (start, end)


def test_unknown_period_is_rejected():
    with pytest.raises(ValueError):
        period_bounds("last_week", AS_OF)


@pytest.mark.parametrize("store,city", [("BRZ", "Czarnolesie"), (None, "Brzozowiec"), (None, None)])
def test_scoped_period_counts_equal_the_same_cut_of_the_monthly_mart(spark, sf001, store, city):
    t = Landed(spark, sf001)
    v = visits(t.bookings, since=dt.date(2023, 1, 1), exclude=("KVX",), keep_null_pos=False)
    cut = scope_filter(period_filter(v, "exam_date", "last_6", AS_OF), t.stores, "pos", store=store, city=city)
    monthly = marts.events_monthly(t.bookings, t.stores).filter(F.col("pos").isNotNull())
    monthly = period_filter(monthly, "month", "last_6", AS_OF)
    monthly = scope_filter(monthly, t.stores, "pos", store=store, city=city)
    assert cut.count() == (monthly.agg(F.sum("total")).first()[0] or 0)
    if store is not None:
        assert {r["pos"] for r in cut.select("pos").distinct().collect()} <= {store}


def test_enriched_bookings_carry_store_attributes_and_lead_time(spark, sf0001):
    t = Landed(spark, sf0001)
    rows = enrich_bookings(t.bookings, t.stores).filter("pos = 'BRZ'").limit(5).collect()
    assert rows
    for r in rows:
        assert r["city"] == "Brzozowiec" and r["location_type"] == "galeria"
        assert r["year"] == r["exam_date"].year


def test_relabel_keeps_unlabelled_codes(spark):
    df = spark.createDataFrame([("Asfera",), ("Sfera",), ("Inna",), (None,)], "c string")
    got = [r[0] for r in relabel(df, "c", {"Asfera": "premium", "Sfera": "standard"}).collect()]
    assert got == ["premium", "standard", "Inna", None]


def test_null_missing_turns_nan_into_null(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), "b"), (None, "c")], "x double, s string")
    assert [r["x"] for r in null_missing(df).collect()] == [1.0, None, None]


def test_key_overlap(spark):
    a = spark.createDataFrame([("h1",), ("h2",), ("h2",), (None,)], "k string")
    b = spark.createDataFrame([("h2",), ("h3",), (None,)], "k string")
    assert [r["k"] for r in key_overlap(a, b, "k").collect()] == ["h2"]


def test_crosstab_has_listed_columns_and_a_total(spark):
    df = spark.createDataFrame([("x", "18-25", 2), ("x", "55+", 3), ("y", "18-25", 5)], "city string, band string, n int")
    rows = {r["city"]: r for r in crosstab(df, "city", "band", ["18-25", "26-35", "55+"], F.sum("n")).collect()}
    assert rows["x"]["18-25"] == 2 and rows["x"]["26-35"] is None and rows["x"]["total"] == 5
    assert rows["y"]["total"] == 5


def test_csv_and_json_round_trips(spark, sf0001):
    stores = Landed(spark, sf0001).stores
    folder = run_folder(spark, "t-files")
    stores.write.option("header", True).option("sep", ";").option("encoding", "UTF-16").csv(f"{folder}/csv")
    back = read_csv(spark, f"{folder}/csv", STORE_DIRECTORY, sep=";", encoding="UTF-16")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stores.collect()))
    stores.write.json(f"{folder}/json")
    back = read_json(spark, f"{folder}/json", STORE_DIRECTORY, multi_line=False)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stores.collect()))
