"""Sources, sinks, refresh and streams: round trips, audit rows, restarts and order independence."""

import json
import os

import pytest
from pyspark.sql import functions as F

from eyeledger.operators.clean import current_bookings
from eyeledger.plans import exports, marts
from eyeledger.session import run_folder
from eyeledger.sources.jdbc import value_predicates, write_jdbc, year_predicates
from eyeledger.sources.schemas import EXAM_BOOKINGS
from eyeledger.sources.tables import Landed, stream_table
from eyeledger.streaming.bookings import KeyedTable, daily_counts_stream, read_counts, upsert_stream


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _split_bookings(spark, src_dir, out_root, parts, seed):
    """Write the bookings of ``src_dir`` as ``parts`` files in a shuffled row order under ``out_root``."""
    b = Landed(spark, src_dir).bookings
    shuffled = b.withColumn("_r", F.rand(seed)).orderBy("_r").drop("_r")
    shuffled.repartition(parts).write.mode("overwrite").parquet(f"{out_root}/exam_bookings.parquet")
    return b


def test_stream_upsert_equals_latest_export_in_any_order(spark, odd):
    root = run_folder(spark, "t-upsert")
    raw = _split_bookings(spark, odd, f"{root}/in", 5, 7)
    table = KeyedTable(spark, f"{root}/table", EXAM_BOOKINGS, ["event_id"], "exported_at", buckets=4)
    q = upsert_stream(stream_table(spark, f"{root}/in", "exam_bookings", max_files_per_trigger=1), table, f"{root}/ckpt")
    q.awaitTermination()
    assert _rows(table.read()) == _rows(current_bookings(raw))


def test_stream_upsert_survives_a_restart(spark, odd):
    root = run_folder(spark, "t-upsert-restart")
    raw = Landed(spark, odd).bookings
    first, second = raw.randomSplit([0.5, 0.5], seed=3)
    first.write.parquet(f"{root}/in/exam_bookings.parquet")
    table = KeyedTable(spark, f"{root}/table", EXAM_BOOKINGS, ["event_id"], "exported_at", buckets=4)
    upsert_stream(stream_table(spark, f"{root}/in", "exam_bookings"), table, f"{root}/ckpt").awaitTermination()
    # New files arrive after the stop; the restarted query applies only them.
    second.write.mode("append").parquet(f"{root}/in/exam_bookings.parquet")
    upsert_stream(stream_table(spark, f"{root}/in", "exam_bookings"), table, f"{root}/ckpt").awaitTermination()
    assert _rows(table.read()) == _rows(current_bookings(raw))


def test_replaying_a_batch_writes_the_same_version(spark, odd):
    root = run_folder(spark, "t-replay")
    raw = Landed(spark, odd).bookings
    table = KeyedTable(spark, f"{root}/table", EXAM_BOOKINGS, ["event_id"], "exported_at", buckets=4)
    table.merge(raw, 0)
    once = _rows(table.read())
    table.merge(raw, 0)
    assert _rows(table.read()) == once


def test_daily_counts_stream_equals_batch_counts(spark, odd):
    root = run_folder(spark, "t-daily")
    raw = _split_bookings(spark, odd, f"{root}/in", 4, 11)
    stores = Landed(spark, odd).stores
    state = KeyedTable(spark, f"{root}/state", EXAM_BOOKINGS, ["event_id"], "exported_at", buckets=4)
    daily_counts_stream(
        stream_table(spark, f"{root}/in", "exam_bookings", max_files_per_trigger=1), state, stores, f"{root}/counts", f"{root}/ckpt"
    ).awaitTermination()
    from eyeledger.operators.clean import visits

    dim = stores.filter("pos_code <> 'KVX'").select(F.col("pos_code").alias("pos"))
    batch = (
        visits(raw)
        .join(dim, "pos")
        .groupBy("pos", F.col("exam_date").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("bookings"),
            F.count(F.when(F.col("status_post") == "done", 1)).alias("done"),
            F.count(F.when(F.col("status_post") == "canceled", 1)).alias("canceled"),
        )
    )
    assert _rows(read_counts(spark, f"{root}/counts")) == _rows(batch)


def test_city_documents_are_json_with_sorted_months(spark, sf0001):
    t = Landed(spark, sf0001)
    docs = exports.city_documents(t.bookings, t.lines, t.customers, t.footfall, t.stores, t.ad_regions, t.region_cities)
    out = run_folder(spark, "t-docs")
    exports.write_city_documents(docs, out)
    back = spark.read.text(out).collect()
    assert back
    for r in back:
        doc = json.loads(r["value"])
        months = [m["month"] for m in doc.get("bookings") or []]
        assert months == sorted(months)


def test_delimited_export_round_trip(spark, sf0001):
    t = Landed(spark, sf0001)
    view = exports.labelled(marts.events_monthly(t.bookings, t.stores).filter("city IS NOT NULL"), exports.EVENTS_HEADERS)
    out = run_folder(spark, "t-tsv")
    exports.export_delimited(view, out, sep="\t")
    back = spark.read.option("header", True).option("sep", "\t").csv(out)
    assert set(exports.EVENTS_HEADERS.values()) <= set(back.columns)
    assert back.count() == view.count()


def test_jdbc_write_skips_empty_input_without_connecting(spark):
    empty = spark.createDataFrame([], "a int")
    assert write_jdbc(empty, "jdbc:unreachable://nowhere", "t") is False


def test_jdbc_predicates():
    assert year_predicates("exam_date", [2024]) == ["exam_date >= '2024-01-01' AND exam_date < '2025-01-01'"]
    assert value_predicates("customer_type", ["NOWY", "STARY"]) == ["customer_type = 'NOWY'", "customer_type = 'STARY'"]


def test_range_buckets_rewrite_only_the_touched_ranges(spark, odd):
    root = run_folder(spark, "t-range")
    raw = Landed(spark, odd).bookings
    table = KeyedTable(spark, f"{root}/table", EXAM_BOOKINGS, ["event_id"], "exported_at", range_width=1000)
    table.merge(raw, 0)
    assert _rows(table.read()) == _rows(current_bookings(raw))
    newest = raw.agg(F.max("event_id")).first()[0]
    recent = raw.filter(F.col("event_id") >= newest - newest % 1000)
    table.merge(recent, 1)
    written = os.listdir(f"{root}/table/v=1".replace("file:", ""))
    assert sorted(d for d in written if d.startswith("bucket=")) == [f"bucket={newest // 1000}"]
    assert _rows(table.read()) == _rows(current_bookings(raw))
