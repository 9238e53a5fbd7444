"""Booking exports as a stream: a current-state table and corrected daily counts.

Booking rows arrive in any order and batch split, re-exported as their
status settles. Structured Streaming reads them; each micro-batch is merged
by ``foreachBatch`` into a table keyed by ``event_id`` that keeps, per
booking, the row with the latest ``exported_at`` seen so far.

Storage layout of a keyed table (plain Parquet on any shared file system)::

    <root>/v=<batch id>/bucket=<b>/part-*.parquet

Rows are spread over a fixed number of hash buckets of the key. A batch
rewrites only the buckets it touches, writing them under its own batch id;
the current table is, per bucket, the highest committed version. Versions
are written before the stream commits the batch, and a replayed batch (after
a restart) rebuilds its version from the versions before it, so it is
written again identically: no batch is lost or applied twice.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eyeledger.functions import is_blank, parse_timestamp
from eyeledger.operators.clean import domestic_stores, latest_per_key


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str, prefix: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory() and s.getPath().getName().startswith(prefix)]


def _committed(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(p)


class KeyedTable:
    """A Parquet table keyed by ``key`` that keeps the row with the greatest ``order`` per key."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        key: Sequence[str],
        order: str,
        buckets: int = 16,
        range_width: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.key = list(key)
        self.order = order
        self.buckets = buckets
        self.range_width = range_width

    def bucket_of(self) -> Column:
        """Hash buckets by default; with ``range_width``, consecutive ranges of a numeric key.

        Range buckets suit keys that grow over time (booking ids): a batch of
        recent exports touches only the recent buckets, so only those are
        rewritten, while hash buckets spread any batch over all of them.
        """
        if self.range_width:
            return F.floor(F.col(self.key[0]) / F.lit(self.range_width)).cast("long")
        return F.pmod(F.xxhash64(*[F.col(k) for k in self.key]), F.lit(self.buckets)).cast("int")

    def _latest(self, before: int | None = None) -> dict[int, str]:
        """Path of the newest committed version of every bucket (only versions below ``before``)."""
        versions = []
        for name in _list_dirs(self.spark, self.root, "v="):
            m = re.fullmatch(r"v=(\d+)", name)
            if m and (before is None or int(m.group(1)) < before) and _committed(self.spark, f"{self.root}/{name}"):
                versions.append(int(m.group(1)))
        latest: dict[int, str] = {}
        for v in sorted(versions):
            for name in _list_dirs(self.spark, f"{self.root}/v={v}", "bucket="):
                latest[int(name.split("=", 1)[1])] = f"{self.root}/v={v}/{name}"
        return latest

    def _read_paths(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def read(self) -> DataFrame:
        """The current table."""
        return self._read_paths(sorted(self._latest().values()))

    def merge(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        """Merge a batch; return (previous rows, new rows) of the keys the batch touched."""
        rows = batch.select(*self.schema.fieldNames()).withColumn("bucket", self.bucket_of())
        # Only the ids of the touched buckets reach the driver: at most `buckets`, or one per key range in the batch.
        touched = sorted(r["bucket"] for r in rows.select("bucket").distinct().collect())
        latest = self._latest(before=batch_id)
        old = self._read_paths([latest[b] for b in touched if b in latest]).withColumn("bucket", self.bucket_of())
        merged = latest_per_key(old.unionByName(rows), self.key, self.order)
        out = f"{self.root}/v={batch_id}"
        merged.write.mode("overwrite").partitionBy("bucket").parquet(out)
        keys = rows.select(*self.key).distinct()
        before = old.drop("bucket").join(keys, self.key, "left_semi")
        after = self._read_paths([f"{out}/bucket={b}" for b in touched]).join(keys, self.key, "left_semi")
        return before, after


def upsert_stream(stream: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = True):
    """Start a query merging every micro-batch of ``stream`` into ``table``."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def visit_contributions(rows: DataFrame, stores: DataFrame, exclude: Sequence[str], sign: int) -> DataFrame:
    """``(pos, day, bookings, done, canceled)`` contributed by booking rows, multiplied by ``sign``."""
    dim = domestic_stores(stores, exclude).select(F.col("pos_code").alias("pos"))
    v = (
        rows.filter(is_blank("slot_type"))
        .withColumn("day", F.to_date(parse_timestamp("exam_datetime")))
        .filter(F.col("day").isNotNull())
        .join(dim, "pos", "inner")
    )
    s = F.lit(sign)
    return v.select(
        "pos",
        "day",
        s.alias("bookings"),
        (F.coalesce((F.col("status_post") == "done").cast("int"), F.lit(0)) * s).alias("done"),
        (F.coalesce((F.col("status_post") == "canceled").cast("int"), F.lit(0)) * s).alias("canceled"),
    )


COUNTS_SCHEMA = "pos string, day date, bookings bigint, done bigint, canceled bigint"


def daily_counts_stream(
    stream: DataFrame,
    state: KeyedTable,
    stores: DataFrame,
    counts_root: str,
    checkpoint: str,
    exclude: Sequence[str] = ("KVX",),
    available_now: bool = True,
):
    """Start a query keeping daily visit counts per store, corrected when a booking is re-exported.

    Each batch updates the current-state table, then adds the new rows'
    contributions and subtracts the replaced rows' ones. Counts are a
    store x day table, versioned per batch like the state; groups that
    reach zero are dropped.
    """
    spark = state.spark
    counts_root = counts_root.rstrip("/")

    def latest_counts(before: int) -> DataFrame:
        versions = [
            int(n.split("=", 1)[1])
            for n in _list_dirs(spark, counts_root, "v=")
            if int(n.split("=", 1)[1]) < before and _committed(spark, f"{counts_root}/{n}")
        ]
        if not versions:
            return spark.createDataFrame([], COUNTS_SCHEMA)
        return spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_root}/v={max(versions)}")

    def apply(batch: DataFrame, batch_id: int) -> None:
        before, after = state.merge(batch, batch_id)
        delta = visit_contributions(after, stores, exclude, 1).unionByName(visit_contributions(before, stores, exclude, -1))
        counts = (
            latest_counts(batch_id)
            .unionByName(delta)
            .groupBy("pos", "day")
            .agg(F.sum("bookings").alias("bookings"), F.sum("done").alias("done"), F.sum("canceled").alias("canceled"))
            .filter((F.col("bookings") != 0) | (F.col("done") != 0) | (F.col("canceled") != 0))
        )
        counts.select("pos", "day", *[F.col(c).cast("long") for c in ("bookings", "done", "canceled")]).write.mode(
            "overwrite"
        ).parquet(f"{counts_root}/v={batch_id}")

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_counts(spark: SparkSession, counts_root: str) -> DataFrame:
    """The newest committed daily counts."""
    counts_root = counts_root.rstrip("/")
    versions = [
        int(n.split("=", 1)[1]) for n in _list_dirs(spark, counts_root, "v=") if _committed(spark, f"{counts_root}/{n}")
    ]
    if not versions:
        return spark.createDataFrame([], COUNTS_SCHEMA)
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{counts_root}/v={max(versions)}")
