"""Ordered per-key sequences (previous row, next row, running count) without one task per key.

``lag``/``lead``/running sums over ``Window.partitionBy(key)`` put every row
of a key in one task; one heavy key then becomes one long task. Here the rows
are range partitioned by ``(key, order...)`` instead, so a heavy key is split
across consecutive partitions. Inside a partition the values come from a
window over that partition's rows of the key (bounded by the partition size).
At partition edges they are completed from a table with one row per
partition (its first row, its last row, and its last key's running count),
broadcast back: the first row of a key takes its predecessor from the
nearest earlier non-empty partition when that ends with the same key, the
last row takes its successor from the next one, and running counts add the
counts of the same key in earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _ranged(df: DataFrame, sort: Sequence[str], n: int | None) -> DataFrame:
    """Rows range-partitioned and sorted by ``sort``, with their partition id and in-partition order.

    The range bounds come from sampling, so the ids are stored once with a
    reliable checkpoint: every branch that reads them sees the same
    partitions, and a lost executor does not renumber rows.
    """
    from eyeledger.session import shared_folder

    shared_folder(df.sparkSession, "sequence")
    # Without an explicit count, adaptive execution may merge adjacent ranges, which keeps them ordered.
    parted = df.repartitionByRange(n, *sort) if n else df.repartitionByRange(*sort)
    ranged = (
        parted
        .sortWithinPartitions(*sort)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    return ranged.checkpoint(eager=True)


def with_next_and_count(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    cols: Sequence[str],
    flag: str,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``next_<col>`` for each of ``cols`` and ``running_<flag>``: flagged rows of the key up to this row.

    Same range partitioning as :func:`with_previous`. The next row of a key's
    last row in a partition comes from the first row of the next non-empty
    partition; the running count adds the flagged rows of the same key in
    earlier partitions, taken from a one-row-per-partition table of each
    partition's last key and its cumulative count.
    """
    sort = [key, *order]
    ranged = _ranged(df, sort, partitions)
    in_part = Window.partitionBy("_pid", key).orderBy("_seq")
    upto = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        *[F.lead(c).over(in_part).alias(f"_lead_{c}") for c in cols],
        F.sum(F.col(flag).cast("long")).over(upto).alias("_run"),
        (F.row_number().over(in_part) == F.count(F.lit(1)).over(Window.partitionBy("_pid", key))).alias("_last"),
    )
    ends = ranged.groupBy("_pid").agg(
        F.min_by(F.struct(key, *cols), "_seq").alias("_head"),
        F.max_by(F.struct(key, F.col(flag).cast("long").alias("_f")), "_seq").alias("_tail_row"),
    )
    # Flagged rows of each partition's last key inside that partition, then cumulated per key over partitions.
    tail_counts = (
        ranged.join(ends.select("_pid", F.col(f"_tail_row.{key}").alias(key)), ["_pid", key], "left_semi")
        .groupBy("_pid", key)
        .agg(F.sum(F.col(flag).cast("long")).alias("_cnt"))
    )
    cum = tail_counts.withColumn(
        "_cum", F.sum("_cnt").over(Window.partitionBy(key).orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0))
    )
    by_pid = Window.orderBy("_pid")
    carries = (
        ends.select("_pid", "_head")
        .join(cum.select("_pid", F.struct(key, "_cum").alias("_tail")), "_pid", "left")
        .select(
            "_pid",
            F.lead("_head").over(by_pid).alias("_next_head"),
            F.lag("_tail").over(by_pid).alias("_prev_tail"),
        )
    )
    joined = local.join(F.broadcast(carries), "_pid", "left")
    continues_next = F.col("_last") & (F.col(f"_next_head.{key}") == F.col(key))
    carried = F.when(F.col(f"_prev_tail.{key}") == F.col(key), F.col("_prev_tail._cum")).otherwise(F.lit(0))
    out = joined.select(
        "*",
        *[F.when(continues_next, F.col(f"_next_head.{c}")).otherwise(F.col(f"_lead_{c}")).alias(f"next_{c}") for c in cols],
        (F.col("_run") + carried).alias(f"running_{flag}"),
    )
    return out.drop("_pid", "_seq", "_last", "_run", "_next_head", "_prev_tail", *[f"_lead_{c}" for c in cols])


def with_previous(
    df: DataFrame, key: str, order: Sequence[str], cols: Sequence[str], partitions: int | None = None
) -> DataFrame:
    """Add ``prev_<col>`` for each of ``cols``: the value on the previous row of the same key by ``order``."""
    sort = [key, *order]
    ranged = _ranged(df, sort, partitions)
    in_part = Window.partitionBy("_pid", key).orderBy("_seq")
    local = ranged.select("*", *[F.lag(c).over(in_part).alias(f"_lag_{c}") for c in cols]).withColumn(
        "_first", F.row_number().over(in_part) == 1
    )
    # Last row of every non-empty partition, then the previous one for each partition.
    last = ranged.groupBy("_pid").agg(F.max_by(F.struct(key, *cols), "_seq").alias("_last"))
    by_pid = Window.orderBy("_pid")
    carry = last.select("_pid", F.lag("_last").over(by_pid).alias("_carry"))
    joined = local.join(F.broadcast(carry), "_pid", "left")
    continues = F.col("_first") & (F.col(f"_carry.{key}") == F.col(key))
    out = joined.select(
        "*",
        *[F.when(continues, F.col(f"_carry.{c}")).otherwise(F.col(f"_lag_{c}")).alias(f"prev_{c}") for c in cols],
    )
    return out.drop("_pid", "_seq", "_first", "_carry", *[f"_lag_{c}" for c in cols])
