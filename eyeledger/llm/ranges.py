"""Work on rows in key order without putting a whole table or a large group into one task."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cut_points(rows: DataFrame, key: str, rows_per_range: int = 100_000) -> list:
    """Ascending first keys of ranges of about equal numbers of rows, from a pass over ``key`` alone.

    The number of ranges follows the number of rows; small tables get a few ranges per core.
    Each cut point is a key that occurs, the first one the smallest. Without keys there are none.
    """
    keys = rows.where(F.col(key).isNotNull())
    count = max(4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(keys.count() / rows_per_range))
    shares = F.lit([i / count for i in range(count)])
    found = keys.agg(F.percentile_approx(key, shares, F.lit(10 * count)), F.min(key)).first()
    return sorted({found[1], *found[0]}) if found[0] else []


def range_of(key: Column, points: list) -> Column:
    """Number of the range that ``key`` falls into, by binary search; nulls are in the first."""
    if len(points) < 2:
        return F.lit(0)
    steps = F.array(*[F.lit(1 << b) for b in reversed(range((len(points) - 1).bit_length()))])
    firsts = F.lit(points)
    return F.aggregate(
        steps,
        F.lit(0),
        lambda at, step: F.when((at + step < len(points)) & (F.get(firsts, at + step) <= key), at + step).otherwise(at),
    )


def hash_range(value: Column, bits: int) -> Column:
    """Which of 2 ** ``bits`` equal ranges a 64-bit hash is in; higher hashes are in higher ranges."""
    # The sign bit is turned so that ranges follow the signed order.
    return F.shiftrightunsigned(value.bitwiseXOR(F.lit(-(1 << 63))), 64 - bits) if bits else F.lit(0).cast("long")


def add_running_total(rows: DataFrame, group: str, order: str, then: str, amount: str, name: str, rows_per_part: int = 1000) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the earlier rows of the same ``group``.

    ``order`` is a uniformly distributed 64-bit hash; ties follow ``then``. The hash range is cut
    into equal parts. Only rows of one part of one group meet in a task; sums of earlier parts
    are added to them. No group may be null.
    """
    bits = max(0, math.ceil(math.log2(max(1, rows.count() / rows_per_part))))
    parts = rows.withColumn("_part", hash_range(F.col(order), bits))
    sums = parts.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("_group", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_earlier"))
    within = Window.partitionBy(group, "_part").orderBy(order, then).rowsBetween(Window.unboundedPreceding, -1)
    return (
        parts.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(before, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col("_earlier") + F.col("_within"))
        .drop("_group", "_of", "_earlier", "_part", "_within")
    )
