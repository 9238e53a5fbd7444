"""Stable assignment of rows to weighted shards by rendezvous hashing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eyeledger.llm.ranges import add_running_total


def shard_of(key: Column, weights: list[float]) -> Column:
    """The shard whose draw for ``key`` wins; shard i wins with a chance in proportion to ``weights[i]``.

    A draw depends on the key and the shard alone. Another shard at the end therefore only takes
    keys to itself, and a removed one only gives up its own. A null key counts as a key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")

    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits + F.lit(0.5)) * F.lit(2.0**-53)
        return F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard"))

    return F.array_min(F.array(*[draw(i, w) for i, w in enumerate(weights)]))["shard"]


def shard_rows(rows: DataFrame, key: str, weights: list[float], added_weight: float = 1.0) -> DataFrame:
    """Add to every row its ``shard``, a gapless ``slot`` in it from 0, and ``grown_shard``.

    ``grown_shard`` is where the row goes when a shard of ``added_weight`` is added. Columns with
    these names are replaced. Rows with equal keys share a shard and get slots in no set order.
    """
    placed = rows.drop("shard", "slot", "grown_shard").withColumns(
        {
            "shard": shard_of(F.col(key), weights),
            "grown_shard": shard_of(F.col(key), [*weights, added_weight]),
            "_order": F.xxhash64(key),
            "_one": F.lit(1),
        }
    )
    return add_running_total(placed, "shard", "_order", key, "_one", "slot").drop("_order", "_one")
