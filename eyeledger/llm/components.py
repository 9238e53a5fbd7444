"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.session import run_folder


def lower_ends(edges: DataFrame) -> DataFrame:
    """Link every node to the lowest of its neighbours: first its higher neighbours, then its lower ones.

    Only the lowest neighbour of a node is computed, never the list of them.
    """
    both = edges.select("high", "low").union(edges.select(F.col("low"), F.col("high")))
    lowest = both.groupBy("high").agg(F.least("high", F.min("low")).alias("lowest"))
    large = both.where("low > high").join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low")).distinct()
    lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
    moved = large.join(lowest, "high").where("low <> lowest").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
    return moved.union(lowest.select("high", "lowest")).distinct()


def components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """node and component (the smallest node reachable) of every node with an edge to another node.

    Each step is written to the shared folder; the steps end when no edge changes.
    """
    spark = edges.sparkSession
    folder = run_folder(spark, "components")
    current = edges.select(F.greatest(left, right).alias("high"), F.least(left, right).alias("low")).where("high <> low").distinct()
    state, step = None, 0
    while True:
        current.write.parquet(f"{folder}/{step}")
        current = spark.read.parquet(f"{folder}/{step}")
        before, state = state, current.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                current.select("low", F.col("low").alias("component")).distinct()
            )
        current, step = lower_ends(current), step + 1
