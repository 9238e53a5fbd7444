"""Groups of frame models that the same clients tend to buy.

Two models belong together as far as more clients bought both than chance would give. Models move to
the cluster to which this excess ties them most, until none gains by a move. Many move at once. Such
a step is kept if the ties within clusters grow in sum. If they don't, only models whose clusters no
better move touches go, which always makes them grow, so the search ends. All sums are whole numbers,
so the order of rows can't change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eyeledger.params import DEFAULTS
from eyeledger.plans.graph import co_occurrence, frame_buyers


def weigh_moves(together: DataFrame, models: DataFrame, clients: int) -> DataFrame:
    """For each model its tie to its own cluster, the best other cluster (NULL: being alone) and the gain of going there.

    ``together`` has the clients that models ``a`` and ``b`` share, in both directions and 0 for a
    model with itself; ``models`` has a, its number of buyers and its cluster. Ties are multiplied by ``clients``.
    """
    sizes = models.groupBy("cluster").agg(F.sum("buyers").alias("cluster_buyers"))
    others = models.select(F.col("a").alias("b"), "cluster").join(sizes, "cluster")
    shared = together.join(others, "b").groupBy("a", "cluster").agg(F.sum("shared").alias("shared"), F.first("cluster_buyers").alias("cluster_buyers"))
    tied = shared.join(models.select("a", "buyers", F.col("cluster").alias("own")), "a")
    is_own = F.col("cluster") == F.col("own")
    excess = F.col("shared") * clients - F.col("buyers") * (F.col("cluster_buyers") - F.when(is_own, F.col("buyers")).otherwise(0))
    best = tied.groupBy("a", "buyers", F.col("own").alias("cluster")).agg(
        F.max(F.when(is_own, excess)).alias("tie"), F.max(F.when(~is_own, F.struct(excess.alias("tie"), "cluster"))).alias("best")
    )
    better = F.coalesce(F.greatest("best.tie", F.lit(0)), F.lit(0))
    return best.select("a", "buyers", "cluster", "tie", F.when(better > 0, F.col("best.cluster")).alias("target"), (better - F.col("tie")).alias("gain"))


def undisturbed(moves: DataFrame) -> DataFrame:
    """``a`` of the moves that gain most among all that leave or enter the same clusters."""
    gaining = moves.filter("gain > 0").select("a", F.struct("gain", "a").alias("rank"), F.explode(F.array_compact(F.array("cluster", "target"))).alias("touched"))
    top = gaining.groupBy("touched").agg(F.max("rank").alias("top"))
    return gaining.join(top, "touched").groupBy("a").agg(F.every(F.col("rank") == F.col("top")).alias("first")).filter("first").select("a")


def moved(moves: DataFrame, goes) -> DataFrame:
    """The models after those for which ``goes`` holds have moved; a cluster is named for its first model."""
    alone = goes & F.col("target").isNull()
    place = F.struct(F.when(alone, F.col("a")).alias("alone"), F.when(goes, F.col("target")).otherwise(F.col("cluster")).alias("cluster"))
    placed = moves.select("a", "buyers", place.alias("place"))
    names = placed.groupBy("place").agg(F.min("a").alias("name"))
    same = F.col("p.place").eqNullSafe(F.col("n.place"))
    return placed.alias("p").join(names.alias("n"), same).select("a", "buyers", F.col("name").alias("cluster"))


def product_clusters(lines: DataFrame, folder: str, walk_in: str = DEFAULTS.walk_in_client) -> DataFrame:
    """One row per frame model with its cluster, the cluster's size and the model's tie to it.

    The new ``folder`` gets one small table per step.
    """
    spark = lines.sparkSession

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    bought = stored(frame_buyers(lines, walk_in), "buyers")
    clients = bought.agg(F.count_distinct("client")).first()[0]
    models = bought.groupBy(F.col("product_name").alias("a")).agg(F.count(F.lit(1)).alias("buyers")).withColumn("cluster", F.col("a"))
    pairs = stored(co_occurrence(bought, "client", "product_name"), "pairs").withColumnRenamed("together", "shared")
    itself = models.select("a", F.col("a").alias("b"), F.lit(0).cast("long").alias("shared"))
    directions = (pairs.select(F.col(a).alias("a"), F.col(b).alias("b"), "shared") for a, b in (("item_a", "item_b"), ("item_b", "item_a")))
    together = stored(itself.unionByName(next(directions)).unionByName(next(directions)), "together")

    def step(models: DataFrame, name: str) -> tuple[DataFrame, int, int]:
        moves = stored(weigh_moves(together, models, clients), name)
        return moves, *moves.agg(F.coalesce(F.sum("tie"), F.lit(0)), F.count_if(F.col("gain") > 0)).first()

    (moves, ties, gaining), steps, share = step(models, "step=0"), 0, 2
    while gaining:
        steps += 1
        drawn = (F.col("gain") > 0) & (F.pmod(F.xxhash64("a", F.lit(steps)), F.lit(share)) == 0)
        tried = step(moved(moves, drawn), f"step={steps}")
        if tried[1] <= ties:
            share = min(2 * share, 64)
            first = undisturbed(moves).withColumn("goes", F.lit(True))
            tried = step(moved(moves.join(first, "a", "left"), F.coalesce("goes", F.lit(False))), f"step={steps}-undisturbed")
        moves, ties, gaining = tried
    sizes = moves.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return moves.join(sizes, "cluster").select(F.col("a").alias("product_name"), "cluster", "size", (F.col("tie") / clients).alias("tie"))
