"""A dataset's Merkle tree, and the version of it that each changed row would make.

Rows of one group (such as a language) are the leaves of one tree, and the roots of all groups are
the leaves of the tree above. A tree is persistent: changing a leaf leaves every old node as it is
and makes new copies of the leaf's ancestors alone, so a version is that short list of copies, and
all else is shared. Trees are cut into aligned blocks of 1,024 neighbouring nodes. A task holds one
block; the blocks' own roots are the leaves of the next, a thousand times smaller layer.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eyeledger.llm.ranges import cut_points, range_of
from eyeledger.session import run_folder

BLOCK_LEVELS = 10
NODE = "tree long, place long, size long, digest string"
ROUTE = "tree long, place long, route array<string>"


def leaf(fields: list[Column]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in UTF-8 bytes, ``:`` and the value."""

    def framed(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, fields)), 256)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def layers(nodes: list[str], size: int) -> list[list[str]]:
    """A block's nodes and the nodes above them, up to the root of the block or of its whole tree.

    ``size`` is the number of nodes in the whole tree's layer: a small tree ends before its block does.
    """
    found = [nodes]
    for _ in range(min(BLOCK_LEVELS, (size - 1).bit_length())):
        found.append([digest(*found[-1][i : i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def routes(nodes: list[str], size: int, above: list[str]) -> Iterator[list[str]]:
    """Each node's siblings from its own level to the root; the first letter says on which side one stands.

    A node without a sibling has an empty one. ``above`` is the route of the block's root.
    """
    below = layers(nodes, size)[:-1]
    for at in range(len(nodes)):
        own = []
        for layer in below:
            own.append("L" + layer[at - 1] if at % 2 else "R" + "".join(layer[at + 1 : at + 2]))
            at //= 2
        yield own + above


def copied_nodes(changed: str, route: list[str]) -> list[str]:
    """The nodes that a version with a changed leaf does not share: the leaf and its ancestors."""
    copies = [changed]
    for sibling in route:
        copies.append(digest(sibling[1:], copies[-1]) if sibling[0] == "L" else digest(copies[-1], sibling[1:]))
    return copies


def block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", BLOCK_LEVELS))


def block_roots(nodes: DataFrame) -> DataFrame:
    """The next layer: one node for each block."""

    def run(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        size = rows["size"][0].as_py()
        root = layers(rows["digest"].to_pylist(), size)[-1][0]
        above = -(-size // (1 << BLOCK_LEVELS))
        return pa.table({"tree": rows["tree"][:1], "place": rows["block"][:1], "size": [above], "digest": [root]})

    return block(nodes).groupBy("tree", "block").applyInArrow(run, NODE)


def block_routes(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """The route of every node, from the routes of the layer above."""

    def run(rows: pa.Table, upper: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        found = list(routes(rows["digest"].to_pylist(), rows["size"][0].as_py(), upper["route"][0].as_py()) if len(rows) else ())
        return pa.table({"tree": rows["tree"], "place": rows["place"], "route": pa.array(found, pa.list_(pa.string()))})

    return block(nodes).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(run, ROUTE)


def verify(rows: DataFrame, key: str, group: str, fields: list[str], now: dict[str, str]) -> DataFrame:
    """Prove every row against the root of all ``rows``, after changes that ``now`` describes.

    ``fields`` make up a leaf; for fields that may have changed, ``now`` names the columns with their
    present values. Leaves follow ``key``, an integer; ties follow their digest, null keys come
    first. Groups follow each other in binary order, nulls first; their number must be moderate, as
    one task numbers them. Returned for each row: the key, leaf, subroot (of its group), root,
    proof_sha256 (of the siblings on the way to the root), copied_nodes (what a version with the
    present row does not share), folded_root (the last of these) and verified (whether it is the
    root). Columns that are not named play no part. Without rows the result is empty.
    """
    spark = rows.sparkSession
    folder = run_folder(spark, "manifest")

    def written(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    def grown(nodes: DataFrame, name: str) -> list[DataFrame]:
        """All layers of blocks' nodes; in the last one each tree has one node."""
        found = [nodes]
        while (found[-1].agg(F.max("size")).first()[0] or 1) > 1:
            found.append(written(block_roots(found[-1]), f"{name}-{len(found)}"))
        return found

    same = F.lit(True)
    for field, column in now.items():
        same &= F.col(field).eqNullSafe(F.col(column))
    present = F.when(~same, leaf([F.col(now.get(f, f)) for f in fields]))
    hashed = rows.select(F.col(key).cast("long").alias("key"), F.col(group).alias("group"), leaf([F.col(f) for f in fields]).alias("digest"), present.alias("present"))
    leaves = written(hashed, "rows")
    groups = leaves.select("group").distinct().withColumn("tree", F.row_number().over(Window.orderBy(F.asc_nulls_first("group"))).cast("long") - 1)
    groups = written(groups, "groups").withColumnRenamed("group", "named")
    points = cut_points(leaves, "key")
    ranged = leaves.join(groups, F.col("group").eqNullSafe(F.col("named"))).withColumn("range", range_of(F.col("key"), points))
    in_tree = Window.partitionBy("tree")
    earlier = in_tree.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("tree", "range").agg(F.count("*").alias("count"))
    ranges = ranges.select("tree", "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first"), F.sum("count").over(in_tree).alias("size"))
    within = F.row_number().over(Window.partitionBy("tree", "range").orderBy("key", "digest")) - 1
    numbered = ranged.withColumn("within", within).join(ranges, ["tree", "range"])
    numbered = written(numbered.select("tree", (F.col("first") + F.col("within")).alias("place"), "size", "digest", "present", "key"), "leaves")

    trees = grown(numbered.select("tree", "place", "size", "digest"), "layer")
    subroots = trees[-1].select("tree", F.col("digest").alias("subroot"))
    upper = subroots.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).cast("long").alias("size"), F.col("subroot").alias("digest"))
    top = grown(upper, "top")
    root = top[-1].first()
    above = top[-1].select("tree", "place", F.array().cast("array<string>").alias("route"))
    for layer in reversed(top[:-1]):
        above = block_routes(layer, above)
    above = above.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "route")
    for layer in reversed(trees[1:-1]):
        above = block_routes(layer, above)

    def prove(own: pa.Table, over: pa.Table) -> pa.Table:
        own = own.sort_by("place")
        digests, proofs, copies = own["digest"].to_pylist(), [], []
        if digests:
            for route, old, new in zip(routes(digests, own["size"][0].as_py(), over["route"][0].as_py()), digests, own["present"].to_pylist(), strict=True):
                proofs.append(digest(*[s[1:] for s in route]))
                copies.append(copied_nodes(new or old, route))
        return pa.table(
            {"key": own["key"], "tree": own["tree"], "leaf": own["digest"], "proof_sha256": pa.array(proofs, pa.string()), "copied_nodes": pa.array(copies, pa.list_(pa.string()))}
        )

    schema = "key long, tree long, leaf string, proof_sha256 string, copied_nodes array<string>"
    proven = block(numbered).groupBy("tree", "block").cogroup(above.groupBy("tree", "place")).applyInArrow(prove, schema)
    result = proven.join(subroots, "tree").withColumn("root", F.lit(root and root["digest"]).cast("string")).withColumn("folded_root", F.element_at("copied_nodes", -1))
    return result.select(
        F.col("key").alias(key), "leaf", "subroot", "root", "proof_sha256", "copied_nodes", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
