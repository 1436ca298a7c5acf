"""Merkle tree over the rows of a table, with a proof for every row.

Rows are ranked within their language by a range sort: each sorted partition numbers its own rows, and
a small table of partition counts turns these numbers into ranks. The octal digits of a rank are a
leaf's way through the tree. Within blocks of 4096 leaves, the digits are grouped away one after
another: up to eight nodes become a struct that holds its hash and its children. All of a block is in
one partition by then, so these groupings need no further shuffle. The hashes of the blocks are the
leaves of the next, much smaller tree, and so on up to a single node.

Proofs come back down: exploding a block level by level, each node takes the hashes beside it along.
What lies above a block is looked up once per block, not per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telemart.session import materialize

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LEVELS = 4  # of the tree in one block
NO_PATH = "array<struct<left:string,right:string>>"


def hashed(parts: Column) -> Column:
    """SHA-256 of the concatenated strings of an array, in lower-case hex."""
    return F.sha2(F.array_join(parts, ""), 256)


def row_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in UTF-8 bytes, a colon and itself; NULL as '-'."""
    texts = (value.cast("string") for value in values)
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and all else unchanged."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def ranked(rows: DataFrame, tree: Column, order: Sequence[str]) -> DataFrame:
    """``tree, idx, height`` and the columns of ``rows`` as struct ``leaf``, sorted by ``order`` in each tree.

    ``idx`` counts from 0. ``height`` is the number of levels above the leaves: none above a single one.
    """
    named = rows.select(tree.alias("tree"), F.struct("*").alias("leaf"))
    keys = ["tree", *(f"leaf.{name}" for name in order)]
    place = F.monotonically_increasing_id()
    placed = materialize(named.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("place", place), "merkle")
    part = F.shiftright("place", 33).alias("part")
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    size = F.sum("n").over(Window.partitionBy("tree"))
    runs = placed.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        sum((size > 8**level).cast("int") for level in range(21)).alias("height"),
    )  # a row per partition and tree in it
    return placed.withColumn("part", part).join(materialize(runs, "merkle"), ["tree", "part"]).select(
        "tree", (F.col("place") + F.col("shift")).alias("idx"), "height", "leaf"
    )


def _blocks(nodes: DataFrame) -> DataFrame:
    """``tree, block, height, node``: nodes of a struct with its ``digest``, nested into blocks.

    ``height`` counts the levels from the nodes upward; levels above the root change nothing.
    """
    digits = [F.shiftright("idx", 3 * level).bitwiseAND(F.lit(7)).alias(f"d{level}") for level in range(LEVELS)]
    rows = nodes.select("tree", "height", F.shiftright("idx", 3 * LEVELS).alias("block"), *digits, "node").repartition("tree", "block")
    for level in range(LEVELS):
        kept = [f"d{above}" for above in range(level + 1, LEVELS)]
        run = F.transform(F.array_sort(F.collect_list(F.struct(f"d{level}", "node"))), lambda child: child["node"])
        digest = F.when(F.col("height") > level, hashed(F.col("run.digest"))).otherwise(F.col("run")[0]["digest"])
        rows = rows.groupBy("tree", "block", "height", *kept).agg(run.alias("run")).select(
            "tree", "block", "height", *kept, F.struct(digest.alias("digest"), F.col("run").alias("children")).alias("node")
        )
    return rows


def _proofs(blocks: DataFrame) -> DataFrame:
    """``tree, idx, node, path, root`` of the nodes in blocks that have the ``path`` above them."""
    rows = blocks.withColumnRenamed("block", "idx")
    for level in reversed(range(LEVELS)):
        rows = rows.select(
            "tree", "idx", "height", "path", "root", F.col("node.children.digest").alias("run"), F.posexplode("node.children").alias("i", "node")
        )
        beside = F.struct(
            F.array_join(F.slice("run", 1, F.col("i")), "").alias("left"), F.array_join(F.slice("run", F.col("i") + 2, 8), "").alias("right")
        )
        path = F.when(F.col("height") > level, F.concat(F.array(beside), "path")).otherwise(F.col("path"))
        rows = rows.select("tree", (F.col("idx") * 8 + F.col("i")).alias("idx"), "height", path.alias("path"), "root", "node")
    return rows


def prove(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Proofs of all nodes, and ``tree, root`` of every tree.

    ``nodes`` has ``tree, idx, height`` and a struct ``node`` with a ``digest``. The first result adds
    ``root`` and ``path``: from the bottom up, the joined digests left and right of the way to the root.
    """
    blocks = materialize(_blocks(nodes), "merkle")
    if (blocks.agg(F.max("height")).first()[0] or 0) <= LEVELS:
        roots = blocks.select("tree", F.col("node.digest").alias("root"))
        tops = blocks.select("*", F.array().cast(NO_PATH).alias("path"), F.col("node.digest").alias("root"))
        return _proofs(tops), roots
    upper = blocks.select(
        "tree", F.col("block").alias("idx"), F.greatest(F.col("height") - LEVELS, F.lit(0)).alias("height"), F.struct("node.digest").alias("node")
    )
    above, roots = prove(upper)
    return _proofs(blocks.join(above.select("tree", F.col("idx").alias("block"), "path", "root"), ["tree", "block"])), roots


def folded(digest: Column, path: Column) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    return F.aggregate(path, digest, lambda below, side: F.sha2(F.concat(side["left"], below, side["right"]), 256))


def manifest(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """Every row of ``rows`` as struct ``leaf``, with its group's ``subroot``, the ``root`` and its ``path``.

    ``rows`` must have a string column ``digest``. Each group is a tree of its own over its rows sorted by
    ``order`` and digest; a tree over the groups' roots, sorted by ``group``, leads to ``root``. NULL sorts
    first and is a group like any other. Repeated rows are leaves of their own. An empty table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    leaves = ranked(rows, tree, [*order, "digest"])
    nodes, subroots = prove(leaves.select("tree", "idx", "height", F.struct("leaf.digest", "leaf").alias("node")))
    groups = ranked(subroots.select(F.col("tree").alias("name"), F.col("root").alias("digest")), F.lit(""), ["name"])
    tops, _ = prove(groups.select("tree", "idx", "height", F.struct("leaf.digest", "leaf.name").alias("node")))
    tops = tops.select(F.col("node.name").alias("tree"), F.col("node.digest").alias("subroot"), "root", F.col("path").alias("above"))
    return nodes.drop("root").join(materialize(tops, "merkle"), "tree").select(
        "node.leaf", "subroot", "root", F.concat("path", "above").alias("path")
    )
