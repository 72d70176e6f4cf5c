"""Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows form one tree per group, in the order of their ids; the groups' roots form
a last tree, whose root stands for the whole dataset. While several nodes
remain, every three neighbours are hashed into one (the last run may be
shorter, even a single node).

A node's place in its tree, written in base three, says which runs it belongs
to. The last digits are grouped away one after another, and each grouping nests
the structs of the one before, within blocks of 729 neighbours, so that no task
gets a whole tree. Block roots are the nodes of the next tier, built the same
way. Proofs come from taking the nested structs apart again from the top: every
explode adds a node's neighbours to its path, so the nodes of a block are never
joined to each other; a block only gets the path of its own root.

Null values have a digest of their own, a null group comes first, repeated rows
are leaves of their own, and an empty table has no rows and no root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runway.session import ensure_checkpoint_dir

#: Nodes hashed into one.
RUN = 3
#: Base-three digits that are grouped away within one block.
DIGITS = 6
BLOCK = RUN ** DIGITS

_ID_BITS = 33  # monotonically_increasing_id: partition number above, row number in it below


def digest(*parts: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of texts joined."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*columns: Column) -> Column:
    """Digest of a row's values: ``-`` for a null, else the number of UTF-8 bytes, a colon and the value as text."""
    texts = [c.cast("string") for c in columns]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place`` (from 0) and ``size`` within each ``tree``, ordered over all tasks side by side."""
    keys = ["tree", *order, "hash"]
    rows = leaves.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id()).withColumn(
        "task", F.shiftright("at", _ID_BITS)).checkpoint()
    pieces = rows.groupBy("tree", "task").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = pieces.select("tree", "task", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    # A tree that spans many tasks has one piece in each, so no piece is larger than a task.
    return rows.join(starts, ["tree", "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _rollup(nodes: DataFrame) -> DataFrame:
    """One row per block of neighbours: its root ``hash`` and the nested structs ``below`` it."""
    digits = [f"d{k}" for k in range(DIGITS)]
    keys = ["tree", "size", "block"]
    rows = nodes.select("tree", "size", F.floor(F.col("place") / BLOCK).alias("block"), "hash", F.col("item").alias("below"),
                        *[(F.floor(F.col("place") / RUN ** k) % RUN).cast("int").alias(d) for k, d in enumerate(digits)])
    rows = rows.repartition("tree", "block")
    for k, digit in enumerate(digits):
        rows = rows.groupBy(*keys, *digits[k + 1:]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "hash", "below"))).alias("below"))
        joined = F.sha2(F.array_join("below.hash", ""), 256)
        rows = rows.withColumn("hash", F.when(F.col("size") > RUN ** k, joined).otherwise(F.col("below")[0]["hash"]))
    return rows


def _climb(nodes: DataFrame) -> list[DataFrame]:
    """Blocks of every tier, from the leaves up to one block per tree."""
    tiers = []
    while True:
        tiers.append(_rollup(nodes).checkpoint())
        largest = tiers[-1].agg(F.max("size")).first()[0]
        if largest is None or largest <= BLOCK:
            return tiers
        nodes = tiers[-1].select("tree", F.ceil(F.col("size") / BLOCK).alias("size"), F.col("block").alias("place"), "hash",
                                 F.col("block").alias("item"))


def _descend(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``item`` and ``path`` of every leaf; ``above`` has each tree's own path and further columns to hand down.

    A path lists, from the leaf up, the hashes ``left`` and ``right`` of the node in its run.
    """
    handed = [c for c in above.columns if c not in ("tree", "path")]
    above = above.withColumn("block", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        rows = tier.drop("hash").join(above, ["tree", "block"])
        for k in reversed(range(DIGITS)):
            rows = rows.select("tree", "size", "path", *handed, F.col("below.hash").alias("run"), F.posexplode("below").alias("nth", "node"))
            step = F.struct(F.array_join(F.slice("run", F.lit(1), F.col("nth")), "").alias("left"),
                            F.array_join(F.slice("run", F.col("nth") + 2, F.lit(RUN)), "").alias("right"))
            path = F.when(F.col("size") > RUN ** k, F.concat(F.array(step), "path")).otherwise(F.col("path"))
            rows = rows.select("tree", "size", path.alias("path"), *handed, F.col("node.below").alias("below"))
        above = rows.select("tree", F.col("below").alias("block"), "path", *handed)
    return above.withColumnRenamed("block", "item")


def build_manifest(rows: DataFrame, group: Column, order: Column, leaf: Column, carry: list[Column]) -> DataFrame:
    """One row per input row: ``leaf``, ``subroot`` of its group, ``root``, ``path`` and the carried columns.

    Leaves are ordered by ``order`` within ``group``; equal ones by ``leaf``.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    # The prefix keeps an empty group apart from a null one, which sorts first.
    tree = F.coalesce(F.concat(F.lit("g"), group.cast("string")), F.lit("-"))
    leaves = rows.select(tree.alias("tree"), order.alias("nth"), leaf.alias("hash"), F.struct(leaf.alias("leaf"), *carry).alias("item"))
    tiers = _climb(_placed(leaves, ["nth"]))
    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("nth"), "hash",
                                F.struct("tree", F.col("hash").alias("subroot")).alias("item"))
    groups = _climb(_placed(subroots, ["nth"]))
    top = groups[-1].select("tree", F.col("hash").alias("root"), F.array().cast("array<struct<left:string,right:string>>").alias("path"))
    paths = _descend(groups, top).select("item.tree", "item.subroot", "root", "path")
    return _descend(tiers, paths).select("item.*", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """Root that a leaf and its path give."""
    return F.aggregate(path, leaf, lambda h, step: digest(step["left"], h, step["right"]))


def proof_digest(path: Column) -> Column:
    """Digest of all hashes of a path, level by level and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step["left"], step["right"])), ""))
