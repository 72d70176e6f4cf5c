"""Connected components of a link table by alternating star contractions.

No task sees a whole component: every step is a minimum per node, joined back
to that node's links, so that a node with very many links is split like any
skewed join key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runway.session import ensure_checkpoint_dir


def _with_least(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a").withColumn("least", F.least("a", "least"))


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    found = _with_least(down)
    return found.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
        found.select("a", F.col("least").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Map every linked node to the least node of its component.

    ``links`` has columns ``a`` and ``b`` of one orderable type, in either
    direction, repeats and self-links allowed; null ends are ignored. Returns
    ``node`` and ``root`` for each node that has a link to another. Every round
    is checkpointed to the shared folder; the number of rounds grows with the
    logarithm of the component size.
    """
    ensure_checkpoint_dir(links.sparkSession)
    state, links = None, links.where("a <> b").select("a", "b").distinct().checkpoint()
    while True:
        links = _small_star(_large_star(links)).where("a <> b").distinct().checkpoint()
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root"))).distinct()
