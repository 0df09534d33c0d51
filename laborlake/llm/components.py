"""Connected components of an undirected graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborlake.llm.storage import stored


def _attach_to_smallest(links: DataFrame) -> DataFrame:
    """One round over links (a, b) with a > b: every neighbour of a node is
    attached to the node's smallest neighbour instead, larger ones first."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    smallest = larger.groupBy("a").agg(F.min("b").alias("m"))
    moved = larger.join(smallest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
    return moved.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two bigint columns, one row per link, in any direction and
    with repeats; the result has ``node`` and ``component`` for each node that
    has a link to another one. Alternates between attaching larger neighbours
    and smaller ones, which takes rounds in proportion to the logarithm of the
    longest path. A node's links are never gathered: only minima per node
    are, so a hub with a third of all links is no heavier than its rows.
    """
    x, y = (F.col(c) for c in links.columns)
    now = stored(links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct(), "links")
    state = None
    while True:
        total = now.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if total == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                now.select("b", "b").distinct().toDF("node", "component")
            )
        state = total
        now = stored(_attach_to_smallest(now), "links")
