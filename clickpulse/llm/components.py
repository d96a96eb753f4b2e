"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.sources.tables import ensure_checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour."""
    both = links.union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return both.join(least, "node").where("other > node").select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link every smaller neighbour of a node, and the node, to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node that has an edge.

    `edges` holds two columns of node ids. The result has `node` and
    `component`, the smallest id reachable from the node. Edges from a node to
    itself and edges with a null are ignored.

    Each pass moves edges towards the smallest node of their neighbourhood, so
    long chains shrink fast and a component never has more edges than at the
    start. Passes are written to the checkpoint folder, which survives lost
    executors and keeps plans short.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns[:2])
    links = edges.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct().checkpoint()
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.toDF("node", "component")
        seen = state
        links = _small_star(_large_star(links)).checkpoint()
