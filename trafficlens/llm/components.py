"""Connected components of a graph given as pairs of numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import keep


def _mark(edges: DataFrame) -> tuple:
    """Equal for equal sets of edges."""
    total = F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), total).first())


def _to_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link the neighbours of each node to the least of them.

    ``edges`` has the larger number in node. A node's neighbours are never
    gathered: their minimum is aggregated and joined back.
    """
    ways = edges
    if larger_only:
        ways = edges.union(edges.select(F.col("low").alias("node"), F.col("node").alias("low")))
    least = ways.groupBy("node").agg(F.least(F.min("low"), F.first("node")).alias("least"))
    moved = ways.join(least, "node")
    if larger_only:
        moved = moved.where("low > node").select(F.col("low").alias("node"), F.col("least").alias("low"))
    else:
        moved = moved.select(F.explode(F.array("node", "low")).alias("node"), F.col("least").alias("low"))
    return moved.where("node <> low").distinct()


def components(links: DataFrame) -> DataFrame:
    """node, component for every linked node; component is the least number in reach.

    ``links`` has the two columns a and b, in any order and repetition; NULLs
    and links to itself count for nothing. Rounds of linking neighbours to
    their least member end when every component is a star; each is stored.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
    edges = keep(edges.where("a <> b").distinct(), "links")
    before, now = None, _mark(edges)
    while now != before:
        edges = keep(_to_least(_to_least(edges, larger_only=True), larger_only=False), "links")
        before, now = now, _mark(edges)
    return edges.select("node", F.col("low").alias("component"))
