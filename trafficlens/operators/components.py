"""Connected groups of linked nodes, found apart for each value of a column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import stored


def _toward_least(links: DataFrame, scope: str) -> DataFrame:
    """Link every node's larger neighbours to the least node around it."""
    turned = links.select(scope, F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.unionByName(turned)
    least = around.groupBy(scope, "a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    larger = around.where("b > a").join(least, [scope, "a"])
    return larger.select(scope, F.col("b").alias("a"), F.col("least").alias("b"))


def _flatten(links: DataFrame, scope: str) -> DataFrame:
    """Link every node and its smaller neighbours to the least of them."""
    least = links.groupBy(scope, "a").agg(F.min("b").alias("least"))
    moved = links.join(least, [scope, "a"]).select(scope, F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return moved.where("a > b").distinct()


def connect(links: DataFrame, scope: str) -> DataFrame:
    """``scope``, node and component (the least node in reach) for all linked nodes.

    ``links`` has ``scope``, a and b; nodes are only linked within a value of
    ``scope``. Each round roughly halves the longest chain. A round's links are
    stored, and the last round changes none.
    """
    links = links.select(scope, F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    links = stored(links.distinct(), "links")
    mark = F.sum(F.xxhash64(scope, "a", "b").cast("decimal(38,0)"))
    before, now = None, links.agg(F.count("*"), mark).first()
    while now != before:
        links = stored(_flatten(_toward_least(links, scope), scope), "links")
        before, now = now, links.agg(F.count("*"), mark).first()
    members = links.select(scope, F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(members.select(scope, F.col("component").alias("node"), "component").distinct())
