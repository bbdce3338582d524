"""Mixing documents of several sources to target weights.

Every document gets a hash-random key. Within a source, documents are taken in
the order of their keys until the source's budget is used up; a budget beyond
the source's size first takes all its documents once or more. The place of the
cut comes from prefix sums over equal ranges of keys and then over the documents
of the one range that holds it, so no source is ever sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import keep

RANGE_SHIFT = 48  # the upper 16 bits of a key name its range


def source_budgets(
    docs: DataFrame, source: str = "source", size: str = "size", weights: Sequence[float] = (5, 2, 1), repeats: int = 3
) -> DataFrame:
    """source, source_size, target (double) and budget (target in whole units).

    Sources in the order of their names, NULL last, take the ``weights`` in turn
    and share the total size by them. No target exceeds ``repeats`` times the
    size of its source; the excess is shared again by weight. The two windows
    without a partition see one row for each source.
    """
    sources = docs.groupBy(F.col(source).alias("source")).agg(F.sum(size).alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.isnull("source"), "source")) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), place % len(weights))
    limited = sources.withColumns({"weight": weight, "most": F.col("source_size") * repeats})
    # Sources reach their limit in the order of limit over weight. The level that
    # the rest shares by weight is the highest one that this order passes.
    rising = Window.orderBy(F.col("most") / F.col("weight"), F.isnull("source"), "source")
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    spent = F.sum("most").over(rising.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("most")
    rest = F.sum("weight").over(rising.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = limited.withColumn("level", (F.sum("source_size").over(everything) - spent) / rest)
    target = F.least(F.col("most").cast("double"), F.max("level").over(everything) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"), F.round(target).cast("long").alias("budget"))


def _reached(before: str, width: str):
    """Whether the part of a budget that fills no whole round ends in this row."""
    return (F.col(before) < F.col("part")) & (F.col("part") <= F.col(before) + F.col(width))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    source: str = "source",
    size: str = "size",
    weights: Sequence[float] = (5, 2, 1),
    repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """``row`` (all input columns as one struct), source_size, target and taken:
    how much of the document the mix holds, in units of ``size``, all its
    repetitions counted.

    ``size`` is a whole number such as a count of words or tokens; NULL counts
    as 0. What a source gives adds up to its budget, so the last document taken
    may be cut. Rows with the same ``key`` (NULL is one) are in or out together;
    where the cut falls on them, each gives its share, rounded down. The same
    rows and ``seed`` give the same mix. An empty table gives no rows.
    """
    keyed = docs.select(
        F.struct("*").alias("row"),
        F.col(source).alias("source"),
        F.coalesce(F.col(size).cast("long"), F.lit(0)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(key)).alias("place"),
    )
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(0)
    budgets = source_budgets(keyed, weights=weights, repeats=repeats).withColumn("rounds", whole)
    part = F.col("budget") - F.col("rounds") * F.col("source_size")
    budgets = keep(budgets.withColumn("part", part).drop("budget"), "mix-budgets")

    in_range = F.shiftright("place", RANGE_SHIFT)
    ranges = keyed.groupBy("source", in_range.alias("range")).agg(F.sum("size").alias("width"))
    by_range = Window.partitionBy("source").orderBy("range")
    ranges = ranges.withColumn("before", F.sum("width").over(by_range) - F.col("width"))
    same_source = F.col("r.source").eqNullSafe(F.col("b.source"))
    edges = ranges.alias("r").join(budgets.alias("b"), same_source).where(_reached("before", "width"))
    edges = keep(edges.select("r.source", "range", "before", "part"), "mix-edges")

    same_range = F.col("k.source").eqNullSafe(F.col("e.source")) & (in_range == F.col("range"))
    near = keyed.alias("k").join(edges.alias("e"), same_range)
    near = near.groupBy("k.source", "before", "part", "place").agg(F.sum("size").alias("tied"))
    by_place = Window.partitionBy("source").orderBy("place")
    near = near.withColumn("ahead", F.col("before") + F.sum("tied").over(by_place) - F.col("tied"))
    cuts = near.where(_reached("ahead", "tied")).select(
        F.col("source").alias("cut_source"),
        F.col("place").alias("cut"),
        (F.col("part") - F.col("ahead")).cast("decimal(19,0)").alias("left"),
        "tied",
    )
    plan = keep(
        budgets.join(cuts, F.col("source").eqNullSafe(F.col("cut_source")), "left").drop("cut_source", "part"),
        "mix-plan",
    )
    share = F.expr("CAST(left * size DIV tied AS BIGINT)")
    last = F.when(F.col("place") < F.col("cut"), F.col("size")).when(F.col("place") == F.col("cut"), share).otherwise(0)
    mixed = keyed.alias("k").join(plan.alias("p"), F.col("k.source").eqNullSafe(F.col("p.source")))
    taken = F.col("rounds") * F.col("size") + last
    return mixed.select("row", "source_size", "target", taken.cast("long").alias("taken"))


def repeat_rows(mixed: DataFrame, size: str = "size") -> DataFrame:
    """The mix itself: ``row``, ``round`` (from 1) and ``used`` for each time that
    a document of :func:`mix_sources` is taken. ``used`` is less than its size
    only where the budget ends."""
    length = F.col(f"row.{size}").cast("long")
    rounds = F.sequence(F.lit(1), F.ceil(F.col("taken") / length).cast("int"))
    repeated = mixed.where("taken > 0").select("row", "taken", F.explode(rounds).alias("round"))
    used = F.least(length, F.col("taken") - (F.col("round") - 1) * length)
    return repeated.select("row", "round", used.alias("used"))
