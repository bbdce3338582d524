"""Exact quantiles and box-plot statistics that do not gather a group in one task.

``percentile`` keeps every distinct value of a group in one aggregation buffer.
Here values are first counted per (group, value), then ranked inside narrow
value buckets in parallel; a per-bucket summary supplies each bucket's offset.
Only the values at the wanted ranks are kept, so nothing grows with a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_values(df: DataFrame, group_col, value_col: str, bucket_width: float = 1.0) -> DataFrame:
    """Distinct (group, value) pairs with their multiplicity ``c``, the 0-based
    rank ``first`` of their first copy in the sorted group, and the group size
    ``n``. The group is a column name or expression (a struct for several
    keys); NULL groups are kept; NULL values are skipped."""
    group = F.col(group_col) if isinstance(group_col, str) else group_col
    counted = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(group.alias("g"), F.col(value_col).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
        .withColumn("b", F.floor(F.col("v") / F.lit(bucket_width)))
    )
    within = counted.withColumn(
        "before_in_bucket",
        F.coalesce(
            F.sum("c").over(
                Window.partitionBy("g", "b").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    )
    per_bucket = counted.groupBy("g", "b").agg(F.sum("c").alias("bc"))
    offsets = per_bucket.select(
        "g",
        "b",
        F.coalesce(
            F.sum("bc").over(Window.partitionBy("g").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
        F.sum("bc").over(Window.partitionBy("g")).alias("n"),
    )
    joined = within.join(offsets, [within["g"].eqNullSafe(offsets["g"]), within["b"] == offsets["b"]], "inner")
    return joined.select(
        within["g"],
        within["v"],
        within["c"],
        (offsets["offset"] + within["before_in_bucket"]).alias("first"),
        offsets["n"],
    )


def _holds_rank(rank):
    return (F.col("first") <= rank) & (rank < F.col("first") + F.col("c"))


def exact_quantiles(ranked: DataFrame, probs: tuple[float, ...]) -> DataFrame:
    """Per group: ``n`` and the linear-interpolation quantile ``q{i}`` for each
    probability (position p*(n-1) between its two neighbours)."""
    aggs = [F.max("n").alias("n")]
    for i, p in enumerate(probs):
        pos = F.lit(p) * (F.col("n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        at = _holds_rank
        aggs += [
            F.max(F.when(at(lo), F.col("v"))).alias(f"_lo{i}"),
            F.max(F.when(at(hi), F.col("v"))).alias(f"_hi{i}"),
            F.max(pos - lo).alias(f"_frac{i}"),
        ]
    grouped = ranked.groupBy("g").agg(*aggs)
    return grouped.select(
        "g",
        "n",
        *[
            (F.col(f"_lo{i}") + F.col(f"_frac{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}")
            for i in range(len(probs))
        ],
    )


def box_stats(df: DataFrame, group_col: str, value_col: str, whisker: float = 1.5) -> DataFrame:
    """Box-plot summary per group: n, quartiles, whiskers and outlier count.

    Whiskers are the most extreme values within ``whisker`` IQRs of the
    quartiles; outliers are the values beyond them, copies counted.
    """
    ranked = ranked_values(df, group_col, value_col)
    quart = exact_quantiles(ranked, (0.25, 0.5, 0.75)).select(
        F.col("g").alias("qg"), "n", F.col("q0").alias("q1"), F.col("q1").alias("median"), F.col("q2").alias("q3")
    )
    iqr = F.col("q3") - F.col("q1")
    fenced = ranked.select("g", "v", "c").join(quart, F.col("g").eqNullSafe(F.col("qg")), "inner")
    low_fence, high_fence = F.col("q1") - F.lit(whisker) * iqr, F.col("q3") + F.lit(whisker) * iqr
    out = fenced.groupBy("qg").agg(
        F.first("n").alias("n"),
        F.first("q1").alias("q1"),
        F.first("median").alias("median"),
        F.first("q3").alias("q3"),
        F.min(F.when(F.col("v") >= low_fence, F.col("v"))).alias("lower_whisker"),
        F.max(F.when(F.col("v") <= high_fence, F.col("v"))).alias("upper_whisker"),
        F.sum(F.when((F.col("v") < low_fence) | (F.col("v") > high_fence), F.col("c")).otherwise(0))
        .cast("long")
        .alias("outliers"),
    )
    return out.withColumnRenamed("qg", group_col)
