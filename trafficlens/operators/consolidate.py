"""Merging stored statistics rows into one row per road and period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROAD_KEYS = ["resolution", "period", "denomination"]
MEANS = ["avg_speed", "avg_travel_time", "avg_reliability", "avg_latency_sec"]


def _weighted_mean(value: str) -> Column:
    known = F.when(F.col(value).isNotNull(), F.col("count"))
    return F.try_divide(F.sum(F.col(value) * F.col("count")), F.sum(known))


def consolidate_roads(stats: DataFrame) -> DataFrame:
    """One row of statistics per resolution, period and road from rows of any grain.

    Replayed rows (equal in all columns) count once and rows without readings not
    at all. Means are weighted by count. The deviation is that of all readings
    together: what lies inside the rows plus what lies between their means; it is
    NULL where a row with several readings doesn't state its own.

    Deviations from the road's mean are summed in a second pass, as differences
    of large sums of squares would lose their digits. Both passes aggregate before
    they shuffle, so a road with very many rows doesn't fill one task.
    """
    rows = stats.dropDuplicates().where(F.col("count") >= 1)
    merged = rows.groupBy(*ROAD_KEYS).agg(
        *[_weighted_mean(c).alias(c) for c in MEANS],
        F.min("min_speed").alias("min_speed"),
        F.max("max_speed").alias("max_speed"),
        F.sum("count").alias("count"),
    )
    r, m = rows.where(F.col("avg_speed").isNotNull()).alias("r"), merged.alias("m")
    same_road = reduce(Column.__and__, [F.col(f"r.{k}").eqNullSafe(F.col(f"m.{k}")) for k in ROAD_KEYS])
    n, off = F.col("r.count"), F.col("r.avg_speed") - F.col("m.avg_speed")
    inside = F.when(n == 1, F.lit(0.0)).otherwise((n - 1) * F.col("r.stddev_speed") * F.col("r.stddev_speed"))
    squares = r.join(m, same_road).groupBy(*[F.col(f"r.{k}").alias(f"_{k}") for k in ROAD_KEYS])
    squares = squares.agg(
        F.sum(n).alias("_n"), F.sum(inside + n * off * off).alias("_squares"), F.bool_or(inside.isNull()).alias("_unknown")
    )
    deviation = F.when((F.col("_n") >= 2) & ~F.col("_unknown"), F.sqrt(F.col("_squares") / (F.col("_n") - 1)))
    joined = merged.join(
        squares, reduce(Column.__and__, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in ROAD_KEYS]), "left"
    )
    return joined.select(
        *ROAD_KEYS,
        "avg_speed",
        "min_speed",
        "max_speed",
        deviation.alias("stddev_speed"),
        "avg_travel_time",
        "avg_reliability",
        "avg_latency_sec",
        "count",
    )
