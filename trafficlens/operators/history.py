"""History page: the stats feed with its filters, indicators, period deltas,
selectors and box-plot summary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import round_half_even
from trafficlens.operators.quantiles import box_stats
from trafficlens.operators.rollups import window_duration

FEED_COLUMNS = [
    "period",
    "segment_id",
    "denomination",
    "trafficstatus",
    "avg_speed",
    "avg_travel_time",
    "avg_reliability",
    "count",
]


def stats_of_resolution(stats: DataFrame, resolution: str = "minute") -> DataFrame:
    """Rows of a stored stats table (with a ``resolution`` column) at ``minute``
    or ``hour``; any other resolution is refused."""
    window_duration(resolution)
    return stats.where(F.col("resolution") == resolution).drop("resolution")


def range_resolution(resolution: str) -> str:
    """``minute`` for ``minute``; every other value reads hourly stats."""
    return "minute" if resolution == "minute" else "hour"


def history_feed(stats: DataFrame) -> DataFrame:
    """Main measures of each stats row, newest period first. Segment and road
    break ties so the range-partitioned sort can split a crowded period."""
    return stats.select(*FEED_COLUMNS).orderBy(
        F.col("period").desc(), F.col("segment_id").asc_nulls_last(), F.col("denomination").asc_nulls_last()
    )


def filter_history(
    feed: DataFrame, road: str | None = None, status: str | None = None, ignore_status: bool = False
) -> DataFrame:
    """Keep rows of one road and one status, each only when given; the status
    filter is off when ``ignore_status``. NULLs never match a given value."""
    if road is not None:
        feed = feed.where(F.col("denomination") == F.lit(road))
    if status is not None and not ignore_status:
        feed = feed.where(F.col("trafficstatus") == F.lit(status))
    return feed


def road_history_range(stats: DataFrame, road: str, start, end) -> DataFrame:
    """One road's speed and travel time between inclusive bounds, by period."""
    period = F.col("period")
    start, end = (b if isinstance(b, Column) else F.lit(b) for b in (start, end))
    return (
        stats.where((F.col("denomination") == F.lit(road)) & (period >= start) & (period <= end))
        .select("period", "denomination", "avg_speed", "avg_travel_time")
        .orderBy("period", "avg_speed", "avg_travel_time")
    )


def road_period_bounds(stats: DataFrame, road: str) -> DataFrame:
    """First and last period of one road; one row of NULLs for an unknown road."""
    return stats.where(F.col("denomination") == F.lit(road)).agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period")
    )


def history_kpis(stats: DataFrame) -> DataFrame:
    """Indicators over all stats rows: latest period, unweighted mean and maximum
    speed, mean travel time and reliability (2 decimals, half to even) and the
    number of rows."""
    return stats.agg(
        F.max("period").alias("latest_period"),
        round_half_even(F.avg("avg_speed")).alias("mean_speed"),
        round_half_even(F.max("avg_speed")).alias("max_speed"),
        round_half_even(F.avg("avg_travel_time")).alias("mean_travel_time"),
        round_half_even(F.avg("avg_reliability")).alias("mean_reliability"),
        F.count(F.lit(1)).alias("row_count"),
    )


def period_delta(stats: DataFrame) -> DataFrame:
    """Latest minus previous observed period of the per-period mean speed, travel
    time and reliability, rounded to 2 decimals; all NULL with fewer than two
    periods.

    Per-period means are a partial aggregation; only the two newest periods
    are then taken (a top-2, not a sort of all periods).
    """
    means = stats.groupBy("period").agg(
        F.avg("avg_speed").alias("s"), F.avg("avg_travel_time").alias("t"), F.avg("avg_reliability").alias("r")
    )
    newest_two = means.orderBy(F.col("period").desc()).limit(2)
    row = F.struct("period", "s", "t", "r")
    pair = newest_two.agg(
        F.count(F.lit(1)).alias("_n"), F.max_by(row, "period").alias("_l"), F.min_by(row, "period").alias("_p")
    )
    both = F.col("_n") == 2

    def delta(field: str) -> Column:
        return F.when(both, round_half_even(F.col("_l")[field] - F.col("_p")[field]))

    return pair.select(
        F.when(both, F.col("_l")["period"]).alias("latest_period"),
        F.when(both, F.col("_p")["period"]).alias("previous_period"),
        delta("s").alias("delta_speed"),
        delta("t").alias("delta_travel_time"),
        delta("r").alias("delta_reliability"),
    )


def distinct_roads(stats: DataFrame) -> DataFrame:
    """Distinct non-NULL road names, sorted by code point."""
    return stats.where(F.col("denomination").isNotNull()).select("denomination").distinct().orderBy("denomination")


def distinct_statuses(rows: DataFrame) -> DataFrame:
    """Distinct non-NULL statuses, sorted by code point."""
    return (
        rows.where(F.col("trafficstatus").isNotNull()).select("trafficstatus").distinct().orderBy("trafficstatus")
    )


def speed_box_stats(minute_stats: DataFrame) -> DataFrame:
    """Box-plot summary of minute average speeds per status."""
    return box_stats(minute_stats, "trafficstatus", "avg_speed").select(
        "trafficstatus", "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", "outliers"
    )
