"""Jobs over stored statistics (``archived_stats``, which mixes resolutions in a
``resolution`` column)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions import processing_instant
from trafficlens.operators import consolidate, history, views
from trafficlens.operators.snapshot import latest_snapshot
from trafficlens.plans.tables import ARCHIVED_STATS, WAREHOUSE_FACTS, read_table


def stats(spark: SparkSession, tables_dir: str, resolution: str = "minute") -> DataFrame:
    return history.stats_of_resolution(read_table(spark, tables_dir, ARCHIVED_STATS), resolution)


def status_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous status and change flag for every minute-stats row."""
    return views.status_alerts(stats(spark, tables_dir, "minute"))


def status_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of unchanged status per segment from the minute stats."""
    return views.status_timeline(stats(spark, tables_dir, "minute"))


def congestion_episodes(spark: SparkSession, tables_dir: str, threshold: float = 15.0) -> DataFrame:
    """Stretches of consecutive congested minutes per segment."""
    return views.congestion_episodes(stats(spark, tables_dir, "minute"), threshold)


def road_congestion_heatmap(spark: SparkSession, tables_dir: str, threshold: float = 15.0) -> DataFrame:
    """Share of congested minutes per road, weekday and hour of day."""
    return views.congestion_heatmap(stats(spark, tables_dir, "minute"), threshold)


def top_congested_roads(spark: SparkSession, tables_dir: str, threshold: float = 15.0, k: int = 10) -> DataFrame:
    """The most often congested (segment, road) pairs."""
    return views.top_congested_roads(stats(spark, tables_dir, "minute"), threshold, k)


def travel_time_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minute travel-time series, oldest first."""
    return views.travel_time_trends(stats(spark, tables_dir, "minute"))


def daily_evolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily means of the hourly stats."""
    return views.daily_evolution(stats(spark, tables_dir, "hour"))


def history_feed(spark: SparkSession, tables_dir: str, resolution: str = "minute") -> DataFrame:
    """Stats history, newest first."""
    return history.history_feed(stats(spark, tables_dir, resolution))


def filter_history(
    spark: SparkSession,
    tables_dir: str,
    resolution: str = "minute",
    road: str | None = None,
    status: str | None = None,
    ignore_status: bool = False,
) -> DataFrame:
    """Stats history narrowed to one road and status."""
    return history.filter_history(history_feed(spark, tables_dir, resolution), road, status, ignore_status)


def road_history_range(spark: SparkSession, tables_dir: str, road: str, start, end, resolution="minute") -> DataFrame:
    """One road's history between two inclusive instants."""
    rows = stats(spark, tables_dir, history.range_resolution(resolution))
    return history.road_history_range(rows, road, processing_instant(start), processing_instant(end))


def road_period_bounds(spark: SparkSession, tables_dir: str, road: str, resolution: str = "minute") -> DataFrame:
    """First and last period of one road."""
    return history.road_period_bounds(stats(spark, tables_dir, history.range_resolution(resolution)), road)


def history_kpis(spark: SparkSession, tables_dir: str, resolution: str = "minute") -> DataFrame:
    """History-page indicators."""
    return history.history_kpis(stats(spark, tables_dir, resolution))


def period_delta(spark: SparkSession, tables_dir: str, resolution: str = "minute") -> DataFrame:
    """Change between the two newest periods."""
    return history.period_delta(stats(spark, tables_dir, resolution))


def distinct_roads(spark: SparkSession, tables_dir: str, resolution: str = "minute") -> DataFrame:
    """Road selector values."""
    return history.distinct_roads(stats(spark, tables_dir, resolution))


def distinct_statuses(
    spark: SparkSession, tables_dir: str, source: str = "stats", resolution: str = "minute"
) -> DataFrame:
    """Status selector values, from the stats or from the current snapshot."""
    if source == "snapshot":
        return history.distinct_statuses(latest_snapshot(read_table(spark, tables_dir, WAREHOUSE_FACTS)))
    if source != "stats":
        raise ValueError(f"source must be 'stats' or 'snapshot', not {source!r}")
    return history.distinct_statuses(stats(spark, tables_dir, resolution))


def speed_box_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Box-plot summary of minute average speeds per status."""
    return history.speed_box_stats(stats(spark, tables_dir, "minute"))


def consolidate_road_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per resolution, period and road from the fragments, replays and
    grains that the stored stats hold."""
    return consolidate.consolidate_roads(read_table(spark, tables_dir, ARCHIVED_STATS))
