"""Dashboard pages as data.

Each page is a set of small DataFrames (``*_page`` functions return them by
name) and, for display or export, one long table of tiles: ``panel``, ``item``,
a numeric ``value`` and a ``text`` value. Everything stays lazy; only the
tiles a page shows are computed, and none of them gathers raw rows. Indicators
that share a row are computed once and then unfolded into their tiles.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.operators import enrich, history, mapping, rollups, snapshot
from trafficlens.plans.tables import ARCHIVED_STATS, TRAFFIC_READINGS, WAREHOUSE_FACTS, read_table
from trafficlens.session import work_dir
from trafficlens.sources import export
from trafficlens.sources.export import utc_text


def _tile(panel: str, item: Column | str, value: Column | None = None, text: Column | None = None) -> list[Column]:
    return [
        F.lit(panel).alias("panel"),
        (F.lit(item) if isinstance(item, str) else item).cast("string").alias("item"),
        (value if value is not None else F.lit(None)).cast("double").alias("value"),
        (text if text is not None else F.lit(None)).cast("string").alias("text"),
    ]


def _unfold(rows: DataFrame, *tiles: list[Column]) -> DataFrame:
    """Several tiles from each row, which is computed once."""
    return rows.select(F.inline(F.array(*[F.struct(*tile) for tile in tiles])))


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def home_page(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Snapshot indicators, status distribution, average speed by status and
    the latest-minute indicators."""
    snap = snapshot.latest_snapshot(read_table(spark, tables_dir, WAREHOUSE_FACTS))
    readings = enrich.enrich_readings(read_table(spark, tables_dir, TRAFFIC_READINGS))
    return {
        "kpis": snapshot.snapshot_kpis(snap),
        "distribution": snapshot.status_distribution(snap),
        "speed_by_status": rollups.speed_by_status(readings),
        "closed": snapshot.closed_segment_count(readings),
        "congested": snapshot.congested_percentage(readings),
    }


def home_dashboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The home page as tiles."""
    page = home_page(spark, tables_dir)
    status = F.col("trafficstatus")
    return _union(
        [
            _unfold(
                page["kpis"],
                _tile("snapshot", "latest_time", text=utc_text("latest_time")),
                _tile("snapshot", "segment_count", F.col("segment_count")),
                _tile("snapshot", "road_count", F.col("road_count")),
                _tile("snapshot", "dominant_status", text=F.col("dominant_status")),
            ),
            page["distribution"].select(*_tile("status_distribution", status, F.col("count"))),
            page["speed_by_status"].select(*_tile("speed_by_status", status, F.col("avg_speed"))),
            page["closed"].select(*_tile("latest_minute", "closed_count", F.col("closed_count"))),
            page["congested"].select(*_tile("latest_minute", "congested_pct", F.col("congested_pct"))),
        ]
    )


def history_page(
    spark: SparkSession,
    tables_dir: str,
    resolution: str = "minute",
    road: str | None = None,
    status: str | None = None,
    ignore_status: bool = False,
) -> dict[str, DataFrame]:
    """Filtered history feed and chart series, indicators and deltas over all
    rows, and the selector values."""
    stats = history.stats_of_resolution(read_table(spark, tables_dir, ARCHIVED_STATS), resolution)
    shown = history.filter_history(stats, road, status, ignore_status)
    series = shown.groupBy("period").agg(
        F.avg("avg_speed").alias("avg_speed"), F.avg("avg_travel_time").alias("avg_travel_time")
    )
    return {
        "feed": history.history_feed(shown),
        "series": series.orderBy("period"),
        "kpis": history.history_kpis(stats),
        "delta": history.period_delta(stats),
        "roads": history.distinct_roads(stats),
        "statuses": history.distinct_statuses(stats),
    }


def history_dashboard(
    spark: SparkSession,
    tables_dir: str,
    resolution: str = "minute",
    road: str | None = None,
    status: str | None = None,
    ignore_status: bool = False,
    csv_dir: str | None = None,
) -> DataFrame:
    """The history page as tiles: indicators and deltas over all rows, the roads
    and statuses to choose from, and the chart series of the chosen road and
    status. The chosen rows are also written as CSV to ``csv_dir``, by default a
    new shared work folder; the last panel tells how many."""
    page = history_page(spark, tables_dir, resolution, road, status, ignore_status)
    csv_dir = csv_dir or work_dir(spark, "history-page-csv")
    export.write_csv(page["feed"], csv_dir)
    exported = export.read_csv(spark, csv_dir, page["feed"].schema).agg(F.count(F.lit(1)).alias("n"))
    measures = ("mean_speed", "max_speed", "mean_travel_time", "mean_reliability", "row_count")
    deltas = ("delta_speed", "delta_travel_time", "delta_reliability")
    return _union(
        [
            _unfold(
                page["kpis"],
                _tile("kpis", "latest_period", text=utc_text("latest_period")),
                *[_tile("kpis", m, F.col(m)) for m in measures],
            ),
            _unfold(
                page["delta"],
                _tile("delta", "previous_period", text=utc_text("previous_period")),
                *[_tile("delta", m, F.col(m)) for m in deltas],
            ),
            page["roads"].select(*_tile("roads", F.col("denomination"))),
            page["statuses"].select(*_tile("statuses", F.col("trafficstatus"))),
            _unfold(
                page["series"],
                _tile("chart_speed", utc_text("period"), F.col("avg_speed")),
                _tile("chart_travel_time", utc_text("period"), F.col("avg_travel_time")),
            ),
            exported.select(*_tile("csv_export", "rows", F.col("n"))),
        ]
    )


def map_page(spark: SparkSession, tables_dir: str, status: str | None = None) -> dict[str, DataFrame]:
    """The filtered snapshot's paths, labels, invalid geometries and summary."""
    snap = snapshot.filter_snapshot(snapshot.latest_snapshot(read_table(spark, tables_dir, WAREHOUSE_FACTS)), status)
    return {
        "paths": mapping.map_polylines(snap),
        "labels": mapping.map_labels(snap),
        "invalid": mapping.invalid_geometries(snap),
        "summary": snapshot.map_summary(snap),
    }


def map_dashboard(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """The map page as tiles: summary, drawable paths, rows per colour and
    invalid geometries per reason."""
    page = map_page(spark, tables_dir, status)
    rows = F.count(F.lit(1)).alias("n")
    return _union(
        [
            _unfold(
                page["summary"],
                _tile("summary", "latest_time", text=utc_text("latest_time")),
                _tile("summary", "row_count", F.col("row_count")),
            ),
            page["paths"].agg(rows).select(*_tile("paths", "drawable", F.col("n"))),
            page["labels"].groupBy("color").agg(rows).select(*_tile("colors", F.col("color"), F.col("n"))),
            page["invalid"].groupBy("reason").agg(rows).select(
                *_tile("invalid_geometries", F.col("reason"), F.col("n"))
            ),
        ]
    )
