"""Jobs over the fact table (``warehouse_facts``): the current snapshot, the
latest status per segment and the map layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import mapping, snapshot, views
from trafficlens.plans.tables import WAREHOUSE_FACTS, read_table


def facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, WAREHOUSE_FACTS)


def latest_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All fact rows at the newest timestamp."""
    return snapshot.latest_snapshot(facts(spark, tables_dir))


def latest_segment_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest fact row per segment."""
    return views.latest_segment_status(facts(spark, tables_dir))


def filter_snapshot(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """The snapshot, optionally of one status."""
    return snapshot.filter_snapshot(latest_snapshot(spark, tables_dir), status)


def map_polylines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drawable map paths of the snapshot."""
    return mapping.map_polylines(latest_snapshot(spark, tables_dir))


def invalid_geometries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows whose geometry cannot be drawn."""
    return mapping.invalid_geometries(latest_snapshot(spark, tables_dir))


def map_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map colours and tooltips of the snapshot."""
    return mapping.map_labels(latest_snapshot(spark, tables_dir))


def snapshot_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Home-page indicators of the snapshot."""
    return snapshot.snapshot_kpis(latest_snapshot(spark, tables_dir))


def status_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows per status."""
    return snapshot.status_distribution(latest_snapshot(spark, tables_dir))


def map_summary(spark: SparkSession, tables_dir: str, status: str | None = None) -> DataFrame:
    """Map-page header over the filtered snapshot."""
    return snapshot.map_summary(filter_snapshot(spark, tables_dir, status))
