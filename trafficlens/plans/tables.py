"""Locating the stored tables the jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TRAFFIC_READINGS = "traffic_readings"
RAW_READING_LINES = "raw_reading_lines"
POLL_ENVELOPES = "poll_envelopes"
ARCHIVED_STATS = "archived_stats"
WAREHOUSE_FACTS = "warehouse_facts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored Parquet table; filters and column choices reach the scan."""
    return spark.read.parquet(table_path(tables_dir, name))
