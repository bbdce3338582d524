"""Warehouse jobs: the batch refresh of all tables and views, CSV export of
the history, and SQL over the stored tables."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import coordinates_json, speed_category, utc_floor
from trafficlens.operators import audit, enrich, history, road_names, rollups, views
from trafficlens.operators.upsert import write_partitioned
from trafficlens.plans.tables import ARCHIVED_STATS, TRAFFIC_READINGS, WAREHOUSE_FACTS, read_table
from trafficlens.schemas import FACT_COLUMNS
from trafficlens.session import work_dir
from trafficlens.sources import export
from trafficlens.sources.tables import warehouse_query as run_sql

WAREHOUSE_TABLES = ("facts", "minute_stats", "hour_stats", "sliding_stats", "status_speed")
VIEW_NAMES = (
    "status_alerts",
    "latest_segment_status",
    "daily_evolution",
    "top_congested_roads",
    "travel_time_trends",
)


def refresh(
    spark: SparkSession, readings: DataFrame, warehouse_dir: str, as_of: str | _dt.datetime | None = None
) -> DataFrame:
    """Rebuild the warehouse from landed readings.

    Readings are parsed once and staged under ``_staging``; rejects (no usable
    event time) and the five tables are then written from the staged rows (time-keyed tables
    partitioned by UTC date), rejects go to ``rejects``, and the five named
    views are registered over the written tables. A rerun replaces every table.
    Returns one row per table with its row count.
    """
    as_of = as_of or _dt.datetime.now(_dt.timezone.utc)
    root = warehouse_dir.rstrip("/")
    staged_path = f"{root}/_staging/readings"
    timed = enrich.with_event_time(readings)
    timed.select(
        "poll_id",
        "received_at",
        "datetime",
        F.col(enrich.SEGMENT_ID_FIELD).alias("segment_id"),
        "denomination",
        F.col("geo_point_2d.lat").alias("lat"),
        F.col("geo_point_2d.lon").alias("lon"),
        coordinates_json("geo_shape.geometry.coordinates").alias("coordinates"),
        F.col("geo_shape.geometry.type").alias("shape_type"),
        "trafficstatus",
        "averagevehiclespeed",
        "traveltime",
        "traveltimereliability",
        "timestamp",
        speed_category("averagevehiclespeed").alias("traffic_speed_category"),
    ).write.mode("overwrite").parquet(staged_path)
    staged_all = spark.read.parquet(staged_path)
    staged = staged_all.where(F.col("timestamp").isNotNull()).withColumn("period", utc_floor("timestamp", "minute"))
    rejects = staged_all.where(F.col("timestamp").isNull()).select(
        "poll_id",
        "received_at",
        "segment_id",
        "datetime",
        F.when(F.col("datetime").isNull(), F.lit("missing_time")).otherwise(F.lit("bad_time")).alias("reason"),
    )

    rejects.write.mode("overwrite").parquet(f"{root}/rejects")
    write_partitioned(staged.select(*FACT_COLUMNS), f"{root}/facts", "timestamp")
    windows = {"minute_stats": ("1 minute", "1 minute"), "hour_stats": ("1 hour", "1 hour"), "sliding_stats": ("5 minutes", "1 minute")}
    for name, (duration, slide) in windows.items():
        stats = rollups.segment_stats_by_day(staged, duration, slide, as_of)
        # Every partition is replaced, also those that get no rows.
        writer = stats.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy("date").parquet(f"{root}/{name}")
    rollups.speed_by_status(staged).write.mode("overwrite").parquet(f"{root}/status_speed")

    register_views(spark, root)
    counts = [
        spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in (*WAREHOUSE_TABLES, "rejects")
    ]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def register_views(spark: SparkSession, warehouse_dir: str) -> None:
    """Register the warehouse tables and the five named views as temp views."""
    root = warehouse_dir.rstrip("/")
    tables = {name: spark.read.parquet(f"{root}/{name}").drop("date") for name in WAREHOUSE_TABLES}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    minute, hour, facts = tables["minute_stats"], tables["hour_stats"], tables["facts"]
    named = dict(
        zip(
            VIEW_NAMES,
            (
                views.status_alerts(minute),
                views.latest_segment_status(facts),
                views.daily_evolution(hour),
                views.top_congested_roads(minute),
                views.travel_time_trends(minute),
            ),
        )
    )
    for name, df in named.items():
        df.createOrReplaceTempView(name)


def refresh_warehouse(spark: SparkSession, tables_dir: str, as_of=None, warehouse_dir: str | None = None):
    """Refresh a warehouse from all landed readings of ``tables_dir``."""
    warehouse_dir = warehouse_dir or work_dir(spark, "warehouse")
    return refresh(spark, read_table(spark, tables_dir, TRAFFIC_READINGS), warehouse_dir, as_of)


def export_history_csv(
    spark: SparkSession,
    tables_dir: str,
    road: str | None = None,
    status: str | None = None,
    ignore_status: bool = False,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the filtered minute history as UTF-8 CSV and return it read back."""
    out_dir = out_dir or work_dir(spark, "history-csv")
    stats = history.stats_of_resolution(read_table(spark, tables_dir, ARCHIVED_STATS), "minute")
    rows = history.filter_history(history.history_feed(stats), road, status, ignore_status)
    export.write_csv(rows, out_dir)
    schema = stats.select(*history.FEED_COLUMNS).schema
    return export.read_csv(spark, out_dir, schema)


# Default question for the SQL job: current activity per road.
ROAD_ACTIVITY_SQL = """
WITH f AS (SELECT denomination, count(*) AS facts, max(timestamp) AS latest_fact
           FROM warehouse_facts GROUP BY denomination),
s AS (SELECT denomination, count(*) AS minute_rows
      FROM archived_stats WHERE resolution = 'minute' GROUP BY denomination)
SELECT coalesce(f.denomination, s.denomination) AS denomination, f.facts, f.latest_fact, s.minute_rows
FROM f FULL OUTER JOIN s ON f.denomination <=> s.denomination
"""


def warehouse_query(spark: SparkSession, tables_dir: str, sql: str = ROAD_ACTIVITY_SQL) -> DataFrame:
    """Run a caller's SQL over the fact and stats tables."""
    tables = {name: read_table(spark, tables_dir, name) for name in (WAREHOUSE_FACTS, ARCHIVED_STATS)}
    return run_sql(spark, sql, tables)


def audit_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts against the landed readings per day: how many keys match, have
    changed, were lost on the way or have no reading."""
    readings = enrich.enrich_readings(read_table(spark, tables_dir, TRAFFIC_READINGS))
    return audit.audit_facts(read_table(spark, tables_dir, WAREHOUSE_FACTS), enrich.map_features(readings))


def unify_road_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one name of every spelling of a road in the feed and the warehouse."""
    tables = (TRAFFIC_READINGS, ARCHIVED_STATS, WAREHOUSE_FACTS)
    feed, stats, facts = (read_table(spark, tables_dir, name).select("denomination") for name in tables)
    return road_names.unify_names(feed.unionByName(stats).unionByName(facts))
