"""Jobs over the landed readings table (``traffic_readings``).

``as_of`` is the processing instant used for latency. Left as None it is the
query's current time; pin it to make a replay of old readings reproducible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.functions import event_time, processing_instant
from trafficlens.operators import enrich, forecast, neighbours, rollups, snapshot, views
from trafficlens.plans.tables import TRAFFIC_READINGS, read_table
from trafficlens.session import stored, work_dir


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, TRAFFIC_READINGS)


def enriched(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrich.enrich_readings(readings(spark, tables_dir))


def parse_event_time(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Each reading's event-time text and the UTC instant it denotes."""
    return enrich.parse_event_time(readings(spark, tables_dir), strict=strict)


def minute_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings with an event time and the start of its UTC minute."""
    return enrich.minute_period(readings(spark, tables_dir))


def coordinates_json(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's line geometry as compact JSON text."""
    return enrich.coordinates_text(readings(spark, tables_dir))


def speed_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading's speed class."""
    return enrich.speed_classes(readings(spark, tables_dir))


def enrich_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable readings with event time, minute, geometry text and speed class."""
    return enriched(spark, tables_dir)


def map_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact-table rows of the usable readings."""
    return enrich.map_features(enriched(spark, tables_dir))


def quarantine_invalid_readings(
    spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the readings lacking a usable event time to a quarantine table
    (with the reason) and return that table; usable readings are enriched and
    written as facts beside it. A rerun replaces both (``<quarantine_dir>/rejects``
    and ``/facts``). ``strict=True`` fails on a malformed time instead."""
    root = quarantine_dir or work_dir(spark, "quarantine")
    usable = enrich.quarantine_and_enrich(readings(spark, tables_dir), f"{root}/rejects", strict, mode="overwrite")
    enrich.map_features(usable).write.mode("overwrite").parquet(f"{root}/facts")
    return spark.read.parquet(f"{root}/rejects")


def dedupe_replayed_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed readings without exact repeats."""
    return enrich.dedupe_readings(readings(spark, tables_dir))


def preview_readings(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A handful of unchanged landed readings for inspection."""
    return readings(spark, tables_dir).limit(n)


def preview_timed_readings(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """A handful of landed readings with their parsed event time."""
    return readings(spark, tables_dir).limit(n).withColumn("timestamp", event_time("datetime"))


def ingest_latency(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Mean event-to-processing delay per UTC minute and road."""
    return rollups.ingest_latency(enriched(spark, tables_dir), as_of=as_of)


def road_stats_minute(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eight measures per UTC minute and road."""
    return rollups.road_stats(enriched(spark, tables_dir), "minute", as_of=as_of)


def road_stats_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eight measures per UTC hour and road, from readings."""
    return rollups.road_stats(enriched(spark, tables_dir), "hour", as_of=as_of)


def segment_stats_minute(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eight measures per UTC minute, segment, status and road."""
    return rollups.segment_stats(enriched(spark, tables_dir), "minute", as_of=as_of)


def segment_stats_hour(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Eight measures per UTC hour, segment, status and road."""
    return rollups.segment_stats(enriched(spark, tables_dir), "hour", as_of=as_of)


def sliding_status_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed and count per status, 30-minute windows every 10 minutes."""
    return rollups.sliding_status_stats(enriched(spark, tables_dir))


def sliding_segment_stats(
    spark: SparkSession, tables_dir: str, duration: str = "5 minutes", slide: str = "1 minute", as_of=None
) -> DataFrame:
    """The twelve-column stats over sliding windows."""
    return rollups.sliding_segment_stats(enriched(spark, tables_dir), duration, slide, as_of=as_of)


def speed_by_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average speed and reading count per status."""
    return rollups.speed_by_status(enriched(spark, tables_dir))


def segment_speed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact speed quartiles per segment and UTC hour of day."""
    return rollups.hourly_speed_profile(enriched(spark, tables_dir))


def segment_speed_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings far slower than their segment's usual speed at that hour."""
    return rollups.speed_anomalies(enriched(spark, tables_dir))


def travel_time_reliability_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """95th-percentile over median travel time per segment and hour of day."""
    return rollups.travel_time_reliability(enriched(spark, tables_dir))


def approx_speed_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate speed quartiles per status."""
    return rollups.approx_speed_quantiles(enriched(spark, tables_dir))


def approx_active_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active segments per UTC day and road, well within the error that the
    report allows: the count is exact."""
    return rollups.active_segments(enriched(spark, tables_dir))


def closed_segment_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Closed-road readings in the newest minute."""
    return snapshot.closed_segment_count(enriched(spark, tables_dir))


def congested_percentage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of congested readings in the newest minute, in percent."""
    return snapshot.congested_percentage(enriched(spark, tables_dir))


def dominant_road_category(spark: SparkSession, tables_dir: str, category_col: str = "hierarchie") -> DataFrame:
    """Most frequent road category in the newest minute."""
    return snapshot.dominant_road_category(enriched(spark, tables_dir), category_col)


def top_congested_segments(
    spark: SparkSession, tables_dir: str, as_of=None, threshold: float = 15.0, k: int = 10
) -> DataFrame:
    """Which segments are congested most often: readings enriched, rolled up to
    minute segment stats, and ranked by minutes with a mean speed under
    ``threshold``."""
    minute = rollups.segment_stats(enriched(spark, tables_dir), "minute", as_of=as_of)
    return views.top_congested_roads(minute, threshold, k)


def forecast_segment_speeds(
    spark: SparkSession, tables_dir: str, cutoff="2025-03-31T00:00:00Z", zone: str = "Europe/Paris"
) -> DataFrame:
    """Expected speed of each segment in every hour of the week from ``cutoff`` on."""
    return forecast.forecast_speeds(enriched(spark, tables_dir), processing_instant(cutoff), zone)


def neighbouring_segments(spark: SparkSession, tables_dir: str, max_distance: float = 200.0) -> DataFrame:
    """Segments whose lines are at most ``max_distance`` metres apart."""
    return neighbours.neighbouring_segments(readings(spark, tables_dir), max_distance)


def congestion_spread(spark: SparkSession, tables_dir: str, minutes: int = 30) -> DataFrame:
    """How often a segment's congestion is followed by that of a neighbour."""
    pairs = stored(neighbouring_segments(spark, tables_dir), "neighbours")
    onsets = stored(neighbours.congestion_onsets(enriched(spark, tables_dir)), "onsets")
    return neighbours.congestion_spread(onsets, pairs, minutes)


def traffic_jams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected stretches of congested segments in each hour."""
    return neighbours.traffic_jams(enriched(spark, tables_dir), neighbouring_segments(spark, tables_dir))
