"""Enrichment of landed readings: event time, minute period, geometry text,
speed class, and the split between usable readings and rejects.

The same functions serve batch and streaming DataFrames: they only add
columns and filter rows, so they keep no state and shuffle nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import coordinates_json, event_time, speed_category, utc_floor

SEGMENT_ID_FIELD = "id_rva_troncon_fcd_v1_1"


def _segment_id() -> Column:
    return F.col(SEGMENT_ID_FIELD).alias("segment_id")


def with_event_time(readings: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``timestamp``, the instant the ``datetime`` text denotes (NULL when it
    has none). ``strict=True`` fails the job on a malformed non-NULL text."""
    return readings.withColumn("timestamp", event_time("datetime", strict=strict))


def parse_event_time(readings: DataFrame, strict: bool = False) -> DataFrame:
    """One row per reading: poll, segment, the raw text and the parsed instant."""
    return readings.select(
        "poll_id", _segment_id(), "datetime", event_time("datetime", strict=strict).alias("timestamp")
    )


def minute_period(readings: DataFrame) -> DataFrame:
    """Readings with an event time and the start of its UTC minute."""
    timed = readings.select("poll_id", _segment_id(), event_time("datetime").alias("timestamp"))
    return timed.where(F.col("timestamp").isNotNull()).withColumn("period", utc_floor("timestamp", "minute"))


def coordinates_text(readings: DataFrame) -> DataFrame:
    """Compact JSON of each reading's line geometry."""
    return readings.select(
        "poll_id", _segment_id(), coordinates_json("geo_shape.geometry.coordinates").alias("coordinates")
    )


def speed_classes(readings: DataFrame, low: int = 30, high: int = 70, null_label: str = "high") -> DataFrame:
    """Each reading's speed and its ``low`` / ``medium`` / ``high`` class."""
    return readings.select(
        "poll_id",
        _segment_id(),
        "averagevehiclespeed",
        speed_category("averagevehiclespeed", low, high, null_label).alias("traffic_speed_category"),
    )


def enrich_readings(
    readings: DataFrame,
    strict: bool = False,
    low: int = 30,
    high: int = 70,
    null_label: str = "high",
) -> DataFrame:
    """Usable readings with ``timestamp``, ``period``, ``coordinates`` and
    ``traffic_speed_category`` added and the segment id renamed ``segment_id``.

    Readings without an event time are left out; :func:`quarantine_readings`
    returns them. Text columns are passed through unchanged.
    """
    timed = with_event_time(readings, strict=strict).where(F.col("timestamp").isNotNull())
    return timed.withColumnRenamed(SEGMENT_ID_FIELD, "segment_id").withColumns(
        {
            "period": utc_floor("timestamp", "minute"),
            "coordinates": coordinates_json("geo_shape.geometry.coordinates"),
            "traffic_speed_category": speed_category("averagevehiclespeed", low, high, null_label),
        }
    )


def quarantine_readings(readings: DataFrame) -> DataFrame:
    """Readings without a usable event time, with the reason.

    ``missing_time`` when ``datetime`` is NULL, ``bad_time`` when it does not
    parse (empty text included). Together with :func:`enrich_readings` this
    accounts for every input row.
    """
    timed = readings.withColumn("_ts", event_time("datetime"))
    return timed.where(F.col("_ts").isNull()).select(
        "poll_id",
        "received_at",
        _segment_id(),
        "datetime",
        F.when(F.col("datetime").isNull(), F.lit("missing_time")).otherwise(F.lit("bad_time")).alias("reason"),
    )


def map_features(enriched: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The eleven fact-table columns of enriched readings, then any ``extra``
    columns carried along (such as ``received_at`` for upserts)."""
    return enriched.select(
        "segment_id",
        "denomination",
        F.col("geo_point_2d.lat").alias("lat"),
        F.col("geo_point_2d.lon").alias("lon"),
        "coordinates",
        F.col("geo_shape.geometry.type").alias("shape_type"),
        "trafficstatus",
        "averagevehiclespeed",
        "traveltime",
        "timestamp",
        "traffic_speed_category",
        *extra,
    )


def dedupe_readings(readings: DataFrame) -> DataFrame:
    """Drop exact repeats left by replayed or twice-landed polls.

    Rows are compared on every column, nested geometry included, NULL equal to
    NULL. The shuffle is keyed on the whole row and partial aggregation removes
    repeats before it, so a hot road does not concentrate in one task.
    """
    return readings.dropDuplicates()


def quarantine_and_enrich(
    readings: DataFrame, quarantine_path: str, strict: bool = False, mode: str = "append"
) -> DataFrame:
    """Write the rejects of ``readings`` to the quarantine table at
    ``quarantine_path`` with a save mode and return the usable readings, enriched.

    With ``strict=True`` a malformed event time fails the job before anything
    is written.
    """
    if strict:
        with_event_time(readings, strict=True).agg(F.count(F.col("timestamp"))).collect()
    quarantine_readings(readings).write.mode(mode).parquet(quarantine_path)
    return enrich_readings(readings, strict=strict)
