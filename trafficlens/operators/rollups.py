"""Traffic statistics over readings: tumbling minute and hour windows, sliding
windows, per-status averages, latency and approximate sketches.

Every rollup is one ``groupBy().agg()``: Spark aggregates partially on the map
side before the shuffle, so a road or segment holding a large share of the
readings costs one partial row per task, not one task for all its rows.
Windows align to the UTC epoch, never to the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import epoch_seconds, processing_instant, utc_date
from trafficlens.schemas import MEASURE_COLUMNS, ROAD_STATS_COLUMNS

RESOLUTIONS = {"minute": "1 minute", "hour": "1 hour"}
DAY_SHARES = 64  # parts into which the segments of a day are dealt

AsOf = str | _dt.datetime | None


def window_duration(resolution: str) -> str:
    """Tumbling window length of a named resolution; anything else is refused."""
    if resolution not in RESOLUTIONS:
        raise ValueError(f"resolution must be one of {sorted(RESOLUTIONS)}, not {resolution!r}")
    return RESOLUTIONS[resolution]


def latency_seconds(as_of: AsOf = None, ts: str = "timestamp") -> Column:
    """Seconds from event time to processing time, each in whole epoch seconds."""
    return (epoch_seconds(processing_instant(as_of)) - epoch_seconds(ts)).cast("double")


def traffic_measures(as_of: AsOf = None) -> list[Column]:
    """The eight measures of a stats row, in table order.

    Speed, travel time and reliability means skip NULLs; the deviation is the
    sample form (NULL for one value); ``count`` counts every reading.
    """
    speed = F.col("averagevehiclespeed")
    return [
        F.avg(speed).alias("avg_speed"),
        F.min(speed).cast("double").alias("min_speed"),
        F.max(speed).cast("double").alias("max_speed"),
        F.stddev_samp(speed).alias("stddev_speed"),
        F.avg("traveltime").cast("double").alias("avg_travel_time"),
        F.avg("traveltimereliability").cast("double").alias("avg_reliability"),
        F.avg(latency_seconds(as_of)).alias("avg_latency_sec"),
        F.count(F.lit(1)).alias("count"),
    ]


def _segment_keys(readings: DataFrame) -> DataFrame:
    if "segment_id" not in readings.columns:
        readings = readings.withColumnRenamed("id_rva_troncon_fcd_v1_1", "segment_id")
    return readings


def windowed_stats(
    readings: DataFrame,
    duration: str,
    slide: str | None = None,
    keys: tuple[str, ...] = ("segment_id", "trafficstatus", "denomination"),
    as_of: AsOf = None,
) -> DataFrame:
    """Eight measures per window start and ``keys`` over readings with a
    ``timestamp``. Works unchanged on a streaming DataFrame with a watermark,
    because it groups on the whole ``window`` struct."""
    readings = _segment_keys(readings)
    window = F.window("timestamp", duration, slide) if slide else F.window("timestamp", duration)
    grouped = readings.groupBy(window.alias("window"), *keys).agg(*traffic_measures(as_of))
    return grouped.select(F.col("window.start").alias("period"), *keys, *MEASURE_COLUMNS)


# What road_stats reads of enriched readings.
ROAD_STATS_INPUT = ["timestamp", "denomination", "averagevehiclespeed", "traveltime", "traveltimereliability"]


def road_stats(enriched: DataFrame, resolution: str = "minute", as_of: AsOf = None) -> DataFrame:
    """Eight measures per UTC minute or hour and road."""
    stats = windowed_stats(enriched, window_duration(resolution), keys=("denomination",), as_of=as_of)
    return stats.select(*ROAD_STATS_COLUMNS)


def as_stats_table(road_grain: DataFrame) -> DataFrame:
    """Road-grain statistics in the twelve-column table layout, with NULL
    segment and status, so both grains can share one stats table."""
    return road_grain.select(
        "period",
        F.lit(None).cast("int").alias("segment_id"),
        F.lit(None).cast("string").alias("trafficstatus"),
        "denomination",
        *MEASURE_COLUMNS,
    )


def segment_stats(enriched: DataFrame, resolution: str = "minute", as_of: AsOf = None) -> DataFrame:
    """Eight measures per UTC minute or hour, segment, status and road: the grain
    of the stats tables."""
    return windowed_stats(enriched, window_duration(resolution), as_of=as_of)


def segment_stats_by_day(enriched: DataFrame, duration: str, slide: str, as_of: AsOf = None) -> DataFrame:
    """The twelve-column stats over windows of a batch and ``date``, the UTC day in
    which each window starts.

    Readings are dealt out by day and segment first and repeated for each of their
    windows after that, so the shuffle moves every reading once (twice around
    midnight), however many windows hold it. A day lies in at most ``DAY_SHARES``
    tasks, so the result can be written by day as it is.
    """
    keys = ["segment_id", "trafficstatus", "denomination"]
    epoch = F.timestamp_micros(F.lit(0))
    size, step = (F.unix_micros(epoch + F.expr(f"INTERVAL {length}")) for length in (duration, slide))
    at = F.unix_micros("timestamp")
    earliest = at - size + 1  # no window that holds the reading starts before
    days = F.sequence(utc_date(F.timestamp_micros(earliest)), utc_date("timestamp"))
    measured = ["averagevehiclespeed", "traveltime", "traveltimereliability"]
    readings = _segment_keys(enriched).select("timestamp", *keys, *measured, F.explode(days).alias("date"))
    dealt = readings.withColumn("share", F.pmod(F.hash(*keys), F.lit(DAY_SHARES))).repartition("date", "share")
    starts = F.explode(F.sequence(at - F.pmod(at, step), earliest, -step))
    windows = dealt.withColumn("start", starts).withColumn("period", F.timestamp_micros("start"))
    grouped = windows.where(utc_date("period") == F.col("date")).groupBy("date", "share", "period", *keys)
    return grouped.agg(*traffic_measures(as_of)).select("period", *keys, *MEASURE_COLUMNS, "date")


def sliding_segment_stats(
    enriched: DataFrame, duration: str = "5 minutes", slide: str = "1 minute", as_of: AsOf = None
) -> DataFrame:
    """The twelve-column stats over sliding windows; each reading counts in every
    window that holds it (``duration / slide`` of them)."""
    return segment_stats_by_day(enriched, duration, slide, as_of).drop("date")


def sliding_status_stats(enriched: DataFrame, duration: str = "30 minutes", slide: str = "10 minutes") -> DataFrame:
    """Average speed and reading count per status over sliding windows."""
    grouped = enriched.groupBy(F.window("timestamp", duration, slide).alias("window"), "trafficstatus").agg(
        F.avg("averagevehiclespeed").alias("avg_speed"), F.count(F.lit(1)).alias("count")
    )
    return grouped.select(F.col("window.start").alias("period"), "trafficstatus", "avg_speed", "count")


def speed_by_status(enriched: DataFrame) -> DataFrame:
    """Average speed and reading count per traffic status over all readings."""
    return enriched.groupBy("trafficstatus").agg(
        F.avg("averagevehiclespeed").alias("avg_speed"), F.count(F.lit(1)).alias("count")
    )


def ingest_latency(enriched: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Mean seconds from event time to processing time per UTC minute and road."""
    grouped = enriched.groupBy(F.window("timestamp", "1 minute").alias("window"), "denomination").agg(
        F.avg(latency_seconds(as_of)).alias("avg_latency_sec")
    )
    return grouped.select(F.col("window.start").alias("period"), "denomination", "avg_latency_sec")


def _hourly_quantiles(enriched: DataFrame, measure: str, probs: list[float]) -> DataFrame:
    """segment_id, hour_of_day, n and ``q`` (exact quantiles by linear
    interpolation) of a whole-number measure; NULL values are skipped.

    ``percentile`` keeps a count for each distinct value. Speeds in km/h and
    travel times in seconds take few of them, however many readings a segment has.
    """
    micros = F.unix_micros("timestamp")
    hour_of_day = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return (
        enriched.where(F.col(measure).isNotNull())
        .groupBy("segment_id", hour_of_day.alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("n"), F.percentile(measure, probs).alias("q"))
    )


def hourly_speed_profile(enriched: DataFrame) -> DataFrame:
    """Exact speed quartiles per segment and UTC hour of day: the typical speed
    of each segment through the day, for congestion profiles."""
    quartiles = _hourly_quantiles(enriched, "averagevehiclespeed", [0.25, 0.5, 0.75])
    named = [F.col("q")[i].alias(name) for i, name in enumerate(("q1", "median", "q3"))]
    return quartiles.select("segment_id", "hour_of_day", "n", *named)


def speed_anomalies(enriched: DataFrame, whisker: float = 1.5) -> DataFrame:
    """Readings much slower than usual for their segment and hour of day: speed
    under ``q1 - whisker * (q3 - q1)`` of :func:`hourly_speed_profile`.

    The profile has one row per segment and hour; it is joined on those keys
    without a broadcast hint, so adaptive execution broadcasts it only when
    its measured size is small and otherwise splits skewed join partitions.
    """
    micros = F.unix_micros("timestamp")
    hour_of_day = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    profile = hourly_speed_profile(enriched).select(
        F.col("segment_id").alias("_seg"),
        F.col("hour_of_day").alias("_hour"),
        F.col("median").alias("usual_speed"),
        (F.col("q1") - F.lit(whisker) * (F.col("q3") - F.col("q1"))).alias("lower_fence"),
    )
    timed = enriched.where(F.col("averagevehiclespeed").isNotNull() & F.col("segment_id").isNotNull()).select(
        "poll_id", "segment_id", "denomination", "timestamp", "averagevehiclespeed", hour_of_day.alias("hour_of_day")
    )
    joined = timed.join(
        profile, (F.col("segment_id") == F.col("_seg")) & (F.col("hour_of_day") == F.col("_hour")), "inner"
    )
    return joined.where(F.col("averagevehiclespeed") < F.col("lower_fence")).select(
        "poll_id", "segment_id", "denomination", "timestamp", "hour_of_day", "averagevehiclespeed", "usual_speed",
        "lower_fence",
    )


def travel_time_reliability(enriched: DataFrame) -> DataFrame:
    """Per segment and UTC hour of day: median and 95th-percentile travel time
    (linear interpolation) and their ratio, the buffer a driver must allow
    beyond a typical trip. The ratio is NULL when the median is 0."""
    median, p95 = F.col("q")[0], F.col("q")[1]
    return _hourly_quantiles(enriched, "traveltime", [0.5, 0.95]).select(
        "segment_id",
        "hour_of_day",
        "n",
        median.alias("median_travel_time"),
        p95.alias("p95_travel_time"),
        F.try_divide(p95, median).alias("reliability_index"),
    )


def approx_speed_quantiles(enriched: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate speed quartiles per status from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per group and merges partial
    summaries, so memory stays fixed however many readings a status has. Rank
    error is at most ``1 / accuracy`` of the group size.
    """
    speed = F.col("averagevehiclespeed")
    grouped = (
        enriched.where(speed.isNotNull())
        .groupBy("trafficstatus")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.percentile_approx(speed, [0.25, 0.5, 0.75], accuracy).alias("q"),
        )
    )
    return grouped.select(
        "trafficstatus",
        "n",
        F.col("q")[0].cast("int").alias("p25"),
        F.col("q")[1].cast("int").alias("p50"),
        F.col("q")[2].cast("int").alias("p75"),
    )


def active_segments(enriched: DataFrame) -> DataFrame:
    """Distinct segments and readings per UTC day and road.

    Readings are first counted per day, road and segment, which each task does
    for its own rows before anything is shuffled. A road has few segments, so
    this is exact and still moves less than one sketch per day and road.
    """
    per_segment = enriched.groupBy(utc_date("timestamp").alias("day"), "denomination", "segment_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_segment.groupBy("day", "denomination").agg(
        F.count("segment_id").alias("active_segments"), F.sum("n").alias("readings")
    )
