"""Named views over the fact and minute/hour statistics tables: status-change
alerts, latest status per segment, congestion ranking, travel-time trends and
daily evolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import utc_floor
from trafficlens.operators.ordering import ascending_nulls_last_key, bucketed_lag, bucketed_running_sum, group_key


def status_alerts(minute_stats: DataFrame, bucket: str = "hour") -> DataFrame:
    """For every minute-stats row, the segment's previous status and whether it
    changed.

    Rows of a segment (all NULL segments together) are ordered by period, then
    status and road ascending with NULLs last. A first row counts as a change
    unless its status is NULL; NULL to NULL is no change. The previous status is
    found per UTC ``bucket`` so the NULL-segment group, which can hold a large
    share of the rows, is spread over many tasks.
    """
    lagged = bucketed_lag(
        minute_stats.select("segment_id", "denomination", "period", "trafficstatus"),
        group_col="segment_id",
        time_col="period",
        tie_cols=("trafficstatus", "denomination"),
        value_col="trafficstatus",
        output_col="previous_status",
        bucket=bucket,
    )
    return lagged.select(
        "segment_id",
        "denomination",
        "period",
        "trafficstatus",
        "previous_status",
        (~F.col("previous_status").eqNullSafe(F.col("trafficstatus"))).alias("status_changed"),
    )


def status_timeline(minute_stats: DataFrame, bucket: str = "hour") -> DataFrame:
    """Runs of unchanged status per segment, from the status alerts.

    Each change starts a run: ``started_at`` is its first period,
    ``last_seen_at`` its last, ``ended_at`` the start of the segment's next run
    (NULL for the current one) and ``minute_rows`` the stats rows in it. Runs
    are numbered by a running count of changes computed per time bucket, and
    each run is joined to the next by (segment, run + 1), so neither a long run
    nor the NULL-segment group lands in one task.
    """
    alerts = status_alerts(minute_stats, bucket).withColumn(
        "_change", F.col("status_changed").cast("long")
    )
    numbered = bucketed_running_sum(
        alerts, "segment_id", "period", ("trafficstatus", "denomination"), "_change", "_run", bucket
    ).withColumn("_gk", group_key("segment_id"))
    runs = numbered.groupBy("_gk", "_run").agg(
        F.first("segment_id", ignorenulls=True).alias("segment_id"),
        F.max("trafficstatus").alias("trafficstatus"),
        F.min("period").alias("started_at"),
        F.max("period").alias("last_seen_at"),
        F.count(F.lit(1)).alias("minute_rows"),
    )
    following = runs.select(
        F.col("_gk").alias("_next_gk"), (F.col("_run") - 1).alias("_next_of"), F.col("started_at").alias("ended_at")
    )
    joined = runs.join(
        following, (F.col("_gk") == F.col("_next_gk")) & (F.col("_run") == F.col("_next_of")), "left"
    )
    return joined.select("segment_id", "trafficstatus", "started_at", "ended_at", "last_seen_at", "minute_rows")


def congestion_episodes(minute_stats: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Stretches of consecutive congested minutes per segment.

    A segment's minute is congested when one of its minute-stats rows has a
    mean speed under ``threshold``. Consecutive congested minutes (one minute
    apart) form an episode: its first and last minute, length in minutes and
    worst (lowest) mean speed. Rows without a segment are left out.

    Rows are first reduced to one per (segment, minute) by partial
    aggregation, so each segment holds at most one row per minute of the
    covered span before the per-segment window numbers its minutes.
    """
    minute_index = (F.unix_micros("period") / F.lit(60_000_000)).cast("long")
    congested = (
        minute_stats.where(F.col("segment_id").isNotNull() & (F.col("avg_speed") < threshold))
        .groupBy("segment_id", "period")
        .agg(F.min("avg_speed").alias("worst"))
        .withColumn("_idx", minute_index)
    )
    island = F.col("_idx") - F.row_number().over(Window.partitionBy("segment_id").orderBy("_idx"))
    return (
        congested.withColumn("_island", island)
        .groupBy("segment_id", "_island")
        .agg(
            F.min("period").alias("started_at"),
            F.max("period").alias("ended_at"),
            F.count(F.lit(1)).alias("minutes"),
            F.min("worst").alias("worst_speed"),
        )
        .drop("_island")
    )


def congestion_heatmap(minute_stats: DataFrame, threshold: float = 15.0) -> DataFrame:
    """Per road, ISO weekday (1 = Monday) and hour of day, both UTC: the number
    of minute-stats rows and the share of them with a mean speed under
    ``threshold`` (rows without a mean speed count as not congested)."""
    micros = F.unix_micros("period")
    day = F.floor(micros / F.lit(86_400_000_000))
    weekday = (F.pmod(day + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")
    hour = F.floor(F.pmod(micros, F.lit(86_400_000_000)) / F.lit(3_600_000_000)).cast("int")
    return (
        minute_stats.groupBy("denomination", weekday.alias("weekday"), hour.alias("hour_of_day"))
        .agg(
            F.count(F.lit(1)).alias("minutes"),
            F.count_if(F.col("avg_speed") < threshold).alias("_congested"),
        )
        .select(
            "denomination",
            "weekday",
            "hour_of_day",
            "minutes",
            (F.col("_congested") / F.col("minutes")).alias("congested_share"),
        )
    )


def latest_segment_status(facts: DataFrame) -> DataFrame:
    """The newest fact row per segment (NULL ids as one segment).

    NULL timestamps rank below all others; ties go to the smallest road, then
    status, speed and travel time, ascending with NULLs last. Computed as a
    ``min`` over a struct sort key, which Spark aggregates partially before the
    shuffle: a segment with many rows costs one row per task.
    """
    ts = F.col("timestamp")
    key = F.struct(
        ts.isNull().alias("_ts_null"),
        (-F.unix_micros(ts)).alias("_ts_desc"),
        *ascending_nulls_last_key("denomination", "trafficstatus", "averagevehiclespeed", "traveltime"),
        ts.alias("_ts"),
    )
    best = facts.groupBy("segment_id").agg(F.min(key).alias("_best"))
    return best.select(
        "segment_id",
        F.col("_best")["denomination"].alias("denomination"),
        F.col("_best")["trafficstatus"].alias("trafficstatus"),
        F.col("_best")["averagevehiclespeed"].alias("averagevehiclespeed"),
        F.col("_best")["traveltime"].alias("traveltime"),
        F.col("_best")["_ts"].alias("timestamp"),
    )


def top_congested_roads(minute_stats: DataFrame, threshold: float = 15.0, k: int = 10) -> DataFrame:
    """The ``k`` (segment, road) pairs with the most minute rows whose average
    speed is under ``threshold``; ties to the smaller segment, then road, NULLs
    last. Spark plans the sort and limit as one top-k per task."""
    counted = (
        minute_stats.where(F.col("avg_speed") < threshold)
        .groupBy("segment_id", "denomination")
        .agg(F.count(F.lit(1)).alias("congestion_count"))
    )
    return counted.orderBy(
        F.col("congestion_count").desc(), F.col("segment_id").asc_nulls_last(), F.col("denomination").asc_nulls_last()
    ).limit(k)


def travel_time_trends(minute_stats: DataFrame) -> DataFrame:
    """Travel-time series from minute stats, oldest first.

    Rows of one period are further ordered by segment and road: the global sort
    range-partitions on the whole key, so a period holding many rows can still
    be split across tasks.
    """
    return minute_stats.select("period", "segment_id", "denomination", "avg_travel_time").orderBy(
        "period", F.col("segment_id").asc_nulls_last(), F.col("denomination").asc_nulls_last()
    )


def daily_evolution(hour_stats: DataFrame) -> DataFrame:
    """Per UTC day, segment, road and status: plain means of the hourly means and
    the total number of readings. Means are not weighted by ``count``."""
    return (
        hour_stats.groupBy(
            utc_floor("period", "day").alias("period_day"), "segment_id", "denomination", "trafficstatus"
        )
        .agg(
            F.avg("avg_speed").alias("avg_speed"),
            F.avg("avg_travel_time").alias("avg_travel_time"),
            F.avg("avg_reliability").alias("avg_reliability"),
            F.sum("count").cast("long").alias("total_records"),
        )
    )
