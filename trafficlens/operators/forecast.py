"""Forecasting segment speeds for a week from their usual course of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR

HOURS = 168


def time_slot(ts: str, zone: str) -> Column:
    """Local hour of day, 24 more at weekends: traffic follows the clock of the
    city, also across a change to summer time."""
    micros = F.unix_micros(F.from_utc_timestamp(ts, zone))
    day = F.floor(micros / F.lit(MICROS_PER_DAY))
    hour = F.floor(F.pmod(micros, F.lit(MICROS_PER_DAY)) / F.lit(MICROS_PER_HOUR))
    weekend = F.pmod(day + 3, F.lit(7)) >= 5  # day 0 was a Thursday
    return (hour + F.when(weekend, 24).otherwise(0)).cast("int")


def forecast_speeds(enriched: DataFrame, cutoff: Column, zone: str = "Europe/Paris", trust: float = 4.0) -> DataFrame:
    """segment_id, hour and predicted_speed for the 168 hours from ``cutoff`` on,
    for every segment with a speed of 0 or more before it.

    The forecast is the segment's median speed in that slot of the week. Where it
    rests on few readings it leans towards the segment's median times the usual
    course of all segments, which weighs as much as ``trust`` readings. Medians
    keep single jams from shifting it. Readings from ``cutoff`` on are not used.
    """
    speed = F.col("averagevehiclespeed")
    past = enriched.where((F.col("timestamp") < cutoff) & (speed >= 0) & F.col("segment_id").isNotNull())
    past = past.select("segment_id", speed.alias("speed"), time_slot("timestamp", zone).alias("slot"))
    levels = past.groupBy("segment_id").agg(F.percentile("speed", 0.5).alias("level"))
    own = past.groupBy("segment_id", "slot").agg(F.percentile("speed", 0.5).alias("own"), F.count("*").alias("n"))
    # The course of all segments: how the slots' medians relate to the segments' levels.
    course = own.join(levels.where("level > 0"), "segment_id").groupBy("slot")
    course = course.agg((F.sum(F.col("own") / F.col("level") * F.col("n")) / F.sum("n")).alias("course"))

    start = F.timestamp_seconds(F.floor(F.unix_micros(cutoff) / F.lit(1_000_000)))
    steps = F.explode(F.sequence(F.lit(0), F.lit(HOURS - 1)))
    hours = levels.select("segment_id", "level", steps.alias("step"))
    hours = hours.select("segment_id", "level", (start + F.make_dt_interval(hours="step")).alias("hour"))
    hours = hours.withColumn("slot", time_slot("hour", zone))
    known = hours.join(own, ["segment_id", "slot"], "left").join(course, "slot", "left")
    usual = F.col("level") * F.coalesce("course", F.lit(1.0))
    n = F.coalesce("n", F.lit(0))
    predicted = (F.coalesce("own", F.lit(0.0)) * n + usual * trust) / (n + trust)
    return known.select("segment_id", "hour", predicted.alias("predicted_speed"))
