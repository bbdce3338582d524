"""Map layer of the snapshot: drawable paths, colours and tooltips, and the
rows whose stored geometry cannot be drawn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import geometry_problem, latlon_path, map_color, map_label


def invalid_geometries(snapshot: DataFrame) -> DataFrame:
    """Segment and reason for each row whose coordinates cannot be drawn."""
    checked = snapshot.select("segment_id", geometry_problem("coordinates").alias("reason"))
    return checked.where(F.col("reason").isNotNull())


def map_polylines(snapshot: DataFrame) -> DataFrame:
    """One ``[lat, lon]`` path per drawable row, points in stored order."""
    drawable = snapshot.where(geometry_problem("coordinates").isNull())
    return drawable.select("segment_id", "denomination", "trafficstatus", latlon_path("coordinates").alias("path"))


def map_labels(snapshot: DataFrame) -> DataFrame:
    """Colour and tooltip text for each snapshot row."""
    return snapshot.select(
        "segment_id",
        "timestamp",
        map_color("trafficstatus").alias("color"),
        map_label("denomination", "trafficstatus", "averagevehiclespeed").alias("label"),
    )
