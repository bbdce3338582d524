"""Column expressions shared by the operators; all are Spark built-ins, so they
stay inside whole-stage code generation."""

from trafficlens.functions.geometry import (
    coordinates_json,
    geometry_problem,
    latlon_path,
    parse_coordinates,
)
from trafficlens.functions.labels import capitalize_first, map_color, map_label, speed_category
from trafficlens.functions.numbers import round_half_even
from trafficlens.functions.time import (
    epoch_seconds,
    event_time,
    processing_instant,
    utc_date,
    utc_floor,
    utc_stamp,
)

__all__ = [
    "capitalize_first",
    "coordinates_json",
    "epoch_seconds",
    "event_time",
    "geometry_problem",
    "latlon_path",
    "map_color",
    "map_label",
    "parse_coordinates",
    "processing_instant",
    "round_half_even",
    "speed_category",
    "utc_date",
    "utc_floor",
    "utc_stamp",
]
