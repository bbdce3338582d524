"""Categorical labels: speed class, map colour and tooltip, display case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Map colour of each traffic status; any other status is gray.
STATUS_COLORS = {"freeFlow": "green", "heavy": "orange", "congested": "red"}
DEFAULT_COLOR = "gray"
# Status texts that mean a closed road, and a congested one (matched ignoring case).
CLOSED_LABELS = ("closed", "fermé")
CONGESTED_LABELS = ("congested", "congestionné")
UNKNOWN_LABEL = "unknown"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def speed_category(speed: Column | str, low: int = 30, high: int = 70, null_label: str = "high") -> Column:
    """``low`` under ``low`` km/h, ``medium`` under ``high``, ``high`` above.

    A missing speed is classed as ``null_label``, which is ``high`` by default
    as the feed's consumers expect.
    """
    s = _col(speed)
    return (
        F.when(s.isNull(), F.lit(null_label))
        .when(s < low, F.lit("low"))
        .when(s < high, F.lit("medium"))
        .otherwise(F.lit("high"))
    )


def is_congested(status: Column | str) -> Column:
    """Whether a status means congestion, whatever its case."""
    return F.lower(_col(status)).isin(*CONGESTED_LABELS)


def is_known_status(status: Column | str) -> Column:
    """Whether a status says anything: neither NULL nor ``unknown``."""
    return F.coalesce(F.lower(_col(status)) != UNKNOWN_LABEL, F.lit(False))


def map_color(status: Column | str) -> Column:
    """Map colour of a traffic status, exact match, gray otherwise."""
    s = _col(status)
    expr = None
    for name, color in STATUS_COLORS.items():
        expr = F.when(s == name, F.lit(color)) if expr is None else expr.when(s == name, F.lit(color))
    return expr.otherwise(F.lit(DEFAULT_COLOR))


def map_label(road: Column | str, status: Column | str, speed: Column | str, missing: str = "?") -> Column:
    """Tooltip ``<road> (<status>) – <speed> km/h``; a missing part shows ``missing``."""
    m = F.lit(missing)
    return F.concat(
        F.coalesce(_col(road), m),
        F.lit(" ("),
        F.coalesce(_col(status), m),
        F.lit(") – "),
        F.coalesce(_col(speed).cast("string"), m),
        F.lit(" km/h"),
    )


def capitalize_first(text: Column | str) -> Column:
    """First character upper case, the rest lower case (``freeFlow`` -> ``Freeflow``)."""
    t = _col(text)
    return F.concat(F.upper(F.substring(t, 1, 1)), F.lower(F.substring(t, 2, 1 << 30)))
