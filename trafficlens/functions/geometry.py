"""Segment geometry: JSON text of the line, validation and map paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_TYPE = T.ArrayType(T.ArrayType(T.DoubleType()))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _count_char(text: Column, char: str) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def coordinates_json(line: Column | str) -> Column:
    """Compact JSON of a line of ``[lon, lat]`` points; NULL stays NULL."""
    return F.to_json(_col(line))


def parse_coordinates(text: Column | str) -> Column:
    """The stored coordinates text as ``array<array<double>>``, or NULL when it
    is not a JSON array of arrays of numbers or nulls.

    ``from_json`` alone is lenient: it stops after the first complete value and
    accepts quoted or bare ``NaN``. The extra checks are linear scans: no quotes
    or letters other than ``null`` and exponents, and exactly one bracket pair
    per point plus the outer pair, so nothing trails the line.
    """
    t = _col(text)
    parsed = F.from_json(t, LINE_TYPE)
    trimmed = F.trim(t)
    points = F.size(F.filter(parsed, lambda p: p.isNotNull()))
    words = F.replace(trimmed, F.lit("null"), F.lit(""))
    well_formed = (
        F.startswith(trimmed, F.lit("["))
        & F.endswith(trimmed, F.lit("]"))
        & ~words.rlike("[A-DF-Za-df-z\"']")
        & (_count_char(t, "[") == points + 1)
        & (_count_char(t, "]") == points + 1)
    )
    return F.when(well_formed, parsed)


def geometry_problem(text: Column | str) -> Column:
    """Why a stored line cannot be drawn, or NULL when it can.

    Checked in order: ``missing`` (NULL text), ``unparsable`` (not a JSON array
    of arrays of numbers or nulls), ``empty`` (no points), ``bad_point`` (a
    point that is null, not a pair, or holds a null).
    """
    t = _col(text)
    parsed = parse_coordinates(t)
    bad_point = F.exists(parsed, lambda p: p.isNull() | (F.size(p) != 2) | F.exists(p, lambda v: v.isNull()))
    return (
        F.when(t.isNull(), F.lit("missing"))
        .when(parsed.isNull(), F.lit("unparsable"))
        .when(F.size(parsed) == 0, F.lit("empty"))
        .when(bad_point, F.lit("bad_point"))
    )


def latlon_path(text: Column | str) -> Column:
    """Map path: each stored ``[lon, lat]`` pair swapped to ``[lat, lon]``."""
    return F.transform(parse_coordinates(text), lambda p: F.array(F.get(p, 1), F.get(p, 0)))
