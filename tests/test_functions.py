"""Column functions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from trafficlens.functions import (
    capitalize_first,
    coordinates_json,
    event_time,
    geometry_problem,
    latlon_path,
    map_color,
    map_label,
    round_half_even,
    speed_category,
    utc_date,
    utc_floor,
    utc_stamp,
)
from trafficlens.functions.geometry import LINE_TYPE

UTC = dt.timezone.utc


def _one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_event_time_accepts_only_iso_instants(spark):
    # Malformed time texts below are made up for the test.
    cases = {
        "2025-03-12T08:00:00+01:00": dt.datetime(2025, 3, 12, 7, 0),
        "2025-03-12T09:00:00+02:00": dt.datetime(2025, 3, 12, 7, 0),
        "2025-03-12T08:00:00Z": dt.datetime(2025, 3, 12, 8, 0),
        "2025-03-12 08:00": dt.datetime(2025, 3, 12, 8, 0),
        "2025-03-12T08:00+01:00": dt.datetime(2025, 3, 12, 7, 0),
        "2025-03-12T08:00:00.250Z": dt.datetime(2025, 3, 12, 8, 0, 0, 250000),
        "2025-02-30T08:00:00Z": None,
        "2025-13-45T25:00:00+01:00": None,
        "12/03/2025 08:00": None,
        "2025-03-12": None,
        "2025-3-2T8:00:00Z": None,
        "oops": None,
        "": None,
        " 2025-03-12T08:00:00Z": None,
        None: None,
    }
    rows = _one_col(spark, list(cases), "s string").select("s", event_time("s").alias("t")).collect()
    assert {r.s: r.t for r in rows} == cases


def test_event_time_is_independent_of_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        df = _one_col(spark, ["2025-03-12T08:00:00"], "s string")
        micros = df.select(F.unix_micros(event_time("s"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros == int(dt.datetime(2025, 3, 12, 8, tzinfo=UTC).timestamp()) * 1_000_000


def test_strict_event_time_fails_on_malformed_text(spark):
    import pytest

    df = _one_col(spark, ["2025-03-12T08:00:00Z", None, "oops"], "s string")
    with pytest.raises(Exception, match="unparsable event time"):
        df.select(event_time("s", strict=True)).collect()
    ok = _one_col(spark, ["2025-03-12T08:00:00Z", None], "s string")
    assert ok.select(event_time("s", strict=True)).count() == 2


def test_utc_calendar_functions_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = _one_col(spark, ["2025-10-26T00:30:59.123Z", "2025-10-26T01:30:00Z"], "s string").select(
            event_time("s").alias("t")
        )
        rows = df.select(
            F.unix_micros(utc_floor("t", "minute")).alias("m"),
            F.unix_micros(utc_floor("t", "hour")).alias("h"),
            utc_date("t").alias("d"),
            utc_stamp("t").alias("stamp"),
        ).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    first = dt.datetime(2025, 10, 26, 0, 30, tzinfo=UTC)
    assert rows[0].m == int(first.timestamp()) * 1_000_000
    assert rows[0].h == int(dt.datetime(2025, 10, 26, 0, tzinfo=UTC).timestamp()) * 1_000_000
    assert rows[0].d == dt.date(2025, 10, 26)
    assert rows[0].stamp == "20251026003059123"
    assert rows[1].h != rows[0].h


def test_speed_category_thresholds_and_null(spark):
    df = _one_col(spark, [-1, 0, 29, 30, 69, 70, 200, None], "v int")
    got = [r[0] for r in df.select(speed_category("v")).collect()]
    assert got == ["low", "low", "low", "medium", "medium", "high", "high", "high"]


def test_coordinates_json_round_trips(spark):
    lines = [[[2.014196, 46.084583], [12.0, -0.5]], [], [None, [1.0, None]], [[1.0, 2.0, 3.0]], None]
    df = spark.createDataFrame([(x,) for x in lines], "c array<array<double>>")
    out = df.select("c", coordinates_json("c").alias("j"))
    rows = out.collect()
    assert rows[0].j == "[[2.014196,46.084583],[12.0,-0.5]]"
    assert rows[1].j == "[]"
    assert rows[2].j == "[null,[1.0,null]]"
    assert rows[4].j is None
    back = out.select("c", F.from_json("j", LINE_TYPE).alias("b")).collect()
    assert all(r.c == r.b for r in back)


def test_geometry_problems_in_order(spark):
    # Broken coordinate texts below are made up for the test.
    cases = {
        None: "missing",
        "oops": "unparsable",
        "": "unparsable",
        "[[1,2],[3": "unparsable",
        "[[[1,2]]]": "unparsable",
        "[[1,2]] junk": "unparsable",
        "[[1,2]],[[3,4]]": "unparsable",
        '[["NaN",1]]': "unparsable",
        "[]": "empty",
        "[null]": "bad_point",
        "[[1,2,3]]": "bad_point",
        "[[1,null]]": "bad_point",
        "[[1.5,48.1],[1.6,48.2]]": None,
    }
    rows = _one_col(spark, list(cases), "t string").select("t", geometry_problem("t").alias("r")).collect()
    assert {r.t: r.r for r in rows} == cases


def test_long_lines_validate_without_regex_recursion(spark):
    text = "[" + ",".join(f"[{i}.5,{i}.25]" for i in range(20000)) + "]"
    row = _one_col(spark, [text], "t string").select(geometry_problem("t"), F.size(latlon_path("t"))).first()
    assert row[0] is None and row[1] == 20000


def test_latlon_path_swaps_pairs(spark):
    row = _one_col(spark, ["[[-1.7,48.1],[-1.6,48.2]]"], "t string").select(latlon_path("t")).first()
    assert row[0] == [[48.1, -1.7], [48.2, -1.6]]


def test_labels_colours_and_case(spark):
    df = spark.createDataFrame(
        [("A", "freeFlow", 70), ("B", "heavy", None), (None, "Congested", 5), ("C", None, 1)], "r string, s string, v int"
    )
    rows = df.select(map_color("s"), map_label("r", "s", "v"), capitalize_first("s")).collect()
    assert [r[0] for r in rows] == ["green", "orange", "gray", "gray"]
    assert rows[0][1] == "A (freeFlow) – 70 km/h"
    assert rows[1][1] == "B (heavy) – ? km/h"
    assert rows[2][1] == "? (Congested) – 5 km/h"
    assert rows[0][2] == "Freeflow" and rows[3][2] is None


def test_round_half_even_matches_numpy(spark):
    import numpy as np

    values = [0.125, 1.015, 2.675, -0.125, 33.166666, None]
    got = [r[0] for r in _one_col(spark, values, "x double").select(round_half_even("x")).collect()]
    assert got[:-1] == [float(np.round(v, 2)) for v in values[:-1]]
    assert got[-1] is None
