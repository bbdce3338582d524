"""Audits, merged statistics, unified names and rebuilt facts against direct counts."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from trafficlens.functions import processing_instant
from trafficlens.operators import audit, consolidate, rollups
from trafficlens.operators.forecast import forecast_speeds
from trafficlens.operators.road_names import plain_name, unify_names
from trafficlens.plans import readings
from trafficlens.schemas import FACT_COLUMNS, FACT_SCHEMA, STATS_COLUMNS

LINES_SCHEMA = "file_name string, line_no int, line string"


def test_facts_of_the_same_readings_match(spark, odd):
    facts = readings.map_features(spark, odd)
    for r in audit.audit_facts(facts.unionByName(facts.limit(5)), facts).collect():
        assert r.matched > 0 and (r.changed, r.missing, r.unexplained) == (0, 0, 0)


def test_each_damage_is_counted_apart(spark):
    day = dt.datetime(2025, 3, 1, 23, 59)

    def fact(segment, speed, when=day):
        values = dict.fromkeys(FACT_COLUMNS)
        values |= {"segment_id": segment, "averagevehiclespeed": speed, "timestamp": when, "traffic_speed_category": "low"}
        return tuple(values[c] for c in FACT_COLUMNS)

    expected = [fact(1, 10), fact(1, 10), fact(2, 10), fact(2, 11), fact(3, 5), fact(None, 1), fact(9, 1, None)]
    stored = [fact(1, 10), fact(2, 10), fact(4, 5), fact(5, 5), fact(None, 1), fact(None, None)]
    sides = (spark.createDataFrame(rows, FACT_SCHEMA) for rows in (stored, expected))
    rows = audit.audit_facts(*sides).collect()
    got = {r.day: (r.matched, r.changed, r.missing, r.unexplained) for r in rows}
    assert got == {dt.date(2025, 3, 1): (1, 2, 1, 2), None: (0, 0, 1, 0)}


def test_merged_fragments_equal_the_statistics_of_all_readings(spark, odd):
    enriched = readings.enriched(spark, odd).withColumn("part", F.pmod(F.hash("poll_id"), F.lit(3)))
    as_of = "2025-04-07T00:00:00Z"
    parts = [rollups.segment_stats(enriched.where(F.col("part") == p), "hour", as_of=as_of) for p in range(3)]
    fragments = parts[0].unionByName(parts[1]).unionByName(parts[2]).select(*STATS_COLUMNS)
    # Fragments that happen to be equal count as replays; their roads are left out below.
    merged = consolidate.consolidate_roads(fragments.withColumn("resolution", F.lit("hour")))
    whole = rollups.road_stats(enriched, "hour", as_of=as_of)

    def rounded(df):
        columns = ["avg_speed", "min_speed", "max_speed", "stddev_speed"]
        return {(r.period, r.denomination): [None if r[c] is None else round(r[c], 6) for c in columns] for r in df.collect()}

    full = {k for k, n in ((tuple(r)[:2], r["count"]) for r in whole.select("period", "denomination", "count").collect()) if n}
    counts = {(r.period, r.denomination): r["count"] for r in merged.collect()}
    want = {(r.period, r.denomination): r["count"] for r in whole.collect()}
    same = {k for k in full if counts[k] == want[k]}
    assert len(same) > len(full) * 0.8
    got, expected = rounded(merged), rounded(whole)
    # A mean speed weighs by count, so roads with missing speeds may differ.
    speeds = enriched.groupBy(F.date_trunc("hour", "timestamp").alias("h"), "denomination").agg(
        F.count_if(F.col("averagevehiclespeed").isNull()).alias("missing")
    )
    complete = {(r.h, r.denomination) for r in speeds.collect() if not r.missing}
    assert same & complete
    for key in same & complete:
        assert got[key] == expected[key], key


def test_names_of_one_road(spark):
    names = ["Rue  d'Été", "rue d'ete", "RUE D'ETE ", "rue d'ete", "rue-d'ete", "Œuf", "oeuf", None, " ", " ", "İx", "ix"]
    rows = unify_names(spark.createDataFrame([(n,) for n in names], "denomination string")).collect()
    assert sum(r.uses for r in rows) == len(names) - 1
    road = {r.denomination: r.road for r in rows}
    assert {road[n] for n in names[:4]} == {"rue d'ete"}
    assert road["rue-d'ete"] == "rue-d'ete" and road["Œuf"] == "Œuf" and road["oeuf"] == "oeuf"
    assert road[" "] == " " and road["ix"] == road["İx"] == "ix"
    assert plain_name("Á  b\n") == "a b"


def direct_reprocessing(rows):
    """Place of every usable line and the reason of every other."""
    files = defaultdict(dict)
    for name, number, line in rows:
        files[name][number] = line
    first = {}
    for name in sorted(files, key=lambda n: (len(n), n)):
        first.setdefault(tuple(sorted(files[name].items())), name)
    usable, rejected = set(), {}
    for name in first.values():
        for number, line in files[name].items():
            if not line.strip():
                continue
            try:
                value = json.loads(line)
            except ValueError:
                value = None
            if not isinstance(value, dict):
                rejected[name, number] = "bad_json"
                continue
            when = value.get("datetime")
            try:
                assert isinstance(when, str) and len(when) > 15 and when[4] == "-"
                dt.datetime.fromisoformat(when)
                usable.add((name, number))
            except (AssertionError, ValueError):
                rejected[name, number] = "missing_time" if when is None else "bad_time"
    return usable, rejected


def test_forecast_beats_the_mean_and_ignores_the_future(spark, sf001):
    cutoff = "2025-03-31T00:00:00Z"
    forecast = readings.forecast_segment_speeds(spark, sf001, cutoff)
    rows = {(r.segment_id, r.hour): r.predicted_speed for r in forecast.collect()}
    segments = {s for s, _ in rows}
    assert len(rows) == 168 * len(segments) and min(rows.values()) >= 0
    enriched = readings.enriched(spark, sf001).where("averagevehiclespeed >= 0 AND segment_id IS NOT NULL")
    past = enriched.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp"))
    means = {r.segment_id: r.m for r in past.groupBy("segment_id").agg(F.avg("averagevehiclespeed").alias("m")).collect()}
    assert set(means) == segments
    week = enriched.where(F.col("timestamp") >= F.lit(cutoff).cast("timestamp"))
    week = week.select("segment_id", F.date_trunc("hour", "timestamp").alias("hour"), "averagevehiclespeed").collect()
    week = [r for r in week if (r.segment_id, r.hour) in rows]
    assert len(week) > 100
    error = sum(abs(r.averagevehiclespeed - rows[r.segment_id, r.hour]) for r in week)
    assert error < 0.95 * sum(abs(r.averagevehiclespeed - means[r.segment_id]) for r in week)
    again = forecast_speeds(past, processing_instant(cutoff))
    assert {(r.segment_id, r.hour): r.predicted_speed for r in again.collect()} == rows
