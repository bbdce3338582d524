"""Streams that never turn a reading away end with the answers of a batch job,
however they are cut, stopped and repeated."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from trafficlens.schemas import LANDED_SCHEMA
from trafficlens.streaming import  sessions

AS_OF = "2025-04-07T00:00:00Z"


@pytest.fixture(scope="module")
def readings(spark, odd):
    return spark.read.parquet(f"{odd}/traffic_readings.parquet").select(*LANDED_SCHEMA.fieldNames())


def _rows(df):
    def plain(v):
        return round(v, 6) if isinstance(v, float) else v

    return sorted((tuple(map(plain, r)) for r in df.collect()), key=str)


def direct_sessions(rows):
    roads = defaultdict(list)
    for r in rows:
        if r.timestamp and r.trafficstatus and r.trafficstatus.lower() in ("congested", "congestionné"):
            roads[r.denomination].append((r.timestamp, r.id_rva_troncon_fcd_v1_1))
    found = []
    for road, seen in roads.items():
        seen.sort(key=lambda s: s[0])
        groups = [[seen[0]]]
        for one in seen[1:]:
            if one[0] - groups[-1][-1][0] <= dt.timedelta(minutes=30):
                groups[-1].append(one)
            else:
                groups.append([one])
        for g in groups:
            found.append((road, g[0][0], g[-1][0], len(g), len({s for _, s in g} - {None})))
    return sorted(found, key=str)


def test_late_reading_joins_two_sessions(spark):
    schema = "denomination string, timestamp timestamp, segment_id int"
    at = [dt.datetime(2025, 1, 1, 8, m) for m in (0, 25, 50)]
    none = spark.createDataFrame([], f"{sessions.SCHEMA}")
    first = sessions.merge_sessions(none, spark.createDataFrame([(None, at[0], 1), (None, at[2], 2)], schema))
    assert sorted((r.started, r.readings) for r in first.collect()) == [(at[0], 1), (at[2], 1)]
    joined = sessions.merge_sessions(first, spark.createDataFrame([(None, at[1], 2)], schema)).collect()
    assert [(r.started, r.ended, r.readings, sorted(r.segments)) for r in joined if not r.gone] == [(at[0], at[2], 3, [1, 2])]
    assert [r.started for r in joined if r.gone] == [at[2]]
