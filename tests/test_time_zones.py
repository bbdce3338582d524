"""Results are instants: the same under any session time zone, including one
with a half-hour offset, where local truncation would shift hours and days."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import readings, stats

JOBS = {
    "segment_stats_hour": lambda s, d: readings.segment_stats_hour(s, d, as_of="2025-04-07T00:00:00Z"),
    "sliding_status_stats": readings.sliding_status_stats,
    "approx_active_segments": readings.approx_active_segments,
    "daily_evolution": stats.daily_evolution,
    "parse_event_time": readings.parse_event_time,
}


def _instants(df):
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if f.dataType.simpleString() == "timestamp" else F.col(f.name)
        for f in df.schema.fields
    ]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=str)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_instants_in_any_session_zone(spark, odd, name):
    utc = _instants(JOBS[name](spark, odd))
    spark.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    try:
        local = _instants(JOBS[name](spark, odd))
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert local == utc
