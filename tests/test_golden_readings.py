"""Nine hand-made readings whose expected statistics were worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from trafficlens.operators import enrich, history, rollups, snapshot, views
from trafficlens.schemas import LANDED_SCHEMA

AS_OF = "2025-06-02T07:01:00Z"

# time, segment, road, status, speed, travel time, reliability
GOLDEN = [
    ("06:00", 1, "A", "freeFlow", 70, 10, 100),
    ("06:00", 2, "A", "heavy", 30, 20, 80),
    ("06:00", 3, "B", "congested", 14, 60, 50),
    ("06:01", 1, "A", "freeFlow", 69, 12, 90),
    ("06:01", 3, "B", "congested", 15, 50, 60),
    ("07:00", 1, "A", "congested", 10, 70, 40),
    ("07:00", 2, "A", "unknown", None, None, 0),
    ("07:00", 3, "B", "heavy", 29, 30, 70),
    ("07:00", 4, None, "heavy", 40, 20, 90),
]


@pytest.fixture(scope="module")
def readings(spark):
    received = dt.datetime(2025, 6, 2, 7, 1)
    rows = []
    for i, (t, seg, road, status, speed, travel, rel) in enumerate(GOLDEN):
        values = {f.name: None for f in LANDED_SCHEMA.fields}
        values.update(
            poll_id=i,
            received_at=received,
            datetime=f"2025-06-02T{t}:00Z",
            id_rva_troncon_fcd_v1_1=seg,
            denomination=road,
            trafficstatus=status,
            averagevehiclespeed=speed,
            traveltime=travel,
            traveltimereliability=rel,
        )
        rows.append(tuple(values[f.name] for f in LANDED_SCHEMA.fields))
    return spark.createDataFrame(rows, LANDED_SCHEMA)


@pytest.fixture(scope="module")
def enriched(readings):
    return enrich.enrich_readings(readings)


def _rounded(rows, digits=6):
    return [tuple(round(v, digits) if isinstance(v, float) else v for v in r) for r in rows]


def test_speed_classes(enriched):
    got = [r[0] for r in enriched.orderBy("poll_id").select("traffic_speed_category").collect()]
    assert got == ["high", "medium", "low", "medium", "low", "low", "high", "low", "medium"]


def test_hour_road_stats(enriched):
    stats = rollups.road_stats(enriched, "hour", as_of=AS_OF)
    rows = stats.orderBy("period", F.col("denomination").asc_nulls_last()).collect()
    got = _rounded([(r.period.hour, r.denomination, *r[2:]) for r in rows])
    assert got == [
        (6, "A", 56.333333, 30.0, 70.0, 22.810816, 14.0, 90.0, 3640.0, 3),
        (6, "B", 14.5, 14.0, 15.0, 0.707107, 55.0, 55.0, 3630.0, 2),
        (7, "A", 10.0, 10.0, 10.0, None, 70.0, 20.0, 60.0, 2),
        (7, "B", 29.0, 29.0, 29.0, None, 30.0, 70.0, 60.0, 1),
        (7, None, 40.0, 40.0, 40.0, None, 20.0, 90.0, 60.0, 1),
    ]


def test_minute_road_stats(enriched):
    stats = rollups.road_stats(enriched, "minute", as_of=AS_OF)
    assert stats.count() == 7
    a6 = stats.where((F.col("denomination") == "A") & (F.minute("period") == 0) & (F.hour("period") == 6)).first()
    assert a6.avg_speed == 50.0 and round(a6.stddev_speed, 6) == 28.284271


def test_resolution_is_checked(enriched):
    with pytest.raises(ValueError):
        rollups.road_stats(enriched, "day")


def test_sliding_status_counts_each_reading_three_times(enriched):
    stats = rollups.sliding_status_stats(enriched)
    assert stats.count() == 18
    assert stats.agg(F.sum("count")).first()[0] == 27


def test_speed_by_status(enriched):
    got = {r.trafficstatus: (r.avg_speed, r["count"]) for r in rollups.speed_by_status(enriched).collect()}
    assert got == {"congested": (13.0, 3), "freeFlow": (69.5, 2), "heavy": (33.0, 3), "unknown": (None, 1)}


def test_daily_evolution_is_unweighted(enriched):
    hourly = rollups.road_stats(enriched, "hour", as_of=AS_OF).withColumns(
        {"segment_id": F.lit(None).cast("int"), "trafficstatus": F.lit(None).cast("string")}
    )
    daily = {r.denomination: r for r in views.daily_evolution(hourly).collect()}
    assert round(daily["A"].avg_speed, 6) == 33.166667 and daily["A"].total_records == 5
    assert daily["B"].avg_speed == 21.75 and daily["B"].total_records == 3


def test_snapshot_and_latest_status(enriched):
    facts = enrich.map_features(enriched)
    snap = snapshot.latest_snapshot(facts)
    assert sorted(r.segment_id for r in snap.collect()) == [1, 2, 3, 4]
    without_8 = facts.where(~((F.col("segment_id") == 3) & (F.hour("timestamp") == 7)))
    assert sorted(r.segment_id for r in snapshot.latest_snapshot(without_8).collect()) == [1, 2, 4]
    latest = {r.segment_id: r for r in views.latest_segment_status(without_8).collect()}
    assert latest[3].averagevehiclespeed == 15 and latest[3].timestamp.minute == 1
    kpi = snapshot.snapshot_kpis(snap).first()
    assert (kpi.segment_count, kpi.road_count, kpi.dominant_status) == (4, 2, "Heavy")


def test_latest_minute_indicators(enriched):
    assert snapshot.closed_segment_count(enriched).first().closed_count == 0
    assert snapshot.congested_percentage(enriched).first().congested_pct == 25.0


def test_history_indicators_and_delta(enriched):
    minute = rollups.road_stats(enriched, "minute", as_of=AS_OF)
    kpi = history.history_kpis(minute).first()
    assert (kpi.mean_speed, kpi.max_speed, kpi.mean_travel_time, kpi.mean_reliability, kpi.row_count) == (
        32.43,
        69.0,
        36.71,
        67.14,
        7,
    )
    delta = history.period_delta(minute).first()
    assert (delta.delta_speed, delta.delta_travel_time, delta.delta_reliability) == (-15.67, 9.0, -15.0)
    assert delta.latest_period.hour == 7 and delta.previous_period.minute == 1
    one_period = history.period_delta(minute.where(F.hour("period") == 7)).first()
    assert all(v is None for v in one_period)


def test_top_congested_segments(enriched):
    minute = rollups.segment_stats(enriched, "minute", as_of=AS_OF)
    rows = views.top_congested_roads(minute).collect()
    assert [(r.segment_id, r.congestion_count) for r in rows] == [(1, 1), (3, 1)]


def test_status_alerts_flag_first_rows_and_changes(enriched):
    minute = rollups.segment_stats(enriched, "minute", as_of=AS_OF)
    alerts = views.status_alerts(minute).orderBy("segment_id", "period").collect()
    assert [r.status_changed for r in alerts] == [True, False, True, True, True, True, False, True, True]


def test_empty_inputs(spark, enriched):
    empty = enriched.limit(0)
    assert snapshot.congested_percentage(empty).first().congested_pct == 0.0
    assert snapshot.dominant_road_category(empty).first().category == "Inconnu"
    assert snapshot.closed_segment_count(empty).first().closed_count == 0
    kpi = snapshot.snapshot_kpis(snapshot.latest_snapshot(enrich.map_features(empty))).first()
    assert (kpi.latest_time, kpi.segment_count, kpi.road_count, kpi.dominant_status) == (None, 0, 0, None)


def test_dominant_status_ties_go_to_smallest(spark):
    import datetime as dt

    from trafficlens.schemas import FACT_SCHEMA

    t = dt.datetime(2025, 6, 2, 7, 0)
    rows = [(i, "A", None, None, None, None, s, 10, 1, t, "low") for i, s in enumerate(["heavy", "freeFlow", "heavy", "freeFlow", None, None, None])]
    snap = spark.createDataFrame(rows, FACT_SCHEMA)
    assert snapshot.snapshot_kpis(snap).first().dominant_status == "Freeflow"
    dist = [(r.trafficstatus, r["count"]) for r in snapshot.status_distribution(snap).collect()]
    assert dist == [("freeFlow", 2), ("heavy", 2)]
