"""Physical plans: filters reach the scan, columns are pruned, nothing runs
in Python, and no window holds a whole segment."""

from __future__ import annotations

import pytest

from trafficlens.plans import current, dashboards, readings, stats


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = {
    "segment_stats_minute": lambda s, d: readings.segment_stats_minute(s, d, as_of="2025-04-07T00:00:00Z"),
    "status_alerts": stats.status_alerts,
    "latest_segment_status": current.latest_segment_status,
    "map_polylines": current.map_polylines,
    "speed_box_stats": stats.speed_box_stats,
    "history_dashboard": dashboards.history_dashboard,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf001, name):
    plan = _plan(JOBS[name](spark, sf001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan


def test_resolution_filter_reaches_the_scan(spark, sf001):
    plan = _plan(stats.history_feed(spark, sf001, "hour"))
    assert "PushedFilters: [IsNotNull(resolution), EqualTo(resolution,hour)]" in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(stats.top_congested_roads(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "avg_travel_time" not in scan and "avg_speed" in scan


def test_alert_windows_are_partitioned_by_bucket(spark, sf001):
    plan = _plan(stats.status_alerts(spark, sf001))
    assert "_bucket" in plan
    assert "Window [lag(trafficstatus" in plan


def test_latest_status_is_an_aggregate_not_a_window(spark, sf001):
    plan = _plan(current.latest_segment_status(spark, sf001))
    assert "Window [" not in plan and "WindowGroupLimit" not in plan
    assert "partial_min" in plan


def test_top_k_is_planned_as_take_ordered(spark, sf001):
    plan = _plan(stats.top_congested_roads(spark, sf001))
    assert "TakeOrderedAndProject" in plan
