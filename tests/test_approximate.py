"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import pytest

from tests.compare import duck
from trafficlens.plans import readings, reference_sql


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_speed_quartiles_land_on_allowed_ranks(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    con = duck(tables_dir)
    values = {}
    rows = con.execute(
        f"SELECT trafficstatus, averagevehiclespeed FROM ({reference_sql.with_as_of(reference_sql.ENRICHED_READINGS, '2025-04-07T00:00:00Z')}) "
        "WHERE averagevehiclespeed IS NOT NULL"
    ).fetchall()
    for status, speed in rows:
        values.setdefault(status, []).append(speed)
    got = readings.approx_speed_quantiles(spark, tables_dir).collect()
    assert {r.trafficstatus for r in got} == set(values)
    for r in got:
        sorted_values = sorted(values[r.trafficstatus])
        n = len(sorted_values)
        assert r.n == n and r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            ranks = [i + 1 for i, x in enumerate(sorted_values) if x == v]
            assert ranks, (r.trafficstatus, q, v)
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_active_segments_within_tolerance(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    con = duck(tables_dir)
    exact = {
        (d, road): (segments, n)
        for d, road, segments, n in con.execute(
            reference_sql.with_as_of(reference_sql.ACTIVE_SEGMENTS_EXACT, "2025-04-07T00:00:00Z")
        ).fetchall()
    }
    got = {(r.day, r.denomination): (r.active_segments, r.readings) for r in readings.approx_active_segments(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, (estimate, n) in got.items():
        true_segments, true_n = exact[key]
        assert n == true_n
        allowed = 1 if true_segments < 20 else 0.05 * true_segments
        assert abs(estimate - true_segments) <= allowed
        assert true_segments == 0 or estimate > 0
