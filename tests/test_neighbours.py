"""Neighbouring segments, spread and jams against plain loops over all pairs."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest

from trafficlens.operators import neighbours
from trafficlens.plans import readings
from trafficlens.schemas import LANDED_SCHEMA

EAST, NORTH = 111195 * math.cos(math.radians(46.2)), 111195


def _place(p):
    return p[0] * EAST, p[1] * NORTH


def _to_edge(p, a, b):
    dx, dy = b[0] - a[0], b[1] - a[1]
    size = dx * dx + dy * dy
    t = max(0, min(1, ((p[0] - a[0]) * dx + (p[1] - a[1]) * dy) / size)) if size else 0
    return math.dist(p, (a[0] + t * dx, a[1] + t * dy))


def _crossing(a, b, c, d):
    def side(o, p, q):
        return (p[0] - o[0]) * (q[1] - o[1]) - (p[1] - o[1]) * (q[0] - o[0])

    return side(a, b, c) * side(a, b, d) < 0 and side(c, d, a) * side(c, d, b) < 0


def direct_pairs(rows, limit):
    shapes = defaultdict(set)
    for r in rows:
        geometry = r.geo_shape and r.geo_shape.geometry
        line = geometry and geometry.coordinates
        if r.id_rva_troncon_fcd_v1_1 is None or not line or geometry.type != "LineString":
            continue
        if all(p and len(p) == 2 and all(v is not None and math.isfinite(v) for v in p) for p in line):
            places = [_place(p) for p in line]
            shapes[r.id_rva_troncon_fcd_v1_1] |= set(zip(places, places[1:] or places, strict=False))
    found = {}
    ids = sorted(shapes)
    for i, one in enumerate(ids):
        for other in ids[i + 1 :]:
            distance = min(
                0 if _crossing(a, b, c, d) else min(_to_edge(a, c, d), _to_edge(b, c, d), _to_edge(c, a, b), _to_edge(d, a, b))
                for a, b in shapes[one]
                for c, d in shapes[other]
            )
            if distance <= limit:
                found[one, other] = distance
    return found


def _made_up(spark):
    """Short, long, crossing, touching and damaged lines made up for the test."""
    rng = random.Random(5)
    rows = []
    for segment in range(60):
        lon, lat = 2 + rng.random() * 0.03, 46.2 + rng.random() * 0.02
        line = [[lon, lat]]
        for _ in range(rng.choice([0, 1, 3])):
            step = rng.choice([0.0005, 0.002, 0.03])
            line.append([line[-1][0] + rng.uniform(-step, step), line[-1][1] + rng.uniform(-step, step)])
        for shape in (line, line[::-1], rng.choice([[], None, [[lon]], [[lon, float("nan")]], [[lon, lat, 1.0]], [None]])):
            kind = "LineString" if segment % 20 else "MultiLineString"
            rows.append((segment if segment != 7 else None, kind, shape))
    values = dict.fromkeys(LANDED_SCHEMA.fieldNames())
    full = []
    for segment, kind, shape in rows:
        values |= {"id_rva_troncon_fcd_v1_1": segment, "geo_shape": ((shape, kind), "Feature")}
        full.append(tuple(values[c] for c in LANDED_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, LANDED_SCHEMA)


@pytest.mark.parametrize("limit", [200.0, 35.0])
def test_pairs_equal_all_distances(spark, odd, limit):
    for df in (_made_up(spark), spark.read.parquet(f"{odd}/traffic_readings.parquet")):
        want = direct_pairs(df.select("id_rva_troncon_fcd_v1_1", "geo_shape").distinct().collect(), limit)
        got = neighbours.neighbouring_segments(df, limit).collect()
        assert {(r.segment_id, r.neighbour_id) for r in got} == set(want) and len(got) == len(want)
        assert all(abs(r.distance_m - want[r.segment_id, r.neighbour_id]) <= 0.5001 for r in got)


STATUS = "segment_id int, timestamp timestamp, trafficstatus string"
PAIRS = "segment_id int, neighbour_id int, distance_m int"


@pytest.fixture(scope="module")
def statuses():
    rng = random.Random(11)
    start = dt.datetime(2025, 3, 1, 6)
    names = ["congested", "Congestionné", "freeFlow", "heavy", "unknown", None]
    return [
        (rng.choice([*range(12), None]), start + dt.timedelta(minutes=5 * rng.randrange(50)), rng.choice(names))
        for _ in range(900)
    ]


CHAIN = [(i, i + 1, 5) for i in range(11)] + [(0, 9, 1)]


def _known(statuses):
    return [(s, t, n.startswith(("con", "Con"))) for s, t, n in statuses if s is not None and n not in (None, "unknown")]


def test_spread_equals_direct_count(spark, statuses):
    at = defaultdict(dict)
    for segment, when, congested in _known(statuses):
        at[segment][when] = at[segment].get(when, False) or congested
    onsets = defaultdict(list)
    for segment, states in at.items():
        before = False
        for when in sorted(states):
            if states[when] and not before:
                onsets[segment].append(when)
            before = states[when]
    want = set()
    for a, b in [(a, b) for a, b, _ in CHAIN] + [(b, a) for a, b, _ in CHAIN]:
        followed = sum(any(t < o <= t + dt.timedelta(minutes=30) for o in onsets[b]) for t in onsets[a])
        if onsets[a]:
            want.add((a, b, len(onsets[a]), followed))
    found = neighbours.congestion_onsets(spark.createDataFrame(statuses, STATUS))
    got = neighbours.congestion_spread(found, spark.createDataFrame(CHAIN, PAIRS)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_jams_equal_direct_search(spark, statuses):
    counts = defaultdict(list)
    for segment, when, congested in _known(statuses):
        counts[when.replace(minute=0), segment].append(congested)
    busy = defaultdict(set)
    for (hour, segment), flags in counts.items():
        if sum(flags) * 2 >= len(flags):
            busy[hour].add(segment)
    want = set()
    for hour, segments in busy.items():
        left = set(segments)
        while left:
            group, edge = set(), [left.pop()]
            while edge:
                now = edge.pop()
                group.add(now)
                near = {b if a == now else a for a, b, _ in CHAIN if now in (a, b)}
                edge += near & left
                left -= near
            if len(group) > 1:
                want.add((hour, min(group), tuple(sorted(group))))
    got = neighbours.traffic_jams(spark.createDataFrame(statuses, STATUS), spark.createDataFrame(CHAIN, PAIRS)).collect()
    assert {(r.hour, r.jam_id, tuple(r.segment_ids)) for r in got} == want and len(got) == len(want)


def test_jobs_on_stored_readings(spark, odd):
    pairs = {(r.segment_id, r.neighbour_id) for r in readings.neighbouring_segments(spark, odd).collect()}
    spread = readings.congestion_spread(spark, odd).collect()
    assert all((min(r[:2]), max(r[:2])) in pairs and 0 <= r.followed <= r.onsets for r in spread)
    assert all(len(r.segment_ids) > 1 for r in readings.traffic_jams(spark, odd).collect())
