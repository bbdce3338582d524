"""The skew-safe operators equal their direct formulations on random rows,
including one huge NULL group spread over many time buckets, empty buckets in
between, NULL values and repeated rows."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from trafficlens.operators import rollups
from trafficlens.operators.ordering import bucketed_lag
from trafficlens.operators.quantiles import box_stats


def _random_stats_rows(seed: int, n: int):
    rng = random.Random(seed)
    start = dt.datetime(2025, 3, 1)
    rows = []
    for _ in range(n):
        segment = None if rng.random() < 0.4 else rng.randint(1, 6)
        # Hours 0-2 and 6-9 only, so some buckets are empty.
        hour = rng.choice([0, 1, 2, 6, 7, 8, 9])
        period = start + dt.timedelta(hours=hour, minutes=rng.randint(0, 3))
        status = rng.choice(["freeFlow", "heavy", "congested", None, "Freeflow"])
        road = rng.choice(["A", "B", None, " A"])
        speed = None if rng.random() < 0.1 else round(rng.uniform(-1, 130), rng.choice([0, 1, 3]))
        rows.append((segment, road, period, status, speed))
    rows += rows[: n // 20]
    return rows


SCHEMA = "segment_id int, denomination string, period timestamp, trafficstatus string, avg_speed double"


def test_bucketed_lag_equals_plain_lag(spark):
    for seed in range(3):
        df = spark.createDataFrame(_random_stats_rows(seed, 600), SCHEMA)
        got = bucketed_lag(df, "segment_id", "period", ("trafficstatus", "denomination"), "trafficstatus", "prev")
        order = [
            F.col("period"),
            F.col("trafficstatus").asc_nulls_last(),
            F.col("denomination").asc_nulls_last(),
        ]
        want = df.withColumn("prev", F.lag("trafficstatus").over(Window.partitionBy("segment_id").orderBy(*order)))
        cols = ["segment_id", "denomination", "period", "trafficstatus", "prev"]
        assert got.select(cols).exceptAll(want.select(cols)).count() == 0
        assert want.select(cols).exceptAll(got.select(cols)).count() == 0


def _box(values: list[float]):
    v = np.sort(np.array(values))
    q1, med, q3 = (float(np.percentile(v, p, method="linear")) for p in (25, 50, 75))
    iqr = q3 - q1
    low = float(v[v >= q1 - 1.5 * iqr].min())
    high = float(v[v <= q3 + 1.5 * iqr].max())
    outliers = int(((v < low) | (v > high)).sum())
    return len(v), q1, med, q3, low, high, outliers


def test_box_stats_equal_numpy(spark):
    for seed in range(3):
        rows = _random_stats_rows(seed, 800)
        rng = random.Random(seed)
        # A few extreme values so there are outliers on both sides.
        rows += [(1, "A", dt.datetime(2025, 3, 1), "heavy", rng.choice([-500.0, 900.0])) for _ in range(5)]
        df = spark.createDataFrame(rows, SCHEMA)
        got = {r.trafficstatus: tuple(r)[1:] for r in box_stats(df, "trafficstatus", "avg_speed").collect()}
        groups: dict = {}
        for _, _, _, status, speed in rows:
            if speed is not None:
                groups.setdefault(status, []).append(speed)
        assert set(got) == set(groups)
        for status, values in groups.items():
            want = _box(values)
            assert got[status][0] == want[0]
            assert all(abs(a - b) < 1e-9 for a, b in zip(got[status][1:6], want[1:6])), (status, got[status], want)
            assert got[status][6] == want[6]


def _plan(df) -> str:
    """The physical plan, last step first."""
    return df._jdf.queryExecution().executedPlan().toString()


def _timed_readings(spark):
    """Made-up readings around midnight and with equal and missing keys."""
    rows = [
        ("2025-03-12T23:58:30", 1, "heavy", "A", 10, 5, 50),
        ("2025-03-12T23:59:59.999999", 1, "heavy", "A", 30, None, 70),
        ("2025-03-13T00:00:00", 1, "heavy", "A", 20, 7, None),
        ("2025-03-13T00:03:10", None, None, None, None, 9, 10),
        ("2025-03-13T00:03:10", None, None, None, None, 9, 10),
        ("1969-12-31T23:59:30", 2, "heavy", "B", 40, 1, 1),
    ]
    names = "at string, segment_id int, trafficstatus string, denomination string, averagevehiclespeed int, traveltime int, traveltimereliability int"
    return spark.createDataFrame(rows, names).withColumn("timestamp", F.to_timestamp("at"))


def test_sliding_stats_shuffle_readings_before_repeating_them(spark):
    plan = _plan(rollups.sliding_segment_stats(_timed_readings(spark), as_of="2025-04-07T00:00:00Z"))
    assert plan.count("Exchange") == 1
    assert "Expand" not in plan and "start#" not in plan[plan.index("Exchange") :]


def test_stats_by_day_are_grouped_where_the_readings_were_dealt(spark):
    readings, as_of = _timed_readings(spark), "2025-04-07T00:00:00Z"
    for length, slide in (("1 minute", "1 minute"), ("1 hour", "1 hour"), ("5 minutes", "1 minute"), ("7 minutes", "3 minutes")):
        by_day = rollups.segment_stats_by_day(readings, length, slide, as_of)
        assert _plan(by_day).count("Exchange") == 1
        assert by_day.where("date <> CAST(period AS date)").isEmpty()
        want = rollups.windowed_stats(readings, length, slide, as_of=as_of)
        got = by_day.drop("date")
        assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
