"""Filters, previews and SQL over the stored tables against DuckDB."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from trafficlens.plans import current, readings, stats, warehouse
from trafficlens.plans.tables import TRAFFIC_READINGS, WAREHOUSE_FACTS, read_table
from trafficlens.session import work_dir
from trafficlens.sources.tables import warehouse_query

NEWEST = 'SELECT * FROM warehouse_facts WHERE "timestamp" = (SELECT max("timestamp") FROM warehouse_facts)'


def test_snapshot_of_one_status(spark, sf001):
    con = duck(sf001)
    statuses = [r[0] for r in con.execute(f"SELECT DISTINCT trafficstatus FROM ({NEWEST}) WHERE trafficstatus IS NOT NULL").fetchall()]
    assert statuses
    for status in [*statuses, "none of these"]:
        chosen = f"SELECT * FROM ({NEWEST}) WHERE trafficstatus = '{status}'"
        assert_same_rows(rows_of_spark(current.filter_snapshot(spark, sf001, status)), rows_of_duck(con, chosen))
        summary = f'SELECT max("timestamp"), count(*) FROM ({chosen})'
        assert_same_rows(rows_of_spark(current.map_summary(spark, sf001, status)), rows_of_duck(con, summary))


def test_statuses_of_the_snapshot(spark, sf001):
    want = f"SELECT DISTINCT trafficstatus FROM ({NEWEST}) WHERE trafficstatus IS NOT NULL ORDER BY 1"
    got = rows_of_spark(stats.distinct_statuses(spark, sf001, source="snapshot"))
    assert got == rows_of_duck(duck(sf001), want)
    with pytest.raises(ValueError):
        stats.distinct_statuses(spark, sf001, source="feed")


def test_ignored_status_filters_nothing(spark, sf001):
    road = stats.distinct_roads(spark, sf001).first()[0]
    all_of_road = stats.filter_history(spark, sf001, road=road)
    ignored = stats.filter_history(spark, sf001, road=road, status="congested", ignore_status=True)
    only = stats.filter_history(spark, sf001, road=road, status="congested")
    assert ignored.exceptAll(all_of_road).count() == 0 and ignored.count() == all_of_road.count()
    assert {r.trafficstatus for r in only.collect()} <= {"congested"}
    assert only.count() < ignored.count()


def test_previews_are_stored_readings(spark, sf001):
    table = read_table(spark, sf001, TRAFFIC_READINGS)
    assert readings.preview_readings(spark, sf001).exceptAll(table).count() == 0
    timed = readings.preview_timed_readings(spark, sf001)
    assert timed.drop("timestamp").exceptAll(table).count() == 0
    assert (readings.preview_readings(spark, sf001, 3).count(), timed.count()) == (3, 10)
    parsed = {(r.poll_id, r.segment_id, r.datetime): r.timestamp for r in readings.parse_event_time(spark, sf001).collect()}
    for r in timed.collect():
        assert r.timestamp == parsed[r.poll_id, r.id_rva_troncon_fcd_v1_1, r.datetime]


def test_query_of_the_warehouse(spark, sf001):
    sql = "SELECT trafficstatus, count(*) AS n, max(averagevehiclespeed) AS top FROM warehouse_facts GROUP BY trafficstatus"
    got = warehouse_query(spark, sql, {WAREHOUSE_FACTS: read_table(spark, sf001, WAREHOUSE_FACTS)})
    assert_same_rows(rows_of_spark(got), rows_of_duck(duck(sf001), sql))
    assert warehouse.warehouse_query(spark, sf001).count() > 0


def test_usable_readings_become_facts_beside_the_quarantine(spark, odd):
    root = work_dir(spark, "quarantine")
    readings.quarantine_invalid_readings(spark, odd, root)
    facts, want = spark.read.parquet(f"{root}/facts"), readings.map_features(spark, odd)
    assert facts.exceptAll(want).count() == 0 and want.exceptAll(facts).count() == 0
