"""Saved responses, landed lines, landing zone, CSV export and stored tables,
on rows built here (odd ones included) and on the odd table set."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from trafficlens.operators import enrich
from trafficlens.plans import warehouse
from trafficlens.plans.tables import table_path
from trafficlens.session import work_dir
from trafficlens.sources import export, tables

READING = (
    '{"averagevehiclespeed": 45, "datetime": "2025-03-12T08:00:00+01:00", "denomination": "Route des \\u00c9coles",'
    ' "id_rva_troncon_fcd_v1_1": 1001, "trafficstatus": "freeFlow", "extra": 1}'
)


@pytest.fixture(scope="module")
def saved_responses(spark):
    # Bodies below are made up for the test, including the broken ones.
    requested = dt.datetime(2025, 3, 12, 7, 0, 1, 234000)
    bodies = [
        (1, 200, '{"total_count": 2, "results": [' + READING + ', {"averagevehiclespeed": "7"}]}'),
        (2, 200, '{\n  "total_count": 1,\n  "results": [\n    {"averagevehiclespeed": 7.5, "denomination": "B"}\n  ]\n}'),
        (3, 429, '{"error_code": "TooManyRequests", "message": "slow down"}'),
        (4, 200, '{"total_count": 0, "results": []}'),
        (5, 200, '{"total_count": 0, "results": null}'),
        (6, 200, '{"total_count": 3, "results": [{"a": 1}'),
        (7, None, None),
        (8, 200, '{"total_count": "x", "results": [5, null]}'),
    ]
    return spark.createDataFrame(
        [(pid, requested + dt.timedelta(minutes=pid), status, body) for pid, status, body in bodies],
        "poll_id bigint, requested_at timestamp, http_status int, body string",
    )


def test_csv_export_round_trip_keeps_text(spark):
    # A road name with a quote, a comma, a line break and outer spaces.
    rows = [
        (dt.datetime(2025, 3, 1, 8, 0), 1, ' Rue "du", Port \n', "heavy", 1.5, None, 3.25, 4),
        (dt.datetime(2025, 3, 1, 8, 1), None, None, "", 2.0, 1e-4, None, 1),
    ]
    schema = (
        "period timestamp, segment_id int, denomination string, trafficstatus string, avg_speed double, "
        "avg_travel_time double, avg_reliability double, count bigint"
    )
    df = spark.createDataFrame(rows, schema)
    path = work_dir(spark, "csv-test")
    export.write_csv(df, path)
    text = "".join(open(os.path.join(path, f), encoding="utf-8").read() for f in sorted(os.listdir(path)) if f.endswith(".csv"))
    assert "2025-03-01 08:00:00" in text and '"" Rue ""du"", Port' not in text
    back = sorted(export.read_csv(spark, path, df.schema).collect(), key=lambda r: r.period)
    assert [tuple(r) for r in back] == [tuple(r) for r in sorted(df.collect(), key=lambda r: r.period)]


def test_append_and_truncate_keep_definition(spark, odd):
    stored = work_dir(spark, "stored")
    facts = spark.read.parquet(table_path(odd, "warehouse_facts"))
    facts.write.parquet(stored)
    before = spark.read.parquet(stored).count()
    new = enrich.map_features(enrich.enrich_readings(spark.read.parquet(table_path(odd, "traffic_readings"))))
    assert tables.append_table(spark, new.limit(0), stored, mode="overwrite") is False
    assert spark.read.parquet(stored).count() == before
    tables.append_table(spark, new, stored)
    assert spark.read.parquet(stored).count() == before + new.count()
    tables.truncate_reload(spark, new.limit(0), stored)
    assert spark.read.parquet(stored).count() == 0
    assert spark.read.parquet(stored).schema == facts.schema


def test_refresh_warehouse_counts_and_views(spark, sf001):
    root = work_dir(spark, "warehouse-test")
    counts = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, sf001, "2025-04-07T00:00:00Z", root).collect()}
    con = duckdb.connect()
    total = con.execute(f"SELECT count(*) FROM '{table_path(sf001, 'traffic_readings')}'").fetchone()[0]
    assert counts["facts"] + counts["rejects"] == total
    again = {r.table_name: r.row_count for r in warehouse.refresh_warehouse(spark, sf001, "2025-04-07T00:00:00Z", root).collect()}
    assert again == counts
    for view in warehouse.VIEW_NAMES:
        assert spark.table(view).columns
    assert spark.table("top_congested_roads").count() == 10


def test_history_export_round_trip_on_odd_tables(spark, odd):
    from trafficlens.plans import stats

    exported = warehouse.export_history_csv(spark, odd)
    feed = stats.history_feed(spark, odd)
    assert exported.exceptAll(feed).count() == 0 and feed.exceptAll(exported).count() == 0
