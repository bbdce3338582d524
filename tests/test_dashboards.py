"""Dashboard tiles against values computed straight from the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from trafficlens.plans import current, dashboards, stats
from trafficlens.session import work_dir


def _panels(df) -> dict[str, dict]:
    found: dict[str, dict] = {}
    for r in df.collect():
        found.setdefault(r.panel, {})[r.item] = r.value if r.text is None else r.text
    return found


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_history_page_follows_its_filters(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    rows = spark.read.parquet(f"{tables_dir}/archived_stats.parquet").where("resolution = 'minute'")
    road, status = rows.where("denomination is not null and trafficstatus is not null").select(
        "denomination", "trafficstatus"
    ).orderBy("denomination", "trafficstatus").first()
    shown = rows.where((F.col("denomination") == road) & (F.col("trafficstatus") == status))

    folder = work_dir(spark, "page-csv")
    got = _panels(dashboards.history_dashboard(spark, tables_dir, road=road, status=status, csv_dir=folder))
    assert got["csv_export"]["rows"] == shown.count()
    assert got["kpis"]["row_count"] == rows.count()
    assert set(got["roads"]) == {r[0] for r in rows.select("denomination").distinct().collect()} - {None}
    assert set(got["statuses"]) == {r[0] for r in rows.select("trafficstatus").distinct().collect()} - {None}
    series = shown.groupBy("period").agg(F.avg("avg_speed")).collect()
    assert len(got["chart_speed"]) == len(got["chart_travel_time"]) == len(series)
    want = sorted(speed for _, speed in series if speed is not None)
    assert sorted(v for v in got["chart_speed"].values() if v is not None) == pytest.approx(want)


def test_home_and_map_pages(spark, sf001):
    home = _panels(dashboards.home_dashboard(spark, sf001))
    kpis = current.snapshot_kpis(spark, sf001).first()
    assert home["snapshot"]["segment_count"] == kpis.segment_count
    assert home["snapshot"]["dominant_status"] == kpis.dominant_status
    assert home["status_distribution"] == {
        r.trafficstatus: r["count"] for r in current.status_distribution(spark, sf001).collect()
    }
    shown = _panels(dashboards.map_dashboard(spark, sf001))
    assert shown["summary"]["row_count"] == current.map_summary(spark, sf001).first().row_count
    assert shown["paths"]["drawable"] == current.map_polylines(spark, sf001).count()
    assert sum(shown["colors"].values()) == current.map_labels(spark, sf001).count()


def test_history_feed_is_the_page_feed_without_filters(spark, sf001):
    feed = dashboards.history_page(spark, sf001)["feed"]
    assert feed.exceptAll(stats.history_feed(spark, sf001)).count() == 0
