"""Every job with a plain-SQL statement of its result matches DuckDB on the
standard tables and on the small set with nulls and repeats."""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from trafficlens.plans import readings, reference_sql, stats

AS_OF = "2025-04-07T00:00:00Z"


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize(
    "road", ["Voie Express du Levant", "Pont du Bocage", "No such road", " Voie Express du Levant"]
)
def test_road_queries_match_sql(spark, request, tables, road):
    tables_dir = request.getfixturevalue(tables)
    con = duck(tables_dir)
    start, end = "2025-02-20T00:00:00Z", "2025-03-01T12:00:00Z"
    got = rows_of_spark(stats.road_history_range(spark, tables_dir, road=road, start=start, end=end))
    sql = reference_sql.with_params(
        reference_sql.ROAD_HISTORY_RANGE, road=road, start=start, end=end, resolution="minute"
    )
    assert_same_rows(got, rows_of_duck(con, sql), ordered_by=0)
    got = rows_of_spark(stats.road_period_bounds(spark, tables_dir, road=road, resolution="hourly"))
    sql = reference_sql.with_params(reference_sql.ROAD_PERIOD_BOUNDS, road=road, resolution="hour")
    assert_same_rows(got, rows_of_duck(con, sql))


def test_road_range_bounds_are_inclusive(spark, sf001):
    first = stats.road_period_bounds(spark, sf001, road="Voie Express du Levant").first()
    rows = stats.road_history_range(
        spark, sf001, road="Voie Express du Levant", start=first.first_period, end=first.last_period
    ).collect()
    assert rows[0].period == first.first_period and rows[-1].period == first.last_period
