"""Plain SQL statements of what the jobs compute, written for DuckDB over the
stored tables registered as views under their names.

They restate each job's result independently of Spark and serve as the
expected answers in the test suite. ``READING_AS_OF`` marks where the pinned
processing instant goes; :func:`with_as_of` fills it in.
"""

from __future__ import annotations

READING_AS_OF = "{as_of}"

# Readings with their parsed event time (NULL when the text is not ISO-8601).
PARSED_READINGS = r"""
SELECT r.*, r.id_rva_troncon_fcd_v1_1 AS segment_id,
  CASE WHEN regexp_full_match(r.datetime, '\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:\d{2})?')
  THEN try_cast(
    substr(r.datetime, 1, 10) || 'T' || substr(r.datetime, 12, 5)
    || coalesce(nullif(regexp_extract(substr(r.datetime, 17), '^(:\d{2}(\.\d+)?)', 0), ''), ':00')
    || coalesce(nullif(regexp_extract(substr(r.datetime, 17), '(Z|[+-]\d{2}:\d{2})$', 0), ''), 'Z')
    AS TIMESTAMPTZ)
  END AS ts
FROM traffic_readings r
"""

# Readings with an event time, their UTC minute and latency in whole seconds.
ENRICHED_READINGS = f"""
SELECT p.*, p.ts AS "timestamp",
  to_timestamp((epoch_us(p.ts) // 60000000) * 60) AS period,
  to_timestamp((epoch_us(p.ts) // 3600000000) * 3600) AS hour_period,
  CAST((epoch_us(TIMESTAMPTZ '{READING_AS_OF}') // 1000000) - (epoch_us(p.ts) // 1000000) AS DOUBLE) AS latency
FROM ({PARSED_READINGS}) p WHERE p.ts IS NOT NULL
"""

_MEASURES = """
  avg(averagevehiclespeed) AS avg_speed, CAST(min(averagevehiclespeed) AS DOUBLE) AS min_speed,
  CAST(max(averagevehiclespeed) AS DOUBLE) AS max_speed, stddev_samp(averagevehiclespeed) AS stddev_speed,
  avg(traveltime) AS avg_travel_time, avg(traveltimereliability) AS avg_reliability,
  avg(latency) AS avg_latency_sec, count(*) AS count
"""

PARSE_EVENT_TIME = f"SELECT poll_id, segment_id, datetime, ts AS \"timestamp\" FROM ({PARSED_READINGS})"

MINUTE_PERIOD = f"""
SELECT poll_id, segment_id, "timestamp", period FROM ({ENRICHED_READINGS})
"""

SPEED_CATEGORY = """
SELECT poll_id, id_rva_troncon_fcd_v1_1 AS segment_id, averagevehiclespeed,
  CASE WHEN averagevehiclespeed IS NULL THEN 'high' WHEN averagevehiclespeed < 30 THEN 'low'
       WHEN averagevehiclespeed < 70 THEN 'medium' ELSE 'high' END AS traffic_speed_category
FROM traffic_readings
"""

QUARANTINE_INVALID_READINGS = f"""
SELECT poll_id, received_at, segment_id, datetime,
  CASE WHEN datetime IS NULL THEN 'missing_time' ELSE 'bad_time' END AS reason
FROM ({PARSED_READINGS}) WHERE ts IS NULL
"""

DEDUPE_REPLAYED_READINGS = "SELECT DISTINCT * FROM traffic_readings"

INGEST_LATENCY = f"""
SELECT period, denomination, avg(latency) AS avg_latency_sec
FROM ({ENRICHED_READINGS}) GROUP BY period, denomination
"""

ROAD_STATS_MINUTE = f"""
SELECT period, denomination, {_MEASURES} FROM ({ENRICHED_READINGS}) GROUP BY period, denomination
"""

ROAD_STATS_HOUR = f"""
SELECT hour_period AS period, denomination, {_MEASURES} FROM ({ENRICHED_READINGS}) GROUP BY hour_period, denomination
"""

SEGMENT_STATS_MINUTE = f"""
SELECT period, segment_id, trafficstatus, denomination, {_MEASURES}
FROM ({ENRICHED_READINGS}) GROUP BY period, segment_id, trafficstatus, denomination
"""

SEGMENT_STATS_HOUR = f"""
SELECT hour_period AS period, segment_id, trafficstatus, denomination, {_MEASURES}
FROM ({ENRICHED_READINGS}) GROUP BY hour_period, segment_id, trafficstatus, denomination
"""

SLIDING_STATUS_STATS = f"""
SELECT to_timestamp(w.start_s) AS period, e.trafficstatus, avg(e.averagevehiclespeed) AS avg_speed, count(*) AS count
FROM ({ENRICHED_READINGS}) e,
  (SELECT unnest([0, 1, 2]) AS k) ks,
  LATERAL (SELECT ((epoch_us(e.ts) // 600000000) - ks.k) * 600 AS start_s) w
GROUP BY w.start_s, e.trafficstatus
"""

SLIDING_SEGMENT_STATS = f"""
SELECT to_timestamp(w.start_s) AS period, e.segment_id, e.trafficstatus, e.denomination,
  avg(averagevehiclespeed) AS avg_speed, CAST(min(averagevehiclespeed) AS DOUBLE) AS min_speed,
  CAST(max(averagevehiclespeed) AS DOUBLE) AS max_speed, stddev_samp(averagevehiclespeed) AS stddev_speed,
  avg(traveltime) AS avg_travel_time, avg(traveltimereliability) AS avg_reliability,
  avg(latency) AS avg_latency_sec, count(*) AS count
FROM ({ENRICHED_READINGS}) e,
  (SELECT unnest([0, 1, 2, 3, 4]) AS k) ks,
  LATERAL (SELECT ((epoch_us(e.ts) // 60000000) - ks.k) * 60 AS start_s) w
GROUP BY w.start_s, e.segment_id, e.trafficstatus, e.denomination
"""

SPEED_BY_STATUS = f"""
SELECT trafficstatus, avg(averagevehiclespeed) AS avg_speed, count(*) AS count
FROM ({ENRICHED_READINGS}) GROUP BY trafficstatus
"""

_LATEST_MINUTE = f"""
SELECT * FROM ({ENRICHED_READINGS}) WHERE period = (SELECT max(period) FROM ({ENRICHED_READINGS}))
"""

CLOSED_SEGMENT_COUNT = f"""
SELECT max(period) AS latest_period,
  count(*) FILTER (WHERE lower(trafficstatus) IN ('closed', 'fermé')) AS closed_count
FROM ({_LATEST_MINUTE})
"""

CONGESTED_PERCENTAGE = f"""
SELECT max(period) AS latest_period,
  coalesce(CAST(count(*) FILTER (WHERE lower(trafficstatus) IN ('congested', 'congestionné')) AS DOUBLE)
           / nullif(count(*), 0) * 100.0, 0.0) AS congested_pct
FROM ({_LATEST_MINUTE})
"""

DOMINANT_ROAD_CATEGORY = f"""
WITH l AS ({_LATEST_MINUTE}),
c AS (SELECT hierarchie AS category, count(*) AS n FROM l GROUP BY hierarchie),
best AS (SELECT category FROM c ORDER BY n DESC, category ASC NULLS LAST LIMIT 1)
SELECT (SELECT max(period) FROM l) AS latest_period,
  CASE WHEN (SELECT count(*) FROM c) = 0 THEN 'Inconnu' ELSE (SELECT category FROM best) END AS category
"""

SPEED_QUARTILE_RANKS = f"""
SELECT trafficstatus, count(*) AS n,
  quantile_disc(averagevehiclespeed, 0.25) AS p25, quantile_disc(averagevehiclespeed, 0.5) AS p50,
  quantile_disc(averagevehiclespeed, 0.75) AS p75
FROM ({ENRICHED_READINGS}) WHERE averagevehiclespeed IS NOT NULL GROUP BY trafficstatus
"""

SEGMENT_SPEED_PROFILE = f"""
SELECT segment_id, CAST((epoch_us(ts) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day, count(*) AS n,
  quantile_cont(averagevehiclespeed, 0.25) AS q1, quantile_cont(averagevehiclespeed, 0.5) AS median,
  quantile_cont(averagevehiclespeed, 0.75) AS q3
FROM ({ENRICHED_READINGS}) WHERE averagevehiclespeed IS NOT NULL GROUP BY ALL
"""

SEGMENT_SPEED_ANOMALIES = f"""
WITH e AS (SELECT *, CAST((epoch_us(ts) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day
           FROM ({ENRICHED_READINGS}) WHERE averagevehiclespeed IS NOT NULL AND segment_id IS NOT NULL),
p AS (SELECT segment_id, hour_of_day, quantile_cont(averagevehiclespeed, 0.5) AS usual_speed,
        quantile_cont(averagevehiclespeed, 0.25)
          - 1.5 * (quantile_cont(averagevehiclespeed, 0.75) - quantile_cont(averagevehiclespeed, 0.25)) AS lower_fence
      FROM e GROUP BY segment_id, hour_of_day)
SELECT e.poll_id, e.segment_id, e.denomination, e."timestamp", e.hour_of_day, e.averagevehiclespeed,
  p.usual_speed, p.lower_fence
FROM e JOIN p ON e.segment_id = p.segment_id AND e.hour_of_day = p.hour_of_day
WHERE e.averagevehiclespeed < p.lower_fence
"""

TRAVEL_TIME_RELIABILITY_INDEX = f"""
SELECT segment_id, CAST((epoch_us(ts) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day, count(*) AS n,
  quantile_cont(traveltime, 0.5) AS median_travel_time, quantile_cont(traveltime, 0.95) AS p95_travel_time,
  CASE WHEN quantile_cont(traveltime, 0.5) <> 0
       THEN quantile_cont(traveltime, 0.95) / quantile_cont(traveltime, 0.5) END AS reliability_index
FROM ({ENRICHED_READINGS}) WHERE traveltime IS NOT NULL GROUP BY ALL
"""

ACTIVE_SEGMENTS_EXACT = f"""
SELECT CAST(to_timestamp((epoch_us(ts) // 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, denomination,
  count(DISTINCT segment_id) AS active_segments, count(*) AS readings
FROM ({ENRICHED_READINGS}) GROUP BY ALL
"""

_MINUTE_STATS = "SELECT * EXCLUDE (resolution) FROM archived_stats WHERE resolution = 'minute'"
_HOUR_STATS = "SELECT * EXCLUDE (resolution) FROM archived_stats WHERE resolution = 'hour'"

STATUS_ALERTS = f"""
SELECT segment_id, denomination, period, trafficstatus,
  lag(trafficstatus) OVER w AS previous_status,
  (lag(trafficstatus) OVER w) IS DISTINCT FROM trafficstatus AS status_changed
FROM ({_MINUTE_STATS})
WINDOW w AS (PARTITION BY segment_id ORDER BY period, trafficstatus ASC NULLS LAST, denomination ASC NULLS LAST)
"""

STATUS_TIMELINE = f"""
WITH a AS ({STATUS_ALERTS}),
r AS (SELECT *, sum(CASE WHEN status_changed THEN 1 ELSE 0 END) OVER (
        PARTITION BY segment_id ORDER BY period, trafficstatus ASC NULLS LAST, denomination ASC NULLS LAST
        RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
      FROM a),
g AS (SELECT segment_id, run, max(trafficstatus) AS trafficstatus, min(period) AS started_at,
             max(period) AS last_seen_at, count(*) AS minute_rows
      FROM r GROUP BY segment_id, run)
SELECT g.segment_id, g.trafficstatus, g.started_at, n.started_at AS ended_at, g.last_seen_at, g.minute_rows
FROM g LEFT JOIN g n ON g.segment_id IS NOT DISTINCT FROM n.segment_id AND n.run = g.run + 1
"""

CONGESTION_EPISODES = f"""
WITH c AS (SELECT segment_id, period, min(avg_speed) AS worst, epoch_us(period) // 60000000 AS idx
           FROM ({_MINUTE_STATS}) WHERE segment_id IS NOT NULL AND avg_speed < 15 GROUP BY segment_id, period),
i AS (SELECT *, idx - row_number() OVER (PARTITION BY segment_id ORDER BY idx) AS island FROM c)
SELECT segment_id, min(period) AS started_at, max(period) AS ended_at, count(*) AS minutes, min(worst) AS worst_speed
FROM i GROUP BY segment_id, island
"""

ROAD_CONGESTION_HEATMAP = f"""
SELECT denomination, CAST(((epoch_us(period) // 86400000000 + 3) % 7) + 1 AS INTEGER) AS weekday,
  CAST((epoch_us(period) % 86400000000) // 3600000000 AS INTEGER) AS hour_of_day, count(*) AS minutes,
  CAST(count(*) FILTER (WHERE avg_speed < 15) AS DOUBLE) / count(*) AS congested_share
FROM ({_MINUTE_STATS}) GROUP BY ALL
"""

TOP_CONGESTED_ROADS = f"""
SELECT segment_id, denomination, count(*) AS congestion_count
FROM ({_MINUTE_STATS}) WHERE avg_speed < 15
GROUP BY segment_id, denomination
ORDER BY congestion_count DESC, segment_id ASC NULLS LAST, denomination ASC NULLS LAST LIMIT 10
"""

TRAVEL_TIME_TRENDS = f"SELECT period, segment_id, denomination, avg_travel_time FROM ({_MINUTE_STATS}) ORDER BY period"

HISTORY_FEED = f"""
SELECT period, segment_id, denomination, trafficstatus, avg_speed, avg_travel_time, avg_reliability, count
FROM ({_MINUTE_STATS}) ORDER BY period DESC
"""

HISTORY_KPIS = f"""
SELECT max(period) AS latest_period, round_even(avg(avg_speed) * 100, 0) / 100 AS mean_speed,
  round_even(max(avg_speed) * 100, 0) / 100 AS max_speed,
  round_even(avg(avg_travel_time) * 100, 0) / 100 AS mean_travel_time,
  round_even(avg(avg_reliability) * 100, 0) / 100 AS mean_reliability, count(*) AS row_count
FROM ({_MINUTE_STATS})
"""

PERIOD_DELTA = f"""
WITH m AS (SELECT period, avg(avg_speed) s, avg(avg_travel_time) t, avg(avg_reliability) r
           FROM ({_MINUTE_STATS}) GROUP BY period),
top2 AS (SELECT * FROM m ORDER BY period DESC LIMIT 2),
l AS (SELECT * FROM top2 ORDER BY period DESC LIMIT 1),
p AS (SELECT * FROM top2 ORDER BY period ASC LIMIT 1),
n AS (SELECT count(*) AS n FROM top2)
SELECT CASE WHEN n = 2 THEN l.period END AS latest_period, CASE WHEN n = 2 THEN p.period END AS previous_period,
  CASE WHEN n = 2 THEN round_even((l.s - p.s) * 100, 0) / 100 END AS delta_speed,
  CASE WHEN n = 2 THEN round_even((l.t - p.t) * 100, 0) / 100 END AS delta_travel_time,
  CASE WHEN n = 2 THEN round_even((l.r - p.r) * 100, 0) / 100 END AS delta_reliability
FROM n LEFT JOIN l ON true LEFT JOIN p ON true
"""

DISTINCT_ROADS = f"""
SELECT DISTINCT denomination FROM ({_MINUTE_STATS}) WHERE denomination IS NOT NULL ORDER BY denomination
"""

DISTINCT_STATUSES = f"""
SELECT DISTINCT trafficstatus FROM ({_MINUTE_STATS}) WHERE trafficstatus IS NOT NULL ORDER BY trafficstatus
"""

DAILY_EVOLUTION = f"""
SELECT to_timestamp((epoch_us(period) // 86400000000) * 86400) AS period_day, segment_id, denomination, trafficstatus,
  avg(avg_speed) AS avg_speed, avg(avg_travel_time) AS avg_travel_time, avg(avg_reliability) AS avg_reliability,
  CAST(sum(count) AS BIGINT) AS total_records
FROM ({_HOUR_STATS}) GROUP BY ALL
"""

SPEED_BOX_STATS = f"""
WITH v AS (SELECT trafficstatus, avg_speed FROM ({_MINUTE_STATS}) WHERE avg_speed IS NOT NULL),
q AS (SELECT trafficstatus, count(*) AS n, quantile_cont(avg_speed, 0.25) AS q1,
             quantile_cont(avg_speed, 0.5) AS median, quantile_cont(avg_speed, 0.75) AS q3
      FROM v GROUP BY trafficstatus),
w AS (SELECT q.*,
        (SELECT min(avg_speed) FROM v WHERE v.trafficstatus IS NOT DISTINCT FROM q.trafficstatus
           AND v.avg_speed >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
        (SELECT max(avg_speed) FROM v WHERE v.trafficstatus IS NOT DISTINCT FROM q.trafficstatus
           AND v.avg_speed <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker
      FROM q)
SELECT w.*, (SELECT count(*) FROM v WHERE v.trafficstatus IS NOT DISTINCT FROM w.trafficstatus
   AND (v.avg_speed < w.lower_whisker OR v.avg_speed > w.upper_whisker)) AS outliers
FROM w
"""

_SNAPSHOT = """
SELECT * FROM warehouse_facts WHERE "timestamp" = (SELECT max("timestamp") FROM warehouse_facts)
"""

LATEST_SNAPSHOT = _SNAPSHOT

FILTER_SNAPSHOT = _SNAPSHOT

LATEST_SEGMENT_STATUS = """
SELECT segment_id, denomination, trafficstatus, averagevehiclespeed, traveltime, "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_id ORDER BY "timestamp" DESC NULLS LAST,
    denomination ASC NULLS LAST, trafficstatus ASC NULLS LAST, averagevehiclespeed ASC NULLS LAST,
    traveltime ASC NULLS LAST) AS rn
  FROM warehouse_facts) WHERE rn = 1
"""

MAP_LABELS = f"""
SELECT segment_id, "timestamp",
  CASE trafficstatus WHEN 'freeFlow' THEN 'green' WHEN 'heavy' THEN 'orange' WHEN 'congested' THEN 'red'
       ELSE 'gray' END AS color,
  coalesce(denomination, '?') || ' (' || coalesce(trafficstatus, '?') || ') – '
    || coalesce(CAST(averagevehiclespeed AS VARCHAR), '?') || ' km/h' AS label
FROM ({_SNAPSHOT})
"""

SNAPSHOT_KPIS = f"""
WITH s AS ({_SNAPSHOT}),
d AS (SELECT trafficstatus FROM s WHERE trafficstatus IS NOT NULL GROUP BY trafficstatus
      ORDER BY count(*) DESC, trafficstatus ASC LIMIT 1)
SELECT (SELECT max("timestamp") FROM s) AS latest_time, (SELECT count(*) FROM s) AS segment_count,
  (SELECT count(DISTINCT denomination) FROM s) AS road_count,
  (SELECT upper(substr(trafficstatus, 1, 1)) || lower(substr(trafficstatus, 2)) FROM d) AS dominant_status
"""

STATUS_DISTRIBUTION = f"""
SELECT trafficstatus, count(*) AS count FROM ({_SNAPSHOT}) WHERE trafficstatus IS NOT NULL
GROUP BY trafficstatus ORDER BY count DESC, trafficstatus ASC
"""

MAP_SUMMARY = f"""
SELECT max("timestamp") AS latest_time, count(*) AS row_count FROM ({_SNAPSHOT})
"""


SCAN_ENVELOPES = """
WITH p AS (SELECT poll_id, http_status, try_cast(body AS JSON) AS j FROM poll_envelopes),
q AS (SELECT poll_id, http_status, j, coalesce(json_type(j) = 'OBJECT', false) AS parse_ok FROM p)
SELECT poll_id, http_status, parse_ok,
  CASE WHEN parse_ok AND json_type(j, '$.total_count') IN ('BIGINT', 'UBIGINT')
       THEN CAST(json_extract(j, '$.total_count') AS BIGINT) END AS total_count,
  CASE WHEN parse_ok AND json_type(j, '$.results') = 'ARRAY'
       THEN CAST(json_array_length(j, '$.results') AS INTEGER) END AS result_count,
  CASE WHEN parse_ok THEN json_extract_string(j, '$.error_code') END AS error_code
FROM q
"""


# One road's stats between inclusive bounds; {road}, {start} and {end} are filled
# by with_params (text quoted as SQL literals).
ROAD_HISTORY_RANGE = """
SELECT period, denomination, avg_speed, avg_travel_time FROM archived_stats
WHERE resolution = {resolution} AND denomination = {road}
  AND period >= CAST({start} AS TIMESTAMPTZ) AND period <= CAST({end} AS TIMESTAMPTZ)
ORDER BY period
"""

ROAD_PERIOD_BOUNDS = """
SELECT min(period) AS first_period, max(period) AS last_period FROM archived_stats
WHERE resolution = {resolution} AND denomination = {road}
"""

# All grains and fragments of a road's stats merged into one row.
CONSOLIDATE_ROAD_HISTORY = """
WITH r AS (SELECT DISTINCT * FROM archived_stats WHERE count >= 1),
m AS (SELECT *, sum(count * avg_speed) OVER w / sum(CASE WHEN avg_speed IS NOT NULL THEN count END) OVER w AS mean,
        CASE WHEN avg_speed IS NOT NULL THEN count END AS n
      FROM r WINDOW w AS (PARTITION BY resolution, period, denomination)),
d AS (SELECT *, (CASE WHEN n = 1 THEN 0 ELSE (n - 1) * stddev_speed * stddev_speed END)
        + n * (avg_speed - mean) * (avg_speed - mean) AS squares FROM m)
SELECT resolution, period, denomination, any_value(mean) AS avg_speed, min(min_speed) AS min_speed,
  max(max_speed) AS max_speed,
  CASE WHEN sum(n) >= 2 AND count(squares) = count(n) THEN sqrt(sum(squares) / (sum(n) - 1)) END AS stddev_speed,
  sum(count * avg_travel_time) / sum(CASE WHEN avg_travel_time IS NOT NULL THEN count END) AS avg_travel_time,
  sum(count * avg_reliability) / sum(CASE WHEN avg_reliability IS NOT NULL THEN count END) AS avg_reliability,
  sum(count * avg_latency_sec) / sum(CASE WHEN avg_latency_sec IS NOT NULL THEN count END) AS avg_latency_sec,
  CAST(sum(count) AS BIGINT) AS count
FROM d GROUP BY resolution, period, denomination
"""


def sql_text(value: str) -> str:
    """A SQL text literal."""
    return "'" + value.replace("'", "''") + "'"


def with_params(sql: str, **params: str) -> str:
    """Fill named parameters into a statement as SQL text literals."""
    return sql.format(**{k: sql_text(v) for k, v in params.items()})


def with_as_of(sql: str, as_of: str) -> str:
    """Fill the pinned processing instant into a statement."""
    return sql.replace(READING_AS_OF, as_of)
