"""Schemas of readings, envelopes and warehouse tables.

Each schema exists both as a ``StructType`` (for DataFrame code) and as a DDL
string (for ``from_json``, ``readStream.schema`` and SQL).
"""

from __future__ import annotations

from pyspark.sql import types as T

_POINT = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("lon", T.DoubleType())])
_LINE = T.ArrayType(T.ArrayType(T.DoubleType()))
_SHAPE = T.StructType(
    [
        T.StructField(
            "geometry",
            T.StructType([T.StructField("coordinates", _LINE), T.StructField("type", T.StringType())]),
        ),
        T.StructField("type", T.StringType()),
    ]
)

# The sixteen fields of one reading as the open-data feed delivers it.
READING_SCHEMA = T.StructType(
    [
        T.StructField("averagevehiclespeed", T.IntegerType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("denomination", T.StringType()),
        T.StructField("geo_point_2d", _POINT),
        T.StructField("geo_shape", _SHAPE),
        T.StructField("gml_id", T.StringType()),
        T.StructField("hierarchie", T.StringType()),
        T.StructField("hierarchie_dv", T.StringType()),
        T.StructField("id_rva_troncon_fcd_v1_1", T.IntegerType()),
        T.StructField("insee", T.IntegerType()),
        T.StructField("predefinedlocationreference", T.StringType()),
        T.StructField("trafficstatus", T.StringType()),
        T.StructField("traveltime", T.IntegerType()),
        T.StructField("traveltimereliability", T.IntegerType()),
        T.StructField("vehicleprobemeasurement", T.IntegerType()),
        T.StructField("vitesse_maxi", T.IntegerType()),
    ]
)
READING_FIELDS = [f.name for f in READING_SCHEMA.fields]
# Landed reading: the poll that returned it and when it was received.
LANDED_SCHEMA = T.StructType(
    [T.StructField("poll_id", T.LongType()), T.StructField("received_at", T.TimestampType()), *READING_SCHEMA.fields]
)
LANDED_FIELDS = [f.name for f in LANDED_SCHEMA.fields]

# Fact table read by the map and the latest-status view.
FACT_SCHEMA = T.StructType(
    [
        T.StructField("segment_id", T.IntegerType()),
        T.StructField("denomination", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("coordinates", T.StringType()),
        T.StructField("shape_type", T.StringType()),
        T.StructField("trafficstatus", T.StringType()),
        T.StructField("averagevehiclespeed", T.IntegerType()),
        T.StructField("traveltime", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("traffic_speed_category", T.StringType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACT_SCHEMA.fields]
FACT_KEYS = ["timestamp", "segment_id"]

# Statistics table, the same for minute, hour and sliding windows.
STATS_SCHEMA = T.StructType(
    [
        T.StructField("period", T.TimestampType()),
        T.StructField("segment_id", T.IntegerType()),
        T.StructField("trafficstatus", T.StringType()),
        T.StructField("denomination", T.StringType()),
        *[
            T.StructField(name, T.DoubleType())
            for name in (
                "avg_speed",
                "min_speed",
                "max_speed",
                "stddev_speed",
                "avg_travel_time",
                "avg_reliability",
                "avg_latency_sec",
            )
        ],
        T.StructField("count", T.LongType()),
    ]
)
STATS_COLUMNS = [f.name for f in STATS_SCHEMA.fields]
STATS_KEYS = ["period", "segment_id", "trafficstatus", "denomination"]
MEASURE_COLUMNS = STATS_COLUMNS[4:]

# Road-grain statistics: period and road, no segment or status.
ROAD_STATS_COLUMNS = ["period", "denomination", *MEASURE_COLUMNS]
