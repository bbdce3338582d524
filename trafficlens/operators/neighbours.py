"""Which road segments lie close together, and how congestion moves between them.

The feed has no road network, so nearness comes from the segments' lines. Lines
are cut into edges, edges are dealt to the cells of a grid, and only edges in the
same cell are measured.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import utc_floor
from trafficlens.functions.labels import is_congested, is_known_status
from trafficlens.operators.components import connect
from trafficlens.operators.enrich import SEGMENT_ID_FIELD
from trafficlens.operators.ordering import bucketed_lag

METRES_PER_DEGREE = 111195.0
MICROS_PER_MINUTE = 60_000_000


def _is_place(point: Column) -> Column:
    """Whether a point is two finite numbers. NaN compares as greater than all."""
    finite = F.forall(point, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(point) == 2) & finite, F.lit(False))


def segment_edges(readings: DataFrame, latitude: float) -> DataFrame:
    """The different straight edges of every segment's valid lines, in metres:
    segment_id and the ends ax, ay, bx, by. A line of one point is an edge of length 0."""
    line = F.col("line")
    shapes = readings.where(F.col("geo_shape.geometry.type") == "LineString").select(
        F.col(SEGMENT_ID_FIELD).alias("segment_id"), F.col("geo_shape.geometry.coordinates").alias("line")
    )
    valid = F.col("segment_id").isNotNull() & (F.size(line) > 0) & F.forall(line, _is_place)
    shapes = shapes.distinct().where(valid)
    nexts = F.when(F.size(line) > 1, F.slice(line, 2, F.size(line) - 1)).otherwise(line)
    ends = F.arrays_zip(F.slice(line, 1, F.size(nexts)).alias("a"), nexts.alias("b"))
    edges = shapes.select("segment_id", F.explode(ends).alias("edge"))
    a, b = F.col("edge.a"), F.col("edge.b")
    # The direction doesn't matter, so each edge starts at the lesser end.
    edges = edges.select("segment_id", F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    east = METRES_PER_DEGREE * math.cos(math.radians(latitude))
    return edges.select(
        "segment_id",
        *[(F.col(end)[0] * east).alias(f"{end}x") for end in "ab"],
        *[(F.col(end)[1] * METRES_PER_DEGREE).alias(f"{end}y") for end in "ab"],
    )


def _in_cells(edges: DataFrame, size: float) -> DataFrame:
    """Each edge in all cells that lie within half a cell of it. Long edges are
    followed in steps of a cell, so their cells grow with their length."""
    length = F.hypot(F.col("bx") - F.col("ax"), F.col("by") - F.col("ay"))
    steps = F.greatest(F.ceil(length / size), F.lit(1)).cast("int")
    pieces = edges.withColumn("steps", steps).withColumn("step", F.explode(F.sequence(F.lit(1), F.col("steps"))))

    def cells(axis: str) -> Column:
        start, way = F.col(f"a{axis}"), F.col(f"b{axis}") - F.col(f"a{axis}")
        one = start + way * (F.col("step") - 1) / F.col("steps")
        other = start + way * F.col("step") / F.col("steps")
        first = F.floor((F.least(one, other) - size / 2) / size)
        return F.sequence(first, F.floor((F.greatest(one, other) + size / 2) / size))

    placed = pieces.withColumn("cell_x", F.explode(cells("x"))).withColumn("cell_y", F.explode(cells("y")))
    return placed.drop("steps", "step").distinct()


def _edge_distance() -> Column:
    """Shortest distance of the edges a-b of both sides, 0 where they cross."""

    def at(side: str, end: str) -> tuple[Column, Column]:
        return F.col(f"{side}.{end}x"), F.col(f"{side}.{end}y")

    def cross(o, p, q) -> Column:
        return (p[0] - o[0]) * (q[1] - o[1]) - (p[1] - o[1]) * (q[0] - o[0])

    def to_edge(p, a, b) -> Column:
        dx, dy = b[0] - a[0], b[1] - a[1]
        along = F.try_divide((p[0] - a[0]) * dx + (p[1] - a[1]) * dy, dx * dx + dy * dy)
        share = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(along, F.lit(0.0))))
        return F.hypot(p[0] - a[0] - share * dx, p[1] - a[1] - share * dy)

    a, b, c, d = at("one", "a"), at("one", "b"), at("other", "a"), at("other", "b")
    crossing = (F.signum(cross(a, b, c)) * F.signum(cross(a, b, d)) < 0) & (
        F.signum(cross(c, d, a)) * F.signum(cross(c, d, b)) < 0
    )
    nearest = F.least(to_edge(a, c, d), to_edge(b, c, d), to_edge(c, a, b), to_edge(d, a, b))
    return F.when(crossing, F.lit(0.0)).otherwise(nearest)


def neighbouring_segments(readings: DataFrame, max_distance: float = 200.0, latitude: float = 46.2) -> DataFrame:
    """segment_id, neighbour_id (the larger id) and distance_m of every two segments
    at most ``max_distance`` metres apart.

    A segment's shape is all its valid lines together. Distances are measured on a
    plane that fits around ``latitude``.
    """
    placed = _in_cells(segment_edges(readings, latitude), max_distance)
    one, other = placed.alias("one"), placed.alias("other")
    same_cell = [F.col(f"one.{c}") == F.col(f"other.{c}") for c in ("cell_x", "cell_y")]
    met = one.join(other, [*same_cell, F.col("one.segment_id") < F.col("other.segment_id")])
    pairs = met.groupBy(F.col("one.segment_id").alias("segment_id"), F.col("other.segment_id").alias("neighbour_id"))
    near = pairs.agg(F.min(_edge_distance()).alias("distance")).where(F.col("distance") <= max_distance)
    return near.select("segment_id", "neighbour_id", F.round("distance").cast("int").alias("distance_m"))


def both_ways(pairs: DataFrame) -> DataFrame:
    """Every pair in both directions."""
    turned = pairs.select(F.col("neighbour_id").alias("segment_id"), F.col("segment_id").alias("neighbour_id"))
    return pairs.select("segment_id", "neighbour_id").unionByName(turned)


def _states(enriched: DataFrame) -> DataFrame:
    known = is_known_status("trafficstatus") & F.col("segment_id").isNotNull()
    return enriched.where(known).select("segment_id", "timestamp", is_congested("trafficstatus").alias("congested"))


def congestion_onsets(enriched: DataFrame) -> DataFrame:
    """segment_id and timestamp of every event time at which a segment is congested
    and wasn't at its event time before."""
    states = _states(enriched).groupBy("segment_id", "timestamp").agg(F.bool_or("congested").alias("congested"))
    states = bucketed_lag(states, "segment_id", "timestamp", (), "congested", "before")
    return states.where(F.col("congested") & ~F.coalesce("before", F.lit(False))).select("segment_id", "timestamp")


def congestion_spread(onsets: DataFrame, pairs: DataFrame, minutes: int = 30) -> DataFrame:
    """For each segment with an onset and each of its neighbours: onsets, and how
    many of them an onset of the neighbour follows within ``minutes``.

    Onsets meet by neighbour and time bucket: what follows lies in the bucket of
    the first onset or the next one.
    """
    width = minutes * MICROS_PER_MINUTE
    timed = onsets.select("segment_id", F.unix_micros("timestamp").alias("at"))
    counts = timed.groupBy("segment_id").agg(F.count("*").alias("onsets"))
    ways = both_ways(pairs)
    bucket = F.floor(F.col("at") / F.lit(width))
    first = timed.join(ways, "segment_id").withColumn("bucket", F.explode(F.array(bucket, bucket + 1)))
    later = timed.select(F.col("segment_id").alias("neighbour_id"), F.col("at").alias("next"), bucket.alias("bucket"))
    follows = (F.col("next") > F.col("at")) & (F.col("next") <= F.col("at") + width)
    followed = first.join(later, ["neighbour_id", "bucket"]).where(follows)
    followed = followed.select("segment_id", "neighbour_id", "at").distinct().groupBy("segment_id", "neighbour_id")
    followed = followed.agg(F.count("*").alias("followed"))
    rows = ways.join(counts, "segment_id").join(followed, ["segment_id", "neighbour_id"], "left")
    return rows.select("segment_id", "neighbour_id", "onsets", F.coalesce("followed", F.lit(0)).alias("followed"))


def traffic_jams(enriched: DataFrame, pairs: DataFrame) -> DataFrame:
    """hour, jam_id (the least segment id) and segment_ids of every connected group
    of two or more neighbouring segments that are congested in the same UTC hour.

    A segment is congested in an hour in which at least half of its readings are.
    """
    hourly = _states(enriched).groupBy(utc_floor("timestamp", "hour").alias("hour"), "segment_id")
    share = F.count_if("congested") * 2 >= F.count("*")
    congested = hourly.agg(share.alias("congested")).where("congested").select("hour", "segment_id")
    other = congested.select("hour", F.col("segment_id").alias("neighbour_id"))
    links = congested.join(pairs, "segment_id").join(other, ["hour", "neighbour_id"])
    members = connect(links.select("hour", F.col("segment_id").alias("a"), F.col("neighbour_id").alias("b")), "hour")
    jams = members.groupBy("hour", F.col("component").alias("jam_id"))
    return jams.agg(F.array_sort(F.collect_list("node")).alias("segment_ids"))
