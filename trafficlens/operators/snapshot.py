"""Current state of the network: the latest snapshot of the fact table and the
home-page indicators over it, plus indicators of the latest reading minute.

The snapshot time is a scalar subquery (``DataFrame.scalar``): Spark computes
one global maximum with partial aggregation, then filters the scan with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import capitalize_first
from trafficlens.functions.labels import CLOSED_LABELS, CONGESTED_LABELS

# Category reported when there are no readings at all.
NO_CATEGORY = "Inconnu"


def latest_snapshot(facts: DataFrame, time_col: str = "timestamp") -> DataFrame:
    """All rows at the single newest non-NULL time of the table, repeats kept."""
    newest = facts.select(F.max(time_col)).scalar()
    return facts.where(F.col(time_col) == newest)


def filter_snapshot(snapshot: DataFrame, status: str | None = None) -> DataFrame:
    """Snapshot rows of one exact status, or all rows when ``status`` is None.
    The snapshot time is chosen before this filter."""
    return snapshot if status is None else snapshot.where(F.col("trafficstatus") == F.lit(status))


def snapshot_kpis(snapshot: DataFrame) -> DataFrame:
    """One row: snapshot time, rows, distinct roads and the dominant status.

    The dominant status is the most frequent non-NULL one, ties to the smallest,
    shown with a capital first letter. An empty snapshot gives NULL, 0, 0, NULL.
    """
    return snapshot.agg(
        F.max("timestamp").alias("latest_time"),
        F.count(F.lit(1)).alias("segment_count"),
        F.count_distinct("denomination").alias("road_count"),
        capitalize_first(F.mode("trafficstatus", deterministic=True)).alias("dominant_status"),
    )


def status_distribution(snapshot: DataFrame) -> DataFrame:
    """Snapshot rows per non-NULL status, largest first, then by status."""
    return (
        snapshot.where(F.col("trafficstatus").isNotNull())
        .groupBy("trafficstatus")
        .agg(F.count(F.lit(1)).alias("count"))
        .orderBy(F.col("count").desc(), F.col("trafficstatus").asc())
    )


def map_summary(filtered_snapshot: DataFrame) -> DataFrame:
    """Newest time and row count of the (filtered) snapshot; NULL and 0 if empty."""
    return filtered_snapshot.agg(F.max("timestamp").alias("latest_time"), F.count(F.lit(1)).alias("row_count"))


def _status_in(labels: tuple[str, ...]) -> Column:
    return F.lower(F.col("trafficstatus")).isin(*labels)


def _newest(per_period: DataFrame) -> DataFrame:
    """The row of the newest period of a per-period aggregate (none if empty)."""
    return per_period.orderBy(F.col("period").desc()).limit(1)


def closed_segment_count(enriched: DataFrame) -> DataFrame:
    """Readings of the newest minute whose status says the road is closed.

    One pass: counts per minute are aggregated partially, then the newest
    minute is taken from that small result.
    """
    per_minute = enriched.groupBy("period").agg(F.count_if(_status_in(CLOSED_LABELS)).alias("_closed"))
    return _newest(per_minute).agg(
        F.max("period").alias("latest_period"),
        F.coalesce(F.sum("_closed"), F.lit(0)).cast("long").alias("closed_count"),
    )


def congested_percentage(enriched: DataFrame) -> DataFrame:
    """Percentage of readings of the newest minute that are congested; 0.0 when
    there are none."""
    per_minute = enriched.groupBy("period").agg(
        F.count_if(_status_in(CONGESTED_LABELS)).alias("_congested"), F.count(F.lit(1)).alias("_all")
    )
    share = F.try_divide(F.sum("_congested").cast("double"), F.sum("_all"))
    return _newest(per_minute).agg(
        F.max("period").alias("latest_period"), F.coalesce(share * F.lit(100.0), F.lit(0.0)).alias("congested_pct")
    )


def dominant_road_category(enriched: DataFrame, category_col: str = "hierarchie") -> DataFrame:
    """Most frequent value of ``category_col`` among readings of the newest
    minute. NULL can win; ties go to the smallest value, NULL last. With no
    readings the category is ``Inconnu``."""
    counts = enriched.groupBy("period", F.col(category_col).alias("_c")).agg(F.count(F.lit(1)).alias("_n"))
    winners = counts.groupBy("period").agg(
        F.min(F.struct((-F.col("_n")).alias("_neg"), F.col("_c").isNull().alias("_null"), F.col("_c").alias("_c")))
        .alias("_best")
    )
    best = _newest(winners).agg(F.max("period").alias("latest_period"), F.max("_best").alias("_best"))
    return best.select(
        "latest_period",
        F.when(F.col("_best").isNull(), F.lit(NO_CATEGORY)).otherwise(F.col("_best")["_c"]).alias("category"),
    )
