"""Streaming queries of the pipeline.

* Facts: stateless enrichment appended through the Parquet file sink.
* Tumbling and sliding statistics: watermarked window aggregations in update
  mode; each micro-batch upserts the changed keys into a stored table, so the
  table always holds one row per key with its latest values, and windows
  still open when the input ends are not held back.
* Batch fragments: each micro-batch aggregated on its own and written to its
  own ``batch_id`` partition.

``as_of`` pins the processing time used for latency; None uses each batch's
current time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions import utc_date
from trafficlens.operators import enrich, rollups
from trafficlens.schemas import STATS_KEYS

# Keyword arguments of DataStreamWriter.trigger; None means availableNow.
Trigger = dict

BATCH_COL = "batch_id"  # partition column of tables that keep each micro-batch apart


def _trigger(writer, trigger: Trigger | None):
    return writer.trigger(**(trigger or {"availableNow": True}))


def start_stats_changes(
    stats: DataFrame, changes_dir: str, checkpoint_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Run a watermarked aggregation in update mode and store only the keys that
    each micro-batch changed, under its own ``batch_id``. The cost of a batch
    follows its changes, not the size of the days it touches, and a replayed
    batch overwrites itself. :func:`newest_rows` gives the current table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{changes_dir}/{BATCH_COL}={batch_id}")

    writer = stats.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, trigger).start()


def newest_rows(changes: DataFrame, keys: list[str]) -> DataFrame:
    """The latest stored row of each key (NULLs equal) from the rows of
    :func:`start_stats_changes`."""
    values = [c for c in changes.columns if c not in (*keys, BATCH_COL)]
    newest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_newest"))
    return newest.select(*keys, "_newest.*")


def tumbling_stats(readings: DataFrame, resolution: str = "minute", delay: str = "2 minutes", as_of=None):
    """Segment statistics per UTC minute or hour with a lateness bound."""
    timed = enrich.enrich_readings(readings).withWatermark("timestamp", delay)
    return rollups.segment_stats(timed, resolution, as_of=as_of)


def sliding_stats(readings: DataFrame, duration="30 minutes", slide="10 minutes", delay: str = "1 minute"):
    """Average speed and count per status over sliding windows with a lateness bound."""
    timed = enrich.enrich_readings(readings).withWatermark("timestamp", delay)
    return rollups.sliding_status_stats(timed, duration, slide)


def kept_counts(readings: DataFrame, delay: str = "1 minute") -> DataFrame:
    """Readings kept per UTC minute and road under a lateness bound."""
    grouped = (
        enrich.enrich_readings(readings)
        .withWatermark("timestamp", delay)
        .groupBy(F.window("timestamp", "1 minute").alias("window"), "denomination")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return grouped.select(F.col("window.start").alias("period"), "denomination", "count")


def start_input_counts(
    readings: DataFrame, counts_dir: str, checkpoint_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Store how many readings with an event time each micro-batch brought. A
    replayed batch overwrites its own count, so the sum is exact over restarts."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.agg(F.count(F.lit(1)).alias("readings")).write.mode("overwrite").parquet(
            f"{counts_dir}/batch_id={batch_id}"
        )

    writer = enrich.enrich_readings(readings).writeStream.option("checkpointLocation", checkpoint_dir)
    return _trigger(writer.foreachBatch(write), trigger).start()


def dropped_as_late(counts: DataFrame, kept: DataFrame) -> int:
    """Readings dropped as late: those of :func:`start_input_counts` minus those
    counted in the output of :func:`kept_counts`, over the same input."""
    arrived = counts.agg(F.sum("readings")).first()[0] or 0
    return arrived - (kept.agg(F.sum("count")).first()[0] or 0)


def start_fact_append(
    readings: DataFrame, table_dir: str, checkpoint_dir: str, trigger: Trigger | None = None
) -> StreamingQuery:
    """Append the fact rows of each micro-batch to a stored fact table that is
    partitioned by ``batch_id``. A replayed batch overwrites its own partition,
    so each reading arrives once; what the table held before stays."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    facts = enrich.map_features(enrich.enrich_readings(readings))
    writer = facts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, trigger).start()


def start_batch_fragments(
    readings: DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    minute: bool = True,
    hour: bool = True,
    as_of=None,
    trigger: Trigger | None = None,
) -> StreamingQuery:
    """Aggregate each micro-batch on its own by minute and by hour and road,
    appending the fragments in the twelve-column stats layout (one flag per
    resolution). Only the columns that the statistics need are read and kept for
    both, and a replayed batch overwrites its own ``batch_id`` partition."""
    enriched = enrich.enrich_readings(readings).select(*rollups.ROAD_STATS_INPUT)

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch.persist()
        try:
            for enabled, resolution in ((minute, "minute"), (hour, "hour")):
                if not enabled:
                    continue
                rows = rollups.as_stats_table(rollups.road_stats(batch, resolution, as_of=as_of))
                rows = rows.withColumn("batch_id", F.lit(batch_id))
                (
                    rows.write.mode("overwrite")
                    .option("partitionOverwriteMode", "dynamic")
                    .partitionBy("batch_id")
                    .parquet(f"{out_dir}/{resolution}_stats")
                )
        finally:
            batch.unpersist()

    writer = enriched.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return _trigger(writer, trigger).start()


def run_together(queries: list[StreamingQuery]) -> None:
    """Wait until every query finishes; as soon as one fails, stop the others
    and raise its error. Other queries of the session don't matter."""
    try:
        while any(q.isActive for q in queries):
            for q in queries:
                q.awaitTermination(0.2)  # raises the query's error
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


STATS_KEY_COLUMNS = STATS_KEYS
SLIDING_KEYS = ["period", "trafficstatus"]
LATE_KEYS = ["period", "denomination"]
