"""Spells of congestion per road, kept up to date by a stream.

A late reading can extend a session or join two, so no session is ever final.
Each micro-batch reads the sessions that its readings may touch, merges them and
stores the new ones and notes on those that they replace under its own
``batch_id``. Every so often all sessions are stored anew, so that readers and
later batches only look at the changes since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions.labels import is_congested
from trafficlens.operators import enrich
from trafficlens.streaming.queries import BATCH_COL, newest_rows
from trafficlens.streaming.runs import finished_runs

KEYS = ["denomination", "started"]
SCHEMA = "denomination string, started timestamp, ended timestamp, readings bigint, segments array<int>, gone boolean"


def _sessions(spark: SparkSession, root: str, before: int) -> DataFrame:
    """The sessions after all batches with a number under ``before``: the newest
    whole copy and the changes since."""
    changes = spark.createDataFrame([], f"{SCHEMA}, {BATCH_COL} bigint")
    if before > 0:
        base = max((n for n in finished_runs(spark, f"{root}/whole") if n < before), default=0)
        changes = spark.read.schema(changes.schema).parquet(f"{root}/changes")
        changes = changes.where((F.col(BATCH_COL) >= base) & (F.col(BATCH_COL) < before))
        if base:
            whole = spark.read.schema(SCHEMA).parquet(f"{root}/whole/before={base}")
            changes = changes.unionByName(whole.withColumn(BATCH_COL, F.lit(-1).cast("long")))
    return newest_rows(changes, KEYS).where(~F.col("gone"))


def read_sessions(spark: SparkSession, root: str) -> DataFrame:
    """denomination, started, ended, readings and segments (how many different
    ones) of every session so far."""
    last = max(finished_runs(spark, f"{root}/changes", newest_only=True), default=-1)
    segments = F.size("segments").cast("long").alias("segments")
    return _sessions(spark, root, last + 1).select("denomination", "started", "ended", "readings", segments)


def merge_sessions(sessions: DataFrame, readings: DataFrame, minutes: int = 30) -> DataFrame:
    """New and replaced sessions after ``readings`` (denomination, timestamp and
    segment_id). A replaced session has gone = true.

    Readings are first counted by event time, so a busy road sorts its times, not
    its readings.
    """
    gap = F.make_dt_interval(mins=F.lit(minutes))
    fresh = readings.groupBy("denomination", F.col("timestamp").alias("started")).agg(
        F.count("*").alias("readings"), F.collect_set("segment_id").alias("segments")
    )
    fresh = fresh.select("denomination", "started", F.col("started").alias("ended"), "readings", "segments")
    reach = fresh.groupBy(F.col("denomination").alias("road"))
    reach = reach.agg((F.min("started") - gap).alias("first"), (F.max("started") + gap).alias("last"))
    touched = F.col("denomination").eqNullSafe(F.col("road")) & (F.col("ended") >= F.col("first"))
    near = sessions.drop("gone").join(reach, touched & (F.col("started") <= F.col("last")), "left_semi")
    parts = fresh.withColumn("old", F.lit(None).cast("timestamp")).unionByName(near.withColumn("old", F.col("started")))

    in_order = Window.partitionBy("denomination").orderBy("started", "ended")
    earlier = F.max("ended").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(F.col("started") <= earlier + gap, 0).otherwise(1)
    numbered = parts.withColumn("opens", opens).withColumn("number", F.sum("opens").over(in_order))
    merged = numbered.groupBy("denomination", "number").agg(
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
        F.sum("readings").alias("readings"),
        F.array_distinct(F.flatten(F.collect_list("segments"))).alias("segments"),
        F.collect_list("old").alias("olds"),
        F.bool_or(F.col("old").isNull()).alias("changed"),
    )
    merged = merged.where("changed")
    new = merged.select("denomination", "started", "ended", "readings", "segments", F.lit(False).alias("gone"))
    replaced = merged.select("denomination", F.explode(F.array_remove("olds", F.col("started"))).alias("started"))
    ends = [F.lit(None).cast(kind).alias(name) for name, kind in (("ended", "timestamp"), ("readings", "bigint"))]
    nothing = F.lit(None).cast("array<int>").alias("segments")
    return new.unionByName(replaced.select("denomination", "started", *ends, nothing, F.lit(True).alias("gone")))


def start_sessions(
    readings: DataFrame,
    root: str,
    checkpoint_dir: str,
    minutes: int = 30,
    whole_every: int = 100,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep the congestion sessions of a stream of landed readings below ``root``.

    A repeated batch starts from the sessions before it and replaces its own
    changes, so a restart neither loses nor doubles a reading.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = merge_sessions(_sessions(spark, root, batch_id), batch, minutes)
        changes.write.mode("overwrite").parquet(f"{root}/changes/{BATCH_COL}={batch_id}")
        if (batch_id + 1) % whole_every == 0:
            whole = _sessions(spark, root, batch_id + 1).select(*spark.createDataFrame([], SCHEMA).columns)
            whole.write.mode("overwrite").parquet(f"{root}/whole/before={batch_id + 1}")

    timed = enrich.with_event_time(readings).where(F.col("timestamp").isNotNull() & is_congested("trafficstatus"))
    followed = timed.select("denomination", "timestamp", F.col(enrich.SEGMENT_ID_FIELD).alias("segment_id"))
    writer = followed.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()
