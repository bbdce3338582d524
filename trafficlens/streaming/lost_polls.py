"""Reporting polls that never led to a stored fact.

A poll waits until its facts have had time to arrive and is then compared with the
stored facts. Each micro-batch stores the polls that still wait and the lost ones
under its own ``batch_id``; the next one goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators import enrich
from trafficlens.sources.envelopes import count_results
from trafficlens.streaming.queries import BATCH_COL

POLLS = "poll_id bigint, requested_at timestamp, readings bigint"


def start_poll_facts(
    landed: DataFrame, facts_dir: str, checkpoint_dir: str, trigger: dict | None = None
) -> StreamingQuery:
    """Append the facts of a stream of landed readings with the poll they stem
    from. ``landed`` has the reading fields and the name of each reading's file,
    which lies in its poll's folder."""
    poll = F.regexp_extract("file_name", r"poll_id=(\d+)", 1).cast("long")
    facts = enrich.map_features(enrich.enrich_readings(landed.withColumn("poll_id", poll)), extra=("poll_id",))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{facts_dir}/{BATCH_COL}={batch_id}")

    writer = facts.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def start_lost_polls(
    envelopes: DataFrame,
    facts_dir: str,
    root: str,
    checkpoint_dir: str,
    minutes: int = 10,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Report each lost poll of a stream of saved responses once, below
    ``<root>/lost``: poll_id, requested_at and readings, how many it landed.

    A poll is due ``minutes`` before the newest one. It is lost when no stored
    fact stems from it: its response was unusable, none of its readings has an
    event time, or they were lost on the way. A repeated batch replaces its report.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        waiting = batch
        if batch_id:
            before = spark.read.schema(POLLS).parquet(f"{root}/waiting/{BATCH_COL}={batch_id - 1}")
            waiting = batch.unionByName(before)
        # The newest poll always waits, so it is never forgotten.
        newest = waiting.agg(F.max("requested_at")).first()[0]
        due = F.col("requested_at") <= F.lit(newest) - F.make_dt_interval(mins=F.lit(minutes))
        facts = spark.read.schema("poll_id bigint").parquet(facts_dir)
        lost = waiting.where(due).join(facts, "poll_id", "left_anti")
        lost.write.mode("overwrite").parquet(f"{root}/lost/{BATCH_COL}={batch_id}")
        waiting.where(~due).write.mode("overwrite").parquet(f"{root}/waiting/{BATCH_COL}={batch_id}")

    landed = F.when(F.col("http_status") == 200, count_results("body")).otherwise(0)
    polls = envelopes.select("poll_id", "requested_at", F.coalesce(landed, F.lit(0)).cast("long").alias("readings"))
    writer = polls.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(write)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_lost_polls(spark: SparkSession, root: str) -> DataFrame:
    """The lost polls reported so far."""
    return spark.read.schema(POLLS).parquet(f"{root}/lost").select("poll_id", "requested_at", "readings")
