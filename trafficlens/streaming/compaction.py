"""Road statistics from a stream that never turns a reading away.

Every micro-batch appends sums that can be merged, minute by minute and hour by
hour, to ``<root>/fragments/batch_id=N/date=D``. Compaction merges those of closed
days into ``<root>/days/upto=N/date=D``, which holds a day up to batch N. A reader
takes the newest finished version of each day and the fragments of later batches,
so it sees every day whole at any moment, and nothing has to be deleted for that.
Versions that a newer one replaces may go when no reader uses them any more.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trafficlens.functions import utc_date, utc_floor
from trafficlens.operators import enrich, rollups
from trafficlens.operators.rollups import AsOf, latency_seconds
from trafficlens.schemas import ROAD_STATS_COLUMNS
from trafficlens.streaming.runs import finished_runs

KEYS = ["resolution", "period", "denomination"]
TOTALS = ["count", "speeds", "speed_sum", "speed_squares", "times", "time_sum", "rated", "rating_sum", "latency_sum"]
_SUMS = ", ".join(f"{name} bigint" for name in TOTALS)
SUMS_SCHEMA = f"resolution string, period timestamp, denomination string, {_SUMS}, min_speed int, max_speed int, date date"
CLOSED_AFTER = 2  # a day is closed once an event of the second day after it is read


def road_sums(enriched: DataFrame, as_of: AsOf = None) -> DataFrame:
    """Sums per road and UTC minute and hour that can be added up over batches."""
    speed = F.col("averagevehiclespeed").cast("long")
    measures = [
        F.count("*").alias("count"),
        F.count(speed).alias("speeds"),
        F.sum(speed).alias("speed_sum"),
        F.sum(speed * speed).alias("speed_squares"),
        F.count("traveltime").alias("times"),
        F.sum("traveltime").alias("time_sum"),
        F.count("traveltimereliability").alias("rated"),
        F.sum("traveltimereliability").alias("rating_sum"),
        F.sum(latency_seconds(as_of).cast("long")).alias("latency_sum"),
        F.min("averagevehiclespeed").alias("min_speed"),
        F.max("averagevehiclespeed").alias("max_speed"),
    ]
    periods = [F.struct(F.lit(r).alias("resolution"), utc_floor("timestamp", r).alias("period")) for r in rollups.RESOLUTIONS]
    rows = enriched.withColumn("_at", F.explode(F.array(*periods)))
    keys = [F.col("_at.resolution").alias("resolution"), F.col("_at.period").alias("period")]
    return rows.groupBy(*keys, "denomination").agg(*measures).withColumn("date", utc_date("period"))


def _merge(sums: DataFrame) -> DataFrame:
    added = [F.sum(c).alias(c) for c in TOTALS]
    ends = [F.min("min_speed").alias("min_speed"), F.max("max_speed").alias("max_speed")]
    return sums.groupBy(*KEYS, "date").agg(*added, *ends)


def _parts(spark: SparkSession, root: str, day: dt.date | None = None) -> tuple[DataFrame, DataFrame]:
    """The newest version of each compacted day, and the fragments it doesn't hold."""
    last = max(finished_runs(spark, f"{root}/fragments", newest_only=True), default=-1)
    fragments = spark.createDataFrame([], f"{SUMS_SCHEMA}, batch_id bigint")
    if last >= 0:
        fragments = spark.read.schema(fragments.schema).parquet(f"{root}/fragments").where(F.col("batch_id") <= last)
    days = spark.createDataFrame([], f"{SUMS_SCHEMA}, upto bigint")
    if runs := finished_runs(spark, f"{root}/days"):
        reader = spark.read.schema(days.schema).option("basePath", f"{root}/days")
        days = reader.parquet(*[f"{root}/days/upto={run}" for run in runs])
    if day is not None:
        fragments, days = (df.where(F.col("date") == F.lit(day)) for df in (fragments, days))
    newest = days.groupBy("date").agg(F.max("upto").alias("upto"))
    fragments = fragments.join(newest, "date", "left").where(F.col("batch_id") > F.coalesce("upto", F.lit(-1)))
    return days.join(newest, ["date", "upto"], "left_semi").drop("upto"), fragments.drop("upto")


def compact_days(spark: SparkSession, root: str) -> None:
    """Merge the new fragments of all closed days into the dated table. A run that
    stops midway changes nothing for readers and can be repeated."""
    last = max(finished_runs(spark, f"{root}/fragments", newest_only=True), default=-1)
    if last < 0 or last in finished_runs(spark, f"{root}/days"):
        return
    written = spark.read.schema(f"{SUMS_SCHEMA}, batch_id bigint").parquet(f"{root}/fragments")
    newest_day = written.where(F.col("batch_id") <= last).agg(F.max("date")).first()[0]
    if newest_day is None:
        return
    days, fragments = _parts(spark, root)
    pending = fragments.where(F.col("date") <= F.lit(newest_day - dt.timedelta(days=CLOSED_AFTER))).drop("batch_id")
    touched = pending.select("date").distinct()
    if not touched.isEmpty():
        merged = _merge(pending.unionByName(days.join(touched, "date", "left_semi")))
        merged.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(f"{root}/days/upto={last}")


def read_road_stats(spark: SparkSession, root: str, day: dt.date | None = None) -> DataFrame:
    """The road statistics of all readings so far: resolution, the columns of
    :func:`rollups.road_stats` and compacted, true for periods of compacted days.
    With ``day``, only the files of that UTC day are read."""
    days, fragments = _parts(spark, root, day)
    compacted = days.select("date").distinct().withColumn("compacted", F.lit(True))
    merged = _merge(days.unionByName(fragments.drop("batch_id"))).join(compacted, "date", "left")
    n, total = F.col("speeds").cast("decimal(20,0)"), F.col("speed_sum").cast("decimal(18,0)")
    # Whole numbers, so that equal speeds have no deviation at all.
    spread = (n * F.col("speed_squares") - total * total).cast("double")
    pairs = (F.col("speeds") * (F.col("speeds") - 1)).cast("double")
    values = {
        "avg_speed": F.try_divide("speed_sum", "speeds"),
        "min_speed": F.col("min_speed").cast("double"),
        "max_speed": F.col("max_speed").cast("double"),
        "stddev_speed": F.when(F.col("speeds") > 1, F.sqrt(spread / pairs)),
        "avg_travel_time": F.try_divide("time_sum", "times"),
        "avg_reliability": F.try_divide("rating_sum", "rated"),
        "avg_latency_sec": F.try_divide("latency_sum", "count"),
    }
    columns = [values[c].alias(c) if c in values else F.col(c) for c in ROAD_STATS_COLUMNS]
    return merged.select("resolution", *columns, F.coalesce("compacted", F.lit(False)).alias("compacted"))


def start_road_sums(
    readings: DataFrame,
    root: str,
    checkpoint_dir: str,
    as_of: AsOf = None,
    compact_every: int | None = 50,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append each micro-batch's sums, and compact after every ``compact_every``
    batches (None: only when :func:`compact_days` is called). A repeated batch
    replaces its own fragments."""

    def write(batch: DataFrame, batch_id: int) -> None:
        sums = road_sums(batch, as_of).hint("rebalance", "date").write.mode("overwrite").partitionBy("date")
        sums.parquet(f"{root}/fragments/batch_id={batch_id}")
        if compact_every and (batch_id + 1) % compact_every == 0:
            compact_days(batch.sparkSession, root)

    writer = enrich.enrich_readings(readings).writeStream.option("checkpointLocation", checkpoint_dir)
    return writer.foreachBatch(write).trigger(**(trigger or {"availableNow": True})).start()
