"""Readings cut into the files of a stream, and repeated micro-batches."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.session import work_dir


def stage_in_order(spark: SparkSession, rows: DataFrame, cuts: int, time: str = "received_at") -> str:
    """A folder with ``cuts`` files of about equal size in the order of ``time``."""
    chunk = F.ntile(cuts).over(Window.orderBy(time))
    last = rows.select(time, chunk.alias("chunk")).groupBy("chunk").agg(F.max(time).alias("last"))
    bounds = sorted({r["last"] for r in last.collect()})
    src = work_dir(spark, "stream-input")
    for low, high in zip([None, *bounds], bounds, strict=False):
        part = rows.where(F.col(time) <= F.lit(high))
        part = part if low is None else part.where(F.col(time) > F.lit(low))
        part.coalesce(1).write.mode("append").parquet(src)
    return src


def forget_last_commit(checkpoint: str) -> None:
    """As after a crash between a batch's writes and its commit: a restart runs
    the batch again."""
    commits = os.path.join(checkpoint, "commits")
    last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
