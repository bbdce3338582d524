"""Session settings and shared work folders.

Jobs that write (landing, exports, warehouse refreshes, upserts, streams) put
their output under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; callers building a session may apply them.
# Shuffles start wide (initialPartitionNum) and adaptive execution coalesces
# them to about advisoryPartitionSizeInBytes each, so one setting serves a
# small day and a full history; skewed join partitions are split at runtime.
# Scans split files into maxPartitionBytes pieces.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "trafficlens", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate files: ``spark.checkpoint.dir``, or the
    session's warehouse folder where that is unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        found = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = found.get() if found.isDefined() else spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one run of a job under the checkpoint folder."""
    return f"{checkpoint_root(spark)}/trafficlens/{purpose}/{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to a new work folder and read back, so that several uses
    compute it once and a lost executor doesn't repeat it."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
