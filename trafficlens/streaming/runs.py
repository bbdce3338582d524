"""Which of a job's numbered output folders are complete."""

from __future__ import annotations

from pyspark.sql import SparkSession


def finished_runs(spark: SparkSession, folder: str, newest_only: bool = False) -> list[int]:
    """Numbers N of the folders ``name=N`` below ``folder`` whose write has ended,
    newest first. ``newest_only`` suits micro-batches: one starts after the one
    before has ended, so the newest complete one stands for all."""
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    files = path_of(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [s.getPath().getName() for s in files.listStatus(path_of(folder))] if files.exists(path_of(folder)) else []
    numbered = sorted(((int(name.split("=")[1]), name) for name in names if "=" in name), reverse=True)
    found = []
    for number, name in numbered:
        if files.exists(path_of(f"{folder}/{name}/_SUCCESS")):
            found.append(number)
            if newest_only:
                break
    return found
