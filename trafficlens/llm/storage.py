"""Intermediate results, kept as Parquet in the shared work folder.

A stored result cuts the lineage: when an executor is lost, later stages read
the files again instead of repeating the work, and the planner knows the real
size of what it joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.session import work_dir


def keep(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder for ``purpose`` and read it back."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def select_rows(df: DataFrame, condition: Column) -> DataFrame:
    """The input rows (column ``row``) of those results that meet ``condition``.

    A plain filter would be pushed below the projections that computed the
    results, which would do their work again for every column it mentions.
    """
    return df.select(F.explode(F.when(condition, F.array("row"))).alias("row")).select("row.*")
