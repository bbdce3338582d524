"""Comparing a stored fact table with the facts that its readings give."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.functions import utc_date
from trafficlens.schemas import FACT_COLUMNS, FACT_KEYS


def audit_facts(stored: DataFrame, expected: DataFrame) -> DataFrame:
    """Keys per UTC day whose facts are on both sides with the same content
    (matched) or another (changed), only expected (missing) or only stored
    (unexplained).

    A key is (timestamp, segment_id) and its content the set of its different
    rows; NULLs are equal, repeats don't count. Every different row is first
    marked with the sides that have it. A key has changed when both sides know it
    and one of its rows is on one side only, so no set is ever gathered.
    """
    sides = stored.select(*FACT_COLUMNS, F.lit(True).alias("is_stored")).unionByName(
        expected.select(*FACT_COLUMNS, F.lit(False).alias("is_stored"))
    )
    rows = sides.groupBy(*FACT_COLUMNS).agg(
        F.bool_or("is_stored").alias("stored"), F.bool_or(~F.col("is_stored")).alias("expected")
    )
    keys = rows.groupBy(*FACT_KEYS).agg(
        F.bool_or("stored").alias("stored"),
        F.bool_or("expected").alias("expected"),
        F.bool_and(F.col("stored") & F.col("expected")).alias("same"),
    )
    both = F.col("stored") & F.col("expected")
    return keys.groupBy(utc_date("timestamp").alias("day")).agg(
        F.count_if(F.col("same")).alias("matched"),
        F.count_if(both & ~F.col("same")).alias("changed"),
        F.count_if(~F.col("stored")).alias("missing"),
        F.count_if(~F.col("expected")).alias("unexplained"),
    )
