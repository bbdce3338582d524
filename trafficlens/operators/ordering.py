"""Order-based helpers that stay balanced when one group is huge.

Window functions partition by their group key, so a key holding a third of
the rows would land in one task. These helpers split each group into time
buckets, work inside the buckets in parallel, and stitch bucket boundaries
together through a per-bucket summary that is far smaller than the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import utc_floor

# Stand-in for a NULL group key: outside the int range, so no real id equals it.
NULL_INT_KEY = -(2**40)


def group_key(c: str) -> Column:
    """A non-NULL bigint key for an int column, NULLs forming their own group.

    Joining and partitioning on it keeps hash partitioning identical across the
    window and the stitching join, so the big side is not shuffled twice.
    """
    return F.coalesce(F.col(c).cast("long"), F.lit(NULL_INT_KEY))


def ascending_nulls_last_key(*cols: str) -> list[Column]:
    """Sort key columns (is-null flag, value) for ascending NULLs-last order,
    usable inside ``struct`` comparisons where Spark puts NULLs first."""
    out: list[Column] = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def bucketed_lag(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tie_cols: tuple[str, ...],
    value_col: str,
    output_col: str,
    bucket: str = "hour",
) -> DataFrame:
    """``lag(value_col)`` over rows of ``group_col`` ordered by ``time_col`` and
    then ``tie_cols`` ascending with NULLs last, computed without putting a whole
    group in one task.

    Rows are windowed per (group, UTC ``bucket`` of time). The first row of a
    bucket takes the last value of the nearest earlier non-empty bucket of its
    group, found from a one-row-per-bucket summary.
    """
    gk, bk = "_group_key", "_bucket"
    keyed = df.withColumns({gk: group_key(group_col), bk: utc_floor(time_col, bucket)})
    order = [F.col(time_col).asc(), *[F.col(c).asc_nulls_last() for c in tie_cols]]
    in_bucket = Window.partitionBy(gk, bk).orderBy(*order)
    lagged = keyed.withColumns(
        {"_prev_in_bucket": F.lag(value_col).over(in_bucket), "_rank_in_bucket": F.row_number().over(in_bucket)}
    )
    order_key = F.struct(F.col(time_col), *ascending_nulls_last_key(*tie_cols), F.col(value_col).alias("_v"))
    last_per_bucket = keyed.groupBy(gk, bk).agg(F.max(order_key)["_v"].alias("_last"))
    boundary = last_per_bucket.withColumn(
        "_prev_bucket_last", F.lag("_last").over(Window.partitionBy(gk).orderBy(bk))
    ).select(gk, bk, "_prev_bucket_last")
    joined = lagged.join(boundary, [gk, bk], "left")
    return joined.withColumn(
        output_col,
        F.when(F.col("_rank_in_bucket") == 1, F.col("_prev_bucket_last")).otherwise(F.col("_prev_in_bucket")),
    ).drop(gk, bk, "_prev_in_bucket", "_rank_in_bucket", "_prev_bucket_last")


def bucketed_running_sum(
    df: DataFrame,
    group_col: str,
    time_col: str,
    tie_cols: tuple[str, ...],
    value_col: str,
    output_col: str,
    bucket: str = "hour",
) -> DataFrame:
    """Running sum of ``value_col`` over rows of ``group_col`` ordered by
    ``time_col`` and ``tie_cols`` (ascending, NULLs last), rows with equal
    sort keys sharing one value, computed without a whole group in one task.

    Sums run per (group, UTC ``bucket``) in parallel; each bucket adds the
    total of the earlier buckets of its group, from a per-bucket summary.
    """
    gk, bk = "_group_key", "_bucket"
    keyed = df.withColumns({gk: group_key(group_col), bk: utc_floor(time_col, bucket)})
    order = [F.col(time_col).asc(), *[F.col(c).asc_nulls_last() for c in tie_cols]]
    in_bucket = Window.partitionBy(gk, bk).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = keyed.withColumn("_in_bucket", F.sum(value_col).over(in_bucket))
    totals = keyed.groupBy(gk, bk).agg(F.sum(value_col).alias("_total"))
    earlier = Window.partitionBy(gk).orderBy(bk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(gk, bk, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    joined = summed.join(offsets, [gk, bk], "left")
    return joined.withColumn(output_col, F.col("_in_bucket") + F.col("_offset")).drop(
        gk, bk, "_in_bucket", "_offset"
    )
