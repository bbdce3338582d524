"""Stored tables: append, truncate-and-reload, and SQL over the warehouse.

Parquet folders are the default store. JDBC counterparts write through Spark's
JDBC sink with batched inserts and one connection per partition; they need a
database driver on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.operators.upsert import PARTITION_COLUMNS, partition_column, partition_value


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """``df`` with the columns and types of ``schema``, matched by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def stored_schema(spark: SparkSession, path: str) -> T.StructType:
    return spark.read.parquet(path).schema


def append_table(spark: SparkSession, df: DataFrame, path: str, mode: str = "append") -> bool:
    """Write ``df`` to the Parquet table at ``path`` with a save mode, append by
    default, keeping the stored column types. Empty input changes nothing in
    any mode. Write failures raise. Returns whether anything was written.

    A table that :func:`~trafficlens.operators.upsert.write_partitioned` made
    stays partitioned by the same day or hour."""
    if df.isEmpty():
        return False
    schema = stored_schema(spark, path)
    units = [u for u, c in PARTITION_COLUMNS.items() if c in schema.names and c not in df.columns]
    for unit in units:
        time_col = "timestamp" if "timestamp" in df.columns else "period"
        df = df.withColumn(partition_column(unit), partition_value(time_col, unit))
    conform(df, schema).write.mode(mode).partitionBy(*map(partition_column, units)).parquet(path)
    return True


def truncate_reload(spark: SparkSession, df: DataFrame, path: str) -> None:
    """Replace the rows of the Parquet table at ``path`` with ``df``, keeping the
    table's column names and types; empty input leaves an empty table."""
    conform(df, stored_schema(spark, path)).write.mode("overwrite").parquet(path)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append", batch_size: int = 10000):
    """Append (or write with ``mode``) to a JDBC table; empty input is skipped."""
    if df.isEmpty():
        return False
    df.write.option("batchsize", batch_size).jdbc(url, table, mode=mode, properties=properties)
    return True


def jdbc_truncate_reload(df: DataFrame, url: str, table: str, properties: dict) -> None:
    """Truncate a JDBC table and load ``df``, keeping the table definition."""
    df.write.option("truncate", "true").jdbc(url, table, mode="overwrite", properties=properties)


def jdbc_query(
    spark: SparkSession,
    url: str,
    properties: dict,
    table: str | None = None,
    query: str | None = None,
    partition_column: str | None = None,
    lower_bound=None,
    upper_bound=None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a JDBC table or query. A large table is read in parallel by giving
    a numeric or time ``partition_column`` with its bounds."""
    reader = spark.read.format("jdbc").option("url", url).options(**properties)
    if query is not None:
        return reader.option("query", query).load()
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or spark.sparkContext.defaultParallelism))
        )
    return reader.load()


def warehouse_query(spark: SparkSession, sql: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Run ``sql`` with each DataFrame of ``tables`` visible under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
