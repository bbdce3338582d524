"""CSV export of the stats history.

Times are written as ``yyyy-MM-dd HH:mm:ss`` in UTC whatever the session zone,
NULL as an empty field, and a field holding a comma, quote or line break is
quoted with quotes doubled. Spaces around values are kept. Each part file has
its own header line, so the export is written in parallel and any part reads
on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions import event_time
from trafficlens.functions.time import MICROS_PER_DAY, MICROS_PER_HOUR, MICROS_PER_MINUTE, MICROS_PER_SECOND

_CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def utc_text(ts: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an instant in UTC."""
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    day = F.date_from_unix_date(((micros - of_day) / F.lit(MICROS_PER_DAY)).cast("int"))

    def two(unit: int, modulo: int) -> Column:
        return F.lpad((F.floor(of_day / F.lit(unit)) % F.lit(modulo)).cast("string"), 2, "0")

    return F.concat(
        F.date_format(day, "yyyy-MM-dd"),
        F.lit(" "),
        two(MICROS_PER_HOUR, 24),
        F.lit(":"),
        two(MICROS_PER_MINUTE, 60),
        F.lit(":"),
        two(MICROS_PER_SECOND, 60),
    )


def write_csv(df: DataFrame, path: str, time_cols: tuple[str, ...] = ("period",)) -> None:
    """Write ``df`` as UTF-8 CSV with a header, times as UTC text."""
    out = df.withColumns({c: utc_text(c) for c in time_cols})
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, time_cols: tuple[str, ...] = ("period",)):
    """Read an export back with its types; times are read as UTC."""
    as_text = T.StructType(
        [T.StructField(f.name, T.StringType() if f.name in time_cols else f.dataType) for f in schema.fields]
    )
    # The writer puts NULL as an empty field and an empty text as "". Spark's
    # reader maps both to NULL when nullValue is the empty string, so a control
    # character that never occurs in exported text stands in for it.
    reader = spark.read.schema(as_text).options(**_CSV_OPTIONS).option("multiLine", "true")
    df = reader.option("nullValue", "\u0001").csv(path)
    return df.withColumns({c: event_time(c) for c in time_cols})
