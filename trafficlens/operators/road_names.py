"""One name for all spellings of a road."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def plain_name(name: str) -> str:
    """The name without accents and capitals, its words divided by single spaces."""
    letters = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return _WHITE_SPACE.sub(" ", letters.lower()).strip(" ")


@F.pandas_udf(StringType())
def _plain_names(names: pd.Series) -> pd.Series:
    return names.map(plain_name)


def unify_names(names: DataFrame, name: str = "denomination") -> DataFrame:
    """Every different name, the most frequent spelling of its road and its uses.

    Names that differ only in accents, capitals or white space are one road; the
    smallest of equally frequent spellings wins. NULLs are left out. Names are
    counted before they are normalised, so each is normalised once.
    """
    uses = names.where(F.col(name).isNotNull()).groupBy(F.col(name).alias("denomination"))
    uses = uses.agg(F.count(F.lit(1)).alias("uses")).withColumn("plain", _plain_names("denomination"))
    first = F.min(F.struct((-F.col("uses")).alias("fewer"), F.col("denomination").alias("road")))
    roads = uses.groupBy("plain").agg(first["road"].alias("road"))
    return uses.join(roads, "plain").select("denomination", "road", "uses")
