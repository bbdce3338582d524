"""Rounding as the dashboard shows figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column | str, digits: int = 2) -> Column:
    """Scale by 10**digits in double precision, round half to even, scale back.

    0.125 gives 0.12 and 1.015 gives 1.01, as NumPy rounds; Spark's ``round``
    and ``bround`` differ on one of the two.
    """
    c = F.col(value) if isinstance(value, str) else value
    scale = F.lit(float(10**digits))
    return F.rint(c * scale) / scale
