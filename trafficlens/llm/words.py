"""Words of a text as Spark array columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WHITE_SPACE = " \t\n\x0b\x0c\r"


def text_of(column: str | Column) -> Column:
    """The text, with NULL as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("string")


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, CAPITALS, CAPITALS.lower())


def spaced_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space."""
    plain = F.translate(text, WHITE_SPACE[1:], " " * (len(WHITE_SPACE) - 1))
    return F.array_remove(F.split(plain, " "), "")


def letter_words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all characters beyond ASCII, A-Z
    in lower case."""
    return F.array_remove(F.split(ascii_lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def row_key(key: str, text: str) -> Column:
    """Tells rows apart by key and text, also where the key is NULL or repeats."""
    return F.struct(F.col(key).alias("key"), F.xxhash64(text_of(text)).alias("text"))
