"""Quality rules for documents, compiled into Spark projections.

``RULES`` is a table of thresholds on ratios of a text: symbols, exclamation
marks, stop words, word length and repeated lines. :func:`judge` evaluates the
whole table for every document without a shuffle and without user functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.storage import select_rows
from trafficlens.llm.words import spaced_words, text_of

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for with on as by this be are was at or an it from a "
    "der die und den von zu mit das ist des im für auf nicht sich ein eine dem auch es an als "
    "le la les de et un une du en que qui dans pour par sur au avec est ce il "
    "el los las y del se con una por su al lo como no"
).split()

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

WINDOW = 5  # words in a window whose repetition counts


@dataclass(frozen=True)
class Rule:
    """A document passes when ``part / whole`` lies in [low, high].

    ``part`` and ``whole`` name counts made by :func:`measure`. The rule holds
    for documents of at least ``min_words`` words; shorter ones pass it.
    """

    name: str
    part: str
    whole: str
    low: float = 0.0
    high: float = float("inf")
    min_words: int = 0


RULES = (
    Rule("word length", "word_chars", "n_words", low=2, high=15),
    Rule("symbols per word", "n_symbols", "n_words", high=0.1),
    Rule("exclamation marks per word", "n_exclamations", "n_words", high=0.2),
    Rule("share of stop words", "n_stop_words", "n_words", low=0.05, min_words=30),
    Rule("share of repeated lines", "n_dup_lines", "n_lines", high=0.5),
)


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _repeated_words(rows: DataFrame) -> DataFrame:
    """Add n_repeat_words: words inside windows that occur twice or more.

    Windows are compared by hash; only texts with equal hashes are sorted, and
    there the words themselves decide.
    """

    def word(i: Column) -> Column:
        return F.get("_words", i)

    rows = rows.withColumn(
        "_hashes",
        F.when(
            F.size("_words") > WINDOW,
            F.transform(
                F.sequence(F.lit(0), F.size("_words") - WINDOW),
                lambda i: F.xxhash64(*[word(i + k) for k in range(WINDOW)]),
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    rows = rows.withColumn(
        "_ranked",
        F.when(
            F.size(F.array_distinct("_hashes")) < F.size("_hashes"),
            F.sort_array(F.transform("_hashes", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )

    def same(x: Column, other: Column) -> Column:
        words = [word(x["i"] + k) == word(other["i"] + k) for k in range(WINDOW)]
        return F.coalesce(reduce(and_, words, x["h"] == other["h"]), F.lit(False))

    rows = rows.withColumn(
        "_starts",
        F.sort_array(
            F.transform(
                F.filter(
                    "_ranked",
                    lambda x, k: F.when(k > 0, same(x, F.get("_ranked", k - 1))).otherwise(False)
                    | same(x, F.get("_ranked", k + 1)),
                ),
                lambda x: x["i"],
            )
        ),
    )
    covered = F.transform(
        "_starts",
        lambda start, k: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", k + 1) - start, F.lit(WINDOW))),
    )
    return rows.withColumn(
        "n_repeat_words",
        F.coalesce(F.aggregate(covered, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long")),
    )


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Counts of every document: ``row`` (all input columns as one struct),
    n_words, word_chars, n_symbols, n_exclamations, n_stop_words, n_lines,
    n_dup_lines and n_repeat_words, all long.

    A NULL or empty text has zero everywhere. Lines without a word don't count.
    """
    rows = docs.select(F.struct("*").alias("row"), text_of(text).alias("_text"))
    rows = rows.select(
        "row",
        "_text",
        spaced_words(F.col("_text")).alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    rows = rows.select(
        "row",
        "_words",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.translate("_text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        _count_of(F.col("_text"), "#*$%&|<>").alias("n_symbols"),
        _count_of(F.col("_text"), "!").alias("n_exclamations"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
    )
    return _repeated_words(rows).drop("_words", "_hashes", "_ranked", "_starts")


def _passes(rule: Rule) -> Column:
    part, whole = F.col(rule.part), F.col(rule.whole)
    fits = (part >= rule.low * whole) & (part <= rule.high * whole if rule.high != float("inf") else F.lit(True))
    return fits | (F.col("n_words") < rule.min_words)


def judge(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """:func:`measure` with base_failed and kept.

    ``base_failed``: under 10 words, or more than a fifth of the words repeat.
    ``kept``: not base_failed, and every rule passes.
    """
    n, repeated = F.col("n_words"), F.col("n_repeat_words")
    measured = measure(docs, text).withColumn("base_failed", (n < 10) | (100 * repeated > 20 * n))
    return measured.withColumn("kept", ~F.col("base_failed") & reduce(and_, map(_passes, rules)))


def keep_good(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their columns as they came."""
    return select_rows(judge(docs, text), F.col("kept"))
