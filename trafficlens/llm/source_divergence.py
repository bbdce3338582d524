"""Which words set a source apart from the other sources of its language.

Each task counts the terms of its documents and stores them by a digest of 64
bits; a term is spelled out once in a task. Only the digests are shuffled and
counted. Terms are read again for digests that occur in enough documents: the
least and the greatest term of a digest differ exactly where several terms share
it, and those are then counted apart. Results get their text at the very end.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.llm.storage import keep
from trafficlens.llm.words import text_of

# A-Z in lower case, other letters and all bytes beyond ASCII as they are, the rest blank.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
PART = 1 << 22  # bytes of a text that are split at once
HELD = 1_000_000  # counts that a task holds before it passes them on
SCALE = 1_000_000_000  # shares are whole parts of this
COUNTS_SCHEMA = "lang string, source string, digest bigint, n bigint, docs bigint, term string"
TERM_KEY = ["lang", "digest", "apart"]


def digest64(term: bytes) -> int:
    """A signed 64-bit digest."""
    value = xxhash.xxh3_64_intdigest(term)
    return value - (1 << 64) if value >> 63 else value


def _parts(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text, part by part."""
    plain = text.translate(_TERM_BYTES)
    start = 0
    while start < len(plain):
        stop = plain.find(b" ", start + PART)
        stop = len(plain) if stop < 0 else stop
        yield plain[start:stop].split()
        start = stop


def _counter(digest: Callable[[bytes], int], spell_all: bool = False):
    """Turns (lang, source, text) into the counts of each task. A row without a
    digest stands for the group itself. Without ``spell_all`` only the first of
    the counts that are passed on together has the term's text."""

    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        spelled: set[bytes] = set()
        for (lang, source), (uses, docs) in held.items():
            terms = list(uses)
            texts = terms if spell_all else [None if t in spelled else t for t in terms]
            spelled.update(terms)
            columns = [
                pa.array([lang] * (len(terms) + 1), pa.string()),
                pa.array([source] * (len(terms) + 1), pa.string()),
                pa.array([None, *map(digest, terms)], pa.int64()),
                pa.array([0, *uses.values()], pa.int64()),
                pa.array([0, *map(docs.__getitem__, terms)], pa.int64()),
                pa.array([None, *texts], pa.binary()).cast(pa.string()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "digest", "n", "docs", "term"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts, strict=True):
                uses, docs = held.setdefault((lang, source), (Counter(), Counter()))
                seen: set[bytes] = set()
                for terms in _parts(text.as_py()):
                    uses.update(terms)
                    seen.update(terms)
                docs.update(seen)
            if sum(len(uses) for uses, _ in held.values()) > HELD:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    return run


def _share(n: str, total: str, prior: int) -> Column:
    """Smoothed share of a term in whole parts of SCALE, from 1 on."""
    return F.expr(f"1 + {SCALE} * CAST({n} + {prior} AS DECIMAL(20,0)) DIV ({total} + {prior} * terms)")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums the distances of every two sources over the terms of a task.

    A term comes with the places and shares of the sources that use it; all
    others have the share of an unused term, listed in ``unused``.
    """
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        places, shares = batch["places"], batch["shares"]
        for lang in set(langs.tolist()):
            rows = np.flatnonzero(langs == lang)
            unused = batch["unused"][int(rows[0])].values.to_numpy()
            values = np.repeat(unused[None, :], len(rows), axis=0)
            chosen = places.take(pa.array(rows))
            lengths = chosen.value_lengths().to_numpy()
            line = np.repeat(np.arange(len(rows)), lengths)
            values[line, chosen.flatten().to_numpy()] = shares.take(pa.array(rows)).flatten().to_numpy()
            total = totals.setdefault(lang, np.zeros((len(unused), len(unused)), np.int64))
            for place in range(len(unused)):
                total[place] += np.abs(values - values[:, [place]]).sum(axis=0)
    for lang, total in totals.items():
        one, other = np.indices(total.shape)
        columns = [pa.array([lang] * total.size, pa.string()), *map(pa.array, (one.ravel(), other.ravel(), total.ravel()))]
        yield pa.RecordBatch.from_arrays(columns, ["lang", "one", "other", "value"])


def _frequent(counts: DataFrame, apart: Column, min_docs: int) -> DataFrame:
    """Uses of each frequent term in its source (n) and in its language (lang_n)."""
    used = counts.where(F.col("digest").isNotNull()).select("lang", "source", "digest", apart.alias("apart"), "n", "docs")
    # Dealt by the digest alone, so that both sums need one shuffle.
    by_source = used.repartition("digest").groupBy("source", *TERM_KEY)
    by_source = by_source.agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    in_lang = Window.partitionBy(*TERM_KEY)
    totals = {"lang_n": F.sum("n").over(in_lang), "docs": F.sum("docs").over(in_lang)}
    return by_source.withColumns(totals).where(F.col("docs") >= min_docs).drop("docs")


def compare_sources(
    docs: DataFrame,
    lang: str = "lang",
    source: str = "source",
    text: str = "text",
    min_docs: int = 30,
    prior: int = 5,
    top: int = 50,
    digest: Callable[[bytes], int] = digest64,
) -> DataFrame:
    """lang, source, part, item, value and rank for every source of a language.

    Terms are runs of letters and of characters beyond ASCII, A-Z in lower case;
    those in at least ``min_docs`` documents of a language count. A term's share
    in a source or language is smoothed by ``prior`` uses of every term and
    given in billionths. Part ``pair`` ranks the other sources by how far their
    shares lie apart in total, part ``term`` the ``top`` terms that the source
    uses more than its language does. Equal values rank by the item's bytes.

    NULL in any column counts as ''. A source without terms is compared by the
    prior alone, and every distance is 0 in a language without frequent terms.
    Repeated rows count each time. An empty table gives no rows.
    """
    given = docs.select(text_of(lang).alias("lang"), text_of(source).alias("source"), text_of(text).alias("text"))
    counts = keep(given.mapInArrow(_counter(digest), COUNTS_SCHEMA), "term-counts")
    kept = keep(_frequent(counts, F.lit(""), min_docs), "frequent-terms")
    texts = counts.where(F.col("term").isNotNull()).join(kept.select("digest").distinct(), "digest", "left_semi")
    texts = keep(texts.groupBy("digest").agg(F.min("term").alias("text"), F.max("term").alias("last")), "term-texts")
    shared = texts.where(F.col("text") != F.col("last"))
    if not shared.isEmpty():
        spelled = given.mapInArrow(_counter(digest, spell_all=True), COUNTS_SCHEMA).join(shared, "digest", "left_semi")
        split = _frequent(spelled, F.col("term"), min_docs)
        kept = keep(kept.join(shared, "digest", "left_anti").unionByName(split), "frequent-terms")

    langs = kept.select(*TERM_KEY, "lang_n").distinct()
    langs = langs.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left")
    sources = sources.join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    sources = keep(sources.withColumn("place", place.cast("long")), "compared-sources")

    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share("n", "total", prior))
    unused = F.when(F.col("terms") > 0, _share("0", "total", prior)).otherwise(F.lit(0))
    listed = F.array_sort(F.collect_list(F.struct("place", unused.alias("share"))))
    unused = sources.groupBy("lang").agg(listed["share"].alias("unused"))
    per_term = shares.groupBy(*TERM_KEY).agg(F.collect_list(F.struct("place", "share")).alias("uses"))
    per_term = per_term.join(unused, "lang").select(
        "lang", F.col("uses.place").alias("places"), F.col("uses.share").alias("shares"), "unused"
    )
    apart = per_term.mapInArrow(_distances, "lang string, one bigint, other bigint, value bigint")
    apart = apart.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    names = sources.select("lang", "source", F.col("place"))
    pairs = names.withColumnRenamed("place", "one").join(
        names.select("lang", F.col("source").alias("item"), F.col("place").alias("other")), "lang"
    )
    pairs = pairs.where(F.col("one") != F.col("other")).join(apart, ["lang", "one", "other"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    more = shares.withColumn("value", F.col("share") - _share("lang_n", "lang_total", prior)).where("value > 0")
    highest = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    leading = more.withColumn("rank", F.rank().over(highest)).where(F.col("rank") <= top)
    term = F.when(F.col("apart") == "", F.col("text")).otherwise(F.col("apart"))
    terms = leading.join(texts, "digest").select(
        "lang", "source", F.lit("term").alias("part"), term.alias("item"), "value"
    )
    in_order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = pairs.unionByName(terms).withColumn("rank", F.row_number().over(in_order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
