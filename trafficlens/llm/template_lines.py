"""Line deduplication by log templates.

Lines are parsed by a tree of fixed depth: the number of tokens, the leading
tokens, then the rest in blocks. Tokens that hold a digit are variable fields,
and so is any one block, so lines that differ only there share a template. A
template found in enough documents that aren't copies of each other is
boilerplate, and its lines are dropped from every document. Documents are told
apart by groups of near copies, so what only copies of one text share is left
to document deduplication.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructType

from trafficlens.llm.near_duplicates import link_documents
from trafficlens.llm.storage import keep
from trafficlens.llm.word_hashes import cut_batches, hash_words, join_texts, mix
from trafficlens.llm.words import row_key, text_of

LEADING = 2  # tokens on the second level of the tree
BLOCKS = 3  # parts of the rest, one of which may vary
MIN_TOKENS = 3  # shorter lines recur by chance
MIN_VARIED = 8  # tokens from which a block may vary
MIN_PLACES = 5  # groups of near copies that make a template boilerplate
LONG = 20  # fixed tokens that don't recur by chance, so two groups are enough
COPY_SHINGLE = 2  # words; copies stay linked when each has 2 % of its words replaced
FIELD = b"<*>"  # stands for a token that holds a digit

_BASE = np.uint64(0xD6E8FEB86659FD93)
_FIELD = hash_words(np.frombuffer(FIELD, np.uint8))[2][0]
_DIGIT = np.isin(np.arange(256), list(b"0123456789"))


def _templates(words: np.ndarray, heads: np.ndarray, n: np.ndarray) -> pa.Array:
    """Hashes of the templates that each line belongs to, the most exact first.

    ``words`` are the hashes of all tokens, ``heads`` and ``n`` the first token
    of each line and their number.
    """
    powers = np.full(n.max(initial=1), _BASE)
    powers[0] = 1
    within = np.arange(len(words)) - np.repeat(heads, n)
    sums = np.append(np.uint64(0), np.cumsum(words * np.multiply.accumulate(powers)[within]))
    size = -((LEADING - n) // BLOCKS)
    found = [sums[heads + n] - sums[heads]]
    for k in range(BLOCKS):
        first, last = (heads + np.clip(LEADING + j * size, 0, n) for j in (k, k + 1))
        found.append(found[0] - (sums[last] - sums[first]))
    kinds = n[:, None] * (BLOCKS + 1) + np.arange(BLOCKS + 1)
    hashes = mix(np.stack(found, axis=1) + mix(kinds.astype(np.uint64))).view(np.int64)
    wanted = (np.arange(BLOCKS + 1) == 0) | (n >= MIN_VARIED)[:, None]
    offsets = np.append(0, np.cumsum(wanted.sum(axis=1)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[wanted]))


def _with_letter(content: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each of the tokens holds a letter of any script."""
    tokens = (content[a:b].tobytes().decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True))
    return np.fromiter((any(map(str.isalpha, token)) for token in tokens), bool, len(starts))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of (doc, text) to the rows of :func:`parse_lines`."""
    for batch in cut_batches(batches):
        content, offsets = join_texts(batch["text"])
        starts, ends, words = hash_words(content)
        numbered = np.searchsorted(starts, np.flatnonzero(_DIGIT[content]), "right") - 1
        words[numbered] = _FIELD
        breaks = np.flatnonzero(content == ord("\n"))
        number = np.searchsorted(breaks, starts)
        heads = np.flatnonzero(np.diff(number, prepend=-1))
        n = np.diff(heads, append=len(words))
        fields = words == _FIELD
        varies = np.repeat(np.logical_or.reduceat(fields, heads) if len(heads) else fields, n)
        fixed = ~fields
        looked_at = np.flatnonzero(varies & fixed)
        fixed[looked_at] = _with_letter(content, starts[looked_at], ends[looked_at])
        doc = np.searchsorted(offsets, starts[heads], "right") - 1
        counted = np.append(0, np.cumsum(fixed))
        yield pa.RecordBatch.from_pydict(
            {
                "doc": batch["doc"].take(pa.array(doc)),
                "line": pa.array(number[heads] - np.searchsorted(breaks, offsets)[doc], pa.int32()),
                "n": pa.array(n, pa.int32()),
                "words": pa.array(counted[heads + n] - counted[heads], pa.int32()),
                "templates": _templates(words, heads, n),
            }
        )


def parse_lines(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """One row per line that holds a token: doc, line (its number from 0), n
    (tokens), words (fixed tokens) and templates.

    In lines with variable fields only tokens with a letter count as fixed, so
    the rows of a table of numbers have none.
    """
    texts = docs.select(row_key(doc_id, text).alias("doc"), text_of(text).alias("text"))
    parsed = StructType([texts.schema["doc"]])
    for name in ("line", "n", "words"):
        parsed.add(name, IntegerType())
    return texts.mapInArrow(_parse, parsed.add("templates", ArrayType(LongType())))


def recurring_lines(lines: DataFrame, min_places: int = MIN_PLACES) -> DataFrame:
    """doc, copy (the hash of its text), line, template and words for the lines
    whose template is found in as many different texts as boilerplate needs."""
    places = lines.where(F.col("n") >= MIN_TOKENS).select(
        "doc", F.col("doc.text").alias("copy"), "line", "n", "words", F.posexplode("templates").alias("varied", "template")
    )
    # A varied block may have held as many of the words as fit in it.
    block = F.when(F.col("varied") > 0, F.ceil((F.col("n") - LEADING) / BLOCKS)).otherwise(0)
    places = places.select("doc", "copy", "line", "template", (F.col("words") - block).alias("words")).where("words > 0")
    # Most templates are found in one text, which one pass of minima and maxima tells.
    spread = places.groupBy("template").agg(
        F.count("*").alias("rows"), F.max("words").alias("most"), F.min("copy").alias("a"), F.max("copy").alias("b")
    )
    spread = keep(spread.where((F.col("a") < F.col("b")) & (F.col("rows") >= _enough("most", min_places))), "templates")
    found = keep(places.join(spread.select("template"), "template", "left_semi"), "recurring-lines")
    return found.join(_widespread(found, "copy", min_places), "template", "left_semi")


def _enough(words: str, min_places: int) -> Column:
    """Places that make a template with so many fixed words boilerplate."""
    return F.when(F.col(words) >= LONG, min(2, min_places)).otherwise(min_places)


def _widespread(found: DataFrame, place: str, min_places: int) -> DataFrame:
    """The templates of ``found`` that are boilerplate by the number of their places."""
    places = found.groupBy("template", place).agg(F.max("words").alias("words"))
    places = places.groupBy("template").agg(F.count("*").alias("places"), F.max("words").alias("words"))
    return places.where(F.col("places") >= _enough("words", min_places)).select("template")


def copy_groups(docs: DataFrame, found: DataFrame, doc_id: str, text: str) -> DataFrame:
    """copy, place for the texts in ``found`` that have near copies there: the
    hash of a text and that of its group.

    Only one row of each text is compared, and none of the texts without a
    recurring line.
    """
    chosen = found.groupBy("copy").agg(F.min(F.xxhash64("doc")).alias("node"))
    rows = docs.select(F.xxhash64(row_key(doc_id, text)).alias("node"), text_of(text).alias("text"))
    rows = rows.join(chosen.select("node"), "node", "left_semi").select(F.xxhash64("text").alias("copy"), "text")
    linked = link_documents(keep(rows, "recurring-texts"), "copy", shingle=COPY_SHINGLE).where("not kept")
    return linked.select(F.col("doc_id").alias("copy"), F.col("component_id").alias("place")).distinct()


def boilerplate_lines(docs: DataFrame, doc_id: str, text: str, min_places: int = MIN_PLACES) -> DataFrame:
    """doc, line for the lines whose template is found in at least ``min_places``
    groups of near copies, or in two if it is long; a text without near copies is
    a group of its own."""
    found = keep(recurring_lines(keep(parse_lines(docs, doc_id, text), "lines"), min_places), "candidates")
    copies = keep(copy_groups(docs, found, doc_id, text), "copy-groups")
    placed = found.join(copies, "copy", "left").withColumn("place", F.coalesce("place", "copy"))
    return found.join(_widespread(placed, "place", min_places), "template", "left_semi").select("doc", "line")


def drop_boilerplate(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", min_places: int = MIN_PLACES
) -> DataFrame:
    """``row`` (all input columns as one struct), text (without boilerplate
    lines), n_lines and n_dropped.

    The lines that stay keep their order and content; lines without a token
    stay. A NULL or empty text gives an empty text. Equal rows get equal
    results, whatever their number.
    """
    found = boilerplate_lines(docs, doc_id, text, min_places).groupBy("doc")
    found = keep(found.agg(F.sort_array(F.collect_set("line")).alias("dropped")), "dropped-lines")
    rows = docs.select(F.struct("*").alias("row"), row_key(doc_id, text).alias("doc")).join(found, "doc", "left")
    rows = rows.select("row", F.split(text_of(f"row.{text}"), "\n").alias("_lines"), F.coalesce("dropped", F.array()).alias("_dropped"))
    every = F.sequence(F.lit(0), F.size("_lines") - 1)
    rows = rows.select("row", "_lines", "_dropped", F.array_except(every, "_dropped").alias("_kept"))
    return rows.select(
        "row",
        F.array_join(F.transform("_kept", lambda i: F.get("_lines", i)), "\n").alias("text"),
        F.size("_lines").alias("n_lines"),
        F.size("_dropped").alias("n_dropped"),
    )
