"""Matching the tokens of two tokenizers over the same texts.

Tokens are intervals of bytes. All tokens of both sides are sorted by their
start; a group breaks where a start reaches the greatest end so far, and what
overlaps stays together. Every token of one side is linked with every token of
the other side in its group. How many documents link two ids tells which ids
mean the same.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.llm.chunks import TextEncoder
from trafficlens.llm.storage import keep
from trafficlens.llm.words import text_of

TOGETHER = 1 << 19  # characters of the texts that are aligned at once
CROWDED = 256  # links from which a group is counted by its different ids
FREQUENT = 1 << 17  # id pairs whose counts every task gets; 2 MB
SECOND = 1 << 32  # an id pair is first * SECOND + second

COUNTED = ["n_a", "n_b", "n_groups", "n_links"]
LISTS = ["pairs", "links"]


def _level_bytes() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for: printable
    Latin-1 characters stand for themselves, the other bytes follow from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class PlainEncoder(TextEncoder):
    """Ids of texts in which the strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        super().__init__(path)
        self._tokenizer.encode_special_tokens = True

    def token_bytes(self) -> list[bytes]:
        """The bytes of each id."""
        level = _level_bytes()
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        found = [b""] * (max(vocabulary.values()) + 1)
        for token, number in vocabulary.items():
            if all(c in level for c in token):
                found[number] = bytes(level[c] for c in token)
        return found


def piece_bytes(model) -> list[bytes]:
    """The bytes of each id of a sentencepiece model."""
    found = []
    for number in range(model.get_piece_size()):
        piece = model.id_to_piece(number)
        as_byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
        found.append(bytes([int(as_byte[1], 16)]) if as_byte else piece.replace("▁", " ").encode())
    return found


def group_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The number of each interval's group, counted from 0 in order of place."""
    order = np.lexsort((ends, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.ones(len(order), np.int64)
    breaks[1:] = starts[order][1:] >= reach[:-1]
    groups = np.empty(len(order), np.int64)
    groups[order] = np.cumsum(breaks) - 1
    return groups


def _lengths(parts: list) -> np.ndarray:
    return np.fromiter(map(len, parts), np.int64, len(parts))


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(values, first) if len(first) else values


class Aligner:
    """Aligns a byte-level tokenizer (``.json``) with a sentencepiece model."""

    def __init__(self, first: str, second: str):
        import sentencepiece

        self._first = PlainEncoder(first)
        self._second = sentencepiece.SentencePieceProcessor(model_file=second)
        self._bytes = [self._first.token_bytes(), piece_bytes(self._second)]
        self._sizes = [_lengths(tokens) for tokens in self._bytes]
        self._n_ids = max(map(len, self._bytes))
        # Every id as text with what may follow it.
        self._names = np.array([f"{i}{mark}" for mark in ",|;" for i in range(self._n_ids)], object)

    def _encode(self, texts: list[str]) -> list[list[np.ndarray]]:
        """The ids of both sides; none where a side doesn't spell the text."""
        first = [np.frombuffer(ids, self._first.dtype) for ids in self._first.encode([" " + t for t in texts])]
        second = [np.array(ids, np.int64) for ids in self._second.encode(texts, num_threads=1)]
        for at, text in enumerate(texts):
            plain = b" " + text.encode()
            sides = zip(self._bytes, (first[at], second[at]), strict=True)
            if not text or any(b"".join(map(known.__getitem__, ids.tolist())) != plain for known, ids in sides):
                first[at] = second[at] = np.zeros(0, np.int64)
        return [first, second]

    def _pairs(self, owner, first, second, n_first, n_second) -> tuple[np.ndarray, np.ndarray]:
        """Keys (text, first id, second id) in order, and how many links each has."""
        begin_first, begin_second = np.cumsum(n_first) - n_first, np.cumsum(n_second) - n_second
        crowded = n_first * n_second > CROWDED
        times = np.repeat(np.where(crowded, 0, n_second), n_first)
        one = np.repeat(np.arange(len(first)), times)
        nth = np.arange(len(one)) - np.repeat(np.cumsum(times) - times, times)
        other = np.repeat(np.repeat(begin_second, n_first), times) + nth
        base = np.repeat(owner, n_first) * self._n_ids
        keys, links = np.unique(((base + first)[one]) * self._n_ids + second[other], return_counts=True)
        if not crowded.any():
            return keys, links
        parts = [(keys, links)]
        for group in np.flatnonzero(crowded):
            a, b = begin_first[group], begin_second[group]
            ones, uses = np.unique(first[a : a + n_first[group]], return_counts=True)
            others, other_uses = np.unique(second[b : b + n_second[group]], return_counts=True)
            keys = (owner[group] * self._n_ids + ones)[:, None] * self._n_ids + others
            parts.append((keys.ravel(), np.outer(uses, other_uses).ravel()))
        return _sum_by_key(*map(np.concatenate, zip(*parts, strict=True)))

    def align(self, texts: list[str]) -> list[pa.Array]:
        """Columns COUNTED, groups, pairs and links for each text."""
        ids = self._encode(texts)
        sizes = [_lengths(side) for side in ids]
        first, second = (np.concatenate(side).astype(np.int64) for side in ids)
        lengths = [known[side] for known, side in zip(self._sizes, (first, second), strict=True)]
        # All texts lie one behind the other, so groups never cross them.
        ends = np.concatenate([np.cumsum(side) for side in lengths])
        groups = group_intervals(ends - np.concatenate(lengths), ends)
        n_all = int(groups.max(initial=-1)) + 1
        of_first, of_second = groups[: len(first)], groups[len(first) :]
        n_first, n_second = np.bincount(of_first, minlength=n_all), np.bincount(of_second, minlength=n_all)
        owner = np.repeat(np.arange(len(texts)), sizes[0])[np.cumsum(n_first) - n_first]
        n_groups = np.bincount(owner, minlength=len(texts))

        keys, links = self._pairs(owner, first, second, n_first, n_second)
        text_of_key, pair = np.divmod(keys, self._n_ids**2)
        starts = np.searchsorted(text_of_key, np.arange(len(texts) + 1)).astype(np.int32)
        one, other = np.divmod(pair, self._n_ids)
        n_links = np.diff(np.concatenate([[0], np.cumsum(links)])[starts])

        marks = np.zeros(len(groups), np.int64)
        marks[np.cumsum(n_first) - 1] = 1
        marks[len(first) + np.cumsum(n_second) - 1] = 2
        side = np.repeat([0, 1], [len(first), len(second)])
        order = np.argsort(groups * 2 + side, kind="stable")
        names = self._names[(marks * self._n_ids + np.concatenate([first, second]))[order]].tolist()
        stops = np.cumsum(sizes[0] + sizes[1]).tolist()
        written = ["".join(names[a:b])[:-1] for a, b in zip([0, *stops], stops, strict=False)]
        return [
            *(pa.array(column, pa.int64()) for column in (*sizes, n_groups, n_links)),
            pa.array(written, pa.string()),
            pa.ListArray.from_arrays(starts, pa.array(one * SECOND + other, pa.int64())),
            pa.ListArray.from_arrays(starts, pa.array(links, pa.int64())),
        ]


@lru_cache(maxsize=2)
def aligner(first: str, second: str) -> Aligner:
    """The aligner of two files, kept for all tasks of a Python worker."""
    return Aligner(first, second)


def _portions(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Ranges of rows whose texts are aligned together."""
    start = length = 0
    for at, size in enumerate(pc.utf8_length(texts).to_pylist()):
        length += size
        if length >= TOGETHER:
            yield start, at + 1
            start, length = at + 1, 0
    if start < len(texts):
        yield start, len(texts)


def align_tokens(docs: DataFrame, first: str, second: str, text: str = "text") -> DataFrame:
    """``row`` (the input columns other than the text, as one struct), n_a, n_b,
    n_groups, n_links, groups, pairs and links.

    ``first`` is a tokenizers file, ``second`` a sentencepiece model, both
    present on every machine. ``first`` encodes the text behind one space, which
    ``second`` puts there itself. ``groups`` lists the ids of both sides group by
    group as ``a1,a2|b1;a3|b2,b3``. ``pairs`` has the different id pairs that are
    linked, ``links`` how often each is. A NULL or empty text has no tokens, nor
    has one that the tokens of a side don't spell exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in _portions(batch["_text"]):
                part = batch.slice(start, stop - start)
                columns = aligner(first, second).align(part["_text"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["row"], *columns], ["row", *COUNTED, "groups", *LISTS])

    others = [F.col(c) for c in docs.columns if c != text]
    rows = docs.select(F.struct(*others).alias("row"), text_of(text).alias("_text"))
    lists = [T.StructField(c, T.ArrayType(T.LongType())) for c in LISTS]
    counted = [T.StructField(c, T.LongType()) for c in COUNTED]
    schema = T.StructType([rows.schema["row"], *counted, T.StructField("groups", T.StringType()), *lists])
    return rows.mapInArrow(run, schema)


def _look_up(frequent, rare: bool):
    """Adds up the links of frequent pairs by document, or lists those of all others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, docs, best = frequent.value
        for batch in batches:
            pairs, links = (batch[c].flatten().to_numpy() for c in LISTS)
            lengths = pc.fill_null(batch["pairs"].value_lengths(), 0).to_numpy()
            number = np.repeat(batch["number"].to_numpy(), lengths)
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            if rare:
                columns = [pa.array(c[~found]) for c in (number, pairs, links)]
                yield pa.RecordBatch.from_arrays(columns, ["number", "pair", "links"])
                continue
            links = np.where(found, links, 0)
            sums = []
            for values in (links * best[at], links * docs[at]) if len(known) else (links, links):
                total = np.concatenate([[0], np.cumsum(values)])
                stops = np.cumsum(lengths)
                sums.append(pa.array(total[stops] - total[stops - lengths], pa.int64()))
            names = [*batch.schema.names[: -len(LISTS)], "n_best", "count_sum"]
            yield pa.RecordBatch.from_arrays([*batch.columns[: -len(LISTS)], *sums], names)

    return run


def count_pairs(aligned: DataFrame) -> DataFrame:
    """pair, docs (documents that link its ids) and best: whether no other pair
    of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    counts = keep(counts.withColumn("first", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("first").agg(F.max("docs").alias("most"))
    return counts.join(most, "first").select("pair", "docs", (F.col("docs") == F.col("most")).cast("long").alias("best"))


def weigh_links(aligned: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """The columns of :func:`align_tokens` other than the lists, and per document
    n_best (links to the most common partner of their first id) and count_sum
    (documents with the linked pair, added up over all links).

    The counts of the ``frequent`` most common pairs go to every task; those of
    all other pairs are joined.
    """
    spark = aligned.sparkSession
    others = [c for c in aligned.columns if c not in LISTS]
    aligned = keep(aligned.select(F.monotonically_increasing_id().alias("number"), *others, *LISTS), "aligned")
    counts = keep(count_pairs(aligned), "weighed-pairs")
    top = counts.orderBy(F.desc("docs"), "pair").limit(frequent).toPandas().sort_values("pair")
    shared = spark.sparkContext.broadcast(tuple(top[c].to_numpy(np.int64) for c in ("pair", "docs", "best")))

    rare = aligned.select("number", *LISTS).mapInArrow(_look_up(shared, True), "number bigint, pair bigint, links bigint")
    rare = rare.join(counts, "pair").groupBy("number")
    rare = rare.agg(
        F.sum(F.col("links") * F.col("best")).alias("rare_best"), F.sum(F.col("links") * F.col("docs")).alias("rare_sum")
    )
    sums = [T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())]
    totals = aligned.mapInArrow(_look_up(shared, False), T.StructType([*aligned.drop(*LISTS).schema, *sums]))
    joined = totals.join(rare, "number", "left").na.fill(0, ["rare_best", "rare_sum"])
    return joined.select(
        *others,
        (F.col("n_best") + F.col("rare_best")).alias("n_best"),
        (F.col("count_sum") + F.col("rare_sum")).alias("count_sum"),
    )
