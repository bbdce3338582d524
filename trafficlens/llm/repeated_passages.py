"""Passages that repeat within or across documents, by blockwise suffix sorting.

A string of ``size`` bytes repeats when the suffixes that start with it are
neighbours in suffix order. Suffixes are sorted one bucket at a time, and only
those of strings that may repeat:

1. Each string of ``size`` bytes has an anchor, the gram of the least hash in
   it. Equal strings have equal anchors at equal distances, so strings meet in
   the bucket of their anchor. Runs of strings with equal surroundings are
   settled by a hash of these, once for all copies.
2. The rest of a bucket's text is sorted. The ranks of a difference cover's
   suffixes are computed first, by doubling. Any two suffixes reach the cover
   after the same few bytes, so their long ties end in one comparison of ranks.

A block of whole buckets is in memory at a time. A crowded bucket isn't sorted,
as its text has no bound: there each string is counted by its hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from trafficlens.llm.storage import keep
from trafficlens.llm.words import text_of

GRAM = 64  # bytes hashed to choose an anchor
_PLACE_BITS = 24
_BLOCK = 1 << 22  # starts looked at together; places then fit in _PLACE_BITS
BUCKET_BYTES = 1 << 22  # text sorted at a time
CROWDED = 2000  # different surroundings beyond which a bucket isn't sorted

# Any two places are equally far, modulo PERIOD, from places in the cover.
PERIOD, COVER = 7, (0, 1, 3)

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(count, _BASE), np.full(count, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


_POWERS = _powers(1 << 16)


def gram_hashes(content: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from each place on."""
    global _POWERS
    if len(content) > len(_POWERS[0]):
        _POWERS = _powers(2 * len(content))
    up, down = (p[: len(content)] for p in _POWERS)
    sums = np.zeros(len(content) + 1, np.uint64)
    np.cumsum((content + np.uint64(1)) * up, out=sums[1:])
    hashes = (sums[GRAM:] - sums[:-GRAM]) * down[: len(content) - GRAM + 1]
    hashes ^= hashes >> np.uint64(32)
    hashes *= _BASE
    return hashes


def anchors(content: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The anchor of every string of ``size`` bytes: its gram of the least hash.

    Equal strings have equal anchors at equal distances. Returns, for each run
    of strings with one anchor, the first and last start, the anchor's place
    and its hash.
    """
    hashes = gram_hashes(content)
    width = size - GRAM + 1
    low = np.uint64((1 << _PLACE_BITS) - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    count = len(ranked) - width + 1
    padded = np.full(-(-len(ranked) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(ranked)] = ranked
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:count], ahead[width - 1 : width - 1 + count])
    ends = np.append(np.flatnonzero(least[1:] != least[:-1]), count - 1)
    firsts = np.append(0, ends[:-1] + 1)
    places = (least[ends] & low).astype(np.int64)
    return firsts, ends, places, hashes[places]


def _find_anchors(size: int):
    """Batches of (doc, text) to one row per run of strings with one anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text in zip(batch["doc"].to_pylist(), batch["text"], strict=True):
                whole = np.frombuffer(text.as_buffer(), np.uint8)
                for start in range(0, len(whole) - size + 1, _BLOCK):
                    content = whole[start : start + _BLOCK + size - 1]
                    first, last, place, anchor = anchors(content, size)
                    view = memoryview(content)
                    around = [
                        xxhash.xxh3_64_intdigest(view[a : b + size], p - a)
                        for a, b, p in zip(first.tolist(), last.tolist(), place.tolist(), strict=True)
                    ]
                    yield pa.RecordBatch.from_pydict(
                        {
                            "doc": np.full(len(first), doc),
                            "first": first + start,
                            "last": last + start,
                            "anchor": anchor.view(np.int64),
                            "around": np.array(around, np.uint64).view(np.int64),
                        }
                    )

    return run


def _words_at(text: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The 8 bytes from each place on as a number that sorts as they do."""
    value = np.zeros(len(places), np.uint64)
    for k in range(8):
        value = value << np.uint64(8) | text[places + k]
    return value


def _rank(values: np.ndarray) -> np.ndarray:
    return np.unique(values, return_inverse=True)[1].astype(np.uint64)


def _pair(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first << np.uint64(32) | second


def repeated_starts(text: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Which of the strings of ``size`` bytes at ``starts`` equal another one there.

    Two suffixes are compared by their first 8 bytes, then by the ranks of the
    cover's suffixes that both reach after the same number of bytes, which
    settle all but the last bytes, and by these.
    """
    text = np.concatenate([text, np.zeros(size + 8, np.uint8)])
    # Ranks of the cover's suffixes by their first `reach` bytes.
    reach = (size - PERIOD + 1) // PERIOD * PERIOD
    blocks = (len(text) - 8) // PERIOD
    places = (np.arange(blocks)[:, None] * PERIOD + np.array(COVER)).ravel()
    ranks, length = _rank(_words_at(text, places) >> np.uint64(8)), PERIOD

    def ahead(distance: int) -> np.ndarray:
        shift = distance // PERIOD * len(COVER)
        return np.concatenate([ranks[shift:], np.zeros(min(shift, len(ranks)), np.uint64)])

    while length < reach:
        step = min(length, reach - length)
        ranks, length = _rank(_pair(ranks, ahead(step))), length + step

    ends, repeated = _rank(_words_at(text, starts)), np.zeros(len(starts), bool)
    for place in (size - 16, size - 8):
        ends = _rank(_pair(ends, _rank(_words_at(text, starts + place))))
    column = np.full(PERIOD, -1)
    column[list(COVER)] = range(len(COVER))
    for distance in range(PERIOD):
        block, rest = np.divmod(starts + distance, PERIOD)
        reached = np.flatnonzero(column[rest] >= 0)
        order = _pair(ends[reached], ranks[block[reached] * len(COVER) + column[rest[reached]]])
        _, same, counts = np.unique(order, return_inverse=True, return_counts=True)
        repeated[reached[counts[same] > 1]] = True
    return repeated


def _cut_out(size: int):
    """Batches of (doc, text, runs) to the text around each run, by bucket, and
    to the single strings of runs in crowded buckets, by their hash."""

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CUT_TYPES, strict=True)], _CUT_NAMES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, text, runs in zip(batch["doc"].to_pylist(), batch["text"], batch["runs"], strict=True):
                view, rows = memoryview(text.as_buffer()), []
                for r in runs.as_py():
                    first, last = r["first"], r["last"]
                    if not r["crowded"]:
                        rows.append((r["anchor"], doc, first, r["open"], bytes(view[first : last + size])))
                    else:
                        for start in range(first, last + 1):
                            string = xxhash.xxh3_64_intdigest(view[start : start + size]) - (1 << 63)
                            rows.append((string, doc, start, r["open"], None))
                    if len(rows) > 10_000:
                        yield pack(rows)
                        rows = []
                if rows:
                    yield pack(rows)

    return run


_CUT_NAMES = ["bucket", "doc", "first", "open", "content"]
_CUT_TYPES = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]


def _sort_buckets(size: int):
    """Batches ordered by bucket to runs of repeated strings in open rows."""

    def settle(rows: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(r[-1] for r in rows), np.uint8)
        counts = np.array([len(r[-1]) - size + 1 for r in rows])
        offsets = np.cumsum(counts + size - 1) - (counts + size - 1)
        row = np.repeat(np.arange(len(rows)), counts)
        within = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        repeated = repeated_starts(text, offsets[row] + within, size) & np.array([r[3] for r in rows])[row]
        found = np.flatnonzero(repeated)
        breaks = (np.diff(found) != 1) | (np.diff(row[found]) != 0)
        heads, tails = found[np.append(True, breaks)[: len(found)]], found[np.append(breaks, True)[: len(found)]]
        docs, firsts = (np.array([r[k] for r in rows], np.int64) for k in (1, 2))
        columns = docs[row[heads]], firsts[row[heads]] + within[heads], firsts[row[tails]] + within[tails]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in _CUT_NAMES), strict=True):
                if held > BUCKET_BYTES and row[0] != rows[-1][0]:
                    yield settle(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[-1])
        if rows:
            yield settle(rows)

    return run


def find_repeats(texts: DataFrame, size: int) -> DataFrame:
    """doc, first, last for ``texts`` (doc, text): runs of starts of strings of
    ``size`` bytes that start elsewhere too."""
    found = keep(
        texts.mapInArrow(
            _find_anchors(size),
            "doc bigint, first bigint, last bigint, anchor bigint, around bigint",
        ),
        "anchors",
    )
    run = F.struct("doc", "first", "last")
    kinds = keep(found.groupBy("anchor", "around").agg(F.count("*").alias("n"), F.min(run).alias("run")), "anchor-kinds")
    settled = found.join(kinds.where("n > 1").select("anchor", "around"), ["anchor", "around"], "left_semi")

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed, "anchor").select(
        "run.doc",
        F.struct(
            "run.first",
            "run.last",
            "anchor",
            (F.col("n") == 1).alias("open"),
            (F.col("kinds") > CROWDED).alias("crowded"),
        ).alias("run"),
    )
    wanted = keep(wanted.groupBy("doc").agg(F.collect_list("run").alias("runs")), "runs-to-sort")
    cut = texts.join(wanted, "doc").mapInArrow(
        _cut_out(size), "bucket bigint, doc bigint, first bigint, open boolean, content binary"
    )
    cut = keep(cut, "cuts")
    ordered = cut.where("content is not null").repartition("bucket").sortWithinPartitions("bucket")
    sorted_out = ordered.mapInArrow(_sort_buckets(size), "doc bigint, first bigint, last bigint")
    strings = cut.where("content is null").drop("content")
    repeated = strings.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    counted = strings.where("open").join(repeated, "bucket", "left_semi").select("doc", "first", F.col("first").alias("last"))
    return settled.select("doc", "first", "last").union(sorted_out).union(counted)


def _remove(size: int, text_field: str):
    """Batches of (row, runs) to row, kept, n_removed, n_spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, runs in zip(pc.struct_field(batch["row"], text_field), batch["runs"], strict=True):
                content, kept, end, spans = (text.as_py() or "").encode(), [], 0, 0
                for r in runs.as_py() or []:
                    if r["first"] > end or not spans:
                        kept.append(content[end : r["first"]])
                        spans += 1
                    end = max(end, r["last"] + size)
                kept = b"".join([*kept, content[end:]])
                rows.append((kept, len(content) - len(kept), spans))
            kept, removed, spans = zip(*rows, strict=True) if rows else ((), (), ())
            columns = [batch["row"], pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["row", "kept", "n_removed", "n_spans"])

    return run


def remove_repeats(docs: DataFrame, size: int = 400, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row`` (all input columns as one struct), kept, n_removed, n_spans.

    ``kept`` is the UTF-8 text without each byte covered by a string of
    ``size`` bytes that starts anywhere else too, in the same document or
    another. It is binary, because a cut may fall inside a character. All
    strings are judged on the input. ``n_spans`` counts the removed stretches.
    A NULL text counts as empty. A repeated row is another document, so both
    lose what they share. ``size`` must be over ``GRAM``.
    """
    key = F.xxhash64(F.col(doc_id), text_of(text))
    texts = docs.select(key.alias("doc"), text_of(text).alias("text"))
    runs = find_repeats(texts, size).groupBy("doc")
    runs = keep(runs.agg(F.array_sort(F.collect_set(F.struct("first", "last"))).alias("runs")), "repeated-runs")
    rows = docs.select(F.struct("*").alias("row"), key.alias("doc")).join(runs, "doc", "left").select("row", "runs")
    out = StructType(
        [
            rows.schema["row"],
            StructField("kept", BinaryType()),
            StructField("n_removed", LongType()),
            StructField("n_spans", LongType()),
        ]
    )
    return rows.mapInArrow(_remove(size, text), out)
