"""Near-duplicate documents by MinHash and a multi-index Hamming join.

A document is the set of its word shingles, and its signature holds ``SYMBOLS``
minima of 14 bits. Similar sets differ in few symbols. Signatures are split into
``CHUNKS`` chunks; two signatures that differ in fewer than ``2 * CHUNKS``
symbols have a chunk with at most one difference (pigeonhole). So each chunk is
indexed once without each of its symbols, and every pair under that distance
meets under some key. Of pairs with a similarity of 0.8, which may exceed it,
one in forty thousand never meets.

Pairs are confirmed on the full shingle sets. A group under one key isn't
turned into all its pairs: members are first linked to one of them, and
afterwards only members of different components are compared.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.components import components
from trafficlens.llm.storage import keep
from trafficlens.llm.word_hashes import cut_batches, hash_words, join_texts, mix
from trafficlens.llm.words import text_of

SYMBOLS = 40
CHUNKS = 8
IN_CHUNK = SYMBOLS // CHUNKS
BITS = 14
MAX_DISTANCE = 18  # a pair with a similarity of 0.8 exceeds it once in twenty thousand
HELD = 1 << 21  # shingles of a group that one task holds to compare others with

_random = np.random.default_rng(42)
_FACTORS = _random.integers(1, 1 << 63, SYMBOLS, np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, SYMBOLS, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)  # A-Z only


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of each ``size`` words in a row."""
    mixed = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for k in range(size):
        mixed = mixed * _BASE + words[k : len(mixed) + k]
    return mix(mixed)


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """For each text the sorted distinct 64-bit hashes of ``size`` words in a row,
    A-Z in lower case. A text of fewer words is one shingle; one without words
    has none."""
    content, offsets = join_texts(texts)
    starts, _, words = hash_words(_LOWER[content])
    bounds, shingles, sets = [*np.searchsorted(starts, offsets).tolist(), len(words)], _shingles(words, size), []
    for first, last in zip(bounds, bounds[1:]):
        if last - first < size:
            sets.append(_shingles(words[first:last], last - first)[: last - first])
        else:
            found = np.sort(shingles[first : last - size + 1])
            sets.append(found[np.append(True, found[1:] != found[:-1])])
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """``SYMBOLS`` minima of each set, each cut to ``BITS`` bits."""
    sizes = np.array([len(s) for s in sets])
    least = np.full((SYMBOLS, len(sets)), np.iinfo(np.uint64).max, np.uint64)
    if filled := np.flatnonzero(sizes).tolist():
        joined, starts = np.concatenate(sets), (np.cumsum(sizes) - sizes)[filled]
        for k in range(SYMBOLS):
            least[k, filled] = np.minimum.reduceat(joined * _FACTORS[k] + _OFFSETS[k], starts)
    return (least.T >> np.uint64(20)).astype(np.int32) & ((1 << BITS) - 1)


def _sign(size: int):
    """Batches of (doc_id, text) to signatures."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches):
            sets = shingle_sets(batch["text"], size)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                    "set_hash": pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    "symbols": pa.array(list(signatures(sets)), pa.list_(pa.int32())),
                }
            )

    return run


def _sets(size: int):
    """Batches of (doc_id, text) to full shingle sets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in cut_batches(batches):
            sets = [s.view(np.int64) for s in shingle_sets(batch["text"], size)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.list_(pa.int64()))], ["node", "shingles"])

    return run


def _similar(percent: int):
    """Keeps the batches' pairs whose sets have the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = []
            for a, b in zip(batch["a_set"], batch["b_set"], strict=True):
                a, b = (x.values.to_numpy() for x in (a, b))
                both = len(np.intersect1d(a, b, assume_unique=True))
                passed.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(passed, pa.bool_()))

    return run


def _keys() -> Column:
    """Each chunk without each of its symbols, as one exact number: the number
    of the symbol left out above the bits of the others."""
    keys = []
    for out in range(SYMBOLS):
        first, value = out - out % IN_CHUNK, F.lit(out).cast("bigint")
        for k in range(first, first + IN_CHUNK):
            if k != out:
                value = F.shiftleft(value, BITS) + F.get("symbols", F.lit(k))
        keys.append(value)
    return F.array(*keys)


def _is_near(a: str, b: str) -> Column:
    """Whether two columns of symbols are within the distance."""
    return F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda differs: differs)) <= MAX_DISTANCE


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar."""
    for side in "ab":
        pairs = pairs.join(sets.toDF(side, f"{side}_set"), side)
    return keep(pairs.select("a", "b", "a_set", "b_set").mapInArrow(_similar(percent), "a bigint, b bigint"), "links")


def link_documents(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle: int = 5, percent: int = 80
) -> DataFrame:
    """doc_id, n_shingles, component_id, kept for every row of ``docs``.

    Documents are linked when 100 times the shingles in both are at least
    ``percent`` times the shingles in either. ``component_id`` is the least id
    in reach over links, ``kept`` marks the document that bears it. A NULL or
    empty text, or one without words, has no shingles and no links. ``doc_id``
    is an integer; rows that share an id stay or go together, and rows without
    one have no component and are kept.
    """
    texts = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_of(text).alias("text"))
    signed = keep(
        texts.mapInArrow(_sign(shingle), "doc_id bigint, n_shingles bigint, set_hash binary, symbols array<int>"),
        "signatures",
    )
    filled = signed.where("n_shingles > 0 and doc_id is not null")
    classes = keep(filled.groupBy("set_hash").agg(F.min("doc_id").alias("node")), "equal-sets")
    single = filled.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi")
    single = single.dropDuplicates(["doc_id", "set_hash"])
    links = _links(single, texts, shingle, percent)

    linked = components(links)
    classes = classes.join(linked, "node", "left").select("set_hash", F.coalesce("component", "node").alias("found"))
    result = signed.join(classes, "set_hash", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("found", "doc_id")).otherwise(F.col("doc_id"))
    return result.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


def _links(signed: DataFrame, texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """Confirmed links that connect all similar documents of ``signed``."""
    signed = signed.select(F.col("doc_id").alias("node"), "n_shingles", "symbols")
    keyed = signed.select("node", F.explode(_keys()).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("node").alias("hub"), F.max("node").alias("last")).where("hub < last")
    grouped = keep(keyed.join(groups.select("key", "hub"), "key"), "signature-groups")
    nodes = keep(grouped.select(F.col("node").alias("doc_id")).distinct(), "candidates")
    sets = keep(
        texts.join(nodes, "doc_id", "left_semi")
        .dropDuplicates(["doc_id"])
        .mapInArrow(_sets(shingle), "node bigint, shingles array<bigint>"),
        "shingle-sets",
    )

    # First every member against the least one of its group.
    pairs = grouped.where("node <> hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    for side in "ab":
        pairs = pairs.join(signed.select(F.col("node").alias(side), F.col("symbols").alias(f"{side}_symbols")), side)
    links = _confirmed(pairs.where(_is_near("a_symbols", "b_symbols")).select("a", "b"), sets, percent)

    # Where that left different components, against another one chosen by the key.
    parted = _parted(grouped.select("key", "node"), links, signed)
    chosen = F.min_by(F.struct("node", "part", "symbols"), F.xxhash64("node", "key"))
    hubs = parted.groupBy("key").agg(chosen.alias("hub"))
    apart = (F.col("part") != F.col("hub.part")) & _is_near("symbols", "hub.symbols")
    pairs = parted.join(hubs, (parted["key"] == hubs["key"]) & apart)
    pairs = pairs.select(F.least("node", "hub.node").alias("a"), F.greatest("node", "hub.node").alias("b")).distinct()
    links = links.union(_confirmed(pairs, sets, percent))

    # What is still apart is compared member by member.
    parted = _matchable(_parted(parted.select("key", "node"), links, signed), sets, percent)
    return links.union(keep(_links_apart(parted, sets, percent), "links"))


def _parted(grouped: DataFrame, links: DataFrame, signed: DataFrame) -> DataFrame:
    """key, node, part, n_shingles, symbols of the groups whose members lie in
    different components."""
    parts = components(links)
    parted = grouped.join(parts, "node", "left")
    parted = parted.select("key", "node", F.coalesce("component", "node").alias("part"))
    mixed = parted.groupBy("key").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    parted = parted.join(mixed.select("key"), "key", "left_semi").join(signed, "node")
    return keep(parted.select("key", "node", "part", "n_shingles", "symbols"), "parted-groups")


def _least_shared(percent: int, a: Column, b: Column) -> Column:
    """Shingles that two sets of these sizes have in common at least, if similar."""
    return percent * (a + b) / (100 + percent)


def _matchable(parted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The members of ``parted`` that may still have a similar set in another
    component, with n_shared: their shingles that another member has too.

    A copy with many changes of its own has too few of these for any partner,
    which settles most of what is left in a large group of near copies.
    """
    members = sets.join(parted.select("node").distinct(), "node").select("node", F.explode("shingles").alias("shingle"))
    own = members.groupBy("shingle").agg(F.count("*").alias("n"), F.min("node").alias("node")).where("n = 1")
    own = own.groupBy("node").agg(F.count("*").alias("own"))
    members = parted.join(own, "node", "left").withColumn("n_shared", F.col("n_shingles") - F.coalesce("own", F.lit(0)))
    sizes = members.groupBy("key").agg(F.min("n_shingles").alias("smallest"))
    members = members.join(sizes, "key")
    members = members.where(F.col("n_shared") >= _least_shared(percent, F.col("n_shingles"), F.col("smallest")))
    members = keep(members.drop("own", "smallest"), "matchable")
    mixed = members.groupBy("key").agg(F.min("part").alias("a"), F.max("part").alias("b")).where("a < b")
    return members.join(mixed.select("key"), "key", "left_semi")


def _links_apart(parted: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect the different components of a group.

    Members outside the group's largest component are held in blocks of about
    ``HELD`` shingles. Each block is a group of its own, which the members of
    later blocks and of the largest component pass by one at a time, so a large
    group is spread over many tasks and none holds more than a block.
    """
    parts = parted.groupBy("key", "part").agg(F.count("*").alias("count"), F.sum("n_shingles").alias("size"))
    largest = F.max(F.struct("count", "part", "size")).alias("largest")
    groups = parts.groupBy("key").agg(largest, F.sum("size").alias("size"))
    groups = groups.select("key", "largest.part", F.ceil((F.col("size") - F.col("largest.size")) / HELD).cast("int"))
    rows = parted.join(groups.toDF("key", "largest", "blocks"), "key")
    home = F.when(F.col("part") == F.col("largest"), F.col("blocks"))
    rows = rows.withColumn("home", home.otherwise(F.pmod(F.xxhash64("node"), "blocks").cast("int")))
    visited = F.explode(F.sequence(F.lit(0), F.least("home", F.col("blocks") - 1))).alias("block")
    rows = rows.select("key", "node", "part", "home", visited).join(sets, "node")
    rows = rows.select("key", "block", (F.col("home") > F.col("block")).alias("passing"), "node", "part", "shingles")
    ordered = rows.repartition("key", "block").sortWithinPartitions("key", "block", "passing")
    return ordered.mapInArrow(_compare(percent), "a bigint, b bigint")


def _compare(percent: int):
    """Batches ordered by key, block and passing to links between the components
    of each block and of those that pass it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, group, found = _Held(percent), None, []
        for batch in batches:
            columns = [batch[name].to_pylist() for name in ("key", "block", "passing", "node", "part")]
            for key, block, passing, node, part, shingles in zip(*columns, batch["shingles"], strict=True):
                if (key, block) != group:
                    found += held.among()
                    held, group = _Held(percent), (key, block)
                shingles = shingles.values.to_numpy()
                if passing:
                    found += held.link(node, part, shingles)
                else:
                    held.add(node, part, shingles)
            yield pa.RecordBatch.from_pylist(found, _PAIRS)
            found = []
        yield pa.RecordBatch.from_pylist(held.among(), _PAIRS)

    return run


_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


class _Held:
    """Shingle sets of a block, indexed by shingle once all are there, and which
    components have been linked since."""

    def __init__(self, percent: int):
        self._percent = percent
        self._rows: list[tuple[int, int, np.ndarray]] = []
        self._index: tuple | None = None
        self._joined: dict[int, int] = {}

    def add(self, node: int, part: int, shingles: np.ndarray) -> None:
        # A copy, as a view would hold the whole batch that it came with.
        self._rows.append((node, part, shingles.copy()))

    def _joined_part(self, part: int) -> int:
        found = part
        while found in self._joined:
            found = self._joined[found]
        if found != part:
            self._joined[part] = found
        return found

    def link(self, node: int, part: int, shingles: np.ndarray) -> list[dict]:
        """One link from this set to each other component with a similar held set.
        These components count as one from then on."""
        if not self._rows:
            return []
        if self._index is None:
            nodes, parts, sets = zip(*self._rows, strict=True)
            sizes = np.array([len(s) for s in sets])
            joined, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(joined)
            self._index = np.array(nodes), np.array(parts), sizes, joined[order], owners[order]
        nodes, parts, sizes, joined, owners = self._index
        part = self._joined_part(part)
        if (parts == part).all():
            return []
        first, last = (np.searchsorted(joined, shingles, side) for side in ("left", "right"))
        counts = last - first
        places = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(owners[places], minlength=len(nodes))
        close = (100 * both >= self._percent * (sizes + len(shingles) - both)) & (parts != part)
        others, chosen = np.unique(parts[close], return_index=True)
        self._joined |= dict.fromkeys(others.tolist(), part)
        parts[np.isin(parts, others)] = part
        return [{"a": other, "b": node} for other in nodes[close][chosen].tolist()]

    def among(self) -> list[dict]:
        """Links between the held sets."""
        return [pair for row in self._rows for pair in self.link(*row)]
