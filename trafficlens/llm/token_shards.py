"""Token files: one wavelet matrix for each shard of a tokenised corpus.

A wavelet matrix stores a sequence of ids as bit planes, the highest bit first.
On each plane the ids whose bit is 0 move to the front for the next plane, in
their order. With counts of set bits (rank) it answers from the compressed file
which id stands at a place (:meth:`WaveletMatrix.access`), how often an id
occurs before a place (:meth:`rank`) and where it occurs (:meth:`select`),
without unpacking the ids.

File layout: the magic, the length of a JSON header as four bytes, the header,
then the document lengths and every plane, each compressed with zstandard.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.llm.words import text_of

MAGIC = b"WVLTTOK1"
SHARD_TOKENS = 1 << 22  # a shard is closed by the document that reaches this
END_ID = 0  # follows the ids of every document


class WaveletMatrix:
    """Ids in bit planes. ``planes`` holds packed bits, highest bit first."""

    def __init__(self, planes: list[np.ndarray], length: int):
        self.length = length
        self._planes = planes
        self._zeros: list[int] = []
        self._before: list[np.ndarray] = []  # set bits before each byte, by plane
        for plane in planes:
            before = np.zeros(len(plane) + 1, np.int64)
            np.cumsum(np.bitwise_count(plane), out=before[1:])
            self._before.append(before)
            self._zeros.append(length - int(before[-1]))

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        planes, rest = [], ids
        for bit in reversed(range(max(1, int(ids.max(initial=0)).bit_length()))):
            ones = (rest & ids.dtype.type(1 << bit)).astype(bool)
            planes.append(np.packbits(ones))
            rest = np.concatenate([rest[~ones], rest[ones]])
        return cls(planes, len(ids))

    def _ones(self, level: int, place: int) -> int:
        """Set bits of a plane before ``place``."""
        byte, bit = divmod(place, 8)
        ones = int(self._before[level][byte])
        return ones + (int(self._planes[level][byte]) >> (8 - bit)).bit_count() if bit else ones

    def access(self, place: int) -> int:
        """The id at ``place``."""
        value = 0
        for level, zeros in enumerate(self._zeros):
            ones = self._ones(level, place)
            bit = self._ones(level, place + 1) - ones
            value = value << 1 | bit
            place = zeros + ones if bit else place - ones
        return value

    def _span(self, token: int, stop: int) -> tuple[int, int]:
        """Where the occurrences of ``token`` before ``stop`` lie below the last plane."""
        first = 0
        if token >> len(self._planes):
            return 0, 0
        for level, zeros in enumerate(self._zeros):
            a, b = self._ones(level, first), self._ones(level, stop)
            if token >> (len(self._planes) - 1 - level) & 1:
                first, stop = zeros + a, zeros + b
            else:
                first, stop = first - a, stop - b
        return first, stop

    def rank(self, token: int, stop: int | None = None) -> int:
        """How often ``token`` occurs before ``stop``, by default in all."""
        first, last = self._span(token, self.length if stop is None else stop)
        return last - first

    def select(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of ``token``, counted from 0."""
        first, last = self._span(token, self.length)
        if not 0 <= nth < last - first:
            raise IndexError(nth)
        place = first + nth
        for level in reversed(range(len(self._planes))):
            zeros = self._zeros[level]
            ones = token >> (len(self._planes) - 1 - level) & 1
            wanted = place - zeros if ones else place
            low, high = 0, self.length  # the wanted-th bit of this kind, by bisection
            while high - low > 1:
                middle = (low + high) // 2
                seen = self._ones(level, middle)
                if (seen if ones else middle - seen) <= wanted:
                    low = middle
                else:
                    high = middle
            place = low
        return place

    def ids(self) -> np.ndarray:
        """All ids in order, rebuilt from the last plane up."""
        values = np.zeros(self.length, np.uint16 if len(self._planes) <= 16 else np.uint32)
        for level in reversed(range(len(self._planes))):
            ones = np.unpackbits(self._planes[level], count=self.length).view(bool)
            order = np.empty_like(values)
            order[~ones] = values[: self._zeros[level]]
            order[ones] = values[self._zeros[level] :] | values.dtype.type(1 << (len(self._planes) - 1 - level))
            values = order
        return values


def pack_shard(doc_ids: list[int], lengths: list[int], ids: np.ndarray) -> bytes:
    """A shard file: ``ids`` of all documents in a row, ``lengths`` of each."""
    press, matrix = zstandard.ZstdCompressor(level=1), WaveletMatrix.of(ids)
    parts = [press.compress(np.array(x, "<i8").tobytes()) for x in (doc_ids, lengths)]
    parts += [press.compress(plane.tobytes()) for plane in matrix._planes]
    header = json.dumps({"n_docs": len(doc_ids), "n_tokens": len(ids), "parts": [len(p) for p in parts]}).encode()
    return b"".join([MAGIC, struct.pack("<I", len(header)), header, *parts])


def open_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, document lengths and the matrix of a shard file."""
    if content[: len(MAGIC)] != MAGIC:
        raise ValueError("not a token shard")
    (size,) = struct.unpack_from("<I", content, len(MAGIC))
    at = len(MAGIC) + 4 + size
    header, parts = json.loads(content[at - size : at]), []
    for length in header["parts"]:
        parts.append(np.frombuffer(zstandard.decompress(content[at : at + length]), np.uint8))
        at += length
    return parts[0].view("<i8"), parts[1].view("<i8"), WaveletMatrix(parts[2:], header["n_tokens"])


def _write(folder: str, name: str, content: bytes) -> None:
    """Write under another name first: a lost or doubled task leaves no half file."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(part := f"{path}/_{name}.{uuid.uuid4().hex}") as out:
        out.write(content)
    store.move(part, f"{path}/{name}")


def write_shards(docs: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode every text and write shards in ascending order of ``doc_id``.

    File names sort as the documents do; ``folder``/manifest lists each file
    with its n_docs and n_tokens. ``folder`` is a URI or absolute path that all executors
    share. Each document is followed by ``END_ID``; a NULL or empty text has
    only that. ``doc_id`` is an integer and never NULL. A document longer than
    a shard has a shard of its own size.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        from trafficlens.llm.chunks import text_encoder

        encoder, part, n = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = encoder.dtype.type(END_ID).tobytes()
        docs, lengths, ids = [], [], bytearray()

        def close() -> pa.RecordBatch:
            name, tokens = f"{part:06d}-{n:06d}.wvlt", np.frombuffer(bytes(ids), encoder.dtype)
            _write(folder, name, pack_shard(docs, lengths, tokens))
            return pa.RecordBatch.from_pydict({"name": [name], "n_docs": [len(docs)], "n_tokens": [len(tokens)]})

        for batch in batches:
            texts = (t.as_py() for t in batch["text"])
            for doc, packed in zip(batch["doc_id"].to_pylist(), encoder.encode(texts), strict=True):
                docs.append(doc)
                lengths.append(len(packed) // encoder.dtype.itemsize + 1)
                ids += packed
                ids += end
                if len(ids) >= SHARD_TOKENS * encoder.dtype.itemsize:
                    yield close()
                    docs, lengths, ids, n = [], [], bytearray(), n + 1
        if docs:
            yield close()

    rows = docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_of(text).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    manifest = ordered.mapInArrow(run, "name string, n_docs bigint, n_tokens bigint")
    manifest.write.parquet(f"{folder}/manifest")


def read_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the shard files: doc_id, start (ids of all documents
    before it), n_tokens (with the end id) and ids_crc32 (of its ids as
    little-endian unsigned 32-bit integers)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["content"], strict=True):
                docs, lengths, matrix = open_shard(content.as_py())
                ids, ends = matrix.ids().astype("<u4"), np.cumsum(lengths)
                starts = ends - lengths
                crc = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                columns = [pa.array([name] * len(docs)), *map(pa.array, (docs, starts, lengths, np.array(crc, "i8")))]
                yield pa.RecordBatch.from_arrays(columns, ["name", "doc_id", "start", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(f"{folder}/manifest")  # one row per file
    shards = shards.select(
        "name", (F.sum("n_tokens").over(Window.orderBy("name")) - F.col("n_tokens")).alias("tokens_before")
    )
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.wvlt").load(folder)
    files = files.select(F.element_at(F.split("path", "/"), -1).alias("name"), "content")
    docs = files.mapInArrow(run, "name string, doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")
    return docs.join(shards, "name").select(
        "doc_id", (F.col("tokens_before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32"
    )
