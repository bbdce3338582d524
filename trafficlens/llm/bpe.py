"""Byte-level BPE with tiktoken and a local rank file.

Long texts are cut before white space that follows a visible character: the
split pattern never matches across such a place, so the ids stay the same while
no single call sees the whole text. Very long runs of white space, on which the
split pattern would run out of stack, are encoded as the one piece that it makes
of them. Decoding joins the raw bytes of the ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

# The split pattern that the rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LONG = 1 << 16  # characters in one call
# Characters x1c to x1f are white space to Python only.
LONG_SPACE = 1 << 12  # white space in a row that is encoded apart
# The characters that the split pattern takes for white space.
_SPACE = "[\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000]"
_CUT = re.compile(r"(?<=\S)(?=[ \t-\r])(?<![\x1c-\x1f])")


def split_long(text: str, length: int = LONG) -> Iterator[str]:
    """Parts of at least ``length`` characters that encode as the whole does.
    A run of visible characters is never cut."""
    start = 0
    while len(text) - start > length and (cut := _CUT.search(text, start + length)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def split_spaces(text: str, length: int = LONG_SPACE) -> Iterator[tuple[str, bool]]:
    """The text in parts, and whether each is a run of at least ``length`` white
    space characters. Before a word the last of them is left to the part behind it,
    as the split pattern does."""
    start = 0
    if len(text) > length:
        for run in re.finditer(f"{_SPACE}{{{length},}}", text):
            stop = run.end() - (run.end() < len(text))
            yield text[start : run.start()], False
            yield text[run.start() : stop], True
            start = stop
    yield text[start:], False


class BytePairCodec:
    """Encodes texts to ids and decodes ids to bytes by a rank file: one
    base64-coded token and its rank on each line."""

    def __init__(self, ranks: str, pattern: str = SPLIT_PATTERN):
        import tiktoken

        with open(ranks, "rb") as lines:
            tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(ranks, pat_str=pattern, mergeable_ranks=tokens, special_tokens={})

    @cached_property
    def _whole(self):
        """Takes a text as one piece. Few texts need it, so few workers hold it."""
        import tiktoken

        name = f"{self._encoding.name}, whole"
        return tiktoken.Encoding(name, pat_str="(?s).+", mergeable_ranks=self._encoding._mergeable_ranks, special_tokens={})

    def encode(self, text: str) -> list[int]:
        parts = []
        for part, is_space in split_spaces(text):
            if is_space:
                parts.append(self._whole.encode_ordinary(part))
            else:
                parts += map(self._encoding.encode_ordinary, split_long(part))
        return parts[0] if len(parts) == 1 else [i for part in parts for i in part]

    def decode(self, ids: list[int]) -> bytes:
        return self._encoding.decode_bytes(ids)


@lru_cache(maxsize=4)
def codec(ranks: str) -> BytePairCodec:
    """The codec of a rank file, built once in each Python worker."""
    return BytePairCodec(ranks)


def encode_texts(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """``row`` (all input columns as one struct) and ``ids``, array<int>.

    Special tokens are never made: their strings are ordinary text. A NULL or
    empty text has no ids. ``ranks`` is a local file present on every machine.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.struct_field(batch["row"], text)
            # Packed one by one: lists of Python numbers for a whole batch take nine times the memory.
            packed = [np.array(codec(ranks).encode(t.as_py() or ""), np.int32) for t in texts]
            ids = pa.array(packed, pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch["row"], ids], ["row", "ids"])

    rows = docs.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("ids", ArrayType(IntegerType()))]))


def decode_ids(encoded: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """``row`` (all input columns as one struct) and ``decoded``: the raw bytes
    of its ids. NULL ids decode to no bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = pc.struct_field(batch["row"], ids)
            decoded = pa.array((codec(ranks).decode(v.as_py() or []) for v in lists), pa.binary())
            yield pa.RecordBatch.from_arrays([batch["row"], decoded], ["row", "decoded"])

    rows = encoded.select(F.struct("*").alias("row"))
    return rows.mapInArrow(run, StructType([*rows.schema, StructField("decoded", BinaryType())]))
