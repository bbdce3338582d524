"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than ASCII white space in the UTF-8 text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

TOGETHER = 1 << 20  # bytes of text whose words are hashed together
LONG_WORD = 64  # bytes beyond which a word is hashed on its own

_BASE = np.uint64(0x9E3779B97F4A7C15)
_HALF = np.uint64(32)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of about ``TOGETHER`` bytes in column ``text``."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
        cuts = np.flatnonzero(np.diff(ends // TOGETHER, prepend=-1)).tolist()
        for start, end in zip(cuts, [*cuts[1:], len(ends)]):
            yield batch.slice(start, end - start)


def join_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ``texts``, each ended by a line break, and where each starts."""
    parts = texts.cast(pa.binary()).to_pylist()
    content = np.frombuffer(b"\n".join([*parts, b""]), np.uint8)
    return content, np.cumsum([0, *(len(p) + 1 for p in parts)])[:-1]


def mix(values: np.ndarray) -> np.ndarray:
    """Different numbers for different ``values``, with all bits spread."""
    values = (values ^ values >> _HALF) * _BASE
    return values ^ values >> np.uint64(29)


def hash_words(content: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word in ``content``."""
    edges = np.flatnonzero(np.diff(_SPACE[content], prepend=True, append=True))
    starts, ends = edges[::2], edges[1::2]
    sizes = ends - starts
    padded = np.append(content, np.zeros(8, np.uint8))
    eights = np.ndarray(len(content) + 1, np.dtype("<u8"), padded, strides=(1,))  # the 8 bytes from each place on
    hashes = sizes.astype(np.uint64) * _BASE
    left, done = np.flatnonzero(sizes <= LONG_WORD), 0
    while len(left):
        rest = sizes[left] - done
        mixed = (hashes[left] ^ eights[starts[left] + done] & _FIRST_BYTES[np.minimum(rest, 8)]) * _BASE
        hashes[left] = mixed ^ mixed >> _HALF
        left, done = left[rest > 8], done + 8
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(content[starts[i] : ends[i]].tobytes())
    return starts, ends, hashes
