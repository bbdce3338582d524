"""Token ids of whole texts by the tokenizers library, encoding repeated words once.

Byte-level tokenizers split a text before every space that follows a visible
character, so the text may be cut there without changing its ids. Each
different piece goes through the library once and is looked up afterwards. New
pieces are encoded in one call for many texts, joined to one text and told apart
by the bytes that each id stands for.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np

# Pieces end before white space that follows a visible character.
_PIECES = re.compile(r"\s*\S+|\s+")
# Python counts these control characters as white space, tokenizers don't.
_UNSURE = re.compile("[\x1c-\x1f]")
REMEMBERED = 600_000  # pieces kept in a worker's memory; later ones are encoded anew
TOGETHER = 1 << 17  # characters from which texts make a group of their own


def _groups(texts: Iterable[str]) -> Iterator[list[str]]:
    group, length = [], 0
    for text in texts:
        group.append(text)
        length += len(text)
        if length >= TOGETHER:
            yield group
            group, length = [], 0
    if group:
        yield group


class TextEncoder:
    """Ids of texts as packed little-endian unsigned integers of ``dtype``."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        spec = json.loads(self._tokenizer.to_str())
        split = spec["pre_tokenizer"] or {}
        self._by_piece = (
            spec["normalizer"] is None
            and split.get("type") == "ByteLevel"
            and split.get("use_regex", True)
            and not split.get("add_prefix_space")
            and not any(
                t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])
                for t in spec["added_tokens"]
            )
        )
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        largest = max(vocabulary.values())
        self.dtype = np.dtype("<u2" if largest < 1 << 16 else "<u4")
        # A byte-level token has one character for each byte; an added one is plain text.
        added = {t["content"] for t in spec["added_tokens"]}
        self._n_bytes = np.zeros(largest + 1, np.int64)
        for token, number in vocabulary.items():
            self._n_bytes[number] = len(token.encode()) if token in added else len(token)
        self._known: dict[str, bytes] = {}

    def _pack(self, texts: list[str]) -> list[bytes]:
        encoded = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, self.dtype).tobytes() for e in encoded]

    def _pack_pieces(self, pieces: list[str]) -> dict[str, bytes]:
        """The ids of each piece, from one call for those that may follow another."""
        apart = [p for p in pieces if not p[0].isspace() or p.isspace()]
        packed = dict(zip(apart, self._pack(apart), strict=True))
        if joined := [p for p in pieces if p not in packed]:
            ids = self._pack(["".join(joined)])[0]
            lengths = np.fromiter((len(p.encode()) for p in joined), np.int64, len(joined))
            ends = np.cumsum(self._n_bytes[np.frombuffer(ids, self.dtype)])
            stops = (np.searchsorted(ends, np.cumsum(lengths)) + 1) * self.dtype.itemsize
            start = 0
            for piece, stop in zip(joined, stops.tolist(), strict=True):
                packed[piece] = ids[start:stop]
                start = stop
        return packed

    def encode(self, texts: Iterable[str]) -> Iterable[bytes]:
        known = self._known
        for group in _groups(texts):
            if not self._by_piece:
                yield from (self._pack([text])[0] for text in group)
                continue
            split = [None if _UNSURE.search(text) else _PIECES.findall(text) for text in group]
            new = list(set().union(*filter(None, split)).difference(known))
            known.update(self._pack_pieces(new))
            for text, pieces in zip(group, split, strict=True):
                yield self._pack([text])[0] if pieces is None else b"".join(map(known.__getitem__, pieces))
            if len(known) > REMEMBERED:
                for piece in new:
                    del known[piece]


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, kept with its known pieces for all tasks
    of a Python worker."""
    return TextEncoder(path)
