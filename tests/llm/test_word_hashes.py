"""Words of many texts hashed together."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from trafficlens.llm import near_duplicates, template_lines
from trafficlens.llm.word_hashes import cut_batches, hash_words, join_texts


def test_equal_words_have_equal_hashes_and_others_differ():
    # Made up for the test: words of every length up to 90 bytes, some alike but for one byte, in odd white space.
    rng = random.Random(3)
    words = ["".join(rng.choices("aé\x00\x1c", k=rng.randrange(1, 46))) for _ in range(4000)]
    texts = ["".join(w + rng.choice([" ", "\t", "\n", "\x0b \x0c", "\r"]) for w in words[i : i + 400]) for i in range(0, 4000, 400)]
    content, _ = join_texts(pa.array([*texts, "", " "]))
    starts, ends, hashes = hash_words(content)
    found = [content[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
    assert found == re.findall(rb"[^ \t\n\x0b\x0c\r]+", "\n".join(texts).encode())
    assert len(set(zip(found, hashes.tolist(), strict=True))) == len(set(found)) == len(np.unique(hashes))


def test_texts_read_together_are_cut_and_lose_none():
    # Made up for the test: a text over the size that is read at once between short and empty ones.
    texts = ["a b", "", "word " * 300_000, "", "c"] * 3
    batch = pa.RecordBatch.from_pydict({"doc": range(15), "text": texts})
    pieces = list(cut_batches([batch, batch.slice(0, 0)]))
    assert len(pieces) > 3 and pa.Table.from_batches(pieces).to_pylist() == batch.to_pylist()
    sets = [s for p in pieces for s in near_duplicates.shingle_sets(p["text"], 2)]
    assert [len(s) for s in sets] == [1, 0, 1, 0, 1] * 3


def test_lines_share_templates_but_for_numbers_and_one_block():
    # Made up for the test.
    lines = ["a b c1 d e f g h", "a b 22 d e f g h", "a b c d e f g h", "a b c d e f g X", "a b c d X f g X", "a b c", "a b c d"]
    batch = pa.RecordBatch.from_pydict({"doc": [1], "text": ["\n \n".join(lines)]})
    (parsed,) = (p.to_pydict() for p in template_lines._parse(iter([batch])))
    assert parsed["line"] == [0, 2, 4, 6, 8, 10, 12] and parsed["words"] == [7, 7, 8, 8, 8, 3, 4]
    first, second, third, fourth, fifth, *short = parsed["templates"]
    assert first == second and len(set(first)) == 4 and [len(t) for t in short] == [1, 1]
    assert [len(set(a) & set(b)) for a, b in ((first, third), (third, fourth), (third, fifth))] == [1, 1, 0]
