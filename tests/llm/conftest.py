"""Rows made up for the tests of the text operators, odd ones included."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import SparkSession

SCHEMA = "doc_id bigint, text string, row string, n_words int"


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """NULL, empty, blank and very long texts, copies, near copies and shared passages."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(400)] + ["É", "the", "ß!", "x|y"]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n)).replace(" the ", "\n")

    passage, base = prose(90), prose(200).split(" ")
    found: dict[int, str | None] = {0: None, 1: "", 2: " \t\n\x0b ", 3: "One", 4: "one", 5: "a  b\u00a0c\n\n\n  d\x1c e"}
    for doc in range(6, 26):
        found[doc] = prose(rng.randint(1, 300))
    for doc in range(26, 46):
        near = list(base)
        for _ in range(rng.randint(0, 12)):
            near[rng.randrange(len(near))] = rng.choice(words)
        found[doc] = " ".join(near)
    for doc in range(46, 52):
        found[doc] = f"{prose(doc)} {passage} {prose(60)}"
    found |= {52: found[10], 53: found[10], 54: "spam " * 4000, 55: "z" * 3000, 56: prose(20_000), 57: "<|endoftext|> a"}
    return found


@pytest.fixture(scope="session")
def docs(spark: SparkSession, texts):
    """The texts, with columns named like some that the operators compute."""
    return spark.createDataFrame([(i, t, "r", i) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.environ["TOKENIZER_DIR"]
