"""Boilerplate lines among documents and their near copies."""

from __future__ import annotations

import random

from tests.llm import brute_force
from trafficlens.llm import template_lines

SCHEMA = "doc_id bigint, text string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


def cleaned(spark, texts: list[str]) -> list[str]:
    docs = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    found = template_lines.drop_boilerplate(docs).select("row.doc_id", "text").collect()
    return [text for _, text in sorted(found)]


def test_near_copies_keep_their_lines(spark):
    # Made up for the test: copies of one text, each with 2 % of its words replaced.
    rng = random.Random(5)
    lines = [prose(rng, 12).split() for _ in range(30)]
    copies = [
        "\n".join(" ".join(prose(rng, 1) if rng.random() < 0.02 else w for w in line) for line in lines) for _ in range(60)
    ]
    assert cleaned(spark, copies) == copies


def test_all_lines_of_a_notice_go(spark):
    # Made up for the test: a notice of four lines and a table of numbers in different texts.
    rng = random.Random(6)
    notice = "all rights are reserved\nno part may be copied\nwithout our written consent\nask the office first"
    texts = [(prose(rng, 40), f"{i} {i + 1} {i * i}\n{prose(rng, 30)}") for i in range(8)]
    assert cleaned(spark, [f"{a}\n{notice}\n{b}" for a, b in texts]) == [f"{a}\n{b}" for a, b in texts]


def test_a_long_passage_in_two_texts_goes(spark):
    # Made up for the test: a long and a short line, each in two different texts.
    rng = random.Random(8)
    passage, short = prose(rng, 55), prose(rng, 6)
    texts = [(prose(rng, 90), prose(rng, 70)) for _ in range(2)]
    assert cleaned(spark, [f"{a}\n{passage}\n{short}\n{b}" for a, b in texts]) == [f"{a}\n{short}\n{b}" for a, b in texts]


def test_results_equal_those_of_all_pairs(spark):
    # Made up for the test: texts of new and common lines, with numbers that vary, odd white space and near copies.
    rng = random.Random(9)
    common = [prose(rng, n) for n in (2, 3, 7, 9, 14, 24, 40)] + ["page 1 of 7", "12 13 14", "", " \t "]

    def line() -> str:
        words = (rng.choice(common) if rng.random() < 0.3 else prose(rng, rng.choice([1, 4, 12, 30]))).split(" ")
        if len(words) > 3 and rng.random() < 0.3:
            words[rng.randrange(len(words))] = rng.choice(["n7", "8", "new", "\tx"])
        return " ".join(words)

    texts = ["\n".join(line() for _ in range(rng.randrange(1, 9))) for _ in range(70)]
    for text in texts[:8]:
        texts += [text, *(f"{text} {prose(rng, 1)}" for _ in range(6))]
    texts += [None, "", "\n\n", "x" * 100_000 + " 5 y"]
    expected = brute_force.without_boilerplate(dict(enumerate(texts)))
    assert cleaned(spark, texts) == list(expected.values())
    assert any(expected[i] != (text or "") for i, text in enumerate(texts))
