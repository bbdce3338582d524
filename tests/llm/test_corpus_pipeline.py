"""Stages of the corpus pipeline on small tables."""

from __future__ import annotations

import random
import uuid

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def prose(rng: random.Random, n: int) -> str:
    """Different words with stop words between them."""
    words = ("".join(rng.choices("abcdefghij", k=6)) for _ in range(n // 2))
    return " ".join(f"{word} {rng.choice(['the', 'of', 'and', 'with'])}" for word in words)


def stored(spark, scratch: str, texts: dict, items: dict) -> str:
    """A new folder with the tables that the pipeline reads."""
    folder = f"{scratch}/corpus-{uuid.uuid4().hex}"
    rows = [(i, text, "en", "made-up", len(text or "")) for i, text in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id bigint, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_each_stage_drops_its_share(spark, scratch):
    # Made up for the test: clean texts, and for each stage something to drop.
    rng = random.Random(4)
    clean = {i: prose(rng, 120) for i in range(12)}
    item, notice = prose(rng, 30), "all rights are reserved by the office"
    texts = clean | {i: f"{notice}\n{clean[i]}\n{prose(rng, 20)}" for i in range(6)}
    texts |= {20: None, 21: "", 22: "too short", 23: "spam " * 300, 30: f"{clean[8]} more", 40: f"{clean[9][:300]} {item} {prose(rng, 60)}"}
    folder = stored(spark, scratch, texts, {1: item, 2: None, 3: ""})
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.schema.names == DOCUMENTS.replace(" bigint", "").replace(" string", "").split(", ")
        docs = spark.createDataFrame(docs.collect(), DOCUMENTS)
        seen[name] = {r.doc_id: r for r in docs.collect()}
    assert set(seen["quality rules"]) == set(texts) - {20, 21, 22, 23}
    lines = seen["line dedup"]
    assert set(lines) == set(seen["quality rules"]) and not any(notice in r.text for r in lines.values())
    assert all(r.n_chars == len(r.text) and (i >= 6 or r.text == texts[i][len(notice) + 1 :]) for i, r in lines.items())
    assert set(seen["near duplicates"]) == set(lines) - {30}
    assert set(seen["benchmark decontamination"]) == set(clean)
    tokens = {r.doc_id: r for r in corpus_pipeline.encode_documents(spark, docs, folder).collect()}
    assert set(tokens) == set(clean) and all(r.n_tokens == len(r.ids) > 0 for r in tokens.values())


@pytest.mark.parametrize("texts", [{}, {1: None, 2: ""}])
def test_nothing_to_keep(spark, scratch, texts):
    assert corpus_pipeline.run(spark, stored(spark, scratch, texts, {})).collect() == []


def test_one_row_of_each_group_stays(spark):
    # Made up for the test: rows loaded repeatedly, a copy, and one id with two texts.
    first, second, third = (" ".join(f"{w}{i}" for i in range(30)) for w in "abc")
    rows = [(1, first)] * 3 + [(2, first), (2, second), (None, third), (None, third)]
    rows = [(*row, "a", "b") for row in rows]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, key string, row string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    expected = [(1, first), (2, second), (None, third)]
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[1]) == [(*row, "a", "b") for row in expected]
