"""The text operators against plain brute-force versions."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force
from trafficlens.llm import (
    bpe,
    chunks,
    components,
    decontaminate,
    near_duplicates,
    page_text,
    quality,
    repeated_passages,
    template_lines,
    token_counts,
    token_shards,
    url_filter,
)
from trafficlens.session import work_dir


def by_id(df) -> dict:
    return {row[0]: tuple(row[1:]) for row in df.collect()}


def test_quality_counts(docs, texts):
    got = by_id(quality.judge(docs).select("row.doc_id", *quality.COUNTS, "base_failed"))
    assert got == {doc: brute_force.quality_counts(text) for doc, text in texts.items()}
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()}.isdisjoint({0, 1, 2, 54})


def test_near_duplicates(docs, texts):
    assert by_id(near_duplicates.link_documents(docs, shingle=4)) == brute_force.near_duplicates(texts)


def test_held_sets_link_components_once():
    held = near_duplicates._Held(80)
    sets = [np.arange(k, 100 + k) for k in (0, 5, 50)]
    for node, shingles in enumerate(sets):
        held.add(node, node, shingles)
    assert held.link(9, 0, sets[0]) == [{"a": 1, "b": 9}]
    assert held.link(8, 1, sets[0]) == [] and held.link(7, 7, sets[2]) == [{"a": 2, "b": 7}]
    assert held.among() == []


@pytest.mark.parametrize("block", [150, 1000, near_duplicates.HELD])
def test_a_large_group_is_compared_in_blocks(spark, monkeypatch, block):
    # Made up for the test: one group of sets with a common frame, most pairs of which are just not similar.
    rng = np.random.default_rng(3)
    sets = [np.append(np.arange(70), 100 + 50 * np.arange(30) + rng.integers(0, 3, 30)) for _ in range(120)]
    for k in range(0, 120, 3):
        sets[k + 1] = np.append(sets[k][:95], rng.integers(5000, 9000, 5))
    parts = [0] * 40 + list(range(40, 120))
    alike = [(a, b) for b in range(120) for a in range(b) if 80 * len(np.union1d(sets[a], sets[b])) <= 100 * len(np.intersect1d(sets[a], sets[b]))]
    monkeypatch.setattr(near_duplicates, "HELD", block)
    parted = spark.createDataFrame([(1, k, parts[k], len(s)) for k, s in enumerate(sets)], "key int, node long, part long, n_shingles long")
    stored = spark.createDataFrame([(k, np.unique(s).tolist()) for k, s in enumerate(sets)], "node long, shingles array<long>")
    found = [tuple(r) for r in near_duplicates._links_apart(parted, stored, 80).collect()]
    assert {(min(p), max(p)) for p in found} <= set(alike)
    known = [(parts[k], k) for k in range(120)]
    whole, linked = (
        by_id(components.components(spark.createDataFrame(known + links, "a long, b long"))) for links in (alike, found)
    )
    assert linked == whole and len(set(whole.values())) > 1


def test_components(spark):
    links = [(i, i + 1) for i in range(1, 30)] + [(50, 40), (40, 60), (7, 7), (None, 3)]
    found = by_id(components.components(spark.createDataFrame(links, "a bigint, b bigint")))
    assert found == {i: (1,) for i in range(2, 31)} | {50: (40,), 60: (40,)}


def test_benchmark_passages(spark, docs, texts):
    words = brute_force.LETTERS.findall(texts[46])
    items = {1: " ".join(words[30:60]), 2: None, 3: "", 4: "one", 5: " ".join(words[50:64]).upper(), 6: "not there at all"}
    items[7] = items[1]
    benchmark = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    found = decontaminate.find_passages(docs, benchmark).select("row.doc_id", "n_words", *decontaminate.summary())
    assert {k: v[:5] for k, v in by_id(found).items()} == brute_force.leaks(texts, items)


def test_repeated_passages(docs, texts):
    found = repeated_passages.remove_repeats(docs)
    size = (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes")
    got = by_id(found.select("row.doc_id", size, "n_removed", "n_spans", F.sha2("kept", 256)))
    assert got == brute_force.repeated_bytes(texts)


def test_crowded_buckets_give_the_same(docs, monkeypatch):
    whole = by_id(repeated_passages.remove_repeats(docs).select("row.doc_id", "kept"))
    monkeypatch.setattr(repeated_passages, "CROWDED", 1)
    assert by_id(repeated_passages.remove_repeats(docs).select("row.doc_id", "kept")) == whole


def test_boilerplate_lines(spark):
    # Texts made up for the test: a dated notice among different lines, and copies of one text.
    rows = [(i, f"start {i} of text\nprinted on 2024-01-{i:02d} by us\nand end {'x' * i} here") for i in range(1, 10)]
    rows += [(i, "alone in here\nprinted like all copies\nwith no more") for i in range(20, 30)]
    rows += [(30, None), (31, "")]
    got = by_id(template_lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string"), min_places=1))
    assert all("printed" not in v[0] for v in got.values() if v[2])
    kept = by_id(
        template_lines.drop_boilerplate(spark.createDataFrame(rows, "doc_id bigint, text string")).select(
            "row.doc_id", "text"
        )
    )
    assert all(kept[i] == (rows[9][1],) for i in range(20, 30)) and kept[30] == kept[31] == ("",)


@pytest.mark.parametrize("url", [None, "", "no scheme", "http://WWW.Example.com/en/x?y", "https://example.com/en/", "x://a.net"])
def test_url_rules(spark, url):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "", "block")]
    pages = spark.createDataFrame([(1, url, "h")], "page_id int, url string, host string")
    judged = url_filter.judge_urls(pages, spark.createDataFrame(rules, url_filter.RULE_SCHEMA))
    assert tuple(judged.first()[1:]) == brute_force.url_verdict(url, rules)


def test_codec_round_trip(docs, texts, vocabulary):
    from tokenizers import Tokenizer

    ranks = os.path.join(vocabulary, "byte_bpe_50k.tiktoken")
    library = Tokenizer.from_file(os.path.join(vocabulary, "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    encoded = bpe.encode_texts(docs, ranks).select("row.doc_id", "ids")
    back = {r.row.doc_id: (r.row.ids, bytes(r.decoded)) for r in bpe.decode_ids(encoded, ranks).collect()}
    for doc, text in texts.items():
        assert back[doc] == (library.encode(text or "", add_special_tokens=False).ids, (text or "").encode())


def test_token_counts_come_from_the_cache(spark, docs, texts, vocabulary):
    from tokenizers import Tokenizer

    path, cache = os.path.join(vocabulary, "byte_bpe_50k.json"), work_dir(spark, "counts-test")
    library = Tokenizer.from_file(path)
    want = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t in texts.items()}
    assert by_id(token_counts.count_tokens(docs, cache, path).select("row.doc_id", "n_bytes", "n_tokens")) == want
    stored = spark.read.parquet(cache).count()
    assert by_id(token_counts.count_tokens(docs, cache, path).select("row.doc_id", "n_bytes", "n_tokens")) == want
    assert spark.read.parquet(cache).count() == stored == len({t or "" for t in texts.values()})


def test_token_shards(spark, docs, texts, vocabulary, monkeypatch):
    from tokenizers import Tokenizer

    path, folder = os.path.join(vocabulary, "byte_bpe_50k.json"), work_dir(spark, "shards-test")
    library = Tokenizer.from_file(path)
    token_shards.write_shards(docs, folder, path)
    want = brute_force.shard_rows(texts, lambda t: library.encode(t, add_special_tokens=False).ids)
    assert by_id(token_shards.read_shards(spark, folder)) == want


def test_words_encoded_together_give_the_ids_of_whole_texts(texts, vocabulary, monkeypatch):
    monkeypatch.setattr(chunks, "REMEMBERED", 100)
    encoder = chunks.TextEncoder(os.path.join(vocabulary, "byte_bpe_50k.json"))
    odd = ["a  ", "\n\n b", "it's <|endoftext|> x<|endoftext|>y", "\u00a0x\u3000y", "\u65e5\u672c \u00e9", "x 's 'll  're", "  "]
    whole = [*odd, *(t or "" for t in texts.values())]
    assert list(encoder.encode(whole)) == encoder._pack(whole)


def test_wavelet_matrix():
    ids = np.random.default_rng(3).integers(0, 70, 999).astype("<u2")
    docs, lengths, matrix = token_shards.open_shard(token_shards.pack_shard([4, 9], [500, 499], ids))
    assert list(docs) == [4, 9] and list(lengths) == [500, 499]
    assert [matrix.access(i) for i in range(0, 999, 37)] == ids[::37].tolist()
    assert matrix.rank(5, 600) == (ids[:600] == 5).sum() and matrix.rank(9999) == 0
    assert [matrix.select(5, k) for k in range(matrix.rank(5))] == np.flatnonzero(ids == 5).tolist()
    assert zlib.crc32(matrix.ids().tobytes()) == zlib.crc32(ids.tobytes())


def test_page_text(spark):
    # Pages made up for the test.
    marked = "<title>t</title><nav><a>Menu</a></nav><article><h1>A &amp; B</h1><p><b>one<br>two<p>three  \n four<div class='ad'>buy</div></article><footer>f"
    plain = "<div>Site name</div><ul><li><a href=x>Home</a></ul><div>Story {0} of &lt;day&gt;</div><script>'</div>'</script><div id=comments>me</div>"
    rows = [(0, "http://a.b/", marked), (1, None, None), (2, "http://a.b/", "")]
    rows += [(i, "http://c.d/", plain.format(i)) for i in range(3, 9)]
    got = by_id(page_text.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).select("row.page_id", "text"))
    assert got[0] == ("A & B\none two\nthree four",) and got[1] == got[2] == ("",)
    assert all(got[i] == (f"Story {i} of <day>",) for i in range(3, 9))


def test_empty_tables(spark, docs, vocabulary):
    none = docs.limit(0)
    benchmark = none.withColumnRenamed("doc_id", "item_id")
    pages = none.select("doc_id", F.col("text").alias("url"), F.col("text").alias("html"))
    results = [
        quality.judge(none),
        near_duplicates.link_documents(none),
        decontaminate.find_passages(none, benchmark),
        repeated_passages.remove_repeats(none),
        template_lines.drop_boilerplate(none),
        page_text.extract_text(pages),
        url_filter.judge_urls(pages, spark.createDataFrame([], url_filter.RULE_SCHEMA)),
        bpe.encode_texts(none, os.path.join(vocabulary, "byte_bpe_50k.tiktoken")),
        token_counts.count_tokens(none, work_dir(spark, "none"), os.path.join(vocabulary, "byte_bpe_50k.json")),
    ]
    assert [r.count() for r in results] == [0] * len(results)
    folder = work_dir(spark, "no-shards")
    token_shards.write_shards(none, folder, os.path.join(vocabulary, "byte_bpe_50k.json"))
    assert token_shards.read_shards(spark, folder).count() == 0


def test_long_texts_are_cut_at_safe_places():
    text = re.sub("x", " word's\n\n  7", "x" * 20_000)
    parts = list(bpe.split_long(text, 1000))
    assert len(parts) > 50 and "".join(parts) == text and all(p[0].isspace() for p in parts)
