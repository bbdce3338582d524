"""Source comparison against a direct count, also where digests collide."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import pytest

from trafficlens.llm import source_divergence
from trafficlens.llm.source_divergence import compare_sources, digest64

SCHEMA = "doc_id bigint, lang string, source string, text string, term string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
CAPITALS = {c: c + 32 for c in range(65, 91)}


def direct_count(rows, min_docs, prior, top):
    uses, docs, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in rows:
        terms = TERM.findall((text or "").translate(CAPITALS))
        groups[lang or ""].add(source or "")
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    found = []
    for lang, sources in groups.items():
        terms = [t for t, n in docs[lang].items() if n >= min_docs]

        def shares(count, terms=terms):
            total = sum(count[t] for t in terms) + prior * len(terms)
            return {t: 1 + 10**9 * (count[t] + prior) // total for t in terms}

        own = {s: shares(uses[lang, s]) for s in sources}
        whole = shares(sum((uses[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(sum(abs(own[s][t] - own[o][t]) for t in terms), o) for o in sources if o != s]
            more = [(own[s][t] - whole[t], t) for t in terms if uses[lang, s][t] and own[s][t] > whole[t]]
            for part, items, limit in (("pair", pairs, None), ("term", more, top)):
                ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit]
                found += [(lang, s, part, item, value, at + 1) for at, (value, item) in enumerate(ranked)]
    return sorted(found)


@pytest.fixture(scope="module")
def rows(texts):
    langs, sources = ["en", "de", None, ""], ["s1", "s2", "é", None, "s10"]
    rows = [(langs[i % 3], sources[i * 7 % 5], t) for i, t in texts.items()]
    return [*rows, *rows[:9], ("xx", "only", "1 2"), ("yy", "a", None), ("yy", "b", "one")]


@pytest.mark.parametrize("digest", [digest64, lambda term: len(term) % 3])
@pytest.mark.parametrize("top", [3, 50])
def test_equals_direct_count(spark, rows, digest, top):
    docs = spark.createDataFrame([(1, *r, "t") for r in rows], SCHEMA).repartition(4)
    got = sorted(map(tuple, compare_sources(docs, min_docs=4, top=top, digest=digest).collect()))
    assert got == direct_count(rows, 4, 5, top)


def test_long_texts_are_counted_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "PART", 5)
    text = "Aa bb,cc  ddddddddddd e1f É"
    parts = [t for part in source_divergence._parts(text.encode()) for t in part]
    assert [t.decode() for t in parts] == ["aa", "bb", "cc", "ddddddddddd", "e", "f", "É"]


def test_empty_table(spark):
    assert compare_sources(spark.createDataFrame([], SCHEMA)).collect() == []
