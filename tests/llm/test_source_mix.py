"""Mixing sources: targets by repeated sharing, exact budgets, odd rows."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from trafficlens.llm.source_mix import mix_sources, repeat_rows

SCHEMA = "doc_id bigint, source string, size bigint, row string"


def shared_targets(sizes: dict[str | None, int], weights=(5, 2, 1), repeats=3) -> dict[str | None, float]:
    """Share by weight, stop at the limits and share the excess again."""
    names = sorted(sizes, key=lambda n: (n is None, n or ""))
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    found, free = {}, set(names)
    while free:
        left = sum(sizes.values()) - sum(found.values())
        level = left / sum(weight[n] for n in free)
        full = {n for n in free if level * weight[n] > repeats * sizes[n]}
        found |= {n: repeats * sizes[n] for n in full}
        if not full:
            found |= {n: level * weight[n] for n in free}
            break
        free -= full
    return found


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    counts = {"a": 5, "b": 900, "c": 40, "é": 60, "Z": 3, None: 30, "": 4}
    names = [name for name, n in counts.items() for _ in range(n)]
    made = [(i, name, rng.choice([0, 1, 7, 300]), "x") for i, name in enumerate(names)]
    return [*made, (None, "a", 50, None), (None, "a", 50, None), (7, "b", None, None), (7, "b", 20, None)]


def test_each_source_gives_its_budget(spark, rows):
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(mixed) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in mixed:
        size = r.row["size"] or 0
        sizes[r.row.source] += size
        taken[r.row.source] += r.taken
        assert 0 <= r.taken <= 3 * size
    targets = shared_targets(sizes)
    for r in mixed:
        assert r.source_size == sizes[r.row.source]
        assert r.target == pytest.approx(targets[r.row.source])
    for name, target in targets.items():
        assert abs(taken[name] - target) <= 2, name
    partial = [r for r in mixed if (r.row["size"] or 0) and r.taken % r.row["size"]]
    assert len(partial) <= 2 * len(targets)


def test_reruns_agree_and_seeds_differ(spark, rows):
    def taken(parts, seed=0):
        mixed = mix_sources(spark.createDataFrame(rows, SCHEMA).repartition(parts), seed=seed)
        return sorted((r.row.doc_id or -1, r.row["size"] or 0, r.taken) for r in mixed.collect())

    assert taken(1) == taken(7)
    assert taken(2) != taken(2, seed=1)


def test_repeated_rows_add_up_to_what_is_taken(spark, rows):
    mixed = mix_sources(spark.createDataFrame(rows, SCHEMA))
    total = sum(r.taken for r in mixed.collect())
    repeated = repeat_rows(mixed).collect()
    assert sum(r.used for r in repeated) == total
    assert all(0 < r.used <= r.row["size"] for r in repeated)


def test_one_key_for_all_rows(spark):
    docs = spark.createDataFrame([(None, s, 10, None) for s in "aab" * 20], SCHEMA)
    mixed = mix_sources(docs).collect()
    assert sum(r.taken for r in mixed) == pytest.approx(600, abs=60)


@pytest.mark.parametrize("sizes", [[], [0, None]])
def test_nothing_to_mix(spark, sizes):
    docs = spark.createDataFrame([(i, "a", size, None) for i, size in enumerate(sizes)], SCHEMA)
    assert [r.taken for r in mix_sources(docs).collect()] == [0] * len(sizes)
