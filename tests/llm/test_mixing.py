from __future__ import annotations

import random
from collections import defaultdict

import pytest

from closepass.llm import mixing
from closepass.llm.mixing import mix_sources, mixed_documents


def water_filling(sizes: dict) -> dict:
    """Targets by sharing again and again what capped sources can't take."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: i % 3 + 1 for i, s in enumerate(names)}
    target, free, rest = {}, set(names), float(sum(sizes.values()))
    while free:
        level = rest / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 3 * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("block_rows", [20_000, 7])
def test_sources_come_near_their_targets(make, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    rng = random.Random(2)
    names = ["a", "é", "Z", None, "b", "zz", "tiny"]
    rows = [(i, names[min(int(rng.expovariate(0.7)), 5)], "w " * rng.randint(0, 60), 1) for i in range(900)]
    rows += [(1000, "tiny", "one two", 1), (1001, "empty", None, 1)]
    df = make(rows, "doc_id long, source string, text string, target int")
    got = mix_sources(df).collect()
    assert len(got) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        assert 0 <= r["copies"] <= 3
    want = water_filling(dict(sizes))
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(want[r["source"]])
    for s in want:
        assert abs(taken[s] - want[s]) <= 2
    again = {(r["id"], r["copies"]) for r in mix_sources(df.repartition(5)).collect()}
    assert again == {(r["id"], r["copies"]) for r in got}
    mixed = mixed_documents(df)
    assert mixed.columns == df.columns and mixed.count() == sum(r["copies"] for r in got)


@pytest.mark.parametrize("block_rows", [20_000, 50])
def test_documents_after_very_long_ones_are_taken(make, monkeypatch, block_rows):
    monkeypatch.setattr(mixing, "BLOCK_ROWS", block_rows)
    rng = random.Random(4)
    rows = [(i, "a", "w " * rng.randint(100, 120)) for i in range(300)]
    rows += [(1000 + i, "a", "w " * 40_000) for i in range(8)]
    rows += [(2000 + i, "b", "w " * 700) for i in range(800)]
    got = [r for r in mix_sources(make(rows, "doc_id long, source string, text string")).collect() if r["source"] == "a"]
    assert len(got) == 308
    wanted, taken = got[0]["target"], sum(r["size"] * r["copies"] for r in got)
    assert abs(taken - wanted) <= 60 or all(r["copies"] for r in got if r["size"] <= 120)


def test_odd_tables(make):
    schema = "doc_id long, source string, text string"
    assert mix_sources(make([], schema)).count() == 0
    rows = [(None, None, None), (1, "a", "x y"), (1, "a", "x y")]
    got = mix_sources(make(rows, schema)).collect()
    assert len(got) == 3 and sum(r["size"] * r["copies"] for r in got) == 4
