from __future__ import annotations

import math
import random

import pytest

from closepass.llm import exact_search
from closepass.llm.exact_search import integer_vectors, top_inner_products


@pytest.mark.parametrize("size", [20_000, 13])
def test_matches_brute_force(make, monkeypatch, size):
    monkeypatch.setattr(exact_search, "SLICE_VECTORS", size)
    monkeypatch.setattr(exact_search, "BLOCK_QUERIES", size)
    monkeypatch.setattr(exact_search, "PIVOTS", 6)
    rng = random.Random(5)
    centres = [[rng.gauss(0, 1) for _ in range(5)] for _ in range(6)]
    rows = [(i, [c + rng.gauss(0, 0.05) for c in rng.choice(centres)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 340)] + [(340, [2.0, 1.0]), (341, [])]
    odd = [(400, None), (500, [1.0, None]), (600, [math.nan]), (700, [math.inf, 0.0]), (800, [1e30, 1.0])]
    df = make([(*r, 9) for r in rows + odd[:4]], "vec_id long, embedding array<float>, id int")
    vectors = integer_vectors(df, "vec_id", "embedding")
    whole = {r["id"]: [int(x) for x in r["v"]] for r in vectors.collect()}
    assert set(whole) == {i for i, _ in rows}
    got = {}
    for r in top_inner_products(vectors.filter("id % 20 = 0"), vectors).collect():
        got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    for q in range(0, 342, 20):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)
        assert sorted(got[q]) == [(n, i, -s) for n, (s, i) in enumerate(scores[:10], 1)]


def test_few_and_no_vectors(make):
    schema = "vec_id long, embedding array<float>"
    few = integer_vectors(make([(0, [1.0]), (1, [1e30]), (2, [-1.0])], schema), "vec_id", "embedding")
    got = [tuple(r) for r in top_inner_products(few, few).orderBy("query_id", "rank").collect()]
    assert [(q, n, v) for q, n, v, _ in got] == [(0, 1, 1), (0, 2, 2), (1, 1, 0), (1, 2, 2), (2, 1, 0), (2, 2, 1)]
    none = few.limit(0)
    assert top_inner_products(none, none).count() == 0 and top_inner_products(none, few).count() == 0
