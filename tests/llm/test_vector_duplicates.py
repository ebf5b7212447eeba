from __future__ import annotations

import math
import random

import numpy as np
import pytest

from closepass.llm import vector_duplicates
from closepass.llm.vector_duplicates import near_duplicate_vectors, near_pairs


def cosine(a: list[float], b: list[float]) -> float:
    size = math.sqrt(sum(x * x for x in a)) * math.sqrt(sum(x * x for x in b))
    return sum(x * y for x, y in zip(a, b)) / size


def expected(vectors: dict[int, list[float]]) -> dict[int, tuple[int, int]]:
    links = {i: {j for j in vectors if i != j and cosine(vectors[i], vectors[j]) >= 0.95} for i in vectors}
    out = {}
    for i in vectors:
        seen, todo = {i}, [i]
        while todo:
            new = links[todo.pop()] - seen
            seen |= new
            todo += new
        out[i] = (len(links[i]), min(seen))
    return out


@pytest.mark.parametrize("tile, dimensions", [(40, 12), (16_384, 40)])
def test_matches_brute_force(make, monkeypatch, tile, dimensions):
    monkeypatch.setattr(vector_duplicates, "TILE", tile)
    monkeypatch.setattr(vector_duplicates, "ROWS", 32)
    rng = random.Random(tile)
    centres = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(30)]
    vectors = {}
    for i in range(400):
        centre = centres[min(rng.randrange(60), 29)]
        vectors[i] = [c + rng.gauss(0, rng.choice([0.05, 0.2, 0.3])) for c in centre]
    vectors |= {i: vectors[7] for i in range(400, 460)} | {460: [3e200 * x for x in vectors[9]], 461: vectors[9] + [0.0]}
    odd = {500: None, 501: [0.0] * 3, 502: [1.0, None], 503: [math.nan, 1.0], 504: [math.inf, 1.0], 505: []}
    rows = [(i, v, "x", 0) for i, v in (vectors | odd).items()]
    df = make(rows, "vec_id long, embedding array<double>, key string, tile int")
    got = {r["id"]: (r["n_links"], r["component"]) for r in near_duplicate_vectors(df, "vec_id", "embedding").collect()}
    scaled = vectors | {460: vectors[9], 461: vectors[9]}
    assert got == expected(scaled) | {i: (0, i) for i in odd}
    assert max(n for n, _ in got.values()) > 60


def test_pairs_are_settled_by_leading_components():
    rng = np.random.default_rng(1)
    m = rng.normal(size=(300, 64))
    m[200:] = m[:100] + 0.1 * rng.normal(size=(100, 64))
    m /= np.linalg.norm(m, axis=1)[:, None]
    i, j = near_pairs(m[:150], m[150:], m[:150, :32], m[150:, :32], 0.95)
    assert set(zip(i, j)) == {(a, b) for a, b in np.argwhere(m[:150] @ m[150:].T >= 0.95)} and len(i) >= 90


def test_few_and_repeated_rows(make):
    schema = "vec_id long, embedding array<float>"

    def found(rows):
        return sorted(tuple(r) for r in near_duplicate_vectors(make(rows, schema), "vec_id", "embedding").collect())

    assert found([]) == []
    assert found([(3, None)]) == [(3, 0, 3)]
    assert found([(3, [1.0])]) == [(3, 0, 3)]
    assert found([(3, [1.0]), (3, [1.0]), (2, [-1.0])]) == [(2, 0, 2), (3, 1, 3), (3, 1, 3)]
