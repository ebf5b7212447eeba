from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from closepass.llm import packing
from closepass.llm.packing import best_boundaries, pack_sequences


def padded_size(lengths, counts, bounds):
    return sum(c * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))


def test_boundaries_match_brute_force():
    rng = random.Random(4)
    for _ in range(60):
        lengths = sorted(rng.sample(range(1, 40), rng.randint(1, 8)))
        counts = [rng.randint(1, 50) for _ in lengths]
        k = rng.randint(1, 4)
        got = best_boundaries(lengths, counts, k)
        least = min(
            padded_size(lengths, counts, (*some, lengths[-1]))
            for n in range(k)
            for some in combinations(lengths[:-1], min(n, len(lengths) - 1))
        )
        assert len(got) <= k and padded_size(lengths, counts, got) == least
    assert best_boundaries([], [], 3) == []


@pytest.mark.parametrize("block_rows", [20_000, 9])
def test_every_word_is_in_one_full_batch(make, monkeypatch, block_rows):
    monkeypatch.setattr(packing, "BLOCK_ROWS", block_rows)
    rng = random.Random(6)
    sizes = [rng.choice([3, 4, 30, 31, 90, 257]) + rng.randint(0, 2) for _ in range(300)] + [0]
    rows = [(i, "w " * n, 1) for i, n in enumerate(sizes)] + [(None, None, 1), (0, "w " * sizes[0], 1)]
    got = pack_sequences(make(rows, "doc_id long, text string, bucket int"), max_length=100, buckets=3, batch_words=400).collect()
    words = defaultdict(list)
    for r in got:
        words[r["id"]] += range(r["first_word"], r["first_word"] + r["length"])
        assert r["length"] <= r["bucket"] <= 100
    sizes[0] *= 1
    for i, n in enumerate(sizes):
        assert sorted(words[i]) == sorted([*range(n)] * (2 if i == 0 else 1))
    in_batch = Counter((r["bucket"], r["batch"]) for r in got)
    for bucket in {b for b, _ in in_batch}:
        batches = sorted(k for b, k in in_batch if b == bucket)
        assert batches == list(range(len(batches)))
        assert all(in_batch[bucket, k] == 400 // bucket for k in batches[:-1])


def test_empty_table(make):
    assert pack_sequences(make([], "doc_id long, text string")).count() == 0
