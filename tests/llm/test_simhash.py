from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from closepass.llm import simhash
from closepass.llm.components import connected_components
from closepass.llm.simhash import drop_near_duplicates, fingerprint, near_duplicate_components, near_links, position_triples


def components(nodes, edges):
    low = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_triples_cover_every_four_positions():
    triples = [set(t) for t in position_triples()]
    assert all(any(t <= set(four) for t in triples) for four in combinations(range(8), 4))


def test_fingerprint_by_definition():
    text = "The CAT sat\ton  the mat É the cat sat on\x0bthe"
    words = "the cat sat on the mat É the cat sat on the".split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(len(words) - 3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == want
    assert fingerprint("Two Words") == xxhash.xxh64_intdigest(b"two words", 42)
    assert fingerprint(None) == fingerprint("") == fingerprint(" \n ") == 0


@pytest.mark.parametrize("part", [2048, 5])
def test_links_connect_what_brute_force_connects(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "PART", part)
    rng = random.Random(3)
    values = {rng.getrandbits(64) for _ in range(40)}
    for base in list(values)[:8]:
        for _ in range(25):
            base ^= sum({1 << rng.randrange(64) for _ in range(rng.randint(1, 6))})
            values.add(base)
    values = sorted(values)
    want = components(values, [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= 4])
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    links = near_links(spark.createDataFrame([(v,) for v in signed], "value long")).collect()
    got = components(values, [(r["a"] % 2**64, r["b"] % 2**64) for r in links])
    assert got == want


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["component"] for r in got} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}
    assert len(got) == 71


def test_documents(make):
    text = " ".join(f"word{i}" for i in range(400))
    rows = [(9, text), (4, text.upper()), (7, None), (8, ""), (5, "something else"), (5, "something else"), (None, "no id")]
    df = make([(*r, "x") for r in rows], "doc_id long, text string, component string")
    got = near_duplicate_components(df).collect()
    assert sorted((r["id"] or -1, r["component"]) for r in got) == [(-1, None), (4, 4), (5, 5), (5, 5), (7, 7), (8, 7), (9, 4)]
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert {r["doc_id"] for r in kept.collect()} == {4, 5, 7, None}
    assert near_duplicate_components(df.limit(0)).count() == 0


def test_one_row_of_each_component_stays(make):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(60))

    rows = [(3, text("a")), (5, text("a")), (5, text("b")), (5, text("b")), (None, text("c")), (None, text("d")), (None, text("b"))]
    kept = drop_near_duplicates(make(rows, "doc_id long, text string")).collect()
    assert sorted(kept, key=lambda r: r["text"]) == [(3, text("a")), (5, text("b")), (None, text("c")), (None, text("d"))]
