from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from closepass.llm.periodic_runs import SquareCatchers, periodic_runs, run_report


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run by trying each period."""
    found = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        while start + p < len(words):
            end = start
            while end + p < len(words) and words[end] == words[end + p]:
                end += 1
            length = end + p - start
            if end > start and length >= max(24, 3 * p):
                found.setdefault((start, length), p)
            start = end + 1
    return sorted((start, length, p) for (start, length), p in found.items())


def looping_words(rng: random.Random) -> list[int]:
    words: list[int] = []
    for _ in range(rng.randint(1, 6)):
        words += [rng.randint(0, rng.choice([1, 2, 50])) for _ in range(rng.randint(0, 30))]
        unit = [rng.randint(0, rng.choice([1, 3, 90])) for _ in range(rng.randint(1, 40))]
        words += (unit * 12)[: rng.randint(1, 7 * len(unit))]
    return words


@pytest.mark.parametrize("piece", [1, 7, 10_000])
def test_runs_match_brute_force_however_words_arrive(piece):
    rng = random.Random(piece)
    n_runs = 0
    for _ in range(25 if piece == 1 else 120):
        words = looping_words(rng)
        catchers = SquareCatchers(len(words))
        for at in range(0, len(words), piece):
            catchers.append(np.array(words[at : at + piece]))
        assert catchers.runs() == all_runs(words)
        n_runs += len(all_runs(words))
    assert n_runs > 25


def test_long_loops():
    for words in ([1] * 5000, [1] * 1000 + [2] + [1] * 3000, [1, 2, 3] * 700 + [4] + [1, 2, 3] * 700):
        catchers = SquareCatchers(len(words))
        catchers.append(np.array(words))
        assert catchers.runs() == all_runs(words)


def test_texts_keep_one_turn_of_each_run(make):
    rng = random.Random(3)
    texts = [" \n".join(f"w{w}" for w in looping_words(rng)) for _ in range(40)]
    odd = [None, "", " \t", "a " * 30, "é x " * 24, "a " * 23]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts + odd)] + [(0, texts[0], "x", 1), (None, "b " * 40, "x", 1)]
    df = make(rows, "doc_id long, text string, runs string, start int")
    got = sorted(periodic_runs(df).collect(), key=lambda r: (r["id"] is None, r["id"]))
    assert len(got) == len(rows)
    for r in got:
        text = next(t for i, t, *_ in rows if i == r["id"]) or ""
        words = [w.decode() for w in text.encode().split()]
        runs = all_runs(words)
        dropped = {i for start, length, p in runs for i in range(start + p, start + length)}
        assert [tuple(run) for run in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_report_names_the_run_of_most_periods(make):
    two = "a b " * 20 + "x " + "c d e f " * 10 + "y " + "a b " * 20
    rows = {r["doc_id"]: r for r in run_report(make([(1, two), (2, None)], "doc_id long, text string")).collect()}
    assert tuple(rows[1])[1:6] == (3, 0, 40, 2, 20_000)
    listed = "0,40,2\n41,40,4\n82,40,2\n"
    assert rows[1]["runs_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
    assert rows[1]["collapsed_sha256"] == hashlib.sha256(b"a b x c d e f y a b").hexdigest()
    nothing = hashlib.sha256(b"").hexdigest()
    assert tuple(rows[2])[1:] == (0, None, None, None, None, nothing, nothing)
    assert run_report(make([], "doc_id long, text string")).count() == 0
