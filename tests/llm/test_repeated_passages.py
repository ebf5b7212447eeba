from __future__ import annotations

import random
from collections import Counter

import pytest

from closepass.llm import repeated_passages
from closepass.llm.repeated_passages import remove_repeated_passages
from closepass.llm.suffixes import repeated_starts, sorted_suffixes


def test_suffixes_sort_like_their_bytes():
    rng = random.Random(1)
    for letters in (b"ab", b"abcd", b"a\xff"):
        for _ in range(300):
            text = bytes(rng.choices(letters, k=rng.randint(0, 50)))
            assert sorted_suffixes(text, 60).tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_repeated_starts_compares_wanted_starts_only():
    assert repeated_starts(b"abcxabcyabc", [0, 4], 3).tolist() == [0, 4]
    assert repeated_starts(b"abcxabcyabc", [0, 1], 3).tolist() == []


def brute_force(texts: list[bytes], length: int) -> list[bytes]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    kept = []
    for t in texts:
        gone = {
            j for i in range(len(t) - length + 1) if seen[t[i : i + length]] > 1 for j in range(i, i + length)
        }
        kept.append(bytes(b for j, b in enumerate(t) if j not in gone))
    return kept


@pytest.mark.parametrize("most_segments", [2000, 2])
def test_matches_brute_force(make, monkeypatch, most_segments):
    monkeypatch.setattr(repeated_passages, "MOST_SEGMENTS", most_segments)
    rng = random.Random(7)
    passages = ["".join(rng.choices("abcdefé ", k=rng.randint(15, 60))) for _ in range(6)]
    texts = [
        "".join(rng.choice(passages) if rng.random() < 0.4 else rng.choice("xyzuvw ") * rng.randint(1, 3) for _ in range(rng.randint(0, 12)))
        for _ in range(60)
    ]
    texts += ["", None, "a" * 300, texts[3], texts[3], "short"]
    rows = [(i, t, "extra") for i, t in enumerate(texts)] + [(5, "another text of the same id", "x"), (None, "no id", "x")]
    df = make(rows, "doc_id long, text string, id_key string")
    got = remove_repeated_passages(df, min_bytes=20).collect()
    encoded = [(t or "").encode() for _, t, _ in rows]
    want = Counter(zip([r[0] for r in rows], brute_force(encoded, 20)))
    assert Counter((r["id"], bytes(r["kept"])) for r in got) == want
    for r in got:
        assert r["n_bytes"] - len(r["kept"]) == sum(s["end"] - s["start"] for s in r["removed"])


def test_empty_table(make):
    assert remove_repeated_passages(make([], "doc_id long, text string")).count() == 0
