from __future__ import annotations

import random
import re

from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from closepass.llm.personal_data import FORMS, KINDS, find_personal_data, precise_threshold

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def expected(text: str) -> list[tuple[int, int, int]]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                found.append((m.start(), rank, m.end()))
    return sorted(found)


def test_fixed_forms_match_plain_patterns(make):
    """All addresses and numbers here are random and made up for the test."""
    rng = random.Random(11)
    pieces = ["a.b@", "c-d.ef", ".", "@", "_x", "%", " ", "12", "255", "007", "4", "-", "+1", " (555) ", "😀", "é", "\n", "4111 1111 1111 1111", "1.2.3.4", "300.1.1.1"]
    texts = ["".join(rng.choices(pieces, k=rng.randint(0, 40))) for _ in range(800)]
    texts += ["1 " * 20_000, "a" * 100_000, "x@" + "a." * 10_000 + "b", "9" * 50_000, "+1" + "(" * 50_000, None, ""]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "me@example.org", "clash"), (0, texts[0], "clash")]
    got = find_personal_data(make(rows, "doc_id long, text string, base string")).collect()
    assert len(got) == len(rows)
    by_id = {r["id"]: r for r in got}
    for i, text, _ in rows:
        r = by_id[i]
        assert [(s["start"], s["rank"], s["end"]) for s in r["base"]] == expected(text or ""), text
        assert {tuple(s) for s in r["base"]} <= {tuple(s) for s in r["spans"]}


def test_learns_spans_from_their_surroundings(make):
    """Keys and numbers are random and made up for the test."""
    rng = random.Random(12)
    rows = []
    for i in range(600):
        secret = "".join(rng.choices("0123456789abcdef", k=40))
        number = "".join(rng.choices("0123456789", k=9))
        rows.append((i, [f'then the token = "{secret}" was set', f"we counted {number} grains of sand", "plain prose only"][i % 3]))
    got = {r["id"]: [KINDS[s["rank"]] for s in r["spans"]] for r in find_personal_data(make(rows, "doc_id long, text string")).collect()}
    assert sum(got[i] == ["secret"] for i in range(0, 600, 3)) > 190
    assert not any(got[i] for i in range(600) if i % 3)


def test_learns_from_every_proposal(spark, monkeypatch):
    """Keys and numbers are made up for the test."""
    seen = []

    def counted(of):
        def run(self, rows, *args):
            seen.append(rows.agg(F.sum("weight") if "weight" in rows.columns else F.count("*")).first()[0])
            return of(self, rows, *args)

        return run

    monkeypatch.setattr(GBTClassifier, "fit", counted(GBTClassifier.fit))
    text = F.when(F.col("id") % 2 == 0, F.format_string('token = "x%039x"', "id")).otherwise(F.format_string("we counted %09d grains", "id"))
    docs = spark.range(45_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    find_personal_data(docs)
    assert len(seen) == 1 and 29_000 < seen[0] < 31_000


def test_numbers_side_by_side_and_tokens_around_numbers(make):
    """Card numbers, phone numbers and keys are made up for the test."""
    cards = ["4111111111111111 5500000000000004", "4111 1111 1111 1111 5500 0000 0000 0004", "+49 151 12345678 2024 2025"]
    token = "abcdefghijk-4111111111111111-lmnopqrstuv"
    rows = [(i, f"we saw {c} there") for i, c in enumerate(cards)] + [(9, f'token = "{token}"')]
    got = {r["id"]: r for r in find_personal_data(make(rows, "doc_id long, text string")).collect()}

    def covered(i):
        return {at for s in got[i]["spans"] for at in range(s["start"], s["end"])}

    assert set(range(7, 23)) | set(range(24, 40)) <= covered(0)
    assert set(range(7, 26)) | set(range(27, 46)) <= covered(1)
    assert set(range(7, 23)) <= covered(2)
    assert len(got[9]["base"]) == 1 and set(range(9, 9 + len(token))) <= covered(9)


def test_threshold_and_empty_table(make):
    assert precise_threshold([(90, 9, 10), (50, 0, 10), (99, 10, 10)]) == 90
    assert precise_threshold([(90, 1, 10)]) == 101
    assert list(FORMS) == KINDS[:4]
    assert find_personal_data(make([], "doc_id long, text string")).count() == 0
