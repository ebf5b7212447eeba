from __future__ import annotations

import random

from closepass.llm.line_templates import drop_recurring_lines


def test_recurring_templates_go_and_other_lines_stay(make):
    rng = random.Random(8)

    def prose(n=12):
        return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(n))

    rows, want = [], {}
    for i in range(40):
        body = [prose(), "", prose(), "the of and " + prose(9)]
        boilerplate = [f"Page {i} of {i * 3} printed on 2024-01-{i:02d}", f"Posted here by {prose(1)} in the main section of the site"]
        rows.append((i, "\n".join([boilerplate[0], *body, boilerplate[1]]), 1))
        want[i] = "\n".join(body)
    copy = "\n".join([prose(), prose()])
    rows += [(100 + i, copy, 1) for i in range(30)]  # copies: no boilerplate
    rows += [(200 + i, f"Page 1 of 1 printed on {i}", 1) for i in range(3)]  # nothing else in them
    want |= {200 + i: "" for i in range(3)}
    rows += [(300, None, 1), (301, "", 1), (None, prose(), 1), (0, rows[0][1], 1)]
    df = make(rows, "doc_id long, text string, places int")
    got = drop_recurring_lines(df)
    assert got.columns == df.columns
    texts = [(r["doc_id"], r["text"]) for r in got.collect()]
    assert len(texts) == len(rows)
    for i, text in texts:
        before = next(t for j, t, _ in rows if j == i)
        assert text == want.get(i, before)


def test_recurring_line_among_many_others_of_its_leaf(make):
    rng = random.Random(5)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    notice = "this site is run by volunteers who like kites"
    rows, want = [], {}
    for i in range(60):
        body = [words(15), f"this site is {words(6)}", "17 4.5 2024", words(15)]
        rows.append((i, "\n".join([*body, notice] if i < 12 else body)))
        want[i] = "\n".join(body)
    got = drop_recurring_lines(make(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want


def test_templates_among_many_others_of_their_leaf(make):
    rng = random.Random(6)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    rows, want = [], {}
    for i in range(90):
        body = [words(15), f"this site is {words(6)}", f"this site is {words(6)}", words(15)]
        notice = [f"this site is run by {words(1)} who like kites", f"this site is{' ' * (i + 1)}hosted in {words(1)} by old friends"]
        rows.append((i, "\n".join([*body, *notice] if i < 30 else body)))
        want[i] = "\n".join(body)
    got = drop_recurring_lines(make(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want


def test_long_footers_go_from_short_texts_and_variants_stay(make):
    rng = random.Random(7)

    def words(n):
        return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))

    footer = [words(30), words(30), words(30)]
    rows, want = [], {}
    for i in range(60):
        body = [words(12) for _ in range(1 if i < 40 else 8)]
        rows.append((i, "\n".join([*body, *footer])))
        want[i] = "\n".join(body)
    story = [words(12) for _ in range(8)]
    for i in range(100, 140):
        variant = [*story[: i % 8], words(12), *story[i % 8 + 1 :]]
        rows.append((i, "\n".join([*variant, *footer])))
        want[i] = "\n".join(variant)
    got = drop_recurring_lines(make(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in got} == want


def test_empty_table(make):
    assert drop_recurring_lines(make([], "doc_id long, text string")).count() == 0
