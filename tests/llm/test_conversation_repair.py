"""The chat turns are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from closepass.llm import conversation_repair
from closepass.llm.conversation_repair import repair_conversations, repair_report

SCHEMA = "conv_id long, turn int, role string, text string, seq int, conv string"


def faults(rows: list[tuple]) -> list[str]:
    seen, found = set(), []
    for _, role, text in rows:
        words = (text or "").strip(" \t\n\x0b\f\r")
        found.append("blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else "")
        seen.add((role, text))
    return found


def cheapest(rows: list[tuple], found: list[str]) -> tuple[int, str, str]:
    """Every edit of every message, by trying all: cost, audit and repaired text."""

    @lru_cache(None)
    def best(i: int, said: str) -> tuple:
        """`said` is the last role's initial."""
        options = [(0, "", ())] if i == len(rows) and said in ("", "a") else []
        fits = "assistant" if said == "u" else "user"

        def add(cost: int, edit: str, role: str | None, text: str, j: int) -> None:
            then = best(j, role[0] if role else said)
            options.append((cost + then[0], edit + then[1], ((f"{role}:{text}",) if role else ()) + then[2]))

        if said != "u" and i < len(rows) or said in ("s", "u"):
            if len(inserts) < 3:
                inserts.append(1)
                add(5, "I", fits, "", i)
                inserts.pop()
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", None, "", i + 1)
            if found[i] not in ("blank", "duplicate"):
                extra = 5 if found[i] == "truncated" else 0
                if role and re.fullmatch("su|ua|au|s|u", said + role[0]):
                    add(extra, "K", role, text, i + 1)
                add(1 + extra, "R", fits, text, i + 1)
        return min(options) if options else (10**6, "", ())

    inserts: list[int] = []
    cost, audit, lines = best(0, "")
    return cost, audit, "\n".join(lines)


def conversation(rng: random.Random, size: int) -> list[tuple]:
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    texts = ["Yes.", "No!", "Why?", "It is", "", " \n", None, "So. ", "One.", "Two.", "Three.", "Four.", "Five."]
    return [(turn if rng.random() < 0.9 else None, rng.choice(roles), rng.choice(texts)) for turn in range(size) if rng.random() < 0.9]


@pytest.mark.parametrize("root", [1, 16])
def test_matches_all_edits_tried(make, monkeypatch, root):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROOT", root)
    rng = random.Random(root)
    chats = {i: conversation(rng, rng.randint(0, 14)) for i in range(150)}
    chats[None] = [(1, "user", "Hello."), (2, "assistant", "Good day.")]
    rows = [(i, *m, 7, "x") for i, chat in chats.items() for m in chat]
    rng.shuffle(rows)
    df = make(rows, SCHEMA)
    every = make([(i,) for i in chats], "conv_id long")
    got = {r["conv_id"]: r for r in repair_report(df, every).collect()}
    assert set(got) == set(chats)
    for i, chat in chats.items():
        key = {m: hashlib.md5((m[2] or "").encode()).hexdigest() for m in chat}
        ordered = sorted(chat, key=lambda m: (m[0] is not None, m[0] or 0, m[1] is not None, m[1] or "", key[m]))
        ordered = [(turn, role, text or "") for turn, role, text in ordered]
        found, turns = faults(ordered), {m[0] for m in chat} - {None}
        cost, audit, text = cheapest(ordered, found)
        initials = [(m[1] or "-")[0] for m in ordered]
        illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        counts = tuple(found.count(f) for f in ("blank", "duplicate", "truncated"))
        want = (gaps, *counts, illegal, cost, audit, hashlib.sha256(text.encode()).hexdigest())
        assert tuple(got[i])[1:] == want, ordered


def test_one_very_long_conversation(make):
    """Blocks of a long conversation are solved apart and fit together."""
    rows = [(1, i, "user" if i % 2 else "assistant", f"Message {i}.", 0, "") for i in range(1, 3001)]
    rows[700:702] = []
    rows += [(1, 5000, "user", "The end.", 0, "")] * 50
    repaired, report = repair_conversations(make(rows, SCHEMA))
    (got,) = report.collect()
    assert (got["gaps"], got["duplicate"], got["illegal"]) == (2001, 49, 49)
    # The last user message stands alone; deleting it is cheapest.
    assert got["cost"] == 100 and got["audit"] == "K" * 2998 + "D" * 50
    kept = repaired.orderBy("block", "step").collect()
    assert [r["turn"] for r in kept] == [i for i in range(1, 3001) if i not in (701, 702)]
    assert max(r["step"] for r in kept) < 1500 and max(r["block"] for r in kept) >= 3


def test_no_messages(make):
    assert repair_report(make([], SCHEMA), make([], "conv_id long")).count() == 0
    (row,) = repair_report(make([], SCHEMA), make([(4,)], "conv_id long")).collect()
    assert tuple(row) == (4, 0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
