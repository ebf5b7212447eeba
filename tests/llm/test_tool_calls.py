from __future__ import annotations

import json

from closepass.llm.tool_calls import format_chats

TOOLS = {
    "search": {"properties": {"query": {"type": "string"}, "limit": {"type": "integer"}}, "required": ["query"]},
    "add": {"properties": {"a": {"type": "number"}, "b": {"type": "number"}}, "required": ["a", "b"]},
}
SCHEMA = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, step int"


def test_links_orders_and_checks_calls(make):
    """The chat turns are made up for the test."""
    rows = [
        (1, 0, "user", "hi é", None, None, None, 9),
        (1, 1, "assistant", None, "c2", "search", '{"query": "$result:c1"}', 9),
        (1, 1, "assistant", None, "c1", "search", '{ "query":"x", "limit": 3 }', 9),
        (1, 3, "tool", "found y", "c2", None, None, 9),
        (1, 2, "tool", "found x", "c1", None, None, 9),
        (1, 4, "assistant", "done", None, None, None, 9),
        (2, 0, "assistant", None, "a", "search", '{"limit": "3", "query": "q"}', 9),
        (2, 1, "assistant", None, "b", "add", '{"a": 1.5}', 9),
        (2, 2, "assistant", None, "c", "add", '{"a": 1, "b": 2, "c": 3}', 9),
        (2, 3, "assistant", None, "d", "other", "{}", 9),
        (2, 4, "assistant", None, "e", "add", '{"a": 1, ', 9),
        (2, 5, "assistant", None, "f", "search", '{"query": "$result:g"}', 9),
        (2, 5, "assistant", None, "g", "search", '{"query": "$result:f"}', 9),
        (2, 6, "tool", "lost", "z", None, None, 9),
        (2, 7, "assistant", None, "h", "add", '{"b": 1, "a": 2}', 9),
        (2, 8, None, None, None, None, None, 9),
    ]
    got = format_chats(make(rows, SCHEMA), TOOLS).orderBy("conv_id", "turn", "step", "part", "call_id").collect()
    assert len(got) == len(rows)
    first = [r["message"] for r in got if r["conv_id"] == 1]
    assert first[0] == '{"content":"hi é","role":"user"}'
    assert [json.loads(m).get("tool_call", {}).get("id") or json.loads(m).get("tool_call_id") for m in first] == [None, "c1", "c1", "c2", "c2", None]
    assert json.loads(first[1])["tool_call"] == {"arguments": '{"limit":3,"query":"x"}', "id": "c1", "name": "search"}
    errors = {r["call_id"]: r["error"] for r in got if r["conv_id"] == 2}
    assert errors == {
        "a": "type: limit", "b": "missing: b", "c": "unknown: c", "d": "unknown tool", "e": "arguments are no JSON object",
        "f": "circular use of results", "g": "circular use of results", "z": "no call", "h": "no result", None: None,
    }
    assert all(r["error"] is None for r in got if r["conv_id"] == 1)


def test_call_logged_before_one_that_it_uses(make):
    """The chat turns are made up for the test."""
    rows = [
        (1, 1, "assistant", None, "c2", "search", '{"query": "$result:c1"}', 9),
        (1, 2, "tool", "found y", "c2", None, None, 9),
        (1, 3, "assistant", None, "c3", "search", '{"query": "$result:c2"}', 9),
        (1, 5, "assistant", None, "c1", "search", '{"query": "x"}', 9),
        (1, 6, "tool", "found x", "c1", None, None, 9),
    ]
    got = format_chats(make(rows, SCHEMA), TOOLS).orderBy("conv_id", "turn", "step", "part", "call_id").collect()
    assert [(r["call_id"], r["role"]) for r in got] == [("c1", "assistant"), ("c1", "tool"), ("c2", "assistant"), ("c2", "tool"), ("c3", "assistant")]


def test_empty_table(make):
    assert format_chats(make([], SCHEMA), TOOLS).count() == 0
