"""Repairing the turn order of conversations with the cheapest edits.

A sound conversation has an optional system message, then user and assistant in turn, ending with the
assistant. Blank and repeated messages go. Every other message is kept, given the fitting role or deleted, and
missing ones are inserted empty. Costs to the end are worked out backwards from the last message for each of four
states, but stored only where a block of messages ends. Blocks grow along a conversation, so their number and their
length both stay near the square root of its length. Walking forward, the costs within a block are worked out
again, and of equally cheap edits the first in ASCII order is taken. Blocks are rows of their own, so the
messages of a very long conversation spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import inf

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.llm.saved import saved
from closepass.operators.sequence import sequence_within_groups

DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 2, INSERT: 5, KEEP: 0, REROLE: 1}
#: Added for a message that breaks off and is not deleted.
BROKEN_OFF = 5
#: Block b begins at message (BLOCK_ROOT * b) squared.
BLOCK_ROOT = 16

# States: nothing yet, after a system, a user and an assistant message. What may follow, by initial of the role.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
FITTING = (2, 2, 3, 2)
STATES = range(len(FOLLOWS))
MAY_END = (0.0, inf, inf, 0.0)
ROLE_OF = {2: "user", 3: "assistant"}

# A message as one character: the initial of its role, as a capital if it breaks off; these two must go.
GONE, COPY = "x", "+"
OTHER_ROLE = "o"

_SPACE = " \t\n\x0b\f\r"
_KEY = ["conv", "turn", "role", "text_key"]

Costs = tuple[float, ...]


def _edits(code: str, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a message in a state: edit, its cost, and the state after it."""
    found = [(DELETE, COST[DELETE], state)]
    if code not in (GONE, COPY):
        extra = BROKEN_OFF if code.isupper() else 0
        if code.lower() in FOLLOWS[state]:
            found.append((KEEP, COST[KEEP] + extra, FOLLOWS[state][code.lower()]))
        found.append((REROLE, COST[REROLE] + extra, FITTING[state]))
    return found


def _or_insert(costs: Costs) -> Costs:
    """Costs if messages may be inserted first; more than two never pay."""
    once = [COST[INSERT] + costs[FITTING[q]] for q in STATES]
    twice = [COST[INSERT] + once[FITTING[q]] for q in STATES]
    return tuple(map(min, costs, once, twice))


@lru_cache(maxsize=65536)
def _before(code: str, after: Costs) -> Costs:
    return _or_insert(tuple(min(cost + after[then] for _, cost, then in _edits(code, q)) for q in STATES))


def costs_before(code: str, after: Costs) -> Costs:
    """Least cost to the end from before a message, per state, given that from after it."""
    low = min(after)
    return tuple(low + c for c in _before(code, tuple(a - low for a in after)))


def transfer(codes: str) -> list[Costs]:
    """For each state after a block of messages: the least cost to get there, per state before it."""
    found = []
    for end in STATES:
        costs: Costs = tuple(0.0 if q == end else inf for q in STATES)
        for code in reversed(codes):
            costs = costs_before(code, costs)
        found.append(costs)
    return found


def checkpoints(transfers: list[list[Costs]]) -> tuple[float, list[Costs]]:
    """The least cost of a whole conversation, and the costs to its end from after each block."""
    after, found = _or_insert(MAY_END), []
    for block in reversed(transfers):
        found.append(after)
        after = tuple(min(block[end][q] + after[end] for end in STATES) for q in STATES)
    return after[0], found[::-1]


def walk(codes: str, after: Costs, state: int, last: bool) -> tuple[str, int]:
    """The cheapest edits of a block, the first in ASCII order, and the state they end in."""
    costs = [after]
    for code in reversed(codes):
        costs.append(costs_before(code, costs[-1]))
    edits = []
    for code in codes:
        now, then = costs.pop(), costs[-1]
        while True:
            options = [(e, next_state) for e, cost, next_state in _edits(code, state) if cost + then[next_state] == now[state]]
            if COST[INSERT] + now[FITTING[state]] == now[state]:
                options.append((INSERT, FITTING[state]))
            edit, state = min(options)
            edits.append(edit)
            if edit != INSERT:
                break
    while last and MAY_END[state]:
        edits.append(INSERT)
        state = FITTING[state]
    return "".join(edits), state


def _transfers(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield batch[["conv", "block"]].assign(transfer=[transfer(codes) for codes in batch["codes"]])


def _checkpoints(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for conv, blocks in zip(batch["conv"], batch["blocks"]):
            cost, after = checkpoints([b["transfer"] for b in blocks])
            numbers = [b["block"] for b in blocks]
            rows += [(conv, n, list(a), n == numbers[-1], int(cost)) for n, a in zip(numbers, after)]
        yield pd.DataFrame(rows, columns=["conv", "block", "after", "last", "cost"])


def _walks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Edits of a block from each state that it can be entered in; only the first is entered in the first state."""
    for batch in batches:
        walks = [
            [walk(codes, tuple(after), q, last) for q in (STATES if block else [0])]
            for block, codes, after, last in zip(batch["block"], batch["codes"], batch["after"], batch["last"])
        ]
        yield batch[["conv", "block", "codes", "cost"]].assign(
            edits=[[edits for edits, _ in w] for w in walks], ends=[[end for _, end in w] for w in walks]
        )


def _messages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The messages that a block is left with: `seq` is the message they come from, null for inserted ones; `new_role`
    is null for those that keep their role."""
    for batch in batches:
        rows = []
        for conv, block, seq, codes, edits, state in zip(*(batch[c] for c in ("conv", "block", "seq", "codes", "chosen", "state"))):
            at, seq = iter(codes), seq - 1
            for step, edit in enumerate(edits):
                code = "" if edit == INSERT else next(at)
                seq += code not in ("", COPY)
                if edit == KEEP:
                    state = FOLLOWS[state][code.lower()]
                    rows.append((conv, block, step, seq, None))
                elif edit != DELETE:
                    state = FITTING[state]
                    rows.append((conv, block, step, None if edit == INSERT else seq, ROLE_OF[state]))
        yield pd.DataFrame(rows, columns=["conv", "block", "step", "seq", "new_role"]).astype({"seq": "Int64"})


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each conversation's `role:text` lines; the rows of one follow one another."""
    conv, digest = None, None
    for batch in batches:
        done = []
        for this, role, text in zip(batch["conv"], batch["role"], batch["text"]):
            if digest is None or this != conv:
                if digest is not None:
                    done.append((conv, digest.hexdigest()))
                conv, digest = this, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode("utf-8", "surrogatepass"))
        yield pd.DataFrame(done, columns=["conv", "repaired_sha256"])
    if digest is not None:
        yield pd.DataFrame([(conv, digest.hexdigest())], columns=["conv", "repaired_sha256"])


def _judged(messages: DataFrame) -> DataFrame:
    """Differing messages of each conversation in order, with their number of copies and their fault."""
    ending = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    fault = F.when(ending == "", "blank").when(~ending.isin(".", "!", "?"), "truncated")
    distinct = (
        messages.withColumn("own_fault", fault)
        .groupBy(*_KEY)
        .agg(F.count("*").alias("copies"), F.first("own_fault").alias("own_fault"))
    )
    said = ["conv", "role", "text_key"]
    again = (
        distinct.groupBy(*said)
        .agg(F.count("*").alias("n"), F.min(F.struct(F.col("turn").isNotNull().alias("known"), "turn")).alias("first"))
        .filter("n > 1")
        .select(*[F.col(c).alias(f"again_{c}") for c in said], "first")
    )
    same = [F.col(c).eqNullSafe(F.col(f"again_{c}")) for c in said]
    repeated = F.col("first").isNotNull() & ~F.col("first.turn").eqNullSafe(F.col("turn"))
    initial = F.substring("role", 1, 1)
    judged = distinct.join(again, same, "left").select(
        *_KEY,
        "copies",
        F.when(F.col("own_fault") == "blank", "blank").when(repeated, "duplicate").otherwise(F.col("own_fault")).alias("fault"),
        F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE).alias("initial"),
    )
    return sequence_within_groups(judged, "conv", _KEY[1:], ["initial"], F.floor(F.col("turn") / 1000))


def _counts(judged: DataFrame) -> DataFrame:
    """Faults per conversation, before any edit."""
    follows = F.concat("prev_initial", "initial").isin("su", "ua", "au")

    def total(value: Column) -> Column:
        return F.sum(value).cast("long")

    missing = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    is_blank, is_repeated = (F.coalesce(F.col("fault") == f, F.lit(False)) for f in ("blank", "duplicate"))
    return judged.groupBy("conv").agg(
        F.coalesce(missing, F.lit(0)).cast("long").alias("gaps"),
        total(F.when(is_blank, F.col("copies")).otherwise(0)).alias("blank"),
        total(F.when(is_blank, 0).when(is_repeated, F.col("copies")).otherwise(F.col("copies") - 1)).alias("duplicate"),
        total(F.when(F.col("fault") == "truncated", 1).otherwise(0)).alias("truncated"),
        total(F.col("copies") - F.when(F.col("prev_initial").isNull() | follows, 1).otherwise(0)).alias("illegal"),
    )


def repair_conversations(
    messages: DataFrame, id_column: str = "conv_id", turn_column: str = "turn"
) -> tuple[DataFrame, DataFrame]:
    """The repaired messages, and a report per conversation.

    `messages` has an id, a turn, `role` and `text`. They are taken by turn, null turns first; messages of one turn by role,
    then in a fixed order. Null texts are blank, null roles fit nowhere. A message said before with the same role and text
    is a duplicate, one that doesn't end in a full stop, exclamation or question mark is truncated; the first fault counts.

    `conv` is the id as text. Messages: `conv, block, step, turn, role, text`, in order of `block, step`; inserted ones have no turn. Report: `conv`, the numbers of `gaps`
    in the turns, `blank`, `duplicate`, `truncated` and `illegal` (adjacent roles out of turn) before the repair, its
    `cost`, and `audit`, the edits' initials in order. Conversations without messages give no row. Further columns are ignored.
    """
    # As text, since workers would turn whole numbers beside a null into inexact ones.
    rows = messages.select(
        F.col(id_column).cast("string").alias("conv"),
        F.col(turn_column).alias("turn"),
        "role",
        F.coalesce("text", F.lit("")).alias("text"),
        F.md5(F.coalesce("text", F.lit(""))).alias("text_key"),
    )
    judged = saved(_judged(rows), "judged-messages")
    initial = F.when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    code = F.when(F.col("fault").isin("blank", "duplicate"), GONE).otherwise(initial)
    codes = F.concat(code, F.repeat(F.lit(COPY), (F.col("copies") - 1).cast("int")))
    key = ["conv", "block"]
    blocks = saved(
        judged.withColumn("block", F.floor(F.sqrt(F.col("seq") - 1) / BLOCK_ROOT).cast("int"))
        .groupBy(*key)
        .agg(F.min("seq").alias("seq"), F.array_sort(F.collect_list(F.struct("seq", codes.alias("codes")))).alias("parts"))
        .select(*key, "seq", F.array_join("parts.codes", "").alias("codes")),
        "message-blocks",
    )
    transfers = blocks.mapInPandas(_transfers, "conv string, block int, transfer array<array<double>>")
    ends = (
        transfers.groupBy("conv")
        .agg(F.array_sort(F.collect_list(F.struct("block", "transfer"))).alias("blocks"))
        .mapInPandas(_checkpoints, "conv string, block int, after array<double>, last boolean, cost long")
    )
    walks = saved(
        _same_block(blocks, ends).mapInPandas(
            _walks, "conv string, block int, codes string, cost long, edits array<string>, ends array<int>"
        ),
        "edits-by-state",
    )
    # From block to block, the state that one ends in is the state that the next is entered in.
    entered = F.aggregate(
        "blocks.ends",
        F.array(F.lit(0)),
        lambda states, ends: F.concat(states, F.array(F.get(ends, F.element_at(states, -1)))),
    )
    states = (
        walks.groupBy("conv")
        .agg(F.array_sort(F.collect_list(F.struct("block", "ends"))).alias("blocks"))
        .select("conv", F.explode(F.arrays_zip(F.col("blocks.block").alias("block"), F.slice(entered, 1, F.size("blocks")).alias("state"))).alias("b"))
        .select("conv", "b.block", "b.state")
    )
    chosen = saved(
        _same_block(walks, states).select(*key, "codes", "cost", "state", F.get("edits", F.col("state")).alias("chosen")), "edits"
    )
    audits = chosen.groupBy("conv").agg(
        F.max("cost").alias("cost"), F.array_sort(F.collect_list(F.struct("block", "chosen"))).alias("parts")
    )
    report = _beside(
        _counts(judged), audits.select("conv", "cost", F.array_join("parts.chosen", "").alias("audit")), ["conv"]
    )
    left = _same_block(chosen.drop("cost"), blocks.select(*key, "seq")).mapInPandas(
        _messages, "conv string, block int, step int, seq int, new_role string"
    )
    texts = _beside(judged.select(*_KEY, "seq"), rows.dropDuplicates(_KEY), _KEY)
    repaired = _beside(left, texts.drop("text_key"), ["conv", "seq"], "left").select(
        "conv", "block", "step", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return repaired, report


def _beside(left: DataFrame, right: DataFrame, key: list[str], how: str = "inner") -> DataFrame:
    """Join on columns of which any can be null."""
    other = right.select(*[F.col(c).alias(f"_{c}" if c in key else c) for c in right.columns])
    return left.join(other, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in key], how).drop(*[f"_{c}" for c in key])


def _same_block(left: DataFrame, right: DataFrame) -> DataFrame:
    return _beside(left, right, ["conv", "block"])


def repair_report(messages: DataFrame, conversations: DataFrame) -> DataFrame:
    """The report on each `conv_id` of `conversations`, with the SHA-256 of its repaired `role:text` lines.

    A conversation without messages has zeros, no edits and the digest of an empty text. The digest reads a
    conversation in order, so its repaired text passes through one task, a batch at a time.
    """
    repaired, report = repair_conversations(messages)
    digests = (
        saved(repaired, "repaired-messages")
        .repartition("conv")
        .sortWithinPartitions("conv", "block", "step")
        .select("conv", "role", "text")
        .mapInPandas(_digests, "conv string, repaired_sha256 string")
    )
    every = conversations.select(F.col("conv_id").cast("string").alias("conv")).distinct()
    numbers = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return _beside(_beside(every, report, ["conv"], "left"), digests, ["conv"], "left").select(
        F.col("conv").cast(conversations.schema["conv_id"].dataType).alias("conv_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in numbers],
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
