"""Formatting chats with tool calls.

Calls and their results are joined by identifier. Messages are put in an order in which each
result follows its call, and each call follows the results that its arguments use. Arguments
are checked against the tools' schemas, and every message becomes canonical JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closepass.llm.saved import saved

#: How the arguments of a call name another call whose result they use.
REFERENCE = r'"\$result:([^"]+)"'

#: Type names of JSON schemas, and those of the parsed values that fit them.
JSON_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DOUBLE", "DECIMAL"],
    "boolean": ["BOOLEAN"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
}


def schema_error(arguments: Column, text: Column, schema: dict) -> Column:
    """First fault of parsed arguments against an object schema with `properties` of simple
    types, and `required` names; null if there's none. Unknown properties are faults."""
    properties, required = schema.get("properties", {}), schema.get("required", [])
    faults = []
    for name in required:
        faults.append(F.when(~F.array_contains(F.json_object_keys(text), name), f"missing: {name}"))
    for name, rule in properties.items():
        found = F.schema_of_variant(F.variant_get(arguments, f"$['{name}']", "variant"))
        right = reduce(Column.__or__, [found.startswith(t) for t in JSON_TYPES[rule["type"]]])
        faults.append(F.when(F.array_contains(F.json_object_keys(text), name) & ~F.coalesce(right, F.lit(False)), f"type: {name}"))
    extra = F.array_except(F.json_object_keys(text), F.array(*map(F.lit, properties)).cast("array<string>"))
    faults.append(F.when(F.size(extra) > 0, F.concat(F.lit("unknown: "), F.get(extra, F.lit(0)))))
    return F.coalesce(*faults)


def call_error(tools: dict[str, dict]) -> Column:
    """What is wrong with a call (`tool, arguments, parsed`), or null."""
    by_tool = F.lit("unknown tool")
    for name, schema in tools.items():
        by_tool = F.when(F.col("tool") == name, schema_error(F.col("parsed"), F.col("arguments"), schema)).otherwise(by_tool)
    is_object = F.json_object_keys("arguments").isNotNull() & F.col("parsed").isNotNull()
    return F.when(~is_object, "arguments are no JSON object").otherwise(by_tool)


def call_steps(calls: DataFrame) -> DataFrame:
    """Place of each call in the order of use: `conv_id, call_id, step, since`.

    Calls that use no result have step 0; another call has a step more than the last one that it
    uses. `since` is the latest turn of the call and of all that it depends on. Every round settles the calls whose sources are all settled, so there are as many
    rounds as the longest chain of uses. Calls in a circle, and those that depend on one, have none.
    """
    turns = calls.groupBy("conv_id", "call_id").agg(F.min("turn").alias("since"))
    ids = turns.select("conv_id", "call_id")
    uses = saved(
        calls.select("conv_id", "call_id", F.explode(F.regexp_extract_all("arguments", F.lit(REFERENCE), F.lit(1))).alias("source"))
        .distinct()
        .join(ids.withColumnRenamed("call_id", "source"), ["conv_id", "source"]),
        "uses",
    )
    keys = ["conv_id", "call_id"]
    settled = turns.join(uses, keys, "left_anti").select(*keys, F.lit(0).alias("step"), "since")
    waiting = uses
    while not waiting.isEmpty():
        settled = saved(settled, "settled-calls")
        sources = waiting.join(settled.select("conv_id", F.col("call_id").alias("source"), "step", "since"), ["conv_id", "source"], "left")
        ready = saved(
            sources.groupBy(*keys)
            .agg(F.count_if(F.col("step").isNull()).alias("open"), (F.max("step") + 1).alias("step"), F.max("since").alias("sources_since"))
            .filter("open = 0")
            .join(turns, keys)
            .select(*keys, "step", F.greatest("since", "sources_since").alias("since")),
            "ready-calls",
        )
        if ready.isEmpty():
            break
        settled = settled.unionByName(ready)
        waiting = saved(waiting.join(ready, keys, "left_anti"), "waiting-calls")
    return settled


def canonical(**fields: Column) -> Column:
    """JSON object with its keys in order, without white space and nulls."""
    return F.to_json(F.struct(*[fields[name].alias(name) for name in sorted(fields)]))


def format_chats(messages: DataFrame, tools: dict[str, dict]) -> DataFrame:
    """Chat messages as canonical JSON in a usable order.

    `messages` holds `conv_id, turn, role, text`, and for calls and results also `call_id`; calls
    (role `assistant`) have `tool` and `arguments` (JSON text), results have role `tool`. Returns
    `conv_id, turn, step, part, role, call_id, error, message`, a row per message; ordered by `turn,
    step, part, call_id`, a conversation reads correctly. A result stands at the turn of its call,
    and a call no earlier than the calls whose results it uses.

    `error` tells what is wrong: arguments that don't fit, a call without result, a result without
    call, calls that use each other's results. Of repeated calls or results with the same
    identifier each is kept. Null roles and texts stay out of the JSON. Other columns are ignored.
    """
    columns = ["conv_id", "turn", "role", "text", "call_id", "tool", "arguments"]
    is_call = F.coalesce((F.col("role") == "assistant") & F.col("call_id").isNotNull(), F.lit(False))
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    rows = messages.select(*columns)
    calls, results = rows.filter(is_call), rows.filter(is_result)
    keys = ["conv_id", "call_id"]

    answered = results.select(*keys).distinct().withColumn("answered", F.lit(True))
    steps = call_steps(calls)
    parsed = F.try_parse_json("arguments")
    # A call may not come before the turn of a call that it uses, whatever turn it was logged at.
    linked_calls = (
        calls.withColumn("parsed", parsed)
        .join(answered, keys, "left")
        .join(steps, keys, "left")
        .withColumn("turn", F.greatest("turn", "since"))
        .withColumn(
            "error",
            F.coalesce(
                call_error(tools),
                F.when(F.col("step").isNull(), "circular use of results"),
                F.when(F.col("answered").isNull(), "no result"),
            ),
        )
    )
    first_call = (
        calls.groupBy(*keys)
        .agg(F.min("turn").alias("call_turn"))
        .join(steps, keys, "left")
        .select(*keys, "step", F.greatest("call_turn", "since").alias("call_turn"))
    )
    linked_results = results.join(first_call, keys, "left")

    plain = rows.filter(~is_call & ~is_result).select(
        "conv_id",
        "turn",
        F.lit(0).alias("step"),
        F.lit(0).alias("part"),
        "role",
        "call_id",
        F.lit(None).cast("string").alias("error"),
        canonical(content=F.col("text"), role=F.col("role")).alias("message"),
    )
    arguments = F.coalesce(F.to_json("parsed"), F.col("arguments"))
    call_rows = linked_calls.select(
        "conv_id",
        "turn",
        "step",
        F.lit(1).alias("part"),
        "role",
        "call_id",
        "error",
        canonical(
            content=F.col("text"), role=F.col("role"), tool_call=F.struct(arguments.alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"))
        ).alias("message"),
    )
    result_rows = linked_results.select(
        "conv_id",
        F.coalesce("call_turn", "turn").alias("turn"),
        "step",
        F.lit(2).alias("part"),
        "role",
        "call_id",
        F.when(F.col("call_turn").isNull(), "no call").alias("error"),
        canonical(content=F.col("text"), role=F.col("role"), tool_call_id=F.col("call_id")).alias("message"),
    )
    return plain.unionByName(call_rows).unionByName(result_rows)
