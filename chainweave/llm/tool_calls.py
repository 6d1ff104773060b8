"""Chat messages and tool calls as canonical JSON lines.

Calls are joined with their results by conversation, call id and turn, as an id may
be used again later. They are checked against the tools' parameters, and ordered: a
call whose arguments name an earlier call's result as ``$call_id`` comes after the
last call with that id. Everything runs as DataFrame
operations, and each exchange is a row, so a giant conversation is never gathered.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainweave.llm.storage import store

# Types of JSON Schema, as patterns of the names that Spark gives to values.
TYPES = {
    "string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|DECIMAL.*", "boolean": "BOOLEAN", "array": "ARRAY.*", "object": "OBJECT.*",
}


def chat_lines(messages: DataFrame, tools: dict[str, dict[str, dict]]) -> DataFrame:
    """A canonical JSON line for each message and each tool call with its result.

    ``messages`` needs ``conv_id``, ``turn``, ``role``, ``text``, ``tool_calls`` (array
    of ``id``, ``name`` and ``arguments``, a JSON string) and ``tool_call_id``, set
    where the message is a tool's result; other columns are ignored. ``tools`` gives
    each tool's parameters with their JSON ``type`` and whether they are ``required``.

    Returns ``conv_id``, ``turn``, ``kind`` (message, call or result), ``call_id``,
    ``depth`` (calls that must come before, in a row), ``problems`` (empty if all is
    well) and ``line``. Sorted by turn, depth and call id, lines read in order. Equal
    calls or results with an id in a turn count once. Different ones keep a line each
    and say that there are several; a result belongs to the last call before it, and
    those of one turn are paired in order. Results without a call, calls without a
    result, calls in a circle and calls or results without ids are kept and say so.
    """
    plain = messages.where("tool_call_id is null and role <=> 'tool' = false")
    lines = plain.select(
        "conv_id", "turn", F.lit("message").alias("kind"), F.lit(None).cast("string").alias("call_id"), F.lit(0).alias("depth"),
        F.expr("cast(array() as array<string>)").alias("problems"), _canonical("role", "text"))

    calls = messages.select("conv_id", "turn", F.explode("tool_calls").alias("call")).selectExpr(
        "conv_id", "cast(call.id as string) call_id", "named_struct('turn', turn, 'name', call.name, 'arguments', call.arguments) call")
    results = messages.where("tool_call_id is not null or role = 'tool'").selectExpr(
        "conv_id", "cast(tool_call_id as string) call_id", "named_struct('turn', turn, 'text', text) result")
    named = "conv_id is not null and call_id is not null"
    linked = store(_linked(calls.where(named), results.where(named)), "linked")
    alone = "false call_differs", "false result_differs", "null asked", "null place"
    nameless = calls.where(f"not ({named})").selectExpr("*", "null result", *alone).unionByName(
        results.where(f"not ({named})").selectExpr("*", "null call", *alone))
    checked = _checked(linked.unionByName(nameless), tools).withColumn("own", F.expr("named_struct('id', call_id, 'turn', asked, 'place', place)"))
    checked = store(checked, "exchanges")
    depths = _depths(checked)
    exchanges = checked.join(depths, ["conv_id", "own"], "left").select(
        "conv_id", F.coalesce("call.turn", "result.turn").alias("turn"), F.expr("if(call is null, 'result', 'call')").alias("kind"), "call_id",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        F.expr("if(depth < 0, array_append(problems, 'waits for itself'), problems)").alias("problems"),
        _canonical("call_id id", "call.name name", "coalesce(arguments, to_variant_object(array(call.arguments))) arguments", "result.text result"))
    return lines.union(exchanges)


def _linked(calls: DataFrame, results: DataFrame) -> DataFrame:
    """Calls with their results, each in a row with the turn ``asked`` and its ``place`` among the id's calls in that turn."""
    rows = calls.selectExpr("*", "null result").unionByName(results.selectExpr("*", "null call")).distinct()
    of_id = "partition by conv_id, call_id"
    before = f"{of_id} order by coalesce(call.turn, result.turn), call is null rows unbounded preceding"
    return (
        rows.selectExpr(
            "*", f"count(call) over ({of_id}) > 1 call_differs", f"count(result) over ({of_id}) > 1 result_differs",
            f"if(call is null, coalesce(last(call.turn, true) over ({before}), min(call.turn) over ({of_id})), call.turn) asked")
        .selectExpr("*", f"row_number() over ({of_id}, asked, call is null order by call, result) place")
        .groupBy("conv_id", "call_id", "asked", "place")
        .agg(*(F.max(x).alias(x) for x in ("call", "result", "call_differs", "result_differs")))
    )


def _canonical(*fields: str):
    """JSON of the fields with sorted keys, no white space and no null fields."""
    pairs = ", ".join(f"'{x.split()[-1]}', {x.rsplit(' ', 1)[0]}" for x in fields)
    return F.expr(f"to_json(parse_json(to_json(named_struct({pairs}))))").alias("line")


def _checked(linked: DataFrame, tools: dict[str, dict[str, dict]]) -> DataFrame:
    """Add parsed ``arguments``, ``refs`` to other calls and ``problems``."""
    known = json.dumps(tools).replace("\\", "\\\\").replace("'", "\\'")
    kinds = " ".join(f"when '{k}' then '^({v})$'" for k, v in TYPES.items())
    return (
        linked.withColumn("arguments", F.expr("try_parse_json(call.arguments)"))
        .withColumn("given", F.expr("if(schema_of_variant(arguments) like 'OBJECT%', from_json(call.arguments, 'map<string, variant>'), null)"))
        .withColumn("wanted", F.expr(f"from_json('{known}', 'map<string, map<string, struct<type: string, required: boolean>>>')[call.name]"))
        .withColumn("refs", F.expr(
            "array_distinct(transform(filter(transform(map_values(given), v -> try_variant_get(v, '$', 'string')), s -> s like '$_%'), s -> substring(s, 2)))"))
        .withColumn("problems", F.expr(f"""filter(concat(
            array(
                if(call_id is null or conv_id is null, 'no id', null),
                if(call is null, 'no call', null),
                if(result is null, 'no result', null),
                if(call_differs, 'several calls', null),
                if(result_differs, 'several results', null),
                if(call is not null and wanted is null, 'unknown tool', null),
                if(call is not null and given is null, 'arguments are no object', null)),
            coalesce(transform(filter(map_keys(wanted), k -> wanted[k].required and not map_contains_key(given, k)), k -> concat('missing: ', k)), array()),
            coalesce(transform(filter(map_keys(given), k -> not map_contains_key(wanted, k)), k -> concat('unexpected: ', k)), array()),
            coalesce(transform(filter(map_keys(given), k -> map_contains_key(wanted, k)
                and not schema_of_variant(given[k]) rlike case wanted[k].type {kinds} else '.*' end), k -> concat('wrong type: ', k)), array())
        ), x -> x is not null)"""))
        .drop("given", "wanted")
    )


def _depths(checked: DataFrame) -> DataFrame:
    """How many calls in a row each call with references waits for; -1 if it waits for itself."""
    calls = checked.where("call is not null and call_id is not null and conv_id is not null")
    waits = calls.select("conv_id", "own", F.explode("refs").alias("id"))
    # In order of turns, each reference follows the call it means: one of its own turn too, but not itself.
    both = calls.selectExpr("conv_id", "call_id id", "asked turn", "1 step", "own target", "null own").unionByName(
        waits.selectExpr("conv_id", "id", "own.turn turn", "if(own.id = id, 0, 2) step", "null target", "own"))
    of_id = "partition by conv_id, id"
    meant = f"coalesce(last(target, true) over ({of_id} order by turn, step, target rows unbounded preceding), min(target) over ({of_id})) ref"
    waits = store(both.selectExpr("conv_id", "own", meant).where("own is not null and ref is not null"), "waits")
    placed, depth = None, 0
    while True:
        depth += 1
        # Ready are the calls that wait for none that still waits.
        waiting = waits.select("conv_id", F.col("own").alias("ref")).distinct()
        still = store(waits.join(waiting, ["conv_id", "ref"], "left_semi").select("conv_id", "own").distinct(), "still-waiting")
        ready = waits.select("conv_id", "own").distinct().join(still, ["conv_id", "own"], "left_anti")
        ready = store(ready.withColumn("depth", F.lit(depth)), "ready")
        placed = ready if placed is None else placed.union(ready)
        if ready.isEmpty():
            return placed.union(still.withColumn("depth", F.lit(-1)))
        waits = store(waits.join(still, ["conv_id", "own"], "left_semi"), "waits")
