"""Chat formatting: tool calls linked to their results, checked and serialised.

A conversation table names its tool calls in the assistant's messages and
carries each result as a message of its own, often late or out of order.  The
calls of a message are put into an order in which each follows those whose
results it uses, their arguments are checked against the tool's schema, and each
result is moved to right after the message that asked for it.  Output is one
JSON object per message, so a conversation may have any number of them.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from graphlib import CycleError, TopologicalSorter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.browse import number_rows
from ledgerline.session import new_work_dir, reliable_checkpoint
from ledgerline.sinks.files import write_table

_CALLS = "array<struct<id string, name string, arguments string, error string>>"

#: An argument ``{"$result": "<call id>"}`` stands for another call's result.
RESULT = "$result"

_TYPES = {
    "object": dict, "array": list, "string": str, "boolean": bool, "null": type(None),
    "integer": int, "number": (int, float),
}


def canonical_json(value) -> str:
    """Keys sorted, no spaces, text as it is (escaped only where it is no valid Unicode)."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    try:
        text.encode()
    except UnicodeEncodeError:
        return json.dumps(value, sort_keys=True, separators=(",", ":"))
    return text


def parse_json(text: str | None):
    """The parsed value; ``ValueError`` for anything that is not strict JSON."""

    def refuse(name):
        raise ValueError(f"{name} is not JSON")

    try:
        return json.loads(text or "", parse_constant=refuse)
    except RecursionError:
        raise ValueError("nested too deeply") from None


def schema_error(value, schema: Mapping, at: str = "arguments") -> str | None:
    """The first way in which ``value`` breaks a JSON schema, or None.

    Understands ``type``, ``enum``, ``minimum``, ``maximum``, ``properties``,
    ``required``, ``additionalProperties: false`` and ``items``.  A reference to
    another call's result fits any schema.
    """
    if isinstance(value, dict) and set(value) == {RESULT}:
        return None
    kind = schema.get("type")
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return f"{at}: out of range"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, part in value.items():
            if name in known:
                if error := schema_error(part, known[name], f"{at}.{name}"):
                    return error
            elif schema.get("additionalProperties") is False:
                return f"{at}.{name}: unknown"
    if isinstance(value, list) and "items" in schema:
        return next((e for k, part in enumerate(value) if (e := schema_error(part, schema["items"], f"{at}[{k}]"))), None)
    return None


def _used(value) -> set[str]:
    if isinstance(value, dict):
        if set(value) == {RESULT}:
            return {str(value[RESULT])}
        value = list(value.values())
    return set().union(*map(_used, value)) if isinstance(value, list) else set()


def ordered_calls(text: str, schemas: Mapping[str, Mapping]) -> list[dict]:
    """The calls of one message as ``{id, name, arguments, error}`` with canonical
    arguments, each after the calls of the same message whose results it uses."""
    try:
        given = parse_json(text)
        if not isinstance(given, list) or not all(isinstance(c, dict) for c in given):
            raise ValueError("not a list of calls")
    except ValueError as e:
        return [{"id": None, "name": None, "arguments": canonical_json(text), "error": f"calls: {e}"}]
    calls, used = [], []
    for call in given:
        name, arguments, error = call.get("name"), call.get("arguments", {}), None
        if isinstance(arguments, str):  # many services send them as JSON text
            try:
                arguments = parse_json(arguments)
            except ValueError:
                error = "arguments: not JSON"
        if not error:
            known = isinstance(name, str) and name in schemas
            error = schema_error(arguments, schemas[name]) if known else "name: unknown tool"
        used.append(_used(arguments))
        call_id, name = (None if x is None else x if isinstance(x, str) else canonical_json(x) for x in (call.get("id"), name))
        calls.append({"id": call_id, "name": name, "arguments": canonical_json(arguments), "error": error})
    places = {c["id"]: k for k, c in reversed(list(enumerate(calls))) if c["id"] is not None}
    before = {k: {places[i] for i in ids if i in places} for k, ids in enumerate(used)}
    try:
        return [calls[k] for k in TopologicalSorter(before).static_order()]
    except CycleError as e:
        for k in e.args[1]:
            calls[k]["error"] = calls[k]["error"] or "arguments: calls wait for each other"
        return calls


def _messages(role: pd.Series, text: pd.Series, calls: pd.Series, call_id: pd.Series, name: pd.Series) -> pd.Series:
    made = []
    for who, content, asked, answers, tool in zip(role, text, calls, call_id, name):
        message = {"role": who, "content": content or ""}
        if asked is not None:
            message["tool_calls"] = [{"id": c["id"], "name": c["name"], "arguments": json.loads(c["arguments"])} for c in asked]
        if who == "tool":
            message |= {"tool_call_id": answers, "name": tool}
        made.append(canonical_json(message))
    return pd.Series(made, dtype=object)


def _numbered(df: DataFrame) -> DataFrame:
    """``df`` with ``nth``, counted from 1 for each conversation and call id in the
    order of turns.  Rows are numbered over the whole table, so that an id may
    occur any number of times."""
    key = ["conv_id", "tool_call_id"]
    rows = df.where(F.col("conv_id").isNotNull() & F.col("tool_call_id").isNotNull())
    rows = number_rows(rows, [*map(F.asc, key), F.asc("turn"), F.asc("row"), F.asc("place")], "number")
    first = rows.groupBy(*key).agg(F.min("number").alias("first"))
    return rows.join(first, key).withColumn("nth", F.col("number") - F.col("first") + 1)


def format_chats(df: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per message of ``df(conv_id, turn, role, text, tool_calls,
    tool_call_id)``: ``conv_id``, ``turn`` and ``part`` (its new place),
    ``role``, ``status`` and ``message`` (canonical JSON).

    ``tool_calls`` is a JSON list of ``{id, name, arguments}``.  A result goes to
    the turn of its call, in the calls' order.  ``status`` is ``ok``, the first
    fault of a message's calls, ``no result`` for calls that lack one, or for a
    result ``no call`` (it stays at its own turn) or ``repeated`` (there are
    more results than calls of its id; it stays too).  Where an id is called
    again, calls and results belong together in the order of their turns; a call
    without an id has no result.  Null text is empty; ids match exactly within a conversation, and
    rows with a null ``conv_id`` are linked with nothing.  Nothing is dropped:
    an empty table gives an empty result; other columns are not read.
    """
    spark = df.sparkSession
    rows = df.select("conv_id", "turn", "role", "text", "tool_calls", "tool_call_id")
    is_result = F.coalesce(F.col("role") == "tool", F.lit(False))
    asks = ~is_result & F.col("tool_calls").isNotNull()

    @F.pandas_udf(_CALLS)
    def in_order(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: None if t is None else ordered_calls(t, schemas))

    rows = rows.withColumn("calls", in_order(F.when(asks, F.col("tool_calls")))).drop("tool_calls")
    rows = write_table(rows.withColumn("row", F.monotonically_increasing_id()), new_work_dir(spark, "chat-messages"))

    # The first call and the first result of each identifier belong together, then
    # the second ones, and so on.
    key = ["conv_id", "tool_call_id", "nth"]
    calls = rows.select("row", "conv_id", "turn", F.posexplode("calls").alias("place", "call"))
    calls = calls.withColumn("tool_call_id", F.col("call.id"))
    numbered = _numbered(calls.select("conv_id", "tool_call_id", "turn", "row", "place", "call.name"))
    calls_made = numbered.select(*key, F.struct("turn", "row", "place", "name").alias("call"))
    results = _numbered(rows.where(is_result).select("conv_id", "tool_call_id", "turn", "row", F.lit(0).alias("place")))
    results = results.select(*key, F.col("row").alias("result"))
    links = reliable_checkpoint(calls_made.join(results.hint("shuffle_hash"), key, "full"))
    answers = links.where("call is not null and result is not null").select(F.col("result").alias("row"), "call")
    # A call without an id, or one outside a conversation, can have no result.
    answered_calls = links.where("result is not null").select("call.row", "call.place", F.lit(True).alias("has"))
    lacking = calls.join(answered_calls.hint("shuffle_hash"), ["row", "place"], "left").where("has is null")
    lacking = lacking.select("row").distinct().withColumn("lacking", F.lit(True))
    called = links.where("nth = 1 and call is not null").select("conv_id", "tool_call_id", F.lit(True).alias("called"))

    faults = F.filter(F.transform("calls", lambda c: c["error"]), lambda e: e.isNotNull())
    said = rows.where(~is_result).join(lacking, "row", "left").select(
        "conv_id", "turn", F.lit(0).alias("part"), "role", "text", "calls", F.lit(None).cast("string").alias("call_id"),
        F.lit(None).cast("string").alias("name"),
        F.coalesce(F.get(faults, F.lit(0)), F.when(F.col("lacking"), "no result"), F.lit("ok")).alias("status"),
    )
    answered = rows.where(is_result).join(answers, "row", "left").join(called.hint("shuffle_hash"), ["conv_id", "tool_call_id"], "left")
    answered = answered.select(
        "conv_id", F.when(F.col("call").isNull(), F.col("turn")).otherwise(F.col("call.turn")).alias("turn"),
        F.coalesce(F.col("call.place") + 1, F.lit(0)).alias("part"), "role", "text", "calls",
        F.col("tool_call_id").alias("call_id"), "call.name",
        F.when(F.col("call").isNotNull(), "ok").when(F.col("called"), "repeated").otherwise("no call").alias("status"),
    )
    message = F.pandas_udf(_messages, "string")("role", "text", "calls", "call_id", "name").alias("message")
    return said.unionByName(answered).select("conv_id", "turn", "part", "role", "status", message)
