"""Formatting of tool calls in conversations for training.

Calls and their results are joined by identifier, ordered so that a call follows the
one whose result it uses, checked against the tools' schemas, and written as
canonical JSON: sorted keys and no extra white space.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lampwatch.llm.storage import stored
from lampwatch.session import new_work_dir

#: Names that a parsed JSON value's type can have, for each type of a schema.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*"}


@dataclass(frozen=True)
class Parameter:
    """One argument of a tool: its JSON type and whether a call must give it."""

    type: str
    required: bool = True


def argument_errors(tools: dict[str, dict[str, Parameter]]) -> Column:
    """What is wrong with ``arguments`` by the schema of ``tool``, as an array of texts."""
    parsed = F.try_parse_json("arguments")
    keys = F.json_object_keys("arguments")
    is_object = F.coalesce(F.schema_of_variant(parsed).rlike("^OBJECT"), F.lit(False))
    by_tool = F.when(~is_object, F.array(F.lit("arguments are not a JSON object")))
    for tool, parameters in tools.items():
        found = [F.lit(None).cast("string")]
        for name, parameter in sorted(parameters.items()):
            kind = F.schema_of_variant(F.try_variant_get(parsed, f"$['{name}']", "variant"))
            given = F.array_contains(keys, name)
            if parameter.required:
                found.append(F.when(~given, f"{name} is missing"))
            found.append(F.when(given & ~F.coalesce(kind.rlike(f"^({TYPES[parameter.type]})$"), F.lit(False)),
                                f"{name} is not of type {parameter.type}"))
        unknown = F.transform(F.array_sort(F.array_except(keys, F.array(*[F.lit(p) for p in parameters]).cast("array<string>"))),
                              lambda k: F.concat(k, F.lit(" is unknown")))
        by_tool = by_tool.when(F.col("tool") == tool, F.concat(F.array_compact(F.array(*found)), unknown))
    return by_tool.otherwise(F.array(F.lit("the tool is unknown")))


def call_depths(calls: DataFrame, folder: str) -> DataFrame:
    """Add ``depth``: how many calls must come before each one, along its ``uses``.

    Each round doubles the distance that a call looks back, so the number of rounds is
    the logarithm of the longest chain.  Calls on a cycle, or behind one, get a null.
    """
    present = calls.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"))
    look = stored(calls.select("conv_id", "call_id", "uses")
                  .join(present, (F.col("conv_id") == F.col("c")) & (F.col("uses") == F.col("i")), "left")
                  .select("conv_id", "call_id", F.col("i").alias("back"), F.col("i").isNotNull().cast("long").alias("depth")),
                  folder, "depth-0")
    open_calls, turn = look.filter("back is not null").count(), 0
    limit = max(open_calls, 1).bit_length() + 1
    while open_calls and turn < limit:
        turn += 1
        there = look.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), F.col("back").alias("further"),
                            F.col("depth").alias("more"))
        moving = (look.filter("back is not null").join(there, (F.col("conv_id") == F.col("c")) & (F.col("back") == F.col("i")))
                  .select("conv_id", "call_id", F.col("further").alias("back"), (F.col("depth") + F.col("more")).alias("depth")))
        look = stored(look.filter("back is null").union(moving), folder, f"depth-{turn}")
        open_calls = look.filter("back is not null").count()
    return look.select("conv_id", "call_id", F.when(F.col("back").isNull(), F.col("depth")).alias("depth"))


def format_tool_calls(messages: DataFrame, tools: dict[str, dict[str, Parameter]]) -> DataFrame:
    """Link, order, check and serialise the tool calls of conversations.

    ``messages`` has ``conv_id``, ``turn``, ``role``, ``text``, ``call_id``, ``tool``,
    ``arguments`` (JSON text) and ``uses``, the call whose result a call builds on.  A
    row with a ``tool`` is a call and one with the role ``tool`` a result.

    Returns one row per call: ``conv_id``, ``call_id``, ``tool``, ``depth`` and ``turn``
    (sorted by these two, calls follow what they use), ``errors`` and ``message``.  A
    repeated call or result counts once, by its first turn.  A call without a result
    has a null one in its message, a ``uses`` that names no call is ignored, and a call
    on a cycle has a null ``depth`` and an error.  Rows without ``conv_id`` or
    ``call_id`` link with nothing and are left out.
    """
    folder = new_work_dir(messages.sparkSession, "tool-calls")
    keyed = messages.dropna(subset=["conv_id", "call_id"])
    first = lambda rows, *columns: (rows.groupBy("conv_id", "call_id")
                                    .agg(F.min(F.struct("turn", *columns)).alias("first")).select("conv_id", "call_id", "first.*"))
    calls = stored(first(keyed.filter("tool is not null"), "tool", "arguments", "uses"), folder, "calls")
    results = first(keyed.filter("role = 'tool' and tool is null"), "text").select(
        "conv_id", "call_id", F.col("text").alias("result"))
    linked = calls.join(results, ["conv_id", "call_id"], "left").join(call_depths(calls, folder), ["conv_id", "call_id"])
    errors = F.concat(argument_errors(tools), F.when(F.col("depth").isNull(), F.array(F.lit("the call depends on itself")))
                      .otherwise(F.array().cast("array<string>")))
    arguments = F.coalesce(F.to_json(F.try_parse_json("arguments")), F.lit("null"))
    quoted = lambda c: F.coalesce(F.regexp_extract(F.to_json(F.struct(F.col(c).cast("string").alias("v"))), r"(?s)^\{.v.:(.*)\}$", 1), F.lit(""))
    text = lambda c: F.when(F.col(c).isNull(), "null").otherwise(quoted(c))
    message = F.concat(F.lit('{"arguments":'), arguments, F.lit(',"id":'), text("call_id"), F.lit(',"name":'), text("tool"),
                       F.lit(',"result":'), text("result"), F.lit("}"))
    return linked.select("conv_id", "call_id", "tool", "depth", "turn", errors.alias("errors"), message.alias("message"))
