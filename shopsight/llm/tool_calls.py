"""Tool calls of conversations: linked with their results, ordered, checked, as canonical JSON.

Messages have ``conv_id``, ``turn``, ``tool_calls`` (JSON array of ``id``,
``name``, ``arguments``; of assistant messages), ``tool_call_id`` and ``text``
(the result; of tool messages). Tools have ``name``, ``parameter``, ``type``
(string, number, integer, boolean, object or array) and ``required``.

* A call is linked with the first result of its identifier that follows it, in
  its own turn or later, unless that answers a later call of the identifier.
* An argument that equals ``$`` and the identifier of another call of the
  conversation needs that call's result. Of several calls with the identifier
  it means the last turn's up to its own turn, or else the next one's. ``step`` orders the calls: 0 needs
  nothing, and every call comes after those it needs. Calls that need each
  other in a circle have no step.
* ``problems`` names what is wrong with the arguments: ``missing:x``,
  ``unknown:x``, ``type:x``, ``unknown tool`` or ``malformed``.
* ``call_json`` has the keys of every object in order and no spaces.

Everything is DataFrame expressions, joins and windows over one identifier of a
conversation. Nulls: messages without a conversation or call array are left out,
a call without an identifier links with no result, and a missing turn comes
first. Identifiers may be missing or used again: every call is a row of its own,
and only exact repetitions (same turn, place and call) are one, with the number
of further ones in ``repeated``. Of results in one turn the first by text counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopsight.llm.stored import stored

_KEY = ["conv_id", "key"]


def _calls(messages: DataFrame) -> DataFrame:
    """One row per call; ``key`` tells the calls of a conversation apart."""
    wrapped = F.from_json(F.concat(F.lit('{"calls":'), "tool_calls", F.lit("}")), "calls array<string>")
    call = F.try_parse_json("call")
    return (
        messages.where(F.col("conv_id").isNotNull())
        .select("conv_id", "turn", F.posexplode(wrapped["calls"]).alias("place", "call"))
        .withColumn("key", F.md5(F.to_json(F.struct("turn", "place", "call"))))
        .groupBy(*_KEY, "turn", "place")
        .agg(F.min("call").alias("call"), (F.count("*") - 1).alias("repeated"))
        .select(
            *_KEY,
            "turn",
            "place",
            F.coalesce(F.try_variant_get(call, "$.id", "string"), F.lit("")).alias("call_id"),
            F.try_variant_get(call, "$.name", "string").alias("name"),
            F.to_json(F.try_variant_get(call, "$.arguments", "variant")).alias("arguments"),
            "repeated",
        )
    )


def _with_results(calls: DataFrame, messages: DataFrame) -> DataFrame:
    """The calls with ``result_turn`` and ``result``."""
    results = messages.where((F.col("tool_call_id") != "") & F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("tool_call_id").alias("call_id"), "turn", F.struct("turn", "text").alias("found")
    )
    both = calls.unionByName(results, allowMissingColumns=True)
    # Calls without an identifier have nothing in common.
    same = Window.partitionBy("conv_id", "call_id", F.when(F.col("call_id") == "", F.col("key")))
    is_result, text = F.col("found").isNotNull(), F.col("found.text")
    forwards = same.orderBy("turn", is_result, text).rowsBetween(Window.unboundedPreceding, 0)
    backwards = same.orderBy(F.desc("turn"), is_result.desc(), text.desc()).rowsBetween(Window.unboundedPreceding, 0)
    asked = F.last(F.when(~is_result, F.struct("turn")), ignorenulls=True).over(forwards)
    answer = F.last(F.when(is_result, F.struct("found", "asked")), ignorenulls=True).over(backwards)
    own = F.col("answer.asked.turn").eqNullSafe(F.col("turn"))
    return (
        both.withColumn("asked", asked)
        .withColumn("answer", answer)
        .where(~is_result)
        .select(
            *calls.columns,
            F.when(own, F.col("answer.found.turn")).alias("result_turn"),
            F.when(own, F.col("answer.found.text")).alias("result"),
        )
    )


def _type_of(value: Column) -> Column:
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "BIGINT", "integer")
        .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), "number")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("null")
    )


def _arguments(calls: DataFrame) -> DataFrame:
    """One row per argument; ``needs`` is the key of the call that it refers to."""
    values = F.from_json("arguments", "map<string, variant>")
    given = calls.select(*_KEY, "turn", "call_id", F.explode(values).alias("parameter", "value")).withColumn("given", _type_of(F.col("value")))
    text = F.when(F.col("given") == "string", F.try_variant_get("value", "$", "string"))
    given = given.select(
        *_KEY,
        "turn",
        "parameter",
        "given",
        F.when(text.startswith("$"), F.substring(text, 2, 1 << 20)).alias("meant"),
        # A call that names its own identifier means an earlier call.
        F.when(F.substring(text, 2, 1 << 20) == F.col("call_id"), 0).otherwise(2).alias("after"),
    )
    known = calls.where(F.col("call_id") != "").select(
        "conv_id", "turn", "place", F.col("call_id").alias("meant"), F.col("key").alias("target"), F.lit(1).alias("after")
    )
    both = given.unionByName(known, allowMissingColumns=True)
    same = Window.partitionBy("conv_id", "meant", F.when(F.col("meant").isNull(), F.col("key")))
    before = same.orderBy("turn", "after", F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    behind = same.orderBy(F.desc("turn"), F.desc("after"), F.desc("place")).rowsBetween(Window.unboundedPreceding, 0)
    needs = F.coalesce(F.last("target", ignorenulls=True).over(before), F.last("target", ignorenulls=True).over(behind))
    return (
        both.withColumn("needs", needs)
        .where(F.col("target").isNull())
        .select(*_KEY, "parameter", "given", "needs", F.when(F.col("needs").isNotNull(), True).alias("refers"))
    )


def _problems(calls: DataFrame, arguments: DataFrame, tools: DataFrame) -> DataFrame:
    """``problems`` of every call that has any, sorted."""
    tools = tools.select("name", "parameter", "type", "required")
    expected = calls.select(*_KEY, "name").join(tools, "name").drop("name")
    fits = F.col("refers") | (F.col("given") == F.col("type")) | ((F.col("type") == "number") & (F.col("given") == "integer"))
    problem = (
        F.when(F.col("type").isNull(), F.concat(F.lit("unknown:"), "parameter"))
        .when(F.col("given").isNull() & F.col("required"), F.concat(F.lit("missing:"), "parameter"))
        .when(F.col("given").isNotNull() & ~F.coalesce(fits, F.lit(False)), F.concat(F.lit("type:"), "parameter"))
    )
    of_arguments = arguments.join(expected, [*_KEY, "parameter"], "full").select(*_KEY, problem.alias("problem"))
    names = tools.select("name", F.lit(True).alias("is_tool")).distinct()
    of_calls = calls.join(names, "name", "left").select(
        *_KEY,
        F.when(F.col("is_tool").isNull(), "unknown tool")
        .when(F.coalesce(~F.col("arguments").startswith("{"), F.lit(True)), "malformed")
        .alias("problem"),
    )
    found = of_arguments.unionByName(of_calls).where(F.col("problem").isNotNull())
    return found.groupBy(_KEY).agg(F.sort_array(F.collect_set("problem")).alias("problems"))


def _steps(calls: DataFrame, arguments: DataFrame) -> DataFrame:
    """``step`` of every call that is in no circle: one after the last step that it needs."""
    waiting = stored(arguments.where("refers").select(*_KEY, "needs").distinct())
    done = [calls.select(_KEY).join(waiting, _KEY, "left_anti").withColumn("step", F.lit(0))]
    left = waiting.count()
    while left:
        ready = done[-1].select("conv_id", F.col("key").alias("needs"))
        still = stored(waiting.join(ready, ["conv_id", "needs"], "left_anti"))
        done.append(stored(waiting.select(_KEY).distinct().join(still, _KEY, "left_anti").withColumn("step", F.lit(len(done)))))
        now = still.count()
        if now == left:
            break
        waiting, left = still, now
    return reduce(DataFrame.unionByName, done)


def linked_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Every call with its result, step, problems and canonical JSON."""
    calls = stored(_calls(messages))
    arguments = stored(_arguments(calls))
    named = F.to_json(F.struct(F.col("call_id").alias("id"), "name"), {"ignoreNullFields": "false"})
    call_json = F.concat(F.lit('{"arguments":'), F.coalesce("arguments", F.lit("null")), F.lit(","), F.substring(named, 2, 1 << 30))
    return (
        _with_results(calls, messages)
        .join(_steps(calls, arguments), _KEY, "left")
        .join(_problems(calls, arguments, tools), _KEY, "left")
        .select(
            "conv_id",
            "call_id",
            "turn",
            "place",
            "name",
            "step",
            "result_turn",
            "result",
            "repeated",
            F.coalesce("problems", F.array().cast("array<string>")).alias("problems"),
            call_json.alias("call_json"),
        )
    )
