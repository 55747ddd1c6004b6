"""Linking tool calls with their results for chat training data, in Spark's own functions only.

Calls and results meet by conversation and call id. Within a conversation, each call
gets a place after all that it depends on. Arguments are checked against the tool's
parameters, and each call becomes one canonical JSON text: no white space, keys in
order. A call stays a row of its own, so conversations may have any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratesmith.functions.json import dedupe_map, is_one_json_value
from ratesmith.llm.text import stored
from ratesmith.session import broadcast_if_small


def _quoted(value: Column) -> Column:
    """A text as a JSON string; null as null."""
    whole = F.to_json(F.array(value))
    return F.when(value.isNull(), "null").otherwise(F.substring(whole, F.lit(2), F.length(whole) - 2))


def _canonical(arguments: Column) -> Column:
    """A map of arguments as a JSON object with its keys in order."""
    pair = lambda key: F.concat(_quoted(key), F.lit(":"), F.to_json(F.try_element_at(arguments, key)))
    return F.concat(F.lit("{"), F.array_join(F.transform(F.array_sort(F.map_keys(arguments)), pair), ","), F.lit("}"))


def _problems() -> Column:
    """What is wrong with a call: its tool, its arguments, or a missing partner."""
    arguments = F.col("given")

    def fits(parameter: Column) -> Column:
        kind = F.schema_of_variant(F.try_element_at(arguments, parameter["name"]))
        return (
            F.when(parameter["type"] == "number", kind.rlike("^(BIGINT|DOUBLE|FLOAT|DECIMAL)"))
            .when(parameter["type"] == "integer", kind == "BIGINT")
            .when(parameter["type"] == "string", kind == "STRING")
            .when(parameter["type"] == "boolean", kind == "BOOLEAN")
            .when(parameter["type"] == "array", kind.startswith("ARRAY"))
            .when(parameter["type"] == "object", kind.startswith("OBJECT"))
            .otherwise(F.lit(True))
        )

    def is_wrong(parameter: Column) -> Column:
        given = F.array_contains(F.map_keys(arguments), parameter["name"])
        return F.when(given, ~F.coalesce(fits(parameter), F.lit(False))).otherwise(parameter["required"])

    wrong = F.filter("parameters", is_wrong)
    extra = F.array_except(F.map_keys(arguments), F.transform("parameters", lambda p: p["name"]))
    checks = [
        (F.col("name").isNull(), "result without call"),
        (F.col("name").isNotNull() & F.col("parameters").isNull(), "unknown tool"),
        (F.col("name").isNotNull() & arguments.isNull(), "arguments are no JSON object"),
        (arguments.isNotNull() & (F.size(wrong) > 0), "arguments do not fit"),
        (F.size(extra) > 0, "unknown argument"),
        (F.col("name").isNotNull() & ~F.col("answered"), "no result"),
    ]
    return F.array_compact(F.array(*(F.when(test, F.lit(said)) for test, said in checks)))


def _place(circle: Column, turn: Column, depth: Column) -> Column:
    return F.struct(circle.alias("circle"), turn.cast("bigint").alias("turn"), depth.cast("bigint").alias("depth"))


def _places(calls: DataFrame) -> DataFrame:
    """Give each call a ``place`` that is greater than those of all calls it depends on.

    The place is the latest turn among the call and all it depends on, and the number
    of steps to that one. Calls that depend on earlier turns only keep their own, so
    the joins are repeated just for dependencies on later ones. Places in a circle
    would grow for ever: each call's mark travels with its place, and a mark that
    comes back shows the circle. Its calls and all that depend on them come last.
    """
    keys = ["conv_id", "call_id"]
    last = _place(F.lit(True), F.lit(None), F.lit(0))
    needs = stored(calls.select(*keys, F.explode(F.array_distinct("after")).alias("need")).dropna(), "call-needs")
    own = _place(F.lit(False), F.col("turn"), F.lit(0))
    places = stored(calls.select(*keys, own.alias("place"), F.col("call_id").alias("mark"), F.lit(True).alias("moved")), "call-places")
    step = 0
    while not places.where("moved").isEmpty():
        step += 1
        # Marks begin anew after 1, 2, 4, 8... steps, so that they also settle in circles entered from outside.
        mark = F.col("call_id") if step & (step - 1) == 0 else F.col("mark")
        places = places.withColumn("mark", mark)
        before = F.col("place")
        following = F.when(before["circle"], last).otherwise(_place(F.lit(False), before["turn"], before["depth"] + 1))
        needed = places.select("conv_id", F.col("call_id").alias("need"), F.struct(following.alias("place"), "mark").alias("following"))
        found = needs.join(needed, ["conv_id", "need"]).groupBy(*keys).agg(F.max("following").alias("following"))
        placed = places.join(found, keys, "left").withColumn("moved", F.coalesce(F.col("following.place") > F.col("place"), F.lit(False)))
        returned = F.col("following.mark") == F.col("call_id")
        place = F.when(F.col("moved") & returned, last).when(F.col("moved"), F.col("following.place")).otherwise(F.col("place"))
        mark = F.when(F.col("moved"), F.col("following.mark")).otherwise(F.col("mark"))
        places = stored(placed.select(*keys, place.alias("place"), mark.alias("mark"), "moved"), "call-places")
    return places.select(*keys, "place")


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row for each call with its result as canonical JSON.

    ``calls`` has conv_id, turn, call_id, name, arguments (JSON text) and after (ids
    of calls it depends on); ``results`` has conv_id, turn, call_id and content;
    ``tools`` has name and parameters (array of name, type, required). Returns
    conv_id, place, turn, call_id, problems and call. Sorted by place, turn and
    call_id, a conversation's calls come after all that they depend on. If an id has
    several calls or results, the earliest turn counts, then the smallest text.
    Calls that depend on each other in a circle come last and are a problem. Of an
    argument given twice the last counts. Arguments that are no plain JSON object stay as
    they are, as a text, and are a problem; so are NaN and objects inside arguments that repeat a key. Rows
    without conv_id or call_id link with nothing and are left out.
    """
    keys = ["conv_id", "call_id"]
    calls = calls.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct("turn", "name", "arguments", "after")).alias("call"))
    calls = calls.select(*keys, "call.*")
    results = results.dropna(subset=keys).groupBy(*keys).agg(F.min(F.struct("turn", "content")).alias("result"))
    tools = tools.dropna(subset=["name"]).groupBy("name").agg(F.min("parameters").alias("parameters"))
    linked = calls.join(_places(calls), keys, "left").join(results, keys, "full").join(broadcast_if_small(tools), "name", "left")
    linked = linked.withColumn("answered", F.col("result").isNotNull())
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    given = dedupe_map(F.from_json("arguments", "map<string,variant>", strict))
    linked = linked.withColumn("given", F.when(is_one_json_value(F.col("arguments")), given)).withColumn("problems", _problems())

    canonical = F.coalesce(_canonical(F.col("given")), _quoted(F.col("arguments")))
    parts = {"arguments": canonical, "id": _quoted(F.col("call_id")), "name": _quoted(F.col("name")), "result": _quoted(F.col("result.content"))}
    body = F.concat(F.lit("{"), F.concat_ws(",", *(F.concat(F.lit(f'"{k}":'), F.coalesce(v, F.lit("null"))) for k, v in parts.items())), F.lit("}"))
    turn = F.coalesce("turn", "result.turn")
    place = F.coalesce("place", _place(F.lit(False), turn, F.lit(0)))
    problems = F.when(place["circle"], F.array_append("problems", F.lit("depends on itself"))).otherwise(F.col("problems"))
    return linked.select("conv_id", place.alias("place"), turn.alias("turn"), "call_id", problems.alias("problems"), body.alias("call"))
