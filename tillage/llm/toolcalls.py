"""Chat formatting: tool calls linked to their results, ordered, checked and written
as canonical JSON.  DataFrame expressions and joins only."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillage.llm.expressions import require
from tillage.llm.storage import stored

#: JSON Schema type names and the types that parsed values report.
TYPES = {"string": "STRING", "integer": "BIGINT", "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*", "boolean": "BOOLEAN",
         "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID"}


def _order(calls: DataFrame) -> DataFrame:
    """(``conv``, ``call``, ``place``): places (turn, step) that put every call behind those it
    waits for.  A call keeps its own turn with step 0 unless something it waits for comes
    later; then it takes the step after that.  Places are NULL where a cycle keeps moving them.

    Chats mostly wait for earlier turns and settle in one round, however long they are; only
    chains of delayed calls take more."""
    order = stored(calls.groupBy("conv", "call").agg(F.min(F.coalesce("turn", F.lit(0))).cast("long").alias("turn"))
                   .select("conv", "call", F.struct("turn", F.lit(0).alias("step")).alias("place")))
    links = stored(calls.select("conv", "call", F.explode("after").alias("needs")).distinct()
                   .join(order.select("conv", F.col("call").alias("needs")), ["conv", "needs"], "left_semi"))
    while True:
        needed = order.select("conv", F.col("call").alias("needs"), "place").where("place is not null")
        behind = links.join(needed, ["conv", "needs"]).groupBy("conv", "call").agg(
            F.max(F.struct("place.turn", (F.col("place.step") + 1).alias("step"))).alias("least"))
        moved = stored(order.join(behind, ["conv", "call"]).where("least > place").select("conv", "call", "least"))
        if moved.isEmpty():
            return order
        order = order.join(moved, ["conv", "call"], "left").withColumn("place", F.coalesce("least", "place")).drop("least")
        # Without a cycle, no step can exceed the number of delayed calls in the chat.
        delayed = order.where("place.step > 0").groupBy("conv").agg(
            (F.max("place.step") > F.count("*")).alias("cyclic")).where("cyclic")
        order = stored(order.join(delayed, "conv", "left").withColumn(
            "place", F.when(~(F.coalesce("cyclic", F.lit(False)) & (F.col("place.step") > 0)), F.col("place"))).drop("cyclic"))


def _errors(name: Column, arguments: Column, schemas: Mapping[str, Mapping]) -> Column:
    """What is wrong with parsed arguments under the tool's schema, as a list of texts."""
    wrong = F.array(F.lit("unknown tool"))
    kind = F.schema_of_variant(arguments)
    for tool, schema in schemas.items():
        checks = []
        for field in schema.get("required", []):
            there = F.try_variant_get(arguments, f"$['{field}']", "variant").isNotNull()
            checks.append(F.when(~there, F.lit(f"missing {field}")))
        for field, rule in schema.get("properties", {}).items():
            value = F.try_variant_get(arguments, f"$['{field}']", "variant")
            fits = F.regexp_like(F.schema_of_variant(value), F.lit(f"^({TYPES[rule['type']]})$"))
            checks.append(F.when(value.isNotNull() & ~fits, F.lit(f"{field} is not of type {rule['type']}")))
            if "enum" in rule:
                text = F.try_variant_get(arguments, f"$['{field}']", "string")
                checks.append(F.when(value.isNotNull() & ~text.isin(*rule["enum"]), F.lit(f"{field} is not a listed value")))
        found = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
        wrong = F.when(name == tool, found).otherwise(wrong)
    return (F.when(arguments.isNull(), F.array(F.lit("arguments are not JSON")))
            .when(~kind.startswith("OBJECT"), F.array(F.lit("arguments are not an object"))).otherwise(wrong))


def linked_tool_calls(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row per tool call with its result, place in order, validity and canonical JSON.

    ``calls``: conv_id, turn, call_id, name, arguments (JSON text), after (ids of calls whose
    results it uses).  ``results``: conv_id, turn, call_id, content.  ``schemas``: per tool name
    ``required`` fields and ``properties`` with their ``type`` and ``enum``, as in JSON Schema.
    More columns are ignored.

    A call is linked to the first result with its conversation and identifier.  Sorting a
    conversation by ``place`` puts every call behind those it waits for; it is NULL for calls that
    wait for each other in a cycle and those they delay.
    Dependencies on unknown calls are ignored.  ``record`` has sorted keys and no blanks, and is
    NULL for invalid calls; ``arguments`` and ``result`` hold the texts of every call and its result as they came.  ``status`` is linked, unanswered or unidentified (no conversation or
    call identifier).  Repeated calls stay separate rows with the same result."""
    require(calls, "conv_id", "turn", "call_id", "name", "arguments", "after")
    require(results, "conv_id", "turn", "call_id", "content")
    asked = calls.select(F.col("conv_id").alias("conv"), F.col("call_id").alias("call"), "turn", "name", "arguments", "after")
    answers = (results.where(F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
               .groupBy(F.col("conv_id").alias("conv"), F.col("call_id").alias("call"))
               .agg(F.min(F.struct("turn", "content")).alias("answer")))
    linked = (asked.join(stored(answers), ["conv", "call"], "left").join(_order(asked), ["conv", "call"], "left")
              .withColumn("parsed", F.try_parse_json("arguments")))
    checked = linked.withColumn("errors", _errors(F.coalesce("name", F.lit("")), F.col("parsed"), schemas))
    record = F.to_json(F.struct(F.col("parsed").alias("arguments"), F.col("call").alias("id"), F.col("name"),
                                F.col("answer.content").alias("result")))
    return checked.select(
        F.col("conv").alias("conv_id"), F.col("call").alias("call_id"), "turn", "place", "name",
        F.when(F.col("conv").isNull() | F.col("call").isNull(), "unidentified")
        .when(F.col("answer").isNull(), "unanswered").otherwise("linked").alias("status"),
        F.col("answer.turn").alias("result_turn"), (F.size("errors") == 0).alias("valid"), "errors",
        "arguments", F.col("answer.content").alias("result"), F.when(F.size("errors") == 0, record).alias("record"))


def chat_records(calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping], system: DataFrame) -> DataFrame:
    """The rows of ``linked_tool_calls``, and one for each result and system turn that these leave out.

    ``system``: conv_id, turn, content.  ``status`` of the added rows is repeated (a further result
    of a call), orphan (a result without a call) or system; ``record`` holds their content as
    canonical JSON, and ``result`` that of results as it came.  ``place`` puts system turns at their turn and results at theirs."""
    require(system, "conv_id", "turn", "content")
    linked = linked_tool_calls(calls, results, schemas)
    given = results.select("conv_id", "call_id", "turn", "content")
    # Equal results of a call are counted, so that all but one of them are further results.
    counted = given.groupBy("conv_id", "call_id", "turn", "content").agg(F.count("*").alias("n"))
    first = stored(given.where("conv_id is not null and call_id is not null").groupBy("conv_id", "call_id")
                   .agg(F.min(F.struct("turn", "content")).alias("first")))
    known = stored(calls.select("conv_id", "call_id").distinct().withColumn("known", F.lit(True)))
    judged = counted.join(first, ["conv_id", "call_id"], "left").join(known, ["conv_id", "call_id"], "left")
    used = F.col("known").isNotNull() & F.struct("turn", "content").eqNullSafe(F.col("first"))
    spare = (judged.withColumn("n", F.col("n") - used.cast("int")).where("n > 0")
             .withColumn("status", F.when(F.col("known").isNull(), "orphan").otherwise("repeated"))
             .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "n"))))
    result = F.to_json(F.struct(F.col("call_id").alias("id"), F.col("content").alias("result")))
    turns = system.select("conv_id", F.lit(None).cast("string").alias("call_id"), "turn", F.lit("system").alias("status"),
                          F.lit(None).cast("string").alias("result"),
                          F.to_json(F.struct("content", F.lit("system").alias("role"))).alias("record"))
    added = spare.select("conv_id", "call_id", "turn", "status", F.col("content").alias("result"), result.alias("record")).unionByName(turns)
    place = F.struct(F.coalesce("turn", F.lit(0)).cast("long").alias("turn"), F.lit(0).alias("step"))
    return linked.unionByName(added.withColumn("place", place), allowMissingColumns=True)
