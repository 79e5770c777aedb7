"""Tool calls in chat data: link results, order by dependency, validate arguments, write canonical JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tagweave.session import staged

#: An argument that is exactly ``$`` and a call's id stands for the result of that call.
REFERENCE = r'"\$([^"\\]+)"'

# Names and types of the arguments that a call gives; variants name their types in upper case.
_GIVEN = """
    SELECT conv_id, call_id, turn, name, argument.key AS parameter,
           lower(regexp_extract(schema_of_variant(argument.value), '^[A-Z]+', 0)) AS type
    FROM {calls}, LATERAL variant_explode(arguments) AS argument"""

#: For each JSON schema type, the variant types that satisfy it.
TYPES = {
    "string": ("string",), "boolean": ("boolean",), "integer": ("bigint",), "number": ("bigint", "decimal", "double"),
    "object": ("object",), "array": ("array",),
}


def _argument_errors(calls: DataFrame, tools: DataFrame) -> DataFrame:
    """(conv_id, call_id, turn, errors): unknown, missing and mistyped arguments, sorted."""
    key = ["conv_id", "call_id", "turn"]
    given = calls.sparkSession.sql(_GIVEN, calls=calls.where("schema_of_variant(arguments) like 'OBJECT%'"))
    expected = calls.select(*key, "name").join(tools, "name")
    fits = F.lit(False)
    for name, variants in TYPES.items():
        fits = fits | ((F.col("expected") == name) & F.col("type").isin(*variants))
    checked = given.join(expected.withColumnRenamed("type", "expected"), [*key, "name", "parameter"], "full")
    error = (
        F.when(F.col("expected").isNull(), F.concat(F.lit("unknown: "), "parameter"))
        .when(F.col("type").isNull(), F.when(F.col("required"), F.concat(F.lit("missing: "), "parameter")))
        .when(~fits, F.concat(F.lit("type: "), "parameter")))
    return checked.groupBy(*key).agg(F.array_sort(F.collect_list(error)).alias("errors"))


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level): 0 for calls without references, else one more than the highest call they refer to.

    Each round settles the calls whose references are all settled.  Calls that refer to each other, to
    themselves or to no call of the conversation never settle and have no level.
    """
    links = staged(calls.select(
        "conv_id", "call_id", F.explode(F.array_distinct("references")).alias("needs")).distinct(), "tool-references")
    waiting = links.select("conv_id", "call_id").distinct()
    settled = staged(calls.select("conv_id", "call_id").distinct().join(waiting, ["conv_id", "call_id"], "left_anti")
                     .withColumn("level", F.lit(0)), "tool-levels")
    newest = settled
    while not newest.isEmpty():
        at = settled.select("conv_id", F.col("call_id").alias("needs"), "level")
        ready = (links.join(at, ["conv_id", "needs"], "left").groupBy("conv_id", "call_id")
                 .agg(F.bool_and(F.col("level").isNotNull()).alias("ready"), (F.max("level") + 1).alias("level"))
                 .where("ready").drop("ready"))
        newest = staged(ready.join(settled, ["conv_id", "call_id"], "left_anti"), "tool-levels")
        settled = settled.union(newest)
    return settled


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call and per result that no call takes.

    calls: conv_id, turn, call_id, name, arguments (JSON text); results: conv_id,
    turn, call_id, content; tools: name, parameter, type (of JSON schema), required.

    Returns conv_id, call_id, turn, name, status, level, errors and canonical.

    * status: linked or unanswered for a call, which takes the first result with its id at its own turn
      or later, but before the next call with the same id.  For other results: orphan if no call has the id, repeated if such a call took another
      result, early if all calls with the id come later.
    * level: the calls of a conversation can run in the order of level, turn and id; see ``_levels``.
      Null where no order exists.
    * errors: arguments that are unknown, missing or of a wrong type; "invalid JSON" unless the
      arguments are a JSON object; "unknown tool" for a name that tools lacks.
    * canonical: call and result as JSON with sorted keys and no spaces; null for results without a link.
      Arguments that are not JSON stand there as a string.

    A repeated (conv_id, turn, call_id) counts once, with its smallest name and arguments.  Calls and
    results with a null conv_id or call_id stay unlinked.  Copies of a linked result that are equal in all
    columns count as that result.  Other columns are ignored.
    """
    key = ["conv_id", "call_id", "turn"]
    parsed = staged(
        calls.groupBy(*key).agg(F.min(F.struct("name", "arguments")).alias("call")).select(*key, "call.*")
        .withColumn("references", F.regexp_extract_all(F.coalesce("arguments", F.lit("")), F.lit(REFERENCE), F.lit(1))),
        "tool-calls")
    variants = parsed.withColumn(
        "arguments", F.coalesce(F.try_parse_json("arguments"), F.col("arguments").cast("variant")))

    again = F.lead("turn").over(Window.partitionBy("conv_id", "call_id").orderBy("turn"))  # the next call with the same id
    answers = (
        parsed.select(*key, again.alias("again")).join(
            results.select("conv_id", "call_id", F.col("turn").alias("answered"), "content"), ["conv_id", "call_id"])
        .where("answered >= turn and (again is null or answered < again)").groupBy(*key)
        .agg(F.min(F.struct("answered", "content")).alias("answer")))
    known = tools.select("name").distinct().withColumn("known", F.lit(True))
    is_object = F.coalesce(F.expr("schema_of_variant(arguments) like 'OBJECT%'"), F.lit(False))
    problems = F.when(~is_object, F.array(F.lit("invalid JSON"))).otherwise(F.coalesce("errors", F.array()))
    problems = F.when(F.col("known").isNull(), F.array(F.lit("unknown tool"))).otherwise(problems)
    canonical = F.to_json(F.struct(
        "arguments", F.col("call_id").alias("id"), "name",
        F.col("answer.content").alias("result")))
    linked = (
        variants.join(answers, key, "left").join(_argument_errors(variants, tools), key, "left")
        .join(_levels(parsed), ["conv_id", "call_id"], "left").join(known, "name", "left")
        .select(*key, "name", F.when(F.col("answer").isNull(), "unanswered").otherwise("linked").alias("status"),
                F.col("level"), problems.alias("errors"), canonical.alias("canonical"))
    )
    taken = answers.select("conv_id", "call_id", F.col("answer.answered").alias("turn"),
                           F.xxhash64("answer.content").alias("content_key")).distinct()
    called = parsed.groupBy("conv_id", "call_id").agg(F.min("turn").alias("called"), F.lit(True).alias("has_call"))
    left = (results.select(*key, F.xxhash64("content").alias("content_key")).join(taken, [*key, "content_key"], "left_anti")
            .join(called, ["conv_id", "call_id"], "left"))
    unlinked = left.select(
        *key, F.lit(None).cast("string").alias("name"),
        F.when(F.col("has_call").isNull(), "orphan").when(F.col("turn") >= F.col("called"), "repeated")
        .otherwise("early").alias("status"),
        F.lit(None).cast("int").alias("level"), F.array().cast("array<string>").alias("errors"),
        F.lit(None).cast("string").alias("canonical"))
    return linked.union(unlinked)
