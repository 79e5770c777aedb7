"""Checks run before an extraction: label lists, regex rules and dictionaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagweave.functions.regex import valid_patterns_frame
from tagweave.sources.tables import Tables

WS = r"[\p{IsWhite_Space}]"


def _trim_ws(c):
    return F.regexp_replace(c, rf"^{WS}+|{WS}+$", "")


def label_set_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label set: its labels and the first problem that blocks a run.

    Reasons, first that applies: 'null label', 'blank label', 'case clash'
    (two labels equal after trimming and lower-casing), 'column clash' (a
    label equal, trimmed and lower-cased, to a column of the posts table).
    """
    t = Tables(spark, data_dir)
    columns = F.array(*[F.lit(c.lower()) for c in t.posts.columns])
    per_set = t.label_sets.groupBy("set_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_labels"),
        F.array_sort(F.collect_list(F.struct("position", "label"))).alias("_l"))
    labels = F.array_distinct(F.transform(F.filter("_l", lambda x: x["label"].isNotNull()), lambda x: x["label"]))
    out = per_set.withColumn("labels", labels)
    norm = F.transform("labels", lambda l: F.lower(_trim_ws(l)))
    reason = (F.when(F.exists("_l", lambda x: x["label"].isNull()), F.lit("null label"))
              .when(F.exists("labels", lambda l: l.rlike(rf"^{WS}*$")), F.lit("blank label"))
              .when(F.size(F.array_distinct(norm)) < F.size("labels"), F.lit("case clash"))
              .when(F.exists(norm, lambda l: F.array_contains(columns, l)), F.lit("column clash")))
    return out.select("set_id", "n_labels", "labels",
                      F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("invalid")).alias("status"),
                      reason.alias("reason"))


def regex_rule_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rule: whether its pattern compiles (Java syntax) and whether it matches ''."""
    rules = Tables(spark, data_dir).regex_rules
    return valid_patterns_frame(rules).select("rule_id", "label", "valid", "matches_empty")


def lexicon_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dictionary entry: the issues that make it match badly, in a fixed order."""
    lex = Tables(spark, data_dir).lexicon
    by_pair = Window.partitionBy("term", "label")
    by_term = Window.partitionBy("term")
    by_lower = Window.partitionBy(F.lower("term"))
    term = F.col("term")
    flagged = lex.select(
        "term_id",
        (term != _trim_ws(term)).alias("surrounding space"),
        term.rlike("&([A-Za-z]+|#[0-9]+);").alias("html entity"),
        (F.count(F.lit(1)).over(by_pair) > 1).alias("repeated pair"),
        (F.size(F.collect_set("label").over(by_term)) > 1).alias("several labels"),
        (F.size(F.collect_set("term").over(by_lower)) > 1).alias("case variant"))
    names = ["surrounding space", "html entity", "repeated pair", "several labels", "case variant"]
    issues = F.filter(F.array(*[F.when(F.col(f"`{n}`"), F.lit(n)) for n in names]), lambda x: x.isNotNull())
    return flagged.select("term_id", issues.alias("issues")).withColumn("ok", F.size("issues") == 0)


LEXICON_VALIDATION_SQL = r"""
WITH flags AS (
  SELECT term_id,
    term <> regexp_replace(term, '^[\t\n\x0B\f\r \x{85}\x{A0}\x{2000}-\x{200A}\x{3000}]+|[\t\n\x0B\f\r \x{85}\x{A0}\x{2000}-\x{200A}\x{3000}]+$', '', 'g') AS surrounding_space,
    regexp_matches(term, '&([A-Za-z]+|#[0-9]+);') AS html_entity,
    count(*) OVER (PARTITION BY term, label) > 1 AS repeated_pair,
    count(DISTINCT label) OVER (PARTITION BY term) > 1 AS several_labels,
    count(DISTINCT term) OVER (PARTITION BY lower(term)) > 1 AS case_variant
  FROM lexicon)
SELECT term_id,
  list_filter([CASE WHEN surrounding_space THEN 'surrounding space' END,
               CASE WHEN html_entity THEN 'html entity' END,
               CASE WHEN repeated_pair THEN 'repeated pair' END,
               CASE WHEN several_labels THEN 'several labels' END,
               CASE WHEN case_variant THEN 'case variant' END], lambda x: x IS NOT NULL) AS issues,
  NOT (surrounding_space OR html_entity OR repeated_pair OR several_labels OR case_variant) AS ok
FROM flags
"""
