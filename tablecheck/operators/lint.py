"""Lint rule and constraint tables before a run.

Rule and constraint tables are checked as Spark DataFrames against a schema
inventory of the target tables (one row per stored column). The inventory is
bounded by the width of the schemas, a few hundred rows at most, so it is
broadcast to the join with the rule table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import BASE10_INTEGER_PATTERN, DECIMAL_NUMBER_PATTERN
from tablecheck.functions.types import DECIMAL_TYPE_PATTERN, SCALAR_TYPE_NAMES
from tablecheck.rules import (
    CONSTRAINT_KINDS,
    LENGTH_OPERATORS,
    PROBLEM_BAD_BOUND,
    PROBLEM_BAD_OPERATOR,
    PROBLEM_BAD_VALUE,
    PROBLEM_EMPTY_RANGE,
    PROBLEM_MISSING_COLUMN,
    PROBLEM_NAME_CLASH,
    PROBLEM_UNKNOWN_KIND,
)

PROBLEM_UNKNOWN_TYPE = "unknown_type"
PROBLEM_INVERTED_RANGE = "inverted_range"
PROBLEM_REPEATED_RULE = "repeated_rule"


def _ascii_lower(c):
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def resolve_rule_columns(rules: DataFrame, inventory: DataFrame,
                         table_col: str = "target_table", name_col: str = "column_name") -> DataFrame:
    """``rules`` plus ``resolved_name``, ``exact_case`` and ``actual_type``.

    A name resolves to the target column spelled the same, else to the one
    equal ignoring ASCII case; unresolved names get nulls.
    """
    inv = F.broadcast(inventory.select(
        F.col("table_name").alias("_t"), F.col("column_name").alias("_c"),
        F.col("type_name").alias("_type")))
    key_cols = rules.columns
    joined = rules.join(
        inv,
        (F.col(table_col) == F.col("_t")) & (_ascii_lower(F.col(name_col)) == _ascii_lower(F.col("_c"))),
        "left",
    )
    exact = F.col("_c") == F.col(name_col)
    # Prefer the exactly spelled column when case variants both exist.
    picked = joined.withColumn("_rank", F.when(exact, 0).otherwise(1))
    best = picked.groupBy(*key_cols).agg(F.min_by(F.struct("_c", "_type"), "_rank").alias("_hit"))
    return best.select(
        *key_cols,
        F.col("_hit._c").alias("resolved_name"),
        F.when(F.col("_hit._c").isNotNull(), F.col("_hit._c") == F.col(name_col)).alias("exact_case"),
        F.col("_hit._type").alias("actual_type"),
    )


def rule_column_resolution(rules: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per rule: its column resolved against the target table."""
    resolved = resolve_rule_columns(rules.select("rule_id", "target_table", "column_name"), inventory)
    return resolved.select("rule_id", "target_table", "column_name", "resolved_name", "exact_case",
                           "actual_type")


def type_drift(rules: DataFrame, inventory: DataFrame) -> DataFrame:
    """Every rule's declared type against the stored type, switch or not."""
    resolved = resolve_rule_columns(
        rules.select("rule_id", "rule_set", "target_table", "column_name", "data_type", "type_check"), inventory)
    return resolved.select(
        "rule_id", "rule_set", "column_name", "data_type", "actual_type",
        (F.col("actual_type") == F.col("data_type")).alias("matches"), "type_check")


def _known_type(c):
    return c.isin(*SCALAR_TYPE_NAMES) | c.rlike(DECIMAL_TYPE_PATTERN)


def lint_column_rules(rules: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per rule and problem: missing_column, unknown_type,
    inverted_range, repeated_rule."""
    resolved = resolve_rule_columns(
        rules.select("rule_id", "rule_set", "target_table", "column_name", "data_type", "type_check",
                     "range_check", "min_length", "max_length"), inventory)
    same_rule = F.count(F.lit(1)).over(Window.partitionBy("rule_set", _ascii_lower(F.col("column_name"))))
    problems = F.array(
        F.when(F.col("resolved_name").isNull(), F.lit(PROBLEM_MISSING_COLUMN)),
        F.when(F.coalesce(F.col("type_check"), F.lit(False))
               & ~F.coalesce(_known_type(F.col("data_type")), F.lit(False)), F.lit(PROBLEM_UNKNOWN_TYPE)),
        F.when(F.coalesce(F.col("range_check"), F.lit(False))
               & (F.col("min_length") > F.col("max_length")), F.lit(PROBLEM_INVERTED_RANGE)),
        F.when(F.col("_same") > 1, F.lit(PROBLEM_REPEATED_RULE)),
    )
    return (resolved.withColumn("_same", same_rule)
            .select("rule_id", "rule_set", F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem")))


def lint_constraints(constraints: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row per constraint and problem: unknown_kind, bad_operator,
    bad_value, bad_bound, empty_range, missing_column, name_clash."""
    resolved = resolve_rule_columns(
        constraints.select("constraint_id", "rule_set", "target_table", "column_name", "validation_type",
                           "operator", "value", "min_value", "max_value", "enabled"), inventory)
    kind = F.col("validation_type")
    is_length = kind == F.lit("LENGTH")
    is_range = kind == F.lit("RANGE")
    lo = F.col("min_value").try_cast(T.DoubleType())
    hi = F.col("max_value").try_cast(T.DoubleType())
    number = rf"\A{DECIMAL_NUMBER_PATTERN}\z"
    # An omitted bound is null, and so is its match: not bad.
    bad_bound = F.coalesce(~F.col("min_value").rlike(number), F.lit(False)) | F.coalesce(
        ~F.col("max_value").rlike(number), F.lit(False))
    flag_name = F.concat(F.col("column_name"), F.lit("_"), kind)
    clash = F.when(F.col("enabled"), F.count(F.lit(1)).over(
        Window.partitionBy("rule_set", "_flag", "enabled")))
    problems = F.array(
        F.when(~kind.isin(*CONSTRAINT_KINDS), F.lit(PROBLEM_UNKNOWN_KIND)),
        F.when(is_length & ~F.coalesce(F.col("operator").isin(*LENGTH_OPERATORS), F.lit(False)),
               F.lit(PROBLEM_BAD_OPERATOR)),
        F.when(is_length & ~F.coalesce(F.col("value").rlike(BASE10_INTEGER_PATTERN), F.lit(False)),
               F.lit(PROBLEM_BAD_VALUE)),
        F.when(is_range & bad_bound, F.lit(PROBLEM_BAD_BOUND)),
        F.when(is_range & ~bad_bound & (lo > hi), F.lit(PROBLEM_EMPTY_RANGE)),
        F.when(F.col("resolved_name").isNull(), F.lit(PROBLEM_MISSING_COLUMN)),
        F.when(F.coalesce(F.col("_clash"), F.lit(0)) > 1, F.lit(PROBLEM_NAME_CLASH)),
    )
    return (resolved.withColumn("_flag", flag_name).withColumn("_clash", clash)
            .select("constraint_id", "rule_set",
                    F.explode(F.filter(problems, lambda x: x.isNotNull())).alias("problem")))


def rule_coverage(rules: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per stored column: the rule sets with a rule on it (sorted) and
    whether any does, to find columns no validation looks at.

    Columns: table_name, column_name, rule_sets, checked.
    """
    named = rules.select(F.col("target_table").alias("_t"), _ascii_lower(F.col("column_name")).alias("_c"),
                         "rule_set")
    joined = inventory.join(
        F.broadcast(named),
        (F.col("table_name") == F.col("_t")) & (_ascii_lower(F.col("column_name")) == F.col("_c")),
        "left",
    )
    return (joined.groupBy("table_name", "column_name")
            .agg(F.array_sort(F.collect_set("rule_set")).alias("rule_sets"))
            .select("table_name", "column_name", "rule_sets", (F.size("rule_sets") > 0).alias("checked")))
