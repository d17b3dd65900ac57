"""Validate a table against a rule set in one fused aggregate.

All row-counting checks of a rule set share one global aggregate: one
``count_if`` per distinct predicate and one ``count(DISTINCT struct(c))`` per
unique column, so the table is scanned once however many rules there are.
Catalyst plans several distinct counts with one ``Expand`` feeding a partial
aggregate, so a hot value is collapsed on the map side before the single
shuffle of distinct values. Schema-only rule sets read no rows at all.

The one-row aggregate is unpivoted with ``inline`` into one row per check:
``rule_id, rule_order, column_name, check_index, check_name, passed,
matched_rows, reason``. Findings are the failed rows; the report folds them
into one verdict row. Everything stays lazy: nothing is collected.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.operators.checks import (
    KIND_DISTINCT,
    KIND_ROWS,
    KIND_SCHEMA,
    Check,
    compile_checks,
)
from tablecheck.functions.sqltext import sql_identifier, sql_int, sql_long, sql_string
from tablecheck.rules import MISSING_REQUIRE, ColumnRule

RESULT_SCHEMA = T.StructType([
    T.StructField("rule_id", T.LongType()),
    T.StructField("rule_order", T.IntegerType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("check_index", T.IntegerType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("matched_rows", T.LongType()),
    T.StructField("reason", T.StringType()),
])

FINDING_COLUMNS = ["rule_id", "rule_order", "column_name", "check_index", "check_name",
                   "matched_rows", "reason"]

# Rows that are searched for violations before a pass over the whole table.
FIRST_ROWS = 10_000

REPORT_PASS = "All columns passed validation."
REPORT_FAIL_HEADER = "Validation failed for the following columns:"


def aggregate_names(checks: Sequence[Check]) -> dict[tuple, str]:
    """Column name of each shared aggregate in a check aggregate row."""
    names: dict[tuple, str] = {}
    for check in checks:
        if check.kind != KIND_SCHEMA and check.predicate_key not in names:
            names[check.predicate_key] = f"_m{len(names)}"
    return names


def _aggregate_plan(checks: Sequence[Check]) -> tuple[list[Column], dict[tuple, str]]:
    """Aggregate expressions shared by all checks, keyed by predicate."""
    exprs: list[Column] = [F.count(F.lit(1)).alias("_rows")]
    names = aggregate_names(checks)
    done: set[tuple] = set()
    for check in checks:
        if check.kind == KIND_SCHEMA or check.predicate_key in done:
            continue
        done.add(check.predicate_key)
        name = names[check.predicate_key]
        if check.kind == KIND_ROWS:
            exprs.append(F.count_if(check.predicate).alias(name))
        elif check.kind == KIND_DISTINCT:
            exprs.append(F.count_distinct(F.struct(F.col(check.column))).alias(name))
    return exprs, names


def _result_struct(check: Check, names: Mapping[tuple, str]) -> str:
    """SQL text of one check's result struct over the aggregate row."""
    if check.kind == KIND_SCHEMA:
        matched = "CAST(NULL AS BIGINT)"
        passed = "true" if check.schema_passed else "false"
    elif check.kind == KIND_DISTINCT:
        matched = f"(_rows - {sql_identifier(names[check.predicate_key])})"
        passed = f"({matched} = 0)"
    else:
        matched = sql_identifier(names[check.predicate_key])
        passed = f"({matched} > 0)" if check.fail_without_match else f"({matched} = 0)"
    return (
        "named_struct("
        f"'rule_id', {sql_long(check.rule_id)}, "
        f"'rule_order', {sql_int(check.rule_order)}, "
        f"'column_name', {sql_string(check.column_name)}, "
        f"'check_index', {sql_int(check.check_index)}, "
        f"'check_name', {sql_string(check.check_name)}, "
        f"'passed', {passed}, "
        f"'matched_rows', CAST({matched} AS BIGINT), "
        f"'reason', CASE WHEN NOT {passed} THEN {sql_string(check.reason)} END)"
    )


def _unpivot_checks(base: DataFrame, checks: Sequence[Check], names: Mapping[tuple, str]) -> DataFrame:
    structs = ", ".join(_result_struct(c, names) for c in checks)
    return base.selectExpr(f"inline(array({structs}))")


def results_from_aggregates(aggregates: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Check rows from a one-row table of the check aggregates.

    ``aggregates`` holds ``_rows`` and one column per shared aggregate, named
    as ``aggregate_names`` says (a distinct count for a uniqueness check).
    """
    return _unpivot_checks(aggregates, checks, aggregate_names(checks))


def results_for_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """One row per check with its verdict, from at most one scan of ``df``."""
    spark = df.sparkSession
    if not checks:
        return spark.createDataFrame([], RESULT_SCHEMA)
    exprs, names = _aggregate_plan(checks)
    if len(exprs) == 1 and not names:
        base = spark.range(1)
    else:
        base = df.agg(*exprs)
    return _unpivot_checks(base, checks, names)


def check_results(
    df: DataFrame,
    rules: Sequence[ColumnRule],
    *,
    missing: str = MISSING_REQUIRE,
    file_format: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Every enabled check with its verdict, passes included.

    Columns: rule_id, rule_order, column_name, check_index, check_name,
    passed, matched_rows, reason. ``reason`` is null on a pass.
    """
    checks = compile_checks(df, rules, missing=missing, file_format=file_format, table=table)
    return _ordered(results_for_checks(df, checks))


def validate_table(
    df: DataFrame,
    rules: Sequence[ColumnRule],
    *,
    missing: str = MISSING_REQUIRE,
    file_format: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Findings: the failed checks, in rule_order then check_index order.

    Never stops early; a repeated rule repeats its findings under its own id.
    Raises ``UnresolvedColumnsError`` before scanning when a rule names a
    column the table lacks.
    """
    checks = compile_checks(df, rules, missing=missing, file_format=file_format, table=table)
    return findings_of(results_for_checks(df, checks))


def findings_of(results: DataFrame) -> DataFrame:
    """The failed checks of a check table, in rule and check order."""
    return _ordered(results.where(~F.col("passed")).select(*FINDING_COLUMNS))


def _ordered(df: DataFrame) -> DataFrame:
    # Check tables hold a handful of rows per rule: gather them into one
    # partition without a shuffle and sort there.
    return df.coalesce(1).sortWithinPartitions("rule_order", "check_index", "rule_id")


def report_text(findings: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
    """Verdict rows: ``passed, finding_count, report`` (per group, if any).

    The report reads "All columns passed validation." or a header line
    followed by one `` - <column>: <reason>`` line per finding in rule order.
    """
    items = F.sort_array(F.collect_list(F.struct(
        F.col("rule_order"), F.col("check_index"), F.col("rule_id"),
        F.concat(F.lit(" - "), F.col("column_name"), F.lit(": "), F.col("reason")).alias("line"),
    )))
    grouped = findings.groupBy(*group_by) if group_by else findings
    counted = grouped.agg(F.count(F.lit(1)).alias("finding_count"), items.alias("_items"))
    body = F.array_join(F.transform(F.col("_items"), lambda x: x["line"]), "\n")
    return counted.select(
        *group_by,
        (F.col("finding_count") == 0).alias("passed"),
        F.col("finding_count"),
        F.when(F.col("finding_count") == 0, F.lit(REPORT_PASS))
        .otherwise(F.concat(F.lit(REPORT_FAIL_HEADER + "\n"), body))
        .alias("report"),
    )


def validation_report(findings: DataFrame) -> DataFrame:
    """Exactly one row: ``passed, finding_count, report``."""
    return report_text(findings)


def has_violation(df: DataFrame, predicate: Column) -> DataFrame:
    """One row, ``has_violation``: does any row match ``predicate``?

    Runs at once. Spark looks in the first split, then in ever more of them,
    and reads no further once a match is found; the answer equals
    ``count_if(predicate) > 0`` over the whole table.
    """
    found = bool(df.where(predicate).select(F.lit(1)).take(1))
    return df.sparkSession.range(1).select(F.lit(found).alias("has_violation"))


def has_violations(df: DataFrame, probes: Mapping[tuple, Column],
                   key_fields: Sequence[tuple[str, T.DataType]]) -> DataFrame:
    """``has_violation`` for many predicates.

    ``probes`` maps a key tuple (one value per entry of ``key_fields``) to its
    predicate. The first ``FIRST_ROWS`` rows answer what is common at once; one
    shared pass over the table, with only the columns still needed, answers the
    rest.
    """
    if not probes:
        schema = T.StructType([T.StructField(n, t) for n, t in key_fields]
                              + [T.StructField("has_violation", T.BooleanType())])
        return df.sparkSession.createDataFrame([], schema)
    flags = [F.coalesce(predicate, F.lit(False)).alias(f"_p{i}") for i, predicate in enumerate(probes.values())]
    first = df.select(*flags).take(FIRST_ROWS)
    found = [any(row[i] for row in first) for i in range(len(flags))]
    rest = [F.coalesce(F.bool_or(flag), F.lit(False)).alias(f"_p{i}") for i, flag in enumerate(flags) if not found[i]]
    answers = df.agg(*rest) if rest and len(first) == FIRST_ROWS else df.sparkSession.range(1)
    items = [
        F.struct(*[F.lit(v).cast(t).alias(n) for v, (n, t) in zip(key, key_fields)],
                 (F.col(f"_p{i}") if f"_p{i}" in answers.columns else F.lit(found[i])).alias("has_violation"))
        for i, key in enumerate(probes)
    ]
    return answers.select(F.inline(F.array(*items)))
