"""Profiling, duplicate and rule-lint jobs over a folder of Parquet tables.

These jobs give a data owner the figures needed to write and tune rules:
schemas, missing values, lengths, value shapes, frequent values, duplicate
keys, and the problems of the rule tables themselves. Each job takes
``(spark, base_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.operators.duplicates import (
    conflicting_versions,
    duplicate_values,
    hidden_duplicates,
    minimal_unique_column_sets,
    repeated_rows,
)
from tablecheck.operators.lint import (
    lint_column_rules,
    lint_constraints,
    rule_column_resolution,
    rule_coverage,
    type_drift,
)
from tablecheck.operators import profile as P
from tablecheck.operators.integrity import reference_candidates
from tablecheck.operators.drift import shape_drift, type_consistency
from tablecheck.operators.resolve import resolve_name
from tablecheck.sources.parquet import read_config_table, read_table, read_tables

# The raw tables a claims system exports for validation.
RAW_TABLES = ("claim", "address", "city_slot", "attachment")

# Coded claim columns whose character shape exposes odd formats.
CODED_CLAIM_COLUMNS = ("claim_no", "member_id", "provider_code", "admit_time", "billed_amount",
                       "diagnosis_code", "zip_code", "service_date")

# Low-cardinality claim columns for the frequent-value report.
LOW_CARDINALITY_CLAIM_COLUMNS = ("claim_type", "status", "provider_code", "approved", "state_code", "city")


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _claim(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "claim")


def scan_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """The staged claim table exactly as stored."""
    return _claim(spark, base_dir)


def schema_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored columns of the raw tables with position and JVM type name; reads no rows."""
    return P.schema_inventory(spark, read_tables(spark, base_dir, RAW_TABLES))


def missing_counts_all_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nulls and blanks of every non-binary column, one pass per table."""
    tables = read_tables(spark, base_dir, RAW_TABLES)
    return _union([P.missing_counts(df, name) for name, df in tables.items()])


def column_profile_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact profile of every claim column."""
    return P.column_profile(_claim(spark, base_dir))


def approx_column_profile_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim column profile with sketch-estimated distinct counts, for very large loads."""
    return P.approx_column_profile(_claim(spark, base_dir))


def approx_length_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trimmed length per claim text column."""
    return P.length_quantiles(_claim(spark, base_dir))


def length_histogram_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per trimmed length of each claim text column."""
    return P.length_histogram(_claim(spark, base_dir))


def value_shape_profile_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per character shape of the coded claim columns."""
    return P.value_shape_profile(_claim(spark, base_dir), CODED_CLAIM_COLUMNS)


def top_values_per_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten most frequent raw values of low-cardinality claim columns."""
    return P.top_values(_claim(spark, base_dir), LOW_CARDINALITY_CLAIM_COLUMNS, k=10)


def date_shape_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date categories of claim.service_date and address.valid_from."""
    return _union([
        P.date_shape_breakdown(_claim(spark, base_dir), "claim", ["service_date"]),
        P.date_shape_breakdown(read_table(spark, base_dir, "address"), "address", ["valid_from"]),
    ])


def boolean_text_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw values of the Boolean-as-text columns and what each reads as."""
    return _union([
        P.boolean_text_breakdown(_claim(spark, base_dir), "claim", ["approved"]),
        P.boolean_text_breakdown(read_table(spark, base_dir, "address"), "address", ["active"]),
    ])


def numeric_text_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classes of billed_amount text and the range of its plain numbers."""
    return P.numeric_text_breakdown(_claim(spark, base_dir), "billed_amount")


def duplicate_values_claim_no(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim numbers held by more than one row, with their distinct staging ids."""
    return duplicate_values(_claim(spark, base_dir), "claim_no", id_col="claim_id")


def duplicate_values_slot_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """City values held by more than one city_slot row."""
    return duplicate_values(read_table(spark, base_dir, "city_slot"), "city")


def conflicting_claim_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claim numbers delivered as more than one staging row, with their receipt span."""
    return conflicting_versions(_claim(spark, base_dir), "claim_no", "claim_id", "received_ts")


def repeated_rows_per_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole-row repeats per raw table."""
    tables = read_tables(spark, base_dir, RAW_TABLES)
    return _union([repeated_rows(df, name) for name, df in tables.items()])


def minimal_unique_column_sets_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Candidate keys of address: minimal unique sets of up to three columns."""
    return minimal_unique_column_sets(read_table(spark, base_dir, "address"), max_size=3)


# Rule tables -------------------------------------------------------------------

def _inventory(spark: SparkSession, base_dir: str, names) -> DataFrame:
    return P.schema_inventory(spark, read_tables(spark, base_dir, names))


def _target_tables(table: DataFrame) -> list[str]:
    return sorted(r["target_table"] for r in table.select("target_table").distinct().collect())


def rule_column_resolution_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each rule's column resolved on its target table, ignoring case."""
    rules = read_config_table(spark, base_dir, "column_rule")
    return rule_column_resolution(rules, _inventory(spark, base_dir, _target_tables(rules)))


def type_drift_all_rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Declared against stored type of every rule, whether or not its type check is on."""
    rules = read_config_table(spark, base_dir, "column_rule")
    return type_drift(rules, _inventory(spark, base_dir, _target_tables(rules)))


def lint_column_rules_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the column_rule table that would make a run fail or mislead."""
    rules = read_config_table(spark, base_dir, "column_rule")
    return lint_column_rules(rules, _inventory(spark, base_dir, _target_tables(rules)))


def lint_constraints_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Problems of the constraint_spec table that annotation would otherwise ignore."""
    constraints = read_config_table(spark, base_dir, "constraint_spec")
    return lint_constraints(constraints, _inventory(spark, base_dir, _target_tables(constraints)))


def rule_set_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw tables: which rule sets check it, to find gaps."""
    rules = read_config_table(spark, base_dir, "column_rule")
    return rule_coverage(rules, _inventory(spark, base_dir, RAW_TABLES))


def hidden_duplicates_unique_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values of columns meant to be unique that differ only in case, spacing or accent encoding.

    The unique check compares values as stored, so it misses these. Looks at every
    text column that any rule checks for uniqueness.
    """
    rules = read_config_table(spark, base_dir, "column_rule").where("unique_check")
    wanted: dict[str, set[str]] = {}
    for rule in rules.select("target_table", "column_name").distinct().collect():
        wanted.setdefault(rule.target_table, set()).add(rule.column_name)
    parts = [spark.createDataFrame([], "target_table STRING, column_name STRING, value STRING, rows BIGINT, first_value STRING")]
    for name, df in read_tables(spark, base_dir, sorted(wanted)).items():
        texts = {resolve_name(df.columns, c) for c in wanted[name]} & set(P.text_columns(df))
        if texts:
            parts.append(hidden_duplicates(df, sorted(texts)).select(F.lit(name).alias("target_table"), "*"))
    return _union(parts)


def shape_drift_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nightly load and coded claim column: how far its value shapes are from all loads before it."""
    return shape_drift(_claim(spark, base_dir), CODED_CLAIM_COLUMNS, "load_date")


def cross_table_type_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of several raw tables whose types or value shapes differ, before joins on them lose rows."""
    return type_consistency(read_tables(spark, base_dir, RAW_TABLES))


def foreign_key_candidates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns of the raw tables whose values occur in another table, and the rows that point nowhere."""
    return reference_candidates(read_tables(spark, base_dir, RAW_TABLES))
