"""Validation jobs over a folder of Parquet tables and its rule table.

Each job takes ``(spark, base_dir)``: ``base_dir`` holds ``<table>.parquet``
for the raw tables and ``column_rule.parquet`` for the rule sets. Jobs return
lazy DataFrames; ``run_intake_validation`` also writes the findings table and
the one-row report.
"""

from __future__ import annotations

import dataclasses
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.types import jvm_type_name
from tablecheck.operators.checks import compile_checks, row_level_checks
from tablecheck.operators.integrity import dangling_references
from tablecheck.operators.resolve import UnresolvedColumnsError, resolve_all
from tablecheck.operators.slices import (
    first_violations,
    quarantine_split,
    violation_counts_by,
    write_quarantine,
)
from tablecheck.operators.validate import (
    FINDING_COLUMNS,
    check_results,
    has_violations,
    validate_table,
    validation_report,
)
from tablecheck.functions.dates import utc_day
from tablecheck.functions.text import is_missing
from tablecheck.rules import (
    CHECK_BOOLEAN,
    CHECK_DATE,
    CHECK_LENGTH,
    CHECK_NULL,
    CHECK_RANGE,
    CHECK_TYPE,
    CHECK_UNIQUE,
    MISSING_FORBID,
    MISSING_REQUIRE,
    ColumnRule,
    RuleSet,
    load_rule_sets,
)
from tablecheck.sources.parquet import read_config_table, read_table

log = logging.getLogger(__name__)

RULE_TABLE = "column_rule"

# The expected format of binary columns whose rule has the file-format switch on.
INTAKE_FILE_FORMAT = "pdf"

_SWITCH_OF_CHECK = {
    CHECK_TYPE: "type_check",
    CHECK_NULL: "null_check",
    CHECK_UNIQUE: "unique_check",
    CHECK_LENGTH: "length_check",
    CHECK_DATE: "date_check",
    CHECK_BOOLEAN: "boolean_check",
    CHECK_RANGE: "range_check",
}


def rule_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The column_rule table of ``base_dir``."""
    return read_config_table(spark, base_dir, RULE_TABLE)


def _rule_set(spark: SparkSession, base_dir: str, rule_set: str) -> RuleSet:
    sets = load_rule_sets(rule_table(spark, base_dir))
    if rule_set not in sets:
        raise ValueError(f"no rule set {rule_set!r} in the rule table")
    return sets[rule_set]


def _rule_set_input(spark: SparkSession, base_dir: str, rule_set: str):
    chosen = _rule_set(spark, base_dir, rule_set)
    return read_table(spark, base_dir, chosen.target_table), list(chosen.rules), chosen.target_table


def validate_rule_set(spark: SparkSession, base_dir: str, rule_set: str,
                      missing: str = MISSING_REQUIRE) -> DataFrame:
    """Findings of one rule set on its target table, in rule order."""
    df, rules, target = _rule_set_input(spark, base_dir, rule_set)
    return validate_table(df, rules, missing=missing, file_format=INTAKE_FILE_FORMAT, table=target)


def check_results_of_rule_set(spark: SparkSession, base_dir: str, rule_set: str,
                              missing: str = MISSING_REQUIRE) -> DataFrame:
    """Every enabled check of a rule set on its table, passes included."""
    df, rules, target = _rule_set_input(spark, base_dir, rule_set)
    return check_results(df, rules, missing=missing, file_format=INTAKE_FILE_FORMAT, table=target)


def validate_claim_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Nightly intake: claim against rule set claim_intake, failures only."""
    return validate_rule_set(spark, base_dir, "claim_intake")


def report_claim_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict and report text of the claim_intake validation."""
    return validation_report(validate_claim_intake(spark, base_dir))


def validate_claim_intake_forbid(spark: SparkSession, base_dir: str) -> DataFrame:
    """claim_intake findings with the usual null check: a column fails when
    any value is null or blank."""
    return validate_rule_set(spark, base_dir, "claim_intake", missing=MISSING_FORBID)


def validate_slot_demo(spark: SparkSession, base_dir: str) -> DataFrame:
    """The two-column demo: unique slot time of 4-5 characters, unique city."""
    return validate_rule_set(spark, base_dir, "slot_demo")


def report_slot_demo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict and report text of the slot_demo validation."""
    return validation_report(validate_slot_demo(spark, base_dir))


def validate_address_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of rule set address_intake on the address table."""
    return validate_rule_set(spark, base_dir, "address_intake")


def validate_attachment_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attachments, with the file-format switch checking for PDF."""
    return validate_rule_set(spark, base_dir, "attachment_intake")


def check_results_claim_intake(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every enabled claim_intake check with its verdict, passes included."""
    return check_results_of_rule_set(spark, base_dir, "claim_intake")


def run_intake_validation(spark: SparkSession, base_dir: str, rule_set: str, out_dir: str) -> dict:
    """Validate one rule set and write ``findings`` and ``report`` tables.

    Returns the report row as a dict. Returns normally whether validation
    passes or fails. The report is built from the written findings, so it
    does not scan the table again; an existing output folder is an error.
    """
    findings = validate_rule_set(spark, base_dir, rule_set)
    findings.write.parquet(f"{out_dir}/findings")
    written = spark.read.parquet(f"{out_dir}/findings")
    report = validation_report(written)
    report.write.parquet(f"{out_dir}/report")
    return spark.read.parquet(f"{out_dir}/report").first().asDict()


# All rule sets at once --------------------------------------------------------

ALL_FINDINGS_SCHEMA = (
    "rule_set STRING, target_table STRING, rule_id BIGINT, rule_order INT, column_name STRING, "
    "check_index INT, check_name STRING, matched_rows BIGINT, reason STRING"
)
ALL_REPORTS_SCHEMA = "rule_set STRING, target_table STRING, passed BOOLEAN, finding_count BIGINT, report STRING"

def _all_rule_set_findings(spark: SparkSession, base_dir: str):
    """(rule set, target, findings) of each accepted set, and why others are rejected."""
    accepted, rejected = [], {}
    for rule_set, chosen in load_rule_sets(rule_table(spark, base_dir)).items():
        try:
            target, rules = chosen.target_table, list(chosen.rules)
            df = read_table(spark, base_dir, target)
            findings = validate_table(df, rules, file_format=INTAKE_FILE_FORMAT, table=target)
        except UnresolvedColumnsError as err:
            log.warning("rule set %s rejected: %s", rule_set, err)
            rejected[rule_set] = str(err)
            continue
        accepted.append((rule_set, target, findings))
    return accepted, rejected


def validate_all_rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of every rule set on its own target table, tagged with both.

    A rule set naming a column its table lacks is rejected before any scan
    and contributes no rows (the rejection is logged).
    """
    accepted, _ = _all_rule_set_findings(spark, base_dir)
    return _tagged_findings(spark, accepted)


def run_all_validations(spark: SparkSession, base_dir: str, out_dir: str) -> dict[str, str]:
    """Validate every rule set and write one ``findings`` table for all of them.

    Returns the rejected rule sets with their reasons, which are also written,
    as table ``rejected``. An existing output folder is an error.
    """
    accepted, rejected = _all_rule_set_findings(spark, base_dir)
    _tagged_findings(spark, accepted).write.parquet(f"{out_dir}/findings")
    spark.createDataFrame(list(rejected.items()), "rule_set STRING, reason STRING").coalesce(1).write.parquet(f"{out_dir}/rejected")
    return rejected


def _tagged_findings(spark: SparkSession, accepted) -> DataFrame:
    parts = [
        f.select(F.lit(s).alias("rule_set"), F.lit(t).alias("target_table"), *FINDING_COLUMNS)
        for s, t, f in accepted
    ]
    if not parts:
        return spark.createDataFrame([], ALL_FINDINGS_SCHEMA)
    return _union(parts).coalesce(1).sortWithinPartitions("rule_set", "rule_order", "check_index", "rule_id")


def report_all_rule_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict and report per accepted rule set, passing sets included."""
    accepted, _ = _all_rule_set_findings(spark, base_dir)
    parts = [
        validation_report(f).select(F.lit(s).alias("rule_set"), F.lit(t).alias("target_table"),
                                    "passed", "finding_count", "report")
        for s, t, f in accepted
    ]
    if not parts:
        return spark.createDataFrame([], ALL_REPORTS_SCHEMA)
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Single checks -----------------------------------------------------------------

def _only(rules: list[ColumnRule], check) -> list[ColumnRule]:
    """Rules with only ``check`` switched on (rules without it are dropped)."""
    switch = _SWITCH_OF_CHECK[check]
    off = {s: False for s in _SWITCH_OF_CHECK.values()} | {"file_format_check": False}
    return [dataclasses.replace(r, **(off | {switch: True})) for r in rules if getattr(r, switch)]


def single_check_results(spark: SparkSession, base_dir: str, rule_set: str, check,
                         missing: str = MISSING_REQUIRE) -> DataFrame:
    """Results of one kind of check for every rule of a set that enables it."""
    df, rules, target = _rule_set_input(spark, base_dir, rule_set)
    results = check_results(df, _only(rules, check), missing=missing, table=target)
    return results.select("rule_id", "column_name", "passed", "matched_rows", "reason")


def check_type_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored type name against each claim_intake type rule; reads no rows."""
    df, rules, target = _rule_set_input(spark, base_dir, "claim_intake")
    typed = _only(rules, CHECK_TYPE)
    resolved = resolve_all(df, [r.column for r in typed], table=target)
    actual = {r.column: jvm_type_name(df.schema[resolved[r.column]].dataType) for r in typed}
    results = check_results(df, typed, table=target)
    mapping = F.create_map(*[x for name, t in actual.items() for x in (F.lit(name), F.lit(t))]) \
        if actual else F.create_map().cast("map<string,string>")
    return results.select("rule_id", "column_name", mapping[F.col("column_name")].alias("actual_type"),
                          "passed", "matched_rows", "reason")


def check_missing_require_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-value check, "require" polarity: a column without any missing value fails."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_NULL, MISSING_REQUIRE)


def check_missing_forbid_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing-value check in the usual polarity: a column with any missing value fails."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_NULL, MISSING_FORBID)


def check_unique_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Uniqueness check of the claim_intake rules: surplus rows over distinct values."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_UNIQUE)


def check_exact_length_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact-length check of the claim_intake rules."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_LENGTH)


def check_date_format_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date-format check of the claim_intake rules."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_DATE)


def check_boolean_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boolean check of the claim_intake rules (type, then nulls)."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_BOOLEAN)


def check_length_range_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length-range check of the claim_intake rules."""
    return single_check_results(spark, base_dir, "claim_intake", CHECK_RANGE)


# The minimum slice on a shared table ------------------------------------------

# Uniqueness and length-range rules for the customer table's name and segment.
CUSTOMER_SLICE_RULES = (
    ColumnRule(column="c_name", unique_check=True, range_check=True, min_length=18, max_length=18),
    ColumnRule(column="c_mktsegment", unique_check=True, range_check=True, min_length=8, max_length=9),
)


def validate_customer_slice(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which customer columns break their uniqueness and length-range rules."""
    df = read_table(spark, base_dir, "customer")
    findings = validate_table(df, list(CUSTOMER_SLICE_RULES), table="customer")
    return findings.select(F.col("rule_order").alias("rule_index"), "column_name", "check_index",
                           "check_name", "matched_rows", "reason")


# Row-level views -----------------------------------------------------------------

def claim_row_checks(spark: SparkSession, base_dir: str, include_null: bool = True):
    """The claim table and the row-level checks of rule set claim_intake."""
    df, rules, target = _rule_set_input(spark, base_dir, "claim_intake")
    checks = compile_checks(df, rules, table=target)
    return df, row_level_checks(checks, include_null=include_null)


def validate_by_load_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nightly load and row-level check: rows and rows breaking it."""
    df, checks = claim_row_checks(spark, base_dir)
    return violation_counts_by(df, checks, ["load_date"])


def violations_by_provider(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per provider code as stored and row-level check: rows and violations."""
    df, checks = claim_row_checks(spark, base_dir)
    return violation_counts_by(df, checks, ["provider_code"])


def quarantine_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quarantined claim rows with the length/date/range/Boolean checks they break."""
    df, checks = claim_row_checks(spark, base_dir, include_null=False)
    _, quarantined = quarantine_split(df, checks)
    return quarantined.select("claim_id", "failed_checks")


def run_claim_quarantine(spark: SparkSession, base_dir: str, out_dir: str) -> None:
    """Write clean claim rows and quarantined rows with reasons."""
    df, checks = claim_row_checks(spark, base_dir, include_null=False)
    write_quarantine(df, checks, f"{out_dir}/clean", f"{out_dir}/quarantine")


def first_violations_per_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five lowest claim_ids breaking each row-level check, with the value."""
    df, checks = claim_row_checks(spark, base_dir, include_null=False)
    return first_violations(df, checks, "claim_id", k=5)


def has_violation_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per claim column: is any value missing? Each probe stops at a match."""
    df = read_table(spark, base_dir, "claim")
    probes = {(c,): is_missing(F.col(c)) for c in df.columns}
    return has_violations(df, probes, [("column_name", T.StringType())])


def has_violation_all_checks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per row-level claim_intake check: does any row break it?"""
    df, checks = claim_row_checks(spark, base_dir)
    probes = {(c.rule_id, c.check_index, c.check_name): c.predicate for c in checks}
    return has_violations(df, probes, [("rule_id", T.LongType()), ("check_index", T.IntegerType()),
                                       ("check_name", T.StringType())])


# Referential integrity ----------------------------------------------------------

def orphan_attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Attachments whose claim_id is null or names no claim row."""
    return dangling_references(read_table(spark, base_dir, "attachment"), read_table(spark, base_dir, "claim"),
                               "claim_id", "claim_id", keep=("file_id",))


# Delivery lateness ---------------------------------------------------------------

# Rows loaded more than this many days after their UTC receipt day are late.
LATE_AFTER_DAYS = 30


def late_claim_rows_by_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per nightly load: rows, rows loaded more than 30 days after their UTC
    receipt day (back-filled deliveries), and their share of the load."""
    claims = read_table(spark, base_dir, "claim")
    late = F.datediff(F.col("load_date"), utc_day(F.col("received_ts"))) > F.lit(LATE_AFTER_DAYS)
    counted = claims.groupBy("load_date").agg(F.count(F.lit(1)).alias("rows"),
                                              F.count_if(late).alias("late_rows"))
    return counted.select("load_date", "rows", "late_rows",
                          (F.col("late_rows") / F.col("rows")).alias("late_share"))
