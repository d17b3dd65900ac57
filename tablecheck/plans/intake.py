"""Jobs that follow up an intake: what becomes of claims after their delivery, and rules drafted from it.

Jobs with an ``out_dir`` write their tables, as a whole, into that folder, which must
be new, or into a fresh one under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.dates import is_valid_date_text
from tablecheck.functions.text import boolean_reading, is_missing, is_plain_number, trimmed
from tablecheck.operators.drafting import draft_rules
from tablecheck.operators.history import add_load, published_versions, read_history
from tablecheck.operators.masking import masked_digits, masked_remark
from tablecheck.operators.repair import clock_without_seconds, five_digit_code, plain_date, repair_rows
from tablecheck.operators.slices import failed_checks_column, quarantine_split
from tablecheck.operators.versions import failed_versions, newest_versions, record_number, version_changes
from tablecheck.plans.profiling import RAW_TABLES
from tablecheck.plans.validation import INTAKE_FILE_FORMAT, claim_row_checks
from tablecheck.rules import COLUMN_RULE_SCHEMA
from tablecheck.sources.parquet import read_table, read_tables, table_path
from tablecheck.streaming.validation import new_run_dir


def current_claims(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The newest version of every claim, with date, amount and approval as typed values.

    The written table ``current_claim`` has all columns of the claim table; the result
    names the claim, its versions, the typed values and those whose text could not be read.
    """
    claims = newest_versions(read_table(spark, base_dir, "claim"), "claim_no", "claim_id", "received_ts")
    typed = {
        "service_date": F.when(is_valid_date_text("service_date"), F.substring(trimmed("service_date"), 1, 10).try_cast(T.DateType())),
        "billed_amount": F.when(is_plain_number("billed_amount"), F.col("billed_amount").try_cast(T.DoubleType())),
        "approved": boolean_reading("approved"),
    }
    unreadable = F.array_compact(F.array(*[F.when(~is_missing(c) & value.isNull(), F.lit(c)) for c, value in typed.items()]))
    current = claims.withColumns({"unreadable": unreadable, "claim_no": record_number("claim_no"), **typed})
    path = table_path(out_dir or new_run_dir(spark, "current_claims"), "current_claim")
    current.write.parquet(path)
    return spark.read.parquet(path).select("claim_id", "claim_no", "versions", "received_ts", *typed, "unreadable")


def quarantine_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Claims with a quarantined version: fixed by a later one, and when, or still open."""
    claims, checks = claim_row_checks(spark, base_dir, include_null=False)
    return failed_versions(claims, failed_checks_column(checks), "claim_no", "claim_id", "received_ts")


def claim_change_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each corrected version of a claim changed, column by column, with both values as text."""
    return version_changes(read_table(spark, base_dir, "claim"), "claim_no", "claim_id", "received_ts", ignored=("load_date",))


CLAIM_VERSIONS = {"number": "claim_no", "version": "claim_id", "received": "received_ts", "loaded": "load_date"}


def clean_claims(spark: SparkSession, base_dir: str) -> DataFrame:
    """The claim rows that no row-level check quarantines."""
    claims, checks = claim_row_checks(spark, base_dir, include_null=False)
    return quarantine_split(claims, checks)[0]


def published_claim_history(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every clean claim version that was ever the published one, and the days from and to which it was.

    The written table ``claim_history`` has all columns of the claim table.
    """
    path = table_path(out_dir or new_run_dir(spark, "published_claim_history"), "claim_history")
    published_versions(clean_claims(spark, base_dir), **CLAIM_VERSIONS).write.parquet(path)
    return claim_history(spark, path)


def publish_claim_load(spark: SparkSession, base_dir: str, load_date: str, path: str) -> None:
    """Add the clean claims of one nightly load to the written history at ``path``; doing so again changes nothing."""
    add_load(spark, clean_claims(spark, base_dir).where(F.col("load_date") == F.lit(load_date).cast("date")), path, **CLAIM_VERSIONS)


def claim_history(spark: SparkSession, path: str) -> DataFrame:
    """The periods of all published claim versions in a written history."""
    return read_history(spark, path, "claim_no", "claim_id").select("claim_id", record_number("claim_no").alias("claim_no"), "valid_from", "valid_to")


def repair_quarantined_claims(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantined claims with plain dates, times and postal codes rewritten, and what still fails.

    The written table ``repaired_claim`` has all claim columns and the texts as they were
    stored, in a folder ``released=true`` for rows that now pass and ``released=false`` for others.
    """
    claims, checks = claim_row_checks(spark, base_dir, include_null=False)
    repairs = {"service_date": plain_date, "admit_time": clock_without_seconds, "zip_code": five_digit_code}
    rows = repair_rows(claims, checks, repairs).withColumn("released", F.size("failed_checks") == 0)
    path = table_path(out_dir or new_run_dir(spark, "repair_quarantined_claims"), "repaired_claim")
    rows.write.partitionBy("released").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select("claim_id", *repairs, "repaired", "failed_checks")


def masked_claims(spark: SparkSession, base_dir: str, secret: str | bytes | None = None, out_dir: str | None = None) -> DataFrame:
    """Claims for developers: numbers replaced, remarks unreadable, every fault still in its place.

    Written are the tables ``claim`` and ``address``, whose member numbers still match. The same
    ``secret`` gives the same copy. It is not stored; without one, a random secret is used
    that nobody keeps.
    """
    secret = secret or secrets.token_bytes(32)
    out_dir = out_dir or new_run_dir(spark, "masked_claims")
    member = masked_digits("member_id", secret, "member_id")
    masked = {
        "claim": {"claim_no": masked_digits("claim_no", secret, "claim_no"), "member_id": member, "notes": masked_remark("notes")},
        "address": {"member_id": member},
    }
    for name, columns in masked.items():
        read_table(spark, base_dir, name).withColumns(columns).write.parquet(table_path(out_dir, name))
    return read_table(spark, out_dir, "claim").select("claim_id", "claim_no", "member_id", "notes")


def draft_column_rules(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """A rule per column of the raw tables, with the checks that nearly all of its values pass.

    The rules are written as table ``column_rule``, one rule set ``draft_<table>`` for each
    table, which a validation run can read. Their null check is meant to forbid missing values.
    """
    drafts = None
    for number, (name, df) in enumerate(read_tables(spark, base_dir, RAW_TABLES).items()):
        rules = draft_rules(df, INTAKE_FILE_FORMAT).withColumns({
            "rule_id": F.lit(10_000 * (number + 1)) + F.col("rule_order"), "rule_set": F.lit(f"draft_{name}"), "target_table": F.lit(name),
            "column_uuid": F.lit(None), "table_uuid": F.lit(None)})
        drafts = rules if drafts is None else drafts.unionByName(rules)
    stored = T.StructType.fromDDL(COLUMN_RULE_SCHEMA)
    path = table_path(out_dir or new_run_dir(spark, "draft_column_rules"), "column_rule")
    drafts.select(*[F.col(f.name).cast(f.dataType) for f in stored]).coalesce(1).write.parquet(path)
    return spark.read.parquet(path).select(
        "target_table", "rule_order", "column_name", "data_type", "data_length", "max_length", "min_length", "null_check", "type_check",
        "length_check", "date_check", "boolean_check", "file_format_check", "range_check", "unique_check")
