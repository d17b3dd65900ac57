"""Row-annotation and attachment jobs over a folder of Parquet tables.

Annotation constraints come from ``constraint_spec.parquet`` (enabled rows of
one rule set, in position order) or are fixed in the job. Jobs return lazy
DataFrames; ``run_annotation`` writes the annotated table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.operators.annotate import annotate_constraints, flag_passed
from tablecheck.operators.files import (
    blob_size_profile,
    check_declared_formats,
    check_file_format,
    declared_vs_detected,
    detect_file_format,
    format_counts,
)
from tablecheck.rules import Constraint, load_constraints
from tablecheck.sources.parquet import read_config_table, read_table

CONSTRAINT_TABLE = "constraint_spec"


def constraint_set(spark: SparkSession, base_dir: str, rule_set: str) -> tuple[str, list[Constraint]]:
    """(target table, enabled constraints in position order) of a rule set."""
    table = read_config_table(spark, base_dir, CONSTRAINT_TABLE)
    targets = {r["target_table"] for r in
               table.where(F.col("rule_set") == rule_set).select("target_table").distinct().collect()}
    if len(targets) != 1:
        raise ValueError(f"constraint set {rule_set!r} must name one target table, got {sorted(targets)}")
    return targets.pop(), load_constraints(table, rule_set)


def annotate_rule_set(spark: SparkSession, base_dir: str, rule_set: str) -> tuple[DataFrame, list[str]]:
    """The target table annotated by a constraint set, and its flag names."""
    target, constraints = constraint_set(spark, base_dir, rule_set)
    df = read_table(spark, base_dir, target)
    return annotate_constraints(df, constraints), [c.flag_name for c in constraints]


def run_annotation(spark: SparkSession, base_dir: str, rule_set: str, out_path: str) -> None:
    """Write every row of the target table, unchanged, plus its flags.

    An existing output folder is an error: nothing is overwritten.
    """
    annotated, _ = annotate_rule_set(spark, base_dir, rule_set)
    annotated.write.parquet(out_path)


def annotate_claim_pre(spark: SparkSession, base_dir: str) -> DataFrame:
    """claim_id and one flag per enabled claim_pre constraint, every claim row."""
    annotated, flags = annotate_rule_set(spark, base_dir, "claim_pre")
    return annotated.select("claim_id", *flags)


def annotate_slot_pre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every city_slot row with its columns and the slot_pre flags."""
    annotated, _ = annotate_rule_set(spark, base_dir, "slot_pre")
    return annotated


def annotate_address_pre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every address row with its columns and the address_pre flags."""
    annotated, _ = annotate_rule_set(spark, base_dir, "address_pre")
    return annotated


def constraint_pass_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows passing and failing each enabled address_pre constraint, one scan."""
    target, constraints = constraint_set(spark, base_dir, "address_pre")
    annotated = annotate_constraints(read_table(spark, base_dir, target), constraints)
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(flag_passed(annotated, c.flag_name)).alias(f"_p{i}") for i, c in enumerate(constraints)
    ]
    items = F.array(*[
        F.struct(F.lit(c.constraint_id).cast(T.LongType()).alias("constraint_id"),
                 F.lit(c.flag_name).alias("flag_name"),
                 F.col(f"_p{i}").alias("passed_rows"),
                 (F.col("_rows") - F.col(f"_p{i}")).alias("failed_rows"))
        for i, c in enumerate(constraints)
    ])
    return annotated.agg(*aggs).select(F.inline(items))


def address_pre_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Address rows failing any address_pre flag, with the failing flag names."""
    annotated, flags = annotate_rule_set(spark, base_dir, "address_pre")
    failing = F.filter(
        F.array(*[F.when(~flag_passed(annotated, f), F.lit(f)) for f in flags]),
        lambda x: x.isNotNull(),
    )
    return (annotated.select("address_id", failing.alias("failed_flags"))
            .where(F.size("failed_flags") > 0))


# Single flag kinds -------------------------------------------------------------

# Expected types of five address columns, written in mixed case on purpose:
# the DATATYPE flag compares them lower-cased.
ADDRESS_EXPECTED_TYPES = (
    ("address_id", "BIGINT"),
    ("address", "STRING"),
    ("member_id", "String"),
    ("is_primary", "BOOLEAN"),
    ("updated_at", "TIMESTAMP"),
)


def flag_datatype_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """DATATYPE flags of five address columns against expected types written in mixed case."""
    df = read_table(spark, base_dir, "address")
    cons = [Constraint(column=c, kind="DATATYPE", data_type=t) for c, t in ADDRESS_EXPECTED_TYPES]
    return annotate_constraints(df, cons).select("address_id", *[c.flag_name for c in cons])


def flag_not_null_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """NOTNULL flags of member_id, claim_no and notes; blank text counts as present."""
    df = read_table(spark, base_dir, "claim")
    cons = [Constraint(column=c, kind="NOTNULL") for c in ("member_id", "claim_no", "notes")]
    return annotate_constraints(df, cons).select("claim_id", *[c.flag_name for c in cons])


def flag_boolean_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """BOOLEAN flags: approved must read as a Boolean, emergency_flag must be present."""
    df = read_table(spark, base_dir, "claim")
    cons = [Constraint(column=c, kind="BOOLEAN") for c in ("approved", "emergency_flag")]
    return annotate_constraints(df, cons).select("claim_id", *[c.flag_name for c in cons])


def flag_unique_slot(spark: SparkSession, base_dir: str) -> DataFrame:
    """UNIQUE flags of slot_id, slot_time and city, one whole-column verdict each."""
    df = read_table(spark, base_dir, "city_slot")
    cons = [Constraint(column=c, kind="UNIQUE") for c in ("slot_id", "slot_time", "city")]
    return annotate_constraints(df, cons).select("slot_id", *[c.flag_name for c in cons])


# LENGTH operators and the suffix each flag carries.
LENGTH_OPERATOR_SUFFIXES = (("=", "eq"), ("!=", "ne"), (">", "gt"), ("<", "lt"), (">=", "ge"), ("<=", "le"))


def flag_length_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """admit_time's trimmed length against 5 under all six operators."""
    df = read_table(spark, base_dir, "claim")
    cons = [Constraint(column="admit_time", kind="LENGTH", operator=op, value="5",
                       alias=f"admit_time_LENGTH_{suffix}") for op, suffix in LENGTH_OPERATOR_SUFFIXES]
    return annotate_constraints(df, cons).select("claim_id", "admit_time", *[c.flag_name for c in cons])


def flag_numeric_range_claim(spark: SparkSession, base_dir: str) -> DataFrame:
    """billed_amount a plain number in 0-100000; units in 1-30."""
    df = read_table(spark, base_dir, "claim")
    cons = [Constraint(column="billed_amount", kind="RANGE", min_value="0", max_value="100000"),
            Constraint(column="units", kind="RANGE", min_value="1", max_value="30")]
    return annotate_constraints(df, cons).select("claim_id", "billed_amount", "units",
                                                 *[c.flag_name for c in cons])


# Attachments -------------------------------------------------------------------

def _attachments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "attachment")


def detect_file_format_attachment(spark: SparkSession, base_dir: str) -> DataFrame:
    """The detected format of every attachment."""
    return detect_file_format(_attachments(spark, base_dir)).select("file_id", "detected_format")


def check_file_format_declared(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per declared format, the attachments whose bytes show another format."""
    return check_declared_formats(_attachments(spark, base_dir))


def check_attachment_pdf(spark: SparkSession, base_dir: str) -> DataFrame:
    """One verdict: is every attachment a PDF?"""
    return check_file_format(_attachments(spark, base_dir), "file_blob", "pdf")


def format_counts_attachment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files and bytes per detected attachment format."""
    return format_counts(_attachments(spark, base_dir))


def declared_vs_detected_format(spark: SparkSession, base_dir: str) -> DataFrame:
    """Files per declared type and detected format, to find mislabeled files."""
    return declared_vs_detected(_attachments(spark, base_dir))


def blob_size_profile_attachment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Blob sizes per detected format, with null and empty blobs counted."""
    return blob_size_profile(_attachments(spark, base_dir))
