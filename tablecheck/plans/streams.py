"""Streaming jobs over a folder of Parquet tables.

Each job streams a table's files (in arrival order, i.e. load order), runs
until everything present has been consumed, and returns its final result
read back from the output it keeps current. Checkpoints and outputs go to a
fresh run folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.functions.dates import utc_day
from tablecheck.operators.checks import compile_checks, row_level_checks
from tablecheck.plans.validation import rule_table
from tablecheck.rules import load_rule_sets
from tablecheck.sources.parquet import stream_table
from tablecheck.streaming.validation import (
    latest_output,
    new_run_dir,
    start_check_results_stream,
    start_format_count_stream,
    start_grouped_violation_stream,
    start_quarantine_stream,
    stream_session,
)


def _claim_stream_checks(spark: SparkSession, base_dir: str, max_files_per_trigger: int | None = None):
    # ``spark`` is the stream session of the job (see ``stream_session``).
    stream = stream_table(spark, base_dir, "claim", max_files_per_trigger=max_files_per_trigger)
    rules = list(load_rule_sets(rule_table(spark, base_dir))["claim_intake"].rules)
    return stream, compile_checks(stream, rules, table="claim")


def validation_stream_claims(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """claim_intake check results kept current while claim files stream in."""
    spark = stream_session(spark)
    stream, checks = _claim_stream_checks(spark, base_dir)
    run = start_check_results_stream(stream, checks, run_dir or new_run_dir(spark, "validation_stream"))
    run.await_all()
    return latest_output(spark, os.path.join(run.output_dir, "check_results"))


def daily_violation_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Per UTC receipt day: claim rows and row-level violations, late rows included."""
    spark = stream_session(spark)
    stream, checks = _claim_stream_checks(spark, base_dir)
    run = start_grouped_violation_stream(stream, row_level_checks(checks),
                                         [utc_day(F.col("received_ts")).alias("received_day")],
                                         run_dir or new_run_dir(spark, "daily_violations"))
    run.await_all()
    return latest_output(spark, os.path.join(run.output_dir, "violations"))


def quarantine_stream_claims(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Quarantined claim rows, routed one micro-batch at a time."""
    spark = stream_session(spark)
    stream, checks = _claim_stream_checks(spark, base_dir)
    run = start_quarantine_stream(stream, row_level_checks(checks, include_null=False),
                                  run_dir or new_run_dir(spark, "quarantine_stream"))
    run.await_all()
    return spark.read.parquet(os.path.join(run.output_dir, "quarantine")).select("claim_id", "failed_checks")


def attachment_format_stream(spark: SparkSession, base_dir: str, run_dir: str | None = None) -> DataFrame:
    """Running attachment counts per detected file format."""
    spark = stream_session(spark)
    stream = stream_table(spark, base_dir, "attachment")
    run = start_format_count_stream(stream, "file_blob", run_dir or new_run_dir(spark, "format_stream"))
    run.await_all()
    return latest_output(spark, os.path.join(run.output_dir, "format_counts"))
