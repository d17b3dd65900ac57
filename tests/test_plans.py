"""Plan shapes that keep jobs scalable: what is broadcast and what is shuffled."""

from __future__ import annotations

from comparing import SF_TEST
from tablecheck.operators.duplicates import repeated_rows
from tablecheck.plans import profiling, validation


def _final_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_first_violation_bounds_are_the_only_broadcast(spark):
    plan = _final_plan(validation.first_violations_per_check(spark, SF_TEST))
    assert plan.count("BroadcastExchange") == 1
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_orphan_check_never_broadcasts_the_parent_table(spark):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _final_plan(validation.orphan_attachments(spark, SF_TEST))
    finally:
        spark.conf.set(key, before)
    assert "LeftAnti" in plan and "Broadcast" not in plan


def test_repeated_rows_shuffle_only_digests(spark):
    table = spark.read.parquet(f"{SF_TEST}/attachment.parquet")
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        plan = _final_plan(repeated_rows(table, "attachment"))
    finally:
        spark.conf.set(key, before)
    assert "hashpartitioning(row_digest" in plan and "Join" not in plan


def test_validation_is_one_scan_per_rule_set(spark):
    plan = _final_plan(validation.validate_all_rule_sets(spark, SF_TEST))
    # Four accepted rule sets, each on its own table.
    assert plan.count("FileScan parquet") == 4
