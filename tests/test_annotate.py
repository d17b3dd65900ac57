"""Row annotation: flags, configuration errors and whole-row preservation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import SF_TEST
from tablecheck import Constraint, annotate_constraints
from tablecheck.operators.annotate import ConstraintError
from tablecheck.plans import annotation


@pytest.fixture()
def people(spark):
    # Made-up address rows with a repeated id, nulls and padded Boolean text.
    return spark.createDataFrame(
        [(1, "PO 1234", "yes", 5), (2, "12B", None, 40), (3, None, "on", None), (3, "PO 1234", " N ", 7)],
        "id BIGINT, address STRING, active STRING, units INT")


def test_flags_in_constraint_order_and_rows_kept(people):
    constraints = [
        Constraint(column="address", kind="NOTNULL"),
        Constraint(column="address", kind="LENGTH", operator="=", value="7"),
        Constraint(column="active", kind="BOOLEAN"),
        Constraint(column="address", kind="UNIQUE"),
        Constraint(column="id", kind="DATATYPE", data_type="LONG"),
        Constraint(column="units", kind="RANGE", min_value="1", max_value="30"),
    ]
    out = annotate_constraints(people, constraints)
    assert out.columns == people.columns + [c.flag_name for c in constraints]
    rows = [tuple(r) for r in out.orderBy("id", "active").collect()]
    assert rows == [
        (1, "PO 1234", "yes", 5, "address", True, "active", None, "id", True),
        (2, "12B", None, 40, "address", False, None, None, "id", False),
        (3, "PO 1234", " N ", 7, "address", True, "active", None, "id", True),
        (3, None, "on", None, None, False, None, None, "id", False),
    ]


def test_unique_flag_is_a_whole_column_verdict(people):
    out = annotate_constraints(people, [Constraint(column="id", kind="UNIQUE"),
                                        Constraint(column="active", kind="UNIQUE")])
    flags = {(r["id_UNIQUE"], r["active_UNIQUE"]) for r in out.collect()}
    assert flags == {(None, "active")}


def test_unique_flags_share_one_subquery(people):
    out = annotate_constraints(people, [Constraint(column="id", kind="UNIQUE"),
                                        Constraint(column="active", kind="UNIQUE")])
    out.collect()
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("bad", [
    Constraint(column="address", kind="LENGTH", operator="=>", value="7"),
    Constraint(column="address", kind="LENGTH", operator="=", value="seven"),
    Constraint(column="address", kind="NOT_NULL"),
    Constraint(column="units", kind="RANGE", min_value="abc", max_value="9"),
    Constraint(column="units", kind="RANGE", min_value="500", max_value="100"),
    Constraint(column="county", kind="NOTNULL"),
])
def test_malformed_constraints_are_rejected(people, bad):
    with pytest.raises(ConstraintError):
        annotate_constraints(people, [bad])


def test_clashing_flags_are_rejected_unless_aliased(people):
    a = Constraint(column="address", kind="LENGTH", operator="=", value="5")
    b = Constraint(column="address", kind="LENGTH", operator=">", value="2")
    with pytest.raises(ConstraintError):
        annotate_constraints(people, [a, b])
    out = annotate_constraints(people, [a, Constraint(column="address", kind="LENGTH", operator=">", value="2",
                                                      alias="address_LENGTH_gt")])
    assert out.columns[-2:] == ["address_LENGTH", "address_LENGTH_gt"]


def test_boolean_flag_rejects_dates(spark):
    df = spark.createDataFrame([("2024-01-01",)], "d STRING").select(F.to_date("d").alias("d"))
    with pytest.raises(ConstraintError):
        annotate_constraints(df, [Constraint(column="d", kind="BOOLEAN")])


def test_address_annotation_keeps_every_row(spark):
    out = annotation.annotate_address_pre(spark, SF_TEST)
    src = spark.read.parquet(f"{SF_TEST}/address.parquet")
    assert out.count() == src.count()
    assert out.columns[:len(src.columns)] == src.columns
    assert out.select(*src.columns).exceptAll(src).count() == 0


def test_pass_counts_add_up_and_match_failures(spark):
    counts = {r["flag_name"]: (r["passed_rows"], r["failed_rows"])
              for r in annotation.constraint_pass_counts(spark, SF_TEST).collect()}
    total = spark.read.parquet(f"{SF_TEST}/address.parquet").count()
    assert all(p + f == total for p, f in counts.values())
    failures = annotation.address_pre_failures(spark, SF_TEST)
    exploded = failures.select(F.explode("failed_flags").alias("f")).groupBy("f").count().collect()
    assert {r["f"]: r["count"] for r in exploded} == {k: v[1] for k, v in counts.items() if v[1] > 0}


def test_claim_constraints_from_table(spark):
    out = annotation.annotate_claim_pre(spark, SF_TEST)
    assert out.columns[0] == "claim_id"
    assert out.count() == spark.read.parquet(f"{SF_TEST}/claim.parquet").count()
    row = out.agg(*[F.count_if(F.col(c).isNotNull()).alias(c) for c in
                    ("paid_amount_DATATYPE", "received_ts_DATATYPE", "claim_id_UNIQUE")]).first()
    assert row["paid_amount_DATATYPE"] == out.count()
    assert row["received_ts_DATATYPE"] == out.count()
    assert row["claim_id_UNIQUE"] == 0


def test_annotation_job_writes_every_row_with_flags(spark, tmp_path):
    annotation.run_annotation(spark, SF_TEST, "slot_pre", str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out"))
    source = spark.read.parquet(f"{SF_TEST}/city_slot.parquet")
    assert written.columns == source.columns + ["slot_time_LENGTH", "capacity_RANGE", "city_UNIQUE", "weekday_LENGTH"]
    assert written.select(*source.columns).exceptAll(source).count() == 0
    assert written.count() == source.count()


def test_command_line_annotate_and_quarantine(spark, tmp_path):
    from tablecheck.__main__ import main

    assert main(["annotate", "--tables", SF_TEST, "--rule-set", "slot_pre", "--out", str(tmp_path / "a")]) == 0
    assert spark.read.parquet(str(tmp_path / "a")).count() == spark.read.parquet(
        f"{SF_TEST}/city_slot.parquet").count()
    assert main(["quarantine", "--tables", SF_TEST, "--out", str(tmp_path / "q")]) == 0
    clean = spark.read.parquet(str(tmp_path / "q" / "clean")).count()
    quarantined = spark.read.parquet(str(tmp_path / "q" / "quarantine")).count()
    assert clean + quarantined == spark.read.parquet(f"{SF_TEST}/claim.parquet").count()


def test_existing_output_is_never_overwritten(spark, tmp_path):
    from pyspark.errors import AnalysisException

    target = tmp_path / "out"
    annotation.run_annotation(spark, SF_TEST, "slot_pre", str(target))
    before = sorted(p.name for p in target.iterdir())
    with pytest.raises(AnalysisException):
        annotation.run_annotation(spark, SF_TEST, "slot_pre", str(target))
    assert sorted(p.name for p in target.iterdir()) == before


def test_flag_that_replaces_a_column_but_for_case_is_rejected(spark):
    table = spark.createDataFrame([("a", "kept")], "City string, city_notnull string")
    with pytest.raises(ConstraintError):
        annotate_constraints(table, [Constraint(column="City", kind="NOTNULL")])
