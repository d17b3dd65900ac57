"""Validation semantics, report text and plan shape."""

from __future__ import annotations

import decimal
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from comparing import SF_TEST
from tablecheck import ColumnRule, check_results, has_violation, validate_table, validation_report
from tablecheck.operators.checks import compile_checks
from tablecheck.operators.resolve import UnresolvedColumnsError
from tablecheck.operators.validate import FIRST_ROWS, has_violations
from tablecheck.plans import validation
from tablecheck.rules import MISSING_FORBID


def _frame(spark, values, data_type=T.StringType(), name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, data_type)]))


def _results(df, rules, **kw):
    return [r.asDict() for r in check_results(df, rules, **kw).collect()]


@pytest.mark.parametrize("values, unique", [
    (["a", None], True),
    (["a", "A", " a"], True),
    ([], True),
    (["a", "a"], False),
    ([None, None], False),
])
def test_uniqueness_counts_null_as_one_value(spark, values, unique):
    rows = _results(_frame(spark, values), [ColumnRule(column="v", unique_check=True)])
    assert rows[0]["passed"] is unique
    assert rows[0]["matched_rows"] == len(values) - len(set(values))


@pytest.mark.parametrize("values, unique", [
    ([1.0, math.nan], True),
    ([math.nan, math.nan], False),
    ([0.0, -0.0], False),
])
def test_uniqueness_of_doubles(spark, values, unique):
    rows = _results(_frame(spark, values, T.DoubleType()), [ColumnRule(column="v", unique_check=True)])
    assert rows[0]["passed"] is unique


def test_missing_check_polarities(spark):
    df = _frame(spark, ["a", " ", None, "b"])
    clean = _frame(spark, ["a", "b"])
    rule = [ColumnRule(column="v", null_check=True)]
    require = _results(df, rule)[0]
    assert (require["passed"], require["matched_rows"], require["reason"]) == (True, 2, None)
    require_clean = _results(clean, rule)[0]
    assert (require_clean["passed"], require_clean["reason"]) == (False, "Doesn't Contains null or empty values")
    forbid = _results(df, rule, missing=MISSING_FORBID)[0]
    assert (forbid["passed"], forbid["reason"]) == (False, "Contains null or empty values")
    assert _results(clean, rule, missing=MISSING_FORBID)[0]["passed"] is True


def test_empty_table_passes_row_checks_and_fails_the_required_missing_check(spark):
    df = _frame(spark, [])
    rules = [ColumnRule(column="v", null_check=True, unique_check=True, length_check=True, data_length=2,
                        date_check=True, range_check=True, min_length=1, max_length=3, type_check=True,
                        data_type="long", boolean_check=True)]
    got = {r["check_name"]: (r["passed"], r["matched_rows"]) for r in _results(df, rules)}
    assert got == {"type": (False, None), "null": (False, 0), "unique": (True, 0), "length": (True, 0),
                   "date": (True, 0), "boolean": (False, None), "range": (True, 0)}


def test_type_names_are_jvm_names_and_case_sensitive(spark):
    df = spark.createDataFrame([(1, "x", decimal.Decimal("1.50"))], "a BIGINT, b STRING, c DECIMAL(10,2)")
    rules = [ColumnRule(column="a", type_check=True, data_type="long"),
             ColumnRule(column="a", type_check=True, data_type="bigint"),
             ColumnRule(column="b", type_check=True, data_type="STRING"),
             ColumnRule(column="c", type_check=True, data_type="decimal(10,2)")]
    got = [(r["passed"], r["reason"]) for r in _results(df, rules)]
    assert got == [(True, None), (False, "Type mismatch: expected 'bigint', found 'long'"),
                   (False, "Type mismatch: expected 'STRING', found 'string'"), (True, None)]


def test_boolean_check_on_text_and_boolean_columns(spark):
    df = spark.createDataFrame([("true", True), ("false", None)], "t STRING, b BOOLEAN")
    rules = [ColumnRule(column="t", boolean_check=True), ColumnRule(column="b", boolean_check=True)]
    got = [(r["passed"], r["matched_rows"], r["reason"]) for r in _results(df, rules)]
    assert got == [(False, None, "Expected boolean type, found 'string'"),
                   (False, 1, "Invalid boolean value (should be true or false)")]


def test_repeated_rule_repeats_findings_and_order_is_rule_then_check(spark):
    df = _frame(spark, ["a", "a", "toolong"])
    rules = [ColumnRule(column="v", rule_id=7, rule_order=1, range_check=True, min_length=1, max_length=3),
             ColumnRule(column="v", rule_id=5, rule_order=0, unique_check=True, range_check=True,
                        min_length=1, max_length=3)]
    got = [(r["rule_id"], r["check_index"], r["matched_rows"]) for r in validate_table(df, rules).collect()]
    assert got == [(5, 3, 1), (5, 7, 1), (7, 7, 1)]


def test_unresolved_columns_are_named_together_before_scanning(spark):
    df = _frame(spark, ["a"])
    rules = [ColumnRule(column="missing_one", unique_check=True), ColumnRule(column="V", unique_check=True),
             ColumnRule(column="missing_two", null_check=True)]
    with pytest.raises(UnresolvedColumnsError) as err:
        validate_table(df, rules)
    assert err.value.names == ["missing_one", "missing_two"]


def test_case_insensitive_resolution_reports_name_as_written(spark):
    df = _frame(spark, ["a", "a"])
    rows = validate_table(df, [ColumnRule(column="V", unique_check=True)]).collect()
    assert rows[0]["column_name"] == "V"


def test_empty_rule_set_passes(spark):
    df = _frame(spark, ["a"])
    assert validate_table(df, []).count() == 0
    report = validation_report(validate_table(df, [])).collect()
    assert [tuple(r) for r in report] == [(True, 0, "All columns passed validation.")]


def test_report_text(spark):
    df = _frame(spark, ["a", "a"])
    rules = [ColumnRule(column="v", unique_check=True, length_check=True, data_length=2)]
    report = validation_report(validate_table(df, rules)).first()
    assert report["passed"] is False and report["finding_count"] == 2
    assert report["report"] == ("Validation failed for the following columns:\n"
                                " - v: Column contains duplicate values\n"
                                " - v: Length mismatch: expected '2' characters")


def test_has_violation_matches_count(spark):
    df = _frame(spark, ["a", None, "b"] * 50).repartition(4)
    for predicate in (F.col("v").isNull(), F.col("v") == "zzz"):
        expected = df.where(predicate).count() > 0
        assert has_violation(df, predicate).first()["has_violation"] is expected


def test_results_do_not_depend_on_partitioning(spark):
    df = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    from tablecheck.rules import load_rule_set

    rules = load_rule_set(spark.read.parquet(f"{SF_TEST}/column_rule.parquet"), "claim_intake")
    a = [tuple(r) for r in check_results(df, rules).collect()]
    b = [tuple(r) for r in check_results(df.repartition(7), rules).collect()]
    c = [tuple(r) for r in check_results(df.coalesce(1), rules).collect()]
    assert a == b == c


def test_fused_run_equals_single_checks(spark):
    df = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    fused = {(r["rule_id"], r["check_index"]): (r["passed"], r["matched_rows"])
             for r in validation.check_results_claim_intake(spark, SF_TEST).collect()}
    singles = {}
    for job, index in [(validation.check_missing_require_claim, 2), (validation.check_unique_claim, 3),
                       (validation.check_exact_length_claim, 4), (validation.check_date_format_claim, 5),
                       (validation.check_boolean_claim, 6), (validation.check_length_range_claim, 7)]:
        for r in job(spark, SF_TEST).collect():
            singles[(r["rule_id"], index)] = (r["passed"], r["matched_rows"])
    assert singles and all(fused[k] == v for k, v in singles.items())
    assert df.count() > 0


def test_one_scan_and_no_python_in_the_validation_plan(spark):
    findings = validation.validate_claim_intake(spark, SF_TEST)
    findings.collect()
    plan = findings._jdf.queryExecution().executedPlan().toString()
    final = plan.split("== Initial Plan ==")[0]
    assert final.count("FileScan parquet") == 1
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python_node not in plan


def test_session_settings_unchanged(spark):
    before = dict(spark.conf.getAll) if hasattr(spark.conf, "getAll") else None
    policy = spark.conf.get("spark.sql.legacy.timeParserPolicy", None)
    validation.validate_claim_intake(spark, SF_TEST).collect()
    assert spark.conf.get("spark.sql.legacy.timeParserPolicy", None) == policy
    if before is not None:
        assert dict(spark.conf.getAll) == before


def test_schema_only_rule_set_reads_no_rows(spark):
    df = _frame(spark, ["a"])
    checks = compile_checks(df, [ColumnRule(column="v", type_check=True, data_type="string")])
    assert [c.kind for c in checks] == ["schema"]
    rows = check_results(df, [ColumnRule(column="v", type_check=True, data_type="string")])
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" in plan and "LogicalRDD" not in plan and "LocalRelation [v" not in plan
    assert rows.first()["passed"] is True


def test_file_format_switch_needs_a_format(spark):
    df = spark.createDataFrame([(bytearray(b"%PDF-1"),), (bytearray(b"GIF8"),), (None,)], "b BINARY")
    rule = [ColumnRule(column="b", file_format_check=True)]
    assert check_results(df, rule).count() == 0
    row = check_results(df, rule, file_format="pdf").first()
    assert (row["check_index"], row["matched_rows"], row["reason"]) == (8, 2, "Invalid format: not a PDF")


def test_intake_job_writes_findings_and_report(spark, tmp_path):
    report = validation.run_intake_validation(spark, SF_TEST, "claim_intake", str(tmp_path))
    findings = spark.read.parquet(str(tmp_path / "findings"))
    expected = validation.validate_claim_intake(spark, SF_TEST)
    assert findings.count() == expected.count() == report["finding_count"]
    assert report["passed"] is False
    assert report["report"].startswith("Validation failed for the following columns:\n - ")


def test_has_violation_stops_at_the_first_match(spark):
    # A made-up table whose every split but the first fails when it is read.
    rows = spark.range(0, 80, 1, 8).selectExpr("if(id < 10, id, raise_error('read on')) AS id")
    assert has_violation(rows, F.col("id") == 3).first()["has_violation"] is True
    with pytest.raises(Exception, match="read on"):
        has_violation(rows, F.col("id") < 0)


def test_many_probes_share_one_pass(spark):
    df = spark.range(0, FIRST_ROWS + 50, 1, 4).selectExpr("id", "if(id = 7, null, id) AS n")
    probes = {(1,): F.col("n").isNull(), (2,): F.col("id") == FIRST_ROWS + 40, (3,): F.col("id") < 0, (4,): F.col("n") == -1}
    answers = has_violations(df, probes, [("probe", T.IntegerType())])
    assert [tuple(r) for r in answers.collect()] == [(1, True), (2, True), (3, False), (4, False)]
    assert answers._jdf.queryExecution().executedPlan().toString().count("Range (") <= 2


def test_all_rule_sets_are_written_as_one_table(spark, tmp_path):
    rejected = validation.run_all_validations(spark, SF_TEST, str(tmp_path))
    assert list(rejected) == ["claim_legacy"] and "payer_code" in rejected["claim_legacy"]
    written = spark.read.parquet(str(tmp_path / "findings"))
    assert written.count() == validation.validate_all_rule_sets(spark, SF_TEST).count() > 0
    assert spark.read.parquet(str(tmp_path / "rejected")).first()["rule_set"] == "claim_legacy"


def test_command_line_validate(spark, tmp_path):
    from tablecheck.__main__ import main

    status = main(["validate", "--tables", SF_TEST, "--rule-set", "slot_demo", "--out", str(tmp_path)])
    assert status == 1
    assert spark.read.parquet(str(tmp_path / "report")).first()["finding_count"] == 3


def test_all_rule_sets_when_every_set_is_rejected(spark, tmp_path):
    # A made-up rule table whose only rule set names a column the table lacks.
    rules = spark.createDataFrame(
        [(1, "broken", "city_slot", 0, "no_such_column", None, None, "string", 0, 0, 0,
          True, False, False, False, False, False, False, False)],
        "rule_id BIGINT, rule_set STRING, target_table STRING, rule_order INT, column_name STRING, "
        "column_uuid STRING, table_uuid STRING, data_type STRING, data_length BIGINT, max_length BIGINT, "
        "min_length BIGINT, null_check BOOLEAN, type_check BOOLEAN, length_check BOOLEAN, date_check BOOLEAN, "
        "boolean_check BOOLEAN, file_format_check BOOLEAN, range_check BOOLEAN, unique_check BOOLEAN")
    rules.write.parquet(str(tmp_path / "column_rule.parquet"))
    spark.read.parquet(f"{SF_TEST}/city_slot.parquet").write.parquet(str(tmp_path / "city_slot.parquet"))
    assert validation.validate_all_rule_sets(spark, str(tmp_path)).count() == 0
    assert validation.report_all_rule_sets(spark, str(tmp_path)).count() == 0
