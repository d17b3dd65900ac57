"""Profiles, keys, row-level views and lints against brute-force answers."""

from __future__ import annotations

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from comparing import SF_TEST
from tablecheck.operators.duplicates import minimal_unique_column_sets
from tablecheck.plans import profiling, validation


@pytest.fixture(scope="module")
def claim_pd(spark):
    return spark.read.parquet(f"{SF_TEST}/claim.parquet").toPandas()


def _trimmed_len(s: pd.Series) -> pd.Series:
    return s.map(lambda v: None if v is None else len(str(v).strip(" ")))


def test_approx_distinct_within_bounds(spark):
    exact = {r["column_name"]: r["distinct_values"] for r in profiling.column_profile_claim(spark, SF_TEST).collect()}
    for r in profiling.approx_column_profile_claim(spark, SF_TEST).collect():
        n = exact[r["column_name"]]
        if n < 100:
            assert r["approx_distinct"] == n, r
        else:
            assert abs(r["approx_distinct"] - n) <= 0.05 * n, r


def test_column_profile_matches_pandas(spark, claim_pd):
    got = {r["column_name"]: r for r in profiling.column_profile_claim(spark, SF_TEST).collect()}
    for col in ("claim_no", "member_id", "admit_time", "city", "notes"):
        s = claim_pd[col]
        lengths = _trimmed_len(s).dropna()
        r = got[col]
        assert r["rows"] == len(s)
        assert r["nulls"] == s.isna().sum()
        assert r["distinct_values"] == s.dropna().nunique()
        assert r["missing"] == (s.isna() | (s.fillna("x").str.strip(" ") == "")).sum()
        assert (r["min_length"], r["max_length"]) == (lengths.min(), lengths.max())


def test_length_quantiles_within_rank_error(spark, claim_pd):
    for r in profiling.approx_length_quantiles(spark, SF_TEST).collect():
        lengths = sorted(_trimmed_len(claim_pd[r["column_name"]]).dropna().astype(int))
        n = len(lengths)
        assert r["values"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            assert got in lengths
            ranks = [i + 1 for i, v in enumerate(lengths) if v == got]
            assert min(abs(rank - q * n) for rank in ranks) <= 0.01 * n + 1


def test_minimal_unique_sets_match_brute_force(spark):
    # Made-up rows with nulls and repeats so that keys need two or three columns.
    rows = [(1, "a", None, "x"), (1, "b", None, "x"), (2, "a", 1, "y"), (2, "b", 1, "x"),
            (3, None, 2, "y"), (3, None, 3, "y"), (4, "c", 3, "z"), (4, "c", 4, "x")]
    df = spark.createDataFrame(rows, "k INT, s STRING, n INT, t STRING")
    pdf = pd.DataFrame(rows, columns=df.columns)
    unique = []
    for size in (1, 2, 3):
        for combo in itertools.combinations(df.columns, size):
            if any(set(u) <= set(combo) for u in unique):
                continue
            keys = [tuple(r) for r in pdf[list(combo)].astype(object).where(pdf[list(combo)].notna(), None).values]
            if len(set(keys)) == len(keys):
                unique.append(combo)
    got = sorted(tuple(r["columns"]) for r in minimal_unique_column_sets(df, 3).collect())
    assert got == sorted(unique)


def test_first_violations_match_brute_force(spark):
    got = validation.first_violations_per_check(spark, SF_TEST)
    claims = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    from tablecheck.operators.checks import compile_checks, row_level_checks
    from tablecheck.rules import load_rule_set

    rules = load_rule_set(spark.read.parquet(f"{SF_TEST}/column_rule.parquet"), "claim_intake")
    checks = row_level_checks(compile_checks(claims, rules), include_null=False)
    got_rows = {(r["rule_id"], r["check_index"], r["rank"]): r["claim_id"] for r in got.collect()}
    for c in checks:
        ids = sorted({r["claim_id"] for r in claims.where(c.predicate).select("claim_id").collect()})[:5]
        for rank, cid in enumerate(ids, start=1):
            assert got_rows[(c.rule_id, c.check_index, rank)] == cid
        assert (c.rule_id, c.check_index, len(ids) + 1) not in got_rows


def test_violation_counts_by_load_date_add_up(spark):
    by_day = validation.validate_by_load_date(spark, SF_TEST)
    totals = {(r["rule_id"], r["check_index"]): r["m"] for r in
              by_day.groupBy("rule_id", "check_index").agg(F.sum("matched_rows").alias("m")).collect()}
    results = {(r["rule_id"], r["check_index"]): r["matched_rows"]
               for r in validation.check_results_claim_intake(spark, SF_TEST).collect()}
    assert totals and all(results[k] == v for k, v in totals.items())
    days = spark.read.parquet(f"{SF_TEST}/claim.parquet").select("load_date").distinct().count()
    assert by_day.count() == days * len(totals)


def test_provider_counts_cover_every_row(spark):
    by_provider = validation.violations_by_provider(spark, SF_TEST)
    rows = spark.read.parquet(f"{SF_TEST}/claim.parquet").count()
    per_check = by_provider.groupBy("rule_id", "check_index").agg(F.sum("rows").alias("r")).collect()
    assert per_check and all(r["r"] == rows for r in per_check)


def test_quarantine_and_clean_partition_the_rows(spark, tmp_path):
    validation.run_claim_quarantine(spark, SF_TEST, str(tmp_path))
    clean = spark.read.parquet(str(tmp_path / "clean"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    source = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    assert clean.columns == source.columns
    assert clean.count() + quarantined.count() == source.count()
    assert clean.unionByName(quarantined.drop("failed_checks")).exceptAll(source).count() == 0
    assert quarantined.where(F.size("failed_checks") == 0).count() == 0


def test_duplicate_claim_numbers_sum_to_the_unique_surplus(spark):
    surplus = profiling.duplicate_values_claim_no(spark, SF_TEST).agg(F.sum(F.col("rows") - 1)).first()[0]
    unique = {r["rule_id"]: r["matched_rows"] for r in validation.check_unique_claim(spark, SF_TEST).collect()}
    assert unique[104] == surplus


def test_rule_lints(spark):
    problems = {(r["rule_id"], r["problem"]) for r in profiling.lint_column_rules_all(spark, SF_TEST).collect()}
    assert (137, "missing_column") in problems          # payer_code is not a claim column
    assert {(134, "unknown_type"), (135, "unknown_type"), (136, "unknown_type")} <= problems
    assert (138, "inverted_range") in problems
    assert {(104, "repeated_rule"), (121, "repeated_rule")} <= problems
    resolution = {r["rule_id"]: (r["resolved_name"], r["exact_case"])
                  for r in profiling.rule_column_resolution_all(spark, SF_TEST).collect()}
    assert resolution[133] == ("claim_no", False)
    assert resolution[137] == (None, None)


def test_constraint_lints(spark):
    problems = {(r["constraint_id"], r["problem"]) for r in profiling.lint_constraints_all(spark, SF_TEST).collect()}
    assert {(530, "bad_operator"), (531, "bad_value"), (532, "unknown_kind"), (533, "bad_bound"),
            (534, "empty_range"), (537, "missing_column"), (538, "unknown_kind"), (539, "bad_operator"),
            (535, "name_clash"), (536, "name_clash")} <= problems
    assert not any(cid < 530 for cid, _ in problems)


def test_has_violation_all_checks_equals_counts(spark):
    probes = {(r["rule_id"], r["check_index"]): r["has_violation"]
              for r in validation.has_violation_all_checks(spark, SF_TEST).collect()}
    counts = {(r["rule_id"], r["check_index"]): r["matched_rows"]
              for r in validation.check_results_claim_intake(spark, SF_TEST).collect()}
    assert probes and all(v == (counts[k] > 0) for k, v in probes.items())


def test_minimal_unique_sets_of_address_match_duckdb(spark, duck):
    got = {tuple(r["columns"]) for r in profiling.minimal_unique_column_sets_address(spark, SF_TEST).collect()}
    columns = [r[0] for r in duck.execute("SELECT column_name FROM information_schema.columns "
                                          "WHERE table_name = 'address' ORDER BY ordinal_position").fetchall()]
    rows = duck.execute("SELECT count(*) FROM address").fetchone()[0]
    unique = []
    for size in (1, 2, 3):
        for combo in itertools.combinations(columns, size):
            if any(set(u) <= set(combo) for u in unique):
                continue
            cols = ", ".join(combo)
            if duck.execute(f"SELECT count(*) FROM (SELECT DISTINCT {cols} FROM address)").fetchone()[0] == rows:
                unique.append(combo)
    assert got == set(unique)


def test_repeated_rows_counts_exact_repeats_with_nulls_and_binary(spark):
    from tablecheck.operators.duplicates import repeated_rows

    # Made-up rows: exact repeats, repeats with nulls, and rows differing only in null position.
    rows = [(1, "a", None, bytearray(b"x")), (1, "a", None, bytearray(b"x")), (1, None, "a", bytearray(b"x")),
            (2, None, None, None), (2, None, None, None), (2, None, None, None), (3, "b", "c", bytearray(b""))]
    df = spark.createDataFrame(rows, "k INT, s STRING, t STRING, b BINARY")
    got = repeated_rows(df, "t").first()
    assert (got["rows"], got["distinct_rows"], got["surplus_rows"]) == (7, 4, 3)
    empty = repeated_rows(df.where("k < 0"), "t").first()
    assert (empty["rows"], empty["distinct_rows"], empty["surplus_rows"]) == (0, 0, 0)


def test_first_violations_bound_with_copies_and_few_buckets(spark):
    from tablecheck.operators.checks import compile_checks
    from tablecheck.operators.slices import first_violations
    from tablecheck import ColumnRule

    # Made-up rows: one id copied many times, ids sharing buckets, and a check with fewer than k ids.
    rows = [(7, "x")] * 50 + [(i, "bad" if i % 3 else "ok") for i in range(1, 40)] + [(None, "bad")]
    df = spark.createDataFrame(rows, "id BIGINT, v STRING")
    checks = compile_checks(df, [ColumnRule(column="v", rule_id=1, length_check=True, data_length=2)])
    for buckets in (1, 2, 1024):
        got = [(r["rank"], r["id"]) for r in first_violations(df, checks, "id", k=5, buckets=buckets)
               .orderBy("rank").collect()]
        assert got == [(1, 1), (2, 2), (3, 4), (4, 5), (5, 7)]
    few = spark.createDataFrame([(3, "bad"), (3, "bad"), (9, "bad")], "id BIGINT, v STRING")
    got = [r["id"] for r in first_violations(few, checks, "id", k=5).orderBy("rank").collect()]
    assert got == [3, 9]


def test_first_violations_of_rules_without_ids(spark):
    from tablecheck import ColumnRule
    from tablecheck.operators.checks import compile_checks
    from tablecheck.operators.slices import first_violations

    df = spark.createDataFrame([(i, "x" * (i % 3), "y") for i in range(30)], "id INT, a STRING, b STRING")
    rules = [ColumnRule(column=c, length_check=True, data_length=2) for c in ("a", "b")]
    got = first_violations(df, compile_checks(df, rules), "id", k=5).collect()
    assert sorted((r["id"], r["value"]) for r in got) == sorted(
        [(0, ""), (1, "x"), (3, ""), (4, "x"), (6, "")] + [(i, "y") for i in range(5)])


@pytest.mark.parametrize("bound, good", [("1.5", True), ("-1e3", True), (" 7 ", True), (None, True), ("nan", False),
                                         ("10d", False), ("1_0", False), ("", False), ("Infinity", False)])
def test_bounds_have_one_number_grammar(spark, bound, good):
    from tablecheck.operators.lint import lint_constraints
    from tablecheck.rules import CONSTRAINT_SCHEMA, Constraint

    table = spark.createDataFrame([(1, "s", "t", 0, "c", None, "RANGE", None, None, bound, None, True)], CONSTRAINT_SCHEMA)
    inventory = spark.createDataFrame([("t", "c", 0, "long")], "table_name STRING, column_name STRING, position INT, type_name STRING")
    expected = [] if good else ["bad_bound"]
    assert [r["problem"] for r in lint_constraints(table, inventory).collect()] == expected
    assert Constraint(column="c", kind="RANGE", min_value=bound).problems() == expected


def test_profiles_of_a_table_without_rows(spark):
    from tablecheck.operators.profile import approx_column_profile, length_quantiles

    df = spark.createDataFrame([], "a STRING, n INT")
    assert [tuple(r) for r in approx_column_profile(df).collect()] == [("a", 0, 0, 0.0), ("n", 0, 0, 0.0)]
    assert [tuple(r) for r in length_quantiles(df).collect()] == [("a", 0, None, None, None)]
