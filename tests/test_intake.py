"""Drafted rules, hidden duplicates, shape drift and versions on tables whose answers are known."""

from __future__ import annotations

import datetime
import os
import unicodedata
from collections import Counter, defaultdict

import pytest

from comparing import DATA_DIR, SF_TEST
from tablecheck import ColumnRule, check_results
from tablecheck.operators.drafting import draft_rules
from tablecheck.operators.drift import shape_drift, type_consistency
from tablecheck.operators.duplicates import hidden_duplicates
from tablecheck.operators.versions import failed_versions, newest_versions
from tablecheck.plans import intake, profiling
from tablecheck.rules import load_rule_sets
from pyspark.sql import functions as F


def compared(value):
    spaced = "".join(" " if c in "\t\n\v\f\r\x85" or unicodedata.category(c) in ("Zs", "Zl", "Zp") else c for c in value)
    spaced = " ".join(part for part in spaced.split(" ") if part)
    return unicodedata.normalize("NFD", unicodedata.normalize("NFD", spaced).casefold())


def brute_force_twins(values):
    groups = defaultdict(Counter)
    for value in values:
        if value is not None and compared(value):
            groups[compared(value)][value] += 1
    return sorted((v, n, min(g)) for g in groups.values() if len(g) > 1 for v, n in g.items())


def test_values_that_differ_in_case_spacing_or_accents(spark):
    values = ["é", "e\u0301", "É ", "\u00a0é", "Straße", "STRASSE", "strasse", "x\u001fy", "x y", "x\u2003 Y", "once", "twice", "twice", None, None, "", " ", "\u3000",
              "ς", "Σ", "\u1fb3", "\u0391\u0399", "İ", "i\u0307", "ﬁ", "fi", "a\u0323\u0307", "a\u0307\u0323"]
    df = spark.createDataFrame([(v,) for v in values], "city string")
    got = hidden_duplicates(df, ["city"]).collect()
    assert sorted((r.value, r.rows, r.first_value) for r in got) == brute_force_twins(values)
    assert len(got) > 15


@pytest.mark.parametrize("folder", [SF_TEST, os.path.join(DATA_DIR, "odd")])
def test_hidden_duplicates_of_all_unique_columns(spark, folder):
    got = defaultdict(list)
    for r in profiling.hidden_duplicates_unique_rules(spark, folder).collect():
        got[r.target_table, r.column_name].append((r.value, r.rows, r.first_value))
    assert ("city_slot", "city") in got
    for rule in spark.read.parquet(f"{folder}/column_rule.parquet").where("unique_check").collect():
        table = spark.read.parquet(f"{folder}/{rule.target_table}.parquet")
        for name, kind in table.dtypes:
            if name.lower() == rule.column_name.lower() and kind == "string":
                assert sorted(got[rule.target_table, name]) == brute_force_twins(r[0] for r in table.select(name).collect())


@pytest.mark.parametrize("folder", [SF_TEST, os.path.join(DATA_DIR, "odd")])
def test_drafted_switches_follow_the_checks_under_the_drafted_rule(spark, folder, tmp_path):
    drafted = {(r.target_table, r.column_name): r for r in intake.draft_column_rules(spark, folder, str(tmp_path / "rules")).collect()}
    sets = load_rule_sets(spark.read.parquet(str(tmp_path / "rules" / "column_rule.parquet")))
    for table in profiling.RAW_TABLES:
        df = spark.read.parquet(f"{folder}/{table}.parquet")
        rows = df.count()
        every = []
        for i, (name, kind) in enumerate(df.dtypes):
            r = drafted[table, name]
            lengths = Counter(x[0] for x in df.select(F.length(F.trim(F.col(name)))).where(f"{name} is not null").collect()) if kind == "string" else Counter()
            total, in_order = lengths.total(), sorted(lengths.elements())
            expected = (min(n for n in lengths if lengths[n] == max(lengths.values())), in_order[-(-total // 100) - 1], in_order[-(-99 * total // 100) - 1]) if total else (0, 0, 0)
            assert (r.rule_order, r.data_length, r.min_length, r.max_length, r.type_check) == (i, *expected, True), name
            every.append(ColumnRule(column=name, rule_order=i, data_type=r.data_type, data_length=r.data_length, min_length=r.min_length, max_length=r.max_length,
                                    null_check=True, unique_check=True, length_check=kind == "string", date_check=kind == "string", range_check=kind == "string",
                                    boolean_check=kind == "boolean", file_format_check=kind == "binary"))
        rare = {(c.column_name, f"{c.check_name}_check") for c in check_results(df, every, missing="forbid", file_format="pdf").collect() if 20 * c.matched_rows <= rows}
        switches = [f"{c}_check" for c in ("null", "unique", "length", "date", "boolean", "range", "file_format")]
        assert {(name, s) for (t, name), r in drafted.items() if t == table for s in switches if r[s]} == rare
        written = sets[f"draft_{table}"]
        assert written.target_table == table and [r.column for r in written.rules] == df.columns


def test_rules_of_an_empty_table(spark):
    rule, = draft_rules(spark.createDataFrame([], "a string")).collect()
    assert (rule.data_length, rule.min_length, rule.max_length, rule.null_check, rule.unique_check, rule.boolean_check) == (0, 0, 0, True, True, False)


def test_distance_between_deliveries(spark):
    rows = [(3, "AB1"), (1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None), (4, None), (4, "A1"), (4, "xx"), (4, "z")]
    got = shape_drift(spark.createDataFrame(rows, "load int, c string"), ["c"], "load").orderBy("load").collect()
    # Earlier shares of load 4: a 4/6, AA9 1/6, null 1/6; its own: null, A9, aa and a with 1/4 each.
    assert [(r.rows, r.new_shape_rows) for r in got] == [(2, 2), (2, 0), (2, 2), (4, 2)]
    assert [r.distance for r in got][:3] == [None, 0.0, 1.0]
    assert got[3].distance == pytest.approx((4 / 6 - 1 / 4 + 1 / 6 + 1 / 4 - 1 / 6 + 1 / 4 + 1 / 4) / 2)


def test_columns_that_tables_store_differently(spark):
    tables = {
        "one": spark.createDataFrame([("A1", "x", 1, None), ("A1", "x", 2, None), ("b", "y", 3, None)], "Code string, same string, n int, gap string"),
        "two": spark.createDataFrame([("Z9", "q", 1, "g"), (None, None, 7, None)], "code string, same string, n long, gap string"),
        "three": spark.createDataFrame([("C3", True)], "code string, alone boolean"),
    }
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in type_consistency(tables).collect()}
    assert got == {
        ("one", "Code"): ("string", False, True, 2, 1, 1), ("two", "code"): ("string", False, True, 1, 0, 0), ("three", "code"): ("string", False, True, 1, 0, 0),
        ("one", "n"): ("integer", True, False, 1, 0, 0), ("two", "n"): ("long", True, False, 1, 0, 0),
        ("one", "gap"): ("string", False, True, 0, 0, 0), ("two", "gap"): ("string", False, True, 1, 1, 1),
    }
    assert type_consistency({"three": tables["three"]}).collect() == []


def day(n):
    return datetime.datetime(2024, 1, n)


def test_versions_of_records(spark):
    rows = [(1, "c-1", day(1), ["x"]), (2, " C-1", day(3), []), (2, " C-1", day(3), []), (3, "C-1 ", day(2), ["y"]), (4, None, day(1), ["z"]), (5, " ", day(1), []),
            (6, "d", day(2), []), (7, "D", day(2), ["w"]), (8, "e", day(5), [])]
    df = spark.createDataFrame(rows, "id long, no string, ts timestamp, failures array<string>")
    assert sorted((r.id, r.versions) for r in newest_versions(df, "no", "id", "ts").collect()) == [(2, 3), (4, 1), (5, 1), (7, 2), (8, 1)]
    got = failed_versions(df, F.col("failures"), "no", "id", "ts").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(3, "C-1", 3, day(1), False, day(3), ["y"]), (4, None, 1, day(1), True, None, ["z"]), (7, "D", 2, day(2), True, None, ["w"])]


def test_late_and_repeated_deliveries_change_nothing(spark, tmp_path):
    claims = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    again = claims.where("claim_id % 5 = 0").withColumn("load_date", F.date_add("load_date", 40))
    claims.union(again).repartition(3).write.parquet(str(tmp_path / "claim.parquet"))
    spark.read.parquet(f"{SF_TEST}/column_rule.parquet").write.parquet(str(tmp_path / "column_rule.parquet"))
    for job in (intake.current_claims, intake.quarantine_backlog):
        assert sorted(map(repr, job(spark, str(tmp_path)).collect())) == sorted(map(repr, job(spark, SF_TEST).collect()))


def test_current_claims_are_written_with_their_other_columns(spark, tmp_path):
    intake.current_claims(spark, SF_TEST, str(tmp_path / "out"))
    written = spark.read.parquet(str(tmp_path / "out" / "current_claim.parquet"))
    stored = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    assert set(stored.columns) < set(written.columns)
    kept = [c for c in stored.columns if c not in ("claim_no", "service_date", "billed_amount", "approved")]
    assert written.select(kept).exceptAll(stored.select(kept)).isEmpty()
