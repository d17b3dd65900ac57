"""Published history, repairs, masking, change log and references between tables, against plain Python."""

from __future__ import annotations

import datetime
import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from comparing import DATA_DIR, SF_TEST
from tablecheck.operators.history import add_load, published_versions, read_history
from tablecheck.operators.integrity import reference_candidates
from tablecheck.operators.masking import masked_number
from tablecheck.operators.repair import clock_without_seconds, five_digit_code, plain_date
from tablecheck.operators.versions import version_changes
from tablecheck.plans import intake, profiling, validation
from pyspark.sql import functions as F

FOLDERS = [SF_TEST, os.path.join(DATA_DIR, "odd")]
COLUMNS = {"number": "no", "version": "id", "received": "ts", "loaded": "day"}


def day(n):
    return datetime.date(2024, 1, n)


def test_history_of_loads_added_one_by_one(spark, tmp_path):
    rows = [(1, "a", 1, day(1)), (2, "A ", 5, day(2)), (3, "a", 3, day(3)), (4, "a", 7, day(4)), (5, "a", 6, day(4)), (1, "a", 1, day(4)),
            (6, None, 1, day(1)), (7, " ", 2, day(3)), (8, "b", 2, day(3)), (9, "b", 2, day(3)), (9, "b", 2, day(3))]
    df = spark.createDataFrame(rows, "id long, no string, ts long, day date")
    expected = {(1, day(1), day(2)), (2, day(2), day(4)), (4, day(4), None), (6, day(1), None), (7, day(3), None), (9, day(3), None)}
    whole, grown = str(tmp_path / "whole"), str(tmp_path / "grown")
    published_versions(df, **COLUMNS).write.parquet(whole)
    published_versions(df.where(F.col("day") == day(1)), **COLUMNS).write.parquet(grown)
    for n in (2, 3, 3, 4, 2, 4):
        add_load(spark, df.where(F.col("day") == day(n)), grown, **COLUMNS)
    for path in (whole, grown):
        got = read_history(spark, path, "no", "id").collect()
        assert len(got) == len(expected) and {(r.id, r.valid_from, r.valid_to) for r in got} == expected
    with pytest.raises(ValueError, match="in the order of their days"):
        add_load(spark, spark.createDataFrame([(10, "c", 1, day(2))], df.schema), grown, **COLUMNS)


def test_changes_between_versions(spark):
    rows = [(1, "a", 1, "x", None), (3, "A", 9 * 10**5, "X", 1), (2, "a", 9 * 10**5, "x", 1), (2, "a", 9 * 10**5, "x", 1), (4, None, 1, "p", 1), (5, None, 2, "q", 1), (6, "a", 10**6, "", None)]
    df = spark.createDataFrame(rows, "id long, no string, s long, t string, n int").withColumn("s", F.timestamp_seconds("s"))
    got = sorted(map(tuple, version_changes(df, "no", "id", "s").collect()))
    assert got == [(2, "n", 1, None, "1"), (3, "no", 2, "a", "A"), (3, "t", 2, "x", "X"), (6, "n", 3, "1", None), (6, "no", 3, "A", "a"), (6, "t", 3, "X", "")]


def test_repairs_of_single_texts(spark):
    dates = {"2024-1-5": "2024-01-05", " 5/1/2024\n": "2024-01-05", "05/01/2024 10:11:12.5": "2024-01-05 10:11:12", "2024-01-05T23:59:59": "2024-01-05 23:59:59",
             "2024-02-30": None, "31/2/2024": None, "0000-01-01": None, "2024-01-05T24:00:00": None, "2024-01-05x": None, "24-01-05": None, "1/13/2024": None, "": None, None: None,
             "2024-01-05 1:02:03": None, "٢٠٢٤-01-05": None, "2024-01-05 10:11:12.": None}
    times = {"1:02:03": "1:02", " 11:02:03 ": "11:02", "1:02": None, "1:2:03": None, "": None, None: None}
    codes = {"1234": "01234", "12345-6789": "12345", "　1234": "01234", "123": None, "12345": None, "12345-678": None, None: None}
    for repair, cases in ((plain_date, dates), (clock_without_seconds, times), (five_digit_code, codes)):
        df = spark.createDataFrame([(c,) for c in cases], "c string")
        assert {r.c: r.new for r in df.select("c", repair("c").alias("new")).collect()} == cases


@pytest.mark.parametrize("folder", FOLDERS)
def test_repaired_claims_are_checked_again(spark, folder, tmp_path):
    got = intake.repair_quarantined_claims(spark, folder, str(tmp_path / "out"))
    before = Counter((r.claim_id, tuple(r.failed_checks)) for r in validation.quarantine_claims(spark, folder).collect())
    assert Counter(r.claim_id for r in got.collect()) == Counter(claim for claim, _ in before.elements())
    written = spark.read.parquet(str(tmp_path / "out" / "repaired_claim.parquet")).withColumn("released", F.col("released").cast("boolean"))
    claims, checks = validation.claim_row_checks(spark, folder, include_null=False)
    assert written.where("released").count() > 0 and written.where("released != (size(failed_checks) = 0)").isEmpty()
    restored = written.withColumns({c: F.coalesce(F.col("stored_text")[c], F.col(c)) for c in ("service_date", "admit_time", "zip_code")})
    failed = intake.failed_checks_column(checks)
    assert Counter((r.claim_id, tuple(r.f)) for r in restored.select("claim_id", failed.alias("f")).collect()) == before
    assert restored.select(claims.columns).exceptAll(claims).isEmpty()
    assert written.where("not (map_keys(stored_text) <=> repaired)").isEmpty()


def test_masked_numbers_are_a_permutation():
    # Secrets made up for the test.
    for size in (1, 2, 3):
        every = [str(n).zfill(size) for n in range(10**size)]
        assert sorted(masked_number(v, b"one") for v in every) == every
    some = [f"clm-{n:09d} é٣" for n in range(0, 10**9, 10**6 + 7)]
    masked = [masked_number(v, b"one") for v in some]
    assert len(set(masked)) == len(some) and all(re.fullmatch("clm-[0-9]{9} é٣", v) for v in masked)
    assert sum(a == b for a, b in zip(some, masked)) <= len(some) // 100
    assert masked == [masked_number(v, b"one") for v in some] != [masked_number(v, b"two") for v in some]
    long = "7" * 12_345
    assert re.fullmatch("[0-9]{12345}", masked_number(long, b"one")) and masked_number("", b"one") == ""


@pytest.mark.parametrize("folder", FOLDERS)
def test_masked_copy_has_the_same_faults(spark, folder, tmp_path):
    out = str(tmp_path / "out")
    masked = intake.masked_claims(spark, folder, "made up for the test", out)
    spark.read.parquet(f"{folder}/column_rule.parquet").write.parquet(f"{out}/column_rule.parquet")
    assert validation.check_results_claim_intake(spark, out).collect() == validation.check_results_claim_intake(spark, folder).collect()
    claims = spark.read.parquet(f"{folder}/claim.parquet")
    notes = Counter(None if r.notes is None else "".join("x" if unicodedata.category(c)[0] in "LN" else c for c in r.notes) for r in claims.collect())
    assert Counter(r.notes for r in masked.collect()) == notes
    kept = [c for c in claims.columns if c not in ("claim_no", "member_id", "notes")]
    copy = spark.read.parquet(f"{out}/claim.parquet")
    assert copy.select(kept).exceptAll(claims.select(kept)).isEmpty() and copy.count() == claims.count()
    joined = [spark.read.parquet(f"{f}/claim.parquet").join(spark.read.parquet(f"{f}/address.parquet"), "member_id").select("claim_id", "address_id") for f in (folder, out)]
    assert joined[0].exceptAll(joined[1]).isEmpty() and joined[1].exceptAll(joined[0]).isEmpty()


def brute_force_references(tables):
    held = {}
    for name, df in tables.items():
        rows = [tuple(r) for r in df.collect()]
        for i, (column, kind) in enumerate(df.dtypes):
            values = defaultdict(list)
            for row in rows if kind in ("string", "bigint", "int") else []:
                if row[i] is not None and str(row[i]).strip(" "):
                    values[str(row[i])].append(row)
            held[name, column] = values
    unique = {at: all(len({repr(r) for r in rows}) == 1 for rows in values.values()) for at, values in held.items()}
    return sorted(
        (*a, *b, len(own), len(own.keys() & other.keys()), sum(len(rows) for v, rows in own.items() if v not in other), unique[b])
        for a, own in held.items() for b, other in held.items() if a[0] != b[0] and own.keys() & other.keys())


def test_references_between_small_tables(spark):
    long = "long " * 30
    one = spark.createDataFrame([(1, "a", long), (1, "a", long), (2, " ", "2"), (3, None, "A")], "k long, t string, u string")
    two = spark.createDataFrame([(1, long), (2, "a"), (2, "b"), (None, "")], "k int, v string")
    assert sorted(map(tuple, reference_candidates({"one": one, "two": two}).collect())) == brute_force_references({"one": one, "two": two})


def test_references_are_counted_without_sorting_all_values(spark, capsys):
    one = spark.createDataFrame([(1, "a"), (2, "b")], "k long, t string")
    reference_candidates({"one": one, "two": one}).explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_references_between_raw_tables(spark, folder):
    tables = {name: spark.read.parquet(f"{folder}/{name}.parquet") for name in profiling.RAW_TABLES}
    got = sorted(map(tuple, profiling.foreign_key_candidates(spark, folder).collect()))
    assert got == brute_force_references(tables)
    assert ("attachment", "claim_id", "claim", "claim_id") in {r[:4] for r in got}
