"""Property tests: random small columns against a plain-Python evaluation."""

from __future__ import annotations

import datetime
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from comparing import SF_TEST
from tablecheck import ColumnRule, check_results
from tablecheck.plans import validation

# Short texts over an alphabet with spaces, a tab, digits and dashes, so that
# blanks, padding, repeats and date-like values all occur.
TEXT = st.one_of(st.none(), st.text(alphabet=" \t0129-:aA", max_size=6))
DATES = st.sampled_from(["2024-02-29", "2023-02-29", " 2024-01-05 ", "2024-01-05 10:00:00",
                         "2024-01-05 24:00:00", "2024-1-5", "", None])


def _trim(v: str) -> str:
    return v.strip(" ")


DATE_TEXT = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?")


def _is_date(v: str) -> bool:
    t = _trim(v)
    if not DATE_TEXT.fullmatch(t) or t[:4] == "0000":
        return False
    try:
        datetime.date.fromisoformat(t[:10])
    except ValueError:
        return False
    return True


def _expected(values, length, low, high):
    missing = sum(v is None or _trim(v) == "" for v in values)
    surplus = len(values) - len(set(values))
    length_bad = sum(v is None or len(_trim(v)) != length for v in values)
    date_bad = sum(v is None or not _is_date(v) for v in values)
    range_bad = sum(v is None or not (low <= len(_trim(v)) <= high) for v in values)
    return {"null": missing, "unique": surplus, "length": length_bad, "date": date_bad, "range": range_bad}


RULE = dict(null_check=True, unique_check=True, length_check=True, date_check=True, range_check=True)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.one_of(TEXT, DATES), max_size=12), length=st.integers(0, 4),
       low=st.integers(0, 3), span=st.integers(0, 3))
def test_check_counts_match_python(spark, values, length, low, span):
    df = spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField("v", T.StringType())]))
    rule = ColumnRule(column="v", data_length=length, min_length=low, max_length=low + span, **RULE)
    got = {r["check_name"]: r["matched_rows"] for r in check_results(df, [rule]).collect()}
    assert got == _expected(values, length, low, low + span)


def test_rule_set_results_same_with_and_without_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "true")
        on = [tuple(r) for r in validation.check_results_claim_intake(spark, SF_TEST).collect()]
        spark.conf.set("spark.sql.ansi.enabled", "false")
        off = [tuple(r) for r in validation.check_results_claim_intake(spark, SF_TEST).collect()]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert on == off
