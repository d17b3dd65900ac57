"""Edge semantics of the column predicates, one small frame per case."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.dates import date_text_category, is_valid_date_text
from tablecheck.functions.formats import detected_format
from tablecheck.functions.text import boolean_reading, is_missing, trimmed_length, value_shape
from tablecheck.operators.annotate import flag_numeric_range
from tablecheck.operators.checks import (
    invalid_date_predicate,
    length_mismatch_predicate,
    length_out_of_range_predicate,
)


def _values(spark, values, data_type=T.StringType()):
    schema = T.StructType([T.StructField("i", T.IntegerType()), T.StructField("v", data_type)])
    return spark.createDataFrame(list(enumerate(values)), schema)


def _evaluate(spark, values, expr_fn, data_type=T.StringType()):
    df = _values(spark, values, data_type)
    rows = df.select("i", expr_fn(df).alias("r")).orderBy("i").collect()
    return [r["r"] for r in rows]


def test_missing_means_null_or_space_only(spark):
    accepted = ["a", "\t", " ", " a "]
    rejected = [None, "", "   "]
    got = _evaluate(spark, accepted + rejected, lambda df: is_missing(F.col("v")))
    assert got == [False] * len(accepted) + [True] * len(rejected)


def test_exact_length_one(spark):
    accepted = [" a ", "\U0001f600"]
    rejected = [None, "", "\ta\t", "e\u0301"]
    got = _evaluate(spark, accepted + rejected, lambda df: length_mismatch_predicate("v", 1))
    assert got == [False] * len(accepted) + [True] * len(rejected)


def test_length_range_four_to_five(spark):
    accepted = ["9:30", "10:30", " 10:30 "]
    rejected = [None, "930", "10:300"]
    got = _evaluate(spark, accepted + rejected, lambda df: length_out_of_range_predicate("v", 4, 5))
    assert got == [False] * len(accepted) + [True] * len(rejected)


def test_length_counts_digits_and_sign_of_integers(spark):
    got = _evaluate(spark, [-12, 7, None], lambda df: trimmed_length(F.col("v")), T.LongType())
    assert got == [3, 1, None]


DATE_ACCEPTED = ["2024-02-29", " 2024-02-29 ", "2024-01-05 10:00:00", "0001-01-01", "9999-12-31",
                 "1582-10-10", "2024-03-10 02:30:00"]
DATE_REJECTED = [None, "", "2023-02-29", "2024-1-5", "2024-01-05T10:00:00", "2024-01-05 24:00:00",
                 "2024-01-05 23:59:60", "2024-01-05 10:00:00.5", "2024-01-05x", "2024-01-05\n",
                 "0000-01-01", "1500-02-29", "12345-01-01", "٢٠٢٤-01-05"]


def test_date_text_validity(spark):
    got = _evaluate(spark, DATE_ACCEPTED + DATE_REJECTED, lambda df: invalid_date_predicate("v"))
    assert got == [False] * len(DATE_ACCEPTED) + [True] * len(DATE_REJECTED)


def test_date_validity_is_never_null_and_ignores_ansi(spark):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        for ansi in ("true", "false"):
            spark.conf.set("spark.sql.ansi.enabled", ansi)
            got = _evaluate(spark, DATE_REJECTED, lambda df: is_valid_date_text(F.col("v")))
            assert got == [False] * len(DATE_REJECTED)
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_date_categories(spark):
    values = [None, "  ", "2024-01-05", "2024-01-05 10:00:00", "2024-01-05T10:00:00"]
    got = _evaluate(spark, values, lambda df: date_text_category(F.col("v")))
    assert got == ["null", "blank", "date", "datetime", "invalid"]


def test_dates_render_as_iso_text(spark):
    import datetime

    got = _evaluate(spark, [datetime.date(2024, 2, 29), None],
                    lambda df: invalid_date_predicate("v"), T.DateType())
    assert got == [False, True]


def test_boolean_text_reading(spark):
    accepted = ["true", "T", "yes", "1", "0", "N", " true "]
    rejected = [None, "", "on", "2"]
    got = _evaluate(spark, accepted + rejected, lambda df: boolean_reading(F.col("v")).isNotNull())
    assert got == [True] * len(accepted) + [False] * len(rejected)


def test_plain_number_range_on_text(spark):
    accepted = ["1", "100", "1.5", "007"]
    rejected = [None, "", "0", "-5", "+5", ".5", "5.", "1e1", " 5", "5\n", "NaN"]
    got = _evaluate(spark, accepted + rejected, lambda df: flag_numeric_range(df, "v", 1, 100))
    assert got == [True] * len(accepted) + [False] * len(rejected)


def test_numeric_range_on_doubles_fails_nan_and_infinity(spark):
    values = [1e7, 50.0, math.nan, math.inf, None]
    got = _evaluate(spark, values, lambda df: flag_numeric_range(df, "v", 1, 1e8), T.DoubleType())
    assert got == [True, True, False, False, False]


def test_numeric_range_open_bounds(spark):
    got = _evaluate(spark, ["-3", "5", "abc"], lambda df: flag_numeric_range(df, "v", None, 4))
    assert got == [True, False, False]


def test_file_format_signatures(spark):
    blobs = [b"%PDF-1.4", b"\xff\xd8\xff\xe0", b"\x89PNG\r\n\x1a\n", b"PK\x03\x04rest", b"random",
             b"\xff\xd8\xff", b"", None, b"\xef\xbb\xbf%PDF", b"%pdf-1.4"]
    got = _evaluate(spark, blobs, lambda df: detected_format(F.col("v")), T.BinaryType())
    assert got == ["pdf", "jpeg", "png", "zip", "unknown", "unknown", "unknown", "unknown", "unknown", "unknown"]


def test_value_shape_keeps_non_ascii_and_spaces(spark):
    got = _evaluate(spark, ["CLM-0001", "m12 ", "É9", None], lambda df: value_shape(F.col("v")))
    assert got == ["AAA-9999", "a99 ", "É9", None]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_predicates_same_under_ansi_modes(spark, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        got = _evaluate(spark, ["1", "1e1", "x", None], lambda df: flag_numeric_range(df, "v", 0, 10))
        assert got == [True, False, False, False]
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
