"""Binary-column validation: detect file formats and check them.

The format of each blob is read from its first four bytes with a built-in
``CASE`` expression (see ``tablecheck.functions.formats``), so detection is a
narrow projection and every summary below is one partially aggregated
``groupBy`` over a handful of format labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.formats import KNOWN_FORMATS, detected_format, format_reason


def detect_file_format(df: DataFrame, column: str = "file_blob",
                       output: str = "detected_format") -> DataFrame:
    """Every row plus ``detected_format``: pdf, jpeg, png, zip or unknown."""
    return df.withColumn(output, detected_format(F.col(column)))


def check_file_format(df: DataFrame, column: str = "file_blob", expected: str = "pdf") -> DataFrame:
    """One row: ``column_name, passed, matched_rows, reason``.

    ``matched_rows`` counts blobs whose detected format is not ``expected``;
    null, empty and short blobs are ``unknown`` and so count.
    """
    matched = F.count_if(detected_format(F.col(column)) != F.lit(expected))
    return df.agg(matched.alias("matched_rows")).select(
        F.lit(column).alias("column_name"),
        (F.col("matched_rows") == 0).alias("passed"),
        F.col("matched_rows"),
        F.when(F.col("matched_rows") != 0, F.lit(format_reason(expected))).alias("reason"),
    )


def normalised_declared_type(column: str = "declared_type"):
    """Declared type lower-cased with U+0020 trimmed; null stays null."""
    return F.lower(F.trim(F.col(column)))


def check_declared_formats(df: DataFrame, declared: str = "declared_type",
                           column: str = "file_blob") -> DataFrame:
    """Per declared format (pdf, jpeg, png or zip): do the bytes agree?

    Rows declaring anything else (jpg, docx, null) are left out. Columns:
    expected_format, rows, passed, matched_rows, reason.
    """
    expected = normalised_declared_type(declared)
    counted = (
        df.select(expected.alias("expected_format"), detected_format(F.col(column)).alias("_fmt"))
        .where(F.col("expected_format").isin(*KNOWN_FORMATS))
        .groupBy("expected_format")
        .agg(F.count(F.lit(1)).alias("rows"),
             F.count_if(F.col("_fmt") != F.col("expected_format")).alias("matched_rows"))
    )
    return counted.select(
        "expected_format", "rows",
        (F.col("matched_rows") == 0).alias("passed"),
        "matched_rows",
        F.when(F.col("matched_rows") != 0,
               F.concat(F.lit("Invalid format: not a "), F.upper(F.col("expected_format"))))
        .alias("reason"),
    )


def format_counts(df: DataFrame, column: str = "file_blob") -> DataFrame:
    """Per detected format: ``files`` and ``total_bytes`` (null blobs add 0)."""
    return (
        df.select(detected_format(F.col(column)).alias("detected_format"),
                  F.coalesce(F.length(F.col(column)), F.lit(0)).cast(T.LongType()).alias("_bytes"))
        .groupBy("detected_format")
        .agg(F.count(F.lit(1)).alias("files"), F.sum("_bytes").cast(T.LongType()).alias("total_bytes"))
    )


def declared_vs_detected(df: DataFrame, declared: str = "declared_type",
                         column: str = "file_blob") -> DataFrame:
    """Files per (normalised declared type, detected format) pair."""
    return (
        df.select(normalised_declared_type(declared).alias("declared_type"),
                  detected_format(F.col(column)).alias("detected_format"))
        .groupBy("declared_type", "detected_format")
        .agg(F.count(F.lit(1)).alias("files"))
    )


def blob_size_profile(df: DataFrame, column: str = "file_blob") -> DataFrame:
    """Per detected format: files, null and empty blobs, smallest and largest."""
    size = F.length(F.col(column))
    return (
        df.select(detected_format(F.col(column)).alias("detected_format"), size.alias("_size"))
        .groupBy("detected_format")
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("_size").isNull()).alias("null_blobs"),
            F.count_if(F.col("_size") == 0).alias("empty_blobs"),
            F.min("_size").cast(T.IntegerType()).alias("min_bytes"),
            F.max("_size").cast(T.IntegerType()).alias("max_bytes"),
        )
    )
