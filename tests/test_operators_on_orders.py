"""Each operator on a view derived from the shared orders table.

The view turns orders into columns with nulls, blanks, padded and impossible
dates, Boolean text, number text and blobs with known signatures; the expected
counts follow from its construction over the sf0.01 orders.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from comparing import SF_TEST
from tablecheck import ColumnRule, Constraint, annotate_constraints, check_results, has_violation
from tablecheck.functions.text import is_missing
from tablecheck.operators.files import check_file_format, detect_file_format
from tablecheck.rules import MISSING_FORBID

# Derived rows: each column cycles through edge cases by order key.
DIRTY_ORDERS = """
SELECT o_orderkey AS id,
  CASE o_orderkey % 10 WHEN 0 THEN NULL WHEN 1 THEN '' WHEN 2 THEN '   '
       ELSE o_orderpriority END AS note,
  CASE WHEN o_orderkey >= 1 THEN o_orderkey END AS key_one_null,
  CASE WHEN o_orderkey >= 2 THEN o_orderkey END AS key_two_nulls,
  CASE o_orderkey % 6 WHEN 0 THEN NULL WHEN 1 THEN '2023-02-29' WHEN 2 THEN '2024-1-5'
       WHEN 3 THEN replace(CAST(o_orderdate AS STRING), ' ', 'T')
       WHEN 4 THEN CAST(o_orderdate AS STRING)
       ELSE ' ' || left(CAST(o_orderdate AS STRING), 10) END AS date_text,
  o_orderstatus = 'F' AS bool_clean,
  CASE WHEN o_orderkey % 50 <> 0 THEN o_orderstatus = 'F' END AS bool_nullable,
  CASE o_orderkey % 7 WHEN 0 THEN 'true' WHEN 1 THEN 'N' WHEN 2 THEN ' yes ' WHEN 3 THEN '0'
       WHEN 4 THEN 'on' WHEN 5 THEN '' END AS bool_text,
  CASE o_orderkey % 11 WHEN 0 THEN NULL WHEN 1 THEN '1e1' WHEN 2 THEN ' 5' WHEN 3 THEN '1.5'
       ELSE CAST(o_orderkey % 130 - 10 AS STRING) END AS num_text,
  unhex(CASE o_orderkey % 8 WHEN 0 THEN '255044462D312E34' WHEN 1 THEN 'FFD8FFE0'
       WHEN 2 THEN '89504E470D0A1A0A' WHEN 3 THEN '504B0304' WHEN 4 THEN '72616E646F6D'
       WHEN 5 THEN 'FFD8FF' WHEN 6 THEN '' END) AS file_blob
FROM orders
"""


@pytest.fixture(scope="module")
def dirty(spark):
    spark.read.parquet(f"{SF_TEST}/orders.parquet").createOrReplaceTempView("orders")
    return spark.sql(DIRTY_ORDERS)


def _one(df, rule, **kw):
    row = check_results(df, [rule], **kw).first()
    return row["passed"], row["matched_rows"]


def test_missing_values_both_polarities(dirty):
    assert _one(dirty, ColumnRule(column="note", null_check=True)) == (True, 4500)
    assert _one(dirty, ColumnRule(column="note", null_check=True), missing=MISSING_FORBID) == (False, 4500)
    assert _one(dirty, ColumnRule(column="id", null_check=True)) == (False, 0)


def test_uniqueness_with_nulls(spark, dirty):
    assert _one(dirty, ColumnRule(column="key_one_null", unique_check=True)) == (True, 0)
    assert _one(dirty, ColumnRule(column="key_two_nulls", unique_check=True)) == (False, 1)
    documents = spark.read.parquet(f"{SF_TEST}/documents.parquet")
    assert _one(documents, ColumnRule(column="text", unique_check=True)) == (False, 73)


def test_lengths(spark):
    documents = spark.read.parquet(f"{SF_TEST}/documents.parquet")
    assert _one(documents, ColumnRule(column="lang", length_check=True, data_length=2)) == (True, 0)
    assert _one(documents, ColumnRule(column="source", length_check=True, data_length=4)) == (False, 500)
    assert _one(documents, ColumnRule(column="source", range_check=True, min_length=4, max_length=5)) == (True, 0)
    events = spark.read.parquet(f"{SF_TEST}/events.parquet")
    assert _one(events, ColumnRule(column="event_type", range_check=True, min_length=4, max_length=5)) == (False, 3998)


def test_dates(spark, dirty):
    assert _one(dirty, ColumnRule(column="date_text", date_check=True)) == (False, 10000)
    orders = spark.read.parquet(f"{SF_TEST}/orders.parquet")
    assert _one(orders, ColumnRule(column="o_orderdate", date_check=True)) == (True, 0)
    events = spark.read.parquet(f"{SF_TEST}/events.parquet")
    assert _one(events, ColumnRule(column="ts", date_check=True)) == (False, 10000)


def test_booleans(dirty):
    assert _one(dirty, ColumnRule(column="bool_clean", boolean_check=True)) == (True, 0)
    assert _one(dirty, ColumnRule(column="bool_nullable", boolean_check=True)) == (False, 300)
    assert _one(dirty, ColumnRule(column="bool_text", boolean_check=True)) == (False, None)


def test_has_violation(dirty):
    assert has_violation(dirty, is_missing("note")).first()["has_violation"] is True
    assert has_violation(dirty, is_missing("id")).first()["has_violation"] is False


def test_file_formats(dirty):
    counts = {r["detected_format"]: r["count"] for r in
              detect_file_format(dirty).groupBy("detected_format").count().collect()}
    assert counts == {"pdf": 1875, "jpeg": 1875, "png": 1875, "zip": 1875, "unknown": 7500}
    row = check_file_format(dirty, "file_blob", "pdf").first()
    assert (row["passed"], row["matched_rows"]) == (False, 13125)
    pdf_rows = dirty.where(F.col("id") % 8 == 0)
    assert check_file_format(pdf_rows, "file_blob", "pdf").first()["matched_rows"] == 0


# Flags that hold a column name on a pass; the others are Booleans.
NAME_FLAGS = {"note_is_string", "note_is_long", "note_NOTNULL", "bool_text_BOOLEAN",
              "key_one_null_UNIQUE", "key_two_nulls_UNIQUE"}


def test_flags(dirty):
    out = annotate_constraints(dirty, [
        Constraint(column="note", kind="DATATYPE", data_type="STRING", alias="note_is_string"),
        Constraint(column="note", kind="DATATYPE", data_type="LONG", alias="note_is_long"),
        Constraint(column="note", kind="NOTNULL"),
        Constraint(column="bool_text", kind="BOOLEAN"),
        Constraint(column="key_one_null", kind="UNIQUE"),
        Constraint(column="key_two_nulls", kind="UNIQUE"),
        Constraint(column="num_text", kind="RANGE", min_value="1", max_value="100"),
        *[Constraint(column="note", kind="LENGTH", operator=op, value="8", alias=f"note_len_{i}")
          for i, op in enumerate(["=", "!=", ">", "<", ">=", "<="])],
    ])
    assert out.count() == 15000
    got = out.agg(*[F.count_if(F.col(c).isNotNull() if c in NAME_FLAGS else F.col(c)).alias(c)
                    for c in out.columns[len(dirty.columns):]]).first().asDict()
    assert got == {
        "note_is_string": 15000, "note_is_long": 0, "note_NOTNULL": 13500, "bool_text_BOOLEAN": 8572,
        "key_one_null_UNIQUE": 15000, "key_two_nulls_UNIQUE": 0, "num_text_RANGE": 8706,
        "note_len_0": 4149, "note_len_1": 9351, "note_len_2": 2132, "note_len_3": 7219,
        "note_len_4": 6281, "note_len_5": 11368,
    }
