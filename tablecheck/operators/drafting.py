"""Rules drafted from a table's own data.

One pass reduces the table to a few figures for each column and text length: rows,
distinct values, and rows that break the checks that do not depend on a rule's
settings. Lengths, bounds and switches all follow from those, so nothing is read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.dates import is_valid_date_text
from tablecheck.functions.formats import detected_format
from tablecheck.functions.text import is_missing, trimmed_length
from tablecheck.functions.types import jvm_type_name
from tablecheck.operators.duplicates import value_key_sql


def length_figures(df: DataFrame, file_format: str) -> DataFrame:
    """Per column (``position``) and trimmed length, null for null values: ``rows``, distinct
    ``values``, and rows that are ``missing``, no ``bad_date`` text and of a ``bad_format``.

    Values travel as digests, and repeated ones are combined before the shuffle.
    """
    items = []
    for i, f in enumerate(df.schema.fields):
        c, binary = F.col(f.name), isinstance(f.dataType, T.BinaryType)
        items.append(F.struct(
            F.lit(i).alias("position"),
            F.unhex(F.sha2(F.expr(value_key_sql(f.name, f.dataType)), 256)).alias("value"),
            (F.lit(None).cast("int") if binary else trimmed_length(c)).alias("length"),
            is_missing(c).alias("missing"),
            (~is_valid_date_text(c) if isinstance(f.dataType, T.StringType) else F.lit(True)).alias("bad_date"),
            (detected_format(c) != file_format if binary else F.lit(True)).alias("bad_format")))
    values = df.select(F.inline(F.array(*items))).groupBy("position", "value", "length", "missing", "bad_date", "bad_format").agg(F.count(F.lit(1)).alias("n"))
    return values.groupBy("position", "length").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("values"),
        *[F.sum(F.when(F.col(flag), F.col("n")).otherwise(0)).alias(flag) for flag in ("missing", "bad_date", "bad_format")])


def draft_rules(df: DataFrame, file_format: str = "pdf", tolerated_percent: int = 5, outlier_percent: int = 1) -> DataFrame:
    """One rule per column, with every check on that at most ``tolerated_percent`` of the rows break.

    Columns are those of a rule table, from ``rule_order`` on. For text, ``data_length``
    is the commonest length (the smaller on a tie), and the bounds leave out at most
    ``outlier_percent`` of the values at either end; for other types, and without values,
    all three are 0. The null check is meant to forbid missing values. An empty
    table breaks no check.
    """
    by_column = Window.partitionBy("position")
    valued = F.when(F.col("length").isNotNull(), F.col("rows"))
    figures = length_figures(df, file_format).select(
        "*", F.sum(valued).over(by_column).alias("all"), F.sum(valued).over(by_column.orderBy("length")).alias("up_to"),
        F.max(F.when(F.col("length").isNotNull(), F.struct("rows", (-F.col("length")).alias("shorter")))).over(by_column).alias("common"))

    def least(percent: int) -> Column:
        return F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("length"))).over(by_column)

    figures = figures.select("*", (-F.col("common.shorter")).alias("data_length"), least(outlier_percent).alias("min_length"), least(100 - outlier_percent).alias("max_length"))
    other_length = F.col("length").isNull() | (F.col("length") != F.col("data_length"))
    outside = F.col("length").isNull() | ~F.col("length").between(F.col("min_length"), F.col("max_length"))
    per_column = figures.groupBy("position").agg(
        F.sum("rows").alias("all_rows"), F.sum("values").alias("all_values"), F.sum("missing").alias("missing"), F.sum("bad_date").alias("bad_date"),
        F.sum("bad_format").alias("bad_format"), F.sum(F.when(F.col("length").isNull(), F.col("rows")).otherwise(0)).alias("nulls"),
        F.sum(F.when(other_length, F.col("rows")).otherwise(0)).alias("other_length"), F.sum(F.when(outside, F.col("rows")).otherwise(0)).alias("outside"),
        *[F.first(c).cast("long").alias(c) for c in ("data_length", "max_length", "min_length")])

    kinds = [(i, f.name, jvm_type_name(f.dataType), isinstance(f.dataType, T.StringType), isinstance(f.dataType, T.BooleanType), isinstance(f.dataType, T.BinaryType))
             for i, f in enumerate(df.schema.fields)]
    columns = df.sparkSession.createDataFrame(kinds, "position INT, column_name STRING, data_type STRING, text BOOLEAN, truth BOOLEAN, bytes BOOLEAN")

    def rare(broken: Column) -> Column:
        return F.coalesce(100 * broken <= tolerated_percent * F.col("all_rows"), F.lit(True))

    lengths = [F.when(F.col("text"), F.coalesce(c, F.lit(0))).otherwise(0).cast("long").alias(c) for c in ("data_length", "max_length", "min_length")]
    return columns.join(per_column, "position", "left").select(
        F.col("position").alias("rule_order"), "column_name", "data_type", *lengths,
        rare(F.col("missing")).alias("null_check"), F.lit(True).alias("type_check"),
        (F.col("text") & rare(F.col("other_length"))).alias("length_check"), (F.col("text") & rare(F.col("bad_date"))).alias("date_check"),
        (F.col("truth") & rare(F.col("nulls"))).alias("boolean_check"), (F.col("bytes") & rare(F.col("bad_format"))).alias("file_format_check"),
        (F.col("text") & rare(F.col("outside"))).alias("range_check"), rare(F.col("all_rows") - F.col("all_values")).alias("unique_check"))
