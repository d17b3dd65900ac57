"""Column profiling: the numbers one needs to write or tune rules.

Each profile is one pass over the table:

* per-column figures (nulls, blanks, lengths, distinct counts) are one global
  aggregate, unpivoted with ``inline``;
* per-value figures (length histograms, value shapes, top values, category
  breakdowns) turn each row into one ``(column_name, key)`` item per profiled
  column with ``inline`` and count them in one ``groupBy``; the partial
  aggregate collapses repeated keys on the map side, so a hot value costs
  one row per task in the shuffle.

Text figures use the U+0020-trimmed string rendering and code-point lengths,
as the checks do.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.dates import date_text_category
from tablecheck.functions.text import (
    boolean_reading,
    is_blank,
    is_missing,
    is_plain_number,
    rendered,
    trimmed_length,
    value_shape,
)
from tablecheck.functions.types import jvm_type_name
from tablecheck.operators.duplicates import distinct_counts

# Sketch size of the approximate distinct count: 2^16 buckets, a relative
# standard error near 0.4%, exact while a column holds few distinct values.
HLL_LG_CONFIG_K = 16

# Groups in which the sketches of all scan tasks are merged before the last merge.
SKETCH_GROUPS = 512


def text_columns(df: DataFrame) -> list[str]:
    """Names of the table's string columns, in order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _unpivot(df: DataFrame, items: Sequence[Column], keep: Sequence[str] = ()) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*items)))


def schema_inventory(spark, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table and stored column: position and JVM type name."""
    rows = [
        (name, f.name, i, jvm_type_name(f.dataType))
        for name, df in tables.items()
        for i, f in enumerate(df.schema.fields)
    ]
    return spark.createDataFrame(rows, "table_name STRING, column_name STRING, position INT, type_name STRING")


def missing_counts(df: DataFrame, table_name: str) -> DataFrame:
    """Per non-binary column: rows, nulls and blanks (U+0020-trimmed empty)."""
    cols = [f.name for f in df.schema.fields if not isinstance(f.dataType, T.BinaryType)]
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.count_if(is_blank(c)).alias(f"_b{i}")]
    items = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                 F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"), F.col(f"_b{i}").alias("blanks"))
        for i, c in enumerate(cols)
    ]
    return _unpivot(df.agg(*aggs), items)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, rows, nulls, missing, exact distinct non-null values,
    and the trimmed length range of non-null values."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.count_if(is_missing(c)).alias(f"_m{i}"),
            F.min(trimmed_length(c)).alias(f"_lo{i}"),
            F.max(trimmed_length(c)).alias(f"_hi{i}"),
        ]
    items = [
        F.struct(
            F.lit(i).alias("set_index"),
            F.lit(f.name).alias("column_name"), F.lit(jvm_type_name(f.dataType)).alias("type_name"),
            F.col("_rows").alias("rows"), F.col(f"_n{i}").alias("nulls"), F.col(f"_m{i}").alias("missing"),
            F.col(f"_lo{i}").cast(T.IntegerType()).alias("min_length"),
            F.col(f"_hi{i}").cast(T.IntegerType()).alias("max_length"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    figures = _unpivot(df.agg(*aggs), items)
    # Distinct counts come from a second, narrow pass: one (column, value)
    # item per cell, counted by two partial aggregations. Both sides hold one
    # row per column, so the join is a broadcast of a schema-sized table.
    distinct = distinct_counts(df, [(f.name,) for f in df.schema.fields], skip_nulls=True)
    return (figures.join(F.broadcast(distinct), "set_index", "left")
            .select("column_name", "type_name", "rows", "nulls", "missing",
                    F.coalesce(F.col("distinct"), F.lit(0)).alias("distinct_values"),
                    "min_length", "max_length"))


def _sketch_input(c: Column, data_type: T.DataType) -> Column:
    """An injective image of the value in a type the HLL sketch accepts."""
    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast(T.LongType())
    # The sketch skips empty strings and arrays, so every value gets a
    # one-character prefix: still injective, and "" becomes countable.
    if isinstance(data_type, T.StringType):
        return F.concat(F.lit("v"), c)
    if isinstance(data_type, T.BinaryType):
        return F.concat(F.lit(bytearray(b"v")), c)
    if isinstance(data_type, T.DateType):
        return F.unix_date(c).cast(T.LongType())
    if isinstance(data_type, T.TimestampType):
        return F.unix_micros(c)
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        # -0.0 and 0.0 are one value, as in an exact distinct count.
        return F.concat(F.lit("v"), F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c).cast(T.StringType()))
    return F.concat(F.lit("v"), c.cast(T.StringType()))


def approx_column_profile(df: DataFrame, lg_config_k: int = HLL_LG_CONFIG_K) -> DataFrame:
    """Per column: exact rows and nulls, estimated distinct non-null values.

    The estimate comes from a mergeable HyperLogLog sketch per column; tasks
    build partial sketches and only sketches travel, so the cost is one scan
    with no shuffle of values. Sketches are merged in ``SKETCH_GROUPS`` groups
    first, so the last task gets a bounded number of them.
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    merged = [F.coalesce(F.sum("_rows"), F.lit(0)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        c = F.col(f.name)
        aggs += [
            F.count_if(c.isNull()).alias(f"_n{i}"),
            F.hll_sketch_agg(_sketch_input(c, f.dataType), lg_config_k).alias(f"_s{i}"),
        ]
        merged += [
            F.coalesce(F.sum(f"_n{i}"), F.lit(0)).alias(f"_n{i}"),
            F.hll_sketch_estimate(F.hll_union_agg(f"_s{i}")).alias(f"_d{i}"),
        ]
    group = F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("_group")
    figures = df.select("*", group).groupBy("_group").agg(*aggs).agg(*merged)
    items = [
        F.struct(F.lit(f.name).alias("column_name"), F.col("_rows").alias("rows"),
                 F.col(f"_n{i}").alias("nulls"), F.col(f"_d{i}").cast(T.DoubleType()).alias("approx_distinct"))
        for i, f in enumerate(df.schema.fields)
    ]
    return _unpivot(figures, items)


def length_quantiles(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per text column: non-null values and p50, p90, p99 of trimmed length.

    A quantile is the smallest length that at least its share of the values do
    not exceed. It is read off the length histogram, which has few rows however
    many values there are. A column without values has null quantiles.
    """
    cols = list(columns) if columns is not None else text_columns(df)
    lengths = length_histogram(df, cols).where(F.col("value_length").isNotNull())
    by_column = Window.partitionBy("column_name")
    placed = lengths.select("column_name", "value_length", F.sum("rows").over(by_column).alias("_all"),
                            F.sum("rows").over(by_column.orderBy("value_length")).alias("_up_to"))
    quantiles = placed.groupBy("column_name").agg(F.max("_all").alias("values"), *[
        F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col("value_length"))).alias(f"p{percent}")
        for percent in (50, 90, 99)
    ])
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name STRING")
    return (names.join(F.broadcast(quantiles), "column_name", "left")
            .select("column_name", F.coalesce("values", F.lit(0)).alias("values"), "p50", "p90", "p99"))


def _per_column_items(df: DataFrame, columns: Sequence[str], key: str, make_key) -> DataFrame:
    items = [F.struct(F.lit(c).alias("column_name"), make_key(F.col(c)).alias(key)) for c in columns]
    return df.select(F.inline(F.array(*items)))


def length_histogram(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows per text column and trimmed length; nulls form a null bucket."""
    cols = list(columns) if columns is not None else text_columns(df)
    items = _per_column_items(df, cols, "value_length", lambda c: trimmed_length(c).cast(T.IntegerType()))
    return items.groupBy("column_name", "value_length").agg(F.count(F.lit(1)).alias("rows"))


def value_shape_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column and character shape (digits 9, letters A / a)."""
    items = _per_column_items(df, columns, "shape", value_shape)
    return items.groupBy("column_name", "shape").agg(F.count(F.lit(1)).alias("rows"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows per column and raw value as text (null is one value)."""
    items = _per_column_items(df, columns, "value", rendered)
    return items.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))


def top_values(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """The ``k`` most frequent raw values per column.

    Ties go to the smaller value in code-point order, null first. The rank
    filter is pushed below the shuffle by Spark's window group limit, so each
    task forwards at most ``k`` values per column.
    """
    w = Window.partitionBy("column_name").orderBy(F.col("rows").desc(), F.col("value").asc_nulls_first())
    return (
        value_counts(df, columns)
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("column_name", F.col("rank").cast(T.IntegerType()), "value", "rows")
    )


def date_shape_breakdown(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows per column and date category: null, blank, date, datetime, invalid."""
    items = _per_column_items(df, columns, "category", date_text_category)
    return (items.groupBy("column_name", "category").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "category", "rows"))


def boolean_text_breakdown(df: DataFrame, table_name: str, columns: Sequence[str]) -> DataFrame:
    """Rows per raw value of Boolean-as-text columns, and what each reads as."""
    return value_counts(df, columns).select(
        F.lit(table_name).alias("table_name"), "column_name", "value", "rows",
        boolean_reading(F.col("value")).alias("reads_as"))


def numeric_text_breakdown(df: DataFrame, column: str) -> DataFrame:
    """Rows per class of number text (null, blank, plain, other) and the
    smallest and largest plain value."""
    c = F.col(column)
    value_class = (F.when(c.isNull(), F.lit("null"))
                   .when(is_blank(c), F.lit("blank"))
                   .when(is_plain_number(c), F.lit("plain"))
                   .otherwise(F.lit("other")))
    plain_value = F.when(is_plain_number(c), c.try_cast(T.DoubleType()))
    return (df.select(value_class.alias("value_class"), plain_value.alias("_v"))
            .groupBy("value_class")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("_v").alias("min_value"), F.max("_v").alias("max_value")))
