"""Value shapes compared between deliveries of a table, and between tables.

A shape is a value with its digits and letters replaced by their class. Rows are
reduced to counts per shape first, with a partial aggregate; all that follows
works on the shapes.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import value_shape
from tablecheck.functions.types import jvm_type_name
from tablecheck.operators.resolve import ascii_lower


def _exact(c: Column | str) -> Column:
    """A count as a decimal, so that the product of two counts is exact."""
    return (F.col(c) if isinstance(c, str) else c).cast(T.DecimalType(19, 0))


def shape_drift(df: DataFrame, columns: Sequence[str], order: str) -> DataFrame:
    """How far the shapes of each delivery are from those of all earlier ones.

    ``order`` is the column that tells deliveries apart and puts them in order. One row
    per delivery and column: ``rows``, ``distance`` and ``new_shape_rows``, the rows
    whose shape no earlier delivery has. The distance is half the sum of the
    differences between the shapes' shares: 0 for equal shares, 1 for no shape in
    common. It is null for the first delivery. Null is a shape of its own.
    """
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), value_shape(c).alias("shape")) for c in columns])
    counts = df.select(order, F.inline(items)).groupBy(order, "column_name", "shape").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    seen = F.coalesce(F.sum("n").over(Window.partitionBy("column_name", "shape").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # Every column has the same rows, so those of each delivery are counted once.
    deliveries = df.groupBy(order).agg(F.count(F.lit(1)).alias("rows"))
    deliveries = deliveries.select(F.col(order).alias("_delivery"), "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("earlier"))
    shapes = counts.withColumn("seen", seen).join(deliveries, F.col(order).eqNullSafe(F.col("_delivery")))
    apart = F.sum(F.abs(_exact("n") * _exact("earlier") - _exact("seen") * _exact("rows")))
    drift = shapes.groupBy(order, "column_name", "rows", "earlier").agg(
        apart.alias("apart"), F.sum("seen").alias("met"), F.sum(F.when(F.col("seen") == 0, F.col("n")).otherwise(0)).alias("new_shape_rows"))
    # Earlier shapes that the delivery lacks make up the rest of the earlier rows.
    apart = F.col("apart") + _exact(F.col("earlier") - F.col("met")) * _exact("rows")
    distance = apart.cast("double") / (2 * F.col("rows").cast("double") * F.col("earlier").cast("double"))
    return drift.select(order, "column_name", "rows", F.when(F.col("earlier") > 0, distance).alias("distance"), "new_shape_rows")


def type_consistency(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Columns that several tables have, but with other types or other value shapes.

    One row per column, matched ignoring ASCII case, and table that has it:
    ``column_name`` (as stored), ``table_name``, ``type_name``, ``types_differ``,
    ``shapes_differ``, ``shapes`` (in this table), ``unshared_shapes`` (missing from at
    least one other table that has the column) and ``unshared_rows``. Columns that agree in
    both ways are left out. Null has no shape. Each table is read once, for its shared columns only.
    """
    spark = next(iter(tables.values())).sparkSession
    stored = [(ascii_lower(f.name), f.name, name, jvm_type_name(f.dataType)) for name, df in tables.items() for f in df.schema.fields]
    types: dict[str, list[str]] = {}
    for key, _, _, type_name in stored:
        types.setdefault(key, []).append(type_name)
    shared = [(*row, len(set(types[row[0]])) > 1, len(types[row[0]])) for row in stored if len(types[row[0]]) > 1]
    columns = spark.createDataFrame(shared, "key STRING, column_name STRING, table_name STRING, type_name STRING, types_differ BOOLEAN, holders INT")
    parts = [spark.createDataFrame([], "table_name STRING, key STRING, shape STRING, rows BIGINT")]
    for name, df in tables.items():
        own = [F.struct(F.lit(row[0]).alias("key"), value_shape(row[1]).alias("shape")) for row in shared if row[2] == name]
        if own:
            items = df.select(F.inline(F.array(*own))).where(F.col("shape").isNotNull())
            parts.append(items.groupBy("key", "shape").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "key", "shape", "rows"))
    found = F.count(F.lit(1)).over(Window.partitionBy("key", "shape")).alias("found")
    shapes = reduce(DataFrame.union, parts).select("*", found).join(F.broadcast(columns), ["key", "table_name"])
    unshared = F.col("found") < F.col("holders")
    counts = shapes.groupBy("key", "table_name").agg(
        F.count(F.lit(1)).alias("shapes"), F.count_if(unshared).alias("unshared_shapes"), F.sum(F.when(unshared, F.col("rows")).otherwise(0)).alias("unshared_rows"))
    out = columns.join(counts, ["key", "table_name"], "left").fillna(0, ["shapes", "unshared_shapes", "unshared_rows"])
    out = out.withColumn("shapes_differ", F.max(F.col("unshared_shapes") > 0).over(Window.partitionBy("key")))
    return out.where("types_differ or shapes_differ").select(
        "column_name", "table_name", "type_name", "types_differ", "shapes_differ", "shapes", "unshared_shapes", "unshared_rows")
