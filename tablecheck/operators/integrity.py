"""Referential integrity: child rows whose key names no parent row.

The parent side is reduced to its distinct keys first. That aggregate is
partial on the map side, so a key repeated by many copies (a hot group of
re-delivered rows) costs one row per task before the shuffle, and its
output is already hash-partitioned by the key, so the anti join that follows
shuffles only the child side. Neither side is broadcast: both grow with the
data.

Where no one knows which columns are keys of other tables, ``reference_candidates``
finds those whose values occur in another table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.text import is_missing, rendered
from tablecheck.operators.duplicates import row_digest

REASON_MISSING = "missing key"
REASON_UNKNOWN = "unknown key"


def dangling_references(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """Child rows with a null key or a key absent from the parent.

    Columns: ``keep`` columns, the child key, and ``reason`` ("missing key"
    for a null key, "unknown key" for a key no parent row has).
    """
    cols = [*keep, child_key]
    missing = child.where(F.col(child_key).isNull()).select(*cols, F.lit(REASON_MISSING).alias("reason"))
    parents = parent.select(F.col(parent_key).alias("__parent_key")).where(
        F.col("__parent_key").isNotNull()).distinct()
    unknown = (child.where(F.col(child_key).isNotNull())
               .join(parents, F.col(child_key) == F.col("__parent_key"), "left_anti")
               .select(*cols, F.lit(REASON_UNKNOWN).alias("reason")))
    return missing.unionByName(unknown)


# Values of more bytes are shuffled as a digest, which is longer itself and so equals no short one.
LONGEST_PLAIN_VALUE = 64


def reference_candidates(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Pairs of text or integer columns of different tables that have a value in common.

    Values are compared as text, as stored; null and blank ones are left out. For each
    pair: ``distinct_values`` of the column, how many of them the other one has too
    (``found_values``), the rows whose value it lacks (``orphan_rows``), and whether no
    value of the other one stands in two different rows of its table (``ref_unique``).

    Rows are counted per column and value before the shuffle, and then all columns that
    hold a value meet on it: their number is bounded by the schemas, however often the
    value occurs. A column also meets itself, which gives its totals. Columns travel as
    numbers. Whether values stand in different rows needs no row beside each value: in
    a column where none does, as many different rows have a value as there are values.
    """
    places: list[tuple[str, str]] = []
    counted: list[DataFrame] = []
    filled: list[DataFrame] = []
    for number, (name, df) in enumerate(tables.items()):
        columns = [c for c, kind in df.dtypes if kind in ("string", "bigint", "int")]
        if not columns:
            continue
        first = len(places)
        places += [(name, c) for c in columns]
        cells = df.select(F.inline(F.array(*[F.struct(F.lit(first + i).alias("at"), rendered(c).alias("value")) for i, c in enumerate(columns)])))
        key = F.when(F.octet_length("value") > LONGEST_PLAIN_VALUE, F.concat(F.lit("sha256:"), F.sha2("value", 256))).otherwise(F.col("value"))
        counted.append(cells.where(~is_missing("value")).groupBy("at", key.alias("value")).agg(F.count("*").alias("rows")).withColumn("table", F.lit(number)))
        rows = df.select(row_digest(df).alias("row"), F.array(*[~is_missing(c) for c in columns]).alias("filled")).distinct()
        totals = rows.agg(F.array(*[F.count_if(F.col("filled")[i]) for i in range(len(columns))]).alias("n"))
        filled.append(totals.select(F.posexplode("n").alias("b", "different_rows")).withColumn("b", F.col("b") + first))
    if not places:
        raise ValueError("no table has a text or integer column")
    met = reduce(DataFrame.unionByName, counted).groupBy("value").agg(F.collect_list(F.struct("at", "table", "rows")).alias("of"))
    pairs = met.select(F.explode("of").alias("a"), "of").select("a", F.explode("of").alias("b"))
    pairs = pairs.where("a.at = b.at or a.table != b.table").groupBy(F.col("a.at").alias("a"), F.col("b.at").alias("b")).agg(
        F.count("*").alias("found_values"), F.sum("a.rows").alias("found_rows"))
    own, other = Window.partitionBy("a"), Window.partitionBy("b")
    itself = F.col("a") == F.col("b")
    totals = pairs.select(
        "a", "b", "found_values", F.max(F.when(itself, F.col("found_values"))).over(own).alias("distinct_values"),
        (F.max(F.when(itself, F.col("found_rows"))).over(own) - F.col("found_rows")).alias("orphan_rows"),
        F.max(F.when(itself, F.col("found_values"))).over(other).alias("ref_values"))
    totals = totals.where("a != b").join(F.broadcast(reduce(DataFrame.unionByName, filled)), "b")
    names = F.array(*[F.struct(F.lit(table).alias("table"), F.lit(column).alias("column")) for table, column in places])
    return totals.select(
        names[F.col("a")]["table"].alias("table_name"), names[F.col("a")]["column"].alias("column_name"),
        names[F.col("b")]["table"].alias("ref_table"), names[F.col("b")]["column"].alias("ref_column"),
        "distinct_values", "found_values", "orphan_rows", (F.col("different_rows") == F.col("ref_values")).alias("ref_unique"))
