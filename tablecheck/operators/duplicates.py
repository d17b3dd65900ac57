"""Duplicate values, repeated rows and candidate keys.

All counts are exact: values are compared as stored (untrimmed,
case-sensitive, no Unicode normalization) and null equals null. Every
operator is a partially aggregated ``groupBy`` or a global exact distinct
count, so repeated keys are combined on the map side before any shuffle.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.sqltext import sql_identifier
from tablecheck.functions.unicode import compared

# Rows in which a repeat is looked for before all rows are searched.
SLICE_ROWS = 2_000


def duplicate_values(df: DataFrame, column: str, id_col: str | None = None) -> DataFrame:
    """Values of ``column`` occurring in more than one row, with ``rows``.

    With ``id_col``, also ``distinct_<id_col>s``: distinct ids among them.
    The sum of ``rows - 1`` equals the uniqueness check's surplus.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    if id_col:
        aggs.append(F.count_distinct(F.col(id_col)).alias(f"distinct_{id_col}s"))
    return df.groupBy(column).agg(*aggs).where(F.col("rows") > 1)


def conflicting_versions(df: DataFrame, key: str, version_id: str, ts_col: str) -> DataFrame:
    """Keys delivered as more than one version (distinct ``version_id``).

    Exact repeats of one row are one version. Columns: key, versions,
    first_<ts_col>, last_<ts_col>.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(F.col(version_id)).alias("versions"),
             F.min(ts_col).alias(f"first_{ts_col}"), F.max(ts_col).alias(f"last_{ts_col}"))
        .where(F.col("versions") > 1)
    )


def repeated_rows(df: DataFrame, table_name: str) -> DataFrame:
    """One row: rows, distinct whole rows and the surplus of repeats.

    No table column is shuffled: each row is reduced to a 256-bit digest, over
    the digest of each value with nulls marked, and the digests are counted
    with a partial aggregate. One scan, one narrow shuffle and no join.
    """
    rows = df.select(row_digest(df).alias("row_digest"))
    groups = rows.groupBy("row_digest").agg(F.count(F.lit(1)).alias("n"))
    counts = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count(F.lit(1)).alias("distinct_rows"))
    return counts.select(
        F.lit(table_name).alias("table_name"),
        F.col("rows").cast(T.LongType()).alias("rows"),
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).cast(T.LongType()).alias("surplus_rows"),
    )


def row_digest(df: DataFrame) -> Column:
    """A 256-bit digest of a whole row, over the digest of each value with nulls marked."""
    values = [f"coalesce(sha2({value_key_sql(f.name, f.dataType)}, 256), 'null')" for f in df.schema.fields]
    return F.expr(f"unhex(sha2(concat_ws(',', {', '.join(values)}), 256))")


def value_key_sql(column: str, data_type: T.DataType) -> str:
    """SQL for a text image of a column's value, one-to-one on its type.

    Floating-point zero is one value, as in Spark's grouping; timestamps use
    their exact microsecond count, binary its hex digits.
    """
    c = sql_identifier(column)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, T.BinaryType):
        return f"hex({c})"
    if isinstance(data_type, T.TimestampType):
        return f"CAST(unix_micros({c}) AS STRING)"
    if isinstance(data_type, (T.FloatType, T.DoubleType)):
        return f"CASE WHEN {c} = 0.0 THEN '0.0' ELSE CAST({c} AS STRING) END"
    if isinstance(data_type, (T.ArrayType, T.MapType, T.StructType)):
        return f"to_json({c})"
    return f"CAST({c} AS STRING)"


def _key_sql(df: DataFrame, cols: Sequence[str]) -> str:
    fields = {f.name: f.dataType for f in df.schema.fields}
    return "array(" + ", ".join(value_key_sql(c, fields[c]) for c in cols) + ")"


def distinct_counts(df: DataFrame, sets: Sequence[tuple[str, ...]], *, skip_nulls: bool = False) -> DataFrame:
    """Exact distinct value combinations of many column sets in one pass.

    Each row becomes one narrow ``(set, key)`` item per set, the key an
    array of one-to-one text images of the set's values (null equal to
    null). Items are counted with two partially aggregated ``groupBy``
    steps, so a repeated combination is merged on the map side and no
    task holds more than its share of one set's distinct keys. With
    ``skip_nulls`` (single columns only) a null value is not counted.
    The item list is one SQL expression, parsed once however many sets.
    Columns: set_index, distinct.
    """
    items = []
    for i, cols in enumerate(sets):
        key = _key_sql(df, cols)
        if skip_nulls:
            key = f"CASE WHEN {sql_identifier(cols[0])} IS NOT NULL THEN {key} END"
        items.append(f"named_struct('set_index', {i}, 'key', {key})")
    exploded = df.selectExpr(f"inline(array({', '.join(items)}))")
    if skip_nulls:
        exploded = exploded.where(F.col("key").isNotNull())
    return (exploded.groupBy("set_index", "key").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("set_index").agg(F.count(F.lit(1)).alias("distinct")))


def _distinct_counts(df: DataFrame, sets: Sequence[tuple[str, ...]]) -> dict[tuple[str, ...], int]:
    """Exact distinct counts of column sets (a small table read to the driver)."""
    if not sets:
        return {}
    got = {r["set_index"]: r["distinct"] for r in distinct_counts(df, sets).collect()}
    return {s: got.get(i, 0) for i, s in enumerate(sets)}


def _column_hashes(df: DataFrame) -> DataFrame:
    """``df`` plus one 64-bit hash per column, null hashed apart from values."""
    hashes = [f"xxhash64({sql_identifier(c)} IS NULL, {sql_identifier(c)}) AS __h_{i}"
              for i, c in enumerate(df.columns)]
    return df.selectExpr("*", *hashes)


def _set_hash_sql(columns: Sequence[str], cols: Sequence[str]) -> str:
    """SQL text of a value combination's hash, from the per-column hashes."""
    return "xxhash64(" + ", ".join(f"__h_{columns.index(c)}" for c in cols) + ")"


def unique_sets(df: DataFrame, sets: Sequence[tuple[str, ...]], rows: int) -> set[tuple[str, ...]]:
    """Which column sets never repeat a value combination (null equal to null).

    Exact, in two steps. Each row becomes one narrow ``(set, hash)`` item per
    set; when a set has as many distinct hashes as rows, its combinations are
    all distinct. Otherwise the largest repeated hash group is checked on the
    exact values, which proves a duplicate; only if that group is a hash
    collision is the set counted exactly.
    """
    if not sets:
        return set()
    columns = df.columns
    hashed = _column_hashes(df)
    items = ", ".join(f"named_struct('set_index', {i}, 'h', {_set_hash_sql(columns, s)})"
                      for i, s in enumerate(sets))
    groups = (hashed.selectExpr(f"inline(array({items}))")
              .groupBy("set_index", "h").agg(F.count(F.lit(1)).alias("n")))
    summary = groups.groupBy("set_index").agg(
        F.count(F.lit(1)).alias("hashes"),
        F.max_by(F.when(F.col("n") > 1, F.col("h")), F.col("n")).alias("witness"),
    ).collect()
    hashes = {r["set_index"]: r["hashes"] for r in summary}
    unique = {s for i, s in enumerate(sets) if hashes.get(i, 0) == rows}
    witnesses = {r["set_index"]: r["witness"] for r in summary
                 if r["witness"] is not None and sets[r["set_index"]] not in unique}
    if not witnesses:
        return unique
    probes = ", ".join(
        f"CASE WHEN {_set_hash_sql(columns, sets[i])} = {int(w)}L "
        f"THEN named_struct('set_index', {i}, 'key', {_key_sql(df, sets[i])}) END"
        for i, w in witnesses.items())
    proven = {r["set_index"] for r in (
        _column_hashes(df).selectExpr(f"inline(filter(array({probes}), x -> x IS NOT NULL))")
        .groupBy("set_index", "key").agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1).select("set_index").distinct().collect())}
    unproven = [sets[i] for i in witnesses if i not in proven]
    exact = _distinct_counts(df, unproven)
    return unique | {s for s, n in exact.items() if n == rows}


def repeated_sets(df: DataFrame, sets: Sequence[tuple[str, ...]]) -> set[tuple[str, ...]]:
    """Column sets with a repeated value combination among the first ``SLICE_ROWS`` rows.

    One repeat proves that a set is not unique, whatever the other rows hold.
    """
    if not sets:
        return set()
    items = ", ".join(f"named_struct('set_index', {i}, 'key', {_key_sql(df, s)})" for i, s in enumerate(sets))
    found = (df.limit(SLICE_ROWS).selectExpr(f"inline(array({items}))").groupBy("set_index", "key")
             .agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("set_index").distinct().collect())
    return {sets[r["set_index"]] for r in found}


def minimal_unique_column_sets(df: DataFrame, max_size: int = 3) -> DataFrame:
    """Every minimal set of at most ``max_size`` columns whose value
    combinations never repeat (null equal to null). Columns: columns, size.

    Sets are tested level by level with ``unique_sets``. A set is tested only
    when none of its subsets is unique (else it is not minimal) and when the
    product of its columns' exact distinct counts reaches the row count (else
    it cannot be unique). A repeat in a small slice of rows disproves most other
    sets, so few reach the pass over all rows. All prunings are exact.
    """
    spark = df.sparkSession
    columns = df.columns
    rows = df.count()
    singles = _distinct_counts(df, [(c,) for c in columns])
    unique: list[tuple[str, ...]] = [s for s, n in singles.items() if n == rows]
    for size in range(2, max_size + 1):
        candidates = []
        for combo in itertools.combinations(columns, size):
            if any(set(u) <= set(combo) for u in unique):
                continue
            if math.prod(singles[(c,)] for c in combo) < rows:
                continue
            candidates.append(combo)
        repeated = repeated_sets(df, candidates)
        candidates = [s for s in candidates if s not in repeated]
        found = unique_sets(df, candidates, rows)
        unique += [s for s in candidates if s in found]
    out = [(list(s), len(s)) for s in unique]
    return spark.createDataFrame(out, T.StructType([
        T.StructField("columns", T.ArrayType(T.StringType())), T.StructField("size", T.IntegerType())]))


def hidden_duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Stored values that differ only in case, spacing or the encoding of accents.

    One row per column and stored value that has such a twin: ``column_name``,
    ``value``, ``rows`` and ``first_value``, the smallest value of its group. Nulls
    and texts of nothing but white space are left out, and so is a value
    that repeats in one spelling only. Rows are counted per stored value first, so
    that the comparison form is made, and shuffled as a digest, once for each.
    """
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
    values = (df.select(F.inline(items)).where(F.col("value").isNotNull())
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows")))
    keyed = values.withColumn("_key", compared(F.col("value"))).where(F.col("_key") != "")
    group = Window.partitionBy("column_name", F.unhex(F.sha2("_key", 256)))
    return (keyed.select("column_name", "value", "rows", F.min("value").over(group).alias("first_value"),
                         F.count(F.lit(1)).over(group).alias("_spellings"))
            .where(F.col("_spellings") > 1).drop("_spellings"))
