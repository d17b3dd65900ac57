"""Row-level views of a rule set: where the violations are.

These operators take the row-level checks of a compiled rule set (missing
value, exact length, date, length range, and the Boolean check of a Boolean
column) and apply their predicates row by row:

* ``violation_counts_by`` counts matching rows per group (a load date, a
  provider) with one partially aggregated ``groupBy``; a hot group key is
  combined on the map side, so its share costs one row per task in the
  shuffle.
* ``with_failed_checks`` / ``quarantine_split`` tag each row with the checks
  it breaks: a narrow projection, no shuffle.
* ``first_violations`` keeps the k smallest ids breaking each check. Bucket
  minima give an exact bound on the k-th smallest id, so only rows at or
  below it are deduplicated and ranked; no shuffle grows with the number of
  breaking rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablecheck.functions.text import rendered
from tablecheck.operators.checks import Check


def _check_key(check: Check) -> list[Column]:
    return [
        F.lit(check.rule_id).cast(T.LongType()).alias("rule_id"),
        F.lit(check.check_index).cast(T.IntegerType()).alias("check_index"),
        F.lit(check.check_name).alias("check_name"),
    ]


def violation_counts_by(df: DataFrame, checks: Sequence[Check], group_cols: Sequence[Column | str]) -> DataFrame:
    """Per group and check: ``rows`` in the group and ``matched_rows``.

    Every group present in ``df`` gets a row for every check, zero counts
    included. Null group keys form their own group.
    """
    keys = list(dict.fromkeys(c.predicate_key for c in checks))
    aggs = [F.count(F.lit(1)).alias("rows")]
    by_key = {}
    for i, key in enumerate(keys):
        predicate = next(c.predicate for c in checks if c.predicate_key == key)
        by_key[key] = f"_m{i}"
        aggs.append(F.count_if(predicate).alias(by_key[key]))
    counted = df.groupBy(*group_cols).agg(*aggs)
    group_names = [c for c in counted.columns if c != "rows" and not c.startswith("_m")]
    items = F.array(*[
        F.struct(*_check_key(c), F.col(by_key[c.predicate_key]).cast(T.LongType()).alias("matched_rows"))
        for c in checks
    ])
    return counted.select(*group_names, "rows", F.inline(items)).select(
        *group_names, "rule_id", "check_index", "check_name", "rows", "matched_rows")


def failed_checks_column(checks: Sequence[Check]) -> Column:
    """``<column_name>:<check_name>`` of every check a row breaks, in order."""
    labels = F.array(*[
        F.when(c.predicate, F.lit(f"{c.column_name}:{c.check_name}")) for c in checks
    ])
    return F.filter(labels, lambda x: x.isNotNull())


def with_failed_checks(df: DataFrame, checks: Sequence[Check], name: str = "failed_checks") -> DataFrame:
    """Every row plus the array of checks it breaks (possibly empty)."""
    return df.withColumn(name, failed_checks_column(checks))


def quarantine_split(df: DataFrame, checks: Sequence[Check]) -> tuple[DataFrame, DataFrame]:
    """(clean rows unchanged, quarantined rows with ``failed_checks``).

    Every input row lands in exactly one of the two.
    """
    tagged = with_failed_checks(df, checks)
    broken = F.size(F.col("failed_checks")) > 0
    clean = tagged.where(~broken).select(*df.columns)
    quarantined = tagged.where(broken)
    return clean, quarantined


def write_quarantine(df: DataFrame, checks: Sequence[Check], clean_path: str, quarantine_path: str) -> None:
    """Write clean rows and quarantined rows (with reasons) as Parquet.

    Two narrow passes over the input, one per output; existing output
    folders are an error, so nothing is overwritten.
    """
    clean, quarantined = quarantine_split(df, checks)
    clean.write.parquet(clean_path)
    quarantined.write.parquet(quarantine_path)


def first_violations(df: DataFrame, checks: Sequence[Check], id_col: str, k: int = 5,
                     buckets: int = 1024) -> DataFrame:
    """Per check, the ``k`` smallest distinct ids of rows breaking it.

    Columns: rule_id, check_index, rank (1 = smallest), <id_col>, value (the
    checked column rendered as text, null when null). Rows with the same id
    are taken to be copies, so an id counts once; rows without an id are
    left out.

    No step moves more than a bounded number of rows per task and check:

    1. the breaking rows' ids are hashed into ``buckets`` buckets and the
       smallest id of each bucket is kept (a partial aggregate, so each task
       sends at most ``buckets`` rows per check);
    2. the k-th smallest bucket minimum is an upper bound for the k-th
       smallest distinct id, since k bucket minima are k distinct ids; a
       check with fewer than k non-empty buckets keeps every row;
    3. only rows at or below the bound are deduplicated (copies collapse on
       the map side) and ranked with ``row_number() <= k``.

    The bounds table has one row per check, so it is broadcast. Checks are told
    apart by their position in ``checks``, so rules need no id.
    """
    items = F.array(*[
        F.when(c.predicate, F.struct(
            F.lit(i).alias("_check"),
            F.lit(c.rule_id).cast(T.LongType()).alias("rule_id"),
            F.lit(c.check_index).cast(T.IntegerType()).alias("check_index"),
            rendered(F.col(c.column)).alias("value"),
        ))
        for i, c in enumerate(checks)
    ])
    matches = (df.where(F.col(id_col).isNotNull())
               .select(F.col(id_col), F.inline(F.filter(items, lambda x: x.isNotNull()))))
    bucket = F.pmod(F.xxhash64(F.col(id_col)), F.lit(buckets))
    minima = matches.groupBy("_check", bucket.alias("_bucket")).agg(F.min(id_col).alias("_min"))
    by_min = Window.partitionBy("_check").orderBy(F.col("_min").asc())
    bounds = (minima.withColumn("_r", F.row_number().over(by_min))
              .groupBy("_check").agg(F.max(F.when(F.col("_r") == k, F.col("_min"))).alias("_bound")))
    candidates = (matches.join(F.broadcast(bounds), "_check")
                  .where(F.col("_bound").isNull() | (F.col(id_col) <= F.col("_bound"))))
    distinct_ids = (candidates.groupBy("_check", "rule_id", "check_index", id_col)
                    .agg(F.min("value").alias("value")))
    w = Window.partitionBy("_check").orderBy(F.col(id_col).asc())
    return (
        distinct_ids.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("rule_id", "check_index", F.col("rank").cast(T.IntegerType()), id_col, "value")
    )
