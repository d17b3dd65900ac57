"""Corrected re-sends: the versions of a record, and which of them counts.

Rows with the same version id are copies of one version. Records are told
apart by a number that senders write with other case and spacing; a row without a
number is a record of its own. Versions are in order of receipt, then of their id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablecheck.functions.dates import utc_day
from tablecheck.functions.text import is_missing, rendered, trimmed

_LOWER, _UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def record_number(c: str) -> Column:
    """The number without U+0020 at its ends and with ASCII letters in upper case; null if nothing is left."""
    return F.when(~is_missing(c), F.translate(trimmed(c), _LOWER, _UPPER))


def record_key(number: str, version: str) -> list[Column]:
    """Two columns that are equal, nulls included, for the versions of one record: ``_number`` and ``_alone``."""
    return [record_number(number).alias("_number"), F.when(is_missing(number), F.col(version)).alias("_alone")]


def newest_versions(df: DataFrame, number: str, version: str, received: str) -> DataFrame:
    """The row of each record's newest version, with all its columns and ``versions``, the number of them.

    The newest versions are found on three narrow columns, combined before the shuffle
    however often a record was sent; only then are whole rows fetched by their id.
    """
    newest = (df.select(*record_key(number, version), version, F.struct(received, version).alias("_at"))
              .groupBy("_number", "_alone").agg(F.count_distinct(version).alias("versions"), F.max("_at").alias("_at")))
    newest = newest.select(F.col(f"_at.{version}").alias(version), "versions")
    return df.join(newest, version).dropDuplicates([version])


def failed_versions(df: DataFrame, failures: Column, number: str, version: str, received: str) -> DataFrame:
    """What became of the records that had a version with failures.

    ``failures`` lists the checks that a row breaks. One row per record with a failed
    version: the id of the last one, the record's number, ``versions``,
    ``first_failed_ts``, ``open`` (no version follows the last failed one),
    ``fixed_ts`` (receipt of the version that follows it) and ``failed_checks``.
    """
    at = F.struct(received, version)
    rows = df.select(*record_key(number, version), version, at.alias("_at"), failures.alias("failed_checks"))
    failed = F.size("failed_checks") > 0
    records = rows.groupBy("_number", "_alone").agg(
        F.count_distinct(version).alias("versions"), F.min(F.when(failed, F.col(f"_at.{received}"))).alias("first_failed_ts"),
        F.max(F.when(failed, F.struct("_at", "failed_checks"))).alias("_last")).where(F.col("_last").isNotNull())
    # A record without a number has one version, so none can follow.
    later = rows.where("_number is not null").select("_number", F.col("_at").alias("_then"))
    later = later.join(records.select("_number", F.col("_last._at").alias("_failed")), "_number").where(F.col("_then") > F.col("_failed"))
    fixes = later.groupBy("_number").agg(F.min("_then").alias("_then"))
    return records.join(fixes, "_number", "left").select(
        F.col(f"_last._at.{version}").alias(version), F.col("_number").alias(number), "versions", "first_failed_ts",
        F.col("_then").isNull().alias("open"), F.col(f"_then.{received}").alias("fixed_ts"), "_last.failed_checks")


def version_changes(df: DataFrame, number: str, version: str, received: str, ignored: tuple[str, ...] = ()) -> DataFrame:
    """What each corrected version of a record changed: one row per version and column that differs.

    Every version but a record's first is compared, as stored, with the one right before it,
    in all columns but the version id, the time of receipt and those ``ignored``. The result has
    the version id, ``column_name``, the id of the version before (``previous_<version>``) and
    both values as text.

    The order of versions comes from three narrow columns. It is found day by day and then from
    day to day, so that a record with very many versions is spread over tasks. Whole rows are
    only fetched, by id, for versions that have one before or after them.
    """
    at = F.struct(received, version)
    ids = df.where(~is_missing(number)).select(record_number(number).alias("_number"), utc_day(received).alias("_day"), at.alias("_at")).distinct()
    days = ids.groupBy("_number", "_day").agg(F.max("_at").alias("_last"))
    days = days.withColumn("_before", F.lag("_last").over(Window.partitionBy("_number").orderBy("_day")))
    within = F.lag("_at").over(Window.partitionBy("_number", "_day").orderBy("_at"))
    pairs = ids.withColumn("_within", within).join(days, ["_number", "_day"])
    pairs = pairs.select(F.col(f"_at.{version}").alias("_new"), F.coalesce("_within", "_before")[version].alias("_old")).where("_old is not null")

    compared = [c for c in df.columns if c not in (version, received, *ignored)]
    rows = df.select(F.col(version).alias("_id"), F.struct(*compared).alias("_row"))
    new = rows.join(pairs, F.col("_id") == F.col("_new")).dropDuplicates(["_new"]).select("_new", "_old", F.col("_row").alias("_now"))
    both = new.join(rows, F.col("_id") == F.col("_old")).dropDuplicates(["_new"])
    changes = F.array(*[
        F.when(~F.col(f"_now.{c}").eqNullSafe(F.col(f"_row.{c}")), F.struct(
            F.lit(c).alias("column_name"), rendered(f"_row.{c}").alias("old_value"), rendered(f"_now.{c}").alias("new_value")))
        for c in compared])
    changed = both.select("_new", "_old", F.inline(F.array_compact(changes)))
    return changed.select(F.col("_new").alias(version), "column_name", F.col("_old").alias(f"previous_{version}"), "old_value", "new_value")
