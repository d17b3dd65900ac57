"""A record table that keeps every published state, added to load after load.

The history is a Parquet table with one row for each version that was ever the
newest of its record, and the day of its publication, ``valid_from``. Rows are
only ever added: when a version stopped being the newest follows from the next one
of the same record, and is worked out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.operators.versions import record_key


def published_versions(df: DataFrame, number: str, version: str, received: str, loaded: str) -> DataFrame:
    """Rows of the versions that were their record's newest after some load, with ``valid_from``.

    Each load is reduced to its newest version of a record first, so a record sent any
    number of times costs one narrow row per load. Whole rows are then fetched by id.
    """
    loads = (df.select(*record_key(number, version), F.col(loaded).alias("valid_from"), F.struct(received, version).alias("_at"))
             .groupBy("_number", "_alone", "valid_from").agg(F.max("_at").alias("_at")))
    earlier = Window.partitionBy("_number", "_alone").orderBy("valid_from").rowsBetween(Window.unboundedPreceding, -1)
    newest = loads.withColumn("_best", F.max("_at").over(earlier)).where("_best is null or _at > _best")
    return df.join(newest.select(F.col(f"_at.{version}").alias(version), "valid_from"), version).dropDuplicates([version])


def add_load(spark: SparkSession, load: DataFrame, path: str, number: str, version: str, received: str, loaded: str) -> None:
    """Add the rows of new loads to the history at ``path``.

    Only versions newer than the last published one of their record are added, so adding a
    load again, or after a run that broke off, repeats nothing. Loads are added in the
    order of their days: a ``ValueError`` says if one has news from before the last day published.
    """
    history = spark.read.parquet(path)
    last = history.select(*record_key(number, version), F.struct(received, version).alias("_at")).groupBy("_number", "_alone").agg(F.max("_at").alias("_last"))
    news = published_versions(load, number, version, received, loaded)
    keyed = news.select("*", *record_key(number, version)).alias("n")
    same = F.col("n._number").eqNullSafe(F.col("l._number")) & F.col("n._alone").eqNullSafe(F.col("l._alone"))
    fresh = keyed.join(last.alias("l"), same, "left").where(F.col("_last").isNull() | (F.struct(received, version) > F.col("_last"))).select("n.*").drop("_number", "_alone")
    latest = history.agg(F.max("valid_from")).first()[0]
    if latest is not None and not fresh.where(F.col("valid_from") < F.lit(latest)).isEmpty():
        raise ValueError(f"the history already reaches {latest}; add loads in the order of their days")
    fresh.write.mode("append").parquet(path)


def read_history(spark: SparkSession, path: str, number: str, version: str) -> DataFrame:
    """The history with ``valid_to``, the day on which another version took a row's place; null if none has."""
    history = spark.read.parquet(path)
    record = Window.partitionBy(*record_key(number, version)).orderBy("valid_from")
    return history.withColumn("valid_to", F.lead("valid_from").over(record))
