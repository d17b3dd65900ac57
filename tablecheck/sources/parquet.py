"""Parquet sources: the tables to validate and the rule tables.

Tables are read with the schema stored in their files; none is supplied, no
column is cast, trimmed or renamed and no row is dropped. A table lives at
``<base_dir>/<name>.parquet``, a file or a folder of part files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lives under ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Load a Parquet table with the schema stored in its files."""
    return spark.read.parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A table of ``base_dir`` as stored."""
    return scan_parquet(spark, table_path(base_dir, name))


def read_config_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A small configuration table (rules, constraints), read as stored."""
    return scan_parquet(spark, table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, names) -> dict[str, DataFrame]:
    """Several tables of ``base_dir`` by name."""
    return {name: read_table(spark, base_dir, name) for name in names}


def _located(spark: SparkSession, path: str):
    """The path and the file system that Spark reads it from, which need not be the driver's disk."""
    context = spark.sparkContext
    location = context._jvm.org.apache.hadoop.fs.Path(path)
    return location, location.getFileSystem(context._jsc.hadoopConfiguration())


def _is_folder(spark: SparkSession, path: str) -> bool:
    location, store = _located(spark, path)
    return store.getFileStatus(location).isDirectory()


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of what lies in a folder; none where there is no such folder."""
    location, store = _located(spark, path)
    return sorted(f.getPath().getName() for f in store.listStatus(location)) if store.exists(location) else []


def stream_table(
    spark: SparkSession,
    base_dir: str,
    name: str,
    *,
    max_files_per_trigger: int | None = None,
    schema: StructType | None = None,
) -> DataFrame:
    """Read a table as a stream of its Parquet files, in arrival order.

    The schema is taken from the stored files (a streaming file source needs
    it up front), or given as ``schema`` so a stream can start on a landing
    folder that holds no file yet. A table stored as one ``<name>.parquet``
    file is picked out of its folder with a file-name filter; a folder table
    streams its part files as they land.
    """
    path = table_path(base_dir, name)
    if schema is None:
        schema = spark.read.parquet(path).schema
    reader: DataStreamReader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
