"""Continuous validation with Structured Streaming.

Rows arrive as a stream of Parquet files (nightly loads). Every job keeps its
progress and state in a checkpoint folder, so after a stop it resumes without
counting a row twice or skipping one. Outputs are append-only: nothing a job
wrote before is ever deleted or overwritten.

* Row routing (``start_quarantine_stream``) uses Spark's Parquet file sink,
  whose commit log makes each micro-batch's files visible exactly once, even
  when a batch is replayed after a failure.
* Aggregated results (check tables, per-day counts, format counts) are
  complete tables rewritten after each micro-batch. Each publication goes to
  a new ``batch_id=<n>/attempt=<time-ordered id>`` folder, and readers take
  the newest attempt of the newest batch (``latest_output``), so a replayed
  batch simply publishes the same table again.

State:

* ``start_check_results_stream``: row counts are one streaming global
  aggregate (a single row of state). Exact uniqueness needs every distinct
  value seen so far: a second query deduplicates ``(column, value)`` pairs
  in the state store and counts first sightings, so state grows with
  distinct values, not with rows; ``stream_session`` keeps it in RocksDB.
* ``start_grouped_violation_stream``: no watermark, so late rows are never
  dropped; the state is one row per group (e.g. receipt day) and check.
* ``start_format_count_stream``: one row of state per detected format.
"""

from __future__ import annotations

import logging
import os
import threading
import time
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablecheck.functions.formats import detected_format
from tablecheck.operators.checks import KIND_DISTINCT, KIND_ROWS, Check
from tablecheck.operators.duplicates import value_key_sql
from tablecheck.operators.slices import failed_checks_column, violation_counts_by
from tablecheck.operators.validate import RESULT_SCHEMA, aggregate_names, results_from_aggregates
from tablecheck.sources.parquet import names_in

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the session names in spark.checkpoint.dir."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return root


STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_session(spark: SparkSession) -> SparkSession:
    """A session for stream jobs whose state lives in RocksDB.

    Exact uniqueness keeps every distinct value seen, which outgrows the
    default in-memory state store on large tables. The stream jobs run in a
    new session of the same application with the RocksDB provider, so the
    caller's session settings stay as they are; a provider the application
    already configured is kept.
    """
    try:
        session = spark.newSession()
    except Exception:
        # Sessions that cannot be derived (Spark Connect) run the job as they are.
        return spark
    if session.conf.get(STATE_STORE_KEY, DEFAULT_STATE_STORE) == DEFAULT_STATE_STORE:
        session.conf.set(STATE_STORE_KEY, ROCKSDB_STATE_STORE)
    return session


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run's checkpoints and outputs."""
    return os.path.join(checkpoint_root(spark), "tablecheck", f"{job}-{uuid.uuid4().hex}")


@dataclass
class StreamRun:
    """Handles of a running streaming job and where it writes."""

    queries: list[StreamingQuery]
    output_dir: str

    def await_all(self) -> None:
        for q in self.queries:
            q.awaitTermination()
            if q.exception() is not None:
                raise q.exception()

    def process_all_available(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def _start(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _foreach_batch(df: DataFrame, checkpoint: str, fn, output_mode: str, available_now: bool):
    return _start(df.writeStream.outputMode(output_mode).foreachBatch(fn), checkpoint, available_now)


def publish(batch: DataFrame, root: str, batch_id: int) -> None:
    """Write one publication of a complete result table under ``root``."""
    # Time-ordered and never all digits, so partition discovery reads it as text.
    attempt = f"t{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    batch.write.parquet(os.path.join(root, f"batch_id={batch_id}", f"attempt={attempt}"))


def _batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the batches published under ``root``, newest first."""
    return sorted((int(n.removeprefix("batch_id=")) for n in names_in(spark, root)
                   if n.startswith("batch_id=")), reverse=True)


def latest_path(spark: SparkSession, root: str) -> str | None:
    """Folder of the newest complete publication under ``root``, if there is one.

    Complete ones hold the ``_SUCCESS`` file that Spark writes last.
    """
    for batch_id in _batch_ids(spark, root):
        batch = os.path.join(root, f"batch_id={batch_id}")
        for attempt in reversed(names_in(spark, batch)):
            if "_SUCCESS" in names_in(spark, os.path.join(batch, attempt)):
                return os.path.join(batch, attempt)
    return None


def latest_output(spark: SparkSession, root: str) -> DataFrame:
    """The newest publication under ``root`` (newest attempt of newest batch).

    Older publications are not opened and stay in place; a retention job may
    remove them.
    """
    path = latest_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"nothing published yet under {root}")
    return spark.read.parquet(path)


def _publisher(root: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, root, batch_id)
    return write


# Check results ---------------------------------------------------------------------

def _row_count_aggregate(stream: DataFrame, checks: Sequence[Check]) -> DataFrame:
    names = aggregate_names(checks)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    seen = set()
    for c in checks:
        if c.kind == KIND_ROWS and c.predicate_key not in seen:
            seen.add(c.predicate_key)
            aggs.append(F.count_if(c.predicate).alias(names[c.predicate_key]))
    return stream.agg(*aggs)


def _unique_columns(checks: Sequence[Check]) -> list[tuple[str, str]]:
    """(aggregate name, column) of every uniqueness check, once each."""
    names = aggregate_names(checks)
    out: dict[str, str] = {}
    for c in checks:
        if c.kind == KIND_DISTINCT:
            out[names[c.predicate_key]] = c.column
    return list(out.items())


def _distinct_value_counts(stream: DataFrame, uniques: Sequence[tuple[str, str]]) -> DataFrame:
    """Streaming count of distinct values per unique column (null is a value).

    Each row becomes one ``(name, value)`` item per unique column, the value as
    text that is one-to-one on its type. Streaming ``dropDuplicates`` shuffles
    every row, so repeats are dropped within each Arrow batch before: a value
    that a third of all rows share costs one row per batch.
    """
    items = [F.struct(F.lit(name).alias("name"), F.expr(value_key_sql(col, stream.schema[col].dataType)).alias("value"))
             for name, col in uniques]

    def without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            once = pa.Table.from_batches([batch]).group_by(["name", "value"], use_threads=False).aggregate([])
            yield from once.to_batches()

    exploded = stream.select(F.inline(F.array(*items))).mapInArrow(without_repeats, "name string, value string")
    return exploded.dropDuplicates(["name", "value"]).groupBy("name").agg(F.count(F.lit(1)).alias("distinct"))


def current_check_results(spark: SparkSession, output_dir: str, checks: Sequence[Check]) -> DataFrame:
    """The check table from the latest streamed row and distinct counts."""
    counts = latest_output(spark, os.path.join(output_dir, "row_counts"))
    uniques = _unique_columns(checks)
    if uniques:
        distinct = latest_output(spark, os.path.join(output_dir, "distinct_counts"))
        one_row = distinct.agg(*[
            F.coalesce(F.max(F.when(F.col("name") == F.lit(n), F.col("distinct"))), F.lit(0)).alias(n)
            for n, _ in uniques
        ])
        counts = counts.select("*", *[one_row.select(n).scalar().alias(n) for n, _ in uniques])
    results = results_from_aggregates(counts, checks)
    return results.coalesce(1).sortWithinPartitions("rule_order", "check_index", "rule_id")


def publish_check_results(spark: SparkSession, output_dir: str, checks: Sequence[Check]) -> bool:
    """Publish ``check_results`` from the latest counts; False if not ready.

    Not ready means that the row-count or the distinct-value query has not
    published its first batch yet; the later of the two then publishes. Any
    error is raised. The table holds a few rows per rule, so it is gathered and
    written as one small file, numbered on from the publication before.
    """
    needed = ["row_counts", "distinct_counts"] if _unique_columns(checks) else ["row_counts"]
    if any(latest_path(spark, os.path.join(output_dir, name)) is None for name in needed):
        log.info("check results not published yet: counts are missing under %s", output_dir)
        return False
    results = current_check_results(spark, output_dir, checks).collect()
    root = os.path.join(output_dir, "check_results")
    publish(spark.createDataFrame(results, RESULT_SCHEMA).coalesce(1), root,
            max(_batch_ids(spark, root), default=-1) + 1)
    return True


def start_check_results_stream(stream: DataFrame, checks: Sequence[Check], run_dir: str,
                               available_now: bool = True) -> StreamRun:
    """Keep a rule set's check table current as rows stream in.

    Publishes ``row_counts``, ``distinct_counts`` and ``check_results`` under
    ``run_dir/output``; checkpoints live under ``run_dir/checkpoints``. Two
    queries count rows and distinct values; each publishes the check table
    after each of its batches, so the slower one brings it up to date.
    """
    spark = stream.sparkSession
    out = os.path.join(run_dir, "output")
    ckpt = os.path.join(run_dir, "checkpoints")
    queries = []
    uniques = _unique_columns(checks)
    turn = threading.Lock()

    def publisher(name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            publish(batch, os.path.join(out, name), batch_id)
            with turn:
                publish_check_results(spark, out, checks)
        return write

    if uniques:
        queries.append(_foreach_batch(_distinct_value_counts(stream, uniques), os.path.join(ckpt, "distinct"),
                                      publisher("distinct_counts"), "complete", available_now))
    queries.append(_foreach_batch(_row_count_aggregate(stream, checks), os.path.join(ckpt, "rows"),
                                  publisher("row_counts"), "complete", available_now))
    return StreamRun(queries, out)


# Grouped violations -----------------------------------------------------------------

def start_grouped_violation_stream(stream: DataFrame, checks: Sequence[Check], group_cols: Sequence[Column],
                                   run_dir: str, available_now: bool = True) -> StreamRun:
    """Running per-group row and violation counts; late rows always count."""
    out = os.path.join(run_dir, "output")
    counts = violation_counts_by(stream, checks, group_cols)
    q = _foreach_batch(counts, os.path.join(run_dir, "checkpoints", "groups"),
                       _publisher(os.path.join(out, "violations")), "complete", available_now)
    return StreamRun([q], out)


# Quarantine ---------------------------------------------------------------------------

def start_quarantine_stream(stream: DataFrame, checks: Sequence[Check], run_dir: str,
                            available_now: bool = True) -> StreamRun:
    """Route each row to ``clean`` or ``quarantine`` (with ``failed_checks``).

    Two Parquet file-sink queries, one per output, each with its own
    checkpoint: the sink's commit log keeps a replayed micro-batch from
    writing its rows twice, and every row passes exactly one of the two
    filters.
    """
    out = os.path.join(run_dir, "output")
    ckpt = os.path.join(run_dir, "checkpoints")
    tagged = stream.withColumn("failed_checks", failed_checks_column(checks))
    broken = F.size(F.col("failed_checks")) > 0
    clean = tagged.where(~broken).select(*stream.columns)
    quarantined = tagged.where(broken)
    queries = [
        _start(clean.writeStream.format("parquet").outputMode("append")
               .option("path", os.path.join(out, "clean")), os.path.join(ckpt, "clean"), available_now),
        _start(quarantined.writeStream.format("parquet").outputMode("append")
               .option("path", os.path.join(out, "quarantine")), os.path.join(ckpt, "quarantine"), available_now),
    ]
    return StreamRun(queries, out)


# File formats ---------------------------------------------------------------------------

def start_format_count_stream(stream: DataFrame, column: str, run_dir: str,
                              available_now: bool = True) -> StreamRun:
    """Running files and bytes per detected format of ``column``."""
    out = os.path.join(run_dir, "output")
    counts = (stream.select(detected_format(F.col(column)).alias("detected_format"),
                            F.coalesce(F.length(F.col(column)), F.lit(0)).cast(T.LongType()).alias("_bytes"))
              .groupBy("detected_format")
              .agg(F.count(F.lit(1)).alias("files"), F.sum("_bytes").cast(T.LongType()).alias("total_bytes")))
    q = _foreach_batch(counts, os.path.join(run_dir, "checkpoints", "formats"),
                       _publisher(os.path.join(out, "format_counts")), "complete", available_now)
    return StreamRun([q], out)
