"""Streaming jobs: resume after a stop without losing or double-counting rows."""

from __future__ import annotations

import glob
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from comparing import SF_TEST, row_multiset
from tablecheck.functions.dates import utc_day
from tablecheck.operators.checks import compile_checks, row_level_checks
from tablecheck.operators.slices import quarantine_split, violation_counts_by
from tablecheck.operators.validate import check_results
from tablecheck.rules import load_rule_set
from tablecheck.sources.parquet import stream_table
from tablecheck.streaming import validation as streamed
from tablecheck.streaming.validation import (
    current_check_results,
    latest_output,
    start_check_results_stream,
    start_format_count_stream,
    start_grouped_violation_stream,
    start_quarantine_stream,
)
from tablecheck.operators.files import format_counts


@pytest.fixture(scope="module")
def staged(spark, tmp_path_factory):
    """claim split into four nightly deliveries, each a Parquet file of its own."""
    root = tmp_path_factory.mktemp("deliveries")
    claim = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    days = sorted(r["load_date"] for r in claim.select("load_date").distinct().collect())
    cuts = [days[len(days) * i // 4] for i in range(1, 4)]
    bounds = [None] + cuts + [None]
    parts = []
    for i in range(4):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col("load_date") >= F.lit(bounds[i]))
        if bounds[i + 1] is not None:
            cond = cond & (F.col("load_date") < F.lit(bounds[i + 1]))
        out = str(root / f"part{i}")
        claim.where(cond).coalesce(1).write.parquet(out)
        parts.append(glob.glob(os.path.join(out, "*.parquet"))[0])
    return parts


def _deliver(parts, base_dir):
    target = os.path.join(base_dir, "claim.parquet")
    os.makedirs(target, exist_ok=True)
    for i, part in enumerate(parts):
        shutil.copy(part, os.path.join(target, f"load-{i}.parquet"))


def _batch_inputs(spark):
    claim = spark.read.parquet(f"{SF_TEST}/claim.parquet")
    rules = load_rule_set(spark.read.parquet(f"{SF_TEST}/column_rule.parquet"), "claim_intake")
    return claim, rules


def test_check_results_stream_resumes(spark, staged, tmp_path):
    base = str(tmp_path / "source")
    run_dir = str(tmp_path / "run")
    claim, rules = _batch_inputs(spark)
    _deliver(staged[:2], base)
    stream = stream_table(spark, base, "claim")
    checks = compile_checks(stream, rules)
    first = start_check_results_stream(stream, checks, run_dir)
    first.await_all()
    _deliver(staged, base)
    second = start_check_results_stream(stream_table(spark, base, "claim"), checks, run_dir)
    second.await_all()
    got = current_check_results(spark, second.output_dir, checks).collect()
    expected = check_results(claim, rules).collect()
    assert [tuple(r) for r in got] == [tuple(r) for r in expected]
    written = latest_output(spark, os.path.join(second.output_dir, "check_results")).collect()
    assert row_multiset(written) == row_multiset(expected)


def test_slow_distinct_counts_still_reach_the_check_table(spark, staged, tmp_path, monkeypatch):
    """Continuous mode: the query that ends last brings the published table up to date."""
    claim, rules = _batch_inputs(spark)
    _deliver(staged, str(tmp_path / "source"))
    publish = streamed.publish

    def slow(batch, root, batch_id):
        if root.endswith("distinct_counts"):
            time.sleep(8)
        publish(batch, root, batch_id)

    monkeypatch.setattr(streamed, "publish", slow)
    stream = stream_table(spark, str(tmp_path / "source"), "claim")
    run = start_check_results_stream(stream, compile_checks(stream, rules), str(tmp_path / "run"), available_now=False)
    try:
        run.process_all_available()
    finally:
        run.stop()
    written = latest_output(spark, os.path.join(run.output_dir, "check_results")).collect()
    assert row_multiset(written) == row_multiset(check_results(claim, rules).collect())


def test_failed_publication_stops_the_stream(spark, staged, tmp_path, monkeypatch):
    _, rules = _batch_inputs(spark)
    _deliver(staged[:1], str(tmp_path / "source"))

    def fails(*args):
        raise OSError("no space left for the check table")

    monkeypatch.setattr(streamed, "current_check_results", fails)
    stream = stream_table(spark, str(tmp_path / "source"), "claim")
    run = start_check_results_stream(stream, compile_checks(stream, rules), str(tmp_path / "run"))
    with pytest.raises(Exception, match="no space left"):
        run.await_all()


def test_quarantine_stream_resumes_without_duplicates(spark, staged, tmp_path):
    base = str(tmp_path / "source")
    run_dir = str(tmp_path / "run")
    claim, rules = _batch_inputs(spark)
    checks = row_level_checks(compile_checks(claim, rules), include_null=False)
    _deliver(staged[:3], base)
    start_quarantine_stream(stream_table(spark, base, "claim", max_files_per_trigger=1), checks, run_dir).await_all()
    _deliver(staged, base)
    run = start_quarantine_stream(stream_table(spark, base, "claim"), checks, run_dir)
    run.await_all()
    clean = spark.read.parquet(os.path.join(run.output_dir, "clean"))
    quarantined = spark.read.parquet(os.path.join(run.output_dir, "quarantine"))
    expected_clean, expected_quarantine = quarantine_split(claim, checks)
    assert clean.count() + quarantined.count() == claim.count()
    assert row_multiset(quarantined.select("claim_id", "failed_checks").collect()) == \
        row_multiset(expected_quarantine.select("claim_id", "failed_checks").collect())
    assert clean.exceptAll(expected_clean).count() == 0


def test_daily_violations_count_late_rows(spark, staged, tmp_path):
    base = str(tmp_path / "source")
    claim, rules = _batch_inputs(spark)
    checks = row_level_checks(compile_checks(claim, rules))
    # Deliver the newest load first so that the older rows arrive late.
    _deliver(list(reversed(staged)), base)
    day = [utc_day(F.col("received_ts")).alias("received_day")]
    run = start_grouped_violation_stream(stream_table(spark, base, "claim", max_files_per_trigger=1),
                                         checks, day, str(tmp_path / "run"))
    run.await_all()
    got = latest_output(spark, os.path.join(run.output_dir, "violations")).collect()
    expected = violation_counts_by(claim, checks, day).collect()
    assert row_multiset(got) == row_multiset(expected)


def test_utc_day_ignores_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        df = spark.sql("SELECT TIMESTAMP '2024-01-02 03:00:00 UTC' AS ts")
        assert str(df.select(utc_day(F.col("ts"))).first()[0]) == "2024-01-02"
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_format_count_stream_equals_batch(spark, tmp_path):
    attachments = spark.read.parquet(f"{SF_TEST}/attachment.parquet")
    base = str(tmp_path / "source")
    attachments.repartition(3).write.parquet(os.path.join(base, "attachment.parquet"))
    run = start_format_count_stream(stream_table(spark, base, "attachment", max_files_per_trigger=1),
                                    "file_blob", str(tmp_path / "run"))
    run.await_all()
    got = latest_output(spark, os.path.join(run.output_dir, "format_counts")).collect()
    assert row_multiset(got) == row_multiset(format_counts(attachments).collect())


def test_published_tables_are_never_overwritten(spark, staged, tmp_path):
    base = str(tmp_path / "source")
    run_dir = str(tmp_path / "run")
    claim, rules = _batch_inputs(spark)
    checks = row_level_checks(compile_checks(claim, rules))
    day = [utc_day(F.col("received_ts")).alias("received_day")]
    _deliver(staged[:1], base)
    first = start_grouped_violation_stream(stream_table(spark, base, "claim"), checks, day, run_dir)
    first.await_all()
    root = os.path.join(first.output_dir, "violations")
    before = sorted(glob.glob(os.path.join(root, "batch_id=*", "attempt=*")))
    _deliver(staged, base)
    start_grouped_violation_stream(stream_table(spark, base, "claim"), checks, day, run_dir).await_all()
    after = sorted(glob.glob(os.path.join(root, "batch_id=*", "attempt=*")))
    assert set(before) < set(after)
    got = latest_output(spark, root).agg(F.sum("matched_rows"), F.sum("rows")).first()
    expected = violation_counts_by(claim, checks, day).agg(F.sum("matched_rows"), F.sum("rows")).first()
    assert tuple(got) == tuple(expected)


def test_stream_jobs_keep_state_in_rocksdb_without_touching_the_session(spark):
    from tablecheck.plans import streams
    from tablecheck.streaming.validation import ROCKSDB_STATE_STORE, STATE_STORE_KEY, stream_session

    before = spark.conf.get(STATE_STORE_KEY)
    assert stream_session(spark).conf.get(STATE_STORE_KEY) == ROCKSDB_STATE_STORE
    got = streams.attachment_format_stream(spark, SF_TEST).collect()
    assert spark.conf.get(STATE_STORE_KEY) == before
    expected = format_counts(spark.read.parquet(f"{SF_TEST}/attachment.parquet")).collect()
    assert row_multiset(got) == row_multiset(expected)


def test_restart_without_new_files_keeps_the_published_table(spark, staged, tmp_path):
    from tablecheck.plans import streams

    base = str(tmp_path / "source")
    _deliver(staged, base)
    shutil.copy(f"{SF_TEST}/column_rule.parquet", os.path.join(base, "column_rule.parquet"))
    run_dir = str(tmp_path / "run")
    first = streams.validation_stream_claims(spark, base, run_dir=run_dir).collect()
    again = streams.validation_stream_claims(spark, base, run_dir=run_dir).collect()
    claim, rules = _batch_inputs(spark)
    expected = check_results(claim, rules).collect()
    assert row_multiset(first) == row_multiset(again) == row_multiset(expected)


def test_stream_starts_on_an_empty_landing_folder(spark, staged, tmp_path):
    claim, rules = _batch_inputs(spark)
    base = str(tmp_path / "source")
    os.makedirs(os.path.join(base, "claim.parquet"))
    run_dir = str(tmp_path / "run")
    checks = row_level_checks(compile_checks(claim, rules), include_null=False)
    empty = start_quarantine_stream(stream_table(spark, base, "claim", schema=claim.schema), checks, run_dir)
    empty.await_all()
    _deliver(staged, base)
    run = start_quarantine_stream(stream_table(spark, base, "claim", schema=claim.schema), checks, run_dir)
    run.await_all()
    quarantined = spark.read.parquet(os.path.join(run.output_dir, "quarantine"))
    assert quarantined.count() == quarantine_split(claim, checks)[1].count()
