"""Importance resampling of documents towards a target of good text.

Two generative models over hashed words and word pairs, one of the target and
one of all text, give every document a log likelihood ratio. Adding Gumbel noise
and keeping the largest sums samples without replacement in proportion to the
ratios.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.graph import saved
from tablecheck.llm.texts import LOWER, Words, pieces, with_text_columns

BUCKETS = 1 << 16
#: Labelled documents that the target model is fitted on, at most.
TARGET_DOCUMENTS = 20_000


def grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and word pair."""
    words = Words(texts, LOWER)
    starts, pairs = words.windows(2)
    return np.concatenate([words.row, words.row[starts]]), (np.concatenate([words.code, pairs]) % np.uint64(BUCKETS)).astype(np.int64)


def gram_counts(docs: DataFrame, text_column: str = "text") -> np.ndarray:
    """How often each bucket occurs in all texts; a task sends one row per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in pieces(batch, batch["text"]):
                total += np.bincount(grams(texts)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(total)], ["bucket", "n"])

    rows = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"))
    out = np.zeros(BUCKETS)
    for bucket, n in rows.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).toPandas().to_numpy():
        out[bucket] = n
    return out


def largest(keys: DataFrame, count: int) -> tuple[float, int]:
    """The ``count``-th largest ``key`` and how many rows with just that key still fit.

    Each pass counts the rows in 1,000 ranges and goes on inside the range where
    the place lies, so no rows are sorted or gathered.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        inside = keys.where(F.col("key").between(float(low), float(high)))
        found = {r.at: r for r in inside.groupBy(F.floor((F.col("key") - low) / (high - low) * 1000).alias("at")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        for at in sorted(found, reverse=True):
            if found[at].n >= count:
                low, high = found[at].low, found[at].high
                break
            count -= found[at].n
    return low, count


def resample(docs: DataFrame, target: DataFrame, share: float, seed: int = 0, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Sample that share of ``docs`` in favour of texts like ``target``.

    One row per document: ``doc_id``, ``log_ratio``, ``key`` (with noise drawn
    from id, text and seed, so a rerun samples the same) and ``kept``; exactly
    the rounded share is kept. Rows that are equal in id and text have equal
    keys; where they meet the limit, any of them fill it. Null and empty texts
    have ratio 0.
    """
    good, every = gram_counts(target, text_column) + 1, gram_counts(docs, text_column) + 1
    weights = np.log(good / good.sum()) - np.log(every / every.sum())

    def ratio(texts: pa.Array) -> list:
        row, bucket = grams(texts)
        return [np.bincount(row, weights[bucket], len(texts))]

    scored = with_text_columns(docs.withColumn("draw", F.xxhash64(F.lit(seed), f"`{id_column}`", f"`{text_column}`")), ratio, "log_ratio double", text_column, [id_column, "draw"])
    uniform = (F.shiftrightunsigned("row.draw", 11) + 0.5) / float(2**53)
    keys = saved(scored.select(F.col(f"row.`{id_column}`").alias("doc_id"), "log_ratio", (F.col("log_ratio") - F.log(-F.log(uniform))).alias("key")))
    count = round(share * keys.count())
    if not count:
        return keys.withColumn("kept", F.lit(False))
    limit, ties = largest(keys, count)
    at_limit = keys.where(F.col("key") == limit)
    out = keys.where(F.col("key") != limit).withColumn("kept", F.col("key") > limit)
    return out.union(at_limit.limit(ties).withColumn("kept", F.lit(True))).union(at_limit.offset(ties).withColumn("kept", F.lit(False)))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Three quarters of all documents, sampled towards those labelled good and not toxic."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 1 and toxic = 0 and doc_id is not null")
    chosen = labels.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TARGET_DOCUMENTS)
    return resample(docs, docs.join(F.broadcast(chosen), "doc_id", "left_semi"), share=0.75)
