"""Cleans a documents table for language-model training and packs what is left.

Every stage takes all documents that the one before kept and returns them with
the columns of the table; the last returns training sequences. Rows may lack or
repeat an id. ``run`` applies all stages, each read back from a Parquet table in
the session's shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.decontamination import find_benchmark_passages
from tablecheck.llm.graph import saved, sent_if_small, stored
from tablecheck.llm.language_id import fit_languages, identify_languages
from tablecheck.llm.near_duplicates import near_duplicates
from tablecheck.llm.packing import pack_documents
from tablecheck.llm.secrets import find_secrets, fit_tagger, redacted


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters, or whose language is in doubt."""
    return identify_languages(docs, fit_languages(docs)).where("not ambiguous").select("row.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of the documents that share 80 % of their five-word shingles.

    Documents without words have no duplicates, and all stay. The numbers that
    tell rows apart are stored with them: they follow the partitions of a read,
    which change when executors come or go.
    """
    rows = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")), "numbered")
    copies = near_duplicates(rows.select("number", "row.text"), id_column="number").where("not kept").select(F.col("doc_id").alias("number"))
    return rows.join(sent_if_small(saved(copies)), "number", "left_anti").select("row.*")


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a ten-word passage of the benchmark, also with a few words changed."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    return find_benchmark_passages(docs, benchmark).where("size(hits) = 0 and size(near_hits) = 0").select("row.*")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in the texts; ``n_chars`` follows where a text changed."""
    found = find_secrets(docs, fit_tagger(docs))
    changed = found.select("row", "found", F.when(F.size("found") > 0, redacted("row.text", "found")).alias("clean"))
    new = {"text": F.coalesce("clean", "row.text")}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.coalesce(F.char_length("clean").cast(docs.schema["n_chars"].dataType), "row.n_chars")
    return changed.select(*[new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of 4096 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each_group),
    ("benchmarks", without_benchmarks),
    ("secrets", without_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
