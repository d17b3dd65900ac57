"""Connected components of large graphs, and saved intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables, set as the context's checkpoint folder.

    It is the session's ``spark.checkpoint.dir``; only a local session without
    that setting gets a folder of its own.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if not folder:
            if not context.master.startswith("local"):
                raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoint-")
        context.setCheckpointDir(folder)
    return context.getCheckpointDir()


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, so that lost executors cost no recomputation."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared folder, and read back."""
    spark = df.sparkSession
    table = f"{shared_folder(spark)}/{name}-{uuid.uuid4()}"
    df.write.parquet(table)
    return spark.read.parquet(table)


#: Rows of one long each that are sent to every task, some 40 MB; more are shuffled.
BROADCAST_ROWS = 2_000_000


def sent_if_small(ids: DataFrame) -> DataFrame:
    """A saved table of ids, marked for broadcast if it is small enough."""
    return F.broadcast(ids) if ids.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else ids


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest reachable node, ``component``, of every node of ``edges`` (``a``, ``b``: long).

    Alternates large-star and small-star steps: each links the neighbours of a
    node with the smallest of them, until every node points at its component's
    smallest. Neighbourhoods are only reduced to a minimum and joined, never
    collected, so a node may have any number of links.
    """
    edges = saved(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    while not _is_settled(edges):
        both = edges.union(edges.select("b", "a")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least")).select("node", F.least("node", "least").alias("least"))
        large = both.join(least, "node").where("other > node").select(F.col("other").alias("a"), F.col("least").alias("b"))
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        edges = saved(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .union(small.select("a", "least"))
            .where("a != b")
            .distinct()
        )
    roots = edges.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one link to a smaller one at most, and that one has none."""
    ends = edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
    ends = ends.union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()
