"""Documents linked by Jaccard similarity of their word shingles, found exactly.

Two sets that similar share one of their rarest shingles, so those decide which
sets are compared; what many texts share brings none together. Shingles are also
hashed into groups, and the number of shingles in each group makes every set a
point. Two sets have no more shingles in common than the sum, over all groups, of
the smaller count. The points of a block lie in an R-tree, whose boxes keep the
highest counts below them: where the sum for two boxes is too small, no pair below
them is looked at. What is left is confirmed on the whole sets.

A block may hold any number of sets. All are first compared with its most central
one, which links nearly all that belong together; the tree only looks for links
between sets that are then still in different components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.graph import connected_components, saved, sent_if_small
from tablecheck.llm.near_duplicates import shingle_sets
from tablecheck.llm.texts import mixed, pieces, with_text_columns

GROUPS = 256
#: Shingles whose frequencies are counted as one; together they order all shingles.
FREQUENCIES = 1 << 16
#: Points of a block in one tree; two parts of a larger block are joined at a time.
PART_POINTS = 2000
#: Pairs of boxes compared at once.
PAIRS = 1 << 16


def frequency_places(docs: DataFrame, shingle_words: int, text_column: str) -> np.ndarray:
    """Places of all frequency classes of shingles, the rarest first; a task sends one row per class."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCIES, np.int64)
        for batch in batches:
            for _, texts in pieces(batch, batch["text"]):
                shingles = shingle_sets(texts, shingle_words)[0]
                total += np.bincount((shingles >> np.uint64(48)).astype(np.int64), minlength=FREQUENCIES)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(FREQUENCIES)), pa.array(total)], ["class", "n"])

    texts = docs.select(F.col(f"`{text_column}`").cast("string").alias("text"))
    total = np.zeros(FREQUENCIES, np.int64)
    for at, n in texts.mapInArrow(count, "class long, n long").groupBy("class").agg(F.sum("n")).collect():
        total[at] = n
    places = np.zeros(FREQUENCIES, np.uint64)
    places[np.argsort(total, kind="stable")] = np.arange(FREQUENCIES, dtype=np.uint64)
    return places


def lists(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """An Arrow list column from all values in a row and the length of each list."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), pa.array(values))


def set_columns(texts: pa.Array, shingle_words: int) -> list:
    """Per text: size and two codes of its set, and its point."""
    shingles, size = shingle_sets(texts, shingle_words)
    row = np.repeat(np.arange(len(size)), size)
    codes = []
    for salt in (1, 2):
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(shingles ^ np.uint64(salt)))])
        codes.append(np.diff(total[np.concatenate([[0], np.cumsum(size)])]).view(np.int64))
    group = (mixed(shingles) % np.uint64(GROUPS)).astype(np.int64)
    counts = np.minimum(np.bincount(row * GROUPS + group, minlength=len(size) * GROUPS), 255).astype(np.uint8)
    return [size, *codes, pa.array([counts[at : at + GROUPS].tobytes() for at in range(0, len(counts), GROUPS)], pa.binary())]


def rarest_shingles(texts: pa.Array, shingle_words: int, percent: int, places: np.ndarray) -> pa.Array:
    """Per text, as many of its rarest shingles as hold one of any similar set."""
    shingles, size = shingle_sets(texts, shingle_words)
    row = np.repeat(np.arange(len(size)), size)
    rarity = places[(shingles >> np.uint64(48)).astype(np.int64)] << np.uint64(48) | shingles & np.uint64(2**48 - 1)
    order = np.lexsort((rarity, row))
    nth = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    # A partner has at least ``percent`` of a set's shingles, so it lacks no more than the others.
    needed = np.where(size > 0, size + (-percent * size) // 100 + 1, 0)
    rarest = rarity[order][nth < needed[row]]
    return lists(rarest.view(np.int64), needed)


def count_points(counts: pa.Array, sizes: np.ndarray) -> np.ndarray:
    """Points of sets from their stored bytes; shingles beyond 255 in any group count as one group more."""
    groups = np.frombuffer(b"".join(counts.to_pylist()), np.uint8).reshape(-1, GROUPS).astype(np.int32)
    return np.column_stack([groups, sizes - groups.sum(axis=1)])


def spread_out(points: np.ndarray, members: np.ndarray) -> np.ndarray:
    """An order of the points, 2**k in number, that halves each range where it is widest."""
    if len(members) <= 2:
        return members
    own = points[members]
    widest = np.argmax(own.max(axis=0) - own.min(axis=0))
    order, half = np.argsort(own[:, widest], kind="stable"), len(members) // 2
    return np.concatenate([spread_out(points, members[order[:half]]), spread_out(points, members[order[half:]])])


class CountTree:
    """An R-tree over points; each box has two below it, down to single points.

    A level has the highest count per group, the smallest set size, and the
    component of each box, -1 where its points are in several.
    """

    def __init__(self, points: np.ndarray, sizes: np.ndarray, components: np.ndarray):
        full = 1 << max(0, len(points) - 1).bit_length()
        points = np.concatenate([points, np.zeros((full - len(points), points.shape[1]), points.dtype)])
        sizes = np.concatenate([sizes, np.full(full - len(sizes), 2**40)])
        components = np.concatenate([components, np.full(full - len(components), components[0])])
        self.order = spread_out(points, np.arange(full))
        self.levels = [(points[self.order], sizes[self.order], components[self.order])]
        while len(self.levels[-1][1]) > 1:
            high, least, component = self.levels[-1]
            same = component[::2] == component[1::2]
            self.levels.append((np.maximum(high[::2], high[1::2]), np.minimum(least[::2], least[1::2]), np.where(same, component[::2], -1)))

    def close_pairs(self, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Pairs of points in different components whose counts allow for that similarity; and how near they are."""
        waiting = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            level, a, b = waiting.pop()
            if len(a) > PAIRS:
                waiting += [(level, a[PAIRS:], b[PAIRS:])]
                a, b = a[:PAIRS], b[:PAIRS]
            high, least, component = self.levels[level]
            apart = (component[a] != component[b]) | (component[a] < 0)
            a, b = a[apart], b[apart]
            common = np.minimum(high[a], high[b]).sum(axis=1, dtype=np.int64)
            near = (100 + percent) * common >= percent * (least[a] + least[b])
            a, b = a[near], b[near]
            if not level:
                yield self.order[a], self.order[b], common[near] / (least[a] + least[b])
            elif len(a):
                below = [(2 * a + i, 2 * b + j) for i in (0, 1) for j in (0, 1)]
                a, b = (np.concatenate(side) for side in zip(*below, strict=True))
                waiting.append((level - 1, a[a <= b], b[a <= b]))


def nearest_partners(a: np.ndarray, b: np.ndarray, near: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point in any of the pairs, the nearest one that it is paired with."""
    a, b, near = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([near, near])
    order = np.lexsort((b, -near, a))
    first = order[np.diff(a[order], prepend=-1) > 0]
    return a[first], b[first]


def pairs_still_apart(members: DataFrame, traits: DataFrame, percent: int, nearest: bool) -> DataFrame:
    """Pairs (``a``, ``b``) within each ``block`` that may be similar and are in different components.

    ``members``: ``block``, ``node``, ``component``, ``hub`` (the node that all others are
    compared with already) and ``n``, the members of the block; ``traits``: ``size`` and
    ``point`` of each node. Blocks are dealt to tasks by their hash; one of many
    parts goes out as all pairs of its parts. With ``nearest``, only one partner
    for each node is returned from each batch of pairs.
    """
    parts = F.ceil(F.col("n") / PART_POINTS).cast("int")
    own = F.pmod(F.xxhash64("node"), parts)
    split = members.withColumn("own", own.cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    split = split.select("*", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    tasks = max(1, split.count() // 20_000)
    dealt = split.withColumn("task", F.pmod(F.xxhash64("block", "low", "high"), F.lit(tasks)))
    # A node is in many blocks, but each task gets its point once.
    known = dealt.select(F.col("task").alias("to"), F.col("node").alias("id")).distinct()
    known = known.join(traits.withColumnRenamed("node", "id"), "id")

    def join(table: pa.Table, known: pa.Table) -> pa.Table:
        found = []
        known = known.sort_by("id")
        table = table.sort_by([(name, "ascending") for name in ("block", "low", "high")])
        keys = np.stack([table[name].to_numpy() for name in ("block", "low", "high")])
        node, component = table["node"].to_numpy(), table["component"].to_numpy()
        at, sizes = np.searchsorted(known["id"].to_numpy(), node), known["size"].to_numpy()
        _, component = np.unique(component, return_inverse=True)
        own, central = table["own"].to_numpy(), node == table["hub"].to_numpy()
        every, size = count_points(known["point"], sizes), sizes[at]
        cuts = np.flatnonzero((keys[:, 1:] != keys[:, :-1]).any(axis=0)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(node)], strict=True):
            for a, b, near in CountTree(every[at[begin:end]], size[begin:end], component[begin:end]).close_pairs(percent):
                a, b = a + begin, b + begin
                new = ~central[a] & ~central[b] & ((own[a] != own[b]) | (keys[1, begin] == keys[2, begin]))
                a, b = nearest_partners(a[new], b[new], near[new]) if nearest else (a[new], b[new])
                found.append(np.stack([np.maximum(node[a], node[b]), np.minimum(node[a], node[b])]))
        pairs = np.unique(np.concatenate([np.zeros((2, 0), np.int64), *found], axis=1), axis=1)
        return pa.table({"a": pairs[0], "b": pairs[1]})

    return dealt.groupBy("task").cogroup(known.groupBy("to")).applyInArrow(join, "a long, b long")


def linked_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Link documents that have at least that share of their word shingles in common.

    Words are runs of anything but ASCII white space, with A-Z in lower case; the
    share is that of the union of both sets. One row per document: ``doc_id`` (a whole number),
    ``n_shingles`` and ``component_id``, the smallest id that links lead to, itself
    included. A null or wordless text has an empty set and no links. A row without
    an id has no component. Rows that repeat an id go by their own texts, but sets
    whose smallest id is the same are in one component.
    """
    features = with_text_columns(docs, lambda texts: set_columns(texts, shingle_words), "size long, code long, proof long, point binary", text_column, [id_column])
    features = saved(features.select(F.col(f"row.`{id_column}`").cast("long").alias("doc_id"), "size", "code", "proof", "point"))

    classes = saved(features.where("size > 0 and doc_id is not null").groupBy("code", "proof").agg(F.min("doc_id").alias("node")))
    one_each = features.withColumnRenamed("doc_id", "node").join(sent_if_small(classes.select("node")), "node", "left_semi")
    # The rarest shingles are a sixth of all; they are found in the texts again rather than stored.
    places = frequency_places(docs, shingle_words, text_column)
    texts = docs_by_node(docs, id_column, text_column).join(sent_if_small(classes.select("node")), "node", "left_semi")
    rarest = with_text_columns(texts, lambda batch: [rarest_shingles(batch, shingle_words, percent, places)], "rarest array<long>", "text", ["node"])
    members = rarest.select("row.node", F.explode("rarest").alias("block")).repartition("block")
    blocks = members.groupBy("block").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(blocks, "block"))
    central = members.groupBy("node").agg(F.sum("n").alias("near"))
    traits = saved(one_each.join(central, "node").select("node", "size", "point").dropDuplicates(["node"]))
    hubs = members.join(central, "node").groupBy("block").agg(F.max_by("node", F.struct("near", "node")).alias("hub"))
    members = saved(members.join(hubs, "block"))

    first = members.where("node != hub").select(F.greatest("node", "hub").alias("a"), F.least("node", "hub").alias("b")).distinct()
    for side in ("a", "b"):
        first = first.join(traits.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col("point").alias(f"point_{side}")), side)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size_a, size_b = batch["size_a"].to_numpy(), batch["size_b"].to_numpy()
            common = np.minimum(count_points(batch["point_a"], size_a), count_points(batch["point_b"], size_b)).sum(axis=1)
            yield batch.select(["a", "b"]).filter(pa.array((100 + percent) * common >= percent * (size_a + size_b)))

    first = saved(first.mapInArrow(near, "a long, b long"))
    links = confirmed_links(docs, first, shingle_words, percent, id_column, text_column)
    found = connected_components(links)

    def apart() -> DataFrame:
        labels = members.where("n > 2").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
        several = labels.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
        return saved(labels.join(several.select("block"), "block", "left_semi"))

    # Nearest partners link most components that belong together; then every pair that is left.
    for nearest in (True, False):
        pairs = saved(pairs_still_apart(apart(), traits, percent, nearest).distinct())
        more = confirmed_links(docs, pairs, shingle_words, percent, id_column, text_column)
        found = connected_components(found.toDF("a", "b").union(more))

    nodes = classes.select("code", "proof", "node").join(found, "node", "left").select("code", "proof", F.coalesce("component", "node").alias("component"))
    out = features.select("doc_id", "size", "code", "proof").join(nodes, ["code", "proof"], "left")
    return out.select("doc_id", F.col("size").alias("n_shingles"), F.expr("CASE WHEN doc_id IS NOT NULL THEN coalesce(component, doc_id) END").alias("component_id"))


def docs_by_node(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The documents as ``node`` and ``text``."""
    return docs.select(F.col(f"`{id_column}`").cast("long").alias("node"), F.col(f"`{text_column}`").cast("string").alias("text"))


def confirmed_links(docs: DataFrame, pairs: DataFrame, shingle_words: int, percent: int, id_column: str, text_column: str) -> DataFrame:
    """The pairs of ids (``a``, ``b``) whose whole shingle sets are that similar."""

    def sets(texts: pa.Array) -> list:
        shingles, counts = shingle_sets(texts, shingle_words)
        return [lists(shingles.view(np.int64), counts)]

    wanted = sent_if_small(saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    texts = docs_by_node(docs, id_column, text_column).join(wanted, "node", "left_semi")
    whole = with_text_columns(texts, sets, "shingles array<long>", "text", ["node"]).select("row.node", "shingles")
    first = whole.toDF("a", "first").join(sent_if_small(pairs), "a")
    second = whole.toDF("b", "second").join(sent_if_small(pairs.select("b").distinct()), "b")
    common = F.size(F.array_intersect("first", "second"))
    return first.join(second, "b").where(100 * common >= percent * (F.size("first") + F.size("second") - common)).select("a", "b")


def linked_by_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by at least 85 % of their four-word shingles."""
    return linked_documents(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=4, percent=85)
