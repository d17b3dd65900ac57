"""The best documents for each query text, by exact search in ball trees.

A document is a sparse vector of term scores, a query a set of terms, and the
document's score the inner product of both. Tasks put their documents, a few
thousand at a time, into trees of balls. No document in a ball scores more for a
query than the ball's centre does, plus its radius times the length of the query.
Balls are searched from the highest such bound down until it falls below the
lowest score still wanted. Bounds are rounded up by more than their arithmetic
can err; documents are scored in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablecheck.llm.texts import ALNUM_LOWER, Words, pieces, with_text_columns

#: Terms, over all its queries, of a block of queries; each block searches all documents.
BLOCK_TERMS = 50_000
TREE_DOCUMENTS = 8192
LEAF_DOCUMENTS = 128
#: Allowance for rounding, relative to the squared lengths of the vectors.
SLACK = 1e-9


class Queries:
    """A block of queries: their ids, and the terms of each as places in ``vocabulary``."""

    def __init__(self, rows: list):
        self.ids = [row.item for row in rows]
        sizes = [len(row.terms) for row in rows]
        codes = np.concatenate([np.array(row.terms, np.int64) for row in rows]).view(np.uint64)
        self.vocabulary, self.terms = np.unique(codes, return_inverse=True)
        self.first = np.cumsum(sizes) - sizes
        self.norms = np.sqrt(sizes)

    def postings(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term and number of occurrences, for the terms that any query has."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.code), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == words.code
        pair, count = np.unique(words.row[known] * len(self.vocabulary) + at[known], return_counts=True)
        return pair // len(self.vocabulary), pair % len(self.vocabulary), count


def query_blocks(queries: DataFrame, id_column: str, text_column: str) -> Iterator[Queries]:
    """The queries that have terms, in blocks of bounded size."""

    def distinct_terms(texts: pa.Array) -> list:
        words = Words(texts, ALNUM_LOWER)
        return [pa.array([np.unique(words.code[a:b]).view(np.int64) for a, b in zip(words.first, words.first[1:])], pa.list_(pa.int64()))]

    rows = with_text_columns(queries, distinct_terms, "terms array<long>", text_column, [id_column])
    rows = rows.where("size(terms) > 0").select(F.col(f"row.`{id_column}`").alias("item"), "terms").distinct()
    block, size = [], 0
    for row in rows.toLocalIterator():
        if block and size + len(row.terms) > BLOCK_TERMS:
            yield Queries(block)
            block, size = [], 0
        block.append(row)
        size += len(row.terms)
    if block:
        yield Queries(block)


def term_statistics(texts: DataFrame, queries: Queries) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents that hold each term of the queries."""
    size = len(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 2, np.int64)
        for batch in batches:
            for _, part in pieces(batch, batch["text"]):
                words = Words(part, ALNUM_LOWER)
                total[:size] += np.bincount(queries.postings(words)[1], minlength=size)
                total[size:] += [np.count_nonzero(np.diff(words.first)), len(words.code)]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 2)), pa.array(total)], ["term", "n"])

    found = np.zeros(size + 2, np.int64)
    for term, n in texts.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        found[term] = n
    return int(found[size]), int(found[size + 1]), found[:size]


class BallTree:
    """Documents, each with at least one term, in nested balls.

    ``row`` (ascending, a place in ``ids``), ``term`` and ``value`` are the entries of their vectors.
    """

    def __init__(self, ids: np.ndarray, row: np.ndarray, term: np.ndarray, value: np.ndarray, terms: int):
        rows, self.count = np.unique(row, return_counts=True)
        self.documents, self.begin = ids[rows], np.cumsum(self.count) - self.count
        self.term, self.value = term, value
        self.squares = np.add.reduceat(value.astype(float) ** 2, self.begin)
        self.centres, self.radii, self.children, self.leaves = [], [], {}, {}
        self._add(np.arange(len(rows)), terms)
        self.centres = np.array(self.centres)

    def _entries(self, members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The entries of some documents, and where those of each begin."""
        count = self.count[members]
        first = np.cumsum(count) - count
        return np.arange(count.sum()) + np.repeat(self.begin[members] - first, count), first

    def _add(self, members: np.ndarray, terms: int) -> int:
        """Make a ball of some documents, and of each half of them; the number of the ball."""
        entries, first = self._entries(members)
        term, value = self.term[entries], self.value[entries].astype(float)

        def distances(point: np.ndarray) -> np.ndarray:
            return self.squares[members] - 2 * np.add.reduceat(value * point[term], first) + point @ point

        def place(member: int) -> np.ndarray:
            point = np.zeros(terms)
            own = slice(self.begin[member], self.begin[member] + self.count[member])
            point[self.term[own]] = self.value[own]
            return point

        centre = np.bincount(term, value, terms) / len(members)
        away = distances(centre)
        node = len(self.radii)
        self.centres.append(centre)
        self.radii.append(np.sqrt((np.maximum(away, 0) + SLACK * (self.squares[members] + centre @ centre)).max()))
        if len(members) <= LEAF_DOCUMENTS or away.max() <= SLACK * self.squares[members].max():
            self.leaves[node] = self.documents[members], term, self.value[entries], first
        else:
            one = distances(place(members[away.argmax()]))
            other = distances(place(members[one.argmax()]))
            order, half = np.argsort(one - other, kind="stable"), len(members) // 2
            self.children[node] = self._add(members[order[:half]], terms), self._add(members[order[half:]], terms)
        return node

    def bounds(self, queries: Queries) -> np.ndarray:
        """For each ball and query, at least the highest score in the ball."""
        inner = np.add.reduceat(self.centres[:, queries.terms], queries.first, axis=1)
        return (inner + np.outer(self.radii, queries.norms)) * (1 + SLACK) + 1

    def search(self, wanted: np.ndarray, bounds: np.ndarray, best: Best) -> None:
        """Add the documents that may be among the best for a query (``wanted``: which terms it has)."""
        balls = [(-bounds[0], 0)]
        while balls and -balls[0][0] >= best.least:
            _, node = heappop(balls)
            if node in self.leaves:
                documents, term, value, first = self.leaves[node]
                best.add(np.add.reduceat(np.where(wanted[term], value, 0), first), documents)
            for child in self.children.get(node, ()):
                heappush(balls, (-bounds[child], child))


class Best:
    """The ``count`` highest scores above 0 so far, and their documents; the smaller id first among equals."""

    def __init__(self, count: int):
        self.count, self.least = count, 1
        self.scores, self.documents = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, documents: np.ndarray) -> None:
        new = scores >= self.least
        if new.any():
            scores, documents = np.append(self.scores, scores[new]), np.append(self.documents, documents[new])
            order = np.lexsort((documents, -scores))[: self.count]
            self.scores, self.documents = scores[order], documents[order]
            if len(order) == self.count:
                self.least = int(self.scores[-1])


def best_documents(docs: DataFrame, queries: DataFrame, count: int = 50, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Rank all documents for every query text and return the best ``count``.

    Terms are runs of digits, ASCII letters and non-ASCII characters, with A-Z in
    lower case; each counts once in a query. Rare terms and frequent occurrences
    in short documents score high. One row per query and place: ``item_id``,
    ``rank`` (from 1), ``doc_id`` and ``score``. Equal scores go by ascending id, and
    documents that score 0 are left out. Ids of documents are whole numbers; one
    without an id counts in the statistics but is never returned. Texts without terms,
    or null, match nothing. Rows that repeat a query's id and terms are one query.
    Terms are told apart by codes of 64 bits.
    """
    texts = docs.select(F.col(f"`{id_column}`").cast("long").alias("doc_id"), F.col(f"`{text_column}`").cast("string").alias("text"))
    spark, found = docs.sparkSession, []
    named = StructType([StructField("query", LongType()), StructField("item_id", queries.select(f"`{item_column}`").schema[0].dataType)])
    for block in query_blocks(queries, item_column, item_text_column):
        start = len(found) * BLOCK_TERMS
        names = spark.createDataFrame([(start + i, item) for i, item in enumerate(block.ids)], named)
        best = best_of_tasks(texts, block, count)
        found.append(best.withColumn("query", F.col("query") + start).join(F.broadcast(names), "query"))
    empty = spark.createDataFrame([], named).select("query", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"), "item_id")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ranked = reduce(DataFrame.union, found or [empty]).withColumn("rank", rank).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", "doc_id", "score")


def best_of_tasks(texts: DataFrame, queries: Queries, count: int) -> DataFrame:
    """The best documents that each task has for each query of a block: ``query``, ``doc_id``, ``score``."""
    holding, all_terms, frequency = term_statistics(texts, queries)
    weights = np.floor(1000 * np.log((2 * holding + 2) / (2 * frequency + 1))).astype(np.int64)
    ends = np.append(queries.first[1:], len(queries.terms))

    def vectors(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        row, term, often = queries.postings(words)
        length = 50 + 50 * np.diff(words.first) * holding // max(all_terms, 1)
        return row, term, weights[term] * (1_000_000_000 * often // (1000 * often + 20 * length[row]))

    def search(ids: list, entries: list, best: list[Best]) -> None:
        row, term, value = map(np.concatenate, zip(*entries, strict=True))
        if len(row):
            tree = BallTree(np.concatenate(ids), row, term, value, len(queries.vocabulary))
            bounds = tree.bounds(queries)
            for i, own in enumerate(best):
                wanted = np.zeros(len(queries.vocabulary), bool)
                wanted[queries.terms[queries.first[i] : ends[i]]] = True
                tree.search(wanted, bounds[:, i], own)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [Best(count) for _ in queries.ids]
        ids, entries, size = [], [], 0
        for batch in batches:
            for part, part_texts in pieces(batch.filter(pc.is_valid(batch["doc_id"])), batch["text"].filter(pc.is_valid(batch["doc_id"]))):
                row, term, value = vectors(Words(part_texts, ALNUM_LOWER))
                ids.append(part["doc_id"].to_numpy())
                entries.append((row + size, term, value))
                size += len(part)
                if size >= TREE_DOCUMENTS:
                    search(ids, entries, best)
                    ids, entries, size = [], [], 0
        if size:
            search(ids, entries, best)
        columns = [np.repeat(np.arange(len(best)), [len(own.scores) for own in best]), np.concatenate([own.documents for own in best]), np.concatenate([own.scores for own in best])]
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "doc_id", "score"])

    return texts.mapInArrow(run, "query long, doc_id long, score long")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that are most relevant to each item of the benchmark."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
