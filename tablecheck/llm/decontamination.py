"""Benchmark passages in training text, by a positional inverted index.

The index is kept in segments, one for each few megabytes of documents: for
every word that a benchmark uses, the positions at which the segment has it.
A benchmark window is looked up from its rarest word in the segment: the
positions of its other words, less their offsets, are intersected with those of
the rarest one. A window of which the segment lacks a word is done at once.

Passages with words changed, added or left out are found by proximity: all but
``CHANGED`` words of a window must stand within ``GAP`` words of their places. One
of the window's ``CHANGED + 1`` rarest words is then among them, so only the
positions of these are looked at.

Benchmarks are small beside a corpus, so their windows travel to the segments.
They go in blocks of bounded size; a larger benchmark takes more blocks, each a
further step in the same pass over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.texts import ALNUM_LOWER, Words, covered, with_text_columns

#: Benchmark windows sent to the tasks at once, about 10 words of 8 bytes each.
BLOCK_WINDOWS = 200_000
#: Words of a window that a near match may lack, and how far the others may be from their places.
CHANGED = 2
GAP = 1


def item_windows(benchmark: DataFrame, size: int, id_column: str, text_column: str) -> DataFrame:
    """The distinct windows of each item: ``item``, ``words`` (codes, at most ``size``)."""

    def cut(texts: pa.Array) -> list:
        words = Words(texts, ALNUM_LOWER)
        codes = words.code.view(np.int64)
        out = []
        for a, b in zip(words.first, words.first[1:]):
            out.append([codes[i : min(i + size, b)].tolist() for i in range(a, max(b - size, a) + 1)] if b > a else [])
        return [pa.array(out, pa.list_(pa.list_(pa.int64())))]

    items = with_text_columns(benchmark, cut, "windows array<array<long>>", text_column, [id_column])
    return items.select(F.col(f"row.`{id_column}`").cast("string").alias("item"), F.explode("windows").alias("words")).distinct()


class Phrases:
    """A block of windows, to be looked up in index segments."""

    def __init__(self, windows: list[tuple[str | None, list[int]]], size: int):
        self.items = np.array([item for item, _ in windows], object)
        self.lengths = np.array([len(words) for _, words in windows])
        codes = np.zeros((len(windows), size), np.uint64)
        for row, (_, words) in zip(codes, windows, strict=True):
            row[: len(words)] = np.array(words, np.int64).view(np.uint64)
        self.inside = np.arange(size) < self.lengths[:, None]
        self.vocabulary, which = np.unique(codes[self.inside], return_inverse=True)
        self.terms = np.full(codes.shape, -1)
        self.terms[self.inside] = which

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All occurrences in a segment: window number, position of its first word; and the words of near matches."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.code), len(self.vocabulary) - 1)
        known = np.flatnonzero(self.vocabulary[at] == words.code)
        term = np.full(len(words.code), -2)
        term[known] = at[known]
        postings = known[np.argsort(term[known], kind="stable")]
        count = np.bincount(term[known], minlength=len(self.vocabulary))
        begin = np.cumsum(count) - count
        near = self._near(words, term, postings, begin, count)
        often = np.where(self.inside, count[self.terms], len(words.code) + 1)
        live = np.flatnonzero(often.min(axis=1))
        pivot = often[live].argmin(axis=1)
        rarest = self.terms[live, pivot]
        window = np.repeat(live, count[rarest])
        within = np.arange(len(window)) - np.repeat(np.cumsum(count[rarest]) - count[rarest], count[rarest])
        start = postings[np.repeat(begin[rarest], count[rarest]) + within] - np.repeat(pivot, count[rarest])
        last = start + self.lengths[window] - 1
        fits = (start >= 0) & (last < len(words.code))
        fits[fits] = words.row[start[fits]] == words.row[last[fits]]
        window, start = window[fits], start[fits]
        for k in range(self.terms.shape[1]):
            place = np.minimum(start + k, len(term) - 1)
            same = ~self.inside[window, k] | (term[place] == self.terms[window, k])
            window, start = window[same], start[same]
        return window, start, near

    def _near(self, words: Words, term: np.ndarray, postings: np.ndarray, begin: np.ndarray, count: np.ndarray) -> np.ndarray:
        """Positions of the words of all near matches of windows of full size."""
        size = self.terms.shape[1]
        room = size + 3 * GAP  # between texts, so that no match runs from one into the next
        place = np.arange(len(term)) + room * (words.row + 1)
        text = np.full(len(term) + room * (len(words.first) + 1), -2)
        text[place] = term
        full = np.flatnonzero(self.inside.all(axis=1)) if size > CHANGED else np.zeros(0, np.int64)
        order = np.argsort(count[self.terms[full]], axis=1, kind="stable")
        live = count[self.terms[full, order[:, CHANGED]]] > 0 if len(full) else full > 0
        full, order = full[live], order[live]

        def fitting(row: np.ndarray, start: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray]:
            missing = np.zeros(len(row), np.int64)
            for nth in range(size):
                k = order[row, nth]
                wanted, at = self.terms[full[row], k], start + k
                there = text[at] == wanted
                for step in range(1, gap + 1):
                    there |= (text[at - step] == wanted) | (text[at + step] == wanted)
                missing += ~there
                keep = missing <= CHANGED
                row, start, missing = row[keep], start[keep], missing[keep]
            return row, start

        found = []
        for nth in range(CHANGED + 1 if len(full) else 0):
            k = order[:, nth]
            rare = self.terms[full, k]
            row = np.repeat(np.arange(len(full)), count[rare])
            within = np.arange(len(row)) - np.repeat(np.cumsum(count[rare]) - count[rare], count[rare])
            start = place[postings[np.repeat(begin[rare], count[rare]) + within]] - k[row]
            row, start = fitting(row, start, 2 * GAP)
            for step in range(-GAP, GAP + 1):
                found.append(fitting(row, start + step, GAP))
        hit = np.zeros(len(text), bool)
        for row, start in found:
            for k in range(size):
                for step in range(-GAP, GAP + 1):
                    at = start + k + step
                    hit[at[text[at] == self.terms[full[row], k]]] = True
        return np.flatnonzero(hit[place])


def _add_hits(docs: DataFrame, phrases: Phrases) -> DataFrame:
    """Merge the hits of one block of windows into ``hits``, ``near_hits`` (word numbers) and ``items``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tablecheck.llm.texts import pieces

        for batch in batches:
            for part, texts in pieces(batch, batch["text"]):
                words = Words(texts, ALNUM_LOWER)
                window, start, near = phrases.find(words)
                hit = np.flatnonzero(covered(start, phrases.lengths[window], len(words.code)))
                row = words.row[hit]
                hits, near_hits, items = part["hits"].to_pylist(), part["near_hits"].to_pylist(), part["items"].to_pylist()
                for i in np.unique(words.row[near]):
                    near_hits[i] = sorted({*near_hits[i], *(near[words.row[near] == i] - words.first[i]).tolist()})
                for i in np.unique(row):
                    hits[i] = sorted({*hits[i], *(hit[row == i] - words.first[i]).tolist()})
                    own = phrases.items[np.unique(window[words.row[start] == i])]
                    items[i] = sorted({*items[i], *(x for x in own if x is not None)})
                columns = [part["row"], part["text"], pa.array(np.diff(words.first)), pa.array(hits, pa.list_(pa.int64())), pa.array(near_hits, pa.list_(pa.int64())), pa.array(items, pa.list_(pa.string()))]
                yield pa.RecordBatch.from_arrays(columns, ["row", "text", "n_words", "hits", "near_hits", "items"])

    return docs.mapInArrow(run, docs.schema)


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10, text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Find every run of ``size`` benchmark words in every document.

    Words are runs of letters, digits and non-ASCII characters, with A-Z in
    lower case. An item with fewer words than ``size``, but at least one, is
    looked for as a whole. One row per document: ``row`` (its columns),
    ``n_words``, ``hits`` (numbers of its words, from 0, that lie in any
    occurrence), ``near_hits`` (numbers of its words in any run that differs in at
    most ``CHANGED`` words, the others within ``GAP`` words of their places; none
    for items shorter than ``size``) and ``items`` (ids, as text, of the items with
    an occurrence, sorted). A null or wordless text has no words and no hits; items without
    words match nothing, and a null item id is not listed.
    """
    found = docs.select(F.struct("*").alias("row"), F.col(f"`{text_column}`").cast("string").alias("text"))
    empty = F.array().cast("array<long>")
    found = found.select("row", "text", F.lit(0).cast("long").alias("n_words"), empty.alias("hits"), empty.alias("near_hits"), F.array().cast("array<string>").alias("items"))
    block: list = []
    none = True
    for window in item_windows(benchmark, size, item_column, item_text_column).toLocalIterator():
        block.append((window.item, window.words))
        none = False
        if len(block) == BLOCK_WINDOWS:
            found, block = _add_hits(found, Phrases(block, size)), []
    if block or none:
        found = _add_hits(found, Phrases(block or [(None, [0])], size))
    return found.drop("text")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in ten-word passages of the benchmark, and of which items."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_passages(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.select(
        "row.doc_id",
        "n_words",
        F.size("hits").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
