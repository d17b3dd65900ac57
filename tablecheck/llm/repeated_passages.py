"""Removal of passages that occur more than once in a corpus.

All word suffixes of all documents form one suffix tree; a passage of ``size``
words occurs again exactly if a node at that depth has two leaves. The tree is
never built whole. Each suffix belongs to the branch of its *anchor*, the run
of 8 words with the smallest code among its first ``size`` words, so equal
passages always share a branch, and neighbouring suffixes mostly share one too.
Only branches with two anchors are followed down to depth ``size``, where the
nodes with two leaves are the repeats.

Documents are dealt into blocks of a few megabytes. A block sends each branch
or node once, however often it has it, so that a passage found everywhere costs
one short row for each block. Repeats are told by two independent 64-bit codes of
their words: one alone would meet by chance in a corpus of 10^13 runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablecheck.llm.texts import PLAIN, Words, covered, pieces

BLOCK_BYTES = 8_000_000
ANCHOR_WORDS = 8
#: Base of the second code.
PROOF = 0xC2B2AE3D27D4EB4F


def anchors(words: Words, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per window of ``size`` words: its start, the position of its anchor, and the anchor's code."""
    run = min(ANCHOR_WORDS, size)
    starts, codes = words.windows(run)
    least = np.full(len(words.code), 2**64 - 1, np.uint64)
    least[starts] = codes
    code, place, width = least, np.arange(len(least)), 1
    while width < size - run + 1:
        step = min(width, size - run + 1 - width)
        right = code[step:] < code[:-step]
        place = np.where(right, place[step:], place[:-step])
        code, width = least[place], width + step
    begins = words.windows(size)[0]
    return begins, place[begins], code[begins]


def kept_text(words: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of every text, joined by single spaces."""
    chosen = np.flatnonzero(keep)
    row, size = words.row[chosen], (words.end - words.start)[chosen]
    gap = np.append(row[1:] == row[:-1], False)[: len(chosen)].astype(np.int64)
    ends = np.cumsum(size + gap)
    source = np.arange(ends[-1] if len(ends) else 0) + np.repeat(words.start[chosen] - (ends - size - gap), size + gap)
    data = words.data[np.minimum(source, max(0, len(words.data) - 1))]
    data[(ends - 1)[gap > 0]] = 0x20
    offsets = np.concatenate([[0], ends])[np.searchsorted(row, np.arange(len(words.first)))].astype(np.int32)
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data))


#: A run of words by its two codes.
NODE = np.dtype([("code", np.int64), ("proof", np.int64)])


def _runs(words: Words, size: int) -> np.ndarray:
    """Both codes of each run of ``size`` words, in the order of ``words.windows``."""
    codes, proofs = words.windows(size)[1], words.windows(size, PROOF)[1]
    runs = np.empty(len(codes), NODE)
    runs["code"], runs["proof"] = codes.view(np.int64), proofs.view(np.int64)
    return runs


def _once(block: int, found: list[np.ndarray]) -> pa.Table:
    """Each code (or pair of codes) of a block once, and whether the block has it again."""
    runs = np.concatenate(found) if found else np.zeros(0, NODE)
    columns = [runs[name] for name in NODE.names] if runs.dtype == NODE else [runs.view(np.int64)]
    order = np.lexsort(columns[::-1])
    columns = [column[order] for column in columns]
    new = np.ones(len(runs), bool)
    new[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    first = np.flatnonzero(new)
    again = np.diff(first, append=len(runs)) > 1
    return pa.table([np.full(len(first), block), *(column[first] for column in columns), again], names=["block", *NODE.names[: len(columns)], "again"])


def _repeated(nodes: DataFrame) -> DataFrame:
    """The codes of each block that occur twice, here or in another block."""
    codes = [name for name in NODE.names if name in nodes.columns]
    places = F.count("*").over(Window.partitionBy(*codes))
    return nodes.withColumn("places", places).where("again or places > 1").select("block", *codes)


def _parts(table: pa.Table) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in table.to_batches():
        for part, texts in pieces(batch, batch["text"]):
            yield part, Words(texts, PLAIN)


def _among(codes: np.ndarray, table: pa.Table) -> np.ndarray:
    """Which of the codes ``table`` has; of pairs, both at once."""
    if not len(table):
        return np.zeros(len(codes), bool)
    if codes.dtype != NODE:
        wanted = np.sort(table["code"].to_numpy().view(np.uint64))
        return wanted[np.minimum(np.searchsorted(wanted, codes), len(wanted) - 1)] == codes
    # Few pairs share a first code, so the second is compared with each of those in turn.
    table = table.sort_by("code")
    code, proof = (table[name].to_numpy() for name in NODE.names)
    at, end = (np.searchsorted(code, codes["code"], side=side) for side in ("left", "right"))
    found = np.zeros(len(codes), bool)
    while (open_ := np.flatnonzero((at < end) & ~found)).size:
        found[open_] = proof[at[open_]] == codes["proof"][open_]
        at[open_] += 1
    return found


def without_repeated_passages(docs: DataFrame, size: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove every word that lies in a run of ``size`` words which also starts anywhere else.

    Words are runs of anything but ASCII white space, compared as they are; all
    occurrences go, the first one too. One row per document: ``doc_id``,
    ``n_words``, ``n_removed`` and ``text``, the kept words joined by single
    spaces. A null text has no words. Rows that repeat an id, or are null
    there, are documents like any other; copies of a long text repeat each other.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{id_column}`").alias("doc_id"), text.alias("text"))
    blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    dealt = rows.groupBy("block")
    branch, leaf = "block long, code long, again boolean", "block long, code long, proof long, again boolean"

    def branches(table: pa.Table) -> pa.Table:
        found = []
        for _, words in _parts(table):
            _, place, code = anchors(words, size)
            found.append(code[np.unique(place, return_index=True)[1]])
        return _once(table["block"][0].as_py(), found or [np.zeros(0, np.uint64)])

    def leaves(table: pa.Table, shared: pa.Table) -> pa.Table:
        found = []
        for _, words in _parts(table) if len(shared) else ():
            found.append(_runs(words, size)[_among(anchors(words, size)[2], shared)])
        return _once(table["block"][0].as_py() if len(table) else 0, found)

    def removal(table: pa.Table, repeats: pa.Table) -> pa.Table:
        out = []
        for part, words in _parts(table):
            gone = covered(words.windows(size)[0][_among(_runs(words, size), repeats)], size, len(words.code))
            removed = np.bincount(words.row[gone], minlength=len(part))
            out.append(pa.table([part["doc_id"], np.diff(words.first), removed, kept_text(words, ~gone)], names=["doc_id", "n_words", "n_removed", "text"]))
        return pa.concat_tables(out)

    shared = _repeated(dealt.applyInArrow(branches, branch))
    repeats = _repeated(dealt.cogroup(shared.groupBy("block")).applyInArrow(leaves, leaf))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return dealt.cogroup(repeats.groupBy("block")).applyInArrow(removal, f"doc_id {kind}, n_words long, n_removed long, text string")


def unrepeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur twice, as a checksum."""
    kept = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
