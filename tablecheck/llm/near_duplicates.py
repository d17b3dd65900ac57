"""Near-duplicate documents by word shingles, found with MinHash and odd sketches.

Documents with equal shingle sets are one class from the start. Classes that
agree on a band of MinHash values are candidates. An odd sketch rules most false
ones out: the smallest shingle in each of 2048 ranges of the hash is a MinHash
sample, every sample flips one bit of a bitmap, and the number of bits that
differ between two bitmaps bounds how many samples, and so shingles, differ. The
rest is confirmed on the whole sets.

A band may be shared by any number of classes. Its members are first compared
with the most central of them, which links nearly all that belong together;
pairs of members are only compared where members of one band are then still in
different components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.graph import connected_components, saved, sent_if_small
from tablecheck.llm.texts import LOWER, Words, mixed, with_text_columns

ROWS = 4
#: MinHash samples, and bits, of an odd sketch.
SAMPLES = 2048
_RANDOM = np.random.Generator(np.random.PCG64(5))
MULTIPLIERS = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def bands_for(similarity: float, missed: float = 1e-6) -> int:
    """Bands of ``ROWS`` samples that miss a pair of that similarity with at most that chance."""
    return int(np.ceil(np.log(missed) / np.log1p(-(similarity**ROWS))))


def alike(similarity: float) -> str:
    """SQL: may the sets behind two sketches (``a``, ``b``) be that similar?

    At that similarity the union has (|a| + |b|) / (1 + similarity) shingles.
    How many ranges it fills follows from that and from the ranges that each
    set fills; a share ``similarity`` of their samples is then common, give or
    take four and a half standard deviations for the shingles that are nobody's smallest.
    """
    bits = " + ".join(f"bit_count(a.sketch[{i}] ^ b.sketch[{i}])" for i in range(SAMPLES // 64))
    filled = f"({SAMPLES} * (1 - exp(-({{}}) / {SAMPLES})))"
    union = f"((a.size + b.size) / {1 + similarity})"
    ranges = f"((a.samples + b.samples) / 2 * {filled.format(union)} / {filled.format('(a.size + b.size) / 2')})"
    spread = f"sqrt({ranges} * {similarity * (1 - similarity)} * greatest(0, 1 - {ranges} / {union}))"
    sizes = f"least(a.size, b.size) >= {similarity - 1e-9} * greatest(a.size, b.size)"
    return f"{sizes} and {bits} <= a.samples + b.samples - {2 * similarity} * {ranges} + 9 * {spread} + 0.5"


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every text, text after text, and how many each has.

    A text of fewer words than ``size`` has one shingle, all its words; one without words has none.
    """
    words = Words(texts, LOWER)
    starts, codes = words.windows(size)
    bounds = np.searchsorted(starts, words.first)
    sets = []
    for i, n in enumerate(np.diff(words.first)):
        if 0 < n < size:
            own = words.code[words.first[i] : words.first[i + 1]]
            sets.append(mixed(np.array([sum(int(c) * 3 ** (k + 1) for k, c in enumerate(own)) % 2**64], np.uint64) + np.uint64(n)))
        else:
            sets.append(np.unique(codes[bounds[i] : bounds[i + 1]]))
    return np.concatenate([np.zeros(0, np.uint64), *sets]), np.array([len(s) for s in sets], np.int64)


def set_codes(shingles: np.ndarray, counts: np.ndarray) -> pa.Array:
    """One code for each whole set, null for an empty one."""
    full = np.flatnonzero(counts)
    codes = np.zeros(len(counts), np.uint64)
    if len(full):
        codes[full] = mixed(np.add.reduceat(mixed(shingles), (np.cumsum(counts) - counts)[full]) + counts[full].astype(np.uint64))
    return pa.array(codes.view(np.int64), mask=counts == 0)


def band_keys(shingles: np.ndarray, counts: np.ndarray, bands: int) -> pa.Array:
    """A code for each band of MinHash values; no bands for an empty set."""
    full = np.flatnonzero(counts)
    keys = np.zeros((len(full), bands), np.uint64)
    for k in range(bands * ROWS if len(full) else 0):
        least = np.minimum.reduceat(shingles * MULTIPLIERS[k], (np.cumsum(counts) - counts)[full])
        keys[:, k // ROWS] = mixed(keys[:, k // ROWS] + mixed(least + np.uint64(k)))
    ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64).ravel()))


def odd_sketches(shingles: np.ndarray, counts: np.ndarray) -> list:
    """Per set, whose shingles are sorted: the number of samples, and the bitmap."""
    row = np.repeat(np.arange(len(counts)), counts)
    place = row * SAMPLES + (shingles // np.uint64(2**64 // SAMPLES)).astype(np.int64)
    first = np.diff(place, prepend=-1) > 0
    row, bit = row[first], (mixed(shingles[first]) % np.uint64(SAMPLES)).astype(np.int64)
    maps = []
    for at in range(0, len(counts), 1024):
        own = slice(*np.searchsorted(row, [at, at + 1024]))
        flips = np.bincount((row[own] - at) * SAMPLES + bit[own], minlength=min(1024, len(counts) - at) * SAMPLES)
        maps.append(np.packbits((flips & 1).astype(bool)).view(np.int64))
    bitmaps = np.concatenate([np.zeros(0, np.int64), *maps])
    ends = np.arange(len(counts) + 1) * (SAMPLES // 64)
    return [np.bincount(row, minlength=len(counts)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(bitmaps))]


def near_duplicates(docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group documents whose sets of word shingles have at least that Jaccard similarity.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    One row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, itself included) and ``kept`` (it has
    that id). A null or wordless text has an empty set and no links. A row
    without an id takes part in links, is not kept unless it stands alone, and
    names no component. Rows that repeat an id share its fate.
    """
    bands = bands_for(similarity)

    def describe(texts: pa.Array) -> list:
        sets = shingle_sets(texts, shingle_words)
        return [sets[1], set_codes(*sets), band_keys(*sets, bands), *odd_sketches(*sets)]

    features = with_text_columns(docs, describe, "size long, node long, bands array<long>, samples long, sketch array<long>", text_column, [id_column])
    features = saved(features.select(F.col(f"row.`{id_column}`").alias("doc_id"), "size", "node", "bands", "samples", "sketch"))
    known = features.where("node is not null")

    members = known.select("node", F.posexplode("bands").alias("band", "key")).distinct()
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = saved(members.join(shared, ["band", "key"]))
    central = members.groupBy("node").agg(F.sum("n").alias("near"))
    traits = known.select("node", "size", "samples", "sketch", "bands").join(central, "node").dropDuplicates(["node"])
    traits = saved(traits.select("node", "near", F.struct("node", "size", "samples", "sketch", "bands").alias("is")))
    members = members.join(traits, "node")
    hubs = members.groupBy("band", "key").agg(F.max_by(F.col("is"), F.struct("near", "node")).alias("b"))

    def linked(pairs: DataFrame) -> DataFrame:
        return confirmed(pairs, candidate_sets(docs, pairs, shingle_words, text_column), similarity)

    first = members.select("band", "key", F.col("is").alias("a")).join(hubs, ["band", "key"]).where(f"a.node != b.node and {alike(similarity)}")
    found = connected_components(linked(distinct_pairs(first)))

    labels = members.select("band", "key", "is", "node").join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    main = hubs.select("band", "key", F.col("b.node").alias("node")).join(found, "node", "left").select("band", "key", F.coalesce("component", "node").alias("main"))
    labels = labels.join(main, ["band", "key"])
    outside = labels.where("component != main").alias("x")
    pairs = outside.join(labels.alias("y"), F.expr("x.band = y.band and x.key = y.key and x.component != y.component and (y.component = y.main or x.node > y.node)"))
    second = distinct_pairs(pairs.select("x.band", F.col("x.is").alias("a"), F.col("y.is").alias("b")).where(f"{alike(similarity)} and forall(slice(zip_with(a.bands, b.bands, (i, j) -> i != j), 1, band), other -> other)"))
    if not second.isEmpty():
        found = connected_components(found.toDF("a", "b").union(linked(second)))

    ids = features.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("least"))
    ids = ids.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = ids.groupBy("component").agg(F.min("least").alias("component_id"))
    by_node = ids.join(smallest, "component").select("node", "component_id")
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    out = features.join(by_node, "node", "left").select("doc_id", F.col("size").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.expr("doc_id <=> component_id"))


def distinct_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair of nodes (``a.node``, ``b.node``) once, whichever comes first."""
    return saved(pairs.select(F.greatest("a.node", "b.node").alias("a"), F.least("a.node", "b.node").alias("b")).distinct())


def candidate_sets(docs: DataFrame, pairs: DataFrame, size: int, text_column: str) -> DataFrame:
    """The whole shingle sets of the classes in ``pairs`` (``a``, ``b``)."""

    def sets(batch: pa.Array) -> list:
        shingles, counts = shingle_sets(batch, size)
        ends = np.concatenate([[0], np.cumsum(counts)])
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(shingles.view(np.int64)))]

    coded = with_text_columns(docs, lambda texts: [set_codes(*shingle_sets(texts, size))], "node long", text_column, [text_column])
    wanted = sent_if_small(saved(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()))
    texts = coded.select("node", F.col(f"row.`{text_column}`").alias("text")).join(wanted, "node", "left_semi").dropDuplicates(["node"])
    return saved(with_text_columns(texts, sets, "shingles array<long>", "text", ["node"]).select("row.node", "shingles"))


def confirmed(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs of classes (``a``, ``b``) whose whole shingle sets are that similar."""
    first = sets.toDF("a", "first").join(sent_if_small(pairs), "a")
    both = first.join(sets.toDF("b", "second").join(sent_if_small(pairs.select("b").distinct()), "b"), "b")
    common = F.size(F.array_intersect("first", "second"))
    return both.where(100 * common >= round(100 * similarity) * (F.size("first") + F.size("second") - common)).select("a", "b")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, similarity=0.85)
