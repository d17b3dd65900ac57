"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier over
byte trigrams tells the languages with a 1 from those with a 0, by the log ratio
of the two groups' trigram frequencies. A text goes to the language whose
codeword has the smallest logistic loss over all bits, weighted by how well each
bit's groups are apart; a small lead over the second language marks an
ambiguous text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.texts import pieces, utf8, with_text_columns

BUCKETS = 1 << 15
UNKNOWN = "und"
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint32)
_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of each byte trigram (``BUCKETS`` where a text ends first), and where texts begin."""
    data, offsets = utf8(texts)
    low = np.append(_LOWER[data], np.zeros(2, np.uint32))
    code = low[:-2] | low[1:-1] << np.uint32(8) | low[2:] << np.uint32(16)
    bucket = ((code * np.uint32(2654435761)) >> np.uint32(17)).astype(np.int64)
    for back in (1, 2):
        ends = offsets[1:] - back
        bucket[ends[ends >= offsets[:-1]]] = BUCKETS
    return bucket, offsets


def codewords(languages: int) -> np.ndarray:
    """A row of +1 and -1 per language: all splits of few languages, random ones of many."""
    if languages <= 5:
        bits = np.arange(1, 2 ** (languages - 1))
        return np.array([(bits >> k & 1) * 2 - 1 for k in range(languages)])
    random = np.random.default_rng(languages)
    return np.stack([random.permutation(np.arange(languages) % 2 * 2 - 1) for _ in range(15 + 5 * languages.bit_length())], axis=1)


class LanguageModel:
    """Codewords, and per bit the trigram weights and the weight of its loss."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages, self.codes = languages, codewords(len(languages))
        share = (counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True)
        one = np.stack([share[self.codes[:, b] > 0].mean(axis=0) for b in range(self.codes.shape[1])]) if self.codes.size else np.zeros((0, BUCKETS))
        zero = np.stack([share[self.codes[:, b] < 0].mean(axis=0) for b in range(self.codes.shape[1])]) if self.codes.size else one
        self.weights = np.concatenate([np.log(one / zero), np.zeros((len(one), 1))], axis=1).astype(np.float32)
        self.trust = np.abs(one - zero).sum(axis=1) / 2

    def predict(self, texts: pa.Array) -> list:
        """Per text: language, score from 0 to 1, and whether another language is close."""
        bucket, offsets = trigrams(texts)
        full = np.flatnonzero(np.diff(offsets))
        margins = np.zeros((len(texts), len(self.weights)))
        for b, weights in enumerate(self.weights if len(full) else ()):
            margins[full, b] = np.add.reduceat(weights[bucket], offsets[full])
        margins /= np.sqrt(np.maximum(1, np.diff(offsets)))[:, None]
        losses = np.stack([np.logaddexp(0, -margins * code) @ self.trust for code in self.codes], axis=1)
        chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chances /= chances.sum(axis=1, keepdims=True)
        best = chances.argmax(axis=1)
        score = chances.max(axis=1)
        letters = np.zeros(len(texts), bool)
        if len(full):
            letters[full] = np.logical_or.reduceat(_LETTER[utf8(texts)[0]], offsets[full])
        for i in np.flatnonzero(~letters):
            letters[i] = any(map(str.isalpha, texts[int(i)].as_py() or ""))
        names = [self.languages[k] if known else UNKNOWN for k, known in zip(best, letters, strict=True)]
        return [names, np.where(letters, score, 0.0), ~letters | (score < 0.5)]


def fit_languages(labelled: DataFrame, text_column: str = "text", language_column: str = "lang") -> LanguageModel:
    """Learn from the trigram counts of all rows that have a language.

    Tasks count, and only one row per language and trigram bucket is shuffled from each.
    """
    rows = labelled.where(F.col(f"`{language_column}`").isNotNull()).select(F.col(f"`{text_column}`").cast("string").alias("text"), F.col(f"`{language_column}`").cast("string").alias("lang"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for part, texts in pieces(batch, batch["text"]):
                bucket, offsets = trigrams(texts)
                names, which = np.unique(part["lang"].to_numpy(zero_copy_only=False).astype(str), return_inverse=True)
                place = np.repeat(which, np.diff(offsets)) * (BUCKETS + 1) + bucket
                found = np.bincount(place, minlength=len(names) * (BUCKETS + 1)).reshape(len(names), -1)
                for name, own in zip(names, found, strict=True):
                    totals[name] = totals.get(name, 0) + own[:BUCKETS]
        for name, own in totals.items():
            used = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used), pa.array(own[used])], ["lang", "bucket", "n"])

    counts = rows.mapInArrow(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    if counts.empty:
        return LanguageModel([UNKNOWN], np.zeros((1, BUCKETS)))
    table = counts.pivot(index="lang", columns="bucket", values="n").reindex(columns=range(BUCKETS)).fillna(0)
    table = table.loc[table.sum(axis=1).sort_values(ascending=False, kind="stable").index]
    return LanguageModel(table.index.tolist(), table.to_numpy())


def identify_languages(docs: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """Add the language of every whole text.

    One row per document: ``row`` (its columns), ``lang_pred``, ``score`` and
    ``ambiguous``. A text that is null or has no letter is ``und``, with score
    0, and ambiguous. Without any labelled text every language is ``und``.
    """
    return with_text_columns(docs, model.predict, "lang_pred string, score double, ambiguous boolean", text_column)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted languages; a quarter of the documents, by id, is held out from training."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("row.doc_id", "row.held_out", "lang_pred", "score", "ambiguous")
