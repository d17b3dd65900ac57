"""Secrets in text: fixed patterns, and a conditional random field for the rest.

The field tags every word as begin (B), inside (I) or outside (O) of a secret,
from its shape, the words beside it and a trait of the whole text. It learns
from short excerpts around matches of the patterns, without seeing the patterns,
and so also tags words that look and stand like secrets but match none.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.texts import LOWER, Words, hashed_sample, with_text_columns

#: Kind, pattern, and the group whose length must reach the number.
PATTERNS = (
    ("assign", re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]{12,}"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
KINDS = [kind for kind, *_ in PATTERNS]
#: Excerpts with a match, and as many without, that the field is trained on.
EXCERPTS = 400
EXCERPT_CHARS = 120
HINT = r"(?i)(password|passwd|secret|token|api_?key)[\"']? *[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"
B, INSIDE, O = range(3)
#: Features of a word: own shape, shapes before and after, words before and two before, share of digits in the text.
SHAPES, WORDS = 512, 2048
SIZES = (SHAPES, SHAPES, SHAPES, WORDS, WORDS, 4)
STARTS = np.cumsum([0, *SIZES[:-1]])
_CLASSES = np.array([[chr(b).isdigit(), chr(b).isupper(), chr(b).islower(), not chr(b).isalnum()] if b < 128 else [False, False, True, False] for b in range(256)])


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches as (start, kind number, end), in order; leftmost without overlaps for each kind."""
    return sorted((m.start(), k, m.end()) for k, (_, pattern, group, least) in enumerate(PATTERNS) for m in pattern.finditer(text) if len(m[group]) >= least)


def features(words: Words) -> np.ndarray:
    """Feature numbers of every word, a row each."""
    n = len(words.code)
    if not n:
        return np.zeros((0, len(SIZES)), np.int64)
    has = np.add.reduceat(np.pad(_CLASSES[words.data], ((0, 1), (0, 0))).astype(np.int32), np.stack([words.start, words.end], 1).ravel(), axis=0)[::2]
    length = np.searchsorted([6, 10, 14, 20, 28], words.end - words.start, side="right")
    shape = length + 8 * np.minimum(3, 8 * has[:, 0] // (words.end - words.start)) + 32 * (has[:, 1] > 0) + 64 * (has[:, 2] > 0) + 128 * np.minimum(3, has[:, 3])
    word = (words.code % np.uint64(WORDS - 1)).astype(np.int64) + 1

    def beside(values: np.ndarray, by: int) -> np.ndarray:
        """The value of the word ``by`` places before; 0 outside the text."""
        out = np.zeros(n, np.int64)
        here, there = (slice(by, None), slice(None, n - by)) if by > 0 else (slice(None, by), slice(-by, None))
        out[here] = np.where(words.row[here] == words.row[there], values[there], 0)
        return out

    digits = np.bincount(words.row, has[:, 0] > 0, len(words.first) - 1) / np.maximum(1, np.diff(words.first))
    return np.stack([shape, beside(shape, 1), beside(shape, -1), beside(word, 1), beside(word, 2), np.searchsorted([0.02, 0.1, 0.4], digits)[words.row]], axis=1) + STARTS


def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(values - top).sum(axis=axis, keepdims=True))).squeeze(axis)


class SecretTagger:
    """A linear-chain conditional random field over words."""

    def __init__(self, texts: list[str], steps: int = 60):
        self.weights = np.zeros((sum(SIZES), 3))
        self.moves = np.zeros((3, 3))
        self.weights[:, O] += 1 / len(SIZES)
        words = Words(pa.array(texts, pa.string()), LOWER)
        if len(words.code):
            self._fit(features(words), self._tags(texts, words), words, steps)
        self.bonus = max(0.0, float((self.moves - self.moves[O, O]).max()))

    @staticmethod
    def _tags(texts: list[str], words: Words) -> np.ndarray:
        tags = np.full(len(words.code), O)
        for i, text in enumerate(texts):
            own = slice(words.first[i], words.first[i + 1])
            begin, end = (x[own] - words.offsets[i] for x in (words.start, words.end))
            for k, m in ((k, m) for k, (_, p, group, least) in enumerate(PATTERNS) for m in p.finditer(text) if len(m[group]) >= least):
                a, b = (len(text[:x].encode()) for x in m.span(2 if KINDS[k] == "assign" else 0))
                inside = np.flatnonzero((begin < b) & (end > a)) + own.start
                tags[inside] = np.where(np.arange(len(inside)) == 0, B, INSIDE)
        return tags

    def _fit(self, found: np.ndarray, tags: np.ndarray, words: Words, steps: int) -> None:
        """Gradient ascent on the likelihood, all excerpts side by side."""
        longest = int(np.diff(words.first).max())
        column = np.arange(len(tags)) - words.first[words.row]
        real = np.zeros((len(words.first) - 1, longest), bool)
        real[words.row, column] = True
        follow = (words.row[1:] == words.row[:-1]).nonzero()[0]
        seen = np.zeros((3, 3))
        np.add.at(seen, (tags[follow], tags[follow + 1]), 1)
        speed, speed_moves = np.zeros_like(self.weights), np.zeros_like(self.moves)
        for _ in range(steps):
            scores = np.zeros((*real.shape, 3))
            scores[words.row, column] = self.weights[found].sum(axis=1)
            ahead, back = np.zeros_like(scores), np.zeros_like(scores)
            ahead[:, 0] = scores[:, 0]
            for t in range(1, longest):
                step = log_sum(ahead[:, t - 1, :, None] + self.moves, 1) + scores[:, t]
                ahead[:, t] = np.where(real[:, t, None], step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = log_sum(self.moves + (scores[:, t + 1] + back[:, t + 1])[:, None, :], 2)
                back[:, t] = np.where(real[:, t + 1, None], step, 0)
            total = log_sum(ahead[:, -1], 1)
            error = np.eye(3)[tags] - np.exp((ahead + back - total[:, None, None])[words.row, column])
            both = ahead[:, :-1, :, None] + self.moves + (scores + back)[:, 1:, None, :] - total[:, None, None, None]
            expected = np.exp(both[real[:, 1:]]).sum(axis=0)
            slope = np.stack([np.bincount(found.ravel(), np.repeat(error[:, k], found.shape[1]), len(self.weights)) for k in range(3)], axis=1)
            slope, slope_moves = slope - 0.3 * self.weights, seen - expected - 0.3 * self.moves
            speed += slope**2
            speed_moves += slope_moves**2
            self.weights += 0.5 * slope / np.sqrt(speed + 1e-6)
            self.moves += 0.5 * slope_moves / np.sqrt(speed_moves + 1e-6)

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int]]]:
        """Byte spans of tagged secrets in each text.

        Words that no path could gain by tagging stay outside; Viterbi decodes
        the stretches around the others.
        """
        words = Words(texts, LOWER)
        out: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        if not len(words.code):
            return out
        found = features(words)
        scores = sum(self.weights[found[:, k]] for k in range(found.shape[1]))
        hopeful = np.flatnonzero(scores[:, :O].max(axis=1) - scores[:, O] + self.bonus > 0)
        stretches = np.split(hopeful, np.flatnonzero((np.diff(hopeful) > 4) | (np.diff(words.row[hopeful]) > 0)) + 1)
        for stretch in stretches if len(hopeful) else ():
            row = words.row[stretch[0]]
            a, b = max(words.first[row], stretch[0] - 2), min(words.first[row + 1], stretch[-1] + 3)
            tags = self._viterbi(scores[a:b])
            for t, tag in enumerate(tags, a):
                if tag != O:
                    span = int(words.start[t] - words.offsets[row]), int(words.end[t] - words.offsets[row])
                    if tag == INSIDE and t > a and tags[t - a - 1] != O:
                        span = out[row].pop()[0], span[1]
                    out[row].append(span)
        return out

    def _viterbi(self, scores: np.ndarray) -> list[int]:
        best, came = scores[0], []
        for row in scores[1:]:
            paths = best[:, None] + self.moves
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tags = [int(best.argmax())]
        for step in reversed(came):
            tags.append(int(step[tags[-1]]))
        return tags[::-1]


def fit_tagger(docs: DataFrame, text_column: str = "text") -> SecretTagger:
    """Train on at most ``EXCERPTS`` short excerpts with a pattern match and as many text beginnings."""
    text = F.col(f"`{text_column}`").cast("string")
    rows = docs.select(text.alias("text")).where("text is not null")
    place = F.regexp_instr("text", F.lit(HINT))
    hits = rows.withColumn("at", place).where("at > 0")
    hits = hits.select(F.substring("text", F.greatest(F.lit(1), F.col("at") - EXCERPT_CHARS), F.lit(2 * EXCERPT_CHARS)).alias("text"))
    others = rows.select(F.substring("text", 1, 2 * EXCERPT_CHARS).alias("text"))
    chosen = [text for part in (hits, others) for text in hashed_sample(part, EXCERPTS)]
    return SecretTagger(chosen)


def find_secrets(docs: DataFrame, tagger: SecretTagger, text_column: str = "text") -> DataFrame:
    """Find secrets in every whole text.

    One row per document: ``row`` (its columns) and ``found``, an array of
    ``kind``, ``start`` and ``end`` (code points, end exclusive) by start and
    kind: the pattern kinds ``assign``, ``access`` and ``hex``, and ``tagged``
    for what only the random field finds. Tagged spans never overlap pattern
    spans, which all stay. Null and empty texts have none.
    """

    def scan(texts: pa.Array) -> list:
        texts = pc.fill_null(texts, "")
        out = []
        for text, tagged in zip(texts.to_pylist(), tagger.spans(texts), strict=True):
            spans = pattern_spans(text)
            if tagged:
                data = text.encode()
                for a, b in tagged:
                    a = len(data[:a].decode())
                    b = a + len(data[len(text[:a].encode()) : b].decode())
                    if not any(start < b and a < end for start, _, end in spans[:]):
                        spans.append((a, len(KINDS), b))
                spans.sort()
            out.append([{"kind": [*KINDS, "tagged"][k], "start": a, "end": b} for a, k, b in spans])
        return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))]

    return with_text_columns(docs, scan, "found array<struct<kind:string,start:long,end:long>>", text_column)


def redacted(text: str, found: str, mask: str = "[SECRET]") -> Column:
    """The text column with every found span, or run of overlapping ones, replaced."""
    return F.expr(f"""aggregate(`{found}`, struct('' as out, 0L as at),
        (s, f) -> struct(concat(s.out, if(f.start < s.at, '', concat(substring({text}, cast(s.at + 1 as int), cast(f.start - s.at as int)), '{mask}'))) as out, greatest(s.at, f.end) as at),
        s -> concat(s.out, substring({text}, cast(s.at + 1 as int))))""")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_secrets(docs, fit_tagger(docs))
    joined = "array_join(transform({}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [F.expr(f"cast(size(filter(found, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS]
    base = F.expr(joined.format("filter(found, s -> s.kind != 'tagged')"))
    return found.select("row.doc_id", *counts, F.sha2(base, 256).alias("base_sha256"), F.expr(joined.format("found")).alias("spans"))
