"""Document fingerprints: Merkle trees over sections, paragraphs and phrases.

A text is cut into paragraphs (its lines), and these into phrases that end where
the content says so, so an edit changes only the phrases around it. Paragraphs
are grouped into sections in the same way. Each node's code covers all below it:
equal roots mean equal texts, and walking down the differing branches finds what
was edited.
"""

from __future__ import annotations

import base64
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from tablecheck.llm.texts import BASE, INVERSE, Words, byte_codes, mixed, pieces, powers, utf8

#: One phrase in so many words, and one section in so many paragraphs, ends by its code.
PHRASE_WORDS, SECTION_PARAGRAPHS = 3, 8
#: Every byte counts, so that texts that differ in white space alone differ too.
EXACT = byte_codes((), lower=False)
_SPACE_OR_LINE = np.isin(np.arange(256), [0x20, 0x0A])


def _joined(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One code for each run of codes that begins at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    total = np.add.reduceat(codes * powers(BASE, len(codes)), starts)
    return mixed(total * powers(INVERSE, len(codes))[starts] + np.diff(starts, append=len(codes)).astype(np.uint64))


def tree(texts: pa.Array) -> list[list[np.ndarray]]:
    """The levels of all trees: phrases, paragraphs, sections, roots; each as codes and first children."""
    data, offsets = utf8(texts)
    full = offsets[:-1][np.diff(offsets) > 0]
    after_gap = np.flatnonzero(_SPACE_OR_LINE[data[:-1]]) + 1 if len(data) else np.zeros(0, np.int64)
    word = np.unique(np.concatenate([after_gap, full])).astype(np.int64)
    codes = _joined(EXACT[data], word)
    line = np.isin(word, full) | (data[np.maximum(word - 1, 0)] == 0x0A)
    phrase = np.flatnonzero(line | np.append(True, codes[:-1] % np.uint64(PHRASE_WORDS) == 0)[: len(codes)])
    phrases = _joined(codes, phrase)
    paragraph = np.flatnonzero(line[phrase])
    paragraphs = _joined(phrases, paragraph)
    head = np.isin(word[phrase][paragraph], full)
    section = np.flatnonzero(head | np.append(True, paragraphs[:-1] % np.uint64(SECTION_PARAGRAPHS) == 0)[: len(paragraphs)])
    sections = _joined(paragraphs, section)
    root = np.flatnonzero(head[section])
    return [[phrases, phrase], [paragraphs, paragraph], [sections, section], [_joined(sections, root), root]]


def _text(codes: np.ndarray, size: int) -> str:
    """The last ``size`` bytes of each code, in base 64."""
    return base64.urlsafe_b64encode(np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 8)[:, :size]).tobytes()).decode()


def fingerprints(texts: pa.Array) -> list[str]:
    """A tree as text: the root, then ``/`` and a section for each section, whose
    paragraphs are ``code:phrases`` joined by ``.``; an empty text is ``-``."""
    (phrases, _), (paragraphs, paragraph), (sections, section), (roots, root) = tree(texts)
    bounds = np.append(paragraph, len(phrases))
    short = _text(phrases, 3)
    names = _text(paragraphs, 6)
    parts = [f"{names[8 * i : 8 * i + 8]}:{short[4 * a : 4 * b]}" for i, (a, b) in enumerate(zip(bounds, bounds[1:]))]
    bounds = np.append(section, len(paragraphs))
    own = [".".join(parts[a:b]) for a, b in zip(bounds, bounds[1:])]
    bounds = np.append(root, len(sections))
    trees = iter([f"{code:016x}/{'/'.join(own[a:b])}" for code, a, b in zip(roots.tolist(), bounds, bounds[1:])])
    return [next(trees) if size else "-" for size in pc.fill_null(pc.binary_length(texts), 0).to_pylist()]


def likeness(one: str, other: str) -> float:
    """Share of the phrases of two fingerprints that are common, from 0 to 1.

    Equal branches count without a look at their phrases.
    """
    if one == other:
        return 1.0
    if "-" in (one, other):
        return 0.0
    a, b = (Counter(x[17:].replace("/", ".").split(".")) for x in (one, other))
    shared = a & b
    common = sum((len(p) - 9) // 4 * n for p, n in shared.items())
    left, right = (Counter(p[k : k + 4] for p in (x - shared).elements() for k in range(9, len(p), 4)) for x in (a, b))
    same = common + (left & right).total()
    return same / max(common + left.total(), common + right.total())


def edited_paragraphs(one: str, other: str) -> list[int]:
    """Numbers, from 0, of the paragraphs of the first text that the other lacks."""
    have = {p[:8] for p in other[17:].replace("/", ".").split(".")}
    return [i for i, p in enumerate(one[17:].replace("/", ".").split(".")) if p and p[:8] not in have] if one != other else []


@F.arrow_udf(StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """Column of the fingerprints of whole texts; null counts as empty."""
    batch = pa.RecordBatch.from_arrays([texts], ["text"])
    return pa.array([f for _, part in pieces(batch, texts) for f in fingerprints(part)], pa.string())


@F.arrow_udf(DoubleType())
def fingerprint_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """Column of the likeness of two fingerprint columns."""
    return pa.array([likeness(a, b) for a, b in zip(one.to_pylist(), other.to_pylist(), strict=True)], pa.float64())
