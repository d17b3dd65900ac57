"""Licence notices in text, paragraph by paragraph.

A logistic regression over hashed word n-grams (one, two and three words) gives
each paragraph a chance for every licence family and for "none". It is trained
on variants of the notices below, against paragraphs of ordinary text. A family
needs the calibrated chance, and a good part of one of its notices in the
paragraph; a paragraph that reads like a licence without that is ``unknown``.

SPDX identifiers are read exactly, each part of an expression for itself.

A paragraph is a line, or all lines that a wrapped notice runs over, to the end of
its last sentence.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecheck.llm.texts import ALNUM_LOWER, Words, hashed_sample, with_text_columns

#: Common notices of each licence family.
NOTICES = {
    "agpl": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
        "See the GNU Affero General Public License for more details",
        "You should have received a copy of the GNU Affero General Public License along with this program",
        "This work is licensed under the GNU Affero General Public License, version 3.",
    ],
    "apache": [
        "Licensed under the Apache License, Version 2.0.",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
        "Use of this source code is governed by a BSD-style license",
        "Released under the BSD 3-Clause License.",
        "SPDX-License-Identifier: BSD-3-Clause",
    ],
    "cc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details",
        "You should have received a copy of the GNU General Public License along with this program",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "Released under the ISC License.",
    ],
    "lgpl": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
        "See the GNU Lesser General Public License for more details",
        "You should have received a copy of the GNU Lesser General Public License along with this library",
        "This work is licensed under the GNU Lesser General Public License, version 3.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        "If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/",
    ],
    "unlicense": [
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means",
    ],
}
#: An SPDX tag with its expression, and the family in an identifier.
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*+([(\w][\w.+() \t-]*)")
SPDX_FAMILY = re.compile(r"\d?(agpl|apache|bsd|cc|gpl|isc|lgpl|mit|mpl|unlicense)(?![a-z])", re.I)
#: Made-up notices of no family above, so that the model knows licence language as such.
OTHER_NOTICES = ["Licensed under the Example Source License, version 7.", "Released under the terms of our own license.", "This work is licensed for internal use only.", "All use is subject to the license agreement."]
FAMILIES = [*NOTICES, "unknown"]
BUCKETS = 1 << 18
ORDINARY_PARAGRAPHS = 2_000
#: Variants to train on for each family, at least.
VARIANTS = 60
CERTAIN = 0.5
CONFIRMED = 0.6
#: A paragraph that reads like a licence and has so much of a notice is of its family, though the model may doubt between near ones.
WHOLE = 0.9
#: Words from one known pair of a wrapped notice to the next, at most: room for a changed word or a comment mark.
NEAR = 4


def _grams(words: Words, paragraph: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For runs of one to three words: their paragraph and bucket."""
    out = []
    for size in (1, 2, 3):
        starts, codes = words.windows(size)
        inside = paragraph[starts] == paragraph[starts + size - 1]
        out.append((paragraph[starts[inside]], (codes[inside] % np.uint64(BUCKETS)).astype(np.int64)))
    return out


def _distinct(row: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each n-gram once for each paragraph."""
    pairs = np.unique(row * BUCKETS + column)
    return pairs // BUCKETS, pairs % BUCKETS


def spdx_notices(text: str) -> list[dict]:
    """The families that SPDX tags name, with the numbers of their lines."""
    found, line, at = [], 0, 0
    for tag in SPDX.finditer(text):
        line, at = line + text.count("\n", at, tag.start()), tag.start()
        # An identifier comes first and after each AND or OR; WITH adds an exception to one.
        names = re.findall(r"(?:^|\b(?:AND|OR)\b)[\s(]*([\w.+-]+)", tag[1])
        families = [known[1].lower() if (known := SPDX_FAMILY.match(name)) else "unknown" for name in names]
        found += [{"paragraph": line, "family": family, "chance": 1.0} for family in dict.fromkeys(families)]
    return found


class LicenceModel:
    """Weights of the n-grams of licence notices; all others count as ordinary."""

    def __init__(self, ordinary: list[str], steps: int = 150):
        random = np.random.default_rng(1)
        short = [" ".join(t.split()[: random.integers(1, 20)]) for t in ordinary]
        texts, labels = [], []
        for label, notices in enumerate([*NOTICES.values(), OTHER_NOTICES]):
            for notice in notices:
                words = notice.split()
                for variant in range(max(12, VARIANTS // len(notices))):  # whole, or with words missing, between ordinary words
                    own = [w for w in words if random.random() > 0.06] if variant else words
                    before, after = (random.choice(ordinary or [""]).split()[: random.choice([0, 0, 10, 50])] for _ in range(2))
                    texts.append(" ".join([*before, *own, *after]))
                    labels.append(label + 1)
        ordinary = [*ordinary, *short]
        texts += ordinary
        labels += [0] * len(ordinary)
        words = Words(pa.array(texts, pa.string()), ALNUM_LOWER)
        row, bucket = (np.concatenate(x) for x in zip(*_grams(words, words.row), strict=True))
        known = np.unique(bucket[row < len(texts) - len(ordinary)])
        used = np.isin(bucket, known)
        row, column = _distinct(row[used], np.searchsorted(known, bucket[used]))
        truth = np.eye(len(FAMILIES) + 1)[labels]
        weights, bias = np.zeros((len(known), truth.shape[1])), np.zeros(truth.shape[1])
        speed = np.zeros_like(weights)
        for _ in range(steps):
            error = truth - self._chances(row, column, weights, bias, len(texts))
            slope = np.stack([np.bincount(column, error[row, k], len(known)) for k in range(truth.shape[1])], axis=1) - 0.02 * weights
            speed += slope**2
            weights += 0.3 * slope / np.sqrt(speed + 1e-6)
            bias += 2 * error.mean(axis=0)
        self.known, self.weights, self.bias = known, weights, bias
        notices = [(k, n) for k, own in enumerate(NOTICES.values()) for n in own]
        templates = Words(pa.array([n for _, n in notices]), ALNUM_LOWER)
        row, code = _grams(templates, templates.row)[1]
        self.templates = [(k, np.unique(code[row == i])) for i, (k, _) in enumerate(notices)]

    @staticmethod
    def _chances(row: np.ndarray, column: np.ndarray, weights: np.ndarray, bias: np.ndarray, size: int) -> np.ndarray:
        scores = np.stack([np.bincount(row, weights[column, k], size) for k in range(len(bias))], axis=1) + bias
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)

    def _wrapped(self, words: Words, line: np.ndarray) -> list[tuple[int, int]]:
        """First and last word of each notice that runs over several lines, none of them blank."""
        starts, codes = words.windows(2)
        codes = (codes % np.uint64(BUCKETS)).astype(np.int64)
        used = np.isin(codes, np.concatenate([own for _, own in self.templates])) & (line[starts + 1] - line[starts] <= 1)
        starts, codes = starts[used], codes[used]
        blank = np.cumsum(np.append(False, (np.diff(line) > 1) | (np.diff(words.row) > 0)))
        found = []
        for _, own in self.templates:
            hit = np.isin(codes, own)
            at, pair = starts[hit], np.searchsorted(own, codes[hit])
            if not len(at):
                continue
            run = np.cumsum(np.append(False, (np.diff(at) > NEAR) | (np.diff(blank[at]) > 0)))
            held = np.bincount(np.unique(run * len(own) + pair) // len(own))
            first, last = np.searchsorted(run, np.arange(len(held))), np.searchsorted(run, np.arange(len(held)), side="right") - 1
            for k in np.flatnonzero((held >= CONFIRMED * len(own)) & (line[at[first]] < line[at[last] + 1])):
                part = slice(first[k], last[k] + 1)
                across = line[at[part]] < line[at[part] + 1]
                on_line = np.unique(np.stack([line[at[part]], pair[part]])[:, ~across], axis=1)[0]
                if across.any() or np.unique(on_line, return_counts=True)[1].max() < CONFIRMED * len(own):
                    end = at[last[k]] + 1
                    while (after := int(np.searchsorted(line, line[end], side="right"))) < len(line) and blank[after] == blank[end]:
                        if set(words.data[words.end[after - 1] : words.start[after]].tobytes().split(b"\n")[0]) & set(b".:!?"):
                            break
                        end = after
                    found.append((at[first[k]], end))
        return found

    def scan(self, texts: pa.Array) -> list:
        """The licence paragraphs of each text: number of the paragraph, family, chance."""
        out: list[list[dict]] = [[] for _ in range(len(texts))]
        words = Words(texts, ALNUM_LOWER)
        if len(words.code):
            lines = np.flatnonzero(words.data == 0x0A)
            breaks = np.searchsorted(lines, words.start)
            begins = np.append(False, (np.diff(breaks) > 0) | (np.diff(words.row) > 0))
            for a, b in self._wrapped(words, breaks):
                begins[a + 1 : b + 1] = False
            paragraph = np.cumsum(begins)
            grams = _grams(words, paragraph)
            row, bucket = (np.concatenate(x) for x in zip(*grams, strict=True))
            at = np.minimum(np.searchsorted(self.known, bucket), len(self.known) - 1)
            used = self.known[at] == bucket
            chances = self._chances(*_distinct(row[used], at[used]), self.weights, self.bias, paragraph[-1] + 1)
            first = np.searchsorted(paragraph, np.arange(paragraph[-1] + 2))
            for p in np.flatnonzero(chances[:, 0] < 1 - CERTAIN):
                own = np.unique(grams[1][1][slice(*np.searchsorted(grams[1][0], [p, p + 1]))])
                best = max(self.templates, key=lambda t: (np.isin(t[1], own).mean(), chances[p, t[0] + 1]))
                held = np.isin(best[1], own).mean()
                sure = held >= WHOLE or (held >= CONFIRMED and chances[p, best[0] + 1] >= CERTAIN / 2)
                text = words.row[first[p]]
                number = int(np.searchsorted(lines, words.start[first[p]]) - np.searchsorted(lines, words.offsets[text]))
                family = best[0] if sure else len(FAMILIES) - 1
                out[text].append({"paragraph": number, "family": FAMILIES[family], "chance": float(chances[p, family + 1] if sure else 1 - chances[p, 0])})
        for text in np.flatnonzero(pc.fill_null(pc.match_substring(texts, "SPDX-License-Identifier:"), False)):
            if exact := spdx_notices(texts[int(text)].as_py()):
                lines = {notice["paragraph"] for notice in exact}
                out[text] = sorted([n for n in out[text] if n["paragraph"] not in lines] + exact, key=lambda n: n["paragraph"])
        return [pa.array(out, pa.list_(pa.struct([("paragraph", pa.int64()), ("family", pa.string()), ("chance", pa.float64())])))]


def fit_licences(docs: DataFrame, text_column: str = "text") -> LicenceModel:
    """Train against the beginnings of at most ``ORDINARY_PARAGRAPHS`` documents that name no licence."""
    rows = docs.select(F.substring(F.col(f"`{text_column}`").cast("string"), 1, 300).alias("text")).where("text not rlike '(?i)licen[sc]e|copyright'")
    return LicenceModel(hashed_sample(rows, ORDINARY_PARAGRAPHS))


def find_licences(docs: DataFrame, model: LicenceModel, text_column: str = "text") -> DataFrame:
    """Add the licence notices in every whole text.

    One row per document: ``row`` (its columns) and ``notices``, an array of
    ``paragraph`` (number of its line, from 0), ``family`` and ``chance``.
    Null, empty and ordinary texts have none.
    """
    return with_text_columns(docs, model.scan, "notices array<struct<paragraph:long,family:string,chance:double>>", text_column)


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licence families and notices of each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_licences(docs, fit_licences(docs))
    return found.select("row.doc_id", F.expr("array_sort(array_distinct(notices.family))").alias("families"), "notices")
