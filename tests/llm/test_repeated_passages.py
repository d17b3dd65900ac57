import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tablecheck.llm import repeated_passages
from tablecheck.llm.repeated_passages import _among, _runs, without_repeated_passages
from tablecheck.llm.texts import BASE, PLAIN, Words


def brute_force(texts, size):
    docs = [re.findall(r"[^ \t-\r]+", t or "") for t in texts]
    count = Counter(tuple(d[i : i + size]) for d in docs for i in range(len(d) - size + 1))
    out = []
    for d in docs:
        gone = {i + k for i in range(len(d) - size + 1) if count[tuple(d[i : i + size])] > 1 for k in range(size)}
        out.append((len(d), len(gone), " ".join(w for i, w in enumerate(d) if i not in gone)))
    return out


def test_removal_equals_brute_force(documents, monkeypatch):
    random.seed(6)
    vocabulary = [f"w{i}é" for i in range(40)] + ["the"] * 20
    passages = [random.choices(vocabulary, k=random.choice([12, 34, 35, 36, 90])) for _ in range(12)]
    texts = [None, "", "  \t ", "one", "For " * 20, "For " * 60, " ".join(["a b"] * 40), " ".join(passages[3])]
    for _ in range(80):
        parts = [random.choices(vocabulary, k=random.randrange(70))]
        for _ in range(random.randrange(4)):
            parts += [random.choice(passages), random.choices(vocabulary, k=random.randrange(30))]
        texts.append("\n ".join(" ".join(part) for part in parts))
    texts += texts[20:24]
    for size, block in ((35, 8_000_000), (35, 3_000), (10, 3_000), (3, 9_000)):
        monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block)
        result = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in without_repeated_passages(documents(enumerate(texts)), size).collect()}
        assert [result[i] for i in range(len(texts))] == brute_force(texts, size)


def test_empty_table_and_repeated_ids(documents):
    assert without_repeated_passages(documents([])).collect() == []
    long = " ".join(map(str, range(50)))
    result = without_repeated_passages(documents([(1, long), (1, long), (None, "x"), (None, "x")])).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in result) == [(0, 0, "x"), (0, 0, "x"), (1, 50, ""), (1, 50, "")]


def test_equal_first_codes_remove_nothing(monkeypatch):
    """All runs of words get one of three first codes; the second code still tells them apart."""
    plain = Words.windows

    def colliding(self, length, base=BASE):
        starts, codes = plain(self, length, base)
        return starts, codes % np.uint64(3) if base == BASE else codes

    monkeypatch.setattr(Words, "windows", colliding)
    random.seed(7)
    texts = [" ".join(random.choices("abcdefgh", k=60)) for _ in range(20)]
    texts[5] = texts[5][:80] + texts[6][40:]
    words = [Words(pa.array([t]), PLAIN) for t in texts]
    shared = pa.Table.from_arrays([pa.array(_runs(words[6], 10)[name]) for name in ("code", "proof")], ["code", "proof"])
    truth = {tuple(texts[6].split()[i : i + 10]) for i in range(51)}
    for text, own in zip(texts, words, strict=True):
        assert _among(_runs(own, 10), shared).tolist() == [tuple(text.split()[i : i + 10]) in truth for i in range(len(text.split()) - 9)]
