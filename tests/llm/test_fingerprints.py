import random

import pyarrow as pa

from tablecheck.llm.fingerprints import edited_paragraphs, fingerprint, fingerprints, likeness


def test_equality_and_place_of_edits():
    random.seed(1)
    lines = [" ".join(random.choices([f"wörd{i}" for i in range(3000)], k=30)) for _ in range(60)]
    text = "\n".join(lines)
    changed = "\n".join([*lines[:20], lines[20].replace(" ", " new ", 1), *lines[21:]])
    cut = text[: 2 * len(text) // 3] + "\n".join(reversed(lines))[: len(text) // 3].upper()
    odd = [None, "", " ", "  ", "\n", "\n\n", "a", "a ", "a\n", "a b", "a  b", "ab", "b a", text, changed, cut]
    alone = [fingerprints(pa.array([t], pa.string()))[0] for t in odd]
    assert fingerprints(pa.array(odd)) == alone and fingerprints(pa.array([*odd, *odd])[5:]) == [*alone, *alone][5:]
    assert len(set(alone)) == len(odd) - 1 and alone[0] == alone[1]
    assert edited_paragraphs(alone[-3], alone[-2]) == [20]
    assert 0.98 < likeness(alone[-3], alone[-2]) < 1
    assert 0.6 < likeness(alone[-3], alone[-1]) < 0.72
    assert likeness(alone[0], text) == 0 and likeness(alone[3], alone[3]) == 1


def test_columns(documents):
    docs = documents([(1, "x y"), (2, None), (2, "x y")]).select("doc_id", fingerprint("text").alias("fingerprint"))
    first, second, third = docs.collect()
    assert [r.doc_id for r in (first, second, third)] == [1, 2, 2] and first.fingerprint == third.fingerprint != second.fingerprint
    assert documents([]).select(fingerprint("text")).collect() == []
