import hashlib
import math
import re
import zlib
from collections import Counter

import pyarrow as pa

from tablecheck.llm.target_sampling import BUCKETS, run_crcs, sample_like

TEXTS = ["The cat, the CAT\tsat!", None, "", "…", "one", "É é\x00x9 " * 15, "  a  b ", "red fox " * 20, "red fox " * 20, "the cat sat on red " * 9]


def features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_runs_have_the_crc_of_their_text():
    row, crc, words = run_crcs(pa.array([*TEXTS, "x" * 70_000 + " y"]), longest=3)
    for i, text in enumerate([*TEXTS, "x" * 70_000 + " y"]):
        own = features(text)[0]
        runs = [" ".join(own[k : k + n]) for n in (1, 2, 3) for k in range(len(own) - n + 1)]
        assert sorted(crc[row == i]) == sorted(zlib.crc32(run.encode()) for run in runs)
        assert words[i] == len(own)


def brute_force(rows, target, percent, seed):
    count = lambda texts: Counter(zlib.crc32(f.encode()) % BUCKETS for t in texts for f in features(t)[1])
    s, t = count(text for _, text in rows), count(target)
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + BUCKETS) / ((s[b] + 1) * (t.total() + BUCKETS))))
    out, able = {}, []
    for i, text in rows:
        words, own = features(text)
        weight = sum(gain(zlib.crc32(f.encode()) % BUCKETS) for f in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out[i] = [i, len(own), weight, score, None]
        if len(words) >= 20:
            able.append((-score, i))
    for rank, (_, i) in enumerate(sorted(able)[: percent * len(able) // 100], 1):
        out[i][4] = rank
    return sorted(map(tuple, out.values()))


def test_equals_brute_force(spark, documents):
    rows = list(enumerate(TEXTS * 6))
    target = ["The red fox", None, "a cat"]
    got = sample_like(documents(rows), documents(list(enumerate(target))), percent=50, seed=7)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, target, 50, 7)


def test_empty_tables_and_missing_ids(spark, documents):
    assert sample_like(documents([]), documents([]), percent=25).count() == 0
    got = sample_like(documents([(None, "w " * 30), (None, "w " * 30), (3, "w " * 30), (3, None)]), documents([]), percent=100).collect()
    assert sorted(r.rank for r in got if r.rank) == [1, 2, 3]
    assert [r.n_features for r in got if r.rank is None] == [0]
