import math
import random
import re
from collections import Counter

from tablecheck.llm import ranked_search
from tablecheck.llm.ranked_search import best_documents


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, count):
    own = [(i, Counter(terms(text))) for i, text in docs]
    holding, all_terms = sum(bool(c) for _, c in own), sum(c.total() for _, c in own)
    frequency = Counter(t for _, c in own for t in c)
    out = []
    for item, text in items:
        ranked = []
        for i, c in own:
            m = 50 + 50 * c.total() * holding // max(all_terms, 1)
            parts = (math.floor(1000 * math.log((2 * holding + 2) / (2 * frequency[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            ranked.append((-sum(parts), i))
        best = sorted(pair for pair in ranked if pair[0] < 0 and pair[1] is not None)[:count]
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    return sorted(out)


def rows(df):
    return sorted(map(tuple, df.collect()))


def some_documents(number):
    random.seed(4)
    words = [f"w{int(random.paretovariate(0.6)) % 500}" for _ in range(20_000)]
    docs = [(i, " ".join(random.choices(words, k=random.choice([1, 5, 30, 200])))) for i in range(number)]
    return docs + [(number + i, docs[i % 7][1]) for i in range(60)] + [(-1, None), (-2, ""), (None, docs[0][1]), (-3, "W1-w1_É " * 50), (-4, "w1 " * 30_000)]


def test_equals_brute_force(spark, documents, monkeypatch):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", 60)
    docs = some_documents(900)
    items = [(k, docs[k * 11][1]) for k in range(12)] + [(50, None), (51, "nowhere"), (52, "W1 É w1"), (None, "w2 w3")]
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    got = best_documents(documents(docs), queries, count=20).collect()
    assert sorted(tuple(r) for r in got if r.item_id is not None) == brute_force(docs, items[:-1], 20)
    assert len(got) == len(brute_force(docs, items[:-1], 20)) + len(brute_force(docs, [(0, "w2 w3")], 20))


def test_balls_leave_documents_out_without_losing_any(monkeypatch):
    """Unlike groups of documents lie in balls of their own, and only that of the query is scored."""
    import numpy as np
    import pyarrow as pa

    queries = ranked_search.Queries([type("Row", (), {"item": 1, "terms": [5, 6, 7]}), type("Row", (), {"item": 2, "terms": [8, 9]})])
    row, term = np.repeat(np.arange(2000), 2), np.where(np.repeat(np.arange(2000) % 2, 2), np.tile([0, 1], 2000), np.tile([3, 4], 2000))
    value = 1000 + np.arange(4000) % 13
    tree = ranked_search.BallTree(np.arange(2000), row, term, value, 5)
    best, scored = ranked_search.Best(5), []
    add = best.add
    monkeypatch.setattr(best, "add", lambda scores, documents: (scored.extend(documents), add(scores, documents)))
    tree.search(np.array([True, True, True, False, False]), tree.bounds(queries)[:, 0], best)
    every = np.add.reduceat(np.where(term < 3, value, 0), np.arange(0, 4000, 2))
    assert best.documents.tolist() == np.lexsort((np.arange(2000), -every))[:5].tolist()
    assert 5 <= len(scored) <= 1000
    assert pa.array(best.scores).type == pa.int64()


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id string, text string")
    assert best_documents(documents([(1, "a")]), none).count() == 0
    assert best_documents(documents([]), spark.createDataFrame([("x", "a")], none.schema)).count() == 0
