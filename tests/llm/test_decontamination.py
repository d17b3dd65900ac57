import random
import re

from tablecheck.llm import decontamination
from tablecheck.llm.decontamination import find_benchmark_passages


def words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(text, items, size):
    own, hits, found = words(text), set(), set()
    for item, passage in items:
        other = words(passage)
        length = min(size, len(other))
        for i in range(len(own) - length + 1 if length else 0):
            if any(own[i : i + length] == other[j : j + length] for j in range(len(other) - length + 1)):
                hits |= set(range(i, i + length))
                found.add(str(item))
    return len(own), sorted(hits), sorted(found)


def near_words(text, items, size):
    """The words of near matches: at most 2 of a run's words missing, the others at most 1 word from their places."""
    own, found = words(text), set()
    runs = {tuple(other[j : j + size]) for _, passage in items for other in [words(passage)] for j in range(len(other) - size + 1)}
    for run in runs:
        for start in range(-size, len(own) + 1):
            places = [[p for p in range(start + k - 1, start + k + 2) if 0 <= p < len(own) and own[p] == word] for k, word in enumerate(run)]
            if sum(not p for p in places) <= 2:
                found.update(*places)
    return sorted(found)


def test_hits_equal_brute_force(spark, documents, monkeypatch):
    random.seed(2)
    vocabulary = ["the", "of", "é1", "x"] + [f"w{i}" for i in range(30)]
    items = [(i, " ".join(random.choices(vocabulary, k=random.choice([3, 9, 10, 11, 40])))) for i in range(25)]
    items += [(25, None), (26, " .,! "), (27, "Lone"), (3, items[3][1])]
    texts = [None, "", "!!", "lone", "a Lone_wolf", items[0][1], items[0][1].upper()]
    for _ in range(60):
        parts = [random.choices(vocabulary, k=random.randrange(60))]
        for _ in range(random.randrange(4)):
            parts += [re.split(" ", random.choice(items[:25])[1])[random.randrange(3) :], random.choices(vocabulary, k=5)]
        texts.append(", ".join(w for part in parts for w in part))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (200_000, 100):
        monkeypatch.setattr(decontamination, "BLOCK_WINDOWS", block)
        found = find_benchmark_passages(documents(enumerate(texts)), benchmark).collect()
        assert len(found) == len(texts)
        for row in found:
            assert (row.n_words, row.hits, row["items"]) == brute_force(texts[row.row.doc_id], items, 10)
            assert row.near_hits == near_words(texts[row.row.doc_id], items, 10)


def test_changed_passages(spark, documents):
    passage = [f"w{i}" for i in range(40)]
    changed = [f"other{i}" if i % 6 == 3 else w for i, w in enumerate(passage)]
    longer = [v for i, w in enumerate(passage) for v in ([w, "more"] if i % 8 == 5 else [w])]
    shorter = [w for i, w in enumerate(passage) if i % 8 != 5]
    docs = documents(enumerate(" ".join(text) for text in (changed, longer, shorter, passage[::3], passage[::-1])))
    found = find_benchmark_passages(docs, spark.createDataFrame([(1, " ".join(passage))], "item_id long, text string")).collect()
    assert {r.row.doc_id: (len(r.hits) > 0, len(r.near_hits) > 0) for r in found} == {0: (False, True), 1: (False, True), 2: (False, True), 3: (False, False), 4: (False, False)}


def test_empty_tables(spark, documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(documents([]), nothing).collect() == []
    row = find_benchmark_passages(documents([(1, "some text")]), nothing).first()
    assert (row.n_words, row.hits, row["items"]) == (2, [], [])
