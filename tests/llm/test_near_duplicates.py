import random
import re

from tablecheck.llm.graph import connected_components
from tablecheck.llm.near_duplicates import near_duplicates


def shingles(text, size):
    words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    return {(rows[i][0], len(sets[i]), min(rows[j][0] for j in range(len(rows)) if group[j] == group[i])) for i in range(len(rows))}


def edited(words, changes):
    words = list(words)
    for _ in range(changes):
        words[random.randrange(len(words))] = f"new{random.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_brute_force(documents):
    random.seed(8)
    vocabulary = [f"w{i}é" for i in range(500)]
    rows = [None, "", " \n\t", "one", "One", "one two", "two one", "one two three", "ONE two\nthree", "x " * 50, "x " * 80]
    for _ in range(12):
        base = random.choices(vocabulary, k=random.choice([20, 100, 300]))
        rows += [" ".join(base)] * 2 + [edited(base, random.randrange(1, 12)) for _ in range(6)]
    hot = random.choices(vocabulary, k=200)
    rows += [edited(hot, random.randrange(0, 9)) for _ in range(120)]
    random.shuffle(rows)
    rows = list(enumerate(rows, 100))
    for size, percent in ((3, 85), (5, 80)):
        result = near_duplicates(documents(rows), size, percent / 100).collect()
        assert len(result) == len(rows)
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in result} == brute_force(rows, size, percent)
        assert all(r.kept == (r.doc_id == r.component_id) for r in result)


def test_missing_and_repeated_ids(documents):
    result = near_duplicates(documents([(None, "a b c"), (3, "a b c"), (3, "d"), (3, "d"), (None, "e f"), (None, None)])).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in result) == [(-1, -1, True), (-1, -1, True), (-1, 3, False), (3, 3, True), (3, 3, True), (3, 3, True)]
    assert near_duplicates(documents([])).collect() == []


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 180)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 180)}
