import random

import numpy as np
import pytest
from test_near_duplicates import brute_force, edited

from tablecheck.llm import similarity_join
from tablecheck.llm.similarity_join import CountTree, linked_documents


@pytest.mark.parametrize("part_points", [2000, 30])
def test_components_equal_brute_force(documents, monkeypatch, part_points):
    monkeypatch.setattr(similarity_join, "PART_POINTS", part_points)
    random.seed(9)
    vocabulary = [f"w{i}é" for i in range(500)]
    rows = [None, "", " \n\t", "one", "One", "one two", "two one", "one two three four", "ONE two\nthree  four", "x " * 50, "x " * 80]
    for _ in range(10):
        base = random.choices(vocabulary, k=random.choice([9, 20, 100, 300]))
        rows += [" ".join(base)] * 2 + [edited(base, random.randrange(1, 12)) for _ in range(6)]
    template = random.choices(vocabulary, k=200)
    rows += [edited(template, random.randrange(0, 9)) for _ in range(100)]
    rows += [" ".join(template[:60] + random.choices(vocabulary, k=random.choice([8, 90]))) for _ in range(60)]
    random.shuffle(rows)
    rows = list(enumerate(rows, 100))
    for size, percent in ((4, 85), (2, 60)):
        result = linked_documents(documents(rows), size, percent).collect()
        assert len(result) == len(rows)
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in result} == brute_force(rows, size, percent)


def test_tree_finds_the_close_pairs_of_different_components():
    random.seed(2)
    points = np.random.default_rng(1).poisson(3, (150, 8))
    points[50:100] = points[:50]
    sizes, components = points.sum(axis=1), np.arange(150) % 3
    found = {(min(i, j), max(i, j)) for a, b, _ in CountTree(points, sizes, components).close_pairs(85) for i, j in zip(a, b)}
    expected = {
        (i, j)
        for j in range(150)
        for i in range(j)
        if components[i] != components[j] and 185 * np.minimum(points[i], points[j]).sum() >= 85 * (sizes[i] + sizes[j])
    }
    assert found == expected and len(found) >= 30


def test_missing_and_repeated_ids(documents):
    rows = [(None, "a b c"), (3, "a b c"), (3, "d"), (4, "d"), (None, None), (5, None)]
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in linked_documents(documents(rows)).collect()) == [(-1, -1), (-1, -1), (3, 3), (3, 3), (4, 3), (5, 5)]
    assert linked_documents(documents([])).collect() == []
