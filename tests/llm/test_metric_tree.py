"""Exact search by inner product against comparing every pair."""

import math

import numpy as np
import pytest

from dropstream.llm import metric_tree
from dropstream.llm.metric_tree import top_products


def expected(rows, every, k):
    whole = []
    for at, (vec_id, vector) in enumerate(rows):
        if vec_id is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole.append((at, vec_id, [math.floor(1024 * x) for x in vector]))
    out = []
    for at, query_id, query in whole:
        if query_id % every == 0:
            scores = sorted((-sum(a * b for a, b in zip(query, v)), i) for other, i, v in whole if other != at)
            out += [(query_id, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


def found(spark, rows, every, k):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    return sorted(tuple(r) for r in top_products(table, every, k).collect())


def vectors(count, width=8, spread=0.2):
    """Made-up vectors around five centres, as 32-bit values."""
    chance = np.random.default_rng(3)
    centres = chance.normal(size=(5, width))
    return (centres[chance.integers(5, size=count)] + spread * chance.normal(size=(count, width))).astype(np.float32).tolist()


@pytest.mark.parametrize("subtree, page", [(16_384, 512), (60, 8)])
def test_equals_comparing_all(spark, monkeypatch, subtree, page):
    monkeypatch.setattr(metric_tree, "SUBTREE", subtree)
    monkeypatch.setattr(metric_tree, "PAGE", page)
    rows = list(enumerate(vectors(700)))
    assert found(spark, rows, 10, 10) == expected(rows, 10, 10)


def test_copies_and_odd_vectors(spark, monkeypatch):
    monkeypatch.setattr(metric_tree, "SUBTREE", 50)
    monkeypatch.setattr(metric_tree, "PAGE", 8)
    rows = list(enumerate(vectors(120)))
    rows += [(1000 + i, rows[0][1]) for i in range(150)]  # one vector holds over half of all rows
    rows += [(2000, None), (2010, [1.0, None]), (2020, [float("nan")] * 8), (2030, [float("inf")] * 8), (None, [1.0] * 8)]
    rows += [(2040, [0.0] * 8), (2050, []), (2060, [0.5, -0.5])]
    assert found(spark, rows, 10, 10) == expected(rows, 10, 10)


def test_few_rows(spark):
    rows = [(0, [1.0, 2.0]), (1, [0.5, 0.5]), (2, [0.5, 0.5])]
    assert found(spark, rows, 1, 10) == expected(rows, 1, 10)
    assert found(spark, rows[:1], 1, 10) == []
    assert found(spark, [], 1, 10) == []


def test_bounds_spare_most_vectors():
    points = metric_tree._lengthened(np.floor(1024 * np.array(vectors(20_000, spread=0.02))), 2e4)
    tree = metric_tree.MTree.build(points, np.arange(20_000), np.arange(20_000))
    compared = []
    products = metric_tree.products
    metric_tree.products = lambda v, q: compared.append(len(v)) or products(v, q)
    try:
        scores, _ = tree.search(points[5, :-1].astype(np.int64), 2e4, 5, 10, -np.inf)
    finally:
        metric_tree.products = products
    assert len(scores) == 10 and sum(compared) < 10_000
