"""Best matches against a comparison of every query with every vector."""

import math
import os

import numpy as np
import pytest

from paddock.llm import nearest_vectors
from paddock.llm.nearest_vectors import best_columns, best_matches

QUERY = "vec_id % 50 = 0"


def brute(rows, k=5):
    vectors = {}
    for vec_id, x in rows:
        if vec_id is not None and x is not None and all(c is not None and math.isfinite(c) for c in x):
            vectors.setdefault(vec_id, []).append([math.floor(256 * c) for c in x])
    out = set()
    for q in (i for i in vectors if i % 50 == 0):
        scores = sorted((-max(sum(a * b for a, b in zip(x, y)) for x in vectors[q] for y in own), i)
                        for i, own in vectors.items() if i != q)
        out |= {(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)}
    return out


@pytest.mark.parametrize("sizes", [{}, {"GROUP_QUERIES": 2, "FEW_VECTORS": 100}])
def test_given_vectors(spark, data_dir, monkeypatch, sizes):
    for name, value in sizes.items():
        monkeypatch.setattr(nearest_vectors, name, value)
    table = spark.read.parquet(os.path.join(data_dir, "sf0.001", "embeddings.parquet"))
    got = [tuple(r) for r in best_matches(table, QUERY).collect()]
    assert len(got) == len(set(got)) and set(got) == brute([(r.vec_id, r.embedding) for r in table.collect()])


def test_odd_rows(spark):
    rows = [(0, [1.0, 0.5]), (0, [1.0, 0.5]), (50, None), (100, [1.0, None]), (150, [float("nan"), 1.0]), (1, [1.0, 0.5]),
            (2, [1.0, 0.5]), (None, [9.0, 9.0]), (3, [-0.001, 2.0]), (3, [4.0, 0.0]), (4, [float("inf"), 0.0]), (200, []), (5, [3.0])]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id int, embedding array<double>, score string")
    got = [tuple(r) for r in best_matches(table, QUERY).collect()]
    assert len(got) == len(set(got)) and set(got) == brute(rows)
    assert best_matches(table.limit(0), QUERY).count() == 0


def test_best_columns_breaks_ties_by_position():
    rng = np.random.default_rng(1)
    for high in (3, 2**61):
        scores = rng.integers(-high, high, (20, 30))
        want = [sorted(range(30), key=lambda c: (-int(row[c]), c))[:4] for row in scores]
        assert best_columns(scores, 4).tolist() == want
