"""Hashing is measured against a comparison with all vectors."""

import numpy as np
from pyspark.sql import functions as F

from eventmart.llm import neighbours

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute_force(rows, k):
    keep = {(i, tuple(v)) for i, v, *_ in rows if i is not None and v and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    ids, vectors = np.array([i for i, _ in keep]), np.array([v for _, v in keep], dtype=np.float32).astype(float)
    out = {}
    for i, v in zip(ids, vectors, strict=True):
        if i % 20 == 0:
            scores = vectors @ v
            out[int(i)] = [(int(ids[j]), scores[j]) for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
    return out


def search(spark, rows):
    found = {}
    answer = neighbours.nearest_neighbours(spark.createDataFrame(rows, SCHEMA), F.expr("vec_id % 20 = 0"))
    for row in answer.orderBy("query_id", "rank").collect():
        found.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(found[row.query_id])
    return found


def test_recall_and_exact_scores(spark):
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(10, 64))
    vectors = centres[draw.integers(0, 10, 3000)] * 0.5 + draw.normal(size=(3000, 64))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[100:400] = vectors[100]
    rows = [(i, v.astype(np.float32).tolist(), "x") for i, v in enumerate(vectors)]
    expected, found = brute_force(rows, 20), search(spark, rows)
    assert found.keys() == expected.keys()
    assert all(len(x) == 20 for x in found.values())
    recall = np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in expected])
    assert recall >= 0.9
    assert [i for i, _ in found[120]] == [i for i, _ in expected[120]]
    exact = dict(expected[0])
    assert all(abs(score - exact[i]) < 1e-9 for i, score in found[0] if i in exact)


def test_odd_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0], "x"), (1, [0.5, 0.5], None), (2, [0.5, 0.5], None), (2, [0.5, 0.5], None), (20, [-3.0, 9.0], None), (3, None, None)]
    rows += [(4, [0.0, 0.0], None), (5, [None, 1.0], None), (6, [float("nan"), 1.0], None), (40, [float("inf"), 1.0], None), (7, [], None), (None, [1.0, 1.0], None)]
    expected, found = brute_force(rows, 20), search(spark, rows)
    assert {q: [i for i, _ in x] for q, x in found.items()} == {q: [i for i, _ in x] for q, x in expected.items()}
    assert search(spark, rows[5:]) == {}
