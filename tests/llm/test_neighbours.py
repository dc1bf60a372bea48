"""Graph search against all inner products."""

from __future__ import annotations

import numpy as np
import pytest

from stridewise.llm.neighbours import in_blocks, nearest

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, query, k=20):
    own = np.array(vectors[query], np.float64)
    scores = sorted((-float(own @ np.array(v, np.float64)), i) for i, v in vectors.items() if i != query)
    return [(i, -s) for s, i in scores[:k]]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(12, 24))
    rows = {i: v.astype(np.float32).tolist() for i, v in enumerate(centers[rng.integers(0, 12, 3000)] + 0.6 * rng.normal(size=(3000, 24)))}
    for i in range(3000, 3100):  # one vector many times
        rows[i] = rows[0]
    vectors = spark.createDataFrame(list(rows.items()), SCHEMA)
    got: dict = {}
    for r in nearest(vectors, vectors.where("vec_id % 20 = 0"), shard_rows=1000).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert len(got) == 155
    hits = 0
    for q, found in got.items():
        want = brute_force(rows, q)
        assert len(found) == 20 and found == sorted(found, key=lambda x: (-x[1], x[0]))
        for i, score in found:
            assert score == pytest.approx(float(np.dot(np.array(rows[q], np.float64), np.array(rows[i], np.float64))))
        hits += len({i for i, _ in found} & {i for i, _ in want})
    assert hits / (20 * len(got)) > 0.95


def test_many_queries_are_searched_in_blocks(spark):
    rng = np.random.default_rng(5)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 8)))], SCHEMA)
    asked, blocks = in_blocks(vectors.selectExpr("vec_id query_id", "embedding vector"), 50)
    sizes = [r["count"] for r in asked.groupBy("block").count().collect()]
    assert blocks == 12 and sum(sizes) == 600 and max(sizes) < 100
    whole, cut = (sorted(map(tuple, nearest(vectors, vectors, k=5, shard_rows=200, block_rows=n).collect())) for n in (600, 50))
    assert len(whole) == 3000 and whole == cut


def test_vectors_that_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, None), (3, [0.0, 0.0]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [None, 1.0]), (7, []), (8, [1.0]), (9, [1.0, 0.0])]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = [(r.query_id, r.rank, r.vec_id, r.score) for r in nearest(vectors, vectors).collect()]
    assert sorted(got) == [(0, 1, 9, 1.0), (0, 2, 1, 0.5), (1, 1, 0, 0.5), (1, 2, 9, 0.5), (9, 1, 0, 1.0), (9, 2, 1, 0.5)]
    assert nearest(vectors.limit(0), vectors).collect() == []
