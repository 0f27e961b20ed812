"""Exact vector search against a full sort."""

from __future__ import annotations

import math
import random

from tierline.llm.jobs import search_vectors
from tierline.llm.vectors import top_k


def expected(rows, queries, k: int) -> list[tuple]:
    good = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for q, x in {i: v for i, v in good if i in queries}.items():
        scores = sorted((-sum(a * b for a, b in zip(x, v, strict=True)), i) for i, v in good if i != q and len(v) == len(x))
        result += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:k], 1)]
    return sorted(result)


def test_given_vectors(spark, sf0001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf0001}/embeddings.parquet").collect()]
    due = expected(rows, {i for i, _ in rows if i % 50 == 0}, 5)
    assert sorted(map(tuple, search_vectors(spark, sf0001).collect())) == due


def test_ties_and_odd_vectors(spark):
    pick = random.Random(2)
    rows = [(i, [pick.choice((-0.5, 0.25, 1.0)) for _ in range(3)]) for i in range(200)]
    rows += [(300, None), (301, []), (302, [1.0, None, 0.0]), (303, [math.nan] * 3), (304, [math.inf, 0.0, 0.0]), (None, [1.0, 1.0, 1.0])]
    rows += [(305, [1.0, 2.0]), (306, [2.0, -1.0]), (307, [1e-3] * 4)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(6)
    asked = {0, 1, 2, 3, 4, 300, 303, 305, 307}
    queries = vectors.where(vectors.vec_id.isin(*asked))
    for k, block in ((5, 4096), (40, 2), (500, 4096)):
        assert sorted(map(tuple, top_k(vectors, queries, k, block_queries=block).collect())) == expected(rows, asked, k)
    assert top_k(vectors.limit(0), queries).collect() == []
    assert top_k(vectors, queries.limit(0)).collect() == []
