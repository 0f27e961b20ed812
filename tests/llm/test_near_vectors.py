"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import math

import numpy as np

from tierline.llm.graph_search import Graph
from tierline.llm.jobs import join_near_vectors as join_given
from tierline.llm.near_vectors import join_near_vectors


def clustered(seed: int, singles: int, groups: list[int], width: int = 24) -> np.ndarray:
    """Random vectors, and groups of near copies around some more."""
    draw = np.random.default_rng(seed)
    parts = [draw.standard_normal((singles, width))]
    for size in groups:
        parts.append(draw.standard_normal(width) + 0.2 * draw.standard_normal((size, width)))
    rows = np.concatenate(parts)
    return rows[draw.permutation(len(rows))]


def expected(ids, rows, cosine=0.9):
    """n_links and component of each vector, from all pairs."""
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= cosine
    label = np.array(ids)
    while True:
        new = np.where(near, label[None, :], label.max() + 1).min(axis=1)
        new = np.minimum(new, label)
        if (new == label).all():
            return {i: (int(n) - 1, int(c)) for i, n, c in zip(ids, near.sum(axis=1), label)}
        label = new


def test_the_graph_finds_the_nearest():
    rows = clustered(1, 4000, [300, 40, 2]).astype(np.float32)
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    graph = Graph.build(rows)
    assert sorted(graph.order) == list(range(len(rows))) and len(graph.layers) > 2
    queries = rows[::7]
    nodes, _ = graph.search(queries, 64)
    best = np.argsort(-(queries @ graph.vectors.T), axis=1)[:, :5]
    found = np.mean([len(set(a) & set(b)) / 5 for a, b in zip(nodes.tolist(), best.tolist())])
    assert found > 0.9


def test_equals_all_pairs(spark):
    rows = clustered(2, 2500, [400, 60, *[2] * 60, *[5] * 20])
    rows[10] = rows[11] = rows[12]
    ids = [3 * i + 5 for i in range(len(rows))]
    vectors = spark.createDataFrame(list(zip(ids, rows.tolist())), "vec_id long, embedding array<double>").repartition(5)
    due = expected(ids, rows)
    for shards in (1, 3):
        got = {r.vec_id: r for r in join_near_vectors(vectors, shards=shards).collect()}
        assert set(got) == set(due)
        links = sum(n for n, _ in due.values())
        assert 0.95 * links <= sum(r.n_links for r in got.values()) <= links
        assert all(got[i].n_links <= n for i, (n, _) in due.items())
        assert np.mean([got[i].component_id == c for i, (_, c) in due.items()]) > 0.99
        assert all(r.kept == (r.vec_id == r.component_id) for r in got.values())


def test_odd_vectors(spark):
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]), (None, [1.0, 1.0]),
            (9, [1.0, 1.0]), (8, [2.0, 2.0]), (8, [2.0, 2.0]), (7, [1.0, 1.0, 0.0]), (10, [1e200, 1e200]), (11, [-1.0, -1.0])]
    vectors = spark.createDataFrame([(*r, 1, "x") for r in rows], "vec_id long, embedding array<double>, node long, copies string")
    got = sorted((r.vec_id or 0, r.n_links, r.component_id, r.kept) for r in join_near_vectors(vectors).collect())
    alone = [(i, 0, i, True) for i in (1, 2, 3, 4, 5, 6, 7, 11)]
    assert got == sorted([(0, 0, None, True), *alone, (8, 3, 8, True), (8, 3, 8, True), (9, 3, 8, False), (10, 3, 8, False)])
    assert join_near_vectors(vectors.limit(0)).count() == 0


def test_given_vectors(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/embeddings.parquet").select("vec_id", "embedding").collect()
    due = expected([r.vec_id for r in rows], np.array([r.embedding for r in rows]))
    assert {r.vec_id: (r.n_links, r.component_id) for r in join_given(spark, sf0001).collect()} == due
