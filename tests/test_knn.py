"""The nearest-neighbour scan against a brute-force ranking on small built vectors."""

from __future__ import annotations

import random

import numpy as np

from paperdigest.operators import knn


def _brute(nodes, queries):
    """Rank every usable node for every usable query: (query_id, rank, node_id, distance)."""
    out = []
    for qid, k, qv, keys in queries:
        if k is None or qv is None or len(qv) != 4 or any(x is None for x in qv):
            continue
        scored = []
        for nid, vec, key in nodes:
            if vec is None or len(vec) != 4 or any(x is None for x in vec):
                continue
            if keys is not None and key not in keys:
                continue
            s = 0.0
            for a, b in zip(vec, qv):
                s += (float(np.float32(a)) - float(np.float32(b))) ** 2
            scored.append((round(s, 6), nid))
        scored.sort()
        out += [(qid, r + 1, nid, d) for r, (d, nid) in enumerate(scored[:k])]
    return sorted(out)


def _frames(spark, nodes, queries):
    n = spark.createDataFrame(nodes, "node_id long, vector array<float>, key int")
    q = spark.createDataFrame(queries, "query_id long, k int, vector array<float>, keys array<int>")
    return n, q


def test_nearest_matches_brute_force_with_odd_rows(spark):
    rng = random.Random(3)
    grid = [0.0, 0.5, 1.0]  # few values, so many exact ties
    nodes = [(i, [rng.choice(grid) for _ in range(4)], rng.choice([1, 2, 3])) for i in range(300)]
    nodes += [
        (1000, None, 1),                 # no vector
        (1001, [0.5, 0.5, 0.5], 1),      # wrong length
        (1002, [0.5, None, 0.5, 0.5], 2),  # null element
        (1003, [0.5, 0.5, 0.5, 0.5], None),  # no key: found only by queries without keys
    ]
    queries = [
        (1, 5, [0.5, 0.5, 0.5, 0.5], None),
        (2, 40, [0.0, 1.0, 0.0, 1.0], [2]),
        (3, 500, [1.0, 1.0, 1.0, 1.0], [1, 3]),  # k above the candidate count
        (4, 3, [0.1, 0.2, 0.3, 0.4], [9]),       # key without nodes
        (5, 7, None, None),                      # no vector
        (6, 7, [0.5, None, 0.5, 0.5], None),     # null element
    ]
    n, q = _frames(spark, nodes, queries)
    got = knn.nearest(n.repartition(4), q, node_key="key", query_keys="keys", dim=4)
    rows = sorted(tuple(r) for r in got.select("query_id", "rank", "node_id", "distance").collect())
    assert rows == _brute(nodes, queries)


def test_nearest_keeps_ties_across_partitions(spark):
    # Every node sits at the same distance: the lowest ids must win in every partitioning.
    nodes = [(i, [1.0, 0.0, 0.0, 0.0], 1) for i in range(200, 0, -1)]
    queries = [(7, 10, [0.0, 0.0, 0.0, 0.0], None)]
    n, q = _frames(spark, nodes, queries)
    got = knn.nearest(n.repartition(8), q, dim=4).orderBy("rank").collect()
    assert [r["node_id"] for r in got] == list(range(1, 11))
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_keep_nearest_margin_and_nan():
    qpos = np.array([0, 0, 0, 0, 1, 1])
    dist = np.array([0.3, 0.1, 0.1 + 1e-7, 0.9, np.nan, 0.2])
    kept = set(knn.keep_nearest(qpos, dist, np.array([1, 3]), np.arange(6)).tolist())
    # query 0 (k=1): 0.1 and the value within the margin; query 1 (k=3): both rows, NaN included
    assert kept == {1, 2, 4, 5}


def test_nearest_in_query_blocks_matches_one_scan(spark, monkeypatch):
    rng = random.Random(5)
    nodes = [(i, [rng.choice([0.0, 0.25, 0.5, 1.0]) for _ in range(4)], rng.choice([1, 2])) for i in range(120)]
    queries = [(q, 1 + q % 6, [rng.random() for _ in range(4)], None if q % 3 else [1 + q % 2]) for q in range(9)]
    n, q = _frames(spark, nodes, queries)
    one = sorted(tuple(r) for r in knn.nearest(n, q, node_key="key", query_keys="keys", dim=4).collect())
    # Past the per-scan bound the queries are taken in blocks, each block's candidates written first.
    monkeypatch.setattr(knn, "QUERIES_PER_SCAN", 2)
    blocks = sorted(tuple(r) for r in knn.nearest(n, q, node_key="key", query_keys="keys", dim=4).collect())
    assert blocks == one
    assert one == _brute(nodes, queries)


def test_copies_of_one_vector_are_cut_to_k_before_the_shuffle():
    ids = np.arange(5000)[::-1]
    kept = knn.keep_nearest(np.zeros(5000, dtype=np.int64), np.full(5000, 0.5), np.array([3]), ids)
    assert sorted(ids[kept].tolist()) == [0, 1, 2]
