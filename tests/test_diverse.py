"""Diverse retrieval against a plain greedy run, with pools that need many scans."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from paperdigest.operators.diverse import diverse_topk

DAYS = [dt.date(2024, 5, d) for d in (1, 2, 3)]


def apart(a, b):
    return round(sum((x - y) ** 2 for x, y in zip(a, b)), 6)


def greedy(nodes, queries):
    out = []
    for query_id, k, vector, day in queries:
        if vector is None or None in vector or len(vector) != 4:
            continue
        left = [n for n in nodes if n[2] is not None and None not in n[2] and len(n[2]) == 4 and day in (None, n[3])]
        chosen = []
        while left and len(chosen) < k:
            def score(n):
                return round(apart(n[2], vector) - min((apart(n[2], c[2]) for c in chosen), default=0), 6), n[0]
            best = min(left, key=score)
            chosen.append(best)
            left = [n for n in left if n[0] != best[0] and (n[1] is None or n[1] != best[1])]
            out.append((query_id, len(chosen), best[0], best[1], apart(best[2], vector)))
    return sorted(out)


@pytest.mark.parametrize("pool", [3, 40, 2000])
def test_diverse_nodes_equal_a_greedy_run(spark, pool):
    chance = random.Random(4)

    def vector():
        return [chance.randrange(9) / 8 for _ in range(4)]  # few values, so many ties

    nodes = [(i, chance.choice([None, *(f"p{j}" for j in range(60))]), vector(), chance.choice(DAYS)) for i in range(250)]
    nodes += [(900, "x", None, DAYS[0]), (901, "y", [0.5, None, 0.5, 0.5], DAYS[0]), (902, "z", vector(), None)]
    queries = [(1, 8, vector(), None), (2, 5, vector(), DAYS[1]), (3, 4, None, None), (4, 100, vector(), DAYS[2]), (5, 3, vector(), dt.date(2020, 1, 1))]
    queries.append((6, *queries[0][1:]))
    index = spark.createDataFrame(nodes, "node_id long, arxiv_id string, vector array<float>, published_day date").repartition(3)
    asked = spark.createDataFrame(queries, "query_id long, k int, vector array<float>, target_day date")
    assert sorted(map(tuple, diverse_topk(index, asked, pool=pool, dim=4).collect())) == greedy(nodes, queries)
