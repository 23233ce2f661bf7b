"""Themes and term bursts on landed and on made-up nodes."""

from __future__ import annotations

import datetime as dt

import numpy as np

from paperdigest.operators import trends as TD
from paperdigest.plans import trend_plans as TP
from paperdigest.sources.tables import Tables

NODES = "node_id long, arxiv_id string, published_day date, text string, vector array<float>"
DAY = dt.date(2024, 1, 1)


def cost(points: np.ndarray, group: np.ndarray) -> float:
    return sum(((points[group == g] - points[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


def local_cost(points: np.ndarray, k: int, seed: int) -> float:
    """Cost of one plain k-means run."""
    chance = np.random.default_rng(seed)
    centres = points[chance.choice(len(points), k, replace=False)]
    for _ in range(40):
        group = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(k)])
    return cost(points, group)


def test_themes_cost_little_more_than_the_best_of_many_runs(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    themes = {r["node_id"]: r["theme"] for r in TP.theme_groups(spark, folder).collect()}
    nodes = {r["node_id"]: r["vector"] for r in Tables(spark, folder).index().collect()}
    assert set(themes) == set(nodes) and set(themes.values()) <= set(range(20))
    points = np.array([nodes[i] for i in themes])
    assert cost(points, np.array(list(themes.values()))) <= 1.15 * min(local_cost(points, 20, seed) for seed in range(30))
    by_vector = {}
    for node, vector in nodes.items():
        assert by_vector.setdefault(tuple(vector), themes[node]) == themes[node]


def test_few_distinct_vectors_have_a_theme_each(spark):
    rows = [(i, f"p{i}", DAY, "", [float(i % 5)] * 64) for i in range(20)] + [(20, "x", DAY, "", None), (21, "x", DAY, "", [1.0]), (22, "x", DAY, "", [None] * 64)]
    found = {r["node_id"]: r["theme"] for r in TD.theme_groups(spark.createDataFrame(rows, NODES)).collect()}
    assert len(found) == 20 and len({found[i] for i in range(5)}) == 5 and all(found[i] == found[i % 5] for i in found)
    assert TD.theme_groups(spark.createDataFrame([], NODES)).count() == 0


def test_planted_bursts_are_found_and_steady_terms_are_not(spark):
    rows, node = [], 0
    for day in range(40):
        for paper in range(0 if day == 33 else 10):
            text = "steady words" + (" sudden" if day == 35 and paper < 8 else "") + (" early" if day == 5 else "")
            for version in ("v1", "v2"):
                node += 1
                rows.append((node, f"{day}.{paper}{version}", DAY + dt.timedelta(days=day), text, None))
    found = TD.term_bursts(spark.createDataFrame(rows, NODES)).collect()
    assert [tuple(r) for r in found] == [(DAY + dt.timedelta(days=35), "sudden", 8, 0.0, 8.0)]
