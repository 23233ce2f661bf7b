"""Approximate nearest neighbours with an inverted-file (IVF) coarse quantizer.

The index vectors are clustered with Spark ML k-means into ``n_lists``
lists (about the square root of the node count). A query probes its
``n_probe`` nearest list centroids and computes exact distances only for the
nodes of those lists, so work per query falls from N to about
N * n_probe / n_lists. Both steps are nearest-neighbour scans
(:func:`.knn.nearest`): the probe scan runs over the centroids, the search
scan over the nodes keyed by their list. Queries bound to a day keep their
exact search of that day (a day is already a small candidate set). Returned
distances are exact; only membership is approximate.
"""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .retrieval import candidate_nodes
from .knn import nearest


def default_lists(n_nodes: int) -> int:
    return max(1, math.ceil(math.sqrt(n_nodes)))


def train_quantizer(nodes: DataFrame, n_lists: int, seed: int = 7, max_iter: int = 10):
    """Fit k-means on every valid node vector; returns the fitted model."""
    feats = nodes.select(array_to_vector(F.col("vector").cast("array<double>")).alias("features"))
    return KMeans(k=n_lists, seed=seed, maxIter=max_iter, featuresCol="features").fit(feats)


def assign_lists(nodes: DataFrame, model) -> DataFrame:
    """Nodes with their list id (nearest centroid)."""
    feats = nodes.withColumn("features", array_to_vector(F.col("vector").cast("array<double>")))
    return model.setPredictionCol("list_id").transform(feats).drop("features")


def ann_topk(index: DataFrame, queries: DataFrame, n_lists: int | None = None, n_probe: int | None = None,
             seed: int = 7, model=None) -> DataFrame:
    """(query_id, rank, node_id, distance): approximate top-k for every stored query.

    ``model`` is a fitted quantizer (:func:`train_quantizer`, saved and loaded
    with Spark ML's writer); without one, a quantizer is trained on the index.
    """
    nodes = candidate_nodes(index).select("node_id", "published_day", "vector")
    if model is None:
        n_lists = n_lists or default_lists(nodes.count())
        model = train_quantizer(nodes, n_lists, seed)
    n_lists = len(model.clusterCenters())
    n_probe = n_probe or max(1, int(math.ceil(n_lists / 4)))
    listed = assign_lists(nodes, model)
    # The fitted centres live on the driver already (about the square root of the node count x 64 values).
    centroids = index.sparkSession.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters())],
        "node_id long, vector array<double>",
    )

    q = queries.select("query_id", "k", "target_day", "vector")
    all_q = q.filter(F.col("target_day").isNull())
    probes = nearest(centroids, all_q.select("query_id", F.lit(n_probe).alias("k"), "vector"))
    lists = probes.groupBy("query_id").agg(F.collect_list(F.col("node_id").cast("int")).alias("_lists"))
    probed = nearest(listed, all_q.join(lists, "query_id"), node_key="list_id", query_keys="_lists")

    day_q = q.filter(F.col("target_day").isNotNull()).withColumn("_days", F.array(F.unix_date("target_day")))
    by_day = nearest(nodes.withColumn("_day", F.unix_date("published_day")), day_q, node_key="_day",
                     query_keys="_days")
    return probed.unionByName(by_day)
