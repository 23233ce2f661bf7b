"""Exact nearest-neighbour retrieval over the vector index.

Distances are computed next to the scan: one query's vector (64 numbers) is
read once and enters the plan as a literal, so the distance is one array
fold next to the scan, inside the scan's code-generated stage, and no join
is needed. Many queries go
through the nearest-neighbour scan of :mod:`.knn`. The top k is bounded
before any exchange: a global top-k plans as
TakeOrderedAndProject (per-partition top k, then a merge), and a per-group
top-k as a row_number filter that Catalyst turns into a partial
WindowGroupLimit below the shuffle. So no group, however hot, ships more than
k rows per partition. Day filters apply before ranking and reach the scan
(partition pruning on a day-partitioned index, Parquet pushdown otherwise).

Distances are rounded to 6 decimals before ranking and ties go to the lower
node_id, so results are reproducible across engines and partitionings.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import vectors as V
from ..params import EMBED_DIM
from .knn import nearest

# Distance of a node vector to one constant query vector.
DISTANCES = {
    "l2": V.squared_l2_to,
    "cosine": V.cosine_distance_to,
}


def _day(d) -> F.Column:
    return F.lit(d if isinstance(d, str) else d.isoformat()).cast("date")


def candidate_nodes(index: DataFrame, day=None, days: tuple | None = None) -> DataFrame:
    """Nodes with a valid vector, optionally of one day or an inclusive day range."""
    nodes = index
    if day is not None:
        nodes = nodes.filter(F.col("published_day") == _day(day))
    if days is not None:
        nodes = nodes.filter(F.col("published_day").between(_day(days[0]), _day(days[1])))
    return nodes.filter(V.valid_vector("vector"))


def query_row(queries: DataFrame, query_id: int) -> DataFrame:
    """The one stored query with ``query_id`` (ids are unique), vector as ``_q``."""
    return queries.filter(F.col("query_id") == query_id).select(F.col("vector").alias("_q"), "target_day", "k")


def query_vector(query: DataFrame, dim: int = EMBED_DIM) -> F.Column:
    """The vector of a one-row query frame as a literal; a null literal when it is missing or unusable.

    Only the single row is read (ids are unique, so at most ``dim`` numbers
    reach the driver); a null literal makes every distance null, hence an
    empty result, as for a query that does not exist.
    """
    rows = query.select("_q").limit(1).collect()
    vec = rows[0][0] if rows else None
    if vec is None or len(vec) != dim or any(x is None for x in vec):
        return F.lit(None).cast("array<double>")
    return F.array(*[F.lit(float(x)) for x in vec])


def with_distance(nodes: DataFrame, query: DataFrame, metric: str = "l2") -> DataFrame:
    """Nodes with their rounded distance to the single query of ``query``."""
    dist = F.round(DISTANCES[metric](F.col("vector"), query_vector(query)), 6)
    return nodes.withColumn("distance", dist)


def rank_top(scored: DataFrame, k: int, cols: list[str]) -> DataFrame:
    """Global top ``k`` by (distance, node_id) with rank 1..k."""
    top = scored.select(*cols).orderBy(F.asc_nulls_last("distance"), "node_id").limit(k)
    top = top.filter(F.col("distance").isNotNull())
    w = Window.orderBy("distance", "node_id")
    return top.select(F.row_number().over(w).alias("rank"), *cols)


def topk(index: DataFrame, query: DataFrame, k: int, day=None, metric: str = "l2") -> DataFrame:
    """The ``k`` nearest nodes to one query: rank, node_id, arxiv_id, distance."""
    nodes = candidate_nodes(index, day=day).select("node_id", "arxiv_id", "vector")
    scored = with_distance(nodes, query, metric)
    return rank_top(scored, k, ["node_id", "arxiv_id", "distance"])


def topk_nodes(index: DataFrame, query: DataFrame, k: int, day=None, extra: list[str] | None = None) -> DataFrame:
    """Like :func:`topk` but keeps ``extra`` node columns (text, metadata, vector)."""
    cols = list(dict.fromkeys(["node_id", "arxiv_id"] + (extra or [])))
    nodes = candidate_nodes(index, day=day).select(*dict.fromkeys(cols + ["vector"]))
    scored = with_distance(nodes, query)
    return rank_top(scored, k, cols + ["distance"])


def per_day_topk(index: DataFrame, query: DataFrame, first_day, last_day, k: int) -> DataFrame:
    """Top ``k`` nodes of every publication day in [first_day, last_day] in one job."""
    nodes = candidate_nodes(index, days=(first_day, last_day)).select("published_day", "node_id", "arxiv_id", "vector")
    scored = with_distance(nodes, query)
    w = Window.partitionBy("published_day").orderBy(F.asc_nulls_last("distance"), "node_id")
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    ranked = ranked.filter(F.col("distance").isNotNull())
    return ranked.select("published_day", "rank", "node_id", "arxiv_id", "distance")


def multi_query_topk(index: DataFrame, queries: DataFrame, with_arxiv_id: bool = False) -> DataFrame:
    """Exact top-k for every stored query (own k; own day when target_day is set).

    One nearest-neighbour scan serves all queries: a query with a day is
    compared only with the nodes of that day, a query without one with every
    node, and only each query's best candidates per partition are shuffled.
    """
    nodes = candidate_nodes(index).withColumn("_day", F.unix_date("published_day"))
    q = queries.withColumn("_days", F.when(F.col("target_day").isNotNull(), F.array(F.unix_date("target_day"))))
    payload = ["arxiv_id"] if with_arxiv_id else []
    return nearest(nodes, q, node_key="_day", query_keys="_days", payload=payload)


def day_prefix_filter(index: DataFrame, day: dt.date | str) -> DataFrame:
    """Nodes whose stored ``metadata.published_date`` text starts with the day."""
    prefix = day if isinstance(day, str) else day.isoformat()
    return index.filter(F.col("metadata.published_date").startswith(prefix)).select(
        "node_id", "arxiv_id", "published_day"
    )
