"""Retrieval reports over a folder of landed tables.

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same result in
plain SQL over views named after the tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import diverse as DV
from ..operators import retrieval as R
from ..params import REPORT_K_ALL, REPORT_K_DAY
from ..sources.tables import Tables

QUERY_ID = 1
REPORT_DAY = dt.date(2024, 5, 14)
WEEK = (dt.date(2024, 5, 8), dt.date(2024, 5, 14))

# Squared distance of index_nodes n to query q, rounded, as SQL text.
_SQ_L2 = (
    "round(list_sum(list_transform(list_zip(n.vector, q.vector), "
    "lambda z: (z[1]::DOUBLE - z[2]::DOUBLE) * (z[1]::DOUBLE - z[2]::DOUBLE))), 6)"
)


def topk_vectors(spark: SparkSession, folder: str, query_id: int = QUERY_ID, k: int = REPORT_K_ALL) -> DataFrame:
    """The k nearest index nodes to a stored query over the whole index."""
    t = Tables(spark, folder)
    return R.topk(t.index(), R.query_row(t.queries(), query_id), k)


TOPK_VECTORS_SQL = f"""
WITH d AS (
  SELECT n.node_id, n.arxiv_id, {_SQ_L2} AS distance
  FROM index_nodes n, retrieval_queries q
  WHERE q.query_id = 1 AND len(n.vector) = 64
)
SELECT CAST(row_number() OVER (ORDER BY distance, node_id) AS INTEGER) AS rank, node_id, arxiv_id, distance
FROM d WHERE distance IS NOT NULL
QUALIFY rank <= 50
"""


def topk_vectors_day(
    spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date = REPORT_DAY, k: int = REPORT_K_DAY
) -> DataFrame:
    """The k nearest index nodes to a stored query among the nodes of one publication day."""
    t = Tables(spark, folder)
    return R.topk(t.index(), R.query_row(t.queries(), query_id), k, day=day)


TOPK_VECTORS_DAY_SQL = f"""
WITH d AS (
  SELECT n.node_id, n.arxiv_id, {_SQ_L2} AS distance
  FROM index_nodes n, retrieval_queries q
  WHERE q.query_id = 1 AND len(n.vector) = 64 AND n.published_day = DATE '2024-05-14'
)
SELECT CAST(row_number() OVER (ORDER BY distance, node_id) AS INTEGER) AS rank, node_id, arxiv_id, distance
FROM d WHERE distance IS NOT NULL
QUALIFY rank <= 20
"""


def topk_vectors_cosine(spark: SparkSession, folder: str, query_id: int = QUERY_ID, k: int = REPORT_K_ALL) -> DataFrame:
    """The k nearest index nodes to a stored query by cosine distance."""
    t = Tables(spark, folder)
    return R.topk(t.index(), R.query_row(t.queries(), query_id), k, metric="cosine")


TOPK_VECTORS_COSINE_SQL = """
WITH d AS (
  SELECT n.node_id, n.arxiv_id,
         list_sum(list_transform(list_zip(n.vector, q.vector), lambda z: z[1]::DOUBLE * z[2]::DOUBLE)) AS dp,
         sqrt(list_sum(list_transform(n.vector, lambda x: x::DOUBLE * x::DOUBLE))) AS nn,
         sqrt(list_sum(list_transform(q.vector, lambda x: x::DOUBLE * x::DOUBLE))) AS nq
  FROM index_nodes n, retrieval_queries q
  WHERE q.query_id = 1 AND len(n.vector) = 64
), c AS (
  SELECT node_id, arxiv_id, round(1 - dp / (nn * nq), 6) AS distance FROM d WHERE nn > 0 AND nq > 0
)
SELECT CAST(row_number() OVER (ORDER BY distance, node_id) AS INTEGER) AS rank, node_id, arxiv_id, distance
FROM c WHERE distance IS NOT NULL
QUALIFY rank <= 50
"""


def multi_query_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Exact top-k nearest nodes for every stored retrieval query in one job."""
    t = Tables(spark, folder)
    return R.multi_query_topk(t.index(), t.queries())


MULTI_QUERY_TOPK_SQL = f"""
WITH d AS (
  SELECT q.query_id, q.k, n.node_id, {_SQ_L2} AS distance
  FROM index_nodes n, retrieval_queries q
  WHERE len(n.vector) = 64 AND (q.target_day IS NULL OR n.published_day = q.target_day)
), r AS (
  SELECT query_id, k, node_id, distance,
         row_number() OVER (PARTITION BY query_id ORDER BY distance, node_id) AS rank
  FROM d WHERE distance IS NOT NULL
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, node_id, distance FROM r WHERE rank <= k
"""


def diverse_topk(spark: SparkSession, folder: str) -> DataFrame:
    """For every stored query, nodes near it but unlike each other, so that a report covers different findings."""
    t = Tables(spark, folder)
    return DV.diverse_topk(t.index(), t.queries())


def daily_topk(spark: SparkSession, folder: str, query_id: int = QUERY_ID, days=WEEK, k: int = REPORT_K_DAY) -> DataFrame:
    """Top k nearest nodes per publication day for one query, all days of a week at once."""
    t = Tables(spark, folder)
    return R.per_day_topk(t.index(), R.query_row(t.queries(), query_id), days[0], days[1], k)


DAILY_TOPK_SQL = f"""
WITH d AS (
  SELECT n.published_day, n.node_id, n.arxiv_id, {_SQ_L2} AS distance
  FROM index_nodes n, retrieval_queries q
  WHERE q.query_id = 1 AND len(n.vector) = 64
    AND n.published_day BETWEEN DATE '2024-05-08' AND DATE '2024-05-14'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY published_day ORDER BY distance, node_id) AS rank
  FROM d WHERE distance IS NOT NULL
)
SELECT published_day, CAST(rank AS INTEGER) AS rank, node_id, arxiv_id, distance FROM r WHERE rank <= 20
"""


def day_filter(spark: SparkSession, folder: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Index nodes of one day, selected by the date prefix of the stored metadata."""
    return R.day_prefix_filter(Tables(spark, folder).index(), day)


DAY_FILTER_SQL = """
SELECT node_id, arxiv_id, published_day FROM index_nodes
WHERE starts_with(metadata.published_date, '2024-05-14')
"""


REPORT_MONTH = "2024-05"


def prefix_filter(spark: SparkSession, folder: str, prefix: str = REPORT_MONTH) -> DataFrame:
    """Index nodes whose stored publication date text starts with ``prefix`` (a year, a month or a day).

    The stored text is broken after the date (minutes lost), but any prefix of
    its first 10 characters is valid; the predicate is a string prefix test
    that Parquet can use for pushdown.
    """
    return R.day_prefix_filter(Tables(spark, folder).index(), prefix)


PREFIX_FILTER_SQL = """
SELECT node_id, arxiv_id, published_day FROM index_nodes
WHERE starts_with(metadata.published_date, '2024-05')
"""
