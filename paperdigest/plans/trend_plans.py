"""Trend reports over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import trends as TD
from ..session import new_run_dir, write_once
from ..sources.tables import Tables


def theme_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The theme of every index node; the papers per theme and day are written to the run folder."""
    grouped = write_once(TD.theme_groups(Tables(spark, folder).index()), "themes")
    TD.theme_days(grouped).write.parquet(new_run_dir(spark, "theme-days"))
    return grouped.select("node_id", "published_day", "theme")


def term_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Terms that suddenly appear in many more papers of a day than in the four weeks before."""
    return TD.term_bursts(Tables(spark, folder).index())


TERM_BURSTS_SQL = """
WITH nodes AS (
  SELECT published_day AS d, regexp_replace(arxiv_id, 'v[0-9]+$', '') AS paper, regexp_extract_all(lower(text), '[a-z]+') AS terms FROM index_nodes
), days AS (
  SELECT d, count(DISTINCT paper) AS n FROM nodes GROUP BY d
), held AS (
  SELECT d, term, count(DISTINCT paper) AS papers FROM (SELECT d, paper, unnest(terms) AS term FROM nodes) GROUP BY d, term
), judged AS (
  SELECT h.d, h.term, h.papers, t.n,
         (SELECT sum(b.n) FROM days b WHERE b.d BETWEEN h.d - 28 AND h.d - 1) AS n_before,
         (SELECT coalesce(sum(p.papers), 0) FROM held p WHERE p.term = h.term AND p.d BETWEEN h.d - 28 AND h.d - 1) AS p_before
  FROM held h JOIN days t ON t.d = h.d WHERE h.d >= (SELECT min(d) FROM days) + 28
), scored AS (
  SELECT d AS published_day, term, papers::BIGINT AS papers, n * p_before::DOUBLE / n_before::DOUBLE AS expected FROM judged WHERE n_before > 0
)
SELECT *, round((papers - expected) / sqrt(expected + 1), 6) AS score FROM scored WHERE round((papers - expected) / sqrt(expected + 1), 6) >= 3
"""
