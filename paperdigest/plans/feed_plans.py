"""Feed reports over a folder of landed tables.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame. The default run is 2024-05-15 12:00:00 with a seven-day
window; pass another :class:`RunParams` to move it. ``*_SQL`` constants state
the same results in SQL over views named after the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import feed as FD
from ..operators import monitoring as MO
from ..params import DEFAULT_RUN, RunParams
from ..session import new_run_dir
from ..sources.tables import Tables, read_declared
from ..sources import schemas as S

# Shared SQL pieces: short id, wanted test and run window of the default run.
SHORT_ID_SQL = "CASE WHEN contains(entry_id_full, '/abs/') THEN split_part(entry_id_full, '/abs/', -1) END"
WANTED_SQL = (
    "coalesce(list_has_any(categories, "
    "['cs.AI','cs.LG','cs.CL','cs.CV','cs.NE','stat.ML','cs.IR','cs.DB']), false)"
)
WINDOW_SQL = "published BETWEEN TIMESTAMP '2024-05-08 12:00:00' AND TIMESTAMP '2024-05-15 12:00:00'"
USABLE_SQL = "entry_id_full IS NOT NULL AND published IS NOT NULL AND summary IS NOT NULL AND authors IS NOT NULL"


def feed_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed feed record, read with its declared schema, plus the short id."""
    return FD.scan(Tables(spark, folder).feed())


FEED_SCAN_SQL = f"""
SELECT {SHORT_ID_SQL} AS arxiv_id, entry_id_full, title,
       CASE WHEN authors IS NULL THEN NULL ELSE list_transform(authors, lambda a: a.name) END AS authors,
       summary, published, updated, pdf_url, categories, primary_category, fetch_run_id, fetched_at
FROM feed_entries
"""


def category_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records with at least one wanted category, and how many wanted codes they carry."""
    return FD.category_matches(Tables(spark, folder).feed())


CATEGORY_FILTER_SQL = f"""
SELECT {SHORT_ID_SQL} AS arxiv_id, fetch_run_id, published,
       CAST(len(list_distinct(list_filter(categories, lambda c: c IN
         ('cs.AI','cs.LG','cs.CL','cs.CV','cs.NE','stat.ML','cs.IR','cs.DB')))) AS INTEGER) AS n_wanted
FROM feed_entries WHERE {WANTED_SQL}
"""


def recent_window_filter(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Wanted feed records submitted within the run's window."""
    return FD.recent_wanted(Tables(spark, folder).feed(), run)


RECENT_WINDOW_FILTER_SQL = f"""
SELECT {SHORT_ID_SQL} AS arxiv_id, fetch_run_id, published
FROM feed_entries WHERE {WANTED_SQL} AND {WINDOW_SQL}
"""


def short_id(spark: SparkSession, folder: str) -> DataFrame:
    """Short id, base id and version of every distinct entry URL."""
    return FD.short_ids(Tables(spark, folder).feed())


SHORT_ID_QUERY_SQL = f"""
WITH e AS (SELECT DISTINCT entry_id_full FROM feed_entries WHERE entry_id_full IS NOT NULL),
s AS (SELECT entry_id_full, {SHORT_ID_SQL} AS arxiv_id FROM e)
SELECT entry_id_full, arxiv_id, regexp_replace(arxiv_id, 'v[0-9]+$', '') AS base_id,
       CAST(nullif(regexp_extract(arxiv_id, 'v([0-9]+)$', 1), '') AS INTEGER) AS version
FROM s
"""


def paper_projection(spark: SparkSession, folder: str) -> DataFrame:
    """The eight-field paper record of every usable feed record."""
    return FD.project_papers(Tables(spark, folder).feed())


PAPER_PROJECTION_SQL = f"""
SELECT {SHORT_ID_SQL} AS arxiv_id, entry_id_full, title, list_transform(authors, lambda a: a.name) AS authors,
       replace(summary, chr(10), ' ') AS summary, strftime(published, '%Y-%m-%d %H:%M:%S') AS published_date,
       pdf_url, categories
FROM feed_entries WHERE {USABLE_SQL}
"""


def reject_split(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records that cannot become papers, with the reason, written to a quarantine table.

    Returns the quarantine table as written.
    """
    good, rejected = FD.split_rejects(Tables(spark, folder).feed())
    out = new_run_dir(spark, "quarantine")
    rejected.write.mode("append").parquet(out)
    return read_declared(spark, out, S.QUARANTINE_SCHEMA)


REJECT_SPLIT_SQL = """
SELECT entry_id_full, fetch_run_id, fetched_at,
       CASE WHEN entry_id_full IS NULL THEN 'entry_id' WHEN published IS NULL THEN 'published'
            WHEN summary IS NULL THEN 'summary' ELSE 'authors' END AS reason
FROM feed_entries
WHERE entry_id_full IS NULL OR published IS NULL OR summary IS NULL OR authors IS NULL
"""


def strip_text(spark: SparkSession, folder: str) -> DataFrame:
    """Titles and summaries without leading and trailing Unicode white space."""
    return FD.stripped_text(Tables(spark, folder).feed())


# White space as in Python's str.isspace, for the SQL side.
WS_SQL = r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

STRIP_TEXT_SQL = f"""
SELECT entry_id_full,
       regexp_replace(title, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS title_s,
       regexp_replace(summary, '^{WS_SQL}+|{WS_SQL}+$', '', 'g') AS summary_s
FROM feed_entries WHERE entry_id_full IS NOT NULL
"""


def newest_first(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Wanted records of the window, newest first, numbered."""
    return FD.newest_first(Tables(spark, folder).feed(), run)


NEWEST_FIRST_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY published DESC, arxiv_id, fetch_run_id, fetched_at) AS BIGINT) AS pos,
       arxiv_id, published, fetch_run_id
FROM (SELECT {SHORT_ID_SQL} AS arxiv_id, published, fetch_run_id, fetched_at FROM feed_entries
      WHERE entry_id_full IS NOT NULL AND {WANTED_SQL} AND {WINDOW_SQL})
"""


def limit_newest(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN, n: int = 50) -> DataFrame:
    """The n newest distinct wanted papers of the window."""
    return FD.newest_papers(Tables(spark, folder).feed(), run, n)


LIMIT_NEWEST_SQL = f"""
WITH p AS (
  SELECT {SHORT_ID_SQL} AS arxiv_id, max(published) AS published FROM feed_entries
  WHERE entry_id_full IS NOT NULL AND {WANTED_SQL} AND {WINDOW_SQL} GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY published DESC, arxiv_id) AS INTEGER) AS pos, arxiv_id, published
FROM p QUALIFY pos <= 50
"""


def paper_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Versions of each paper seen in the feed."""
    return FD.paper_versions(Tables(spark, folder).feed())


PAPER_VERSIONS_SQL = f"""
WITH s AS (SELECT {SHORT_ID_SQL} AS arxiv_id, published, updated FROM feed_entries WHERE entry_id_full IS NOT NULL),
v AS (SELECT regexp_replace(arxiv_id, 'v[0-9]+$', '') AS base_id, arxiv_id,
             coalesce(CAST(nullif(regexp_extract(arxiv_id, 'v([0-9]+)$', 1), '') AS INTEGER), 0) AS version,
             published, updated FROM s)
SELECT base_id, CAST(count(DISTINCT arxiv_id) AS INTEGER) AS versions,
       arg_max(arxiv_id, (version, arxiv_id)) AS latest_id,
       min(published) AS first_published, max(updated) AS last_updated
FROM v GROUP BY base_id
"""


def range_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Window bounds and report day of every fetch run."""
    return MO.range_bounds(Tables(spark, folder).fetch_runs())


RANGE_BOUNDS_SQL = """
SELECT run_id, started_at - days_ago * INTERVAL 1 DAY AS window_start, started_at AS window_end,
       strftime(started_at - days_ago * INTERVAL 1 DAY, '%Y%m%d%H%M%S') AS start_text,
       strftime(started_at, '%Y%m%d%H%M%S') AS end_text,
       CAST(CAST(started_at AS DATE) - INTERVAL 1 DAY AS DATE) AS target_day
FROM fetch_runs
"""


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Feed records delivered although published before their run's window."""
    t = Tables(spark, folder)
    return MO.late_arrivals(t.feed(), t.fetch_runs())


LATE_ARRIVALS_SQL = """
SELECT f.entry_id_full, f.fetch_run_id, f.published, r.started_at - r.days_ago * INTERVAL 1 DAY AS window_start,
       CAST(datediff('second', f.published, r.started_at - r.days_ago * INTERVAL 1 DAY) AS BIGINT) AS late_seconds
FROM feed_entries f JOIN fetch_runs r ON f.fetch_run_id = r.run_id
WHERE f.published IS NOT NULL AND f.published < r.started_at - r.days_ago * INTERVAL 1 DAY
"""


def fetch_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch run: rows, wanted, unusable, papers and repeated rows."""
    t = Tables(spark, folder)
    return MO.fetch_run_summary(t.feed(), t.fetch_runs())


FETCH_RUN_SUMMARY_SQL = f"""
WITH per AS (
  SELECT fetch_run_id AS run_id, count(*) AS rows,
         count(*) FILTER (WHERE {WANTED_SQL}) AS wanted,
         count(*) FILTER (WHERE NOT ({USABLE_SQL})) AS unusable,
         count(DISTINCT {SHORT_ID_SQL}) AS papers
  FROM feed_entries GROUP BY fetch_run_id
), uniq AS (
  SELECT fetch_run_id AS run_id, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM feed_entries) GROUP BY 1
)
SELECT r.run_id, coalesce(rows, 0)::BIGINT AS rows, coalesce(wanted, 0)::BIGINT AS wanted,
       coalesce(unusable, 0)::BIGINT AS unusable, coalesce(papers, 0)::BIGINT AS papers,
       (coalesce(rows, 0) - coalesce(distinct_rows, 0))::BIGINT AS repeats
FROM fetch_runs r LEFT JOIN per USING (run_id) LEFT JOIN uniq USING (run_id)
"""


def source_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch runs of the same day and window compared: rows, ids, ids only they have."""
    t = Tables(spark, folder)
    return MO.source_reconciliation(t.feed(), t.fetch_runs())



SOURCE_RECONCILIATION_SQL = f"""
WITH runs AS (
  SELECT run_id, CAST(started_at AS DATE) AS run_day, days_ago, mode, status FROM fetch_runs
), grp AS (
  SELECT run_day, days_ago FROM runs GROUP BY ALL HAVING count(*) >= 2
), sel AS (
  SELECT r.* FROM runs r JOIN grp USING (run_day, days_ago)
), delivered AS (
  SELECT fetch_run_id AS run_id, count(*) AS rows FROM feed_entries GROUP BY 1
), ids AS (
  SELECT DISTINCT s.run_id, s.run_day, s.days_ago, {SHORT_ID_SQL} AS id
  FROM sel s JOIN feed_entries f ON f.fetch_run_id = s.run_id WHERE {SHORT_ID_SQL} IS NOT NULL
), seen AS (
  SELECT run_day, days_ago, id, count(*) AS n_runs FROM ids GROUP BY ALL
), per AS (
  SELECT i.run_id, count(*) AS ids, count(*) FILTER (WHERE n_runs = 1) AS only_here
  FROM ids i JOIN seen USING (run_day, days_ago, id) GROUP BY 1
)
SELECT s.run_id, s.run_day, s.mode, s.status, coalesce(rows, 0)::BIGINT AS rows,
       coalesce(ids, 0)::BIGINT AS ids, coalesce(only_here, 0)::BIGINT AS only_here
FROM sel s LEFT JOIN delivered USING (run_id) LEFT JOIN per USING (run_id)
"""

def feed_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Entries that two fetches of the same window hold differently, with the changed columns."""
    t = Tables(spark, folder)
    return MO.feed_diff(t.feed(), t.fetch_runs())
