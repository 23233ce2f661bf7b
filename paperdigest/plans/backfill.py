"""Replay of the whole feed history, as if the daily job had run after every fetch.

What a run records depends on what the runs before it recorded, but not on how:
a paper belongs to the earliest run that could have taken it. So one aggregate
finds the run of every paper, however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators import feed as FD
from ..operators import ingest as IN
from ..params import DEFAULT_RUN
from ..session import new_run_dir
from ..sources.store import Ledger, VectorIndex
from ..sources.tables import Tables, read_optional
from .feed_plans import SHORT_ID_SQL, USABLE_SQL, WANTED_SQL
from .ingest_job import assign_node_ids, build_nodes, materialise

PAPER_COLUMNS = ["title", "authors", "summary", "published", "pdf_url", "categories"]


@dataclass
class BackfillPaths:
    ledger: str
    index: str
    stats: str


def rows_in_window(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Wanted feed rows inside the window of the run that fetched them, with ``turn``, the run's place in the replay."""
    end = X.time_text("started_at").cast("timestamp_ntz")
    windows = runs.select(
        F.col("run_id").alias("fetch_run_id"), F.struct("started_at", "run_id").alias("turn"), end.alias("run_end"),
        (end - F.make_dt_interval(days=F.col("days_ago"))).alias("run_begin"),
    )
    return FD.wanted(feed).join(windows, "fetch_run_id").filter(F.col("published").between(F.col("run_begin"), F.col("run_end")))


def recorded_papers(taken: DataFrame) -> DataFrame:
    """Every paper with the run that records it, in the state that this run saw last.

    A record without text to embed is passed over, so that a later run can still
    record its paper.
    """
    record = F.struct(*PAPER_COLUMNS).alias("record")
    per_run = taken.filter(X.has_ascii_letter("summary")).groupBy("arxiv_id", "turn", "run_end").agg(F.max(F.struct("fetched_at", record)).alias("last"))
    first = per_run.groupBy("arxiv_id").agg(F.min(F.struct("turn", "run_end", "last")).alias("first"))
    return first.select("arxiv_id", "first.turn", "first.run_end", "first.last.record.*")


def run_counts(seen: DataFrame, taken: DataFrame, papers: DataFrame) -> DataFrame:
    """Per run: rows inspected, and ids that earlier runs knew, that it recorded, and that had no text yet."""
    ids = taken.select("arxiv_id", "turn").distinct().join(papers.select("arxiv_id", F.col("turn").alias("recorded")), "arxiv_id", "left")
    outcome = ids.groupBy("turn").agg(
        F.count_if(F.col("recorded") < F.col("turn")).alias("known"), F.count_if(F.col("recorded") == F.col("turn")).alias("new"),
        F.count_if(F.col("recorded").isNull() | (F.col("recorded") > F.col("turn"))).alias("failed"),
    )
    inspected = seen.groupBy("turn").agg(F.count("*").alias("inspected"))
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("inspected", "known", "new", "failed")]
    return inspected.join(outcome, "turn", "left").select("turn.run_id", *counts)


def backfill(spark: SparkSession, feed: DataFrame, runs: DataFrame, paths: BackfillPaths, embed_model: Callable | None = None,
             stop_before_ledger: bool = False) -> DataFrame:
    """Fill ledger and index from the feed history; returns the recorded papers with their run.

    Nodes are written before ledger rows. After a stop the job is simply run
    again: papers that have nodes or ledger rows get no second ones. A paper whose
    text a model fails to embed stays out of both.
    """
    index, ledger = VectorIndex(spark, [], paths.index), Ledger(spark, [], paths.ledger)
    seen = rows_in_window(feed, runs)
    taken = FD.usable(seen).withColumn("arxiv_id", X.short_id()).filter(F.col("arxiv_id").isNotNull())
    papers = materialise(recorded_papers(taken))

    stored = index.read()
    fresh = papers.join(stored.select("arxiv_id").distinct(), "arxiv_id", "left_anti")
    nodes = build_nodes(fresh, DEFAULT_RUN, embed_model).drop("indexed_at")
    nodes = materialise(nodes.join(papers.select("arxiv_id", F.col("run_end").alias("indexed_at")), "arxiv_id"))
    if not nodes.isEmpty():
        index.append(assign_node_ids(nodes, (stored.agg(F.max("node_id")).first()[0] or 0) + 1))
    indexed = papers.join(index.read().select("arxiv_id").distinct(), "arxiv_id", "left_semi")
    rows = indexed.select(
        F.col("arxiv_id").alias("entry_id"), "turn.run_id", F.replace(X.time_text("run_end"), F.lit(" "), F.lit("T")).alias("processed_at")
    )
    if stop_before_ledger:
        return rows
    ledger.create()
    ledger.append(rows.join(ledger.read().select("entry_id"), "entry_id", "left_anti"))
    counts = run_counts(seen, taken, papers)
    counts.join(read_optional(spark, paths.stats, counts.schema).select("run_id"), "run_id", "left_anti").write.mode("append").parquet(paths.stats)
    return rows


def ingest_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger of a replay of all fetch runs: every paper with the run that recorded it."""
    t, root = Tables(spark, folder), new_run_dir(spark, "backfill")
    return backfill(spark, t.feed(), t.fetch_runs(), BackfillPaths(f"{root}/ledger", f"{root}/index", f"{root}/stats"))


INGEST_BACKFILL_SQL = f"""
WITH taken AS (
  SELECT {SHORT_ID_SQL} AS entry_id, run_id, started_at, date_trunc('second', started_at) AS s
  FROM feed_entries JOIN fetch_runs ON run_id = fetch_run_id
  WHERE {USABLE_SQL} AND {WANTED_SQL} AND contains(entry_id_full, '/abs/') AND regexp_matches(summary, '[A-Za-z]')
    AND published BETWEEN date_trunc('second', started_at) - to_days(days_ago) AND date_trunc('second', started_at)
)
SELECT entry_id, run_id, strftime(s, '%Y-%m-%dT%H:%M:%S') AS processed_at FROM taken
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY started_at, run_id) = 1
"""
