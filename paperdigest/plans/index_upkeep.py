"""Upkeep of the vector index: build it anew, or mend what is stored.

Both jobs work on a versioned index: readers keep the old state until the new one
is complete, and a stopped job leaves nothing half done.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators import feed as FD
from ..operators import ingest as IN
from ..operators import ledger as LG
from ..params import DEFAULT_RUN, RunParams
from ..session import new_run_dir, write_once
from ..sources.store import Ledger
from ..sources.tables import Tables
from ..sources.versions import VersionedIndex
from .feed_plans import SHORT_ID_SQL, USABLE_SQL
from .ingest_job import assign_node_ids, build_nodes, materialise


def rebuild_index(index: VersionedIndex, feed: DataFrame, ledger: DataFrame, run: RunParams, embed_model: Callable | None = None) -> DataFrame:
    """Build the index anew from the feed for every paper in the ledger; returns the ledger ids that stay without nodes.

    Nothing of the old index is used, so the job serves after a change of the
    embedding model as well as after a loss. A paper comes in whole or, when one
    of its windows cannot be embedded, not at all. ``reason`` tells why an id is
    left out: ``not in feed`` (no usable record) or ``not embedded`` (no text, or
    the model failed).
    """
    ids = ledger.select(F.col("entry_id").alias("arxiv_id")).distinct()
    records = FD.usable(feed).withColumn("arxiv_id", X.short_id()).join(ids, "arxiv_id", "left_semi")
    papers = materialise(IN.latest_per_id(records, ["title", "authors", "summary", "published", "pdf_url", "categories"]))
    nodes = materialise(build_nodes(papers, run, embed_model))  # numbering sorts them, which reads them twice
    version = index.write(assign_node_ids(nodes, 1))
    index.publish(version)
    missing = ids.join(index.read().select("arxiv_id").distinct(), "arxiv_id", "left_anti")
    found = papers.select("arxiv_id", F.lit("not embedded").alias("reason"))
    return write_once(missing.join(found, "arxiv_id", "left").select("arxiv_id", F.coalesce("reason", F.lit("not in feed")).alias("reason")), "index-missing")


def index_rebuild(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Nodes of the index built anew from feed and ledger."""
    t = Tables(spark, folder)
    index = VersionedIndex(spark, new_run_dir(spark, "index-rebuild"), [t.path("index_nodes")])
    rebuild_index(index, t.feed(), t.ledger(), run)
    return index.read().select("arxiv_id", "chunk_no", "text", "vector", "published_day")


def restored_times(feed: DataFrame) -> DataFrame:
    """For every paper and time text that lost its minutes (``HH:M:ss``), the full text of its earliest matching record."""
    whole = X.time_text("published")
    lost = F.concat(F.substring(whole, 1, 14), F.lit("M"), F.substring(whole, 17, 3))
    records = feed.filter(F.col("published").isNotNull()).select(X.short_id().alias("arxiv_id"), lost.alias("stored_date"), whole.alias("whole_date"))
    return records.filter(F.col("arxiv_id").isNotNull()).groupBy("arxiv_id", "stored_date").agg(F.min("whole_date").alias("whole_date"))


def repair_index(index: VersionedIndex, feed: DataFrame, ledger: Ledger, run: RunParams) -> DataFrame:
    """Drop repeated copies of nodes, restore lost minutes, and record indexed papers that the ledger lacks.

    Returns a row for each node that stays. Only days with a change are written
    again; text, vector and day of the nodes stay as they are. A second repair
    finds nothing to do.
    """
    nodes = index.read()
    stored = nodes.select("node_id", "arxiv_id", "chunk_no", "published_day", F.col("metadata.published_date").alias("stored_date"))
    copies = stored.groupBy("arxiv_id", "chunk_no").agg(
        F.min(F.struct("node_id", "published_day", "stored_date")).alias("_kept"), (F.count("*") - 1).alias("dropped")
    )
    recorded = ledger.read().select(F.col("entry_id").alias("arxiv_id"), F.lit(True).alias("_recorded")).distinct()
    kept = copies.select("arxiv_id", "chunk_no", "dropped", "_kept.*").join(restored_times(feed), ["arxiv_id", "stored_date"], "left")
    kept = write_once(kept.join(recorded, "arxiv_id", "left").select(
        "node_id", "arxiv_id", "chunk_no", "published_day", F.coalesce("whole_date", "stored_date").alias("published_date"),
        F.col("whole_date").isNotNull().alias("restored"), "dropped", F.col("_recorded").isNull().alias("ledger_added"),
    ), "repaired-nodes")

    left_out = stored.join(kept.select("node_id"), "node_id", "left_anti")
    changed = kept.filter("restored").select("published_day").union(left_out.select("published_day")).filter("published_day IS NOT NULL").distinct()
    days = sorted(row[0] for row in changed.collect())
    if days:
        again = nodes.filter(F.col("published_day").isin(days)).join(kept.select("node_id", "published_date"), "node_id")
        mended = again.withColumn("metadata", F.col("metadata").withField("published_date", F.col("published_date")))
        index.publish(index.write(mended.repartitionByRange("published_day", "node_id")), days)
    absent = LG.rows_to_add(kept.filter("ledger_added"), ledger.read(), run)
    if not absent.isEmpty():
        ledger.append(absent)
    return kept.select("node_id", "arxiv_id", "chunk_no", "published_date", "dropped", "ledger_added")


def index_repair(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN) -> DataFrame:
    """Every node that a repair of the stored index leaves, and what was mended."""
    t, root = Tables(spark, folder), new_run_dir(spark, "index-repair")
    index = VersionedIndex(spark, f"{root}/index", [t.path("index_nodes")])
    return repair_index(index, t.feed(), Ledger(spark, [t.path("processed_ledger")], f"{root}/ledger"), run)


INDEX_REPAIR_SQL = f"""
WITH kept AS (
  SELECT arxiv_id, chunk_no, min(node_id) AS node_id, count(*) - 1 AS dropped FROM index_nodes GROUP BY arxiv_id, chunk_no
), times AS (
  SELECT {SHORT_ID_SQL} AS arxiv_id, strftime(published, '%Y-%m-%d %H:M:%S') AS lost, min(strftime(published, '%Y-%m-%d %H:%M:%S')) AS whole
  FROM feed_entries WHERE published IS NOT NULL GROUP BY 1, 2
)
SELECT k.node_id, k.arxiv_id, k.chunk_no, coalesce(t.whole, n.metadata.published_date) AS published_date, k.dropped::BIGINT AS dropped,
       k.arxiv_id NOT IN (SELECT entry_id FROM processed_ledger) AS ledger_added
FROM kept k JOIN index_nodes n ON n.node_id = k.node_id
LEFT JOIN times t ON t.arxiv_id = k.arxiv_id AND t.lost = n.metadata.published_date
"""
