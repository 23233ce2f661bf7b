"""The ingest job: landed feed to validated new papers, index append, ledger append.

Order of writes follows the rule "index first, ledger second":

1. rejected feed rows go to a quarantine table, unless an earlier run put them there;
2. the new papers of the window (not in the ledger, latest record per id)
   are materialised once with ``checkpoint()`` so that every later step sees
   the same set, even after a lost executor;
3. their word windows are embedded and appended to the day-partitioned index,
   skipping papers that already have nodes (a run stopped before its ledger
   write leaves such papers behind);
4. only then are the ledger rows appended, for every new paper with
   embeddable text; papers without it stay out and come back next run;
5. the run's counts (ingest: inspected, rejected, known, new; index: papers
   offered, indexed, failed, nodes written; ledger rows) are appended to the
   stats table.

Running the job again on its own outputs adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators import chunking as CH
from ..operators import embedding as EM
from ..operators import feed as FD
from ..operators import ingest as IN
from ..operators import ledger as LG
from ..params import RunParams
from ..session import checkpoint_root
from ..sources import schemas as S
from ..sources.store import Ledger, VectorIndex
from ..sources.tables import read_feed, read_optional


@dataclass
class IngestPaths:
    """Where the job reads and writes.

    ``ledger_paths`` / ``index_paths`` are read (missing ones count as empty);
    appends go to ``ledger_out`` / ``index_out``, which are read as well.
    """

    feed: str
    ledger_paths: list[str]
    index_paths: list[str]
    ledger_out: str
    index_out: str
    quarantine: str
    stats: str


@dataclass
class IngestResult:
    ledger_added: DataFrame
    nodes_added: int
    ids_added: int
    counts: dict = field(default_factory=dict)


def materialise(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint (the shared checkpoint folder)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def assign_node_ids(nodes: DataFrame, first_id: int) -> DataFrame:
    """Dense, deterministic node ids first_id, first_id + 1, ... in (published_day, arxiv_id, chunk_no) order.

    The same sort prepares the day-partitioned index write: each task holds a
    contiguous range of days, so it writes few day folders (few files), and
    range partitioning splits a day that holds many nodes over several tasks.
    """
    ordered = nodes.orderBy("published_day", "arxiv_id", "chunk_no")
    numbered = FD.global_positions(ordered, "_pos")
    return numbered.withColumn("node_id", (F.col("_pos") - 1 + F.lit(first_id)).cast("long")).drop("_pos")


def build_nodes(papers: DataFrame, run: RunParams, embed_model: Callable | None = None) -> DataFrame:
    """Index rows (without node_id) for the given papers: windows, vectors, metadata.

    A run's papers are few bytes but much CPU (tokenising and hashing), so they
    are spread over all task slots by id before the windows are cut.
    """
    spread = papers.repartition(papers.sparkSession.sparkContext.defaultParallelism, "arxiv_id")
    meta = IN.metadata(spread).join(spread.select("arxiv_id", "published"), "arxiv_id")
    windows = CH.word_windows(meta, text_col="text", keep=["arxiv_id", "metadata", "published"])
    if embed_model is None:
        # Windows without a token are dropped before the embedding: a filter on the vector would compute it several times.
        embedded = EM.embed_hash(windows.filter(X.has_token("text")), "text", "vector")
    else:
        # A paper with a failed window is held back whole: it stays out of the ledger and comes again next run.
        failed = F.count_if(F.col("embed_error").isNotNull() | F.col("vector").isNull()).over(Window.partitionBy("arxiv_id"))
        embedded = EM.embed_with_model(windows, embed_model, "text", "vector").withColumn("_failed", failed).filter("_failed = 0")
        embedded = embedded.filter(F.col("vector").isNotNull())
    return embedded.select(
        "arxiv_id",
        "chunk_no",
        "text",
        "metadata",
        F.col("vector").cast("array<float>").alias("vector"),
        F.to_date("published").alias("published_day"),
        FD.ts_literal(run.run_ts).alias("indexed_at"),
    )


def run_ingest(spark: SparkSession, paths: IngestPaths, run: RunParams,
               embed_model: Callable | None = None, stop_before_ledger: bool = False) -> IngestResult:
    """Run one ingest; ``stop_before_ledger`` simulates a stop between the two writes."""
    ledger_store = Ledger(spark, paths.ledger_paths, paths.ledger_out)
    index_store = VectorIndex(spark, paths.index_paths, paths.index_out)

    feed = read_feed(spark, paths.feed)
    # Run counts are observed while actions the job runs anyway pass over the rows:
    # the quarantine write scans the whole feed, the paper checkpoint every window id.
    feed_seen = Observation("ingest_feed")
    _, rejected = FD.split_rejects(feed.observe(feed_seen, *IN.inspected_counts(run)))
    digest = F.sha2(F.to_json(F.struct(*rejected.columns)), 256)
    held = read_optional(spark, paths.quarantine, rejected.schema).select(digest.alias("_digest")).distinct()
    fresh = rejected.withColumn("_digest", digest).join(held, "_digest", "left_anti").drop("_digest")
    fresh.write.mode("append").parquet(paths.quarantine)
    good, _ = FD.split_rejects(feed)

    ledger_store.create()
    ledger = ledger_store.read()
    index = index_store.read()
    ids_seen = Observation("ingest_ids")
    latest = IN.latest_per_id(IN.batch(good, run)).observe(
        ids_seen, F.count_if(F.col("arxiv_id").isNotNull()).cast("long").alias("window_ids")
    )
    papers = materialise(IN.new_rows(latest, ledger))
    embeddable = IN.indexable(papers)

    to_index = embeddable.join(IN.indexed_ids(index, embeddable), "arxiv_id", "left_anti")
    nodes = materialise(build_nodes(to_index, run, embed_model))
    n_nodes = nodes.count()
    if n_nodes:
        first_id = (index.agg(F.max("node_id")).first()[0] or 0) + 1
        index_store.append(assign_node_ids(nodes, first_id))

    # Ingest counts (records inspected, rejected, already known, new) and index counts.
    tally = papers.agg(
        F.count(F.lit(1)).alias("papers"),
        F.count_if(F.col("arxiv_id").isNotNull()).alias("new"),
        F.count_if(X.has_ascii_letter("summary")).alias("indexed"),
    ).first()
    seen = feed_seen.get
    counts = {
        "inspected": seen["inspected"], "rejected": seen["rejected"],
        "known": ids_seen.get["window_ids"] - tally["new"], "new": tally["new"],
        "papers": tally["papers"], "indexed": tally["indexed"], "failed": tally["papers"] - tally["indexed"],
        "nodes": n_nodes,
    }
    if stop_before_ledger:
        return IngestResult(spark.createDataFrame([], S.LEDGER_SCHEMA), n_nodes, 0, counts)

    # Ledger rows only for papers whose nodes are now in the index.
    ready = embeddable.join(IN.indexed_ids(index_store.read(), embeddable), "arxiv_id", "left_semi")
    added = materialise(LG.rows_to_add(ready, ledger, run))
    n_ids = added.count()
    if n_ids:
        ledger_store.append(added)
    counts["ledger_rows"] = n_ids
    _write_stats(spark, paths.stats, run, counts)
    return IngestResult(added, n_nodes, n_ids, counts)


def _write_stats(spark: SparkSession, path: str, run: RunParams, counts: dict) -> None:
    row = {"run_ts": run.run_ts.isoformat(), **{k: int(v) for k, v in counts.items()}}
    spark.createDataFrame([row]).write.mode("append").json(path)
