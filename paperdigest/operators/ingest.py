"""Ingest operators: the run's batch, the ledger anti/semi joins and counts.

The ledger check is a set operation, not a lookup per row: one left-anti join
gives the new papers and one inner join on the distinct batch ids the skipped
ones. The ledger grows with every run, so it carries no broadcast hint: Spark
broadcasts it while its estimated size is under the broadcast threshold and
otherwise shuffles both sides on the id; AQE re-plans from measured sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..params import RunParams
from . import feed as FD


def batch(feed: DataFrame, run: RunParams) -> DataFrame:
    """Usable, wanted rows of the window with their short id (repeats kept); rows without one are left out."""
    return FD.in_window(identified(feed), run)


def identified(feed: DataFrame) -> DataFrame:
    """Usable, wanted rows whose URL holds a short id."""
    return FD.wanted(FD.usable(feed)).withColumn("arxiv_id", X.short_id()).filter(F.col("arxiv_id").isNotNull())


def latest_per_id(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per arxiv_id: latest fetched_at, then highest fetch_run_id.

    A max over a struct is an aggregate with map-side partial results (Spark
    plans it as a sort aggregate, the struct buffer not being fixed-width), so
    a hot id costs one partial row per partition, not one row per copy, in the
    shuffle. ``columns`` limits the carried row to what the caller needs, so
    the scan reads only those columns (default: every column).
    """
    cols = [c for c in (columns if columns is not None else rows.columns) if c != "arxiv_id"]
    best = F.max(F.struct(F.col("fetched_at"), F.col("fetch_run_id"), F.struct(*cols).alias("row")))
    return rows.groupBy("arxiv_id").agg(best.alias("_best")).select("arxiv_id", "_best.row.*")


def new_rows(batch_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch rows whose id the ledger does not hold (repeats kept)."""
    ids = ledger.select(F.col("entry_id").alias("arxiv_id"))
    return batch_rows.join(ids, "arxiv_id", "left_anti")


def new_papers(batch_rows: DataFrame, ledger: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per new id, the latest fetched record.

    The latest record per id is picked first (an aggregate with map-side partial
    results), so a repeated id is one row before the ledger join shuffles it.
    """
    return new_rows(latest_per_id(batch_rows, columns), ledger)


def already_processed(batch_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """Batch ids found in the ledger, with the stored processing time and batch row count."""
    counts = batch_rows.groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("batch_rows"))
    known = ledger.select(F.col("entry_id").alias("arxiv_id"), "processed_at")
    return counts.join(known, "arxiv_id", "inner").select(
        "arxiv_id", "processed_at", "batch_rows"
    )


def ingest_summary(feed: DataFrame, ledger: DataFrame, run: RunParams) -> DataFrame:
    """inspected, rejected, known and new counts of one run, as one row.

    Inspected rows are first counted per (id, rejected) (partial aggregation
    collapses repeated ids), then left-joined to the ledger ids; conditional
    sums give all four numbers.
    """
    inspected = FD.in_window(FD.wanted(feed), run).select(
        X.short_id().alias("arxiv_id"), rejected_condition().alias("_rejected")
    )
    per_id = inspected.groupBy("arxiv_id", "_rejected").agg(F.count(F.lit(1)).alias("_n"))
    ids = ledger.select(F.col("entry_id").alias("arxiv_id")).distinct().withColumn("_known", F.lit(True))
    tagged = per_id.join(ids, "arxiv_id", "left")
    ok = ~F.col("_rejected") & F.col("arxiv_id").isNotNull()
    return tagged.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("inspected"),
        F.coalesce(F.sum(F.when(F.col("_rejected"), F.col("_n"))), F.lit(0)).cast("long").alias("rejected"),
        F.count_if(ok & F.col("_known").isNotNull()).cast("long").alias("known"),
        F.count_if(ok & F.col("_known").isNull()).cast("long").alias("new"),
    )


def rejected_condition() -> F.Column:
    """A window row that cannot become a paper: id, summary or authors missing."""
    return F.col("entry_id_full").isNull() | F.col("summary").isNull() | F.col("authors").isNull()


def inspected_counts(run: RunParams) -> list[F.Column]:
    """Row metrics of a feed scan: wanted rows of the run's window, and those rejected."""
    seen = FD.window_condition(run) & X.is_wanted()
    return [
        F.count_if(seen).cast("long").alias("inspected"),
        F.count_if(seen & rejected_condition()).cast("long").alias("rejected"),
    ]


def metadata(papers: DataFrame) -> DataFrame:
    """Flat text metadata of each paper (lists joined by ', ', nulls skipped) and its text."""
    return papers.select(
        "arxiv_id",
        X.newline_to_space("summary").alias("text"),
        F.struct(
            F.col("arxiv_id"),
            F.col("title"),
            F.concat_ws(", ", X.author_names()).alias("authors"),
            X.time_text("published").alias("published_date"),
            F.col("pdf_url"),
            F.concat_ws(", ", F.col("categories")).alias("categories"),
        ).alias("metadata"),
    )


def retry_set(papers: DataFrame) -> DataFrame:
    """New papers whose summary has no ASCII letter: nothing to embed, retried next run."""
    return papers.filter(~X.has_ascii_letter("summary")).select("arxiv_id", F.lit("no_text").alias("reason"))


def indexed_ids(index: DataFrame, papers: DataFrame) -> DataFrame:
    """Distinct ids of ``papers`` that already have nodes in the index, on whatever day they are stored."""
    return index.select("arxiv_id").join(papers.select("arxiv_id"), "arxiv_id", "left_semi").distinct()


def indexable(papers: DataFrame) -> DataFrame:
    """New papers whose summary has an ASCII letter, hence at least one embeddable window."""
    return papers.filter(X.has_ascii_letter("summary"))
