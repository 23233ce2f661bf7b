"""Feed operators: scan, filters, projection, reject split and feed reviews.

Every function maps DataFrame to DataFrame. Filters are plain column
predicates so that Catalyst pushes the time range into the Parquet scan;
the category test (``arrays_overlap``) runs right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..params import RunParams
from ..session import checkpoint_root


def ts_literal(value) -> F.Column:
    """A TIMESTAMP_NTZ literal (second precision) for a datetime."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def scan(feed: DataFrame) -> DataFrame:
    """Every feed row with its short id and author names; nothing filtered."""
    return feed.select(
        X.short_id().alias("arxiv_id"),
        "entry_id_full",
        "title",
        X.author_names().alias("authors"),
        "summary",
        "published",
        "updated",
        "pdf_url",
        "categories",
        "primary_category",
        "fetch_run_id",
        "fetched_at",
    )


def wanted(feed: DataFrame) -> DataFrame:
    """Rows carrying at least one wanted category."""
    return feed.filter(X.is_wanted())


def window_condition(run: RunParams) -> F.Column:
    """Published within ``[run_ts - days_ago, run_ts]``; null for a null published time."""
    return F.col("published").between(ts_literal(run.window_start), ts_literal(run.window_end))


def in_window(feed: DataFrame, run: RunParams) -> DataFrame:
    """Rows published within ``[run_ts - days_ago, run_ts]``; null published is outside."""
    return feed.filter(window_condition(run))


def usable(feed: DataFrame) -> DataFrame:
    """Rows that convert into papers: id, published, summary and authors present."""
    return feed.filter(usable_condition())


def usable_condition() -> F.Column:
    return (
        F.col("entry_id_full").isNotNull()
        & F.col("published").isNotNull()
        & F.col("summary").isNotNull()
        & F.col("authors").isNotNull()
    )


def reject_reason() -> F.Column:
    """First missing required field, in order, or null for a usable row."""
    return (
        F.when(F.col("entry_id_full").isNull(), "entry_id")
        .when(F.col("published").isNull(), "published")
        .when(F.col("summary").isNull(), "summary")
        .when(F.col("authors").isNull(), "authors")
    )


def split_rejects(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows unchanged, rejected rows with reason).

    Both sides come from one tagged projection, so they partition the input.
    """
    tagged = feed.withColumn("_reason", reject_reason())
    good = tagged.filter(F.col("_reason").isNull()).drop("_reason")
    rejected = tagged.filter(F.col("_reason").isNotNull()).select(
        "entry_id_full", "fetch_run_id", "fetched_at", F.col("_reason").alias("reason")
    )
    return good, rejected


def category_matches(feed: DataFrame) -> DataFrame:
    """Wanted rows with their short id and number of distinct wanted codes."""
    return wanted(feed).select(
        X.short_id().alias("arxiv_id"),
        "fetch_run_id",
        "published",
        X.n_wanted().alias("n_wanted"),
    )


def recent_wanted(feed: DataFrame, run: RunParams) -> DataFrame:
    """Wanted rows published in the run's window."""
    return in_window(wanted(feed), run).select(X.short_id().alias("arxiv_id"), "fetch_run_id", "published")


def project_papers(feed: DataFrame) -> DataFrame:
    """The eight-field paper record of every usable row."""
    return usable(feed).select(
        X.short_id().alias("arxiv_id"),
        "entry_id_full",
        "title",
        X.author_names().alias("authors"),
        X.newline_to_space("summary").alias("summary"),
        X.time_text("published").alias("published_date"),
        "pdf_url",
        "categories",
    )


def short_ids(feed: DataFrame) -> DataFrame:
    """Distinct entry URLs with short id, base id and version."""
    return (
        feed.select("entry_id_full")
        .filter(F.col("entry_id_full").isNotNull())
        .distinct()
        .select(
            "entry_id_full",
            X.short_id().alias("arxiv_id"),
        )
        .select("entry_id_full", "arxiv_id", X.base_id().alias("base_id"), X.version().alias("version"))
    )


def stripped_text(feed: DataFrame) -> DataFrame:
    """Titles and summaries without leading and trailing Unicode white space."""
    return feed.filter(F.col("entry_id_full").isNotNull()).select(
        "entry_id_full", X.strip("title").alias("title_s"), X.strip("summary").alias("summary_s")
    )


def newest_first(feed: DataFrame, run: RunParams) -> DataFrame:
    """Wanted rows of the window ordered newest first, with their position.

    The global order is a range-partitioned sort; positions come from
    per-partition counts (see :func:`global_positions`), not from a
    single-partition window.
    """
    rows = in_window(wanted(feed.filter(F.col("entry_id_full").isNotNull())), run).select(
        X.short_id().alias("arxiv_id"), "published", "fetch_run_id", "fetched_at"
    )
    ordered = rows.orderBy(F.col("published").desc(), "arxiv_id", "fetch_run_id", "fetched_at")
    return global_positions(ordered, "pos").select("pos", "arxiv_id", "published", "fetch_run_id")


def global_positions(ordered: DataFrame, name: str) -> DataFrame:
    """Number the rows of a globally sorted frame 1, 2, ... in sort order.

    Each row gets its offset within its partition plus the row count of all
    earlier partitions; the per-partition counts are one row per partition, a
    small table joined back by broadcast. Order within a partition is the sort
    order, so positions follow it across the whole frame.
    """
    spark = ordered.sparkSession
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mono", F.monotonically_increasing_id()
    )
    checkpoint_root(spark)
    tagged = tagged.checkpoint()
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    )
    joined = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    return joined.withColumn(name, (F.col("_offset") + F.col("_mono") - F.col("_first") + 1).cast("long")).drop(
        "_pid", "_mono", "_offset", "_first"
    )


def newest_papers(feed: DataFrame, run: RunParams, n: int = 50) -> DataFrame:
    """The ``n`` distinct wanted papers of the window with the latest published time."""
    papers = (
        in_window(wanted(feed.filter(F.col("entry_id_full").isNotNull())), run)
        .groupBy(X.short_id().alias("arxiv_id"))
        .agg(F.max("published").alias("published"))
    )
    top = papers.orderBy(F.col("published").desc(), "arxiv_id").limit(n)
    w = Window.orderBy(F.col("published").desc(), "arxiv_id")
    return top.select(F.row_number().over(w).alias("pos"), "arxiv_id", "published")


def paper_versions(feed: DataFrame) -> DataFrame:
    """Per base id: number of versions, the latest version id, first published, last updated."""
    rows = feed.filter(F.col("entry_id_full").isNotNull()).select(
        X.short_id().alias("arxiv_id"), "published", "updated"
    )
    rows = rows.select(
        X.base_id().alias("base_id"),
        "arxiv_id",
        F.coalesce(X.version(), F.lit(0)).alias("version"),
        "published",
        "updated",
    )
    return rows.groupBy("base_id").agg(
        F.count_distinct("arxiv_id").cast("int").alias("versions"),
        F.max_by("arxiv_id", F.struct("version", "arxiv_id")).alias("latest_id"),
        F.min("published").alias("first_published"),
        F.max("updated").alias("last_updated"),
    )
