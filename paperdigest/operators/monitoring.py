"""Feed and index monitoring: run windows, late rows, run summaries, reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from . import feed as FD


def window_start() -> F.Column:
    return F.col("started_at") - F.make_dt_interval(days=F.col("days_ago"))


def range_bounds(runs: DataFrame) -> DataFrame:
    """Window bounds of every fetch run, as timestamps and 'yyyyMMddHHmmss' text, plus the report day."""
    rows = runs.select("run_id", window_start().alias("window_start"), F.col("started_at").alias("window_end"))
    return rows.select(
        "run_id",
        "window_start",
        "window_end",
        F.regexp_replace(X.time_text("window_start"), "[^0-9]", "").alias("start_text"),
        F.regexp_replace(X.time_text("window_end"), "[^0-9]", "").alias("end_text"),
        F.date_sub(F.to_date("window_end"), 1).alias("target_day"),
    )


def late_arrivals(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Feed rows published before the window of the run that delivered them."""
    r = runs.select(F.col("run_id").alias("fetch_run_id"), window_start().alias("window_start"))
    rows = feed.filter(F.col("published").isNotNull()).select("entry_id_full", "fetch_run_id", "published")
    late = rows.join(r, "fetch_run_id").filter(F.col("published") < F.col("window_start"))
    secs = F.expr("timestampdiff(SECOND, published, window_start)").cast("long")
    return late.select("entry_id_full", "fetch_run_id", "published", "window_start", secs.alias("late_seconds"))


# JSON form of a row for its digest: every null written, timestamps to the microsecond.
ROW_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"}


def row_digest(cols: list[str]) -> F.Column:
    """SHA-256 of the row's JSON form: equal for equal rows, different otherwise (but for a 2^-128 chance).

    For the feed's column types (text, timestamps, integers, lists, structs)
    the JSON form is one-to-one, so grouping by the digest is grouping by the
    whole row while shuffling 64 characters instead of the row.
    """
    return F.sha2(F.to_json(F.struct(*cols), ROW_JSON_OPTIONS), 256)


def fetch_run_summary(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Per fetch run: rows, wanted rows, unusable rows, distinct papers and repeated rows.

    Each row is reduced next to the scan to its run, a digest of the whole row
    and the few facts the summary needs; identical rows are then counted per
    digest (map-side partial counts collapse copies before the shuffle, and a
    hot run spreads over many digests), and the per-run totals aggregate those
    counts. The long text columns never enter a shuffle.
    """
    keyed = feed.select(
        "fetch_run_id",
        row_digest(feed.columns).alias("_row"),
        X.is_wanted().alias("_wanted"),
        (~FD.usable_condition()).alias("_unusable"),
        X.short_id().alias("_id"),
    )
    copies = keyed.groupBy("fetch_run_id", "_row", "_wanted", "_unusable", "_id").agg(F.count(F.lit(1)).alias("_n"))
    n = F.col("_n")
    per_run = copies.groupBy("fetch_run_id").agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(F.col("_wanted"), n).otherwise(0)).alias("wanted"),
        F.sum(F.when(F.col("_unusable"), n).otherwise(0)).alias("unusable"),
        F.count_distinct("_id").alias("papers"),
        (F.sum(n) - F.count(F.lit(1))).alias("repeats"),
    )
    out = runs.select("run_id").join(per_run.withColumnRenamed("fetch_run_id", "run_id"), "run_id", "left")
    return out.select(
        "run_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "wanted", "unusable", "papers", "repeats")],
    )


def source_reconciliation(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """Runs sharing a start day and window length: rows, ids and ids no other run of the group has."""
    groups = runs.select(
        "run_id", F.to_date("started_at").alias("run_day"), "days_ago", "mode", "status"
    )
    sizes = groups.groupBy("run_day", "days_ago").agg(F.count(F.lit(1)).alias("_runs"))
    grouped = groups.join(sizes.filter(F.col("_runs") >= 2), ["run_day", "days_ago"]).drop("_runs")
    rows = feed.groupBy(F.col("fetch_run_id").alias("run_id")).agg(F.count(F.lit(1)).alias("rows"))
    # Only runs that share a day and window are compared: their (small) run table is
    # joined first, so the distinct below shuffles just the rows of those runs.
    ids = (
        feed.select(F.col("fetch_run_id").alias("run_id"), X.short_id().alias("arxiv_id"))
        .filter(F.col("arxiv_id").isNotNull())
        .join(grouped.select("run_id", "run_day", "days_ago"), "run_id")
        .distinct()
    )
    spread = ids.groupBy("run_day", "days_ago", "arxiv_id").agg(F.count(F.lit(1)).alias("_holders"))
    per_run = ids.join(spread, ["run_day", "days_ago", "arxiv_id"]).groupBy("run_id").agg(
        F.count(F.lit(1)).alias("ids"), F.count_if(F.col("_holders") == 1).alias("only_here")
    )
    out = grouped.join(rows, "run_id", "left").join(per_run, "run_id", "left")
    return out.select(
        "run_id", "run_day", "mode", "status",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("rows", "ids", "only_here")],
    )


def run_pairs(runs: DataFrame) -> DataFrame:
    """Every two runs of one calendar day and window length: ``run_a`` (the lower id) and ``run_b``."""
    keyed = runs.select("run_id", F.to_date("started_at").alias("run_day"), "days_ago")
    other = keyed.withColumnRenamed("run_id", "run_b")
    return keyed.join(other, ["run_day", "days_ago"]).select(F.col("run_id").alias("run_a"), "run_b").filter("run_a < run_b")


def feed_diff(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """How two fetches of the same window differ, entry by entry.

    ``only_a`` and ``only_b`` count the rows that are left of an entry after equal
    rows of both runs are struck out against each other, copies included;
    ``changed`` names the columns in which the runs hold different values. Run id
    and fetch time are not compared. Entries that are equal in both runs are left
    out; rows without an entry URL count as one entry.

    Rows are reduced to digests beside the scan, and equal rows to one with a
    count, so no text is shuffled and copies do not pile up.
    """
    columns = sorted(set(feed.columns) - {"fetch_run_id", "fetched_at"})
    values = F.array(*(row_digest([c]) for c in columns))
    rows = feed.select("fetch_run_id", "entry_id_full", values.alias("_values")).groupBy("fetch_run_id", "entry_id_full", "_values").agg(F.count("*").alias("_n"))
    pairs = run_pairs(runs)
    sides = pairs.select("*", F.explode(F.array("run_a", "run_b")).alias("fetch_run_id"))
    n_in = {side: F.sum(F.when(F.col("fetch_run_id") == F.col(side), F.col("_n")).otherwise(0)) for side in ("run_a", "run_b")}
    entry = ["run_a", "run_b", "entry_id_full"]
    met = rows.join(sides, "fetch_run_id").groupBy(*entry, "_values").agg(n_in["run_a"].alias("_a"), n_in["run_b"].alias("_b"))

    counts = met.groupBy(*entry).agg(
        F.sum(F.greatest(F.col("_a") - F.col("_b"), F.lit(0))).alias("only_a"), F.sum(F.greatest(F.col("_b") - F.col("_a"), F.lit(0))).alias("only_b"),
        F.bool_or(F.col("_a") > 0).alias("_in_a"), F.bool_or(F.col("_b") > 0).alias("_in_b"),
    ).filter("only_a + only_b > 0")
    # A column has changed when one of its values is in one run only; equal rows cannot show that by themselves.
    cells = met.select(*entry, "_a", "_b", F.posexplode("_values").alias("_column", "_value")).groupBy(*entry, "_column", "_value").agg(
        F.bool_or(F.col("_a") > 0).alias("_in_a"), F.bool_or(F.col("_b") > 0).alias("_in_b")
    )
    name = F.get(F.array(*map(F.lit, columns)), F.col("_column"))
    changed = cells.filter("_in_a != _in_b").groupBy(*(F.col(c).alias(f"_{c}") for c in entry)).agg(F.array_sort(F.collect_set(name)).alias("_changed"))
    same = (F.col("run_a") == F.col("_run_a")) & (F.col("run_b") == F.col("_run_b")) & F.col("entry_id_full").eqNullSafe(F.col("_entry_id_full"))
    none = F.array().cast("array<string>")
    found = counts.join(changed, same, "left").withColumn("changed", F.when(F.col("_in_a") & F.col("_in_b"), F.coalesce("_changed", none)).otherwise(none))
    return found.select(*entry, "only_a", "only_b", "changed")


def index_duplicates(index: DataFrame) -> DataFrame:
    """(arxiv_id, chunk_no) pairs stored more than once, with copy count and text equality.

    Texts are compared through their SHA-256 digests (smallest equals largest
    means all equal), so the aggregation shuffles 64 characters per node, not
    the node's text.
    """
    digest = F.sha2(F.col("text"), 256)
    agg = index.groupBy("arxiv_id", "chunk_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(digest).alias("_lo"),
        F.max(digest).alias("_hi"),
        F.count("text").alias("_nonnull"),
        F.min("node_id").alias("first_node_id"),
    )
    one_text = F.coalesce(F.col("_lo") == F.col("_hi"), F.lit(True))
    same = one_text & ((F.col("_nonnull") == F.col("copies")) | (F.col("_nonnull") == 0))
    return agg.filter(F.col("copies") > 1).select(
        "arxiv_id", "chunk_no", F.col("copies").cast("long"), same.alias("same_text"), "first_node_id"
    )


def ledger_index_reconcile(index: DataFrame, ledger: DataFrame) -> DataFrame:
    """Ids found in exactly one of the index and the ledger."""
    idx = index.groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("nodes"))
    led = ledger.select(F.col("entry_id").alias("arxiv_id")).distinct().withColumn("_in_ledger", F.lit(True))
    both = idx.join(led, "arxiv_id", "full_outer")
    only = both.filter(F.col("nodes").isNull() | F.col("_in_ledger").isNull())
    side = F.when(F.col("nodes").isNull(), "ledger_only").otherwise("index_only")
    return only.select("arxiv_id", side.alias("side"), F.coalesce("nodes", F.lit(0)).cast("long").alias("nodes"))


def author_papers(index: DataFrame) -> DataFrame:
    """Per author name: distinct indexed papers and first and last publication day."""
    names = index.select(
        "arxiv_id", "published_day", F.explode(F.split(F.col("metadata.authors"), ", ", -1)).alias("_a")
    )
    names = names.select(X.strip("_a").alias("author"), "arxiv_id", "published_day").filter(F.col("author") != "")
    return names.groupBy("author").agg(
        F.count_distinct("arxiv_id").cast("long").alias("papers"),
        F.min("published_day").alias("first_day"),
        F.max("published_day").alias("last_day"),
    )


def paper_trace(feed: DataFrame, index: DataFrame, ledger: DataFrame, outputs: DataFrame) -> DataFrame:
    """Every paper known anywhere, with what each stage holds of it and the last stage it reached.

    Each table is first cut down to one row per paper, so that only those rows
    meet in the last aggregate, however often a paper was fetched or cited.
    """
    fetched = feed.groupBy(X.short_id().alias("arxiv_id")).agg(
        F.min("fetched_at").alias("first_fetched"), F.count_distinct("fetch_run_id").alias("fetches")
    )
    indexed = index.groupBy("arxiv_id").agg(F.count(F.lit(1)).alias("nodes"))
    recorded = ledger.select(F.col("entry_id").alias("arxiv_id"), F.lit(True).alias("in_ledger")).distinct()
    cited = outputs.select(F.explode(X.citations("text")).alias("arxiv_id"), "stage", "report_run_id").distinct()
    cited = cited.groupBy("arxiv_id").agg(
        F.count_if(F.col("stage") == "map").alias("map_runs"), F.count_if(F.col("stage") == "reduce").alias("post_runs")
    )
    known = fetched
    for part in (indexed, recorded, cited):
        known = known.unionByName(part, allowMissingColumns=True)
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("fetches", "nodes", "map_runs", "post_runs")]
    papers = known.filter(F.col("arxiv_id").isNotNull()).groupBy("arxiv_id").agg(
        F.min("first_fetched").alias("first_fetched"), *counts, F.coalesce(F.bool_or("in_ledger"), F.lit(False)).alias("in_ledger")
    )
    last = (
        F.when(F.col("post_runs") > 0, "posted")
        .when(F.col("map_runs") > 0, "summarised")
        .when(F.col("in_ledger"), "recorded")
        .when(F.col("nodes") > 0, "indexed")
        .when(F.col("fetches") > 0, "fetched")
    )
    return papers.select(
        "arxiv_id", "first_fetched", "fetches", "nodes", "in_ledger", "map_runs", "post_runs", last.alias("last_stage")
    )
