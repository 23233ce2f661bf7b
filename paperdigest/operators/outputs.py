"""Parsing model answers: marked posts, citations and rule checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..params import POST_END, POST_START


def reduce_rows(outputs: DataFrame) -> DataFrame:
    return outputs.filter(F.col("stage") == "reduce")


def extract_posts(outputs: DataFrame) -> DataFrame:
    """Per reduce answer: whether both markers are present and the stripped body."""
    return reduce_rows(outputs).select(
        "output_id", "report_run_id", X.has_markers("text").alias("matched"), X.post_body("text").alias("body")
    )


def missing_markers(outputs: DataFrame) -> DataFrame:
    """Reduce answers without a start marker followed by an end marker."""
    rows = reduce_rows(outputs).filter(~X.has_markers("text"))
    return rows.select(
        "output_id",
        "report_run_id",
        "run_date",
        F.coalesce(F.col("text").contains(POST_START), F.lit(False)).alias("has_start"),
        F.coalesce(F.col("text").contains(POST_END), F.lit(False)).alias("has_end"),
    )


def citation_lists(outputs: DataFrame) -> DataFrame:
    """Distinct citations of every answer, sorted by code point."""
    return outputs.select("output_id", "stage", X.sorted_distinct(X.citations("text")).alias("ids"))


def citation_counts(outputs: DataFrame) -> DataFrame:
    """Per cited id over all reduce answers: posts citing it, mentions, first run date."""
    cited = reduce_rows(outputs).select("report_run_id", "run_date", F.explode(X.citations("text")).alias("arxiv_id"))
    return cited.groupBy("arxiv_id").agg(
        F.count_distinct("report_run_id").cast("long").alias("posts"),
        F.count(F.lit(1)).cast("long").alias("mentions"),
        F.min("run_date").alias("first_run_date"),
    )


def citation_check(outputs: DataFrame, index: DataFrame) -> DataFrame:
    """Per (reduce answer, distinct cited id): is the id indexed, and on the report's day?

    The cited ids are few; the index is reduced to its (id, day) pairs of
    cited ids by a semi join before anything is joined back.
    """
    cited = reduce_rows(outputs).select(
        "output_id", "run_date", F.explode(F.array_distinct(X.citations("text"))).alias("arxiv_id")
    )
    days = (
        index.select("arxiv_id", "published_day")
        .join(cited.select("arxiv_id").distinct(), "arxiv_id", "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    joined = cited.join(days, "arxiv_id", "left")
    return joined.groupBy("output_id", "arxiv_id").agg(
        F.coalesce(F.max("_hit"), F.lit(False)).alias("in_index"),
        F.coalesce(F.max(F.col("published_day") == F.date_sub(F.col("run_date"), 1)), F.lit(False)).alias("same_day"),
    )


def repeated_count(ids: F.Column) -> F.Column:
    """Number of distinct ids that occur more than once in the array.

    The array is sorted once; an id is repeated where an element equals its
    predecessor, and counted at the first such place (its predecessor starts
    the run), so the work is a sort, not a comparison of every pair.
    """
    s = F.array_sort(ids)
    starts = F.filter(
        F.sequence(F.lit(1), F.greatest(F.size(s) - 1, F.lit(1))),
        lambda i: (F.element_at(s, i + 1) == F.element_at(s, i))
        & ((i == 1) | (F.element_at(s, i) != F.element_at(s, F.greatest(i - 1, F.lit(1))))),
    )
    return F.when(F.size(s) > 1, F.size(starts)).otherwise(F.lit(0))


def rule_check(outputs: DataFrame, map_rows: DataFrame) -> DataFrame:
    """Reduce rules per answer: markers, repeated papers, number of reports drawn on."""
    posts = reduce_rows(outputs).select(
        "output_id", "report_run_id", X.has_markers("text").alias("has_markers"), X.citations("text").alias("_c")
    )
    post_ids = posts.select("output_id", "report_run_id", F.explode(F.array_distinct("_c")).alias("arxiv_id"))
    map_ids = map_rows.select(
        "report_run_id", "chunk_id", F.explode(F.array_distinct(X.citations("text"))).alias("arxiv_id")
    ).distinct()
    used = (
        post_ids.join(map_ids, ["report_run_id", "arxiv_id"])
        .groupBy("output_id")
        .agg(F.count_distinct("chunk_id").cast("int").alias("reports_used"))
    )
    out = posts.join(used, "output_id", "left").select(
        "output_id",
        "report_run_id",
        "has_markers",
        repeated_count(F.col("_c")).cast("int").alias("repeated_ids"),
        F.coalesce(F.col("reports_used"), F.lit(0)).alias("reports_used"),
    )
    return out.withColumn("ok", F.col("has_markers") & (F.col("reports_used") >= 3))
