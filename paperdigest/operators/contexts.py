"""Contexts for the model steps: chunking ranked nodes, packing, joining texts.

Ordered text aggregation always sorts explicitly (``array_sort`` of
``(order key, item)`` structs) because ``collect_list`` order is undefined
after a shuffle. Groups are bounded by construction: a chunk holds at most
``CHUNK_SIZE`` nodes, a report run one summary per chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..params import CHUNK_SIZE, MAP_ITEM_SEPARATOR, MISSING_ID, REDUCE_REPORT_SEPARATOR


def ordered_join(order_col: str, item_col: str, sep: str) -> F.Column:
    """Aggregate: items joined by ``sep`` in ``order_col`` order."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(order_col).alias("o"), F.col(item_col).alias("v"))))
    return F.array_join(F.transform(pairs, lambda p: p["v"]), sep)


def assign_chunks(ranked: DataFrame, size: int = CHUNK_SIZE) -> DataFrame:
    """chunk_id = floor((rank - 1) / size): consecutive blocks, only the last may be short."""
    return ranked.withColumn("chunk_id", F.floor((F.col("rank") - 1) / size).cast("int"))


def pack_contexts(ranked: DataFrame, budget: int, keys: list[str] | None = None) -> DataFrame:
    """Running character count in rank order and the context it falls in.

    ``keys`` groups independent ranked lists (for example one per query); the
    running sum is a window within each group, so no group leaves its task
    boundary more than once.
    """
    keys = keys or []
    w = (Window.partitionBy(*keys) if keys else Window).orderBy("rank").rowsBetween(Window.unboundedPreceding, 0)
    length = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    with_cum = ranked.withColumn("cum_chars", F.sum(length).over(w))
    ctx = F.when(F.col("cum_chars") == 0, F.lit(0)).otherwise(F.floor((F.col("cum_chars") - 1) / budget))
    return with_cum.withColumn("context_no", ctx.cast("int"))


def map_item() -> F.Column:
    """'Paper [arXiv:<id>]:' + newline + text, with defaults for missing values."""
    pid = F.coalesce(F.col("metadata.arxiv_id"), F.lit(MISSING_ID))
    return F.concat(F.lit("Paper [arXiv:"), pid, F.lit("]:\n"), F.coalesce(F.col("text"), F.lit("")))


def map_contexts(chunked: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """One context per chunk: its items in rank order joined by the item separator."""
    keys = (keys or []) + ["chunk_id"]
    items = chunked.withColumn("_item", map_item())
    return items.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_items"),
        ordered_join("rank", "_item", MAP_ITEM_SEPARATOR).alias("context"),
    )


def latest_calls(outputs: DataFrame) -> DataFrame:
    """The final answer of each model call (report_run_id, stage, chunk_id).

    A max over (created_at, output_id, ...) structs: an aggregate with partial
    results before the shuffle (planned as a sort aggregate, the struct holding
    text), so retries of a call collapse map-side; a null chunk_id is its own
    call.
    """
    best = F.max(
        F.struct("created_at", "output_id", "run_date", "model", "text")
    ).alias("_b")
    grouped = outputs.groupBy("report_run_id", "stage", "chunk_id").agg(best, F.count(F.lit(1)).alias("_n"))
    return grouped.select(
        F.col("_b.output_id").alias("output_id"),
        "report_run_id",
        "stage",
        "chunk_id",
        (F.col("_n") - 1).cast("long").alias("retries"),
        F.col("_b.run_date").alias("run_date"),
        F.col("_b.created_at").alias("created_at"),
        F.col("_b.model").alias("model"),
        F.col("_b.text").alias("text"),
    )


def latest_map_rows(outputs: DataFrame) -> DataFrame:
    """Map answers, one per (report_run_id, chunk_id), retries dropped."""
    return latest_calls(outputs.filter(F.col("stage") == "map"))


def reduce_contexts(map_rows: DataFrame) -> DataFrame:
    """One reduce context per report run: map texts in chunk order, report separator."""
    rows = map_rows.withColumn("_t", F.coalesce(F.col("text"), F.lit("")))
    return rows.groupBy("report_run_id").agg(
        F.min("run_date").alias("run_date"),
        F.count(F.lit(1)).cast("int").alias("n_reports"),
        ordered_join("chunk_id", "_t", REDUCE_REPORT_SEPARATOR).alias("context"),
    )


def fill_template(template: str, context: F.Column, placeholder: str = "{context_str}") -> F.Column:
    """The template with its placeholder replaced by the context verbatim (no escaping)."""
    head, sep, tail = template.partition(placeholder)
    if not sep:
        raise ValueError(f"template has no {placeholder}")
    return F.concat(F.lit(head), context, F.lit(tail))
