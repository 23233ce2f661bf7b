"""Ledger operators: parse processing times, build the rows a run adds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..params import RunParams

# ISO local date-time with an optional fraction of up to 6 digits.
ISO_LOCAL = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def with_parsed_times(ledger: DataFrame) -> DataFrame:
    """Ledger rows plus ``processed_at_ts``; text that does not parse gives null."""
    text = F.col("processed_at")
    ts = F.when(text.rlike(ISO_LOCAL), text.try_cast("timestamp_ntz"))
    return ledger.select("entry_id", "processed_at", ts.alias("processed_at_ts"))


def rows_to_add(paper_ids: DataFrame, ledger: DataFrame, run: RunParams) -> DataFrame:
    """One ledger row per distinct id of ``paper_ids`` not yet in the ledger."""
    ids = paper_ids.select(F.col("arxiv_id").alias("entry_id")).distinct()
    fresh = ids.join(ledger.select("entry_id"), "entry_id", "left_anti")
    return fresh.select("entry_id", F.lit(run.processed_at_text).alias("processed_at"))
