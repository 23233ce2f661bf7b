"""Approximate retrieval reports over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import ann as AN
from ..sources.tables import Tables


def ann_topk(spark: SparkSession, folder: str, n_lists: int | None = None, n_probe: int | None = None) -> DataFrame:
    """Approximate top-k nearest index nodes for every stored query (IVF probing)."""
    t = Tables(spark, folder)
    return AN.ann_topk(t.index(), t.queries(), n_lists=n_lists, n_probe=n_probe)
