"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept, written as Parquet and read again,
so that a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperdigest.llm.decontaminate import find_benchmark_passages
from paperdigest.llm.line_chunks import remove_repeated_chunks
from paperdigest.llm.near_duplicates import near_duplicate_groups
from paperdigest.llm.packing import pack_documents
from paperdigest.llm.quality import MIN_WORDS, judge_quality
from paperdigest.llm.reports import tokenizer_file
from paperdigest.llm.tables import read_table, stage


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``; rows without an id stay."""
    return docs.join(stage(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return _without(docs, judge_quality(docs).filter(~F.col("kept")))


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of several lines that an earlier document holds; documents left with fewer than ten words go."""
    word = r"[^ \t-\r]"
    return remove_repeated_chunks(docs).filter(F.col("text").rlike(rf"(?:{word}++[ \t-\r]++){{{MIN_WORDS - 1}}}{word}"))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose word shingles overlap by 80% or more."""
    return _without(docs, near_duplicate_groups(docs, percent=80).filter("component_id < doc_id"))


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    return _without(docs, find_benchmark_passages(docs, read_table(spark, sf_dir, "benchmark")).filter("n_hit > 0"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the tokens of what is left in training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
