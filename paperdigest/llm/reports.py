"""Corpus jobs over a folder of landed tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperdigest.llm.decontaminate import find_benchmark_passages
from paperdigest.llm.licenses import scan_licenses
from paperdigest.llm.line_chunks import remove_repeated_chunks
from paperdigest.llm.near_duplicates import near_duplicate_groups
from paperdigest.llm.packing import pack_documents
from paperdigest.llm.quality import judge_quality
from paperdigest.llm.quality_classifier import fit_classifier, score_documents
from paperdigest.llm.repeats import digest_words, find_repeats
from paperdigest.llm.tables import read_table
from paperdigest.llm.token_alignment import align_tokenizers
from paperdigest.llm.token_counts import count_tokens
from paperdigest.llm.token_files import read_token_files, token_positions, write_token_files
from paperdigest.llm.url_filter import filter_urls
from paperdigest.session import new_run_dir

#: Part of the labelled documents that the classifier never learns from, and the score from which a text counts as good.
HELD_OUT = "crc32(cast(doc_id AS string)) % 5 = 0"
GOOD_FROM = 0.3
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files, read them back and locate every document in the run of ids."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    return token_positions(read_token_files(spark, path))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"))


def line_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier document holds."""
    return remove_repeated_chunks(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, the items as one checksum of their ids."""
    found = find_benchmark_passages(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's words, how many repeat long passages of earlier documents, and a checksum of the rest."""
    documents = read_table(spark, folder, "documents")
    whole = digest_words(documents)
    cut = digest_words(find_repeats(documents)).select("doc_id", F.col("n_removed").alias("cut"), F.col("kept_sha256").alias("left"))
    return whole.join(cut, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("cut", "n_removed").alias("n_removed"), F.coalesce("left", "kept_sha256").alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document; one document of each group is kept."""
    groups = near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every token of the corpus in training sequences of 2048 tokens."""
    return pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named in every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return count_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict of the URL filter on every page."""
    return filter_urls(read_table(spark, folder, "pages"), URL_RULES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    machine = fit_classifier(documents, labels.filter(f"NOT {HELD_OUT}"), "quality", metadata=("n_chars",))
    scored = score_documents(documents, machine, metadata=("n_chars",))
    return scored.select(
        "doc_id", F.coalesce(F.expr(HELD_OUT), F.lit(False)).alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    )


def token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer fit each other in every document."""
    return align_tokenizers(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model"))
