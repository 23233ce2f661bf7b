"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
TS = T.TimestampNTZType()
DATE = T.DateType()

AUTHOR = T.StructType([T.StructField("name", STR)])

FEED_SCHEMA = T.StructType(
    [
        T.StructField("entry_id_full", STR),
        T.StructField("title", STR),
        T.StructField("authors", T.ArrayType(AUTHOR)),
        T.StructField("summary", STR),
        T.StructField("published", TS),
        T.StructField("updated", TS),
        T.StructField("pdf_url", STR),
        T.StructField("categories", T.ArrayType(STR)),
        T.StructField("primary_category", STR),
        T.StructField("fetch_run_id", LONG),
        T.StructField("fetched_at", TS),
    ]
)

FETCH_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", LONG),
        T.StructField("started_at", TS),
        T.StructField("days_ago", INT),
        T.StructField("mode", STR),
        T.StructField("status", STR),
    ]
)

LEDGER_SCHEMA = T.StructType([T.StructField("entry_id", STR), T.StructField("processed_at", STR)])

METADATA = T.StructType(
    [
        T.StructField("arxiv_id", STR),
        T.StructField("title", STR),
        T.StructField("authors", STR),
        T.StructField("published_date", STR),
        T.StructField("pdf_url", STR),
        T.StructField("categories", STR),
    ]
)

INDEX_SCHEMA = T.StructType(
    [
        T.StructField("node_id", LONG),
        T.StructField("arxiv_id", STR),
        T.StructField("chunk_no", INT),
        T.StructField("text", STR),
        T.StructField("metadata", METADATA),
        T.StructField("vector", T.ArrayType(T.FloatType())),
        T.StructField("published_day", DATE),
        T.StructField("indexed_at", TS),
    ]
)

QUERIES_SCHEMA = T.StructType(
    [
        T.StructField("query_id", LONG),
        T.StructField("query_text", STR),
        T.StructField("target_day", DATE),
        T.StructField("k", INT),
        T.StructField("vector", T.ArrayType(T.FloatType())),
    ]
)

OUTPUTS_SCHEMA = T.StructType(
    [
        T.StructField("output_id", LONG),
        T.StructField("report_run_id", LONG),
        T.StructField("run_date", DATE),
        T.StructField("stage", STR),
        T.StructField("chunk_id", INT),
        T.StructField("model", STR),
        T.StructField("created_at", TS),
        T.StructField("text", STR),
    ]
)

GLOSSARY_SCHEMA = T.StructType(
    [T.StructField("term", STR), T.StructField("lang", STR), T.StructField("translation", STR)]
)

QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("entry_id_full", STR),
        T.StructField("fetch_run_id", LONG),
        T.StructField("fetched_at", TS),
        T.StructField("reason", STR),
    ]
)

REPORT_NODES_SCHEMA = T.StructType(
    [T.StructField("report_run_id", LONG), T.StructField("rank", INT), T.StructField("node_id", LONG)]
)

MODEL_ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("answer_id", LONG),
        T.StructField("context", STR),
        T.StructField("model", STR),
        T.StructField("answered_at", TS),
        T.StructField("answer", STR),
    ]
)

POST_ANSWERS_SCHEMA = T.StructType(
    [
        T.StructField("answer_id", LONG),
        T.StructField("context_sha256", STR),
        T.StructField("model", STR),
        T.StructField("answered_at", TS),
        T.StructField("answer", STR),
    ]
)

PHRASES_SCHEMA = T.StructType(
    [T.StructField("phrase", STR), T.StructField("lang", STR), T.StructField("translation", STR)]
)
