"""Helpers to compare a Spark result with the same query stated in SQL on DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "feed_entries", "fetch_runs", "processed_ledger", "index_nodes", "report_nodes", "model_answers",
    "retrieval_queries", "llm_outputs", "glossary_terms", "post_answers", "glossary_phrases",
)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def norm(v):
    """A comparable, hashable form of a cell: doubles rounded, structs and lists as tuples."""
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in sorted(v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df) -> list[tuple]:
    cols = df.columns
    return sorted((tuple(norm(r[c]) for c in cols) for r in df.collect()), key=repr), cols


def duck_rows(con, sql: str) -> tuple[list[tuple], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return sorted((tuple(norm(x) for x in r) for r in cur.fetchall()), key=repr), cols


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    a, ca = spark_rows(spark_df)
    b, cb = duck_rows(con, sql)
    if ca != cb:
        return f"columns differ: {ca} vs {cb}"
    if a == b:
        return None
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"rows {len(a)} vs {len(b)}; only spark: {only_a}; only sql: {only_b}"
