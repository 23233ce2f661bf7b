"""Exact k-nearest-neighbour scan for many queries in one pass over the nodes.

Spark has no nearest-neighbour operator, and pairing every query with every
node through a join would put queries x nodes rows into the plan before any
top-k. This operator streams the node partitions through numpy instead
(``mapInArrow``): each Arrow batch of nodes is compared with the query matrix
and only the best candidates of every query survive the partition, so at most
about k rows per query and partition reach the final shuffle, however hot a
query or a day is.

A query may be restricted to nodes with given keys (its target day, or the
k-means lists it probes); nodes are then compared only with the queries that
may search their key, and when no query searches everything the node scan is
filtered to the searched keys (partition pruning on a day-partitioned index).

Distances are squared L2 summed left to right over the positions in 64-bit
floats, the order the Spark expression uses, so both give identical values.
A node is kept while it is within ``TIE_MARGIN`` of its query's k-th smallest
distance in the partition: rounding to 6 decimals moves a value by at most
half a unit of the 6th decimal, so every node that could still tie after
rounding is kept, and the final window ranks on the rounded value with the
node id as tie-break.

Queries are written to the run folder in blocks of about ``QUERIES_PER_SCAN``,
however many there are. Each block has its scan, whose tasks read the block
themselves, so no query row passes through the driver.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..params import EMBED_DIM
from ..session import new_run_dir
from ..sources.posts import filesystem_of

# Slack above the k-th distance that keeps every node that may tie after rounding to 6 decimals.
TIE_MARGIN = 2e-6
# Queries compared per numpy block; bounds a task's distance matrix to this many rows.
QUERY_SLICE = 256
# Queries that each task of one scan holds, about.
QUERIES_PER_SCAN = 20_000


def squared_distances(nodes: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """(len(queries), len(nodes)) squared L2, summed position by position from the first."""
    acc = np.zeros((queries.shape[0], nodes.shape[0]))
    for i in range(nodes.shape[1]):
        d = nodes[:, i][None, :] - queries[:, i][:, None]
        acc += d * d
    return acc


def keep_nearest(qpos: np.ndarray, dist: np.ndarray, k_of: np.ndarray, node_ids: np.ndarray) -> np.ndarray:
    """Indexes of the rows within TIE_MARGIN of their query's k-th smallest distance.

    NaN distances sort last (as in Spark) and are kept only while a query has
    fewer than k rows. Of nodes at exactly the same distance only the k with
    the lowest ids can be in the result, so copies of one vector do not pile up.
    """
    if len(qpos) == 0:
        return np.zeros(0, dtype=np.int64)
    dd = np.where(np.isnan(dist), np.inf, dist)
    order = np.lexsort((node_ids, dd, qpos))
    q_sorted, d_sorted = qpos[order], dd[order]
    _, start, count = np.unique(q_sorted, return_index=True, return_counts=True)
    k = k_of[q_sorted[start]]
    thr = np.full(len(start), np.inf)
    full = count >= k
    thr[full] = d_sorted[start[full] + k[full] - 1]
    keep = d_sorted <= np.repeat(thr, count) + TIE_MARGIN
    opens = np.append(True, (q_sorted[1:] != q_sorted[:-1]) | (d_sorted[1:] != d_sorted[:-1]))
    place = np.arange(len(order))
    keep &= place - np.maximum.accumulate(np.where(opens, place, 0)) < k_of[q_sorted]
    return order[keep]


def batch_matrix(batch: pa.RecordBatch, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Node vectors as an (n, dim) float64 matrix and a mask of rows usable for distances."""
    vec = batch.column("vector")
    n = batch.num_rows
    lengths = vec.value_lengths().to_numpy(zero_copy_only=False)
    ok = ~np.isnan(lengths.astype(np.float64)) & (lengths == dim)
    mat = np.zeros((n, dim))
    if ok.any():
        rows = pa.array(np.flatnonzero(ok))
        sub = vec.take(rows)
        flat = sub.flatten()
        vals = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
        has_null = flat.is_null().to_numpy(zero_copy_only=False).reshape(-1, dim).any(axis=1)
        mat[np.flatnonzero(ok)] = vals
        ok[np.flatnonzero(ok)[has_null]] = False
    return mat, ok


class QueryBlock(NamedTuple):
    """A written block of queries, with what is needed to plan its scan."""

    path: str
    keys: list[int] | None
    """Keys that its queries may search; null when one of them searches everything."""


class Queries(NamedTuple):
    """The usable queries of a block as arrays."""

    ids: np.ndarray
    ks: np.ndarray
    matrix: np.ndarray
    everywhere: np.ndarray
    by_key: dict[int, np.ndarray]


def write_query_blocks(queries: DataFrame, size: int, dim: int = EMBED_DIM) -> list[QueryBlock]:
    """Write usable queries (query_id, k, vector, _keys) in blocks of about ``size``."""
    usable = queries.filter((F.col("k") > 0) & (F.size("vector") == dim) & ~F.exists("vector", F.isnull))
    n_blocks = max(1, math.ceil(usable.count() / size))
    root = new_run_dir(queries.sparkSession, "query-blocks")
    block = F.pmod(F.xxhash64("query_id"), F.lit(n_blocks)).cast("int")
    usable.withColumn("block", block).repartition("block").write.partitionBy("block").parquet(root)
    written = queries.sparkSession.read.schema(usable.withColumn("block", block).schema).parquet(root)
    keys = F.array_distinct(F.flatten(F.collect_set("_keys")))
    plans = written.groupBy("block").agg(F.bool_or(F.isnull("_keys")).alias("everywhere"), keys.alias("keys"))
    return [QueryBlock(f"{root}/block={r['block']}", None if r["everywhere"] else [k for k in r["keys"] if k is not None])
            for r in plans.orderBy("block").collect()]


def read_query_block(path: str, dim: int) -> Queries:
    """A block as a task reads it."""
    filesystem, folder = filesystem_of(path)
    table = ds.dataset(folder, filesystem=filesystem, format="parquet").to_table().sort_by("query_id").combine_chunks()
    matrix = table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    everywhere, by_key = [], {}
    for pos, keys in enumerate(table["_keys"].to_pylist()):
        if keys is None:
            everywhere.append(pos)
        for key in {k for k in keys or () if k is not None}:
            by_key.setdefault(key, []).append(pos)
    return Queries(table["query_id"].to_numpy(), table["k"].to_numpy().astype(np.int64), matrix,
                   np.array(everywhere, dtype=np.int64), {k: np.array(v) for k, v in by_key.items()})


def _scan(block: str, node_key: str | None, payload: list[str], dim: int):
    """The per-partition function of the scan: Arrow batches of nodes in, candidate rows out."""

    def candidates(queries: Queries, mat: np.ndarray, node_ids: np.ndarray, cols: np.ndarray, qs: np.ndarray):
        ks, out = queries.ks, []
        if len(cols) == 0:
            return out
        for lo in range(0, len(qs), QUERY_SLICE):
            part = qs[lo:lo + QUERY_SLICE]
            dist = squared_distances(mat[cols], queries.matrix[part])
            dd = np.where(np.isnan(dist), np.inf, dist)
            kk = ks[part]
            kcap = np.minimum(kk, len(cols))
            smallest = np.partition(dd, int(kcap.max()) - 1, axis=1)[:, : int(kcap.max())]
            smallest.sort(axis=1)
            thr = smallest[np.arange(len(part)), kcap - 1]
            thr[kk > len(cols)] = np.inf
            r, c = np.nonzero(dd <= thr[:, None] + TIE_MARGIN)
            best = keep_nearest(part[r], dist[r, c], ks, node_ids[cols[c]])
            out.append((part[r][best], cols[c][best], dist[r, c][best]))
        return out

    def run(batches):
        queries, kept = read_query_block(block, dim), None
        for batch in batches:
            if batch.num_rows == 0:
                continue
            mat, ok = batch_matrix(batch, dim)
            node_ids = batch.column("node_id").fill_null(np.iinfo(np.int64).min).to_numpy()
            found = []
            if len(queries.everywhere):
                found += candidates(queries, mat, node_ids, np.flatnonzero(ok), queries.everywhere)
            if queries.by_key:
                key_col = batch.column(node_key)
                keyed = np.flatnonzero(ok & ~key_col.is_null().to_numpy(zero_copy_only=False))
                keys = key_col.fill_null(0).to_numpy(zero_copy_only=False)[keyed]
                # Rows grouped by key with one sort, so the work does not grow with rows x keys.
                order = np.argsort(keys, kind="stable")
                rows_by_key, sorted_keys = keyed[order], keys[order]
                values, starts, counts = np.unique(sorted_keys, return_index=True, return_counts=True)
                for kv, start, count in zip(values, starts, counts):
                    qs = queries.by_key.get(int(kv))
                    if qs is not None:
                        found += candidates(queries, mat, node_ids, rows_by_key[start:start + count], qs)
            pieces = [] if kept is None else [kept]
            for qpos, node_rows, dist in found:
                take = pa.array(node_rows)
                pieces.append(pa.table(
                    {
                        "_qpos": pa.array(qpos, pa.int64()),
                        "node_id": batch.column("node_id").take(take),
                        **{p: batch.column(p).take(take) for p in payload},
                        "raw": pa.array(dist, pa.float64()),
                    }
                ))
            kept = pa.concat_tables(pieces) if pieces else None
            if kept is not None and kept.num_rows:
                q = kept.column("_qpos").to_numpy()
                ids = kept.column("node_id").fill_null(np.iinfo(np.int64).min).to_numpy()
                kept = kept.take(pa.array(keep_nearest(q, kept.column("raw").to_numpy(), queries.ks, ids)))
        if kept is None or kept.num_rows == 0:
            return
        q = kept.column("_qpos").to_numpy()
        out = kept.drop_columns(["_qpos"])
        out = out.add_column(0, "query_id", pa.array(queries.ids[q], pa.int64()))
        out = out.add_column(1, "k", pa.array(queries.ks[q], pa.int32()))
        for b in out.combine_chunks().to_batches():
            yield b

    return run


def nearest(nodes: DataFrame, queries: DataFrame, node_key: str | None = None, query_keys: str | None = None,
            payload: list[str] | tuple = (), dim: int = EMBED_DIM) -> DataFrame:
    """(query_id, rank, node_id, *payload, distance): the k nearest nodes of every query.

    ``nodes`` holds node_id, vector, the payload columns and, with
    ``node_key``, an integer key column. ``queries`` holds query_id, k (per
    query), vector and, with ``query_keys``, an array of integer keys the
    query may search (null: every node). Distances are squared L2 rounded to
    6 decimals; ties go to the lower node_id; nodes or queries with a null or
    wrong-length vector take no part.
    """
    payload = list(payload)
    cols = ["node_id", "vector"] + payload + ([node_key] if node_key else [])
    nodes = nodes.select(*dict.fromkeys(cols))
    keys = F.col(query_keys) if query_keys else F.lit(None).cast("array<int>")
    q = queries.select("query_id", "k", "vector", keys.alias("_keys"))
    blocks = write_query_blocks(q, QUERIES_PER_SCAN, dim)
    kmax = q.agg(F.max("k")).first()[0] or 0
    fields = [T.StructField("query_id", T.LongType()), T.StructField("k", T.IntegerType()), T.StructField("node_id", T.LongType())]
    schema = T.StructType(fields + [nodes.schema[p] for p in payload] + [T.StructField("raw", T.DoubleType())])
    root = new_run_dir(nodes.sparkSession, "nearest")
    for block in blocks:
        searched = nodes if block.keys is None or node_key is None else nodes.filter(F.col(node_key).isin(block.keys))
        searched.mapInArrow(_scan(block.path, node_key, payload, dim), schema).write.mode("append").parquet(root)
    found = nodes.sparkSession.read.schema(schema).parquet(root) if blocks else nodes.sparkSession.createDataFrame([], schema)
    scored = found.withColumn("distance", F.round("raw", 6)).drop("raw")
    w = Window.partitionBy("query_id").orderBy(F.asc_nulls_last("distance"), "node_id")
    # The literal bound lets Catalyst put a partial per-partition limit below the shuffle.
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(
        (F.col("rank") <= F.lit(int(kmax))) & (F.col("rank") <= F.col("k"))
    )
    return ranked.select("query_id", "rank", "node_id", *payload, "distance")
