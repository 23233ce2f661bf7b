"""Nodes that are near a query but unlike each other, chosen greedily.

Each choice depends on all choices before it, yet the index need not be read
once per choice. A node's score is its distance to the query less that to the
nearest chosen node. With each choice it can only rise, so an old score is a
lower bound of the new one. A scan therefore brings the nodes with the lowest
scores, a pool of fixed size for each query, and choices are made from the pool
while they score below all that it left out. Then the next scan follows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..params import EMBED_DIM
from ..session import new_run_dir
from ..sources.posts import filesystem_of
from .knn import batch_matrix, read_query_block, squared_distances, write_query_blocks

# Nodes that a scan brings for each query.
POOL = 2000
# Queries of one scan; with the pool it bounds what a task holds.
QUERIES_PER_SCAN = 200

_CHOICE = "query_id long, rank int, node_id long, arxiv_id string, distance double, paper string, vector array<float>, unfinished boolean"
_POOLED = "query_id long, k int, node_id long, arxiv_id string, paper string, vector array<float>, distance double, nearest double, score double, chosen int"


def _round(values: np.ndarray) -> np.ndarray:
    """Six decimals, halves up."""
    return np.floor(values * 1e6 + 0.5) / 1e6


def _choices_so_far(steps: list[str], dim: int) -> dict[int, tuple[set[str], np.ndarray]]:
    """Papers and vectors chosen for each query that is not finished."""
    rows = pd.concat([ds.dataset(folder, filesystem=fs, format="parquet").to_table().to_pandas() for fs, folder in map(filesystem_of, steps)])
    groups = ((q, g) for q, g in rows.groupby("query_id") if g.sort_values("rank")["unfinished"].iloc[-1])
    return {q: (set(g["paper"]), np.stack(g["vector"]).astype(np.float64).reshape(-1, dim)) for q, g in groups}


def _scan(block: str, steps: list[str], pool: int, dim: int):
    """Arrow batches of nodes in, the nodes with the lowest scores for each query out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = read_query_block(block, dim)
        chosen = _choices_so_far(steps, dim) if steps else dict.fromkeys(queries.ids.tolist(), (set(), np.zeros((0, dim))))
        days = {pos: day for day, found in queries.by_key.items() for pos in found}
        best: dict[int, pa.Table] = {}
        for batch in batches:
            matrix, usable = batch_matrix(batch, dim)
            day = batch.column("day").fill_null(np.iinfo(np.int32).min).to_numpy(zero_copy_only=False)
            nodes = pa.table({name: batch.column(name) for name in ("node_id", "arxiv_id", "paper", "vector")})
            for pos, query in enumerate(queries.ids.tolist()):
                if query not in chosen:
                    continue
                papers, vectors = chosen[query]
                gone = pc.is_in(batch.column("paper"), pa.array(sorted(papers), pa.string())).to_numpy(zero_copy_only=False)
                rows = np.flatnonzero(usable & ~gone & (day == days[pos] if pos in days else True))
                distance = _round(squared_distances(matrix[rows], queries.matrix[pos : pos + 1])[0])
                nearest = _round(squared_distances(matrix[rows], vectors).min(axis=0)) if len(vectors) else np.zeros(len(rows))
                found = nodes.take(pa.array(rows))
                for name, values in (("distance", distance), ("nearest", nearest), ("score", np.round(distance - nearest, 6))):
                    found = found.append_column(name, pa.array(values))
                found = pa.concat_tables([best[pos], found]) if pos in best else found
                order = np.lexsort((found["node_id"].to_numpy(), found["score"].to_numpy()))
                best[pos] = found.take(pa.array(order[:pool])).combine_chunks()
        for pos, found in best.items():
            same = {"query_id": (queries.ids[pos], pa.int64()), "k": (queries.ks[pos], pa.int32())}
            for at, (name, (value, kind)) in enumerate(same.items()):
                found = found.add_column(at, name, pa.array(np.full(len(found), value), kind))
            n = len(chosen[int(queries.ids[pos])][1])
            yield from found.append_column("chosen", pa.array(np.full(len(found), n), pa.int32())).to_batches()

    return run


def _choose(pool: int, dim: int):
    """Choices that the pool of one query decides, in order."""

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["score", "node_id"], ignore_index=True)
        vectors = np.stack(rows["vector"]).astype(np.float64).reshape(-1, dim)
        ids, papers, distance = rows["node_id"].to_numpy(), rows["paper"].to_numpy(), rows["distance"].to_numpy()
        k, before = int(rows["k"][0]), int(rows["chosen"][0])
        whole = len(rows) < pool
        last = (rows["score"].iloc[-1], ids[-1])
        score, nearest, left, picks = rows["score"].to_numpy(), rows["nearest"].to_numpy(), np.ones(len(rows), dtype=bool), []
        while before + len(picks) < k and left.any():
            open_rows = np.flatnonzero(left)
            pick = open_rows[np.lexsort((ids[open_rows], score[open_rows]))[0]]
            # The very first choice looks at the distance alone, so that it bounds no later score.
            if picks and not whole and (before == 0 or (score[pick], ids[pick]) > last):
                break
            picks.append(pick)
            left &= papers != papers[pick]
            to_pick = _round(squared_distances(vectors, vectors[pick : pick + 1])[0])
            nearest = np.minimum(nearest, to_pick) if before + len(picks) > 1 else to_pick
            score = np.round(distance - nearest, 6)
        out = rows.loc[picks, ["query_id", "node_id", "arxiv_id", "distance", "paper", "vector"]]
        out.insert(1, "rank", np.arange(before + 1, before + len(picks) + 1))
        return out.assign(unfinished=not whole and before + len(picks) < k)

    return choose


def diverse_topk(index: DataFrame, queries: DataFrame, pool: int = POOL, dim: int = EMBED_DIM) -> DataFrame:
    """(query_id, rank, node_id, arxiv_id, distance): up to k nodes for every query, in order of choice.

    First comes the nearest node, then each time the one with the lowest score:
    its distance to the query less that to the nearest node already chosen. Ties
    go to the lowest node_id. A paper gives one node. A query with a target_day
    looks at the nodes of that day only. Nodes and queries without a whole vector
    take no part; a node without an arxiv_id is a paper of its own.
    """
    spark, root = index.sparkSession, new_run_dir(index.sparkSession, "diverse")
    paper = F.coalesce("arxiv_id", F.concat(F.lit("node "), F.col("node_id").cast("string")))
    nodes = index.select("node_id", "arxiv_id", paper.alias("paper"), F.col("vector").cast("array<float>").alias("vector"), F.unix_date("published_day").alias("day"))
    days = F.when(F.col("target_day").isNotNull(), F.array(F.unix_date("target_day")))
    by_score = Window.partitionBy("query_id").orderBy("score", "node_id")
    steps = []
    for block in write_query_blocks(queries.select("query_id", "k", "vector", days.alias("_keys")), QUERIES_PER_SCAN, dim):
        searched = nodes if block.keys is None else nodes.filter(F.col("day").isin(block.keys))
        done: list[str] = []
        while True:
            pooled = searched.mapInArrow(_scan(block.path, list(done), pool, dim), _POOLED)
            pooled = pooled.withColumn("place", F.row_number().over(by_score)).filter(F.col("place") <= pool).drop("place")
            folder = f"{root}/{len(steps)}"
            pooled.groupBy("query_id").applyInPandas(_choose(pool, dim), _CHOICE).write.parquet(folder)
            done.append(folder)
            steps.append(folder)
            if spark.read.schema(_CHOICE).parquet(folder).filter("unfinished").isEmpty():
                break
    chosen = spark.read.schema(_CHOICE).parquet(*steps) if steps else spark.createDataFrame([], _CHOICE)
    return chosen.select("query_id", "rank", "node_id", "arxiv_id", "distance")
