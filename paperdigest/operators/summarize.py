"""Map and reduce summaries, daily themes, and the completion-model slot.

Without a model the map and reduce steps have deterministic defaults written
as Spark jobs: the map step picks the papers nearest each chunk's centroid,
the reduce step keeps every cited paper once, in report order. A real model
plugs in through :func:`complete`, which runs it in ``mapInPandas``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as X
from ..functions import vectors as V
from ..params import EMBED_DIM, POST_END, POST_START
from ..session import write_once
from .contexts import ordered_join


def representatives(chunked: DataFrame, n: int = 3, keys: list[str] | None = None) -> DataFrame:
    """Per chunk the ``n`` nodes nearest its centroid, with a cited line each.

    The centroid is a window average over the chunk, so the chunk's rows are
    read once: no aggregate joined back to its own input. Both windows share
    the chunk partitioning, so there is one shuffle.
    """
    keys = (keys or []) + ["chunk_id"]
    part = Window.partitionBy(*keys)
    means = [F.avg(F.col("vector").getItem(i).cast("double")).over(part) for i in range(EMBED_DIM)]
    with_centroid = chunked.withColumn("centroid", F.array(*means))
    scored = with_centroid.withColumn("_d", F.round(V.squared_l2("vector", "centroid"), 6))
    w = part.orderBy(F.asc_nulls_last("_d"), "node_id")
    top = scored.withColumn("pos", F.row_number().over(w)).filter(F.col("pos") <= n)
    line = F.concat(X.strip(F.col("metadata.title")), F.lit(" [arXiv:"), F.col("arxiv_id"), F.lit("]"))
    return top.select(*keys, F.col("pos").cast("int").alias("pos"), "node_id", "arxiv_id", line.alias("line"))


def summaries_from_lines(lines: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Default map summary text per chunk: 'Report <n>:' then one '- <line>' per paper."""
    keys = (keys or []) + ["chunk_id"]
    items = lines.withColumn("_l", F.concat(F.lit("- "), F.col("line")))
    agg = items.groupBy(*keys).agg(ordered_join("pos", "_l", "\n").alias("_body"))
    head = F.concat(F.lit("Report "), (F.col("chunk_id") + 1).cast("string"), F.lit(":\n"))
    return agg.select(*keys, F.concat(head, F.col("_body")).alias("summary"))


def reduce_posts(map_rows: DataFrame, run_key: str = "report_run_id") -> DataFrame:
    """Default reduce: every cited id once, at its first (chunk, position) occurrence.

    Each id's first occurrence is a min over (chunk_id, pos) structs, a hash
    aggregation; the per-run list is then sorted and joined.
    """
    runs = map_rows.select(run_key).distinct()
    cites = map_rows.select(run_key, "chunk_id", F.posexplode(X.citations("text")).alias("pos", "arxiv_id"))
    first = cites.groupBy(run_key, "arxiv_id").agg(F.min(F.struct("chunk_id", "pos")).alias("_f"))
    tagged = first.select(run_key, "arxiv_id", F.col("_f.chunk_id").alias("chunk_id"), F.col("_f.pos").alias("pos"))
    tagged = tagged.withColumn("_tag", F.concat(F.lit("[arXiv:"), F.col("arxiv_id"), F.lit("]")))
    pairs = F.array_sort(F.collect_list(F.struct("chunk_id", "pos", "_tag")))
    per_run = tagged.groupBy(run_key).agg(
        F.array_join(F.transform(pairs, lambda p: p["_tag"]), "\n").alias("_ids"),
        F.count(F.lit(1)).cast("int").alias("n_ids"),
        F.count_distinct("chunk_id").cast("int").alias("n_reports"),
    )
    out = runs.join(per_run, run_key, "left")
    post = F.concat(F.lit(POST_START + "\n"), F.coalesce(F.col("_ids"), F.lit("")), F.lit("\n" + POST_END))
    return out.select(
        run_key,
        post.alias("post"),
        F.coalesce(F.col("n_ids"), F.lit(0)).alias("n_ids"),
        F.coalesce(F.col("n_reports"), F.lit(0)).alias("n_reports"),
    )


def daily_themes(index: DataFrame, top: int = 10) -> DataFrame:
    """Top terms per publication day by tf * ln(N / df).

    tf is a word count per (day, term) with map-side partial aggregation, so a
    term or day that holds a large share of all tokens is combined before the
    shuffle; N is one aggregate value, a scalar subquery computed once.
    """
    tokens = index.select("published_day", F.explode(X.ascii_tokens("text")).alias("term"))
    tf = tokens.groupBy("published_day", "term").agg(F.count(F.lit(1)).alias("tf"))
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    n_days = index.filter(F.col("published_day").isNotNull()).agg(
        F.count_distinct("published_day").alias("n_days")
    )
    scored = tf.join(df, "term").withColumn("n_days", n_days.scalar())
    scored = scored.withColumn("score", F.col("tf") * F.log(F.col("n_days") / F.col("df")))
    w = Window.partitionBy("published_day").orderBy(F.col("score").desc(), "term")
    ranked = scored.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("published_day", F.col("rank").cast("int").alias("rank"), "term", "score")


CompletionModel = Callable[[list[str]], list[str]]


def complete(
    df: DataFrame,
    model_factory: Callable[[], CompletionModel],
    prompt_col: str = "prompt",
    out_col: str = "answer",
) -> DataFrame:
    """Add ``out_col`` and ``complete_error`` by running a caller's text model.

    ``model_factory`` runs once per task (load weights or open a client there);
    the model maps a list of prompts to a list of answers. A failing batch is
    retried row by row, and a failing row keeps a null answer and its error.
    The answers are written at once, so later steps never ask the model again.
    """
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField(out_col, T.StringType()), T.StructField("complete_error", T.StringType())]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in batches:
            prompts = pdf[prompt_col].fillna("").tolist()
            answers: list = [None] * len(prompts)
            errors: list = [None] * len(prompts)
            try:
                answers = list(model(prompts))
            except Exception:
                for i, p in enumerate(prompts):
                    try:
                        answers[i] = list(model([p]))[0]
                    except Exception as err:
                        errors[i] = f"{type(err).__name__}: {err}"
            pdf = pdf.copy()
            pdf[out_col] = answers
            pdf["complete_error"] = errors
            yield pdf

    return write_once(df.mapInPandas(run, schema), "answers")
