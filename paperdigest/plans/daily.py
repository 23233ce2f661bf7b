"""Daily jobs: the stage gate record, the single-pass report and the whole daily post.

The daily post runs ingest (window of one day) into a fresh run folder, then
retrieves the report day's top 100 from the index as it stands after the
ingest, summarises chunks of 20 (map), joins the summaries (reduce), takes the
marked post out, translates it and writes both files. Every stage is a Spark
job over the previous stage's DataFrame; the only driver-side decisions are the
stop gates (is a stage empty?), taken on counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import text as X
from ..operators import contexts as CX
from ..operators import embedding as EM
from ..operators import ingest as IN
from ..operators import render as RD
from ..operators import retrieval as R
from ..operators import summarize as SU
from ..operators import translation as TR
from ..operators.feed import ts_literal
from ..params import (
    CHUNK_SIZE,
    CONTEXT_BUDGET_CHARS,
    DAILY_RUN,
    MAP_PROMPT_TEMPLATE,
    MAP_REDUCE_K,
    REDUCE_PROMPT_TEMPLATE,
    REPORT_K_ALL,
    REPORT_K_DAY,
    REPORT_PROMPT_TEMPLATE,
    RunParams,
)
from ..session import new_run_dir
from ..sources import posts as PS
from ..sources.store import VectorIndex
from ..sources.tables import Tables
from .ingest_job import IngestPaths, run_ingest
from .feed_plans import SHORT_ID_SQL, USABLE_SQL, WANTED_SQL
from .report_plans import BODY_SQL
from .retrieval_plans import QUERY_ID, REPORT_DAY

STAGES = ("ingest", "retrieve", "post")


def gate_record(counts: DataFrame) -> DataFrame:
    """(stage_no, stage, rows, status) from one row of stage counts in stage order.

    'ok' while rows > 0, 'stopped' at the first empty stage, 'skipped' with
    null rows after it. The counts row is a single aggregate row, so this is a
    projection, not a shuffle.
    """
    entries = []
    for i, name in enumerate(STAGES):
        earlier_empty = F.lit(False)
        for prev in STAGES[:i]:
            earlier_empty = earlier_empty | (F.col(prev) == 0)
        rows = F.when(~earlier_empty, F.col(name).cast("long"))
        status = F.when(earlier_empty, "skipped").when(F.col(name) > 0, "ok").otherwise("stopped")
        entries.append(F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), rows.alias("rows"), status.alias("status")))
    return counts.select(F.explode(F.array(*entries)).alias("_s")).select("_s.*")


def stage_status(spark: SparkSession, folder: str, run: RunParams = DAILY_RUN, post_date: dt.date | None = None) -> DataFrame:
    """Gate record of one daily run over the landed tables."""
    t = Tables(spark, folder)
    day = run.report_day
    post_date = post_date or run.run_ts.date()
    ingest = IN.new_papers(IN.batch(t.feed(), run), t.ledger(), []).agg(F.count(F.lit(1)).alias("ingest"))
    retrieve = t.index().filter(F.col("published_day") == F.lit(day.isoformat()).cast("date")).agg(
        F.count(F.lit(1)).alias("retrieve")
    )
    post = (
        t.outputs()
        .filter((F.col("stage") == "reduce") & (F.col("run_date") == F.lit(post_date.isoformat()).cast("date")))
        .filter(X.post_body("text") != "")
        .agg(F.count(F.lit(1)).alias("post"))
    )
    counts = spark.range(1).select(ingest.scalar().alias("ingest"), retrieve.scalar().alias("retrieve"),
                                   post.scalar().alias("post"))
    return gate_record(counts)


STAGE_STATUS_SQL = f"""
WITH batch AS (
  SELECT {SHORT_ID_SQL} AS arxiv_id FROM feed_entries
  WHERE {USABLE_SQL} AND {WANTED_SQL}
    AND published BETWEEN TIMESTAMP '2024-05-14 12:00:00' AND TIMESTAMP '2024-05-15 12:00:00'
), c AS (
  SELECT
    (SELECT count(DISTINCT arxiv_id) FROM batch
      WHERE arxiv_id NOT IN (SELECT entry_id FROM processed_ledger WHERE entry_id IS NOT NULL)) AS ingest,
    (SELECT count(*) FROM index_nodes WHERE published_day = DATE '2024-05-14') AS retrieve,
    (SELECT count(*) FROM llm_outputs WHERE stage = 'reduce' AND run_date = DATE '2024-05-15' AND {BODY_SQL} <> '') AS post
), s AS (
  SELECT 1 AS stage_no, 'ingest' AS stage, ingest AS n FROM c
  UNION ALL SELECT 2, 'retrieve', retrieve FROM c
  UNION ALL SELECT 3, 'post', post FROM c
), f AS (
  SELECT *, min(CASE WHEN n = 0 THEN stage_no END) OVER () AS first_zero FROM s
)
SELECT CAST(stage_no AS INTEGER) AS stage_no, stage,
       CAST(CASE WHEN first_zero IS NULL OR stage_no <= first_zero THEN n END AS BIGINT) AS rows,
       CASE WHEN stage_no > first_zero THEN 'skipped' WHEN n > 0 THEN 'ok' ELSE 'stopped' END AS status
FROM f
"""


def _extractive_line() -> F.Column:
    """Default single-pass answer line of a node: its first sentence and citation."""
    first_sentence = F.split(F.coalesce(F.col("text"), F.lit("")), TR.SENTENCE_BREAK, 2).getItem(0)
    pid = F.coalesce(F.col("metadata.arxiv_id"), F.lit("UNKNOWN_ID"))
    return F.concat(F.lit("- "), first_sentence, F.lit(" [arXiv:"), pid, F.lit("]"))


def daily_report(spark: SparkSession, folder: str, query_id: int = QUERY_ID, day: dt.date | None = REPORT_DAY,
                 budget: int = CONTEXT_BUDGET_CHARS, model_factory=None) -> DataFrame:
    """Single-pass report: top 20 nodes of the day (50 without a day), packed, answered.

    One row per context: its number, node count, prompt and answer. The answer
    comes from a caller's model, else from a deterministic extractive default
    built in the same aggregation as the context.
    """
    t = Tables(spark, folder)
    k = REPORT_K_DAY if day is not None else REPORT_K_ALL
    query = R.query_row(t.queries(), query_id)
    top = R.topk_nodes(t.index(), query, k, day=day, extra=["text", "metadata"])
    packed = CX.pack_contexts(top, budget).withColumn("_item", CX.map_item()).withColumn("_line", _extractive_line())
    ctx = packed.groupBy("context_no").agg(
        F.count(F.lit(1)).cast("int").alias("n_nodes"),
        CX.ordered_join("rank", "_item", "\n\n").alias("context"),
        CX.ordered_join("rank", "_line", "\n").alias("answer"),
    )
    qtext = t.queries().filter(F.col("query_id") == query_id).select(X.strip("query_text").alias("_qt"))
    head, _, rest = REPORT_PROMPT_TEMPLATE.partition("{context_str}")
    mid, _, tail = rest.partition("{query_str}")
    prompt = F.concat(F.lit(head), F.col("context"), F.lit(mid), F.col("_qt"), F.lit(tail))
    prompts = ctx.withColumn("_qt", qtext.scalar()).select("context_no", "n_nodes", prompt.alias("prompt"), "answer")
    if model_factory is not None:
        return SU.complete(prompts.drop("answer"), model_factory).select("context_no", "n_nodes", "prompt", "answer")
    return prompts


def nearest_of_day(index: DataFrame, question: DataFrame, day: dt.date, embed_model=None, k: int = MAP_REDUCE_K) -> DataFrame:
    """The ``k`` nodes of ``day`` nearest to the one question, both embedded anew from their texts."""
    nodes = EM.embed_text(index.filter(F.col("published_day") == F.lit(day)).drop("vector"), "text", "vector", embed_model)
    asked = EM.embed_text(question.select("query_text"), "query_text", "_q", embed_model)
    return R.topk_nodes(nodes, asked, k, extra=["text", "metadata", "vector"])


def daily_post(spark: SparkSession, folder: str, run: RunParams = DAILY_RUN, query_id: int = QUERY_ID,
               map_model=None, reduce_model=None, translate_model=None, embed_model=None) -> DataFrame:
    """The whole daily job; returns the saved post files read back (empty when a gate stops it).

    The day's nodes and the question are embedded by the same model when the job
    runs, so their distances mean something whatever made the stored vectors.
    """
    t = Tables(spark, folder)
    root = new_run_dir(spark, "daily")
    paths = IngestPaths(
        feed=t.path("feed_entries"),
        ledger_paths=[t.path("processed_ledger")],
        index_paths=[t.path("index_nodes")],
        ledger_out=f"{root}/ledger",
        index_out=f"{root}/index",
        quarantine=f"{root}/quarantine",
        stats=f"{root}/stats",
    )
    empty = spark.createDataFrame(
        [], T.StructType([T.StructField("run_date", T.DateType()), T.StructField("lang", T.StringType()),
                          T.StructField("file_name", T.StringType()), T.StructField("content", T.StringType())])
    )
    result = run_ingest(spark, paths, run, embed_model)
    if result.counts.get("papers", 0) == 0:
        return empty

    index = VectorIndex(spark, paths.index_paths, paths.index_out).read()
    top = nearest_of_day(index, t.queries().filter(F.col("query_id") == query_id), run.report_day, embed_model)
    chunks = CX.assign_chunks(top, CHUNK_SIZE).checkpoint()
    if chunks.isEmpty():
        return empty

    run_date = run.run_ts.date()
    if map_model is None:
        maps = SU.summaries_from_lines(SU.representatives(chunks)).withColumnRenamed("summary", "text")
    else:
        prompts = CX.map_contexts(chunks).select(
            "chunk_id", CX.fill_template(MAP_PROMPT_TEMPLATE, F.col("context")).alias("prompt"))
        maps = SU.complete(prompts, map_model).select("chunk_id", F.col("answer").alias("text"))
    maps = maps.withColumn("report_run_id", F.lit(1).cast("long"))

    if reduce_model is None:
        raw = SU.reduce_posts(maps).select("report_run_id", F.col("post").alias("text"))
    else:
        ctx = CX.reduce_contexts(maps.withColumn("run_date", F.lit(run_date.isoformat()).cast("date")))
        prompts = ctx.select("report_run_id", CX.fill_template(REDUCE_PROMPT_TEMPLATE, F.col("context")).alias("prompt"))
        raw = SU.complete(prompts, reduce_model).select("report_run_id", F.col("answer").alias("text"))

    answers = raw.select(
        F.col("report_run_id").alias("output_id"),
        F.col("report_run_id"),
        F.lit(run_date.isoformat()).cast("date").alias("run_date"),
        F.lit("reduce").alias("stage"),
        F.lit(None).cast("int").alias("chunk_id"),
        F.lit("default").alias("model"),
        ts_literal(run.run_ts).alias("created_at"),
        "text",
    ).checkpoint()
    if answers.filter(X.post_body("text") != "").isEmpty():
        return empty
    if translate_model is not None:
        rendered = _render_with_model(answers, translate_model)
    else:
        rendered = RD.render_posts(answers, t.glossary())
    posts_root = f"{root}/posts"
    PS.write_posts(rendered, posts_root).count()
    return PS.read_posts(spark, posts_root)


def _render_with_model(answers: DataFrame, translate_model) -> DataFrame:
    """Render with a translation model; a post whose translation failed gets no translated file."""
    posts = RD.latest_post_per_day(answers).filter(F.col("body") != "")
    tr = TR.translate_with_model(posts, translate_model, key="output_id", text_col="body")
    both = posts.join(tr.select("output_id", F.col("text").alias("_tr"), "ok"), "output_id")
    en = both.select("run_date", F.lit("en").alias("lang"), RD.file_name("en", F.col("run_date")).alias("file_name"),
                     RD.render_file("en", F.col("body"), F.col("run_date")).alias("file_text"))
    trs = both.filter("ok").select("run_date", F.lit("tr").alias("lang"), RD.file_name("tr", F.col("run_date")).alias("file_name"),
                                   RD.render_file("tr", F.col("_tr"), F.col("run_date")).alias("file_text"))
    return en.unionByName(trs)
