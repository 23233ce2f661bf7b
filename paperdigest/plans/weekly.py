"""The weekly job: ingest, one short report for each of seven days, one document per language.

Papers and query are embedded by the same embedder when the job runs, so their
distances can be compared whatever made the stored vectors.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..functions import vectors as V
from ..operators import embedding as EM
from ..operators import render as RD
from ..operators import retrieval as R
from ..operators import translation as TR
from ..operators.contexts import ordered_join
from ..params import DEFAULT_RUN, REPORT_K_DAY, TARGET_LANG, RunParams
from ..session import new_run_dir, write_once
from ..sources import posts as PS
from ..sources.store import VectorIndex
from ..sources.tables import Tables
from .ingest_job import IngestPaths, run_ingest
from .retrieval_plans import QUERY_ID

#: Papers named in a day's report.
PAPERS_PER_DAY = 3


def nearest_by_day(nodes: DataFrame, query: F.Column, k: int = REPORT_K_DAY) -> DataFrame:
    """The ``k`` nodes of each publication day nearest to ``query``."""
    scored = nodes.withColumn("distance", F.round(V.squared_l2_to("vector", query), 6))
    order = Window.partitionBy("published_day").orderBy("distance", "arxiv_id", "chunk_no", "node_id")
    return scored.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def central_papers(top: DataFrame, n: int = PAPERS_PER_DAY) -> DataFrame:
    """The ``n`` papers of each day whose nodes lie nearest to the mean of the day's vectors, ranked by ``place``."""
    means = top.select("published_day", F.posexplode("vector").alias("_i", "_x")).groupBy("published_day", "_i").agg(F.avg("_x").alias("_x"))
    pairs = F.array_sort(F.collect_list(F.struct("_i", "_x")))
    centres = means.groupBy("published_day").agg(F.transform(pairs, lambda p: p["_x"]).alias("_centre"))
    near = top.join(centres, "published_day").withColumn("_to_centre", F.round(V.squared_l2_to("vector", F.col("_centre")), 6))
    best = near.groupBy("published_day", "arxiv_id").agg(F.min(F.struct("_to_centre", "arxiv_id", "chunk_no", "node_id", "metadata.title")).alias("_best"))
    place = F.row_number().over(Window.partitionBy("published_day").orderBy("_best"))
    return best.select("published_day", "arxiv_id", "_best.title", place.alias("place")).filter(F.col("place") <= n)


def day_sections(papers: DataFrame) -> DataFrame:
    """One Markdown section per day: its date and a line for each paper, title and citation."""
    title = X.strip(F.regexp_replace(F.coalesce("title", F.lit("")), f"{X.WS}+", " "))
    lines = papers.withColumn("_line", F.concat(title, F.lit(" [arXiv:"), "arxiv_id", F.lit("]")))
    body = lines.groupBy("published_day").agg(ordered_join("place", "_line", "\n").alias("_body"))
    return body.select("published_day", F.concat(F.lit("## "), F.col("published_day").cast("string"), F.lit("\n\n"), "_body").alias("section"))


def weekly_digest(spark: SparkSession, folder: str, run: RunParams = DEFAULT_RUN, query_id: int = QUERY_ID) -> DataFrame:
    """Ingest the run's window, report on the seven days up to the report day, save and return both documents.

    Days without nodes are left out; without any the result is empty and no file is written.
    """
    t = Tables(spark, folder)
    root = new_run_dir(spark, "weekly")
    paths = IngestPaths(
        feed=t.path("feed_entries"),
        ledger_paths=[t.path("processed_ledger")], ledger_out=f"{root}/ledger",
        index_paths=[t.path("index_nodes")], index_out=f"{root}/index",
        quarantine=f"{root}/quarantine", stats=f"{root}/stats",
    )
    run_ingest(spark, paths, run)

    last = run.report_day
    index = VectorIndex(spark, paths.index_paths, paths.index_out).read().drop("vector")
    week = index.filter(F.col("published_day").between(F.lit(last - dt.timedelta(days=6)), F.lit(last)))
    nodes = EM.embed_hash(week, "text", "vector").filter(F.col("vector").isNotNull())
    asked = EM.embed_hash(t.queries().filter(F.col("query_id") == query_id).select("query_text"), "query_text", "_q")
    top = write_once(nearest_by_day(nodes, R.query_vector(asked)).filter(F.col("distance").isNotNull()), "weekly-top")

    sections = day_sections(central_papers(top))
    english = sections.agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), ordered_join("published_day", "section", "\n\n").alias("document")
    ).filter("n_days > 0").withColumn("lang", F.lit("en"))
    english = write_once(english.select("lang", "n_days", "document"), "weekly-document")
    translated = TR.translate_glossary(english, t.glossary(), key="n_days", text_col="document", strip=False)
    both = write_once(english.unionByName(translated.select("lang", "n_days", F.col("text").alias("document"))), "weekly-documents")

    day = F.lit(run.run_ts.date())
    name = F.when(F.col("lang") == TARGET_LANG, RD.file_name(TARGET_LANG, day)).otherwise(RD.file_name("en", day))
    PS.write_posts(both.select(day.alias("run_date"), "lang", name.alias("file_name"), F.col("document").alias("file_text")), f"{root}/posts").count()
    return both
