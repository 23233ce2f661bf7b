"""The model-written report job over landed answers, from a run's map summaries to its post in two languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import text as X
from ..operators import translation as TR
from ..operators.contexts import ordered_join
from ..params import FILE_PREFIXES, REDUCE_REPORT_SEPARATOR, TARGET_LANG
from ..session import new_run_dir, write_once
from ..sources import posts as PS
from ..sources.tables import Tables
from .report_plans import CITE_RE, MAP_SUMMARIES_MODEL_SQL, MARKER_RE, WS_RE, map_summaries_model


def landed_posts(summaries: DataFrame, answers: DataFrame) -> DataFrame:
    """Per report run its raw answer and the post in it; both null where the model has not answered.

    The summaries of a run are one prompt, known by its digest. Runs with equal
    summaries share the answer; of several the latest counts.
    """
    context = summaries.groupBy("report_run_id").agg(ordered_join("chunk_id", "summary", REDUCE_REPORT_SEPARATOR).alias("context"))
    prompts = context.select("report_run_id", F.sha2("context", 256).alias("context_sha256"))
    latest = answers.filter(F.col("answer").isNotNull()).groupBy("context_sha256").agg(F.max(F.struct("answered_at", "answer_id", "answer")).alias("_last"))
    raw = prompts.join(latest, "context_sha256", "left").select("report_run_id", F.col("_last.answer").alias("raw"))
    return raw.withColumn("post", X.post_body("raw"))


def report_posts_model(spark: SparkSession, folder: str) -> DataFrame:
    """Post, translation and citations of every stored report run that got a post.

    The posts are written as one file per run and language. Runs without a post
    are listed in the run folder with the step that failed: ``map``, ``reduce``
    or ``empty post``.
    """
    t, root = Tables(spark, folder), new_run_dir(spark, "model-posts")
    posts = write_once(landed_posts(map_summaries_model(spark, folder), t.post_answers()), "landed-posts")
    days = t.report_nodes().join(t.index().select("node_id", "published_day"), "node_id", "left").groupBy("report_run_id").agg(
        F.date_add(F.max("published_day"), 1).alias("run_date")
    )
    failed = F.when(F.col("_reached").isNull(), "map").when(F.col("raw").isNull(), "reduce").otherwise("empty post")
    without = days.join(posts.withColumn("_reached", F.lit(True)), "report_run_id", "left").filter("post IS NULL OR post = ''")
    without.select("report_run_id", failed.alias("failed_step")).write.parquet(f"{root}/without-post")

    done = posts.filter("post <> ''")
    translated = TR.translate_glossary(done, t.glossary(), key="report_run_id", text_col="post").select("report_run_id", F.col("text").alias("post_tr"))
    tags = F.array_sort(F.transform(F.array_distinct(X.citations("raw")), lambda i: F.concat(F.lit("[arXiv:"), i, F.lit("]"))))
    done = write_once(done.join(translated, "report_run_id").select("report_run_id", "post", "post_tr", tags.alias("citations")), "model-posts")

    texts = F.explode(F.create_map(F.lit("en"), "post", F.lit(TARGET_LANG), "post_tr")).alias("lang", "file_text")
    prefix = F.create_map(*(F.lit(x) for pair in FILE_PREFIXES.items() for x in pair))
    files = done.join(days, "report_run_id").select("report_run_id", "run_date", texts)
    name = F.concat(prefix[F.col("lang")], F.lit("_run_"), F.col("report_run_id").cast("string"), F.lit(".md"))
    PS.write_posts(files.withColumn("file_name", name), f"{root}/posts").count()
    return done


REPORT_POSTS_MODEL_SQL = rf"""
WITH c AS (
  SELECT report_run_id, sha256(string_agg(summary, chr(10) || chr(10) || '========' || chr(10) || chr(10) ORDER BY chunk_id)) AS context_sha256
  FROM ({MAP_SUMMARIES_MODEL_SQL}) GROUP BY report_run_id
), a AS (
  SELECT context_sha256, answer AS raw FROM post_answers WHERE answer IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY context_sha256 ORDER BY answered_at DESC, answer_id DESC) = 1
), p AS (
  SELECT report_run_id, raw, regexp_replace(CASE WHEN regexp_matches(raw, '{MARKER_RE}') THEN regexp_extract(raw, '{MARKER_RE}', 1) ELSE raw END,
                                            '\A{WS_RE}+|{WS_RE}+\z', '', 'g') AS post
  FROM c JOIN a USING (context_sha256)
), terms AS (
  SELECT DISTINCT term, translation FROM glossary_terms WHERE lang = 'tr'
), lines AS (
  SELECT report_run_id, i, regexp_replace(line, '\A{WS_RE}+|{WS_RE}+\z', '', 'g') AS line
  FROM p, unnest(string_split(post, chr(10))) WITH ORDINALITY AS s(line, i)
), words AS (
  SELECT report_run_id, i, j, coalesce(translation, word) AS word
  FROM lines, unnest(string_split(line, ' ')) WITH ORDINALITY AS s(word, j) LEFT JOIN terms ON term = word
), translated AS (
  SELECT report_run_id, string_agg(line, chr(10) ORDER BY i) AS post_tr
  FROM (SELECT report_run_id, i, string_agg(word, ' ' ORDER BY j) AS line FROM words GROUP BY report_run_id, i) GROUP BY report_run_id
)
SELECT report_run_id, post, post_tr,
       list_sort(list_transform(list_distinct(regexp_extract_all(raw, '{CITE_RE}', 1)), lambda x: '[arXiv:' || x || ']')) AS citations
FROM p JOIN translated USING (report_run_id) WHERE post <> ''
"""


def phrase_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored model text translated by set phrases and words, layout kept."""
    t = Tables(spark, folder)
    return TR.translate_phrases(t.outputs(), t.phrases(), t.glossary())
