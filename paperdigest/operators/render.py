"""Rendering posts: dated files per language and weekly documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import text as X
from ..params import DISCLAIMERS, FILE_PREFIXES, FOOTER_LABELS, TARGET_LANG
from .contexts import ordered_join
from .translation import translate_glossary


def latest_post_per_day(outputs: DataFrame) -> DataFrame:
    """Per run_date the reduce answer with the latest created_at, then highest output_id."""
    best = F.max(F.struct("created_at", "output_id", "text")).alias("_b")
    rows = outputs.filter(F.col("stage") == "reduce").groupBy("run_date").agg(best)
    return rows.select(
        "run_date", F.col("_b.output_id").alias("output_id"), X.post_body(F.col("_b.text")).alias("body")
    )


def render_file(lang: str, content: F.Column, run_date: F.Column) -> F.Column:
    day = F.date_format(run_date, "yyyy-MM-dd")
    footer = F.concat(F.lit(f"*{FOOTER_LABELS[lang]}: "), day, F.lit("*"))
    return F.concat(F.lit(DISCLAIMERS[lang]), content, F.lit("\n\n---\n\n"), footer)


def file_name(lang: str, run_date: F.Column) -> F.Column:
    return F.format_string(f"{FILE_PREFIXES[lang]}_post_%s.md", F.date_format(run_date, "yyyy-MM-dd"))


def render_posts(outputs: DataFrame, glossary: DataFrame, lang: str = TARGET_LANG) -> DataFrame:
    """(run_date, lang, file_name, file_text): English and translated post of each day.

    Both languages come from one row per day (no join between them): the
    translated text is computed next to the body and the two files are an
    explode of a two-element array.
    """
    posts = latest_post_per_day(outputs).filter(F.col("body").isNotNull() & (F.col("body") != ""))
    translated = translate_glossary(posts, glossary, lang, key="output_id", text_col="body")
    both = posts.join(translated.select("output_id", F.col("text").alias("_tr")), "output_id")
    files = F.array(
        F.struct(F.lit("en").alias("lang"), file_name("en", F.col("run_date")).alias("file_name"),
                 render_file("en", F.col("body"), F.col("run_date")).alias("file_text")),
        F.struct(F.lit(lang).alias("lang"), file_name(lang, F.col("run_date")).alias("file_name"),
                 render_file(lang, F.col("_tr"), F.col("run_date")).alias("file_text")),
    )
    return both.select("run_date", F.explode(files).alias("_f")).select("run_date", "_f.*")


def weekly_documents(outputs: DataFrame) -> DataFrame:
    """Per week (Monday start) the non-empty daily posts in day order as one document."""
    days = latest_post_per_day(outputs).filter(F.col("body").isNotNull() & (F.col("body") != ""))
    days = days.withColumn("week_start", F.to_date(F.date_trunc("week", F.col("run_date").cast("timestamp_ntz"))))
    section = F.concat(F.lit("## "), F.date_format("run_date", "yyyy-MM-dd"), F.lit("\n\n"), F.col("body"))
    days = days.withColumn("_s", section)
    return days.groupBy("week_start").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"),
        ordered_join("run_date", "_s", "\n\n").alias("document"),
    )
