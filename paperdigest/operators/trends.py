"""Trends in the index: themes of similar papers, and terms that suddenly appear in many more papers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import text as X
from ..functions import vectors as V
from ..session import write_once


def theme_groups(index: DataFrame, themes: int = 20, starts: int = 4, rounds: int = 20, max_fitted: int = 200_000) -> DataFrame:
    """Every node with a complete vector and its ``theme``, a number below ``themes``.

    Themes are k-means groups. Distinct vectors are clustered, weighted by how
    many nodes have them, from several starts, and the cheapest grouping is
    kept. The centres are fitted on about ``max_fitted`` distinct vectors, chosen
    by a hash, so that fitting stays cheap on a large index; then every node
    goes to its nearest centre. Nodes with equal vectors share a theme; when
    there are no more distinct vectors than themes, each has its own.
    """
    complete = V.valid_vector("vector") & ~F.exists("vector", lambda x: x.isNull() | F.isnan(x))
    nodes = index.filter(complete).select("node_id", "arxiv_id", "published_day", "vector")
    distinct = write_once(nodes.groupBy("vector").agg(F.count("*").cast("double").alias("weight")), "theme-vectors")
    n = distinct.count()
    if n <= themes:
        numbered = distinct.select("vector", (F.row_number().over(Window.orderBy("vector")) - 1).alias("theme"))
        return nodes.join(numbered, "vector").select("node_id", "arxiv_id", "published_day", "theme")
    point = array_to_vector(F.col("vector").cast("array<double>")).alias("point")
    chosen = F.pmod(F.xxhash64("vector"), F.lit(n)) < max_fitted
    sample = distinct.filter(chosen).select(point, "weight").repartition(distinct.sparkSession.sparkContext.defaultParallelism).persist()
    fits = [
        KMeans(k=themes, seed=seed, maxIter=rounds, featuresCol="point", weightCol="weight", predictionCol="theme").fit(sample) for seed in range(starts)
    ]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    sample.unpersist()
    return best.transform(nodes.withColumn("point", point)).select("node_id", "arxiv_id", "published_day", "theme")


def theme_days(grouped: DataFrame) -> DataFrame:
    """Number of papers of every theme on every day."""
    return grouped.groupBy("theme", "published_day").agg(F.count_distinct("arxiv_id").alias("papers"))


def term_bursts(index: DataFrame, days: int = 28, min_score: float = 3.0) -> DataFrame:
    """Terms that far more papers of a day hold than the ``days`` calendar days before it let expect.

    Of the papers of those days the term's share is taken, and ``score`` is how
    far the day's papers exceed it, in units of the square root of what was
    expected plus one. Days without papers or without the term count as 0. All
    versions, chunks and copies of a paper count once a day. A day is judged only
    when the index reaches that far back.
    """
    papers = index.select("published_day", X.base_id("arxiv_id").alias("paper"), "text").filter(F.col("published_day").isNotNull())
    terms = papers.select("published_day", "paper", F.explode(F.array_distinct(X.ascii_tokens("text"))).alias("term")).distinct()
    at = F.unix_date("published_day")
    before = Window.orderBy("at").rangeBetween(-days, -1)  # one row per day at most, in all and for each term
    total = papers.select("published_day", "paper").distinct().groupBy("published_day").agg(F.count("*").alias("n")).withColumn("at", at)
    total = total.select("published_day", "n", F.sum("n").over(before).alias("n_before"), (F.col("at") - F.min("at").over(Window.partitionBy())).alias("age"))
    held = terms.groupBy("published_day", "term").agg(F.count("*").alias("papers")).withColumn("at", at)
    held = held.withColumn("p_before", F.coalesce(F.sum("papers").over(Window.partitionBy("term").orderBy("at").rangeBetween(-days, -1)), F.lit(0)))
    judged = held.join(total.filter((F.col("age") >= days) & (F.col("n_before") > 0)), "published_day")
    judged = judged.withColumn("expected", F.col("n") * F.col("p_before") / F.col("n_before"))
    score = F.round((F.col("papers") - F.col("expected")) / F.sqrt(F.col("expected") + 1), 6)
    return judged.select("published_day", "term", "papers", "expected", score.alias("score")).filter(F.col("score") >= min_score)
