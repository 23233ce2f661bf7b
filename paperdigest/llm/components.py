"""Connected components of a link table, for components and link counts of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperdigest.llm.tables import stage


def components(links: DataFrame) -> DataFrame:
    """(``node``, ``component``) for the ends of all links (``a``, ``b``); a component is named by its smallest node.

    Every node takes the smallest label among its neighbours and then its
    label's own label, which halves the distance to go each time. The labels
    are written after each step, so no step is computed twice.
    """
    edges = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stage(edges.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        step = stage(labels.join(near, "node").select("node", F.least("component", "near").alias("component"), F.col("component").alias("before")), "labels")
        further = step.select(F.col("node").alias("component"), F.col("component").alias("further"))
        labels = stage(step.join(further, "component").select("node", F.least("component", "further").alias("component"), "before"), "labels")
        if labels.filter("component < before").isEmpty():
            return labels.select("node", "component")
        labels = labels.drop("before")
