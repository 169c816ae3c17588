"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """For each id in ``edges`` (a, b), the smallest id that it is connected with, itself included.

    Every id takes the smallest label among its neighbours', then the label of that label, until
    nothing changes; each round is written to the shared work folder.  Returns (id, component).
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy(F.col("a").alias("id")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels.select(F.col("id").alias("b"), "component"), "b")
        near = near.groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "id").select("id", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        onward = labels.select(F.col("id").alias("label"), F.col("component").alias("next"))
        moved = staged(lower.join(onward, "label").select("id", "old", F.least("label", "next").alias("component")), "labels")
        if moved.where("component <> old").isEmpty():
            return moved.select("id", "component")
        labels = moved.select("id", "component")


def joined_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """The components (id, component) of ``labels`` after more ``edges`` (a, b), whose ids may be new.

    Only the components that the edges touch are gone through again, each as a single node.
    """
    for end in ("a", "b"):
        known = labels.select(F.col("id").alias(end), F.col("component").alias("label"))
        edges = edges.join(known, end, "left").withColumn(end, F.coalesce("label", end)).drop("label")
    joined = connected_components(edges)
    kept = labels.join(joined.toDF("component", "lowest"), "component", "left").select("id", F.coalesce("lowest", "component").alias("component"))
    return kept.union(joined.join(labels, "id", "left_anti"))
