"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depotlens.llm.arrow_text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: node, component.  links: a, b, in any direction.

    Each round, a node takes the smallest label among its neighbours' and then that label's own label, so that paths halve.
    Labels are aggregated before they move, and a node with very many links only makes a join that Spark can split."""
    edges = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct())
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = stored(edges.join(labels, edges["b"] == labels["node"]).groupBy(F.col("a").alias("near")).agg(F.min("component").alias("best")))
        nearer = stored(labels.join(near, F.col("node") == F.col("near")).select("node", F.least("component", "best").alias("component")))
        jump = nearer.select(F.col("node").alias("by"), F.col("component").alias("further"))
        after = stored(nearer.join(jump, nearer["component"] == jump["by"]).select("node", F.least("component", "further").alias("component")))
        moved = after.join(labels.withColumnRenamed("component", "old"), "node").filter("component <> old")
        labels = after
        if moved.isEmpty():
            return labels
