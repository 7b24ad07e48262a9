"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node.

    ``links`` has two columns of one orderable type, the two ends of a link;
    direction, repeats and self-links don't matter.  Returns ``node`` and
    ``component`` for every node with a link to another node.

    Each round every node takes the smallest label among its neighbours and
    then the label of its label, so a chain of n nodes needs about log n
    rounds.  Labels are checkpointed each round to keep plans short and to
    survive lost executors.  Nothing is collected; a node with very many links
    is spread by partial aggregation and by splitting skewed joins.
    """
    a, b = links.columns
    ends = links.where(F.col(a) != F.col(b)).select(F.col(a).alias("node"), F.col(b).alias("other"))
    ends = ends.unionAll(ends.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = ends.groupBy("node").agg(F.min("other").alias("label"))
    labels = labels.select("node", F.least("node", "label").alias("label")).checkpoint()
    while True:
        heard = (
            ends.join(labels.select(F.col("node").alias("other"), "label"), "other")
            .groupBy("node")
            .agg(F.min("label").alias("heard"))
        )
        lower = labels.join(heard, "node").select(
            "node", F.col("label").alias("before"), F.least("label", "heard").alias("label")
        )
        roots = labels.select(F.col("node").alias("label"), F.col("label").alias("root"))
        after = (
            lower.join(roots, "label")
            .select("node", "before", F.least("label", "root").alias("label"))
            .checkpoint()
        )
        labels = after.select("node", "label")
        if after.where(F.col("label") != F.col("before")).isEmpty():
            return labels.select("node", F.col("label").alias("component"))
