"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flyby.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``.

    ``component`` is the smallest node reachable.  Each round gives a node the
    smallest label among its neighbours and then the label of that label, so
    the distance a label travels about doubles per round.  Rounds go on until
    no label changes; every round is written to the shared folder.  Minimums
    are aggregated before they are shuffled, so a node with very many
    neighbours sends few rows.  An empty table of edges gives no rows; loops
    and repeated edges change nothing.
    """
    edges = stored(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node"))
                    .agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (edges.join(labels, edges.b == labels.node)
                .groupBy("a").agg(F.min("component").alias("near")))
        nearest = (labels.join(near, labels.node == near.a)
                   .select("node", F.col("component").alias("old"),
                           F.least("component", "near").alias("label")))
        onward = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = stored(nearest.join(onward, "label")
                       .select("node", "old", F.least("label", "next").alias("component")), "labels")
        labels = moved.select("node", "component")
        if moved.where(F.col("old") != F.col("component")).isEmpty():
            return labels
