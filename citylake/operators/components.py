"""Connected components of an undirected graph held as DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citylake.session import stored


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has one column ``node``; ``edges`` has ``src`` and ``dst`` of
    the same (orderable) type. Each round takes the smallest label among a
    node and its neighbours, then jumps every label to its own label (pointer
    jumping), which halves path lengths, so rounds grow with the logarithm of
    the component diameter, and they go on until no label changes. Labels are stored every round to keep the
    lineage short. Returns ``node, component``.
    """
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = nodes.select("node", F.col("node").alias("component")).checkpoint(eager=True)
    while True:
        via = both.join(labels.withColumnRenamed("node", "dst"), "dst").groupBy(F.col("src").alias("node")).agg(
            F.min("component").alias("_nb"))
        step = labels.join(via, "node", "left").select(
            "node", F.least("component", F.coalesce("_nb", F.col("component"))).alias("component"))
        jumped = step.alias("a").join(step.alias("b"), F.col("a.component") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.least(F.col("a.component"), F.coalesce(F.col("b.component"), F.col("a.component"))).alias("component"))
        jumped = stored(jumped, "labels")
        changed = jumped.join(labels.withColumnRenamed("component", "_old"), "node").where(
            F.col("component") != F.col("_old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels
