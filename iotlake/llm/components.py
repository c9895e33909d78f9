"""Connected components of a link table, as a distributed job."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from iotlake.llm.common import few, stored


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); the root is the smallest node reachable.

    Each step takes the smallest label among the neighbours and then the label of
    that label, so a chain of n nodes needs about log n steps.  Few labels go to the
    links, so a step has one shuffle; else both sides of every join are stored tables,
    and Spark can split a node with very many links.
    """
    both = links.select(F.col("a").alias("node"), F.col("b").alias("other"))
    edges = stored(both.union(both.select("other", "node")), "links")
    labels = stored(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "labels")
    while True:
        known = few(labels)
        near = (edges.join(known.select(F.col("node").alias("other"), "root"), "other").select("node", "root")
                .union(labels).groupBy("node").agg(F.min("root").alias("near")))
        far = known.select(F.col("node").alias("near"), F.col("root").alias("far"))
        jumped = stored(near.join(far, "near").join(known, "node").select(
            "node", F.col("far").alias("root"), (F.col("far") != F.col("root")).alias("moved")), "labels")
        labels = jumped.drop("moved")
        if jumped.where("moved").isEmpty():
            return labels
