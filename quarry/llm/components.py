"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (``src``, ``dst``).

    Each step takes the smallest label among a node's neighbours, then the
    label of that label, so long chains shrink quickly. Labels stay in tables;
    only the number of changed labels is looked at between steps. Joined tables
    are read from storage, which lets Spark split the neighbours of a hot node.
    Edges with a null end are ignored.
    """
    both = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL AND src <> dst")
    links = staged(both.union(both.select("dst", "src")).distinct(), "graph_links")
    labels = staged(links.groupBy(F.col("src").alias("node"))
                    .agg(F.least(F.min("dst"), F.col("src")).alias("component")), "graph_labels")
    while True:
        near = (links.join(labels, links["dst"] == labels["node"])
                .groupBy(F.col("src").alias("node")).agg(F.min("component").alias("near")))
        hooked = staged(labels.join(near, "node").select(
            "node", F.least("component", "near").alias("component"), F.col("component").alias("before")), "graph_hooks")
        roots = hooked.select(F.col("node").alias("root"), F.col("component").alias("root_component"))
        jumped = staged(hooked.join(roots, hooked["component"] == roots["root"]).select(
            "node", F.least("component", "root_component").alias("component"), "before"), "graph_labels")
        labels = jumped.select("node", "component")
        if jumped.where("component <> before").isEmpty():
            return labels
