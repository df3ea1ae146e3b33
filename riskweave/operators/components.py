"""Connected components of a large set of links, without gathering any of it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.session import checkpointed


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``links``; the component is its smallest node.

    Every node points to its smallest neighbour, pointers are followed to their
    end, and links are redrawn between the ends until none is left.  Each of
    these passes removes at least half of the nodes that still have links.
    """
    ends = lambda df, x, y: df.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).where("a < b").distinct()
    edges = checkpointed(ends(links, F.col(a), F.col(b)))
    labels = None
    while not edges.isEmpty():
        both = edges.select(F.col("a").alias("node"), F.col("b").alias("other")).union(edges.select("b", "a"))
        up = checkpointed(both.groupBy("node").agg(F.min("other").alias("m"))
                          .select("node", F.least("node", "m").alias("top")))
        while True:
            higher = up.select(F.col("node").alias("top"), F.col("top").alias("next"))
            moved = checkpointed(up.join(higher, "top").select("node", F.col("next").alias("top"),
                                                               (F.col("next") < F.col("top")).alias("moved")))
            up = moved.select("node", "top")
            if moved.where("moved").isEmpty():
                break
        if labels is None:
            labels = up.withColumnRenamed("top", "component")
        else:
            step = up.select(F.col("node").alias("component"), "top")
            labels = checkpointed(labels.join(step, "component", "left")
                                  .select("node", F.coalesce("top", "component").alias("component")))
        new_a, new_b = (up.select(F.col("node").alias(c), F.col("top").alias(f"top_{c}")) for c in "ab")
        edges = checkpointed(ends(edges.join(new_a, "a").join(new_b, "b"), F.col("top_a"), F.col("top_b")))
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
