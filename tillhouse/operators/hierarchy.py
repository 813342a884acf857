"""Transitive closure of a parent-child hierarchy, supporting arbitrary depth and cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.staging import stage


def ancestors(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return (``node_col``, ``ancestor``, ``steps``) for every node-ancestor pair, including self-pairs at 0 steps.

    Traversal stops at a null or missing parent, or before revisiting a node in a cycle.
    Each iteration doubles the search depth, so a tree of depth d takes about log2(d) iterations.
    """
    node_ids = nodes.select(F.col(node_col).alias("ancestor"))
    self_pairs = nodes.select(
        node_col, F.col(node_col).alias("ancestor"), F.lit(0).alias("steps")
    )
    parent_edges = nodes.select(
        node_col, F.col(parent_col).alias("ancestor"), F.lit(1).alias("steps")
    )
    closure = self_pairs.unionByName(
        parent_edges.join(node_ids, "ancestor", "left_semi")
    )
    depth = 1
    while True:
        frontier = closure.where(F.col("steps") == depth).select(
            node_col, F.col("ancestor").alias("via")
        )
        if frontier.isEmpty():
            return closure
        joined = frontier.join(closure.withColumnRenamed(node_col, "via"), "via")
        extended_paths = joined.select(
            node_col, "ancestor", (F.col("steps") + depth).alias("steps")
        )
        closure = stage(
            closure.unionByName(extended_paths)
            .groupBy(node_col, "ancestor")
            .agg(F.min("steps").alias("steps"))
        )
        depth *= 2
