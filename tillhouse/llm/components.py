"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import with_group_minimum
from tillhouse.operators.staging import stage


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node of its component as ``root``, given edges from ``a`` to ``b``.

    Nodes with no edge to another node are omitted. The number of iterations is logarithmic in the component size,
    even for a chain. Each iteration is staged in the shared scratch directory, and none collects all of a node's
    edges in a single task.
    """
    edges = stage(_canonicalise_edges(input_edges))
    while not _is_star_forest(edges):
        edges = stage(_small_star(_large_star(edges)))
    return edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("root")
    ).distinct()


def _canonicalise_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a`` > ``b``, and deduplicate."""
    non_loop_edges = edges.where(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).distinct()


def _symmetrise_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.inline(
            F.array(
                F.struct("a", "b"),
                F.struct(F.col("b").alias("a"), F.col("a").alias("b")),
            )
        )
    )


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_minimum(edges, "a", "b", "least", F.col("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    edges_to_larger = _with_min_neighbour(_symmetrise_edges(edges)).where(
        F.col("b") > F.col("a")
    )
    return _canonicalise_edges(
        edges_to_larger.select(F.least("a", "least").alias("a"), "b")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source_node = F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
    return _canonicalise_edges(
        _with_min_neighbour(edges).select(
            source_node.alias("a"), F.col("least").alias("b")
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    neighbour_bounds = (
        _symmetrise_edges(edges)
        .groupBy("a")
        .agg(F.min("b").alias("least"), F.max("b").alias("greatest"))
    )
    return neighbour_bounds.where(
        (F.col("least") < F.col("a")) & (F.col("least") != F.col("greatest"))
    ).isEmpty()
