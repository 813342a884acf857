"""A Hamming distance self-join on a binary trie of fingerprints.

The join traverses the trie in node pairs. Each pair tracks the Hamming distance between its two prefixes and is
pruned once that exceeds ``max_distance``. Pairs with many leaves are expanded in Spark as DataFrame rows. Once a
pair is small enough, a single task finishes its traversal on NumPy arrays.

For parallelism from the start, the trie is built for ``max_distance + 1`` bit rotations. By the pigeonhole principle,
a matching pair shares a prefix in at least one rotation, so each traversal can start several levels down, with every
subtrie paired only with itself.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.joins import lookup
from tillhouse.llm.simhash import BITS, distance
from tillhouse.operators.staging import stage

_LEVELS_PER_JOB = 4


def spanning_links(
    fingerprints: DataFrame,
    max_distance: int,
    leaves_per_subtrie: int = 512,
    max_task_leaves: int = 8192,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect ``fingerprint`` values up to ``max_distance`` bits apart.

    ``fingerprints`` must be materialized and deduplicated. Every matching pair is found, but each task returns only a
    spanning forest, so a large cluster of near-duplicates doesn't produce all its pairwise edges. Traversal starts
    where subtries average at most ``leaves_per_subtrie`` leaves, and no task gets a node pair with more than
    ``max_task_leaves``.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the budget must be from 0 to {BITS - 1}")
    rotation_bits = BITS // (max_distance + 1)
    depth = min(
        rotation_bits, max((fingerprints.count() // leaves_per_subtrie).bit_length(), 1)
    )
    rotations = F.array(
        *(
            _rotate_left(F.col("fingerprint"), rotation_bits * i)
            for i in range(max_distance + 1)
        )
    )
    leaves = fingerprints.select(
        "fingerprint", F.posexplode(rotations).alias("trie", "path")
    )
    pairs = _count_leaves_per_node(leaves, depth).select(
        "trie", F.col("node").alias("low"), F.col("node").alias("high"), "leaves"
    )

    edge_dfs = []
    fits_in_task = F.col("leaves") <= max(max_task_leaves, 2)
    while True:
        pairs = stage(pairs.where(F.col("leaves") > 1))
        edge_dfs.append(
            _link_subtries_locally(
                pairs.where(fits_in_task), leaves, depth, max_distance
            )
        )
        oversized_pairs = pairs.where(~fits_in_task)
        if oversized_pairs.isEmpty():
            return reduce(DataFrame.unionByName, edge_dfs)
        leaves = stage(
            _join_leaves(
                _explode_pair_nodes(oversized_pairs).select("trie", "node").distinct(),
                leaves,
                depth,
            )
        )
        levels = min(_LEVELS_PER_JOB, BITS - depth)
        depth += levels
        pairs = _descend(
            oversized_pairs, _count_leaves_per_node(leaves, depth), levels, max_distance
        )


def find_near_leaf_pairs(
    paths: np.ndarray, depth: int, max_distance: int
) -> np.ndarray:
    """Return a 2 x N array with the indices of the pairs of ``paths`` that are within ``max_distance``.

    ``paths`` must be sorted and lie under one or two nodes at ``depth``. Sorted paths form an implicit trie: a node is
    an index range, split into its children at the first path whose next bit is set. Given two nodes, only pairs with
    one leaf in each are considered.
    """
    prefixes = paths >> np.uint64(BITS - depth)
    high_start = int(np.searchsorted(prefixes, prefixes[-1]))
    # Each array column holds one node's [start, end) range.
    low, high = np.array([[0], [high_start or len(paths)]]), np.array(
        [[high_start], [len(paths)]]
    )
    distances = np.bitwise_count(prefixes[:1] ^ prefixes[-1:])
    matches = []
    while True:
        # Two single-leaf nodes can't branch further, so compare their remaining bits in one step.
        is_leaf_pair = (low[1] - low[0] == 1) & (high[1] - high[0] == 1)
        pairs = np.stack([low[0, is_leaf_pair], high[0, is_leaf_pair]])
        matches.append(
            pairs[
                :,
                (pairs[0] != pairs[1])
                & (np.bitwise_count(paths[pairs[0]] ^ paths[pairs[1]]) <= max_distance),
            ]
        )
        if is_leaf_pair.all():
            return np.hstack(matches)

        depth += 1
        cumulative_ones = np.r_[
            0,
            np.cumsum(paths >> np.uint64(BITS - depth) & np.uint64(1), dtype=np.int64),
        ]
        (low_0, low_1), (high_0, high_1) = (
            _children(nodes[:, ~is_leaf_pair], cumulative_ones) for nodes in (low, high)
        )
        low, high = np.hstack([low_0, low_1, low_0, low_1]), np.hstack(
            [high_0, high_1, high_1, high_0]
        )
        distances = np.concatenate(
            [distances[~is_leaf_pair] + bit_diff for bit_diff in (0, 0, 1, 1)]
        )
        is_candidate = (
            (distances <= max_distance)
            & (low[0] < low[1])
            & (high[0] < high[1])
            & (low[0] <= high[0])
        )
        low, high, distances = (
            low[:, is_candidate],
            high[:, is_candidate],
            distances[is_candidate],
        )


def _children(
    nodes: np.ndarray, cumulative_ones: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    start, end = nodes
    split = end - (cumulative_ones[end] - cumulative_ones[start])
    return np.stack([start, split]), np.stack([split, end])


def _component_roots(num_vertices: int, edges: np.ndarray) -> np.ndarray:
    """Return the smallest index in each vertex's connected component."""
    roots = np.arange(num_vertices)
    while (roots[edges[0]] != roots[edges[1]]).any():
        np.minimum.at(roots, roots[edges].max(axis=0), roots[edges].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def _link_subtries_locally(
    pairs: DataFrame, leaves: DataFrame, depth: int, max_distance: int
) -> DataFrame:
    def build_edges(group: pa.Table) -> pa.Table:
        paths = group["path"].to_numpy().view(np.uint64)
        order = np.argsort(paths)
        fingerprints = group["fingerprint"].to_numpy()[order]
        roots = fingerprints[
            _component_roots(
                len(fingerprints),
                find_near_leaf_pairs(paths[order], depth, max_distance),
            )
        ]
        return pa.table(
            {
                "a": fingerprints[fingerprints != roots],
                "b": roots[fingerprints != roots],
            }
        )

    return (
        _join_leaves(_explode_pair_nodes(pairs), leaves, depth)
        .groupBy("trie", "low", "high")
        .applyInArrow(build_edges, "a long, b long")
    )


def _descend(
    pairs: DataFrame, nodes: DataFrame, levels: int, max_distance: int
) -> DataFrame:
    """Expand ``pairs`` to their descendant ``nodes``, ``levels`` down, and prune pairs that exceed ``max_distance``."""
    low = F.col("below_low")
    high = F.col("below_high")
    for side in ("low", "high"):
        ancestor = F.shiftrightunsigned("node", levels)
        descendant = F.struct("node", "leaves")
        pairs = pairs.join(
            nodes.select(
                "trie", ancestor.alias(side), descendant.alias(f"below_{side}")
            ),
            ["trie", side],
        )
    candidates = pairs.where(
        (low["node"] <= high["node"])
        & (distance(low["node"], high["node"]) <= max_distance)
    )
    leaf_count = low["leaves"] + F.when(
        low["node"] != high["node"], high["leaves"]
    ).otherwise(0)
    return candidates.select(
        "trie",
        low["node"].alias("low"),
        high["node"].alias("high"),
        leaf_count.alias("leaves"),
    )


def _count_leaves_per_node(leaves: DataFrame, depth: int) -> DataFrame:
    return leaves.groupBy("trie", _node_prefix(depth)).agg(F.count("*").alias("leaves"))


def _explode_pair_nodes(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "trie",
        "low",
        "high",
        F.explode(F.array_distinct(F.array("low", "high"))).alias("node"),
    )


def _join_leaves(nodes: DataFrame, leaves: DataFrame, depth: int) -> DataFrame:
    return lookup(
        leaves.select("*", _node_prefix(depth)), nodes, ["trie", "node"], F.col("path")
    ).drop("node")


def _node_prefix(depth: int) -> Column:
    return F.shiftrightunsigned("path", BITS - depth).alias("node")


def _rotate_left(fingerprint: Column, bits: int) -> Column:
    return F.shiftleft(fingerprint, bits).bitwiseOR(
        F.shiftrightunsigned(fingerprint, -bits % BITS)
    )
