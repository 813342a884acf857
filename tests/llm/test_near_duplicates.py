import random
import re
import string
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests.llm.support import (
    hamming_distance,
    collect_by_id,
    generate_clustered_fingerprints,
    documents,
    reference_connected_components,
    weighted_simhash,
    signed,
    without_broadcasts,
    xxh64,
)
from tillhouse.llm.components import connected_components
from tillhouse.llm.corpus import read_table
from tillhouse.llm.near_duplicates import (
    duplicate_groups,
    deduplicate,
    shingle_fingerprints,
)
from tillhouse.llm.queries import near_duplicate_groups
from tillhouse.llm.trie_join import find_near_leaf_pairs, spanning_links
from tillhouse.sources.literal import create_literal_df


def reference_fingerprint(text):
    lowercased = (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    return weighted_simhash(
        [(xxh64(" ".join(words[start : start + 3])), 1) for start in shingle_starts]
    )


def test_fingerprints_match_reference_implementation(spark):
    texts = [
        None,
        " \n",
        "One",
        "one\tTWO",
        "a b c d",
        "a b c a b c a b",
        "É é\N{NO-BREAK SPACE}x\x0by\x00z 😀",
    ]
    expected = {
        doc_id: signed(reference_fingerprint(text)) for doc_id, text in enumerate(texts)
    }
    assert (
        collect_by_id(shingle_fingerprints(documents(spark, texts)), "fingerprint")
        == expected
    )


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_subtrie_traversal_finds_each_near_pair_once(budget):
    paths = sorted(
        {
            fingerprint % (1 << 63)
            for fingerprint in generate_clustered_fingerprints(budget)
        }
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(paths)), 2)
        if hamming_distance(paths[a], paths[b]) <= budget
    ]
    assert (
        sorted(
            map(
                tuple,
                find_near_leaf_pairs(np.array(paths, np.uint64), 1, budget).T.tolist(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("budget, task_leaves", [(3, 8192), (2, 90)])
def test_spanning_links_match_brute_force_components_regardless_of_trie_partitioning(
    spark, budget, task_leaves
):
    fingerprints = generate_clustered_fingerprints(budget)
    edges = spanning_links(
        create_literal_df(spark, zip(fingerprints), "fingerprint long"),
        budget,
        4,
        task_leaves,
    ).collect()
    near_pairs = [
        pair
        for pair in combinations(fingerprints, 2)
        if hamming_distance(*pair) <= budget
    ]
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(fingerprints, near_pairs)


def test_connected_components_handles_chains_stars_and_self_loops(spark):
    rng = random.Random(5)
    chain = rng.sample(range(-100, 100), 200)
    edges = [
        *pairwise(chain),
        *((5000, leaf) for leaf in range(1000, 1400)),
        (7000, 7000),
        (7001, None),
    ]
    edges += [
        (8000 + rng.randrange(60), 8100 + rng.randrange(60)) for _ in range(70)
    ] * 2
    valid_edges = [(src, dst) for src, dst in edges if dst not in (src, None)]
    actual = connected_components(
        create_literal_df(spark, edges, "a long, b long")
    ).collect()
    expected = reference_connected_components(
        {node for edge in valid_edges for node in edge}, valid_edges
    )
    assert sorted(map(tuple, actual)) == sorted(expected.items())


def test_duplicate_groups_match_brute_force_on_sample_data(spark, samples):
    data_dir = samples("sf0.001")
    texts = collect_by_id(read_table(spark, data_dir, "documents"), "text")
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    near_pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in sorted(
            reference_connected_components(fingerprints, near_pairs).items()
        )
    ]
    assert (
        near_pairs
        and sorted(map(tuple, near_duplicate_groups(spark, data_dir).collect()))
        == expected
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_documents, no_documents):
    expected_id_counts = {1: 1, 4: 1, 5: 1, 7: 2, None: 2, -(2**63): 1, 2**63 - 1: 1}
    with without_broadcasts(spark):
        assert Counter(
            row.component_id for row in duplicate_groups(odd_documents).collect()
        ) == expected_id_counts | {1: 3, 5: 2}
        deduped_df = deduplicate(odd_documents)
        assert (
            deduped_df.dtypes == odd_documents.dtypes
            and Counter(row.doc_id for row in deduped_df.collect())
            == expected_id_counts
        )
    assert deduplicate(no_documents).collect() == []
