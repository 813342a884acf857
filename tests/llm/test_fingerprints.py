import math
import re
from collections import Counter
from itertools import combinations, pairwise

import pytest

from tests.llm.support import (
    hamming_distance,
    collect_by_id,
    generate_clustered_fingerprints,
    documents,
    weighted_simhash,
    generate_text,
    is_jvm_only,
    signed,
    without_broadcasts,
    xxh64,
)
from tillhouse.llm.block_tables import find_near_pairs, with_neighbours, table_layout
from tillhouse.llm.simhash import fingerprints
from tillhouse.sources.literal import create_literal_df


def reference_fingerprint(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    bigram_counts = Counter(pairwise(["", *words, ""]) if words else [])
    return signed(
        weighted_simhash(
            [
                (xxh64(*bigram), math.floor(8 * math.sqrt(count)))
                for bigram, count in bigram_counts.items()
            ]
        )
    )


def test_fingerprints_match_reference_on_edge_cases_and_empty_input(
    odd_documents, odd_rows, no_documents
):
    fingerprints_df = fingerprints(odd_documents)
    expected = Counter(
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in set(odd_rows)
    )
    assert (
        Counter((row.doc_id, row.fingerprint) for row in fingerprints_df.collect())
        == expected
    )
    assert is_jvm_only(fingerprints_df)
    assert with_neighbours(fingerprints(no_documents)).collect() == []


def test_hamming_distance_increases_with_text_changes(spark):
    words = generate_text(400, 1).split()
    texts = [
        " ".join([*words[:prefix_len], generate_text(400 - prefix_len, 2)])
        for prefix_len in (400, 398, 300, 0)
    ]
    simhashes = collect_by_id(
        fingerprints(documents(spark, [*texts, texts[0].upper().replace(" ", ",  ")])),
        "fingerprint",
    )
    minor_dist, quarter_dist, full_dist, reformatted_dist = (
        hamming_distance(simhashes[0], simhashes[i]) for i in (1, 2, 3, 4)
    )
    assert reformatted_dist == 0 and minor_dist <= 5 < quarter_dist < 22 < full_dist


@pytest.mark.parametrize("radius, tile_size", [(0, 128), (3, 128), (3, 7), (6, 40)])
def test_block_tables_find_each_near_pair_exactly_once(spark, radius, tile_size):
    values = generate_clustered_fingerprints(radius)
    pairs_df = find_near_pairs(
        create_literal_df(spark, zip(values), "fingerprint long"), radius, tile_size
    )
    expected = [
        (a, b, hamming_distance(a, b))
        for a, b in combinations(values, 2)
        if hamming_distance(a, b) <= radius
    ]
    assert sorted(map(tuple, pairs_df.collect())) == expected
    assert is_jvm_only(pairs_df)


def test_blocking_key_length_increases_with_corpus_size():
    layouts = [table_layout(count, 3) for count in (10**3, 10**6, 10**8, 10**10)]
    assert [len(tables) for tables in layouts] == [4, 10, 20, 56]
    assert min(sum(map(len, blocks)) for blocks in layouts[-1]) == 40


def test_duplicate_fingerprints_count_as_links_without_generating_pairs(spark):
    values = [*[7] * 300, 6, 6, 0, -1, None]
    df = create_literal_df(
        spark,
        [(doc_id, value, "own", "own") for doc_id, value in enumerate(values)],
        ("doc_id long, fingerprint long, row string, links string"),
    )
    with without_broadcasts(spark):
        actual = Counter(
            (row.fingerprint, row.class_id, row.links, row.row)
            for row in with_neighbours(df, 2).collect()
        )
    assert actual == {
        (7, 0, 301, "own"): 300,
        (6, 300, 302, "own"): 2,
        (0, 302, 2, "own"): 1,
        (-1, 303, 0, "own"): 1,
        (None, 304, 0, "own"): 1,
    }
