"""Helpers for building and checking small test corpora. All text is synthetic."""

import random
from contextlib import contextmanager

import xxhash

from tillhouse.llm.joins import BROADCAST_ROWS_KEY
from tillhouse.sources.literal import create_literal_df

DOCUMENT_COLUMNS = "doc_id long, text string, lang string, source string"

# Column names that collide with those used by the operators.
CONFLICTING_COLUMNS = (
    "score",
    "size",
    "row",
    "key",
    "digest",
    "fingerprint",
    "count",
    "plan",
    "shard",
    "deleted",
    "license",
    "words",
    "lang_pred",
    "quality",
    "a.dotted name",
)

_SYLLABLES = {
    "aa": ("ka", "lo", "mi", "ran", "tes", "un"),
    "bb": ("sch", "ö", "ber", "ung", "eit", "pf"),
    "cc": ("да", "не", "ро", "сти", "во", "ль"),
}


def generate_text(num_words, seed, lang="aa"):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(num_words)
    )


def documents(spark, rows, partitions=3):
    """Create a DataFrame from texts (assigned ids from 0) or tuples of the leading `DOCUMENT_COLUMNS` fields."""
    tuples = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    padded_rows = [(*row, *(None, None, "aa", "web")[len(row) :]) for row in tuples]
    return create_literal_df(spark, padded_rows, DOCUMENT_COLUMNS).coalesce(partitions)


def collect_by_id(df, column):
    return dict(df.select("doc_id", column).collect())


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def is_jvm_only(df):
    return not any(
        node in get_executed_plan(df)
        for node in ("Python", "Arrow", "Pandas", "ExistingRDD")
    )


def xxh64(*parts):
    """Compute Spark's xxhash64 of strings and longs as an unsigned integer."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(
            part.encode() if isinstance(part, str) else part.to_bytes(8, "little"),
            state,
        )
    return state


def weighted_simhash(weighted_hashes):
    """Compute an unsigned SimHash fingerprint from (hash, weight) pairs."""
    total = sum(weight for _, weight in weighted_hashes)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(weight for value, weight in weighted_hashes if value >> bit & 1)
        > total
    )


def signed(value):
    return value - (value >> 63 << 64)


def hamming_distance(left, right):
    return ((left ^ right) % (1 << 64)).bit_count()


def generate_clustered_fingerprints(seed, num_clusters=12, cluster_size=25):
    """Generate distinct signed fingerprints in tight clusters, including one oversized cluster and the int64 bounds."""
    rng = random.Random(seed)
    values = {0, 1 << 63, (1 << 63) - 1, (1 << 64) - 1}
    for cluster in range(num_clusters):
        centre, variable_bits = rng.getrandbits(64), rng.sample(range(64), 14)
        for _ in range(cluster_size * (8 if cluster == 0 else 1)):
            values.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(variable_bits, rng.randint(0, 5)))
            )
    return sorted(map(signed, values))


def reference_connected_components(nodes, edges):
    """Compute connected components with a simple union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in nodes}


@contextmanager
def without_broadcasts(spark):
    """Temporarily disable broadcast joins so that every join uses its large-table strategy."""
    config_keys = (BROADCAST_ROWS_KEY, "spark.sql.autoBroadcastJoinThreshold")
    for key in config_keys:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key in config_keys:
            spark.conf.unset(key)
