import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from matchmill.llm.queries import run_simhash_groups
from matchmill.llm.simhash import (
    find_near_duplicate_pairs,
    drop_simhash_duplicates,
    cluster_fingerprints,
    simhash_groups,
)
from matchmill.llm.vantage_tree import (
    LEAF_SIZE,
    VantageTree,
    find_pairs_within_distance,
)
from tests.compare import simulate_cluster
from tests.llm.corpus import (
    sort_rows,
    documents,
    edited,
    make_dataframe,
    generate_text,
    sample,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def simhash(text, shingle_words=3):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + shingle_words])
        for i in range(max(len(words) - shingle_words + 1, bool(words)))
    ]
    bits = [f"{xxhash.xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def brute_force_cluster_ids(rows, max_distance=2):
    """Map each fingerprint in ``(doc_id, fingerprint)`` rows to the minimum doc ID in its connected component."""
    unvisited, cluster_ids = {fingerprint for _, fingerprint in rows}, {}
    while unvisited:
        component = [unvisited.pop()]
        for fingerprint in component:
            neighbors = {
                candidate
                for candidate in unvisited
                if distance(fingerprint, candidate) <= max_distance
            }
            unvisited -= neighbors
            component += neighbors
        members = set(component)
        doc_ids = [
            doc_id
            for doc_id, fingerprint in rows
            if fingerprint in members and doc_id is not None
        ]
        cluster_ids |= dict.fromkeys(component, min(doc_ids, default=None))
    return cluster_ids


def generate_clustered_fingerprints(
    seed, num_clusters, samples_per_cluster, max_bit_flips
):
    """Generate distinct fingerprints by flipping up to ``max_bit_flips`` bits of random cluster centres."""
    rng, fingerprints = random.Random(seed), set()
    for centre in [rng.getrandbits(64) for _ in range(num_clusters)]:
        for _ in range(samples_per_cluster):
            fingerprints.add(
                centre
                ^ sum(
                    1 << bit
                    for bit in rng.sample(range(64), rng.randint(0, max_bit_flips))
                )
            )
    return [to_signed_int64(fingerprint) for fingerprint in fingerprints]


@settings(deadline=None, max_examples=150)
@given(st.integers(0, 10**6), st.integers(0, 12), st.integers(0, 6), st.floats(0, 1))
def test_vantage_tree_finds_each_pair_within_distance_once(
    seed, num_clusters, max_distance, indexed_fraction
):
    fingerprints = generate_clustered_fingerprints(seed, num_clusters, 15, 4)
    indexed = fingerprints[: int(len(fingerprints) * indexed_fraction)]
    batches = find_pairs_within_distance(
        np.array(indexed, np.int64),
        np.array(fingerprints[len(indexed) :], np.int64),
        max_distance,
    )
    expected = [
        pair
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance and pair[0] in indexed
    ]
    assert sorted(sorted(pair) for batch in batches for pair in zip(*batch)) == sorted(
        map(sorted, expected)
    )


def test_triangle_bounds_prune_nearly_all_leaves():
    fingerprints = np.array(generate_clustered_fingerprints(1, 50_000, 1, 0))
    tree = VantageTree.grown(fingerprints, LEAF_SIZE)
    leaf_visits = sum(len(query) for query, _ in tree.visits(fingerprints[:1_000], 2))
    assert np.bincount(tree.homes(fingerprints)).max() <= LEAF_SIZE
    assert leaf_visits / 1_000 < 0.01 * (tree.inner == 0).sum()


@pytest.mark.parametrize(
    ("max_distance", "shard_size"), [(0, 100), (2, 5), (2, 100), (3, 10**6)]
)
def test_pairs_across_shard_boundaries_are_found_once(spark, max_distance, shard_size):
    fingerprints = sorted(
        {*generate_clustered_fingerprints(2, 150, 10, 3), 0, 1, -1, -(2**63), 2**63 - 1}
    )
    df = make_dataframe(
        spark,
        [(value,) for value in [*fingerprints, *fingerprints[:50], None]],
        fingerprint=pa.int64(),
    )
    expected = [
        (*pair, distance(*pair))
        for pair in combinations(fingerprints, 2)
        if distance(*pair) <= max_distance
    ]
    assert sort_rows(
        find_near_duplicate_pairs(df, max_distance, shard_size).collect()
    ) == sort_rows(expected)


def test_clustering_handles_dense_clusters_long_chains_and_skew(spark):
    hypercube = [0x5A5A << 40 | n for n in range(1_024)]
    chain = [to_signed_int64(2**64 - 2**n) for n in range(0, 50, 2)]
    rows = list(
        enumerate(
            [
                *hypercube,
                *chain,
                *generate_clustered_fingerprints(3, 20, 40, 3),
                *[chain[9]] * 1_000,
            ]
        )
    )
    with simulate_cluster(spark):
        clusters_df = cluster_fingerprints(
            make_dataframe(spark, rows, doc_id=pa.int64(), fingerprint=pa.int64()),
            shard_size=150,
        )
        assert sort_rows(clusters_df.collect()) == sort_rows(
            brute_force_cluster_ids(rows).items()
        )


@pytest.mark.parametrize(("max_distance", "shingle_words"), [(2, 3), (5, 1)])
def test_groups_match_brute_force_on_edge_cases(spark, max_distance, shingle_words):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one two",
        "ONE\x0b two\r\n",
        "a b c d",
        "É é\xa0x \x1c",
        "a b c " * 9,
    ]
    texts += [
        generate_text(1, 200_000),
        *(edited(generate_text(n % 5, 900), n, n % 4) for n in range(40)),
    ]
    rows = [
        *enumerate(texts),
        (4, texts[4]),
        (4, texts[20]),
        (None, texts[12]),
        (None, "no id in this group"),
    ]
    fingerprints = {
        text: to_signed_int64(simhash(text, shingle_words)) for _, text in rows
    }
    cluster_ids = brute_force_cluster_ids(
        [(doc_id, fingerprints[text]) for doc_id, text in rows], max_distance
    )
    actual = (
        simhash_groups(documents(spark, rows), max_distance, shingle_words)
        .drop("text_hash")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (
            n,
            fingerprints[t],
            cluster_ids[fingerprints[t]],
            n == cluster_ids[fingerprints[t]],
        )
        for n, t in rows
    )
    assert len(set(cluster_ids.values())) < len(cluster_ids) - 5


def test_groups_accept_empty_input_and_reject_negative_distance(spark):
    assert simhash_groups(documents(spark, [])).collect() == []
    with pytest.raises(ValueError):
        simhash_groups(documents(spark, []), max_distance=-1)


def test_query_on_sample_documents(spark, medium_dir):
    rows = [(doc_id, simhash(text)) for doc_id, text in sample(medium_dir)]
    cluster_ids = brute_force_cluster_ids(rows)
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_ids[fingerprint])
        for doc_id, fingerprint in rows
    ]
    assert sort_rows(run_simhash_groups(spark, medium_dir).collect()) == sort_rows(
        expected
    )


def test_deduplication_keeps_lowest_id_per_group_and_preserves_columns(spark):
    long_text = " ".join(f"word{n}" for n in range(20_000))
    texts = [
        long_text,
        f"{long_text} more",
        long_text.upper(),
        "short and alone",
        None,
        "",
        " \n",
    ]
    rows = [
        *enumerate(texts),
        (3, texts[3]),
        (3, "another text of that id"),
        (None, long_text),
        (None, "without an id"),
    ]
    cluster_ids = brute_force_cluster_ids(
        [(doc_id, simhash(text)) for doc_id, text in rows]
    )
    expected = {
        (doc_id, text, "k", "f")
        for doc_id, text in rows
        if cluster_ids[simhash(text)] == doc_id
    }
    docs_df = spark.createDataFrame(
        [(*row, "k", "f") for row in rows], ["doc_id", "text", "kept", "text_hash"]
    )
    deduplicated_df = drop_simhash_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns and len(expected) == 5
    assert sorted(map(tuple, deduplicated_df.collect()), key=repr) == sorted(
        expected, key=repr
    )
    assert drop_simhash_duplicates(docs_df.limit(0)).isEmpty()
