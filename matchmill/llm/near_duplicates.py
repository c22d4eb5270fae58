"""Near-duplicate detection using MinHash LSH with tensored banding (Andoni and Indyk 2006; Christiani 2019).

Each document gets a small set of half keys, each built from three minhashes. Every pair of half keys is the key of one
LSH table, so 16 half keys (48 minhashes) fill 120 tables that would otherwise need 720 minhashes. Two documents that
share an LSH key are a candidate pair, and are linked if their full shingle sets meet the similarity threshold.

The algorithm covers every candidate pair without enumerating the pairs in each bucket:

1. Documents with identical shingle sets are deduplicated into one node.
2. Each node is verified against the most frequent hub among its buckets. This connects near-duplicate groups of any
   size with one comparison per member.
3. Buckets that still contain multiple labels go through prefix filtering. Candidates can only be linked if they also
   share one of their rarest shingles, which prunes documents that merely have a passage in common.
4. The remaining clusters are close to the threshold. They are verified in tiles of bounded size, skipping pairs that
   are already connected.
"""

from fractions import Fraction
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.llm.arrays import (
    WHITESPACE,
    sizes_to_offsets,
    distinct,
    to_list_array,
    mixed,
    ragged_indices,
    hash_shingles,
    split_words,
    hash_words,
)
from matchmill.llm.frames import (
    join_document_results,
    select_kept_documents,
    select_keyed_texts,
    map_texts,
    stage,
    stage_with_row_ids,
)
from matchmill.operators.components import connected_components
from matchmill.operators.joins import skew_join

MINHASHES_PER_HALF = 3
MISS_RATE = 1e-5
SLICE_SHINGLES = 1_000_000
# Per-document overhead, in shingles, which bounds the number of short documents in a slice.
_SHINGLES_PER_ROW = 500


class _SimilarityConfig(NamedTuple):
    """Jaccard similarity settings. Two sets are similar if ``out_of * intersection >= at_least * union``."""

    at_least: int
    out_of: int
    shingle_words: int
    halves: int

    def holds(self, overlap, size_sum):
        """Check the similarity threshold using integer arithmetic. Accepts scalars, arrays or Columns."""
        return overlap * self.out_of >= (size_sum - overlap) * self.at_least


def min_half_key_count(threshold: float, miss_rate: float) -> int:
    """Return the fewest half keys that keep the false negative rate at ``threshold`` within ``miss_rate``."""
    p_match = threshold**MINHASHES_PER_HALF
    return next(
        n
        for n in count(2)
        if (1 - p_match) ** (n - 1) * (1 - p_match + n * p_match) <= miss_rate
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = MISS_RATE,
    slice_shingles: int = SLICE_SHINGLES,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, n_shingles, component_id, kept, text_hash`` for each input row.

    Texts are split on whitespace, with A-Z lowercased. Each document is represented by its distinct shingles as 64-bit
    hashes; a text shorter than ``shingle_words`` is a single shingle. Documents are linked if their Jaccard similarity
    is at least ``threshold``. ``component_id`` is the minimum id in the connected component, and that document is
    marked ``kept``. There are no false positives. A pair exactly at the threshold is missed with probability
    ``miss_rate``, and more similar pairs far less often.

    Null texts and texts without words are never linked, and long texts are not truncated. Each row is evaluated on its
    own text, so duplicate rows get identical results. A row with a null id is kept only if all ids in its group are
    null. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    validate_positive_ints(shingle_words=shingle_words, slice_shingles=slice_shingles)
    if not (0 < threshold <= 1 and 0 < miss_rate < 1):
        raise ValueError("threshold must be in (0, 1] and miss_rate in (0, 1)")
    ratio = Fraction(threshold).limit_denominator(10**6)
    rule = _SimilarityConfig(
        ratio.numerator,
        ratio.denominator,
        shingle_words,
        min_half_key_count(threshold, miss_rate),
    )

    texts = select_keyed_texts(docs)
    sketch_schema = "n_shingles long, digest binary, halves array<long>"
    sketches = stage_with_row_ids(
        map_texts(texts, partial(_compute_minhash_sketches, rule), sketch_schema)
    )
    representative = F.min(
        F.struct(F.col("row").alias("node"), "doc_id", "text_hash", "halves")
    )
    nodes = stage(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("digest")
        .agg(representative.alias("example"), F.min("doc_id").alias("first_id"))
        .select("digest", "first_id", "example.*")
    )
    candidates = stage(_with_shared_half_keys(nodes))
    shingle_sets = stage(
        _recompute_shingle_sets(
            nodes.join(candidates, "node", "left_semi"), texts, rule
        )
    )
    hub_edges = stage(_link_to_bucket_hubs(candidates, shingle_sets, rule))
    unresolved = stage(
        shingle_sets.join(_find_mixed_bucket_nodes(candidates, hub_edges), "node")
    )
    tiles = _split_into_tiles(
        stage(_build_candidate_clusters(unresolved, rule)), slice_shingles
    ).join(unresolved, "node")
    tile_edges = tiles.groupBy("home", "tile").applyInArrow(
        lambda tile: _find_verified_edges(rule, tile), "node long, neighbour long"
    )

    labels = connected_components(
        hub_edges.toDF("node", "neighbour").unionByName(tile_edges)
    )
    labelled_nodes = stage(
        nodes.join(labels, "node", "left").select(
            "digest", "first_id", F.coalesce("label", "node").alias("label")
        )
    )
    min_ids = labelled_nodes.groupBy("label").agg(F.min("first_id").alias("smallest"))
    components_by_digest = skew_join(labelled_nodes, min_ids, "label").select(
        "digest", "smallest"
    )
    component_id = F.coalesce("smallest", "doc_id")
    return skew_join(sketches, components_by_digest, "digest", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        "text_hash",
    )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = 0.8, shingle_words: int = 5
) -> DataFrame:
    """Keep one document per `find_near_duplicate_groups` group, with all columns. Identical rows are deduplicated."""
    return select_kept_documents(
        docs, find_near_duplicate_groups(docs, threshold, shingle_words)
    )


def _build_shingle_sets(rule: _SimilarityConfig, texts: pa.Array) -> list[np.ndarray]:
    words = split_words(texts, WHITESPACE)
    word_counts = np.diff(words.bounds)
    widths = np.minimum(word_counts, rule.shingle_words)
    shingle_counts = (word_counts - widths + 1) * (word_counts > 0)
    text_indices, offsets = ragged_indices(shingle_counts)
    shingles = hash_shingles(
        hash_words(words), words.bounds[text_indices] + offsets, widths[text_indices]
    )
    return [
        distinct(shingles[start:end])
        for start, end in pairwise(sizes_to_offsets(shingle_counts))
    ]


def _compute_minhash_sketches(rule: _SimilarityConfig, texts: pa.Array) -> dict:
    sets = _build_shingle_sets(rule, texts)
    sizes = np.array([len(shingles) for shingles in sets])
    shingles = np.concatenate(sets).view(np.uint64)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    half_keys = np.zeros((len(sets), rule.halves), np.uint64)
    for key_index in range(rule.halves):
        key = np.uint64(key_index)
        for hash_index in range(MINHASHES_PER_HALF):
            permutation = np.uint64(
                xxhash.xxh3_64_intdigest(f"{key_index}/{hash_index}".encode()) | 1
            )
            key = mixed(key ^ np.minimum.reduceat(shingles * permutation, starts))
        half_keys[sizes > 0, key_index] = key
    return {
        "n_shingles": sizes,
        "digest": [xxhash.xxh3_128_digest(shingles.tobytes()) for shingles in sets],
        "halves": to_list_array(
            np.arange(len(sets) + 1) * rule.halves, half_keys.ravel().view(np.int64)
        ),
    }


def _recompute_shingle_sets(
    nodes: DataFrame, texts: DataFrame, rule: _SimilarityConfig
) -> DataFrame:
    """Return ``node, halves, shingles``. Shingle sets are larger than their texts, so they are recomputed on demand."""

    def shingle_batch(batch: pa.Array) -> dict:
        sets = _build_shingle_sets(rule, batch)
        return {
            "shingles": to_list_array(
                sizes_to_offsets([len(shingles) for shingles in sets]),
                np.concatenate(sets),
            )
        }

    node_texts = join_document_results(
        texts.drop("text_hash"),
        nodes.select("doc_id", "text_hash", "node", "halves"),
        "inner",
    )
    return map_texts(
        node_texts.select("node", "halves", "text").dropDuplicates(["node"]),
        shingle_batch,
        "shingles array<long>",
    )


def _with_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Return ``node, shared, centrality`` for nodes with at least two shared half keys. Only these can collide."""
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_keys = (
        half_keys.groupBy("half")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    tiebreaker = F.xxhash64("node") / 2.0**64
    return (
        skew_join(half_keys, shared_keys, "half")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list("half")).alias("shared"),
            (F.sum("holders") + tiebreaker).alias("centrality"),
        )
        .filter(F.size("shared") > 1)
    )


def _explode_lsh_keys(candidates: DataFrame, passthrough_col: str) -> DataFrame:
    """Return ``node, <passthrough_col>, key`` with one LSH key for each pair of a node's shared half keys."""
    remaining_keys = F.slice("shared", F.col("at") + 2, F.size("shared"))
    return (
        candidates.select(
            "node",
            passthrough_col,
            "shared",
            F.posexplode("shared").alias("at", "first"),
        )
        .select(
            "node", passthrough_col, "first", F.explode(remaining_keys).alias("second")
        )
        .select("node", passthrough_col, F.xxhash64("first", "second").alias("key"))
    )


def _link_to_bucket_hubs(
    candidates: DataFrame, shingle_sets: DataFrame, rule: _SimilarityConfig
) -> DataFrame:
    """Return at most one verified ``node, hub`` edge per node. A bucket's hub has its most frequent half keys."""
    bucket_entries = _explode_lsh_keys(candidates, "centrality")
    hubs = bucket_entries.groupBy("key").agg(
        F.max_by("node", "centrality").alias("hub")
    )
    best_hubs = (
        skew_join(bucket_entries.drop("centrality"), hubs, "key")
        .filter(F.col("node") != F.col("hub"))
        .groupBy("node", "hub")
        .count()
        .groupBy("node")
        .agg(F.max_by("hub", "count").alias("hub"))
    )
    shingles = shingle_sets.select("node", "shingles")
    pairs = skew_join(
        best_hubs.join(shingles, "node"), shingles.toDF("hub", "hub_shingles"), "hub"
    )
    overlap = F.size(F.array_intersect("shingles", "hub_shingles")).cast("long")
    return pairs.filter(
        rule.holds(overlap, F.size("shingles") + F.size("hub_shingles"))
    ).select("node", "hub")


def _has_multiple_labels() -> Column:
    return (F.min("label") < F.max("label")).alias("divided")


def _find_mixed_bucket_nodes(candidates: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Return ``node, label`` for nodes in buckets with multiple labels. Nodes sharing a label are already connected."""
    labelled_nodes = candidates.join(hub_edges, "node", "left").withColumn(
        "label", F.coalesce("hub", "node")
    )
    bucket_entries = _explode_lsh_keys(labelled_nodes, "label")
    mixed_buckets = (
        bucket_entries.groupBy("key").agg(_has_multiple_labels()).filter("divided")
    )
    return (
        skew_join(bucket_entries, mixed_buckets, "key")
        .select("node", "label")
        .distinct()
    )


def _build_candidate_clusters(
    unresolved: DataFrame, rule: _SimilarityConfig
) -> DataFrame:
    """Cluster candidates by prefix filtering, returning ``home, node, size, settled``.

    Any two similar nodes with different labels share a cluster. Their overlap consists of shingles that occur under
    multiple labels and covers at least the threshold fraction of either set, so its rarest shingle is in the prefix of
    both when those shingles are sorted by frequency. Each prefix shingle selects one of its nodes as the cluster id,
    ``home``. Nodes with that node's label are already connected to each other and are marked ``settled``.

    A positional filter excludes a node if its shingle count from that position onward (``room``) is too low to meet
    the threshold even against the smallest set with that prefix shingle.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = unresolved.select(
        "node", "label", size, F.explode("shingles").alias("shingle")
    )
    cross_label_shingles = (
        shingles.groupBy("shingle")
        .agg(F.count("*").alias("holders"), _has_multiple_labels())
        .filter("divided")
    )
    min_overlap = F.expr(
        f"(size * {rule.at_least} + {rule.out_of - 1}) div {rule.out_of}"
    )
    prefixes = stage(
        skew_join(shingles, cross_label_shingles, "shingle")
        .groupBy("node", "label", "size")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle")))[
                "shingle"
            ].alias("by_rarity")
        )
        .withColumn("spare", (F.size("by_rarity") - min_overlap + 1).cast("int"))
        .filter(F.col("spare") > 0)
        .select(
            "*",
            F.posexplode(F.slice("by_rarity", 1, F.col("spare"))).alias(
                "at", "shingle"
            ),
        )
        .select(
            "node",
            "label",
            "size",
            "spare",
            "shingle",
            (F.col("spare") + min_overlap - 1 - F.col("at")).alias("room"),
        )
    )
    representative = F.max(F.struct("spare", "node", "label")).alias("host")
    shingle_clusters = prefixes.groupBy("shingle").agg(
        representative, F.min("size").alias("smallest"), _has_multiple_labels()
    )
    is_resolved = F.col("label") == F.col("host.label")
    return (
        skew_join(prefixes, shingle_clusters.filter("divided"), "shingle")
        .filter(rule.holds(F.col("room"), F.col("size") + F.col("smallest")))
        .select(
            F.col("host.node").alias("home"),
            "node",
            "size",
            is_resolved.alias("settled"),
        )
        .distinct()
    )


def _split_into_tiles(clusters: DataFrame, slice_shingles: int) -> DataFrame:
    """Return ``home, tile, node``. A tile pairs two slices of a cluster, at least one of which is not ``settled``."""

    def count_slices(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("size") + _SHINGLES_PER_ROW).otherwise(0))
            / slice_shingles
        )

    is_resolved = F.col("settled")
    n_unresolved = F.col("loose")
    n_resolved = F.col("firm")
    node_hash = F.xxhash64("node")
    slice_counts = clusters.groupBy("home").agg(
        count_slices(~is_resolved).alias("loose"),
        count_slices(is_resolved).alias("firm"),
    )
    slice_id = F.when(
        is_resolved, n_unresolved + F.pmod(node_hash, n_resolved)
    ).otherwise(F.pmod(node_hash, n_unresolved))
    paired_slice_ids = F.sequence(
        F.lit(0),
        F.when(is_resolved, n_unresolved).otherwise(n_unresolved + n_resolved) - 1,
    )
    tile_id = F.least("own", "other") * (n_unresolved + n_resolved) + F.greatest(
        "own", "other"
    )
    return (
        skew_join(clusters, slice_counts.filter(n_unresolved > 0), "home")
        .select("*", slice_id.alias("own"), F.explode(paired_slice_ids).alias("other"))
        .select("home", tile_id.alias("tile"), "node")
    )


def _build_parity_bitmaps(
    shingles: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's number of exclusive shingles, and a bitmap in which each of its shared shingles flips one bit.

    The symmetric difference of two sets is at least their exclusive counts plus the Hamming distance of their bitmaps.
    """
    codes = pa.array(shingles).dictionary_encode().indices.to_numpy()
    set_indices = np.repeat(np.arange(len(sizes)), sizes)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    words_per_bitmap = min(is_shared.sum(), 4 * int(sizes.mean())) // 64 + 1
    bits = np.cumsum(is_shared)[codes[shared_mask]] % (64 * words_per_bitmap)
    bitmaps = np.zeros(len(sizes) * words_per_bitmap, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        set_indices[shared_mask] * words_per_bitmap + bits // 64,
        (1 << bits % 64).view(np.uint64),
    )
    return np.bincount(
        set_indices[~shared_mask], minlength=len(sizes)
    ), bitmaps.reshape(-1, words_per_bitmap)


def _find_verified_edges(rule: _SimilarityConfig, tile: pa.Table) -> pa.Table:
    """Return verified edges that form a spanning forest over a tile's labels: at most n - 1 edges for n labels."""
    shingle_lists = tile["shingles"].combine_chunks()
    shingles = shingle_lists.flatten().to_numpy()
    sizes = shingle_lists.value_lengths().to_numpy().astype(np.int64)
    sets = np.split(shingles, sizes_to_offsets(sizes)[1:-1])
    half_keys = (
        tile["halves"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    )
    n_exclusive, bitmaps = _build_parity_bitmaps(shingles, sizes)
    components = np.unique(tile["label"].to_numpy(), return_inverse=True)[1]

    unvisited, edges = np.ones(len(tile), bool), []
    for i in np.flatnonzero(components != np.bincount(components).argmax()):
        unvisited[i] = False
        candidates = np.flatnonzero(unvisited & (components != components[i]))
        candidates = candidates[(half_keys[candidates] == half_keys[i]).sum(axis=1) > 1]
        size_sums = sizes[i] + sizes[candidates]
        hamming = np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(
            axis=1, dtype=np.int64
        )
        candidates = candidates[
            rule.holds(
                (size_sums - n_exclusive[i] - n_exclusive[candidates] - hamming) // 2,
                size_sums,
            )
        ]
        while len(candidates):
            j, candidates = candidates[0], candidates[1:]
            overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if rule.holds(overlap, sizes[i] + sizes[j]):
                edges.append((i, j))
                components[components == components[j]] = components[i]
                candidates = candidates[components[candidates] != components[i]]
    endpoints = tile["node"].to_numpy()[np.array(edges, np.int64).reshape(-1, 2)]
    return pa.table({"node": endpoints[:, 0], "neighbour": endpoints[:, 1]})
