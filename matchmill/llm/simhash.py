"""Near-duplicate clustering with SimHash (Charikar 2002), using exact search in vantage-point trees.

Fingerprints are deduplicated into points, so any number of copies is searched only once. The top of the tree is built
from a sample, and its leaves are shards. Each point is indexed in its home shard and sent as a query to other shards
whose boundary is within the search radius; for any two shards, queries only go from the earlier to the later. Each
shard builds the rest of the tree over its local points and searches it with both local and query points. The sample
only affects shard balance, never which pairs are found.

At a distance of 2, about 38% of the points are near any given boundary, so doubling the points multiplies the queries
per point by 1.38. At 100,000 shards each point is replicated about 200 times, roughly the size of a page of text.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.llm.arrays import (
    WHITESPACE,
    sizes_to_offsets,
    mixed,
    ragged_indices,
    split_words,
    to_byte_buffer,
)
from matchmill.llm.frames import (
    select_kept_documents,
    select_keyed_texts,
    map_texts,
    stage,
)
from matchmill.llm.vantage_tree import VantageTree, find_pairs_within_distance
from matchmill.operators.components import EDGES_PER_CHUNK, connected_components
from matchmill.operators.joins import skew_join
from matchmill.operators.kernels import coalesce_batches, local_components

HASH_SEED = 42
SHARD_SIZE = 2**18
# Maximum sample size for building the top of the tree. Enough for 30 billion fingerprints at the default shard size.
MAX_SAMPLE = 2**22
_SAMPLES_PER_SHARD = 32
_FINGERPRINT_BITS = 64
_EDGE_SCHEMA = "node long, neighbour long"


class _ShardPlan(NamedTuple):
    """The top of the tree and the number of ``slices`` each shard's queries are split into, one task per slice."""

    tree: VantageTree
    reach: int
    slices: np.ndarray | None = None

    def later_visits(
        self, points: np.ndarray, home_shards: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield points paired with each shard after their home shard that may contain a neighbour."""
        for point_idx, shard_ids in self.tree.visits(points, self.reach):
            is_later = shard_ids > home_shards[point_idx]
            yield points[point_idx[is_later]], shard_ids[is_later]

    def deal(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replicate each point to all slices of its home shard, and route it to one slice of each shard it queries."""
        names = ["shard", "slice", "fingerprint", "resides"]
        for batch in batches:
            points = batch["fingerprint"].to_numpy()
            home_shards = self.tree.homes(points)
            point_idx, home_slices = ragged_indices(self.slices[home_shards])
            yield pa.record_batch(
                [
                    home_shards[point_idx],
                    home_slices,
                    points[point_idx],
                    np.ones(len(point_idx), bool),
                ],
                names,
            )
            for query_points, shard_ids in self.later_visits(points, home_shards):
                query_slices = (
                    mixed(query_points.view(np.uint64)).view(np.int64)
                    % self.slices[shard_ids]
                )
                yield pa.record_batch(
                    [
                        shard_ids,
                        query_slices,
                        query_points,
                        np.zeros(len(shard_ids), bool),
                    ],
                    names,
                )


def simhash_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id, text_hash, fingerprint`` for each input row, without a shuffle. Fingerprints are 64-bit longs.

    Text is split on whitespace and A-Z is lowercased. Each shingle, including duplicates, is joined with spaces and
    hashed with XXH64; a text with fewer than ``shingle_words`` words is a single shingle. A bit is set if it is set in
    more than half of the hashes, so ties give 0, as does text that is null or has no words. Long texts are not truncated.
    """
    validate_positive_ints(shingle_words=shingle_words)
    return map_texts(
        select_keyed_texts(docs),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``one, other, distance`` once per pair of distinct ``fingerprint`` values within ``max_distance`` bits.

    Nulls and duplicates are ignored.
    """
    points = stage(
        fingerprints.select(F.col("fingerprint").cast("long")).dropna().distinct()
    )
    node = F.col("node")
    neighbour = F.col("neighbour")
    return _search_shards(points, max_distance, shard_size, iter).select(
        F.least(node, neighbour).alias("one"),
        F.greatest(node, neighbour).alias("other"),
        F.bit_count(node.bitwiseXOR(neighbour)).alias("distance"),
    )


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = SHARD_SIZE
) -> DataFrame:
    """Return ``fingerprint, component_id`` for each distinct fingerprint in the ``doc_id, fingerprint`` input.

    A dense cluster has up to 2,080 edges per point. To avoid shuffling them, each task emits only a spanning forest
    that connects the same points.
    """
    points = stage(
        fingerprints.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("first"))
    )
    labels = connected_components(
        _search_shards(points, max_distance, shard_size, _build_spanning_forests)
    )
    labelled = stage(
        points.join(
            labels.toDF("fingerprint", "label"), "fingerprint", "left"
        ).withColumn("label", F.coalesce("label", "fingerprint"))
    )
    component_ids = labelled.groupBy("label").agg(F.min("first").alias("component_id"))
    return skew_join(labelled, component_ids, "label").select(
        "fingerprint", "component_id"
    )


def simhash_groups(
    docs: DataFrame,
    max_distance: int = 2,
    shingle_words: int = 3,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id, text_hash, fingerprint, component_id, kept`` for each input row.

    Documents are connected if the Hamming distance between their `simhash_fingerprints` is at most ``max_distance``; no
    such pair is missed. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    Texts that are null or have no words get fingerprint 0, which is matched like any other. Each row is fingerprinted
    from its own text, so duplicate rows get identical results. A row with a null id is kept only if every id in its
    group is null. Other columns are ignored, regardless of name. Empty input produces empty output.
    """
    fingerprints = stage(simhash_fingerprints(docs, shingle_words))
    grouped = skew_join(
        fingerprints,
        cluster_fingerprints(fingerprints, max_distance, shard_size),
        "fingerprint",
    )
    return grouped.withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))


def drop_simhash_duplicates(
    docs: DataFrame, max_distance: int = 2, shingle_words: int = 3
) -> DataFrame:
    """Keep one document per `simhash_groups` group, preserving all columns regardless of name.

    Texts that are null or have no words form one group, and rows with the same id and text are deduplicated. Only
    texts that may be dropped are shuffled.
    """
    return select_kept_documents(
        docs, simhash_groups(docs, max_distance, shingle_words)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> dict:
    words = split_words(texts, WHITESPACE)
    word_bytes, word_offsets = to_byte_buffer(words.values)
    # Append a space to every word so that each shingle is a contiguous slice.
    joined_words = np.insert(word_bytes, word_offsets[1:], ord(" ")).tobytes()
    word_starts = word_offsets + np.arange(len(word_offsets))
    word_counts = np.diff(words.bounds)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = (word_counts - shingle_widths + 1) * (word_counts > 0)
    text_idx, shingle_idx = ragged_indices(shingle_counts)
    first_word_idx = words.bounds[text_idx] + shingle_idx
    slices = map(
        slice,
        memoryview(word_starts[first_word_idx]),
        memoryview(word_starts[first_word_idx + shingle_widths[text_idx]] - 1),
    )
    hashes = np.fromiter(
        map(
            xxhash.xxh64_intdigest,
            map(joined_words.__getitem__, slices),
            repeat(HASH_SEED),
        ),
        np.uint64,
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    nonempty_idx = np.flatnonzero(shingle_counts)
    starts = sizes_to_offsets(shingle_counts)[nonempty_idx]
    majority_thresholds = shingle_counts[nonempty_idx] // 2
    for bit in np.arange(_FINGERPRINT_BITS, dtype=np.uint64):
        fingerprints[
            nonempty_idx[
                np.add.reduceat(hashes >> bit & 1, starts) > majority_thresholds
            ]
        ] |= (1 << bit)
    return {"fingerprint": fingerprints.view(np.int64)}


def _plan_shards(points: DataFrame, max_distance: int, shard_size: int) -> _ShardPlan:
    """Plan at least one shard per core, with up to about ``shard_size`` points per shard and queries per slice."""
    num_points = max(points.count(), 1)
    target_shards = max(
        math.ceil(num_points / shard_size),
        points.sparkSession.sparkContext.defaultParallelism,
    )
    sample_size = min(target_shards * _SAMPLES_PER_SHARD, MAX_SAMPLE, num_points)
    sample = (
        points.filter(
            F.pmod(F.xxhash64("fingerprint"), F.lit(num_points)) < sample_size
        )
        .toArrow()["fingerprint"]
        .to_numpy()
    )
    plan = _ShardPlan(
        VantageTree.grown(sample, min(_SAMPLES_PER_SHARD, shard_size)), max_distance
    )
    estimated_queries = np.zeros(len(plan.tree.inner))
    for _, shard_ids in plan.later_visits(sample, plan.tree.homes(sample)):
        np.add.at(estimated_queries, shard_ids, num_points / sample_size)
    return plan._replace(slices=(estimated_queries // shard_size).astype(np.int64) + 1)


def _search_shards(
    points: DataFrame,
    max_distance: int,
    shard_size: int,
    postprocess: Callable[[Iterator], Iterator],
) -> DataFrame:
    """Find the edges between distinct ``fingerprint`` values and apply ``postprocess`` to them within each task."""
    validate_positive_ints(shard_size=shard_size)
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"max_distance must be between 0 and {_FINGERPRINT_BITS - 1}")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard_slice = pa.Table.from_batches(batches)
        fingerprints = shard_slice["fingerprint"].to_numpy()
        is_local = shard_slice["resides"].to_numpy()
        pairs = find_pairs_within_distance(
            fingerprints[is_local],
            fingerprints[~is_local],
            max_distance,
            among_residents=shard_slice["slice"][0].as_py() == 0,
        )
        return postprocess(
            pa.record_batch(list(endpoints), ["node", "neighbour"])
            for endpoints in pairs
        )

    points = points.select("fingerprint")
    route_to_shards = _plan_shards(points, max_distance, shard_size).deal
    routed_points = points.mapInArrow(
        route_to_shards, "shard long, slice long, fingerprint long, resides boolean"
    )
    return routed_points.groupBy("shard", "slice").applyInArrow(
        find_edges, _EDGE_SCHEMA
    )


def _build_spanning_forests(
    links: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in coalesce_batches(links, EDGES_PER_CHUNK):
        edges_with_priority = pa.record_batch(
            chunk.columns * 2,
            ["node", "neighbour", "node_priority", "neighbour_priority"],
        )
        node, root = (
            column.to_numpy()
            for column in local_components(edges_with_priority).columns
        )
        yield pa.record_batch(
            {"node": node[node != root], "neighbour": root[node != root]}
        )
