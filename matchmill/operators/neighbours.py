"""Approximate nearest neighbour search by cosine similarity, tuned automatically to a target recall.

Rows are sorted into several random orderings that tend to place similar profiles close together, as in an LSH forest
(Bawa et al. 2005). Each ordering is split into equal-sized blocks, and rows are compared only within a block. Blocks
are assigned by position rather than hash value to avoid skew: a profile shared by a third of all rows spans many blocks.

The recall of a single ordering drops as the row count grows, so a sample is first compared with all rows to choose
search parameters that reach the target. Only that search is run. Each extra ordering shuffles another copy of the
rows, whereas larger blocks add no shuffle cost. The number of orderings is therefore doubled once, then the block
size, and the orderings again only if the largest blocks are not enough. Once that would need as many orderings as
there are blocks, the search falls back to an exact comparison of all block pairs.
"""

import math

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.operators.joins import skew_join
from matchmill.operators.kernels import (
    count_block_doublings,
    top_k_cosines,
    nearest_in_block,
)
from matchmill.operators.ranking import top_per_group
from matchmill.operators.unions import union_by_name
from matchmill.sources.scratch import staged

# Sampled recall is only an estimate, so it must be well above the overall target of 0.9.
SAMPLED_ROWS, MIN_SAMPLED_RECALL = 512, 0.95
# Limit the block size because a task holds a whole block in memory as one matrix.
MAX_BLOCK_DOUBLINGS = 7


def nearest_neighbours(
    profiles: DataFrame, count: int, orderings: int = 4, block_size: int = 256
) -> DataFrame:
    """Return ``id, rank, neighbour, similarity`` for each row's ``count`` nearest neighbours, or all if there are fewer.

    ``profiles`` has a unique ``id`` and a ``profile``, a list of ``feature`` and positive integer ``weight``.
    Similarities are exact. The search starts with ``orderings`` orderings and blocks of ``block_size`` rows, and
    increases both until `MIN_SAMPLED_RECALL` is reached.
    """
    validate_positive_ints(count=count, orderings=orderings, block_size=block_size)
    # Use an order-preserving numeric surrogate key to avoid shuffling the original ID with every candidate.
    indexed = staged(
        _with_sequence_number(staged(profiles.select("id", "profile")), "id")
    )
    encoded = indexed.select(
        F.xxhash64("id").alias("draw"), F.col("number").alias("id"), "profile"
    )
    neighbours = _top_k_neighbours(
        _search_blocks(
            _build_blocks(encoded, count, orderings, max(block_size, count + 1)), count
        ),
        count,
    )
    for id_col in ("neighbour", "id"):
        neighbours = skew_join(
            neighbours, indexed.select("number", "id").toDF(id_col, "name"), id_col
        )
        neighbours = neighbours.drop(id_col).withColumnRenamed("name", id_col)
    return neighbours.select("id", "rank", "neighbour", "similarity")


def _with_sequence_number(df: DataFrame, *order_by: str) -> DataFrame:
    """Add a ``number`` that increases in sort order and is consecutive within each partition (``slice``).

    Stage the result to keep both columns stable.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumns(
        {"number": F.monotonically_increasing_id(), "slice": F.spark_partition_id()}
    )


def _build_blocks(
    profiles: DataFrame, k: int, num_orderings: int, block_size: int
) -> DataFrame:
    """Assign rows to blocks that reach the target recall, returning ``ordering, block, id, profile``."""
    num_blocks = max(profiles.count() // block_size, 1)
    if num_orderings < num_blocks:
        thresholds = staged(_sample_similarity_thresholds(profiles, k, block_size))
        block_dfs = []
        num_tried = 0
        while num_orderings < num_blocks:
            block_dfs.append(
                _ordered_blocks(
                    profiles, range(num_tried, num_orderings), block_size, num_blocks
                )
            )
            blocks = union_by_name(block_dfs)
            doublings = _doublings_needed(
                blocks, thresholds, k, MAX_BLOCK_DOUBLINGS if num_tried else 0
            )
            if doublings is None:
                num_tried = num_orderings
                num_orderings = 2 * num_orderings
            elif num_orderings < (num_blocks := max(num_blocks >> doublings, 1)):
                return blocks.withColumn("block", F.shiftright("block", doublings))
    return _paired_blocks(profiles, num_blocks)


def _ordered_blocks(
    profiles: DataFrame, orderings: range, block_size: int, num_blocks: int
) -> DataFrame:
    """Assign each row to one block per ordering, returning ``ordering, block, id, profile``."""
    hashed = profiles.withColumn(
        "ordering", F.explode(F.lit(list(orderings)))
    ).withColumn("signature", _weighted_minhash_signature())
    ordered = staged(
        _with_sequence_number(hashed.drop("draw"), "ordering", "signature", "id").drop(
            "signature"
        )
    )
    slice_stats = ordered.groupBy("ordering", "slice").agg(
        F.count("*").alias("rows"), F.min("number").alias("first")
    )
    preceding_rows = F.sum("rows").over(
        Window.partitionBy("ordering").orderBy("slice")
    ) - F.col("rows")
    offsets = staged(
        slice_stats.select(
            "ordering", "slice", (preceding_rows - F.col("first")).alias("shift")
        )
    )
    with_offsets = ordered.join(F.broadcast(offsets), ["ordering", "slice"])
    # Put the remainder in the last block so that every block can supply the requested number of neighbours.
    block = F.least(
        F.floor((F.col("number") + F.col("shift")) / block_size), F.lit(num_blocks - 1)
    )
    return with_offsets.select("ordering", block.alias("block"), "id", "profile")


def _paired_blocks(profiles: DataFrame, num_blocks: int) -> DataFrame:
    """Return ``ordering, block, id, profile`` with one group per pair of blocks, so all row pairs are compared."""
    own_block = F.pmod(F.hash("id"), F.lit(num_blocks))
    other_block = F.col("other")
    paired = profiles.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    return paired.select(
        F.least(own_block, other_block).alias("ordering"),
        F.greatest(own_block, other_block).alias("block"),
        "id",
        "profile",
    )


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Return ``id, neighbour, similarity`` for each row's ``k`` nearest neighbours in each of its blocks."""

    def search_block(block: pa.Table) -> pa.Table:
        return nearest_in_block(block.sort_by("id"), k)

    id_type = blocks.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, neighbour {id_type}, similarity double"
    # Blocks are small but CPU-intensive, so set the partition count explicitly to prevent AQE coalescing.
    num_partitions = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        blocks.repartition(num_partitions, "ordering", "block")
        .groupBy("ordering", "block")
        .applyInArrow(search_block, schema)
    )


def _top_k_neighbours(candidates: DataFrame, k: int) -> DataFrame:
    deduplicated = candidates.repartition("id").dropDuplicates(["id", "neighbour"])
    ranked = top_per_group(deduplicated, "id", "similarity", "neighbour", k, "rank")
    return ranked.select("id", "rank", "neighbour", "similarity")


def _sample_similarity_thresholds(
    profiles: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return ``id, bar`` for the `SAMPLED_ROWS` rows with the lowest ``draw``.

    ``bar`` is the lowest similarity among the row's exact ``k`` nearest neighbours.
    """
    sample = profiles.orderBy("draw", "id").limit(SAMPLED_ROWS).toArrow()
    schema = f"id {profiles.schema['id'].dataType.simpleString()}, similarity double"
    top_cosines = profiles.mapInArrow(
        lambda batches: top_k_cosines(sample, batches, k, block_size), schema
    )
    nearest = top_per_group(top_cosines, "id", "similarity", "id", k, "rank")
    return nearest.groupBy("id").agg(F.min("similarity").alias("bar"))


def _doublings_needed(
    blocks: DataFrame, thresholds: DataFrame, k: int, max_doublings: int
) -> int | None:
    """Return the block size doublings needed to reach `MIN_SAMPLED_RECALL`, or None if more than ``max_doublings``.

    A neighbour counts towards recall if it is among the exact ``k`` nearest, or ties with the last of them.
    """
    sample = blocks.join(F.broadcast(thresholds), "id").toArrow()
    pairs = blocks.mapInArrow(
        lambda batches: count_block_doublings(sample, batches, k, max_doublings),
        "id long, neighbour long, doublings int",
    )
    best_per_pair = pairs.groupBy("id", "neighbour").agg(
        (-F.min("doublings")).alias("closeness")
    )
    top_pairs = top_per_group(best_per_pair, "id", "closeness", "neighbour", k, "rank")
    doublings = sorted(-row.closeness for row in top_pairs.collect())
    required_hits = math.ceil(MIN_SAMPLED_RECALL * k * len(sample["id"].unique()))
    return doublings[required_hits - 1] if required_hits <= len(doublings) else None


def _weighted_minhash_signature() -> Column:
    """Build a weighted MinHash signature: feature hashes sorted by an exponential draw with rate ``weight ** 2``.

    A feature has the same hash in all rows of an ordering, so similar profiles get similar signatures.
    """

    def to_sort_key(entry: Column) -> Column:
        feature_hash = F.hash("ordering", entry["feature"])
        uniform = (feature_hash.cast("double") + 2**31 + 0.5) / 2**32
        return F.struct(
            (-F.log(uniform) / F.pow(entry["weight"], 2)).alias("time"),
            feature_hash.alias("runner"),
        )

    return F.sort_array(F.transform("profile", to_sort_key))["runner"]
