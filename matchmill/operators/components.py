"""Connected components by iterative graph contraction.

Each task finds the local components of its edges and labels each with a root node. Local components that share a node
become the nodes of a smaller graph, and this repeats until the remaining edges fit in one chunk. Roots are chosen by a
hash that is reseeded on every pass, so even a single long chain shrinks by a constant fraction each time. The number of
passes grows with the logarithm of a component's size, not with its diameter.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.operators.joins import skew_join
from matchmill.operators.kernels import coalesce_batches, local_components
from matchmill.sources.scratch import checkpoint_dataframe, staged

EDGES_PER_CHUNK = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``node, neighbour`` edge in both directions, preserving other columns."""
    forward = F.struct("node", "neighbour")
    reverse = F.struct(
        F.col("neighbour").alias("node"), F.col("node").alias("neighbour")
    )
    return edges.select(
        F.inline(F.array(forward, reverse)),
        *[c for c in edges.columns if c not in ("node", "neighbour")],
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``node, label`` for each endpoint of the undirected edges. Nodes connected by a path share a label."""
    passes: list[DataFrame] = []
    while True:
        # Rebalancing co-locates each node's edges, but splits those of high-degree nodes across partitions.
        rebalanced = symmetrize_edges(edges.select("node", "neighbour")).hint(
            "rebalance", "node"
        )
        local_roots = staged(
            _find_local_components(
                rebalanced.sortWithinPartitions("node", "neighbour"),
                len(passes),
                edges_per_chunk,
            )
        )
        labels = local_roots.groupBy("node").agg(F.min("root").alias("label"))
        passes.append(labels)
        overlaps = local_roots.join(labels, "node").filter(
            F.col("root") != F.col("label")
        )
        edges = checkpoint_dataframe(
            overlaps.select("root", "label").distinct().toDF("node", "neighbour")
        )
        edge_count = edges.count()
        if not edge_count:
            return composed(passes)
        if edge_count <= edges_per_chunk:
            final_roots = staged(
                _find_local_components(edges.coalesce(1), len(passes), edges_per_chunk)
            )
            return composed([*passes, final_roots.toDF("node", "label")])


def composed(passes: list[DataFrame]) -> DataFrame:
    """Compose ``node, label`` mappings, each keyed by the previous one's labels, joining from the smallest (last)."""
    labels = passes[-1]
    for previous_labels in reversed(passes[:-1]):
        labels = skew_join(
            previous_labels, labels.toDF("label", "final"), "label", "left"
        ).select("node", F.coalesce("final", "label").alias("label"))
    return labels


def _find_local_components(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(local_components, coalesce_batches(batches, edges_per_chunk))

    node_type = edges.schema["node"].dataType.simpleString()
    priorities = {
        f"{endpoint}_priority": F.xxhash64(F.lit(seed), endpoint)
        for endpoint in ("node", "neighbour")
    }
    return edges.withColumns(priorities).mapInArrow(
        contract_partition, f"node {node_type}, root {node_type}"
    )
