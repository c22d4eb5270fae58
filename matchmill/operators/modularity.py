"""Louvain community detection (Blondel et al. 2008), implemented with joins and aggregations.

Each node moves to the neighbouring community with the highest modularity gain. Each community is then contracted into
a single node, and the process repeats on the smaller graph. Updates are synchronous, so sweeps alternate between moves
to larger and to smaller communities, which stops two nodes from swapping indefinitely. A node whose internal weight
does not exceed its external weight may not remain a singleton, so most of every final community's weight is internal.
Two rules keep simultaneous moves from collapsing a coarse graph: a community whose inflow exceeds the limit accepts
only the highest-gain move, and a singleton stays in place if an incoming move gains more than its own move would.

Each connected component converges independently and is excluded from later levels. Once a component fits in a single
task, initially or after some levels, it is finished there using the same rules and with the same result.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.operators.components import composed
from matchmill.operators.joins import skew_join
from matchmill.operators.kernels import (
    MAX_INFLOW,
    MIN_GAIN_PER_LEVEL,
    SWEEPS_TO_LARGER,
    communities_of_component,
)
from matchmill.sources.scratch import staged

MAX_EDGES_IN_A_TASK = 500_000


def modularity_communities(edges: DataFrame) -> DataFrame:
    """Return ``node, label`` community assignments for a symmetric edge list of ``node, neighbour, weight, component``.

    Modularity is normalised by each component's own weight, so adding unrelated data does not coarsen its communities.
    """
    node_type = edges.schema["node"].dataType.simpleString()
    edges = edges.select(
        "node",
        "neighbour",
        "weight",
        "component",
        F.lit(None).cast("double").alias("before"),
    )
    levels: list[DataFrame] = []
    while True:
        edges = staged(edges)
        nodes = _init_singleton_communities(edges)
        components = staged(_evaluate_components(nodes))
        local_labels = (
            skew_join(edges, components.filter("small"), "component", "left_semi")
            .groupBy("component")
            .applyInArrow(
                communities_of_component, f"node {node_type}, label {node_type}"
            )
        )
        large_components = components.filter("NOT small")
        if large_components.isEmpty():
            return composed([*levels, local_labels])
        converged_labels = skew_join(
            nodes, large_components.filter("finished"), "component", "left_semi"
        ).select("node", "label")
        unconverged = large_components.filter("NOT finished").select(
            "component", "graph_weight", "modularity"
        )
        nodes = skew_join(
            nodes.drop("edges", "before"), unconverged.drop("modularity"), "component"
        ).drop("component")
        edges = skew_join(
            edges.drop("before"),
            unconverged.withColumnRenamed("modularity", "before"),
            "component",
        )
        edges = staged(edges.drop("graph_weight"))
        for to_larger in SWEEPS_TO_LARGER:
            nodes = staged(_sweep_nodes(nodes, edges, to_larger))
        levels.append(
            nodes.select("node", "label")
            .unionByName(converged_labels)
            .unionByName(local_labels)
        )
        edges = _contract_graph(edges, nodes.select("node", "label"))


def _init_singleton_communities(edges: DataFrame) -> DataFrame:
    loop_weight = F.when(
        F.col("node") == F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    return edges.groupBy("node", "component", "before").agg(
        F.count("*").alias("edges"),
        F.sum("weight").alias("degree"),
        F.sum(loop_weight).alias("inside"),
        F.col("node").alias("label"),
    )


def _evaluate_components(nodes: DataFrame) -> DataFrame:
    """Compute each component's weight and modularity, whether it fits in one task, and whether it has converged."""
    loop_weight = F.col("inside")
    degree = F.col("degree").cast("double")
    total_weight = F.sum("degree")
    modularity = (
        F.sum(loop_weight) - F.sum(degree * degree) / total_weight
    ) / total_weight
    is_stalled = F.coalesce(
        modularity - F.col("before") < MIN_GAIN_PER_LEVEL, F.lit(True)
    )
    return nodes.groupBy("component", "before").agg(
        total_weight.alias("graph_weight"),
        modularity.alias("modularity"),
        (F.sum("edges") <= MAX_EDGES_IN_A_TASK).alias("small"),
        (F.bool_and(2 * loop_weight > degree) & is_stalled).alias("finished"),
    )


def _sweep_nodes(nodes: DataFrame, edges: DataFrame, to_larger: bool) -> DataFrame:
    nodes_with_volume = skew_join(
        nodes, nodes.groupBy("label").agg(F.sum("degree").alias("volume")), "label"
    )
    targets = nodes_with_volume.select(
        F.col("node").alias("neighbour"), F.struct("volume", "label").alias("target")
    )
    non_loop_weight = F.when(
        F.col("node") != F.col("neighbour"), F.col("weight")
    ).otherwise(0)
    links = (
        skew_join(edges, targets, "neighbour")
        .groupBy("node", "target")
        .agg(F.sum(non_loop_weight).alias("pull"))
    )

    degree = F.col("degree")
    volume = F.col("volume")
    link_weight = F.col("pull")
    target = F.col("target")
    degree_share = degree / F.col("graph_weight")
    internal = target["label"] == F.col("label")
    candidates = (
        skew_join(links, nodes_with_volume, "node")
        .groupBy(*nodes_with_volume.columns)
        .agg(
            (
                F.sum(F.when(internal, link_weight).otherwise(0))
                - degree_share * (volume - degree)
            ).alias("staying"),
            F.max(
                F.when(
                    ~internal,
                    F.struct(
                        (link_weight - degree_share * target["volume"]).alias("gain"),
                        target,
                    ),
                )
            ).alias("best"),
        )
    )
    must_move = (volume == degree) & (2 * F.col("inside") <= degree)
    direction_allowed = (
        F.col("best.target") > F.struct("volume", "label")
    ) == to_larger
    proposed = direction_allowed & (must_move | (F.col("best.gain") > F.col("staying")))
    proposal_cols = {
        "to": F.when(proposed, F.col("best.target.label")),
        "gain": F.col("best.gain") - F.col("staying"),
    }
    proposals = staged(candidates.withColumns(proposal_cols).drop("best", "staying"))
    target_stats = proposals.groupBy("to").agg(
        F.sum("degree").alias("inflow"), F.max("gain").alias("top_gain")
    )
    source_stats = target_stats.select(
        F.col("to").alias("label"), F.col("top_gain").alias("home_gain")
    )
    target_accepts = (F.col("inflow") <= MAX_INFLOW * F.col("graph_weight")) | (
        F.col("gain") == F.col("top_gain")
    )
    should_move = target_accepts & (
        F.isnull("home_gain")
        | (F.col("gain") >= F.col("home_gain"))
        | (volume > degree)
    )
    joined = skew_join(
        skew_join(proposals, target_stats, "to", "left"), source_stats, "label", "left"
    )
    return joined.withColumn(
        "label", F.when(should_move, F.col("to")).otherwise(F.col("label"))
    ).select(*nodes.columns)


def _contract_graph(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for col in ("node", "neighbour"):
        edges = (
            skew_join(edges, labels.toDF(col, "label"), col)
            .drop(col)
            .withColumnRenamed("label", col)
        )
    return edges.groupBy("node", "neighbour", "component", "before").agg(
        F.sum("weight").alias("weight")
    )
