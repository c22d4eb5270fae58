"""Connected components (groups) and communities in the teammate network."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.measures import percent, total
from matchmill.network.links import TeammateNetwork, build_teammate_network
from matchmill.operators.components import symmetrize_edges, connected_components
from matchmill.operators.joins import skew_join
from matchmill.operators.modularity import modularity_communities
from matchmill.operators.unions import union_by_name
from matchmill.sources.scratch import staged
from matchmill.sources.tables import read_table


def premade_groups(participants: DataFrame, min_matches: int = 3) -> DataFrame:
    """Return the group (connected component) and number of direct partners for each player in the teammate network.

    A group's id is its smallest ``puuid``.
    """
    members = _find_connected_groups(
        build_teammate_network(participants, min_matches, summed=True)
    )
    return members.select(
        F.col("node").alias("puuid"), "group_id", "group_size", "partners"
    )


def player_communities(
    participants: DataFrame, min_matches: int = 3, readable_size: int = 30
) -> DataFrame:
    """Return the group, and the community within it, for each player in the teammate network.

    A group of up to ``readable_size`` players is one community. Larger groups are split by modularity, which does not
    cap the size: a dense community may stay larger. More than half of each community's edge weight is internal, and
    the tests check that modularity is within 0.05 of greedy merging without that constraint.
    Twins (see `TeammateNetwork`) share a community. A community's id is its smallest ``puuid``. ``inside_share`` and
    ``community_inside_share`` are the percentage of edge weight that is internal, per player and per community.
    """
    validate_positive_ints(readable_size=readable_size)
    network = build_teammate_network(participants, min_matches)
    members = staged(_find_connected_groups(network))
    large_group_nodes = members.filter(F.col("group_size") > readable_size).select(
        "node", F.col("group_id").alias("component")
    )
    community_labels = modularity_communities(
        skew_join(_contract_twins(network), large_group_nodes, "node")
    )
    with_representatives = members.join(network.twins, "node", "left").withColumn(
        "unit", F.coalesce("representative", "node")
    )
    labelled = staged(
        skew_join(
            with_representatives, community_labels.toDF("unit", "label"), "unit", "left"
        ).select(*members.columns, F.coalesce("label", "group_id").alias("label"))
    )

    def filter_internal_edges(edges: DataFrame) -> DataFrame:
        for endpoint in ("node", "neighbour"):
            edges = skew_join(
                edges,
                labelled.select("node", "label").toDF(endpoint, f"{endpoint}_label"),
                endpoint,
            )
        return edges.filter(F.col("node_label") == F.col("neighbour_label"))

    internal_degrees = _node_degrees(
        TeammateNetwork(
            filter_internal_edges(network.duos),
            network.twins,
            filter_internal_edges(network.crowds),
        )
    )
    players = labelled.join(
        internal_degrees.select("node", F.col("weight").alias("inside")), "node", "left"
    )
    players = staged(players.fillna({"inside": 0}))
    communities = players.groupBy("label").agg(
        F.min("node").alias("community_id"),
        F.count("*").alias("community_size"),
        percent(total("inside"), total("weight")).alias("community_inside_share"),
    )
    return skew_join(players, communities, "label").select(
        F.col("node").alias("puuid"),
        "community_id",
        "community_size",
        percent("inside", "weight").alias("inside_share"),
        "community_inside_share",
        "group_id",
        "group_size",
    )


def _node_degrees(network: TeammateNetwork) -> DataFrame:
    """Return ``node, partners, weight``: each player's degree and weighted degree (shared matches)."""
    aggregates = F.sum("partners").alias("partners"), F.sum("weight").alias("weight")
    oversized_edges = network.crowds.withColumn(
        "weight", F.col("weight") * F.col("partners")
    )
    twin_degrees = oversized_edges.groupBy(F.col("node").alias("representative")).agg(
        *aggregates
    )
    partial_degrees = symmetrize_edges(network.duos), skew_join(
        network.twins, twin_degrees, "representative"
    )
    return (
        union_by_name(df.select("node", "partners", "weight") for df in partial_degrees)
        .groupBy("node")
        .agg(*aggregates)
    )


def _contract_twins(network: TeammateNetwork) -> DataFrame:
    """Return symmetric ``node, neighbour, weight`` edges with twins contracted into their representative."""
    pair_edges, twins = symmetrize_edges(network.duos), network.twins
    for endpoint in ("node", "neighbour"):
        pair_edges = skew_join(
            pair_edges, twins.toDF(endpoint, "unit"), endpoint, "left"
        )
        pair_edges = pair_edges.withColumn(endpoint, F.coalesce("unit", endpoint)).drop(
            "unit"
        )
    oversized_edges = skew_join(
        network.crowds,
        twins.groupBy(F.col("representative").alias("node")).count(),
        "node",
    )
    oversized_edges = oversized_edges.withColumn(
        "weight", F.col("weight") * F.col("partners") * F.col("count")
    )
    return union_by_name(
        df.select("node", "neighbour", "weight") for df in (pair_edges, oversized_edges)
    )


def _find_connected_groups(network: TeammateNetwork) -> DataFrame:
    edge_dfs = (network.duos, network.crowds, network.twins.toDF("node", "neighbour"))
    labels = connected_components(
        union_by_name(df.select("node", "neighbour") for df in edge_dfs)
    )
    members = labels.join(_node_degrees(network), "node")
    groups = members.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, "label").drop("label")


def run_premade_groups(
    spark: SparkSession, data_dir: str, min_matches: int = 3
) -> DataFrame:
    """Find connected groups of players who were repeatedly teammates."""
    return premade_groups(read_table(spark, data_dir, "participants"), min_matches)


def run_player_communities(
    spark: SparkSession, data_dir: str, min_matches: int = 3, readable_size: int = 30
) -> DataFrame:
    """Split large groups of connected players into communities that mostly play together."""
    return player_communities(
        read_table(spark, data_dir, "participants"), min_matches, readable_size
    )
