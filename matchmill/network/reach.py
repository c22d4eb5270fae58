"""Each player's distance from the ladders, for a crawl that follows shared matches.

The breadth-first search runs on the bipartite player-match graph, so it never generates player pairs. Visited matches
are dropped, so each iteration reads less than the previous one. A few iterations reach nearly all players. The rest
are in disconnected components and long chains that could take hundreds of iterations, so they are handled per component.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.operators.components import connected_components
from matchmill.operators.joins import salted_join, skew_join
from matchmill.operators.kernels import steps_within_piece
from matchmill.operators.unions import union_by_name
from matchmill.sources.schemas import BOT, SOLO_QUEUE
from matchmill.sources.scratch import checkpoint_dataframe, staged
from matchmill.sources.tables import read_tables

STEPS_BETWEEN_SPLITS = 8
MAX_SEATS_IN_SMALL_PIECE = 100_000


def crawl_reach(
    participants: DataFrame, ladders: DataFrame, queue: str = SOLO_QUEUE
) -> DataFrame:
    """Return each human player's minimum ``hops`` over shared matches to a ladder player, or null if unreachable."""
    appearances = participants.filter(
        F.isnotnull("match_id") & (F.col("puuid") != BOT)
    ).select("match_id", "puuid")
    frontier = (
        ladders.filter(F.col("queue") == queue)
        .select(F.explode("entries.puuid").alias("puuid"))
        .distinct()
    )
    unvisited, distance_dfs = appearances, []
    for hops in count():
        frontier = checkpoint_dataframe(frontier)
        distance_dfs.append(frontier.withColumn("hops", F.lit(hops)))
        if frontier.isEmpty():
            break
        if hops and hops % STEPS_BETWEEN_SPLITS == 0:
            local_distances, unvisited = _resolve_small_components(frontier, unvisited)
            distance_dfs.append(
                local_distances.select("puuid", (F.col("steps") + hops).alias("hops"))
            )
        frontier, unvisited = _expand_frontier(frontier, unvisited)
    return (
        appearances.select("puuid")
        .distinct()
        .join(union_by_name(distance_dfs), "puuid", "left")
    )


def _expand_frontier(
    frontier: DataFrame, unvisited: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the players one hop beyond the frontier and the rows of the matches that are still unvisited."""
    frontier_matches = salted_join(unvisited, frontier, "puuid", "left_semi").select(
        "match_id", F.lit(True).alias("opened")
    )
    flagged = staged(
        salted_join(unvisited, frontier_matches.distinct(), "match_id", "left")
    )
    next_frontier = (
        flagged.filter("opened")
        .select("puuid")
        .distinct()
        .transform(skew_join, frontier, "puuid", "left_anti")
    )
    return next_frontier, flagged.filter(F.isnull("opened")).drop("opened")


def _resolve_small_components(
    frontier: DataFrame, unvisited: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the unvisited rows into connected components and drop those unreachable from the frontier.

    Returns the distance from the frontier (``steps``) for players in small components, and the rows of the large ones.
    """
    match_node = F.concat(F.lit("match "), "match_id")
    player_node = F.concat(F.lit("player "), "puuid")
    edges = unvisited.distinct().withColumns(
        {"node": match_node, "neighbour": player_node}
    )
    labelled = skew_join(edges, connected_components(edges), "node").select(
        "label", "match_id", "puuid"
    )
    flagged = checkpoint_dataframe(
        skew_join(labelled, frontier.withColumn("start", F.lit(True)), "puuid", "left")
    )
    components = flagged.groupBy("label").agg(
        F.bool_or("start").alias("touched"),
        (F.count("*") <= MAX_SEATS_IN_SMALL_PIECE).alias("small"),
    )
    reachable = skew_join(flagged, components.filter("touched"), "label")
    local_distances = (
        reachable.filter("small")
        .groupBy("label")
        .applyInArrow(steps_within_piece, "puuid string, steps int")
    )
    return local_distances, staged(
        reachable.filter(~F.col("small")).select("match_id", "puuid")
    )


def run_crawl_reach(
    spark: SparkSession, data_dir: str, queue: str = SOLO_QUEUE
) -> DataFrame:
    """Compute how many hops over shared matches a crawl needs to reach each player from the ladders."""
    return crawl_reach(*read_tables(spark, data_dir, "participants", "ladders"), queue)
