"""Edges between players who were repeatedly teammates, excluding bots.

A regular team of five yields ten pairs. Oversized matches (ids with far too many rows) are never expanded pairwise.
Players who were in exactly the same oversized teams are *twins*: they form an equivalence class with respect to those
teams. Each class has one representative, and edges that arise from oversized teams alone are stored between
representatives. Representatives are compared in tiles of bounded size, using matrix operations rather than row pairs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import all_not_null
from matchmill.operators.joins import salted_join, skew_join
from matchmill.operators.kernels import find_edges_in_tile
from matchmill.operators.sieve import with_bloom_filter_flag
from matchmill.sources.schemas import BOT
from matchmill.sources.scratch import staged

# A real match has ten rows, or a small multiple of that after duplicate loads. An id with more rows than this is a
# collision and may account for any fraction of the table.
MAX_REGULAR_MATCH_ROWS = 64
CLASSES_PER_SLICE = 1_000
_TEAM_KEYS = ["match_id", "win"]
_EDGE_KEYS = ["node", "neighbour"]


class TeammateNetwork(NamedTuple):
    """Compressed teammate graph that avoids quadratic growth on oversized matches.

    * ``duos``: ``node, neighbour, weight, partners`` per player pair. ``partners`` is 1, or 0 if ``crowds`` also covers
      the pair, in which case ``weight`` counts only their regular matches.
    * ``twins``: ``node, representative`` for players with enough oversized matches to form an edge. Players in exactly
      the same oversized teams share a representative.
    * ``crowds``: ``node, neighbour, weight, partners`` between representatives, in both directions and with self-loops.
      Every twin of ``node`` shares ``weight`` oversized matches with each of ``partners`` twins of ``neighbour``.
    """

    duos: DataFrame
    twins: DataFrame
    crowds: DataFrame


def build_teammate_network(
    participants: DataFrame, min_matches: int = 3, summed: bool = False
) -> TeammateNetwork:
    """Build the graph connecting players who had the same outcome in at least ``min_matches`` shared matches.

    If ``summed`` is true, ``crowds`` does not list every edge between representatives. It holds far fewer, unweighted
    rows that preserve connectivity and each representative's total ``partners``.
    """
    validate_positive_ints(min_matches=min_matches)
    appearances = participants.filter(
        all_not_null(*_TEAM_KEYS) & (F.col("puuid") != BOT)
    ).select(*_TEAM_KEYS, "puuid")
    oversized_matches = staged(
        appearances.groupBy("match_id")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > MAX_REGULAR_MATCH_ROWS)
    )
    weight = F.col("weight")
    oversized_weight = F.coalesce("shared", F.lit(0))
    if oversized_matches.isEmpty():
        pair_edges = staged(
            _regular_match_pairs(appearances)
            .filter(weight >= min_matches)
            .withColumn("partners", F.lit(1))
        )
        return TeammateNetwork(
            pair_edges,
            pair_edges.select(*_EDGE_KEYS).toDF("node", "representative").limit(0),
            pair_edges.limit(0),
        )

    oversized_rows = staged(
        salted_join(appearances, oversized_matches, "match_id").distinct()
    )
    # Identify each player's set of teams by a 128-bit hash to avoid collecting the set.
    signature = F.array(
        *[F.bit_xor(F.xxhash64(F.lit(seed), *_TEAM_KEYS)) for seed in range(2)]
    )
    players = staged(
        oversized_rows.groupBy("puuid").agg(
            F.count_distinct("match_id").alias("matches"), signature.alias("signature")
        )
    )
    regular_pairs = _regular_match_pairs(
        salted_join(appearances, oversized_matches, "match_id", "left_anti")
    )
    candidate_edges = staged(
        _filter_candidate_edges(regular_pairs, players, min_matches)
    )
    has_oversized_edge = oversized_weight >= min_matches
    pair_edges = (
        candidate_edges.join(
            _count_shared_matches(candidate_edges, players, oversized_rows),
            _EDGE_KEYS,
            "left",
        )
        .filter(weight + oversized_weight >= min_matches)
        .select(
            *_EDGE_KEYS,
            F.when(has_oversized_edge, weight).otherwise(weight + oversized_weight),
            (~has_oversized_edge).cast("int"),
        )
        .toDF(*_EDGE_KEYS, "weight", "partners")
    )
    eligible_players = players.filter(F.col("matches") >= min_matches)
    return TeammateNetwork(
        staged(pair_edges),
        *_build_oversized_match_edges(
            eligible_players, oversized_rows, min_matches, summed
        ),
    )


def build_teammate_edges(participants: DataFrame, min_matches: int = 3) -> DataFrame:
    """Expand `build_teammate_network` into a full ``node, neighbour, weight`` edge list with ``node < neighbour``."""
    pair_edges, twins, oversized_edges = build_teammate_network(
        participants, min_matches
    )
    for endpoint in _EDGE_KEYS:
        oversized_edges = (
            skew_join(twins.toDF("twin", endpoint), oversized_edges, endpoint)
            .drop(endpoint)
            .withColumnRenamed("twin", endpoint)
        )
    all_edges = pair_edges.unionByName(
        oversized_edges.filter(F.col("node") < F.col("neighbour"))
    )
    return all_edges.groupBy(*_EDGE_KEYS).agg(F.sum("weight").alias("weight"))


def _regular_match_pairs(appearances: DataFrame) -> DataFrame:
    won, puuid = F.col("win"), F.col("puuid")
    teams = appearances.groupBy("match_id").agg(
        F.sort_array(F.collect_set(F.when(won, puuid))).alias("winners"),
        F.sort_array(F.collect_set(F.when(~won, puuid))).alias("losers"),
    )
    # Conflicting rows can put a pair on both teams of a match; count that match only once.
    both_won = F.array_contains("winners", F.col("node")) & F.array_contains(
        "winners", F.col("neighbour")
    )
    return (
        teams.select(
            "winners", F.posexplode(F.array("winners", "losers")).alias("side", "team")
        )
        .select("*", F.posexplode("team").alias("index", "node"))
        .withColumn(
            "neighbour",
            F.explode(F.slice("team", F.col("index") + 2, MAX_REGULAR_MATCH_ROWS)),
        )
        .filter((F.col("side") == 0) | ~both_won)
        .groupBy(*_EDGE_KEYS)
        .agg(F.count("*").alias("weight"))
    )


def _filter_candidate_edges(
    pairs: DataFrame, players: DataFrame, min_matches: int
) -> DataFrame:
    """Keep pairs that reach ``min_matches`` or whose endpoints both pass a Bloom filter on ``players``.

    Most pairs share only one match, and a pair below the threshold can form an edge only if both are in ``players``.
    """
    for endpoint in _EDGE_KEYS:
        pairs = with_bloom_filter_flag(
            pairs,
            players.select(F.col("puuid").alias(endpoint)),
            [endpoint],
            f"{endpoint}_listed",
        )
    is_candidate = (F.col("weight") >= min_matches) | (
        F.col("node_listed") & F.col("neighbour_listed")
    )
    return pairs.filter(is_candidate).select(*_EDGE_KEYS, "weight")


def _count_shared_matches(
    pairs: DataFrame, players: DataFrame, oversized_rows: DataFrame
) -> DataFrame:
    """Return ``node, neighbour, shared``: the number of oversized matches in which each pair were teammates.

    The join starts from the player with fewer oversized matches.
    """
    pairs = pairs.select(*_EDGE_KEYS)
    for endpoint in _EDGE_KEYS:
        pairs = skew_join(
            pairs,
            players.select("puuid", F.struct("matches", "puuid")).toDF(
                endpoint, f"{endpoint}_load"
            ),
            endpoint,
        )
    sort_keys = [f"{endpoint}_load" for endpoint in _EDGE_KEYS]
    pairs = pairs.select(
        *_EDGE_KEYS,
        F.least(*sort_keys)["puuid"].alias("puuid"),
        F.greatest(*sort_keys)["puuid"].alias("other"),
    )
    return (
        skew_join(pairs, oversized_rows, "puuid")
        .transform(
            skew_join,
            oversized_rows.withColumnRenamed("puuid", "other"),
            ["other", *_TEAM_KEYS],
            "left_semi",
        )
        .groupBy(*_EDGE_KEYS)
        .agg(F.count_distinct("match_id").alias("shared"))
    )


def _build_oversized_match_edges(
    players: DataFrame, oversized_rows: DataFrame, min_matches: int, summed: bool
) -> tuple[DataFrame, DataFrame]:
    """Build the ``twins`` and ``crowds`` tables of a `TeammateNetwork`.

    Uses prefix filtering: two representatives who share ``min_matches`` matches must share a team that is not among
    the ``min_matches - 1`` largest of either, so only the remaining teams are searched for candidates.
    """
    twin_classes = staged(
        players.groupBy("signature").agg(
            F.min("puuid").alias("first"), F.count("*").alias("members")
        )
    )
    twins = (
        skew_join(players, twin_classes, "signature")
        .select("puuid", "first")
        .toDF("node", "representative")
    )
    teams_by_size = F.sort_array(F.collect_list(F.struct(-F.col("size"), *_TEAM_KEYS)))
    representative_teams = staged(
        skew_join(
            oversized_rows,
            twin_classes.select(F.col("first").alias("puuid"), "members"),
            "puuid",
        )
        .groupBy("puuid", "members")
        .agg(teams_by_size.alias("teams"))
    )
    candidate_teams = representative_teams.select(
        "*", F.posexplode("teams").alias("place", "team")
    ).filter(F.col("place") >= min_matches - 1)
    slice_counts = candidate_teams.groupBy("team").agg(
        F.ceil(F.count("*") / CLASSES_PER_SLICE).alias("slices")
    )
    # Tiles are small but compute-heavy, so adaptive query execution (AQE) must not coalesce these partitions.
    num_partitions = int(players.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    oversized_edges = (
        skew_join(candidate_teams, slice_counts, "team")
        .selectExpr(
            "*",
            "pmod(xxhash64(puuid), slices) AS slice",
            "explode(sequence(0L, slices - 1)) AS other_slice",
        )
        .withColumn(
            "tile",
            F.expr("least(slice, other_slice) * slices + greatest(slice, other_slice)"),
        )
        .repartition(num_partitions, "team", "tile")
        .groupBy("team", "tile")
        .applyInArrow(
            lambda tile: find_edges_in_tile(tile, min_matches, summed),
            "node string, neighbour string, weight long, partners long",
        )
    )
    return staged(twins), staged(oversized_edges)
