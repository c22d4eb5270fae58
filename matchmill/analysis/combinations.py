"""Champion matchups, synergies and frequent team compositions.

To avoid a self-join on participants, each match is first aggregated into its two sets of champions. Combinations are
counted in the task that holds the match, so only partial counts are shuffled. A skewed match id with thousands of
champion names is split across tasks.
"""

import math
from fractions import Fraction
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.facts import (
    aggregate_champion_results,
    pair_slices,
    get_full_teams,
    build_lineups,
    teams,
    count_head_to_head_wins,
)
from matchmill.functions.measures import percent, win_rate
from matchmill.operators.joins import fits_broadcast, skew_join
from matchmill.operators.unions import union_by_name
from matchmill.sources.schemas import TEAM_SIZE
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import read_table

MIN_CORE_SIZE = 3
_CORE_COLUMNS = [f"champion_{position}" for position in range(1, TEAM_SIZE + 1)]


def champion_matchups(participants: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute head-to-head results for each champion pair, with one row from each champion's perspective."""
    validate_positive_ints(min_games=min_games)

    def build_matchup(champion: str, opponent: str, wins: Column) -> Column:
        return F.struct(
            F.col(champion).alias("champion"),
            F.col(opponent).alias("opponent"),
            wins.alias("wins"),
        )

    mirrored_matchups = F.array(
        build_matchup("winner", "loser", F.col("matches")),
        build_matchup("loser", "winner", F.lit(0)),
    )
    return (
        count_head_to_head_wins(build_lineups(participants))
        .select(F.inline(mirrored_matchups), "matches")
        .groupBy("champion", "opponent")
        .agg(F.sum("matches").alias("games"), F.sum("wins").alias("wins"))
        .filter(F.col("games") >= min_games)
        .withColumn("win_rate", percent("wins", "games"))
    )


def champion_synergy(participants: DataFrame, min_games: int = 10) -> DataFrame:
    """Compute results for each same-team champion pair, with the mean of their individual win rates as a baseline."""
    validate_positive_ints(min_games=min_games)
    lineups = build_lineups(participants)
    pair_stats = (
        pair_slices(teams(lineups), ["match_id", "win"], "champions", "champions")
        .select(F.explode("ones").alias("champion_a"), "others", "win")
        .select("champion_a", F.explode("others").alias("champion_b"), "win")
        .filter(F.col("champion_a") < F.col("champion_b"))
        .groupBy("champion_a", "champion_b")
        .agg(
            F.count("*").alias("games"),
            F.count_if("win").alias("wins"),
            win_rate().alias("win_rate"),
        )
        .filter(F.col("games") >= min_games)
    )
    champion_win_rates = aggregate_champion_results(lineups).select(
        "champion", percent("wins", "games")
    )
    return (
        pair_stats.join(champion_win_rates.toDF("champion_a", "rate_a"), "champion_a")
        .join(champion_win_rates.toDF("champion_b", "rate_b"), "champion_b")
        .select(
            *pair_stats.columns,
            ((F.col("rate_a") + F.col("rate_b")) / 2).alias("expected_win_rate"),
        )
    )


def frequent_team_cores(
    participants: DataFrame, min_games: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Find frequent itemsets of three to five champions among full teams.

    An itemset must appear in at least ``min_games`` full teams and in at least ``1 / one_in`` of all full teams.
    Itemsets are built level by level, as in Apriori: a size-k candidate is counted only if its prefix and suffix of
    size k-1 are both frequent. This prunes billions of infrequent large itemsets before the shuffle.
    """
    validate_positive_ints(min_games=min_games, one_in=one_in)
    full_teams = checkpoint_dataframe(get_full_teams(build_lineups(participants)))
    min_support_count = max(min_games, math.ceil(Fraction(full_teams.count(), one_in)))
    frequent_itemsets: list[DataFrame] = []
    for size in range(MIN_CORE_SIZE, TEAM_SIZE + 1):
        itemset_columns = _CORE_COLUMNS[:size]
        candidates = full_teams.select(
            F.inline(_champion_combinations(F.col("champions"), size)), "win"
        )
        if frequent_itemsets:
            frequent_subsets = frequent_itemsets[-1].select(*itemset_columns[:-1])
            if fits_broadcast(frequent_subsets):
                frequent_subsets = F.broadcast(frequent_subsets)
            for join_keys in (itemset_columns[:-1], itemset_columns[1:]):
                candidates = skew_join(
                    candidates,
                    frequent_subsets.toDF(*join_keys),
                    join_keys,
                    "left_semi",
                )
        counts = candidates.groupBy(*itemset_columns).agg(
            F.lit(size).alias("core_size"),
            F.count("*").alias("games"),
            win_rate().alias("win_rate"),
        )
        frequent_itemsets.append(
            checkpoint_dataframe(counts.filter(F.col("games") >= min_support_count))
        )
    return union_by_name(reversed(frequent_itemsets))


def _champion_combinations(champions: Column, size: int) -> Column:
    members = [champions[index] for index in range(TEAM_SIZE)]
    return F.array(
        *[
            F.struct(
                *[member.alias(name) for member, name in zip(subset, _CORE_COLUMNS)]
            )
            for subset in combinations(members, size)
        ]
    )


def run_champion_matchups(
    spark: SparkSession, data_dir: str, min_games: int = 10
) -> DataFrame:
    """Compute each champion's win rate against each opponent."""
    return champion_matchups(read_table(spark, data_dir, "participants"), min_games)


def run_champion_synergy(
    spark: SparkSession, data_dir: str, min_games: int = 10
) -> DataFrame:
    """Compare each champion pair's win rate as teammates with the mean of their individual win rates."""
    return champion_synergy(read_table(spark, data_dir, "participants"), min_games)


def run_frequent_team_cores(
    spark: SparkSession, data_dir: str, min_games: int = 3, one_in: int = 10_000
) -> DataFrame:
    """Find sets of champions frequently picked on the same team, with their win rates."""
    return frequent_team_cores(
        read_table(spark, data_dir, "participants"), min_games, one_in
    )
