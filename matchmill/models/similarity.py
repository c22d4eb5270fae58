"""Player similarity based on champion picks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import all_not_null
from matchmill.operators.neighbours import nearest_neighbours
from matchmill.sources.schemas import BOT
from matchmill.sources.tables import read_table


def build_pick_profiles(participants: DataFrame, min_matches: int = 5) -> DataFrame:
    """Return ``id, profile``: match counts per champion for each human player with at least ``min_matches`` matches."""
    validate_positive_ints(min_matches=min_matches)
    # Each (player, match) has exactly one champion at index 0, so matches can be counted in the same pass.
    return (
        participants.filter(
            all_not_null("match_id", "champion") & (F.col("puuid") != BOT)
        )
        .groupBy("puuid", "match_id")
        .agg(F.collect_set("champion").alias("champions"))
        .select(
            F.col("puuid").alias("id"),
            F.posexplode("champions").alias("index", "feature"),
        )
        .groupBy("id", "feature")
        .agg(
            F.count("*").alias("weight"),
            F.count_if(F.col("index") == 0).alias("matches"),
        )
        .groupBy("id")
        .agg(
            F.collect_list(F.struct("feature", "weight")).alias("profile"),
            F.sum("matches").alias("matches"),
        )
        .filter(F.col("matches") >= min_matches)
        .drop("matches")
    )


def similar_players(
    participants: DataFrame,
    neighbours: int = 5,
    min_matches: int = 5,
    orderings: int = 4,
) -> DataFrame:
    """Find approximate nearest neighbours by cosine similarity for each player in `build_pick_profiles`."""
    neighbours_df = nearest_neighbours(
        build_pick_profiles(participants, min_matches), neighbours, orderings
    )
    return neighbours_df.toDF("puuid", "neighbour_rank", "neighbour", "similarity")


def run_similar_players(
    spark: SparkSession,
    data_dir: str,
    neighbours: int = 5,
    min_matches: int = 5,
    orderings: int = 4,
) -> DataFrame:
    """For each player with enough matches, find the players with the most similar champion picks."""
    return similar_players(
        read_table(spark, data_dir, "participants"), neighbours, min_matches, orderings
    )
