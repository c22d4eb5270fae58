"""Player rankings and champion pools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.facts import get_player_picks
from matchmill.functions.columns import all_not_null
from matchmill.functions.measures import percent, total, win_rate
from matchmill.functions.regions import region_of
from matchmill.operators.ranking import top_per_group
from matchmill.sources.tables import read_table


def best_players_by_region(
    participants: DataFrame, min_games: int = 5, top_n: int = 30
) -> DataFrame:
    """Return each region's top players by KDA over distinct rows, excluding those with too few matches or no deaths."""
    validate_positive_ints(min_games=min_games)
    player_stats = (
        participants.filter(all_not_null("match_id", "puuid"))
        .distinct()
        .groupBy(region_of().alias("region"), "puuid")
        .agg(
            F.count_distinct("match_id").alias("games"),
            (total("kills") + total("assists")).alias("takedowns"),
            total("deaths").alias("deaths"),
            win_rate().alias("win_rate"),
        )
        .filter((F.col("games") >= min_games) & (F.col("deaths") > 0))
        .withColumn("kda", F.try_divide("takedowns", "deaths"))
    )
    return top_per_group(
        player_stats, "region", "kda", "puuid", top_n, "kda_rank"
    ).select("region", "kda_rank", "puuid", "games", "kda", "win_rate")


def player_champion_pool(participants: DataFrame) -> DataFrame:
    """Return each player's distinct champion count, most picked champion (ties broken by name), and its pick share."""
    pick_counts = (
        get_player_picks(participants)
        .groupBy("puuid", "champion")
        .agg(F.count("*").alias("times"))
    )
    return pick_counts.groupBy("puuid").agg(
        F.sum("times").alias("picks"),
        F.count("*").alias("champions_count"),
        F.min(F.struct(-F.col("times"), "champion"))["champion"].alias("main_champion"),
        percent(F.max("times"), F.sum("times")).alias("main_share"),
    )


def run_best_players_by_region(
    spark: SparkSession, data_dir: str, min_games: int = 5, top_n: int = 30
) -> DataFrame:
    """Rank the top players in each region by KDA."""
    return best_players_by_region(
        read_table(spark, data_dir, "participants"), min_games, top_n
    )


def run_player_champion_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's champion pool size and most picked champion."""
    return player_champion_pool(read_table(spark, data_dir, "participants"))
