"""Champion and player leaderboards for the dashboard. Duplicate rows are counted; null keys form their own group."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.measures import kda, short_id, two_decimals, win_rate
from matchmill.functions.regions import is_in_region
from matchmill.operators.joins import salted_join
from matchmill.operators.ranking import top
from matchmill.sources.tables import read_table, read_tables

_METRIC_BY_AVG_COLUMN = {
    "avg_kills": "kills",
    "avg_deaths": "deaths",
    "avg_assists": "assists",
    "avg_gold": "gold_earned",
    "avg_damage": "total_damage_to_champions",
    "avg_vision": "vision_score",
}


def _avg_columns(*names: str) -> list[Column]:
    return [
        two_decimals(F.avg(_METRIC_BY_AVG_COLUMN[name])).alias(name) for name in names
    ]


def _filter_min_games(metrics: DataFrame, min_games: int) -> DataFrame:
    validate_positive_ints(min_games=min_games)
    return metrics.filter(F.col("games") >= min_games)


def champion_metrics(participants: DataFrame) -> DataFrame:
    """Aggregate row count, win rate, KDA and performance averages per champion, as input to the leaderboards."""
    return participants.groupBy("champion").agg(
        F.count("*").alias("games"),
        two_decimals(win_rate()).alias("win_rate"),
        *_avg_columns("avg_kills", "avg_deaths", "avg_assists"),
        two_decimals(kda()).alias("kda"),
        *_avg_columns("avg_gold", "avg_damage", "avg_vision"),
    )


def most_played_champions(
    metrics: DataFrame, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the top rows of `champion_metrics` by games played."""
    return top(_filter_min_games(metrics, min_games), "games", "champion", top_n)


def top_damage_champions(
    metrics: DataFrame, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the combat averages for the top rows of `champion_metrics` by rounded average damage."""
    combat_metrics = metrics.select(
        "champion",
        "games",
        "avg_kills",
        "avg_deaths",
        "avg_assists",
        "avg_damage",
        "avg_gold",
        "avg_vision",
    )
    return top(
        _filter_min_games(combat_metrics, min_games), "avg_damage", "champion", top_n
    )


def champion_stats(
    participants: DataFrame, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the top champions by row count, with their win rate, KDA and performance averages."""
    return most_played_champions(champion_metrics(participants), min_games, top_n)


def player_metrics(participants: DataFrame) -> DataFrame:
    """Aggregate each player's distinct matches (``games``), row count (``rows``) and metrics over those rows."""
    return participants.groupBy("puuid").agg(
        F.count("*").alias("rows"),
        F.count_distinct("match_id").alias("games"),
        two_decimals(win_rate()).alias("win_rate"),
        *[F.sum(name).alias(name) for name in ("kills", "deaths", "assists")],
        two_decimals(kda()).alias("kda"),
        *_avg_columns("avg_gold", "avg_damage", "avg_vision"),
        short_id("puuid").alias("puuid_short"),
    )


def most_active_players(
    metrics: DataFrame, min_games: int = 5, top_n: int = 30
) -> DataFrame:
    """Return the top rows of `player_metrics` by games played."""
    return top(
        _filter_min_games(metrics.drop("rows"), min_games), "games", "puuid", top_n
    )


def player_stats(
    participants: DataFrame, min_games: int = 5, top_n: int = 30
) -> DataFrame:
    """Return the top players by distinct matches. All metrics except ``games`` include duplicate rows."""
    return most_active_players(player_metrics(participants), min_games, top_n)


def combat_stats(
    participants: DataFrame, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the top champions by rounded average damage, with their other combat averages."""
    return top_damage_champions(champion_metrics(participants), min_games, top_n)


def vision_ranking(
    participants: DataFrame, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Rank the rows of `combat_stats` by average vision score. Champions outside that leaderboard are excluded."""
    # An unpartitioned window is safe here because its input has at most `top_n` rows.
    vision_window = Window.orderBy(
        F.desc_nulls_last("avg_vision"), F.asc_nulls_last("champion")
    )
    leaderboard = combat_stats(participants, min_games, top_n)
    return leaderboard.withColumn(
        "vision_rank", F.row_number().over(vision_window)
    ).orderBy("vision_rank")


def filter_participants(
    participants: DataFrame,
    match_headers: DataFrame,
    region: str | None = None,
    game_mode: str | None = None,
    puuid: str | None = None,
    champion: str | None = None,
) -> DataFrame:
    """Return the rows matching all given filters, as input for any report. Duplicate headers cause no join fan-out."""
    participants = participants.filter(is_in_region(region))
    for column, value in ((F.col("puuid"), puuid), (F.col("champion"), champion)):
        if value is not None:
            participants = participants.filter(column == value)
    if game_mode is None:
        return participants
    mode_match_ids = (
        match_headers.filter(F.col("game_mode") == game_mode)
        .select("match_id")
        .distinct()
    )
    return salted_join(participants, mode_match_ids, "match_id", "left_semi")


def filtered_champion_stats(
    participants: DataFrame,
    match_headers: DataFrame,
    min_games: int = 10,
    **filters: str | None
) -> DataFrame:
    """Return unrounded statistics for each champion with at least ``min_games`` rows after `filter_participants`."""
    metrics = (
        filter_participants(participants, match_headers, **filters)
        .groupBy("champion")
        .agg(
            F.count("*").alias("games"),
            F.count_distinct("puuid").alias("players_count"),
            win_rate().alias("win_rate"),
            kda().alias("kda"),
            F.avg("total_damage_to_champions").alias("avg_damage"),
        )
    )
    return _filter_min_games(metrics, min_games)


def run_champion_stats(
    spark: SparkSession, data_dir: str, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the most played champions and their performance metrics."""
    return champion_stats(read_table(spark, data_dir, "participants"), min_games, top_n)


def run_player_stats(
    spark: SparkSession, data_dir: str, min_games: int = 5, top_n: int = 30
) -> DataFrame:
    """Return the most active players and their performance metrics."""
    return player_stats(read_table(spark, data_dir, "participants"), min_games, top_n)


def run_combat_stats(
    spark: SparkSession, data_dir: str, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the champions with the highest average damage."""
    return combat_stats(read_table(spark, data_dir, "participants"), min_games, top_n)


def run_vision_ranking(
    spark: SparkSession, data_dir: str, min_games: int = 10, top_n: int = 30
) -> DataFrame:
    """Return the champions with the highest average damage, ranked by vision score."""
    return vision_ranking(read_table(spark, data_dir, "participants"), min_games, top_n)


def run_filtered_champion_stats(
    spark: SparkSession,
    data_dir: str,
    region: str | None = "Europe",
    game_mode: str | None = "CLASSIC",
    puuid: str | None = None,
    champion: str | None = None,
    min_games: int = 10,
) -> DataFrame:
    """Return champion statistics filtered by region, mode, player or champion. Pass None to disable a filter."""
    tables = read_tables(spark, data_dir, "participants", "match_headers")
    return filtered_champion_stats(
        *tables,
        min_games,
        region=region,
        game_mode=game_mode,
        puuid=puuid,
        champion=champion,
    )
