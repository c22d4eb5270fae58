"""Ban and item statistics. Only the newer extractor writes these fields; rows without them are excluded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import all_not_null
from matchmill.functions.measures import percent, win_rate
from matchmill.sources.warehouse import open_input


def _parse_nested_column(df: DataFrame, column: str, schema: str) -> Column:
    """Return a nested column, parsing it if needed: extracts use native types, while merged tables store JSON."""
    return (
        F.from_json(column, schema)
        if dict(df.dtypes)[column] == "string"
        else F.col(column)
    )


def champion_ban_rates(match_headers: DataFrame) -> DataFrame:
    """Count the matches in which each champion was banned, and their share of all matches with a recorded ban."""
    teams = _parse_nested_column(
        match_headers, "teams", "array<struct<bans: array<string>>>"
    )
    bans = (
        match_headers.select(
            "match_id",
            F.explode(F.flatten(F.array_compact(teams["bans"]))).alias("champion"),
        )
        .filter(all_not_null("match_id", "champion"))
        .distinct()
    )
    ban_counts = bans.groupBy("champion").agg(F.count("*").alias("banned_in"))
    return ban_counts.withColumn(
        "ban_rate",
        percent("banned_in", bans.agg(F.count_distinct("match_id")).scalar()),
    )


def item_win_rates(participants: DataFrame, min_games: int = 1) -> DataFrame:
    """Compute the game count, distinct champion count and win rate for each item.

    A game is a distinct combination of match, player, champion and outcome. Duplicate items in a game count once.
    All items are returned by default; use ``min_games`` to filter out rare ones.
    """
    validate_positive_ints(min_games=min_games)
    item_id = F.explode(
        _parse_nested_column(participants, "item_ids", "array<bigint>")
    ).alias("item_id")
    return (
        participants.select("match_id", "puuid", "champion", "win", item_id)
        .filter(all_not_null("match_id", "item_id"))
        .distinct()
        .groupBy("item_id")
        .agg(
            F.count("*").alias("games"),
            F.count_distinct("champion").alias("champions_count"),
            win_rate().alias("win_rate"),
        )
        .filter(F.col("games") >= min_games)
    )


def run_champion_ban_rates(
    spark: SparkSession, data_dir: str, table: str = "match_headers_extract"
) -> DataFrame:
    """Compute champion ban rates from an extract or the merged match headers table."""
    return champion_ban_rates(open_input(spark, data_dir).read(table))


def run_item_win_rates(
    spark: SparkSession,
    data_dir: str,
    table: str = "participants_extract",
    min_games: int = 1,
) -> DataFrame:
    """Compute item usage and win rates from an extract or the merged participants table."""
    return item_win_rates(open_input(spark, data_dir).read(table), min_games)
