"""Player timeline analyses: recent form, streaks and play sessions.

All bots share one player id, which makes it a heavily skewed key. No step here processes all its rows in a single task.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.facts import games
from matchmill.functions.measures import percent
from matchmill.functions.times import periods_since_epoch
from matchmill.operators.sequences import (
    running_count,
    running_sum,
    streak,
    trailing_sum,
    with_running_measures,
)
from matchmill.sources.tables import read_tables

_GAME_ORDER = ("start_time", "match_id")


def player_recent_form(
    participants: DataFrame, match_headers: DataFrame, recent_games: int = 10
) -> DataFrame:
    """Compute each player's rolling and cumulative win rates at every game, including that game."""
    validate_positive_ints(recent_games=recent_games)
    win_flag = F.col("won").cast("long")
    timeline = with_running_measures(
        games(participants, match_headers),
        ["puuid"],
        _GAME_ORDER,
        game_number=running_count(),
        recent_wins=trailing_sum(win_flag, recent_games),
        career_wins=running_sum(win_flag),
    )
    return timeline.select(
        "puuid",
        "match_id",
        "game_number",
        "start_time",
        "won",
        percent("recent_wins", F.least("game_number", F.lit(recent_games))).alias(
            "recent_win_rate"
        ),
        percent("career_wins", "game_number").alias("career_win_rate"),
    )


def player_streaks(participants: DataFrame, match_headers: DataFrame) -> DataFrame:
    """Compute each player's longest win streak, longest loss streak and current streak (negative for losses)."""
    timeline = with_running_measures(
        games(participants, match_headers),
        ["puuid"],
        _GAME_ORDER,
        game_number=running_count(),
        wins=streak(F.col("won")),
        losses=streak(~F.col("won")),
    )
    return timeline.groupBy("puuid").agg(
        F.count("*").alias("games"),
        F.max("wins").alias("longest_win_streak"),
        F.max("losses").alias("longest_loss_streak"),
        F.max_by(F.col("wins") - F.col("losses"), "game_number").alias(
            "current_streak"
        ),
    )


def play_sessions(
    participants: DataFrame, match_headers: DataFrame, gap_minutes: int = 90
) -> DataFrame:
    """Sessionize each player's games, grouping consecutive games that start at most ``gap_minutes`` apart.

    Games in the same ``gap_minutes`` time bucket always share a session, so they are pre-aggregated per bucket. This
    limits each window partition to one row per bucket, regardless of how many games the player has.
    """
    validate_positive_ints(gap_minutes=gap_minutes)
    period_stats = (
        games(participants, match_headers)
        .groupBy(
            "puuid", periods_since_epoch("start_time", 60 * gap_minutes).alias("period")
        )
        .agg(
            F.min("start_time").alias("first_start"),
            F.max("start_time").alias("last_start"),
            F.count("*").alias("games"),
            F.count_if("won").alias("wins"),
        )
    )
    player_window = Window.partitionBy("puuid").orderBy("period")
    gap_millis = F.unix_millis("first_start") - F.unix_millis(
        F.lag("last_start").over(player_window)
    )
    return (
        period_stats.withColumn(
            "opens", F.when(gap_millis <= 60_000 * gap_minutes, 0).otherwise(1)
        )
        .withColumn("session_number", F.sum("opens").over(player_window))
        .groupBy("puuid", "session_number")
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            F.sum("games").alias("games"),
            F.sum("wins").alias("wins"),
        )
    )


def run_player_recent_form(
    spark: SparkSession, data_dir: str, recent_games: int = 10
) -> DataFrame:
    """Report each player's recent and career win rates after every game."""
    return player_recent_form(
        *read_tables(spark, data_dir, "participants", "match_headers"), recent_games
    )


def run_player_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each player's longest and current streaks."""
    return player_streaks(
        *read_tables(spark, data_dir, "participants", "match_headers")
    )


def run_play_sessions(
    spark: SparkSession, data_dir: str, gap_minutes: int = 90
) -> DataFrame:
    """Group each player's games into play sessions."""
    return play_sessions(
        *read_tables(spark, data_dir, "participants", "match_headers"), gap_minutes
    )
