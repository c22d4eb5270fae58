"""League point history derived from ladder snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.facts import games, sightings
from matchmill.operators.sequences import (
    lead_value,
    last_non_null,
    lag_value,
    with_running_measures,
)
from matchmill.sources.schemas import SOLO_QUEUE
from matchmill.sources.tables import read_table, read_tables


def ladder_movement(ladders: DataFrame) -> DataFrame:
    """Return each player's ladder observations with rank, changes since the previous one, and the next one's time."""
    # Each ladder is exploded from a single input row, so its window partition fits in one task.
    rank_window = Window.partitionBy("ladder_id").orderBy(F.desc("league_points"))
    points = F.col("league_points")
    rank = F.col("place")
    history = with_running_measures(
        sightings(ladders).withColumn("place", F.rank().over(rank_window)),
        ["puuid", "region", "queue"],
        ["fetched_at", "ladder_id"],
        points_before=lag_value(points),
        place_before=lag_value(rank),
        valid_to=lead_value(F.col("fetched_at")),
    )
    return history.select(
        "ladder_id",
        "puuid",
        "region",
        "queue",
        "fetched_at",
        points,
        rank,
        F.try_subtract(points, "points_before").alias("points_change"),
        (rank - F.col("place_before")).alias("place_change"),
        "valid_to",
    )


def points_at_match_time(
    participants: DataFrame,
    match_headers: DataFrame,
    ladders: DataFrame,
    queue: str = SOLO_QUEUE,
) -> DataFrame:
    """Return each game with the player's latest observed points at or before its start, or null if there are none.

    This as-of join unions games and ladder observations into one timeline and forward-fills the points, so its cost
    scales with the sum of the input sizes rather than their product.
    """
    ladder_events = sightings(ladders.filter(F.col("queue") == queue)).select(
        "puuid",
        F.col("fetched_at").alias("time"),
        F.lit(False).alias("is_game"),
        "ladder_id",
        "league_points",
    )
    game_events = games(participants, match_headers).select(
        "puuid",
        F.col("start_time").alias("time"),
        F.lit(True).alias("is_game"),
        "match_id",
    )
    timeline = with_running_measures(
        ladder_events.unionByName(game_events, allowMissingColumns=True),
        ["puuid"],
        ["time", "is_game", "ladder_id", "match_id"],
        points=last_non_null(F.col("league_points")),
        points_seen_at=last_non_null(F.when(~F.col("is_game"), F.col("time"))),
    )
    return timeline.filter("is_game").select(
        "puuid",
        "match_id",
        F.col("time").alias("start_time"),
        F.col("points").alias("league_points"),
        "points_seen_at",
    )


def run_ladder_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute changes in each player's points and rank between ladder snapshots."""
    return ladder_movement(read_table(spark, data_dir, "ladders"))


def run_points_at_match_time(
    spark: SparkSession, data_dir: str, queue: str = SOLO_QUEUE
) -> DataFrame:
    """Look up each player's league points as of the start of each game."""
    return points_at_match_time(
        *read_tables(spark, data_dir, "participants", "match_headers", "ladders"), queue
    )
