"""Summary metrics for the whole dataset and for each region."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.measures import percent, total, two_decimals, win_rate
from matchmill.functions.regions import region_of, region_sort_key
from matchmill.operators.joins import broadcast_or_salted_join
from matchmill.sources.schemas import STORED_TABLES
from matchmill.sources.tables import read_table, read_tables


def overview(
    players: DataFrame, match_headers: DataFrame, participants: DataFrame
) -> DataFrame:
    """Return one row of summary metrics over ``participants`` left-joined to the other two tables.

    Duplicate keys in ``players`` or ``match_headers`` fan out the join, and the mean duration is computed over the
    joined rows. The full join is never materialized: each row is weighted by its fan-out instead.
    """
    distinct_champions, distinct_players = (
        participants.select(key).distinct() for key in ("champion", "puuid")
    )
    return overview_from_totals(
        players,
        match_headers,
        match_totals(players, participants),
        distinct_players,
        distinct_champions,
    )


def match_totals(players: DataFrame, participants: DataFrame) -> DataFrame:
    """Aggregate participant counts by match id.

    ``rows``, ``wins`` and ``losses`` count the input rows. ``seats`` and ``seats_won`` count the rows and wins after a
    left join to ``players``.
    """
    fan_out = F.coalesce("copies", F.lit(1))
    is_win = F.col("win")
    duplicate_players = (
        players.groupBy("puuid")
        .agg(F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    return (
        broadcast_or_salted_join(
            participants.select("match_id", "puuid", "win"),
            duplicate_players,
            "puuid",
            "left",
        )
        .groupBy("match_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(is_win).alias("wins"),
            F.count_if(~is_win).alias("losses"),
            F.sum(fan_out).alias("seats"),
            total(F.when(is_win, fan_out)).alias("seats_won"),
        )
    )


def overview_from_totals(
    players: DataFrame,
    match_headers: DataFrame,
    per_match: DataFrame,
    per_player: DataFrame,
    per_champion: DataFrame,
) -> DataFrame:
    """Compute `overview` from `match_totals` and any DataFrames with one row per player and one per champion."""
    fan_out = F.coalesce("copies", F.lit(1))
    headers_per_match = match_headers.groupBy("match_id").agg(
        F.count("*").alias("copies"),
        F.count("game_duration").alias("timed_copies"),
        F.sum(F.col("game_duration").cast("double")).alias("seconds"),
    )
    participant_count = F.col("seats")
    match_metrics = per_match.join(headers_per_match, "match_id", "left").agg(
        F.count("copies").alias("matches_count"),
        total(participant_count * fan_out).alias("participant_rows"),
        F.sum(F.col("seats_won") * fan_out).alias("rows_won"),
        F.try_divide(
            F.sum(participant_count * F.col("seconds")),
            F.sum(participant_count * F.col("timed_copies")),
        ).alias("mean_seconds"),
    )
    matched_players = per_player.join(players.select("puuid").distinct(), "puuid")
    return match_metrics.select(
        matched_players.agg(F.count("*")).scalar().alias("players_count"),
        "matches_count",
        "participant_rows",
        per_champion.agg(F.count("champion")).scalar().alias("champions_count"),
        two_decimals(F.col("mean_seconds") / 60).alias("avg_match_duration_min"),
        two_decimals(percent("rows_won", "participant_rows")).alias("avg_win_rate"),
    )


def win_distribution(participants: DataFrame) -> DataFrame:
    """Count participant rows by outcome, ordered 'true', 'false', then null."""
    return _order_by_outcome(participants.groupBy("win").agg(F.count("*").alias("cnt")))


def win_distribution_from_totals(per_match: DataFrame) -> DataFrame:
    """Compute `win_distribution` from the output of `match_totals`."""
    totals = per_match.agg(
        *[total(name).alias(name) for name in ("rows", "wins", "losses")]
    )
    counts = totals.selectExpr(
        "stack(3, true, wins, false, losses, null, rows - wins - losses) AS (win, cnt)"
    )
    return _order_by_outcome(counts.filter(F.col("cnt") > 0))


def _order_by_outcome(counts: DataFrame) -> DataFrame:
    return counts.withColumn("win", F.col("win").cast("string")).orderBy(
        F.desc_nulls_last("win")
    )


def region_activity(participants: DataFrame) -> DataFrame:
    """Compute unrounded metrics per region using only ``participants``."""
    return participants.groupBy(region_of().alias("region")).agg(
        F.count("*").alias("participant_rows"),
        F.count_distinct("match_id").alias("matches_count"),
        F.count_distinct("puuid").alias("players_count"),
        F.count_distinct("champion").alias("champions_count"),
        win_rate().alias("win_rate"),
    )


def region_summary(match_headers: DataFrame, participants: DataFrame) -> DataFrame:
    """Return one summary row for each region that has participants.

    Match counts and durations come from the headers. For a region without headers, the match count falls back to the
    distinct match ids in ``participants``.
    """
    header_metrics = match_headers.groupBy(region_of().alias("region")).agg(
        F.count_distinct("match_id").alias("matches_recorded"),
        two_decimals(F.avg("game_duration") / 60).alias("avg_match_duration_min"),
    )
    # Safe to broadcast: there are only four regions.
    return (
        region_activity(participants)
        .join(F.broadcast(header_metrics), "region", "left")
        .select(
            "region",
            F.coalesce("matches_recorded", "matches_count").alias("matches_count"),
            "participant_rows",
            "players_count",
            "champions_count",
            two_decimals(F.col("win_rate")).alias("win_rate"),
            "avg_match_duration_min",
        )
        .orderBy(region_sort_key(F.col("region")))
    )


def run_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics: players, matches, champions, match duration and win rate."""
    return overview(*read_tables(spark, data_dir, *STORED_TABLES))


def run_win_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participant rows by outcome: win, loss or null."""
    return win_distribution(read_table(spark, data_dir, "participants"))


def run_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report summary metrics for each region."""
    return region_summary(
        *read_tables(spark, data_dir, "match_headers", "participants")
    )
