"""Elo ratings for team play, updated once a week.

All matches in a week use the ratings from the start of that week, so only the weeks are processed sequentially. Each
updated rating is keyed by the player's next active week, so a week reads and writes only its active players, and the
total number of rows written never exceeds the number of participant rows.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.facts import get_match_start_times
from matchmill.functions.times import start_of_week, utc_day
from matchmill.operators.joins import salted_join, skew_join
from matchmill.sources.schemas import BOT
from matchmill.sources.scratch import AppendOnlyStagingTable, staged
from matchmill.sources.tables import read_tables

# Elo parameters: the initial rating, the K-factor (maximum change per match), and the rating gap for 10:1 odds.
INITIAL_RATING = 1500.0
MAX_CHANGE = 16
TENFOLD_LEAD = 400
# If any match id in a week has more rows than this, use a join instead of a window, as a join can split the hot key.
MAX_ROWS_IN_WINDOW = 10_000


def select_rated_participants(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Return ``match_id, puuid, win, week, rows`` for matches with a start time, winners and losers, and no bots."""
    player_results = participants.select("match_id", "puuid", "win").dropna()
    is_eligible = (
        F.bool_or("win") & ~F.bool_and("win") & ~F.bool_or(F.col("puuid") == BOT)
    )
    match_weeks = (
        player_results.groupBy("match_id")
        .agg(is_eligible.alias("fair"), F.count("*").alias("rows"))
        .filter("fair")
        .join(get_match_start_times(match_headers), "match_id")
        .select(
            "match_id",
            F.unix_date(start_of_week(utc_day("start_time"))).alias("week"),
            "rows",
        )
    )
    return salted_join(player_results, match_weeks, "match_id").distinct()


def update_weekly_ratings(
    ratings: DataFrame, player_results: DataFrame, has_hot_match: bool
) -> DataFrame:
    """Apply one week's results to the existing ratings and return ``puuid, next_week, games, rating`` for its players."""
    rated = skew_join(player_results, ratings, "puuid", "left").fillna(
        {"games": 0, "rating": INITIAL_RATING}
    )
    winner_avg = F.expr("avg(if(win, rating, NULL))")
    loser_avg = F.expr("avg(if(win, NULL, rating))")
    if has_hot_match:
        rated = skew_join(
            rated,
            rated.groupBy("match_id").agg((winner_avg - loser_avg).alias("lead")),
            "match_id",
        )
    else:
        match_window = Window.partitionBy("match_id")
        rated = rated.withColumn(
            "lead", winner_avg.over(match_window) - loser_avg.over(match_window)
        )
    rating_delta = F.expr(
        f"if(win, 1, -1) * {MAX_CHANGE} / (1 + pow(10, lead / {TENFOLD_LEAD}))"
    )
    return rated.groupBy("puuid", "next_week").agg(
        (F.max("games") + F.count("*")).alias("games"),
        (F.max("rating") + F.sum(rating_delta)).alias("rating"),
    )


def weekly_player_ratings(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Return each player's number of rated games and their rating after the last week."""
    player_results = select_rated_participants(participants, match_headers)
    # Both the per-player set and the rows collected to the driver are bounded by the number of calendar weeks.
    active_weeks = player_results.groupBy("puuid").agg(
        F.collect_set("week").alias("weeks")
    )
    next_week = F.array_min(F.filter("weeks", lambda week: week > F.col("week")))
    player_results = (
        skew_join(player_results, active_weeks, "puuid")
        .withColumn("next_week", next_week)
        .drop("weeks")
    )
    player_results = staged(player_results.hint("rebalance", "week"), "week")
    ratings_table = AppendOnlyStagingTable(
        player_results.sparkSession,
        "puuid string, next_week int, games long, rating double",
    )
    for week, max_match_rows in sorted(
        player_results.groupBy("week").agg(F.max("rows")).collect()
    ):
        current_ratings = (
            ratings_table.read().filter(F.col("next_week") == week).drop("next_week")
        )
        updated_ratings = update_weekly_ratings(
            current_ratings,
            player_results.filter(F.col("week") == week),
            max_match_rows > MAX_ROWS_IN_WINDOW,
        )
        ratings_table.add(updated_ratings.sortWithinPartitions("next_week"))
    return ratings_table.read().filter(F.isnull("next_week")).drop("next_week")


def run_weekly_player_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute player ratings week by week, accounting for teammate and opponent strength."""
    return weekly_player_ratings(
        *read_tables(spark, data_dir, "participants", "match_headers")
    )
