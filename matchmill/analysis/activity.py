"""Active player counts and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.facts import with_start_time
from matchmill.functions.measures import percent
from matchmill.functions.regions import region_of
from matchmill.functions.times import start_of_week, utc_day
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output

SKETCH_TABLE = "daily_player_sketches"
# 2^14 registers give a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def _get_player_activity(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    player_matches = participants.filter(F.isnotnull("puuid")).select(
        "match_id", "puuid"
    )
    return with_start_time(player_matches, match_headers).withColumn(
        "day", utc_day("start_time")
    )


def weekly_retention(participants: DataFrame, match_headers: DataFrame) -> DataFrame:
    """Group players into cohorts by first active week, and compute each cohort's weekly active count and retention."""
    cohort_week = F.col("weeks")[0]
    cohort_activity = (
        _get_player_activity(participants, match_headers)
        .groupBy("puuid")
        .agg(F.sort_array(F.collect_set(start_of_week("day"))).alias("weeks"))
        .select(cohort_week.alias("cohort_week"), F.explode("weeks").alias("week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_later"),
        )
        .agg(F.count("*").alias("active_players"))
    )
    cohort_size = F.first("active_players").over(
        Window.partitionBy("cohort_week").orderBy("weeks_later")
    )
    return cohort_activity.withColumns(
        {
            "cohort_size": cohort_size,
            "retention": percent("active_players", cohort_size),
        }
    )


def daily_player_sketches(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Build daily HyperLogLog player sketches as ``region, day, players``. Sketches merge without double counting."""
    # Hash the id first: the sketch ignores empty strings, which are valid ids here.
    return (
        _get_player_activity(participants, match_headers)
        .groupBy(region_of().alias("region"), "day")
        .agg(F.hll_sketch_agg(F.xxhash64("puuid"), SKETCH_PRECISION).alias("players"))
    )


def active_players(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and all-time distinct players per region, using only the daily sketches."""
    period_starts = {
        "day": F.col("day"),
        "week": start_of_week("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    ]
    return (
        sketches.select("region", F.inline(F.array(*periods)), "players")
        .groupBy("region", "period", "period_start")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("players")).alias("players_estimate")
        )
    )


def run_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new players."""
    return weekly_retention(
        *read_tables(spark, data_dir, "participants", "match_headers")
    )


def run_approx_active_players(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and all-time active players. Writes ``daily_player_sketches`` for other rollups."""
    sketches = daily_player_sketches(
        *read_tables(spark, data_dir, "participants", "match_headers")
    )
    output = open_output(spark, out_dir)
    output.replace({SKETCH_TABLE: sketches})
    return active_players(output.read(SKETCH_TABLE))
