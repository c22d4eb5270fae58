"""Champion performance by region, patch and match duration.

Window functions here run on rows already aggregated per champion, so partition size is independent of input size.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.facts import aggregate_champion_results, build_lineups
from matchmill.functions.columns import all_not_null
from matchmill.functions.measures import percent, win_rate
from matchmill.functions.regions import region_of
from matchmill.operators.ranking import top_per_group
from matchmill.sources.tables import read_table, read_tables

# The patch is the major and minor components of a version such as 31.9.428.1263.
PATCH_PATTERN = r"^([0-9]{1,9})\.([0-9]{1,9})(?:\.|\z)"
DURATION_BUCKET_MINUTES = 10
LAST_BUCKET_START_MINUTE = 40


def region_top_champions(participants: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each region's most picked champions over distinct rows, with their regional and global pick shares."""
    counts = (
        participants.filter(all_not_null("match_id", "champion"))
        .distinct()
        .groupBy(region_of().alias("region"), "champion")
        .agg(F.count("*").alias("games"), win_rate().alias("win_rate"))
    )
    total_games = F.sum("games")
    shares = counts.withColumns(
        {
            "pick_share": percent(
                "games", total_games.over(Window.partitionBy("region"))
            ),
            "overall_share": percent(
                total_games.over(Window.partitionBy("champion")),
                counts.agg(total_games).scalar(),
            ),
        }
    )
    return top_per_group(
        shares, "region", "games", "champion", top_n, "pick_rank"
    ).select(
        "region",
        "pick_rank",
        "champion",
        "games",
        "pick_share",
        "overall_share",
        "win_rate",
    )


def get_match_patches(match_headers: DataFrame) -> DataFrame:
    """Return the lowest recorded patch for each match as ``match_id, major, minor``."""
    version_parts = [
        F.regexp_extract("game_version", PATCH_PATTERN, group)
        .try_cast("int")
        .alias(name)
        for group, name in enumerate(("major", "minor"), start=1)
    ]
    return (
        match_headers.filter(F.col("game_version").rlike(PATCH_PATTERN))
        .groupBy("match_id")
        .agg(F.min(F.struct(*version_parts)).alias("patch"))
        .select("match_id", "patch.*")
    )


def champion_patch_trends(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Compute pick and win rates per patch and champion, and their change since the champion's previous patch.

    A champion picked by both teams counts as two games, but the match counts once towards its pick rate.
    """
    champion = F.col("champion")
    won = F.array_contains("winners", champion)
    lost = F.array_contains("losers", champion)
    # Every match has exactly one champion at index 0 of slice 0, so matches per patch can be counted in the same pass.
    counts = (
        build_lineups(participants)
        .join(get_match_patches(match_headers), "match_id")
        .select(
            "*",
            F.posexplode(F.array_union("winners", "losers")).alias("index", "champion"),
        )
        .groupBy("major", "minor", "champion")
        .agg(
            (F.count_if(won) + F.count_if(lost)).alias("games"),
            F.count_if(won).alias("wins"),
            F.count("*").alias("matches"),
            F.count_if((F.col("index") == 0) & (F.col("slice") == 0)).alias(
                "matches_led"
            ),
        )
    )
    patch_match_count = F.sum("matches_led").over(Window.partitionBy("major", "minor"))
    rates = counts.select(
        "major",
        "minor",
        "champion",
        "games",
        percent("matches", patch_match_count).alias("pick_rate"),
        percent("wins", "games").alias("win_rate"),
    )
    patch_window = Window.partitionBy("champion").orderBy("major", "minor")
    return rates.withColumns(
        {
            f"{rate}_change": F.col(rate) - F.lag(rate).over(patch_window)
            for rate in ("pick_rate", "win_rate")
        }
    )


def champion_win_rate_by_length(
    participants: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Compute each champion's win rate overall and per ten-minute duration bucket. The last bucket is open-ended."""
    bucket_start = (
        F.floor(F.max("game_duration") / (60 * DURATION_BUCKET_MINUTES))
        * DURATION_BUCKET_MINUTES
    )
    match_buckets = (
        match_headers.filter(F.col("game_duration") > 0)
        .groupBy("match_id")
        .agg(
            F.least(bucket_start, F.lit(LAST_BUCKET_START_MINUTE))
            .cast("int")
            .alias("from_minute")
        )
    )
    champion_window = Window.partitionBy("champion")
    return aggregate_champion_results(
        build_lineups(participants).join(match_buckets, "match_id"), "from_minute"
    ).withColumns(
        {
            "win_rate": percent("wins", "games"),
            "overall_win_rate": percent(
                F.sum("wins").over(champion_window),
                F.sum("games").over(champion_window),
            ),
        }
    )


def run_region_top_champions(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Rank each region's most picked champions and compare their regional and global pick shares."""
    return region_top_champions(read_table(spark, data_dir, "participants"), top_n)


def run_champion_patch_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patch-over-patch changes in each champion's pick and win rates."""
    return champion_patch_trends(
        *read_tables(spark, data_dir, "participants", "match_headers")
    )


def run_champion_win_rate_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each champion's win rate by match duration."""
    return champion_win_rate_by_length(
        *read_tables(spark, data_dir, "participants", "match_headers")
    )
