"""Reports on match headers: duration, mode, version and day. Duplicate rows are counted unless stated otherwise."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.measures import two_decimals
from matchmill.functions.regions import region_of
from matchmill.functions.times import instant_of, utc_day
from matchmill.operators.order_statistics import values_at_ranks
from matchmill.operators.ranking import top
from matchmill.reports.inspection import value_counts
from matchmill.sources.tables import read_table


def match_details(match_headers: DataFrame) -> DataFrame:
    """Return every header row with its duration in minutes and its start time as a timestamp."""
    return match_headers.select(
        "match_id",
        "game_mode",
        "game_version",
        "game_duration",
        two_decimals(F.col("game_duration") / 60).alias("duration_min"),
        instant_of(F.col("game_start_ts")).alias("game_start_time"),
    )


def duration_histogram(match_headers: DataFrame, bins: int = 40) -> DataFrame:
    """Count rows in equal-width bins between the minimum and maximum duration, in minutes. Empty bins are omitted.

    Durations are binned as whole hundredths of a minute, so floating-point error cannot put a match in the wrong bin.
    """
    validate_positive_ints(bins=bins)
    hundredths = F.round(F.col("game_duration").cast("decimal(19,0)") * 100 / 60).cast(
        "decimal(21,0)"
    )
    durations = (
        match_headers.filter(F.isnotnull("game_duration"))
        .groupBy("game_duration")
        .agg(F.count("*").alias("matches"))
        .select(hundredths.alias("length"), "matches")
    )
    extent = durations.agg(
        F.struct(
            F.min("length").alias("low"),
            (F.max("length") - F.min("length")).alias("span"),
        )
    )
    lower_bound = F.col("extent.low")
    span = F.col("extent.span")
    bin_idx = F.call_function(
        "div", (F.col("length") - lower_bound) * bins, F.greatest(span, F.lit(1))
    )

    def bin_edge(index: Column) -> Column:
        return (lower_bound.cast("double") + index * span.cast("double") / bins) / 100

    return (
        durations.withColumn("extent", extent.scalar())
        .groupBy(F.least(bin_idx, F.lit(bins - 1)).cast("int").alias("bin"), "extent")
        .agg(F.sum("matches").alias("matches_count"))
        .select(
            "bin",
            bin_edge(F.col("bin")).alias("bin_start"),
            bin_edge(F.col("bin") + 1).alias("bin_end"),
            "matches_count",
        )
        .orderBy("bin")
    )


def game_mode_counts(match_headers: DataFrame) -> DataFrame:
    """Count rows per game mode, most frequent first. Null modes form their own group."""
    counts = match_headers.groupBy("game_mode").agg(F.count("*").alias("cnt"))
    return counts.orderBy(F.desc("cnt"), F.asc_nulls_last("game_mode"))


def region_match_counts(match_headers: DataFrame) -> DataFrame:
    """Count rows per region, most frequent first."""
    return value_counts(match_headers.select(region_of().alias("region")), "region")


def top_game_versions(match_headers: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the top game versions by row count, grouped by the full version string."""
    return top(
        match_headers.groupBy("game_version").agg(F.count("*").alias("cnt")),
        "cnt",
        "game_version",
        top_n,
    )


def game_date() -> Column:
    """Return the UTC start date of a header row."""
    return utc_day(instant_of(F.col("game_start_ts"))).alias("game_date")


def matches_by_day(match_headers: DataFrame) -> DataFrame:
    """Count rows per UTC date, in ascending date order with nulls last. Dates without matches are omitted."""
    counts = match_headers.groupBy(game_date()).agg(F.count("*").alias("matches_count"))
    return counts.orderBy(F.asc_nulls_last("game_date"))


def region_mode_totals(match_headers: DataFrame) -> DataFrame:
    """Return match counts with mean and exact median duration in seconds, over the cube of region and mode.

    Each distinct header row with a non-null id counts once. ``level`` distinguishes a subtotal from a null-mode group.
    """
    keys = ["level", "region", "game_mode"]
    region = F.col("region")
    mode = F.col("game_mode")
    rolled_up = F.lit(None).cast("string")
    grouping_sets = {
        "region_mode": (region, mode),
        "region": (region, rolled_up),
        "mode": (rolled_up, mode),
        "all": (rolled_up, rolled_up),
    }
    group_keys = [
        F.struct(*map(Column.alias, (F.lit(level), *dims), keys))
        for level, dims in grouping_sets.items()
    ]
    exploded = (
        match_headers.filter(F.isnotnull("match_id"))
        .distinct()
        .withColumn("region", region_of())
        .select(
            F.explode(F.array(*group_keys)).alias("group"), "match_id", "game_duration"
        )
    )
    totals = exploded.groupBy("group").agg(
        F.count_distinct("match_id").alias("matches_count"),
        F.avg("game_duration").alias("avg_duration"),
    )
    median_bounds = values_at_ranks(
        exploded,
        ["group"],
        "game_duration",
        lower=lambda n: F.ceil(n / 2),
        upper=lambda n: F.floor(n / 2) + 1,
    )
    median = (F.col("lower").cast("double") + F.col("upper")) / 2
    return totals.join(median_bounds, "group", "left").select(
        "group.*", "matches_count", "avg_duration", median.alias("median_duration")
    )


def run_match_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every match with its duration in minutes and its start time."""
    return match_details(read_table(spark, data_dir, "match_headers"))


def run_duration_histogram(
    spark: SparkSession, data_dir: str, bins: int = 40
) -> DataFrame:
    """Return a histogram of match durations."""
    return duration_histogram(read_table(spark, data_dir, "match_headers"), bins)


def run_game_mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per game mode."""
    return game_mode_counts(read_table(spark, data_dir, "match_headers"))


def run_region_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per region."""
    return region_match_counts(read_table(spark, data_dir, "match_headers"))


def run_top_game_versions(
    spark: SparkSession, data_dir: str, top_n: int = 20
) -> DataFrame:
    """Return the most played game versions."""
    return top_game_versions(read_table(spark, data_dir, "match_headers"), top_n)


def run_matches_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches per UTC start date."""
    return matches_by_day(read_table(spark, data_dir, "match_headers"))


def run_region_mode_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts and durations by region and mode, with subtotals."""
    return region_mode_totals(read_table(spark, data_dir, "match_headers"))
