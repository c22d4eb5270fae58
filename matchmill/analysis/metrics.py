"""Statistics for the six performance metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import all_not_null
from matchmill.functions.measures import has_multiple_values
from matchmill.operators.joins import broadcast_or_salted_join
from matchmill.operators.order_statistics import values_at_ranks
from matchmill.sources.schemas import METRICS
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import read_table

GOLD = "gold_earned"
DAMAGE = "total_damage_to_champions"
VISION = "vision_score"
# Interquartile range (IQR) multiplier for Tukey's outer ("far out") fences.
OUTLIER_FENCE_MULTIPLIER = 3
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def metric_win_correlation(participants: DataFrame) -> DataFrame:
    """Compute each metric's mean in wins and in losses, and its Pearson correlation with winning, over distinct rows.

    The outcome is binary, so the point-biserial formula applies: it needs only the two means, the proportion of wins
    and the metric's standard deviation.
    """
    won = F.col("win")
    value = F.when(F.isnotnull("win"), F.col("value"))
    win_fraction = F.col("share_won")
    metric_values = participants.distinct().unpivot(
        "win", list(METRICS), "metric", "value"
    )
    metric_names = participants.sparkSession.range(1).select(
        F.explode(F.lit(list(METRICS))).alias("metric")
    )
    statistics = (
        metric_values.unionByName(metric_names, allowMissingColumns=True)
        .groupBy("metric")
        .agg(
            F.count(value).alias("rows_count"),
            F.avg(F.when(won, value)).alias("mean_won"),
            F.avg(F.when(~won, value)).alias("mean_lost"),
            F.avg(F.when(value.isNotNull(), won.cast("int"))).alias("share_won"),
            F.when(has_multiple_values(value), F.stddev_pop(value)).alias("spread"),
        )
    )
    correlation = F.try_divide(
        (F.col("mean_won") - F.col("mean_lost"))
        * F.sqrt(win_fraction * (1 - win_fraction)),
        "spread",
    )
    return statistics.withColumn("correlation", correlation).drop("share_won", "spread")


def performance_outliers(participants: DataFrame, min_games: int = 10) -> DataFrame:
    """Return distinct rows whose damage is outside the Tukey fences computed from their champion's exact quartiles."""
    validate_positive_ints(min_games=min_games)
    valid_rows = participants.filter(
        all_not_null("champion", DAMAGE)
    ).withColumnRenamed(DAMAGE, "damage")
    quartiles = values_at_ranks(
        valid_rows.distinct(),
        ["champion"],
        "damage",
        q1=lambda n: F.ceil(n / 4),
        q3=lambda n: F.ceil(3 * n / 4),
    )
    eligible_quartiles = checkpoint_dataframe(
        quartiles.filter(F.col("values_count") >= min_games).drop("values_count")
    )
    q1 = F.col("q1").cast("decimal(19,0)")
    q3 = F.col("q3").cast("decimal(19,0)")
    is_inlier = F.col("damage").between(
        q1 - OUTLIER_FENCE_MULTIPLIER * (q3 - q1),
        q3 + OUTLIER_FENCE_MULTIPLIER * (q3 - q1),
    )
    # This second pass filters before deduplicating, so it shuffles only the outliers.
    outliers = (
        broadcast_or_salted_join(valid_rows, eligible_quartiles, "champion")
        .filter(~is_inlier)
        .distinct()
    )
    return outliers.select("match_id", "puuid", "champion", "damage", "q1", "q3")


def approx_metric_percentiles(
    participants: DataFrame, accuracy: int = 2000
) -> DataFrame:
    """Estimate gold, damage and vision percentiles per champion, with a relative rank error of ``1 / accuracy``."""
    validate_positive_ints(accuracy=accuracy)
    estimates = (
        participants.unpivot("champion", [GOLD, DAMAGE, VISION], "metric", "value")
        .filter(all_not_null("champion", "value"))
        .groupBy("champion", "metric")
        .agg(
            F.count("*").alias("values_count"),
            F.percentile_approx("value", list(PERCENTILES.values()), accuracy).alias(
                "found"
            ),
        )
    )
    percentile_columns = {
        name: F.col("found")[index] for index, name in enumerate(PERCENTILES)
    }
    return estimates.withColumns(percentile_columns).drop("found")


def fit_damage_gold_regression(
    participants: DataFrame, min_games: int = 10
) -> DataFrame:
    """Fit a least-squares regression of damage on gold per champion, over distinct rows. Undefined values are null."""
    validate_positive_ints(min_games=min_games)
    slope = F.when(
        has_multiple_values(GOLD),
        F.when(has_multiple_values(DAMAGE), F.regr_slope(DAMAGE, GOLD)).otherwise(0.0),
    )
    return (
        participants.filter(all_not_null("champion", GOLD, DAMAGE))
        .distinct()
        .groupBy("champion")
        .agg(
            F.count("*").alias("games"),
            slope.alias("slope"),
            (F.avg(DAMAGE) - slope * F.avg(GOLD)).alias("intercept"),
            F.when(
                has_multiple_values(DAMAGE), slope * F.regr_slope(GOLD, DAMAGE)
            ).alias("r_squared"),
        )
        .filter(F.col("games") >= min_games)
    )


def run_metric_win_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each performance metric and winning."""
    return metric_win_correlation(read_table(spark, data_dir, "participants"))


def run_performance_outliers(
    spark: SparkSession, data_dir: str, min_games: int = 10
) -> DataFrame:
    """Find rows whose damage is an outlier for their champion."""
    return performance_outliers(read_table(spark, data_dir, "participants"), min_games)


def run_approx_metric_percentiles(
    spark: SparkSession, data_dir: str, accuracy: int = 2000
) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each champion's gold, damage and vision."""
    return approx_metric_percentiles(
        read_table(spark, data_dir, "participants"), accuracy
    )


def run_damage_gold_regression(
    spark: SparkSession, data_dir: str, min_games: int = 10
) -> DataFrame:
    """Fit a linear regression of damage on gold for each champion."""
    return fit_damage_gold_regression(
        read_table(spark, data_dir, "participants"), min_games
    )
