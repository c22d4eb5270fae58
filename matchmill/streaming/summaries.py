"""Small summary tables that are updated as new rows arrive.

Each is a plain aggregation that works on both batch and streaming DataFrames. Their size is bounded by the number
of time buckets or champions, so they are fully overwritten after every micro-batch.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.measures import kda, win_rate
from matchmill.functions.regions import region_of
from matchmill.functions.times import utc_hour
from matchmill.reports.matches import game_date
from matchmill.sources.schemas import STATUS_OK
from matchmill.sources.tables import create_empty_dataframe
from matchmill.sources.warehouse import open_output
from matchmill.streaming.runner import start_summary_sink, read_stream

# HTTP statuses that get their own column in the crawl health report.
STATUS_BY_OUTCOME = {"served": STATUS_OK, "rate_limited": 429, "not_found": 404}


def daily_matches(match_headers: DataFrame) -> DataFrame:
    """Return exact distinct match counts per region and UTC day. Streaming state holds one key per match and day."""
    return (
        match_headers.filter(F.isnotnull("match_id"))
        .select("match_id", game_date())
        .dropDuplicates()
        .groupBy(region_of().alias("region"), "game_date")
        .agg(F.count("*").alias("matches_count"))
    )


def running_champion_stats(participants: DataFrame) -> DataFrame:
    """Compute unrounded statistics per champion. Input rows are not deduplicated."""
    return participants.groupBy("champion").agg(
        F.count("*").alias("games"),
        F.count_if("win").alias("wins"),
        win_rate().alias("win_rate"),
        kda().alias("kda"),
        F.avg("gold_earned").alias("avg_gold"),
        F.avg("total_damage_to_champions").alias("avg_damage"),
    )


def fetch_health(match_documents: DataFrame) -> DataFrame:
    """Count requests per UTC hour by outcome. Requests with no response count as ``other_failures``."""
    status = F.col("status")
    return match_documents.groupBy(utc_hour("fetched_at").alias("hour_start")).agg(
        F.count("*").alias("requests"),
        *[
            F.count_if(status == code).alias(outcome)
            for outcome, code in STATUS_BY_OUTCOME.items()
        ],
        (F.count("*") - F.count_if(status.isin(*STATUS_BY_OUTCOME.values()))).alias(
            "other_failures"
        ),
    )


def _publish_summary(
    summary_df: DataFrame, name: str, out_dir: str | None, every: str | None
) -> DataFrame:
    output = open_output(summary_df.sparkSession, out_dir)
    start_summary_sink(summary_df, output, name, every).awaitTermination()
    if not output.has(name):
        output.replace({name: create_empty_dataframe(output.spark, summary_df.schema)})
    return output.read(name)


def run_stream_matches_by_day(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``daily_matches`` as match headers arrive, handling late and duplicate records."""
    headers = read_stream(spark, data_dir, "match_headers", files_per_batch)
    return _publish_summary(daily_matches(headers), "daily_matches", out_dir, every)


def run_stream_champion_stats(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``running_champion_stats`` as participant rows arrive."""
    participants = read_stream(spark, data_dir, "participants", files_per_batch)
    return _publish_summary(
        running_champion_stats(participants), "running_champion_stats", out_dir, every
    )


def run_stream_fetch_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``fetch_health`` to monitor rate limits and outages while the crawl runs."""
    documents = read_stream(spark, data_dir, "match_documents", files_per_batch)
    return _publish_summary(fetch_health(documents), "fetch_health", out_dir, every)
