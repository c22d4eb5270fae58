"""Compute the crawl frontier: the matches that still need to be fetched."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.sources.schemas import STATUS_OK
from matchmill.sources.tables import read_tables


def crawl_frontier(
    histories: DataFrame, match_documents: DataFrame, match_headers: DataFrame
) -> DataFrame:
    """Return matches listed in any history that have been neither stored nor successfully fetched.

    Each row includes the number of players listing the match and the number of previous attempts. All three inputs
    are reduced to one row per match before the joins.
    """
    listed_matches = (
        histories.select(
            F.explode("match_ids").alias("match_id"), "puuid", "fetched_at"
        )
        .filter(F.isnotnull("match_id"))
        .groupBy("match_id")
        .agg(
            F.count_distinct("puuid").alias("listed_by"),
            F.min("fetched_at").alias("first_listed_at"),
        )
    )
    request_stats = match_documents.groupBy("match_id").agg(
        F.count("*").alias("attempts"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"),
        F.bool_or(F.col("status") == STATUS_OK).alias("served"),
    )
    stored_matches = match_headers.select(
        "match_id", F.lit(True).alias("stored")
    ).distinct()
    return (
        listed_matches.join(request_stats, "match_id", "left")
        .join(stored_matches, "match_id", "left")
        .filter(~F.coalesce("stored", "served", F.lit(False)))
        .select(
            *listed_matches.columns,
            F.coalesce("attempts", F.lit(0)).alias("attempts"),
            "last_status"
        )
    )


def run_crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed matches that a resumed crawl still needs to request."""
    return crawl_frontier(
        *read_tables(spark, data_dir, "histories", "match_documents", "match_headers")
    )
