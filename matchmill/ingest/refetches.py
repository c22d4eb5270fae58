"""Analyze repeated match requests: retry success rates and changes between document versions."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.functions.measures import percent
from matchmill.ingest.documents import HEADER_KEYS, PARTICIPANT_KEYS, parse_documents
from matchmill.sources.schemas import STATUS_OK
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import read_table


def fetch_retry_outcomes(match_documents: DataFrame) -> DataFrame:
    """Summarize retries, recoveries and mean time to recovery for matches whose first request failed.

    Results are grouped by the first request's status, showing which failures are worth spending API quota to retry.
    """
    request_stats = match_documents.groupBy("match_id").agg(
        F.min_by("status", F.struct("fetched_at", "fetch_id")).alias("first_status"),
        F.count("*").alias("requests"),
        F.min("fetched_at").alias("asked_at"),
        F.min(F.when(F.col("status") == STATUS_OK, F.col("fetched_at"))).alias(
            "served_at"
        ),
    )
    return (
        request_stats.filter(~F.col("first_status").eqNullSafe(STATUS_OK))
        .groupBy("first_status")
        .agg(
            F.count("*").alias("matches_count"),
            F.count_if(F.col("requests") > 1).alias("retried"),
            F.count("served_at").alias("recovered"),
            (F.avg(F.unix_micros("served_at") - F.unix_micros("asked_at")) / 1e6).alias(
                "avg_wait_seconds"
            ),
        )
        .withColumn("recovery_rate", percent("recovered", "retried"))
    )


def document_corrections(match_documents: DataFrame) -> DataFrame:
    """Return one row per value that differs between a match's first and last usable documents by ``fetch_id``.

    Participants are matched on ``puuid`` and its 1-based ``occurrence`` in the list, so reordering players is not a
    change. ``change`` is 'changed', or 'added' or 'removed' for all values of a participant present in only one
    version. Header rows have a null ``puuid`` and ``occurrence``.

    Both versions of a corrected participant are stored, so this report explains duplicate keys after an extraction.
    """
    version = F.struct("fetch_id", *HEADER_KEYS, "participants")
    first, last = F.col("first"), F.col("last")
    refetched = checkpoint_dataframe(
        parse_documents(match_documents)
        .filter("usable")
        .groupBy("match_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("last"))
        .filter(first["fetch_id"] != last["fetch_id"])
    )
    headers = refetched.select(
        "match_id", F.lit("changed").alias("change"), _pair_field_values(HEADER_KEYS)
    )
    occurrence_window = Window.partitionBy("match_id", "copy", "seat.puuid").orderBy(
        "place"
    )
    change_type = (
        F.when(first.isNull(), "added")
        .when(last.isNull(), "removed")
        .otherwise("changed")
    )
    participant_lists = F.posexplode(
        F.array(first["participants"], last["participants"])
    ).alias("copy", "seats")
    participants = (
        refetched.select("match_id", participant_lists)
        .select("match_id", "copy", F.posexplode("seats").alias("place", "seat"))
        .withColumn("occurrence", F.row_number().over(occurrence_window))
        .groupBy("match_id", "seat.puuid", "occurrence")
        .agg(
            *[
                F.max(F.when(F.col("copy") == i, F.col("seat"))).alias(name)
                for i, name in enumerate(("first", "last"))
            ]
        )
        .select(
            "match_id",
            "puuid",
            "occurrence",
            change_type.alias("change"),
            _pair_field_values(list(PARTICIPANT_KEYS)[1:]),
        )
    )
    is_different = (F.col("change") != "changed") | ~F.col("old_value").eqNullSafe(
        F.col("new_value")
    )
    return participants.unionByName(headers, allowMissingColumns=True).filter(
        is_different
    )


def _pair_field_values(field_names: Iterable[str]) -> Column:
    """Unpivot the given fields of the ``first`` and ``last`` structs into rows of old and new string values."""
    pairs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col("first")[name].cast("string").alias("old_value"),
            F.col("last")[name].cast("string").alias("new_value"),
        )
        for name in field_names
    ]
    return F.inline(F.array(*pairs))


def run_fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often retries succeeded for each failure status."""
    return fetch_retry_outcomes(read_table(spark, data_dir, "match_documents"))


def run_document_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the values that changed when a match was refetched."""
    return document_corrections(read_table(spark, data_dir, "match_documents"))
