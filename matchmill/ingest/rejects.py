"""Quarantine raw responses that cannot be fully extracted, recording the reject reason for each."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.ingest.documents import validate_documents
from matchmill.operators.unions import union_by_name
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output

QUARANTINE_TABLE = "quarantine"


def _build_reject_records(
    responses: DataFrame,
    stage: str,
    source_id_col: str,
    request_key_col: str,
    reason: Column,
    rows_kept: Column,
) -> DataFrame:
    return responses.select(
        F.lit(stage).alias("stage"),
        F.col(source_id_col).alias("source_id"),
        F.col(request_key_col).alias("request_key"),
        reason.alias("reason"),
        rows_kept.alias("rows_kept"),
    )


def get_document_rejects(parsed: DataFrame) -> DataFrame:
    """Return reject records for unusable and truncated documents. ``rows_kept`` counts the retained participants."""
    rows_kept = F.coalesce(F.array_size("participants"), F.lit(0))
    return _build_reject_records(
        parsed.filter(F.isnotnull("fault")),
        "match",
        "fetch_id",
        "requested_id",
        F.col("fault"),
        rows_kept,
    )


def ingest_rejects(
    ladders: DataFrame, histories: DataFrame, match_documents: DataFrame
) -> DataFrame:
    """Return one row per invalid response, identified by ``stage`` and ``source_id``. Empty lists are valid."""
    reason = F.lit("failed_request")
    rows_kept = F.lit(0)
    return union_by_name(
        [
            _build_reject_records(
                ladders.filter(F.isnull("entries")),
                "ladder",
                "ladder_id",
                "region",
                reason,
                rows_kept,
            ),
            _build_reject_records(
                histories.filter(F.isnull("match_ids")),
                "history",
                "history_id",
                "puuid",
                reason,
                rows_kept,
            ),
            get_document_rejects(validate_documents(match_documents)),
        ]
    )


def run_ingest_rejects(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write every invalid ladder, history and match response to ``quarantine`` and return that table."""
    responses = read_tables(spark, data_dir, "ladders", "histories", "match_documents")
    output = open_output(spark, out_dir)
    output.replace({QUARANTINE_TABLE: ingest_rejects(*responses)})
    return output.read(QUARANTINE_TABLE)
