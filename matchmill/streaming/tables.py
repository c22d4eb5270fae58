"""Streaming jobs that append deduplicated rows to the stored tables.

A duplicate may arrive months after the original, so rows are deduplicated against the target table itself. Each
micro-batch writes only new rows and reads only the Parquet pages that could contain its ids. The resulting small
files are compacted periodically.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from matchmill.functions.json_values import allow_duplicate_json_keys
from matchmill.plans.extract import append_to_extract
from matchmill.plans.merge import is_merged, merge_into
from matchmill.sources.scratch import cached
from matchmill.sources.tables import create_empty_dataframe
from matchmill.sources.warehouse import (
    Warehouse,
    open_input,
    open_output,
    open_working_copy,
)
from matchmill.streaming.runner import read_stream, start


def ingest_documents(
    match_documents: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Run `append_to_extract` on each micro-batch of documents."""
    allow_duplicate_json_keys(output.spark)
    return start(
        match_documents,
        output,
        "ingest_documents",
        lambda df: append_to_extract(df, output),
        every=every,
    )


def start_extract_merge(
    extract: DataFrame, target: Warehouse, table: str, every: str | None = None
) -> StreamingQuery:
    """Merge an extract stream into a table. The first batch rewrites it with the evolved schema; later ones append."""

    def merge_batch(batch_df: DataFrame) -> None:
        with cached(batch_df):
            merge_into(target, {table: batch_df})

    return start(extract, target, f"merge_{table}", merge_batch, every=every)


def run_stream_ingest_documents(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream match documents into the three stored tables and return the participants when the query ends."""
    documents = read_stream(spark, data_dir, "match_documents", files_per_batch)
    output = open_output(spark, out_dir)
    ingest_documents(documents, output, every).awaitTermination()
    if not output.has("participants"):
        append_to_extract(create_empty_dataframe(spark, documents.schema), output)
    return output.read("participants")


def run_stream_merge_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Merge ``match_headers_extract`` files into ``match_headers`` as they arrive and return the merged table."""
    extract = read_stream(spark, data_dir, "match_headers_extract", files_per_batch)
    target = open_working_copy(open_input(spark, data_dir), out_dir, ["match_headers"])
    start_extract_merge(extract, target, "match_headers", every).awaitTermination()
    if not is_merged(target, "match_headers"):
        merge_into(
            target, {"match_headers": create_empty_dataframe(spark, extract.schema)}
        )
    return target.read("match_headers")
