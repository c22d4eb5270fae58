"""Flag matches that were listed in a match history but not successfully fetched within an hour.

A stream-stream outer join would need a watermark and could not retract a flag when the document arrives days late.
Instead, an unmatched listing is flagged on arrival, and the flag is deleted once an on-time fetch record arrives.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchmill.arguments import validate_positive_ints
from matchmill.concurrency import execute_concurrently
from matchmill.functions.columns import first_elements
from matchmill.operators.joins import prefilter_by_keys, skew_join
from matchmill.sources.compaction import compact_if_needed
from matchmill.sources.layout import cluster_tables, match_id_prefix
from matchmill.sources.schemas import STATUS_OK
from matchmill.sources.scratch import cached
from matchmill.sources.warehouse import Warehouse, open_output
from matchmill.streaming.parts import HashPartitionedTable
from matchmill.streaming.runner import read_stream, start

ALLOWED_DELAY = timedelta(hours=1)
SERVED_TABLE = "served_matches"


def build_crawl_events(
    histories: DataFrame, match_documents: DataFrame, depth: int = 10
) -> DataFrame:
    """Union the first ``depth`` listings of each history (``listed_at``) with successful fetches (``served_at``)."""
    validate_positive_ints(depth=depth)
    listed_ids = F.array_distinct(F.array_compact(first_elements("match_ids", depth)))
    listings = histories.select(
        "history_id",
        F.explode(listed_ids).alias("match_id"),
        "puuid",
        F.col("fetched_at").alias("listed_at"),
    )
    fetches = match_documents.filter(F.col("status") == STATUS_OK)
    return listings.unionByName(
        fetches.select("match_id", F.col("fetched_at").alias("served_at")), True
    )


def open_unfetched_table(output: Warehouse) -> HashPartitionedTable:
    """Open the table of flagged listings, in which rows are co-located by match id prefix."""
    schema = "history_id long, match_id string, puuid string, listed_at timestamp"
    return HashPartitionedTable(output, "unfetched_matches", schema, match_id_prefix())


def update_unfetched_flags(events: DataFrame, output: Warehouse) -> None:
    """Flag listings with no on-time fetch in a `build_crawl_events` batch, and clear flags the batch resolves."""
    flags = open_unfetched_table(output)
    compact_if_needed(output, [SERVED_TABLE])
    with cached(events):
        new_fetches = fetches = events.filter(F.isnotnull("served_at")).select(
            "match_id", "served_at"
        )
        if output.has(SERVED_TABLE):
            fetches = new_fetches.unionByName(
                prefilter_by_keys(output.read(SERVED_TABLE), events, "match_id")
            )

        def update_flags() -> None:
            partitions = flags.parts_of(events)
            first_fetches = fetches.groupBy("match_id").agg(
                F.min("served_at").alias("at")
            )
            listings = flags.read(partitions).unionByName(
                events.filter(F.isnotnull("listed_at")).drop("served_at")
            )
            fetched_on_time = (
                F.col("at") <= F.col("listed_at") + ALLOWED_DELAY
            ).eqNullSafe(True)
            unfetched = skew_join(listings, first_fetches, "match_id", "left").filter(
                ~fetched_on_time
            )
            flags.rewrite(unfetched.drop("at").distinct(), partitions)

        execute_concurrently(
            output.spark,
            update_flags,
            lambda: output.append(cluster_tables({SERVED_TABLE: new_fetches})),
        )


def start_unfetched_monitor(
    events: DataFrame, output: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that runs `update_unfetched_flags` on each micro-batch of `build_crawl_events`."""
    open_unfetched_table(output).create_if_absent()
    return start(
        events,
        output,
        "unfetched_matches",
        lambda batch: update_unfetched_flags(batch, output),
        every=every,
    )


def run_stream_unfetched_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the table of listed matches that the crawler did not fetch within an hour."""
    histories = read_stream(spark, data_dir, "histories", files_per_batch)
    documents = read_stream(spark, data_dir, "match_documents", files_per_batch)
    output = open_output(spark, out_dir)
    start_unfetched_monitor(
        build_crawl_events(histories, documents), output, every
    ).awaitTermination()
    return open_unfetched_table(output).read()
