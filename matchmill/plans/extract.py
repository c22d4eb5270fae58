"""Extract landed API responses into the three tables and a quarantine table, as a full or incremental load."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.ingest.crawl import (
    SKIPS_TABLE,
    answers,
    join_match_documents,
    join_match_histories,
    filter_successful_lookups,
    skipped,
    wanted,
)
from matchmill.ingest.documents import extract_tables, parse_documents
from matchmill.ingest.ladders import top_ladder_players
from matchmill.ingest.rejects import QUARANTINE_TABLE, get_document_rejects
from matchmill.operators.joins import prefilter_by_keys, salted_join, unseen_rows
from matchmill.operators.unions import align_to_merged_schema, row_counts
from matchmill.plans.corrections import with_matches_replaced
from matchmill.sources.compaction import compact_if_needed
from matchmill.sources.layout import cluster_tables
from matchmill.sources.schemas import SOLO_QUEUE, STORED_TABLES
from matchmill.sources.scratch import cached, checkpoint_dataframe, staged
from matchmill.sources.tables import read_table, read_tables, spread
from matchmill.sources.warehouse import Warehouse, open_output

log = logging.getLogger(__name__)

HEADER_SOURCES_TABLE = "match_header_sources"


def write_extract(
    parsed: DataFrame, output: Warehouse, **extra_tables: DataFrame
) -> dict[str, int]:
    """Write the three tables and the quarantine table from parsed documents, and return the three row counts.

    ``parsed`` is read four times, so it should be staged.
    """
    output.replace(
        {
            **cluster_tables(extract_tables(parsed)),
            QUARANTINE_TABLE: get_document_rejects(parsed),
            **extra_tables,
        }
    )
    counts = dict(row_counts(output.read_all(STORED_TABLES)).collect())
    log.info("Extracted to %s: %s", output.folder.location, counts)
    return counts


def extract_documents(match_documents: DataFrame, output: Warehouse) -> dict[str, int]:
    """Extract every landed document, parsing each once."""
    return write_extract(staged(parse_documents(match_documents)), output)


def extract_crawl(
    seeds: DataFrame,
    histories: DataFrame,
    match_documents: DataFrame,
    output: Warehouse,
    matches_per_player: int = 10,
) -> dict[str, int]:
    """Extract only the latest matches of the players in ``seeds``, and record unsuccessful lookups."""
    lookups = checkpoint_dataframe(
        join_match_histories(
            seeds.select("puuid").distinct(), histories, matches_per_player
        )
    )
    parsed = staged(parse_documents(wanted(match_documents, lookups)))
    lookups = checkpoint_dataframe(join_match_documents(lookups, answers(parsed)))
    selected = parsed.join(
        filter_successful_lookups(lookups).select("fetch_id").distinct(),
        "fetch_id",
        "left_semi",
    )
    return write_extract(
        checkpoint_dataframe(selected), output, **{SKIPS_TABLE: skipped(lookups)}
    )


def append_to_extract(
    match_documents: DataFrame, output: Warehouse, suffix: str = ""
) -> None:
    """Idempotently append new rows from the documents to the ``<name><suffix>`` tables and the quarantine table.

    The result matches what `extract_documents` would write. Fetch IDs increase in landing order, so headers are
    normally append-only; they are rewritten only when an earlier document for a match arrives out of order.
    """
    headers_table = "match_headers" + suffix
    sources_table = HEADER_SOURCES_TABLE + suffix
    # Table name -> (function that finds new rows, key used to look up stored rows).
    dedup_rules = {
        "players" + suffix: (_find_new_keys, "puuid"),
        headers_table: (_find_new_keys, "match_id"),
        "participants" + suffix: (unseen_rows, "match_id"),
        QUARANTINE_TABLE: (unseen_rows, "source_id"),
    }
    compact_if_needed(output, [*dedup_rules, sources_table])
    with cached(parse_documents(spread(match_documents))) as parsed:
        # The count materializes the cache before concurrent writes race to populate it.
        log.info("Extracting %d documents", parsed.count())
        incoming = {name + suffix: df for name, df in extract_tables(parsed).items()}
        to_append = {**incoming, QUARANTINE_TABLE: get_document_rejects(parsed)}
        for name, stored in output.read_all(
            list(filter(output.has, dedup_rules))
        ).items():
            find_new_rows, key = dedup_rules[name]
            to_append[name] = find_new_rows(
                align_to_merged_schema(to_append[name], stored), stored, key
            )
        sources = (
            parsed.filter("usable")
            .groupBy("match_id")
            .agg(F.min("fetch_id").alias("fetch_id"))
        )
        if (
            output.has(sources_table)
            and not (
                superseded := _find_superseded_matches(
                    sources, output.read(sources_table)
                )
            ).isEmpty()
        ):
            corrected = incoming[headers_table].join(
                superseded, "match_id", "left_semi"
            )
            headers = with_matches_replaced(output.read(headers_table), corrected)
            output.replace(
                cluster_tables(
                    {headers_table: headers.unionByName(to_append.pop(headers_table))}
                )
            )
        output.append(cluster_tables(to_append))
        # Write the sources last: once they are recorded, a retry would no longer correct the headers.
        output.append(cluster_tables({sources_table: sources}))


def _find_new_keys(arrivals: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    stored_keys = (
        prefilter_by_keys(stored, arrivals, key).select(key).distinct().toDF("_known")
    )
    return arrivals.join(
        stored_keys, arrivals[key].eqNullSafe(stored_keys["_known"]), "left_anti"
    )


def _find_superseded_matches(
    batch_sources: DataFrame, stored_sources: DataFrame
) -> DataFrame:
    """Return the matches whose fetch ID in this batch is lower than any previously recorded for them."""
    min_fetch_ids = (
        prefilter_by_keys(stored_sources, batch_sources, "match_id")
        .groupBy("match_id")
        .agg(F.min("fetch_id").alias("lowest_known"))
    )
    return batch_sources.join(min_fetch_ids, "match_id").filter(
        F.col("fetch_id") < F.col("lowest_known")
    )


def run_crawl_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    players_count: int = 500,
    matches_per_player: int = 10,
    queue: str = SOLO_QUEUE,
    region: str | None = None,
) -> DataFrame:
    """Write the three tables for the latest matches of each ladder's top players. Returns the participants."""
    ladders, histories, documents = read_tables(
        spark, data_dir, "ladders", "histories", "match_documents"
    )
    seeds = top_ladder_players(ladders, players_count, queue, region)
    output = open_output(spark, out_dir)
    extract_crawl(seeds, histories, documents, output, matches_per_player)
    return output.read("participants")


def run_documents_to_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the three tables for all landed documents. Returns the participants joined to their match headers."""
    output = open_output(spark, out_dir)
    extract_documents(read_table(spark, data_dir, "match_documents"), output)
    return salted_join(
        output.read("participants"), output.read("match_headers"), "match_id", "left"
    )
