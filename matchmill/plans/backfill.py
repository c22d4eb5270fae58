"""Backfill team, role and minion count on the stored participants from previously landed documents.

Extraction keeps only ten fields per participant, but the raw documents contain more, so nothing needs to be refetched.
The first run rewrites the whole table to add the columns. Later runs rewrite only files with new or changed values.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.columns import get_unique_column_name
from matchmill.functions.json_values import cast_variant_strict
from matchmill.ingest.documents import (
    deduplicate_documents,
    object_schema,
    parse_headers,
)
from matchmill.operators.joins import (
    detect_hot_keys,
    prefilter_by_keys,
    salted_join,
    skew_join,
)
from matchmill.operators.ranking import first_per_key
from matchmill.operators.sieve import split_by_bloom_filter
from matchmill.plans.patching import is_patchable, patch_table
from matchmill.sources.layout import cluster_tables
from matchmill.sources.schemas import BOT
from matchmill.sources.scratch import checkpoint_dataframe, staged
from matchmill.sources.tables import read_table
from matchmill.sources.warehouse import Warehouse, open_input, open_working_copy

log = logging.getLogger(__name__)

SOURCE = "source_fetch_id"
# Column name -> (API field, data type), for the columns that identify a participant and the columns to backfill.
_IDENTITY = {
    "puuid": ("puuid", "string"),
    "champion": ("championName", "string"),
    "win": ("win", "boolean"),
}
DETAILS = {
    "team_id": ("teamId", "bigint"),
    "role_name": ("teamPosition", "string"),
    "minions": ("totalMinionsKilled", "bigint"),
}


class BackfillCounts(NamedTuple):
    """Counts of stored rows with and without a source document."""

    found: int
    missing: int


def participant_details(match_documents: DataFrame) -> DataFrame:
    """Extract the `DETAILS` and `SOURCE` of each participant from the first document of each match.

    Returns ``match_id, seat, details``, where ``seat`` is the participant key. If a participant is listed more than
    once, the first entry is used even if it is incomplete. Values of the wrong type become null.
    """
    fields = _IDENTITY | DETAILS

    def cast_fields(element: Column) -> Column:
        return F.struct(
            *[
                cast_variant_strict(element[key], dtype).alias(name)
                for name, (key, dtype) in fields.items()
            ]
        )

    schema = f"array<{object_schema(key for key, _ in fields.values())}>"
    entry_array = F.transform(
        F.try_variant_get("document", "$.info.participants", schema), cast_fields
    ).alias("listed")
    entries = (
        deduplicate_documents(
            parse_headers(match_documents), F.col("fetch_id").alias(SOURCE), entry_array
        )
        .select("match_id", SOURCE, F.posexplode("listed").alias("place", "entry"))
        .select("match_id", SOURCE, "place", "entry.*")
        .select(
            "match_id",
            _participant_key().alias("seat"),
            "place",
            F.struct(*DETAILS, SOURCE).alias("details"),
        )
    )
    # `seat` already encodes the match, but including `match_id` reuses the partitioning from `deduplicate_documents`.
    return first_per_key(
        entries.filter(F.isnotnull("seat")), ["match_id", "seat"], ["place"]
    ).drop("place")


def with_details(participants: DataFrame, match_documents: DataFrame) -> DataFrame:
    """Left join `participant_details` on the participant key, returning each input row exactly once.

    Unmatched rows keep any existing values in the detail columns and otherwise get nulls. Rows whose match has no
    document, usually most of a stored table, bypass the join and are not shuffled.
    """
    return _fill_from_details(
        staged(participant_details(match_documents)), participants
    )


def find_outdated_matches(participants: DataFrame, details: DataFrame) -> DataFrame:
    """Return the IDs of matches where a row of the backfilled table differs from its `participant_details`."""
    stored_details = F.struct(*DETAILS, SOURCE).alias("held")
    stored = (
        prefilter_by_keys(participants, details, "match_id")
        .select(_participant_key().alias("seat"), stored_details)
        .distinct()
    )
    return (
        skew_join(stored, details, "seat")
        .filter("NOT held <=> details")
        .select("match_id")
        .distinct()
    )


def _fill_from_details(details: DataFrame, participants: DataFrame) -> DataFrame:
    match_col, key_col, details_col = (
        get_unique_column_name(participants, name)
        for name in ("match", "seat", "details")
    )
    details = details.select("match_id", "seat", "details").toDF(
        match_col, key_col, details_col
    )
    keyed = participants.withColumns(
        {match_col: F.col("match_id").cast("string"), key_col: _participant_key()}
    )
    hot_keys = detect_hot_keys(keyed, match_col, key_col)
    # A document covers a whole match, so the Bloom filter needs one key per match and bypassed rows need no join key.
    # Only hot matches are filtered by participant key, since their documents may cover few of their rows.
    bloom_key = F.when(F.col(match_col).isin(list(hot_keys)), F.col(key_col)).otherwise(
        F.col(match_col)
    )
    splits = split_by_bloom_filter(
        keyed.withColumn(match_col, bloom_key),
        details.withColumn(match_col, bloom_key),
        [match_col],
    )
    candidates, unmatched = (df.drop(match_col) for df in splits)

    def backfill_column(name: str) -> Column:
        existing_value = F.col(name) if name in participants.columns else None
        return F.when(F.isnotnull(details_col), F.col(details_col)[name]).otherwise(
            existing_value
        )

    joined = salted_join(
        candidates, details.drop(match_col), key_col, "left", hot=hot_keys
    )
    backfilled = joined.withColumns(
        {name: backfill_column(name) for name in (*DETAILS, SOURCE)}
    ).drop(key_col, details_col)
    (clustered,) = cluster_tables({"participants": backfilled}).values()
    return unmatched.drop(key_col).unionByName(clustered, allowMissingColumns=True)


def backfill_participant_details(
    target: Warehouse, match_documents: DataFrame
) -> BackfillCounts:
    """Update the ``participants`` table to the result of `with_details`. Idempotent for the same documents."""
    stored = target.read("participants")
    expected_dtypes = {name: dtype for name, (_, dtype) in DETAILS.items()} | {
        SOURCE: "bigint"
    }
    count_exprs = F.count("*").alias("rows"), F.count(SOURCE).alias("found")
    if expected_dtypes.items() <= dict(stored.dtypes).items() and is_patchable(
        target, "participants", stored.schema
    ):
        details = staged(participant_details(match_documents))
        outdated = checkpoint_dataframe(find_outdated_matches(stored, details))
        patch_table(
            target,
            "participants",
            stored.schema,
            outdated,
            partial(_fill_from_details, details),
        )
        metrics = target.read("participants").agg(*count_exprs).first()
    else:
        # No shuffle may follow the observation: Spark avoids double-counting retried tasks only in the write stage.
        observation = Observation()
        target.replace(
            {
                "participants": with_details(stored, match_documents).observe(
                    observation, *count_exprs
                )
            }
        )
        metrics = observation.get
    counts = BackfillCounts(metrics["found"], metrics["rows"] - metrics["found"])
    log.info("Backfilled participants: %d rows found a source and %d did not", *counts)
    return counts


def _participant_key() -> Column:
    """Build a match participant's composite key, or null if any part is null. Bots are keyed by side and champion."""
    player_expr = (
        f"if(puuid = '{BOT}', concat(string(win), champion), concat('=', puuid))"
    )
    return F.expr(f"concat(length(match_id), ':', match_id, {player_expr})")


def run_backfill_participant_details(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Backfill team, role and minions from the landed documents and return the updated participants table."""
    documents = read_table(spark, data_dir, "match_documents")
    target = open_working_copy(open_input(spark, data_dir), out_dir, ["participants"])
    backfill_participant_details(target, documents)
    return target.read("participants")
