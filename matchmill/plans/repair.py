"""Enforce primary keys and referential integrity. Values are never modified, and rejected rows are quarantined."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.concurrency import map_concurrently
from matchmill.functions.columns import all_not_null
from matchmill.functions.measures import total
from matchmill.operators.joins import skew_join
from matchmill.operators.sieve import with_bloom_filter_flag
from matchmill.operators.unions import union_by_name
from matchmill.sources.layout import cluster_tables
from matchmill.sources.schemas import BOT, TABLE_SCHEMAS, STORED_TABLES
from matchmill.sources.scratch import staged
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "repair_quarantine"
REPORT_TABLE = "repair_report"
_PRIMARY_KEYS = {
    "players": ["puuid"],
    "match_headers": ["match_id"],
    "participants": ["match_id", "puuid", "seat"],
}


def repair_tables(
    players: DataFrame, match_headers: DataFrame, participants: DataFrame
) -> dict[str, DataFrame]:
    """Return the three repaired tables, the quarantine table, and per-table counts of kept, quarantined and added rows.

    A row is quarantined for a 'null_key', a missing match header ('no_match') or a duplicate key ('repeated_key').
    Bots share one id, so their rows are also keyed by champion and outcome. Deduplication keeps the row with the
    fewest nulls, breaking ties by lowest values. The quarantine table stores each row as JSON with its number of
    ``copies``. Players referenced by the remaining participants but missing from ``players`` are added.
    """
    spark = players.sparkSession
    bot_key = F.when(
        F.col("puuid") == BOT, F.to_json(F.struct("champion", "win"))
    ).otherwise("")
    tables = {
        "players": players,
        "match_headers": match_headers,
        "participants": participants,
    }
    id_counts = staged(_id_counts(players, match_headers, participants))

    def classify_table(name: str) -> tuple[DataFrame, DataFrame]:
        df, keys = tables[name], _PRIMARY_KEYS[name]
        if name == "participants":
            keyed = df.withColumn("seat", bot_key)
            missing_matches = _find_missing_ids(id_counts, "match_id")
            flagged = with_bloom_filter_flag(
                keyed, missing_matches, ["match_id"], "may_be_orphan"
            )
            candidates, valid = _split_quarantine_candidates(
                flagged,
                keys,
                staged(_duplicate_key_hashes(keyed, keys)),
                F.col("may_be_orphan"),
            )
            missing_flags = missing_matches.select(
                "match_id", F.lit(True).alias("is_lost")
            )
            counted = skew_join(
                _count_copies(candidates), missing_flags, "match_id", "left"
            )
            classified = _classify_rows(name, counted, keys, F.isnotnull("is_lost"))
        else:
            candidates, valid = _split_quarantine_candidates(
                df, keys, _duplicate_id_hashes(id_counts, *keys)
            )
            classified = _classify_rows(name, _count_copies(candidates), keys)
        return staged(classified), valid

    classified_tables, repaired = {}, {}
    for name, (classified, valid) in zip(
        STORED_TABLES, map_concurrently(spark, classify_table, STORED_TABLES)
    ):
        classified_tables[name], repaired[name] = classified, union_by_name(
            [classified.filter("kept"), valid]
        ).select(*TABLE_SCHEMAS[name].names)
    added_players = staged(
        _still_referenced_players(
            _find_missing_ids(id_counts, "puuid"), classified_tables["participants"]
        )
    )
    repaired["players"] = repaired["players"].unionByName(added_players)

    def serialize_row(name: str) -> Column:
        return F.to_json(
            F.struct(*TABLE_SCHEMAS[name].names), {"ignoreNullFields": "false"}
        ).alias("row")

    quarantined = union_by_name(
        df.filter(F.col("copies") > 0).select(
            F.lit(name).alias("table_name"), "reason", serialize_row(name), "copies"
        )
        for name, df in classified_tables.items()
    )
    return {
        **cluster_tables(repaired),
        QUARANTINE_TABLE: quarantined,
        REPORT_TABLE: _build_repair_report(id_counts, quarantined, added_players),
    }


def _id_counts(
    players: DataFrame, match_headers: DataFrame, participants: DataFrame
) -> DataFrame:
    """Count rows per 'puuid' and 'match_id' in the parent table (``listed``) and in ``participants`` (``seats``).

    Returns ``key, id, listed, seats``. Ids with exactly one parent row need no repair, so they are aggregated under
    the null id to keep the result small.
    """

    def unpivot_ids(df: DataFrame, keys: list[str], is_parent: bool) -> DataFrame:
        return df.unpivot([], keys, "key", "id").withColumn("listed", F.lit(is_parent))

    parent_ids = unpivot_ids(players, ["puuid"], True), unpivot_ids(
        match_headers, ["match_id"], True
    )
    return (
        union_by_name(
            [*parent_ids, unpivot_ids(participants, ["puuid", "match_id"], False)]
        )
        .groupBy("key", "id")
        .agg(
            F.count_if("listed").alias("listed"),
            F.count_if(~F.col("listed")).alias("seats"),
        )
        .groupBy("key", F.when(F.col("listed") != 1, F.col("id")).alias("id"))
        .agg(F.sum("listed").alias("listed"), F.sum("seats").alias("seats"))
    )


def _table_sizes(id_counts: DataFrame) -> DataFrame:
    """Project `_id_counts` to one column per table, each of which sums to that table's row count."""

    def count_for_key(key: str, count_column: str) -> Column:
        return F.when(F.col("key") == key, F.col(count_column))

    return id_counts.select(
        count_for_key("puuid", "listed").alias("players"),
        count_for_key("match_id", "listed").alias("match_headers"),
        count_for_key("match_id", "seats").alias("participants"),
    )


def _build_repair_report(
    id_counts: DataFrame, quarantined: DataFrame, added_players: DataFrame
) -> DataFrame:
    """Count kept, quarantined and added rows per table, including empty tables, in a single aggregation."""

    def summarize_table(name: str) -> Column:
        in_table = F.col("table_name") == name
        quarantined_count = total(F.when(in_table, F.col("copies")))
        return F.struct(
            F.lit(name).alias("table_name"),
            (total(name) - quarantined_count).alias("rows_kept"),
            quarantined_count.alias("rows_set_aside"),
            F.count_if(in_table & F.col("is_added")).alias("rows_added"),
        )

    added_flags = added_players.select(
        F.lit("players").alias("table_name"), F.lit(True).alias("is_added")
    )
    counts = union_by_name(
        [
            _table_sizes(id_counts),
            quarantined.select("table_name", "copies"),
            added_flags,
        ]
    )
    return counts.agg(
        F.array(*map(summarize_table, STORED_TABLES)).alias("lines")
    ).select(F.inline("lines"))


def _find_missing_ids(id_counts: DataFrame, key: str) -> DataFrame:
    """Return ``<key>, seats`` for ids that participants reference but the parent table lacks."""
    missing = id_counts.filter(
        (F.col("key") == key) & F.isnotnull("id") & (F.col("listed") == 0)
    )
    return missing.select(F.col("id").alias(key), "seats")


def _still_referenced_players(players: DataFrame, classified: DataFrame) -> DataFrame:
    """Return each ``puuid`` whose participant row count (``seats``) exceeds its number of quarantined rows."""
    decrements = classified.filter(F.col("copies") > 0).select(
        "puuid", (-F.col("copies")).alias("seats")
    )
    remaining = (
        players.unionByName(decrements)
        .groupBy("puuid")
        .agg(F.sum("seats").alias("seats"))
    )
    return remaining.filter(F.col("seats") > 0).select("puuid")


def _duplicate_id_hashes(id_counts: DataFrame, key: str) -> DataFrame:
    """Return the ``key_hash`` of each id that appears more than once in its parent table."""
    duplicates = id_counts.filter(
        (F.col("key") == key) & F.isnotnull("id") & (F.col("listed") > 1)
    )
    return duplicates.select(F.xxhash64("id").alias("key_hash"))


def _duplicate_key_hashes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each ``key_hash`` shared by multiple rows. Only the key hashes are shuffled."""
    return (
        df.groupBy(F.xxhash64(*keys).alias("key_hash"))
        .count()
        .filter(F.col("count") > 1)
        .select("key_hash")
    )


def _split_quarantine_candidates(
    df: DataFrame,
    keys: Sequence[str],
    duplicate_hashes: DataFrame,
    is_suspect: Column | bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into quarantine candidates and known-valid rows, given the hashes of its duplicate keys."""
    flagged = with_bloom_filter_flag(
        df.withColumn("key_hash", F.xxhash64(*keys)),
        duplicate_hashes,
        ["key_hash"],
        "may_repeat",
    )
    is_candidate = F.col("may_repeat") | ~all_not_null(*keys) | F.lit(is_suspect)
    return flagged.filter(is_candidate).select(*df.columns), flagged.filter(
        ~is_candidate
    ).select(*df.columns)


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count("*").alias("copies"))


def _classify_rows(
    name: str, counted: DataFrame, keys: Sequence[str], is_orphan: Column | bool = False
) -> DataFrame:
    """Label each distinct row with whether one copy is ``kept``, its quarantined ``copies`` and the ``reason``."""
    columns = TABLE_SCHEMAS[name].names
    violation = F.when(~all_not_null(*keys), "null_key").when(
        F.lit(is_orphan), "no_match"
    )
    is_kept = violation.isNull()
    # If the key covers every column, distinct rows cannot share a key and need no tie-break.
    if set(columns) - set(keys):
        counted = staged(counted)
        null_count = sum(F.isnull(column).cast("int") for column in columns)
        sort_key = F.struct(
            null_count, *[F.struct(F.isnull(column), column) for column in columns]
        )
        best = (
            counted.filter(is_kept)
            .groupBy(*keys)
            .agg(F.min(sort_key).alias("best"), F.count("*").alias("rivals"))
        )
        counted = skew_join(counted, best.filter(F.col("rivals") > 1), keys, "left")
        is_kept &= F.isnull("best") | (sort_key == F.col("best"))
    return counted.select(
        *columns,
        is_kept.alias("kept"),
        (F.col("copies") - is_kept.cast("int")).alias("copies"),
        F.coalesce(violation, F.lit("repeated_key")).alias("reason"),
    )


def run_repair_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the repaired tables, quarantine table and report. Return the participants joined to their headers."""
    output = open_output(spark, out_dir)
    output.replace(repair_tables(*read_tables(spark, data_dir, *STORED_TABLES)))
    log.info(
        "Repaired: %s", [row.asDict() for row in output.read(REPORT_TABLE).collect()]
    )
    # Headers have a tenth as many rows; a shuffle hash join avoids sorting the participants, which would spill.
    return skew_join(
        output.read("participants"),
        output.read("match_headers").hint("shuffle_hash"),
        "match_id",
    )
