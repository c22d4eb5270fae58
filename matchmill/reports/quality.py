"""Data quality checks for the unenforced primary and foreign keys of the stored tables.

In every join, the right side is unique on the join key and the left side is pre-aggregated or salted, so no key can
cause fan-out or skew.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.measures import total
from matchmill.operators.joins import salted_join
from matchmill.operators.unions import union_by_name
from matchmill.sources.schemas import STORED_TABLES, TEAM_SIZE
from matchmill.sources.tables import read_table, read_tables


def duplicate_keys(
    players: DataFrame, match_headers: DataFrame, participants: DataFrame
) -> DataFrame:
    """Count duplicates per table as rows minus distinct keys. Every row with a null key counts as a duplicate."""

    def count_keys(table_name: str, df: DataFrame, key: Column) -> DataFrame:
        return df.select(
            F.lit(table_name).alias("table_name"),
            F.count("*").alias("rows_count"),
            F.count_distinct(key).alias("unique_key_count"),
        )

    key_counts = [
        count_keys("players", players, F.col("puuid")),
        count_keys("match_headers", match_headers, F.col("match_id")),
        count_keys(
            "participants", participants, F.concat("match_id", F.lit("|"), "puuid")
        ),
    ]
    return union_by_name(key_counts).withColumn(
        "duplicate_key_count", F.col("rows_count") - F.col("unique_key_count")
    )


def orphan_rows(
    players: DataFrame, match_headers: DataFrame, participants: DataFrame
) -> DataFrame:
    """Count participant rows with no match header, and those with no player record. Null keys count as orphans."""
    return orphan_rows_from_totals(
        players,
        match_headers,
        _count_rows_by_key(participants, "match_id"),
        _count_rows_by_key(participants, "puuid"),
    )


def orphan_rows_from_totals(
    players: DataFrame,
    match_headers: DataFrame,
    per_match: DataFrame,
    per_player: DataFrame,
) -> DataFrame:
    """Compute `orphan_rows` from participant counts (``rows``) pre-aggregated by match id and by player."""

    def check_foreign_key(
        check_name: str, child_counts: DataFrame, parent_df: DataFrame, key: str
    ) -> DataFrame:
        parent_keys = parent_df.select(key, F.lit(True).alias("known")).distinct()
        return (
            child_counts.select(key, F.col("rows").alias("copies"))
            .join(parent_keys, key, "left")
            .select(
                F.lit(check_name).alias("check_name"),
                _count_orphan_rows().alias("problem_rows"),
            )
        )

    return union_by_name(
        [
            check_foreign_key(
                "participants_without_match", per_match, match_headers, "match_id"
            ),
            check_foreign_key(
                "participants_without_player", per_player, players, "puuid"
            ),
        ]
    )


def participants_per_match(participants: DataFrame) -> DataFrame:
    """Count matches by their number of participant rows. All null match ids are grouped as one match."""
    return participants_per_match_from_totals(
        _count_rows_by_key(participants, "match_id")
    )


def participants_per_match_from_totals(per_match: DataFrame) -> DataFrame:
    """Compute `participants_per_match` from participant counts (``rows``) pre-aggregated by match id."""
    grouped = per_match.groupBy(F.col("rows").alias("participants_count"))
    return grouped.agg(F.count("*").alias("matches_count")).orderBy(
        "participants_count"
    )


def data_quality_audit(
    players: DataFrame, match_headers: DataFrame, participants: DataFrame
) -> DataFrame:
    """Run the duplicate, orphan and participant count checks per match id, so failures can be traced to a match.

    A match is valid (``sound``) if it has a non-null id, exactly one header and two full teams of distinct participant
    rows, all referencing existing players.
    """
    player_keys = players.select("puuid", F.lit(True).alias("known")).distinct()
    flagged_participants = salted_join(participants, player_keys, "puuid", "left")
    participant_counts = (
        _copies(flagged_participants, *flagged_participants.columns)
        .groupBy("match_id")
        .agg(
            F.sum("copies").alias("participant_rows"),
            F.count("*").alias("distinct_participant_rows"),
            F.count_distinct("puuid").alias("players_count"),
            _count_orphan_rows().alias("unknown_player_rows"),
        )
    )
    header_counts = _copies(match_headers, *match_headers.columns).select(
        "match_id",
        F.col("copies").alias("match_rows"),
        F.lit(1).alias("match_versions"),
    )
    all_counts = header_counts.unionByName(participant_counts, allowMissingColumns=True)
    audit_df = all_counts.groupBy("match_id").agg(
        *[total(name).alias(name) for name in all_counts.columns[1:]]
    )
    is_valid = (
        F.isnotnull("match_id")
        & (F.col("match_rows") == 1)
        & (F.col("participant_rows") == 2 * TEAM_SIZE)
        & (F.col("distinct_participant_rows") == 2 * TEAM_SIZE)
        & (F.col("unknown_player_rows") == 0)
    )
    return audit_df.withColumn("sound", is_valid)


def _count_rows_by_key(participants: DataFrame, key: str) -> DataFrame:
    return participants.groupBy(key).agg(F.count("*").alias("rows"))


def _copies(df: DataFrame, *columns: str) -> DataFrame:
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def _count_orphan_rows() -> Column:
    return total(F.when(F.isnull("known"), F.col("copies")))


def run_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each stored table."""
    return duplicate_keys(*read_tables(spark, data_dir, *STORED_TABLES))


def run_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count participant rows that reference a missing match or player."""
    return orphan_rows(*read_tables(spark, data_dir, *STORED_TABLES))


def run_participants_per_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the distribution of participant rows per match; any count other than ten suggests a bad load."""
    return participants_per_match(read_table(spark, data_dir, "participants"))


def run_data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicates, orphan rows and participant counts for each match."""
    return data_quality_audit(*read_tables(spark, data_dir, *STORED_TABLES))
