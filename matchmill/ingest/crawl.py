"""The crawl, implemented as joins over raw API responses: top players to their latest matches to match documents.

Each step keeps failed lookups as rows with a ``skip_reason``, so one pass produces both the result and a log of what
was skipped. A skipped player or match is not replaced by the next one.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import first_elements
from matchmill.ingest.documents import parse_headers
from matchmill.ingest.ladders import top_ladder_players
from matchmill.operators.joins import broadcast_or_salted_join, skew_join
from matchmill.operators.ranking import first_per_key, last_per_key
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import read_table, read_tables
from matchmill.sources.warehouse import open_output

SKIPS_TABLE = "crawl_skips"


def get_latest_histories(histories: DataFrame, matches_per_player: int) -> DataFrame:
    """Return ``puuid, match_ids`` with the most recent match ids from each player's latest history.

    Failed requests are filtered out first, so they do not supersede older successful ones.
    """
    validate_positive_ints(matches_per_player=matches_per_player)
    valid_histories = histories.filter(F.isnotnull("match_ids"))
    truncated_histories = valid_histories.withColumn(
        "match_ids", first_elements("match_ids", matches_per_player)
    )
    return last_per_key(
        truncated_histories, ["puuid"], ["fetched_at", "history_id"]
    ).select("puuid", "match_ids")


def recent_match_ids(histories: DataFrame, matches_per_player: int = 20) -> DataFrame:
    """Explode each player's latest history into one row per position, keeping null and duplicate match ids."""
    return (
        get_latest_histories(histories, matches_per_player)
        .select("puuid", F.posexplode("match_ids").alias("index", "match_id"))
        .select("puuid", (F.col("index") + 1).alias("match_pos"), "match_id")
    )


def join_match_histories(
    seeds: DataFrame, histories: DataFrame, matches_per_player: int
) -> DataFrame:
    """Left join seed rows to their latest history on ``puuid`` and explode it into ``match_pos`` and ``match_id``."""
    seed_histories = skew_join(
        seeds, get_latest_histories(histories, matches_per_player), "puuid", "left"
    )
    skip_reason = (
        F.when(F.isnull("puuid"), "no_puuid")
        .when(F.isnull("match_ids"), "no_history")
        .when(F.isnull("index"), "empty_history")
        .when(F.isnull("match_id"), "null_match_id")
    )
    return seed_histories.select(
        "*", F.posexplode_outer("match_ids").alias("index", "match_id")
    ).select(
        *seeds.columns,
        (F.col("index") + 1).alias("match_pos"),
        "match_id",
        skip_reason.alias("skip_reason")
    )


def wanted(match_documents: DataFrame, lookups: DataFrame) -> DataFrame:
    """Semi join documents to the match ids in ``lookups`` to avoid parsing unneeded response bodies."""
    return broadcast_or_salted_join(
        match_documents,
        lookups.select("match_id").dropna().distinct(),
        "match_id",
        "left_semi",
    )


def answers(parsed_documents: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate responses by ``requested_id``, keeping the first usable document, or else the first failure."""
    responses = parsed_documents.select(
        "requested_id", "fetch_id", "usable", "fault", *columns
    )
    return first_per_key(responses, ["requested_id"], [~F.col("usable"), "fetch_id"])


def join_match_documents(lookups: DataFrame, match_responses: DataFrame) -> DataFrame:
    """Left join the output of `join_match_histories` to the output of `answers`.

    Matches without a usable document get a ``skip_reason``.
    """
    with_match_id = lookups.filter(F.isnotnull("match_id"))
    without_match_id = lookups.filter(F.isnull("match_id"))
    joined = skew_join(
        with_match_id,
        match_responses.withColumnRenamed("requested_id", "match_id"),
        "match_id",
        "left",
    )
    skip_reason = F.when(F.isnull("fetch_id"), "never_requested").when(
        ~F.col("usable"), F.col("fault")
    )
    with_skip_reason = joined.withColumn("skip_reason", skip_reason).drop(
        "usable", "fault"
    )
    return with_skip_reason.unionByName(without_match_id, allowMissingColumns=True)


def filter_successful_lookups(lookups: DataFrame) -> DataFrame:
    """Return the rows for which every lookup succeeded, without the ``skip_reason`` column."""
    return lookups.filter(F.isnull("skip_reason")).drop("skip_reason")


def skipped(lookups: DataFrame) -> DataFrame:
    """Return the distinct failed lookups as ``puuid, match_id, skip_reason``."""
    return (
        lookups.filter(F.isnotnull("skip_reason"))
        .select("puuid", "match_id", "skip_reason")
        .distinct()
    )


def join_top_player_histories(
    ladders: DataFrame,
    histories: DataFrame,
    players_count: int,
    matches_per_player: int,
) -> DataFrame:
    """Apply `join_match_histories` to each ladder's top players. A match shared by several players appears for each."""
    seeds = top_ladder_players(ladders, players_count).select(
        "ladder_id", "player_rank", "puuid"
    )
    return join_match_histories(seeds, histories, matches_per_player)


def _write_and_drop_skips(lookups: DataFrame, out_dir: str | None) -> DataFrame:
    lookups = checkpoint_dataframe(lookups)
    open_output(lookups.sparkSession, out_dir).replace({SKIPS_TABLE: skipped(lookups)})
    return filter_successful_lookups(lookups)


def run_recent_match_ids(
    spark: SparkSession, data_dir: str, matches_per_player: int = 20
) -> DataFrame:
    """List the latest match ids of every player whose history was fetched."""
    return recent_match_ids(
        read_table(spark, data_dir, "histories"), matches_per_player
    )


def run_top_player_match_ids(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    players_count: int = 10,
    matches_per_player: int = 5,
) -> DataFrame:
    """List the latest match ids of each ladder's top players and write skipped players to ``crawl_skips``."""
    ladders, histories = read_tables(spark, data_dir, "ladders", "histories")
    lookups = join_top_player_histories(
        ladders, histories, players_count, matches_per_player
    )
    return _write_and_drop_skips(lookups, out_dir).select(
        "ladder_id", "player_rank", "match_pos", "puuid", "match_id"
    )


def run_top_player_matches(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    players_count: int = 10,
    matches_per_player: int = 5,
) -> DataFrame:
    """List the top players' latest match documents and write skipped players and matches to ``crawl_skips``."""
    ladders, histories, documents = read_tables(
        spark, data_dir, "ladders", "histories", "match_documents"
    )
    lookups = checkpoint_dataframe(
        join_top_player_histories(ladders, histories, players_count, matches_per_player)
    )
    lookups = join_match_documents(
        lookups,
        answers(
            parse_headers(wanted(documents, lookups)), "game_mode", "game_duration"
        ),
    )
    return _write_and_drop_skips(lookups, out_dir).select(
        "ladder_id",
        "player_rank",
        "match_pos",
        "match_id",
        "fetch_id",
        "game_mode",
        "game_duration",
    )
