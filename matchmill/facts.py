"""Fact tables shared by the analyses, derived from the uncleaned stored tables.

Stored tables contain duplicate and conflicting rows, so every fact is deduplicated by construction: duplicate input
rows never change the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.functions.columns import all_not_null
from matchmill.functions.times import instant_of
from matchmill.operators.joins import broadcast_or_salted_join, salted_join
from matchmill.sources.schemas import TEAM_SIZE
from matchmill.sources.scratch import staged

# A match is sliced only if at least 2 * `SAMPLED_PER_SLICE` of its champions are sampled, so a normal match never is.
NAMES_PER_SLICE, SAMPLED_PER_SLICE = 1_024, 8


def get_match_start_times(match_headers: DataFrame) -> DataFrame:
    """Return the earliest ``start_time`` per ``match_id``, excluding aborted matches (start timestamp 0)."""
    return (
        match_headers.filter(F.isnotnull("match_id") & (F.col("game_start_ts") > 0))
        .groupBy("match_id")
        .agg(F.min(instant_of(F.col("game_start_ts"))).alias("start_time"))
        .filter(F.isnotnull("start_time"))
    )


def with_start_time(rows: DataFrame, match_headers: DataFrame) -> DataFrame:
    """Add the match's ``start_time`` to each row, dropping rows whose match has none."""
    return salted_join(rows, get_match_start_times(match_headers), "match_id")


def games(participants: DataFrame, match_headers: DataFrame) -> DataFrame:
    """Return one ``puuid, match_id, start_time, won`` row per player and match with a known start time.

    ``won`` is true if any of the player's rows for the match records a win.
    """
    valid_participants = participants.filter(all_not_null("puuid", "match_id")).select(
        "puuid", "match_id", "win"
    )
    return (
        with_start_time(valid_participants, match_headers)
        .groupBy("puuid", "match_id", "start_time")
        .agg((F.count_if("win") > 0).alias("won"))
    )


def get_player_picks(participants: DataFrame) -> DataFrame:
    """Return the distinct champion picks as ``puuid, match_id, champion``, dropping rows with nulls."""
    return participants.select("puuid", "match_id", "champion").dropna().distinct()


def build_lineups(participants: DataFrame) -> DataFrame:
    """Collect each team's sorted, distinct champions as ``match_id, slices, slice, winners, losers``.

    Map-side aggregation removes duplicates before the shuffle. Each match is one row, unless it is skewed by thousands
    of distinct champion names, which are then hash-partitioned into ``slices`` rows. Every match has a row whose
    ``slice`` is 0.
    """
    won, champion = F.col("win"), F.col("champion")
    return (
        _with_skew_slices(
            participants.select("match_id", "champion", "win").filter(
                all_not_null("match_id", champion, won)
            )
        )
        .groupBy("match_id", "slices", "slice")
        .agg(
            F.sort_array(F.collect_set(F.when(won, champion))).alias("winners"),
            F.sort_array(F.collect_set(F.when(~won, champion))).alias("losers"),
        )
    )


def _with_skew_slices(picks: DataFrame) -> DataFrame:
    """Add the ``slices`` count and ``slice`` index used to split skewed matches.

    Champion cardinality per match is estimated from a sample, since it only affects partitioning, not results.
    """
    name_hash = F.hash("champion").cast("long")
    skewed_matches = (
        picks.filter(
            F.xxhash64("match_id", "champion") % (NAMES_PER_SLICE // SAMPLED_PER_SLICE)
            == 0
        )
        .select("match_id", name_hash.alias("name_hash"))
        .distinct()
        .groupBy("match_id")
        .agg(
            (F.count("*") / SAMPLED_PER_SLICE).cast("int").alias("slices"),
            F.min("name_hash").alias("first_hash"),
        )
        .filter(F.col("slices") > 1)
    )
    if skewed_matches.isEmpty():
        return picks.withColumns({"slices": F.lit(1), "slice": F.lit(0)})
    with_slice_counts = broadcast_or_salted_join(
        picks, staged(skewed_matches), "match_id", "left"
    ).fillna({"slices": 1, "first_hash": 0})
    return with_slice_counts.withColumn(
        "slice", F.pmod(name_hash - F.col("first_hash"), "slices").cast("int")
    )


def pair_slices(
    rows: DataFrame, keys: Sequence[str], left_col: str, right_col: str
) -> DataFrame:
    """Cross join the slices of two array columns within each key, returning ``*keys, ones, others``.

    Each pair of a left and a right element appears in exactly one row per key. An unsliced match stays a single row.
    A skewed match yields one block per pair of slices, and the blocks are distributed across all shuffle partitions.
    """
    left_col = F.col(left_col).alias("ones")
    right_col = F.col(right_col).alias("others")
    skewed_rows = rows.filter(F.col("slices") > 1)
    slice_indices = F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
    left = skewed_rows.select(
        *keys, left_col, F.col("slice").alias("down"), slice_indices.alias("across")
    )
    right = skewed_rows.select(
        *keys, right_col, slice_indices.alias("down"), F.col("slice").alias("across")
    )
    # Blocks are small but expensive to process, so adaptive query execution must not coalesce these partitions.
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = [*keys, "down", "across"]
    blocks = (
        left.repartition(num_partitions, *join_keys)
        .join(right.repartition(num_partitions, *join_keys), join_keys)
        .drop("down", "across")
    )
    return (
        rows.filter(F.col("slices") == 1)
        .select(*keys, left_col, right_col)
        .unionByName(blocks)
    )


def teams(match_lineups: DataFrame) -> DataFrame:
    """Unpivot each lineup into one row per team with ``win`` and ``champions``, keeping the other columns."""
    team_structs = F.array(
        F.struct(F.lit(True).alias("win"), F.col("winners").alias("champions")),
        F.struct(F.lit(False).alias("win"), F.col("losers").alias("champions")),
    )
    return match_lineups.select("*", F.inline(team_structs)).drop("winners", "losers")


def get_full_teams(match_lineups: DataFrame) -> DataFrame:
    """Return ``champions, win`` for teams with exactly `TEAM_SIZE` champions, regardless of the opposing team."""
    team_rows = teams(match_lineups)
    # `TEAM_SIZE` + 1 champions per slice are enough to detect an oversized team.
    truncated_slices = F.collect_list(F.slice("champions", 1, TEAM_SIZE + 1))
    merged_teams = (
        team_rows.filter(F.col("slices") > 1)
        .groupBy("match_id", "win")
        .agg(F.flatten(truncated_slices).alias("names"))
    )
    unsliced_teams = team_rows.filter(F.col("slices") == 1).select("champions", "win")
    return unsliced_teams.union(
        merged_teams.select(F.sort_array("names"), "win")
    ).filter(F.size("champions") == TEAM_SIZE)


def aggregate_champion_results(match_lineups: DataFrame, *keys: str) -> DataFrame:
    """Count team appearances and wins per champion and grouping keys, returning ``champion, *keys, games, wins``."""
    picks = teams(match_lineups).select(
        F.explode("champions").alias("champion"), *keys, "win"
    )
    return picks.groupBy("champion", *keys).agg(
        F.count("*").alias("games"), F.count_if("win").alias("wins")
    )


def count_head_to_head_wins(match_lineups: DataFrame) -> DataFrame:
    """Count the matches in which one champion's team beat another's, returning ``winner, loser, matches``.

    Pairs are aggregated map-side, so each task shuffles at most one row per champion pair.
    """
    return (
        pair_slices(match_lineups, ["match_id"], "winners", "losers")
        .select(F.explode("ones").alias("winner"), "others")
        .select("winner", F.explode("others").alias("loser"))
        .filter(F.col("winner") != F.col("loser"))
        .groupBy("winner", "loser")
        .agg(F.count("*").alias("matches"))
    )


def sightings(ladders: DataFrame) -> DataFrame:
    """Return one ``ladder_id, region, queue, fetched_at, puuid, league_points`` row per player and ladder snapshot.

    A player with duplicate entries keeps the highest league points. Entries are deduplicated within the array, so
    there is no shuffle and the function also works on streaming DataFrames.
    """
    valid_entries = F.filter(
        "entries", lambda entry: all_not_null(entry["puuid"], entry["leaguePoints"])
    )
    scores = F.transform(
        valid_entries,
        lambda entry: F.struct(
            entry["puuid"].alias("puuid"), entry["leaguePoints"].alias("league_points")
        ),
    )
    best_scores = F.filter(
        "scores",
        lambda score, i: ~score["puuid"].eqNullSafe(F.get("scores", i - 1)["puuid"]),
    )
    return ladders.withColumn("scores", F.sort_array(scores, asc=False)).select(
        "ladder_id", "region", "queue", "fetched_at", F.inline(best_scores)
    )
