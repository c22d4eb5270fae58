"""Recommend new champions based on champion co-occurrence in players' pick histories.

The model is item-to-item nearest neighbors (Deshpande and Karypis 2004) over sparse counts, implemented with joins and
aggregations. Nothing is pruned: every champion is both a training signal and a candidate, every pair in a player's
champion pool is counted, and each played champion contributes to the score of every champion it co-occurs with.

The number of scores grows as players times champions, so the affinities are broadcast as a matrix and each task emits
only the top champions per player. With too many champions for a matrix, a join-based fallback gives the same results.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.facts import pair_slices, get_match_start_times, with_start_time
from matchmill.functions.times import SECONDS_PER_DAY
from matchmill.operators.joins import skew_join
from matchmill.operators.kernels import top_unplayed_champions
from matchmill.operators.ranking import top_per_group
from matchmill.operators.sequences import running_count, with_running_measures
from matchmill.operators.unions import union_by_name
from matchmill.sources.schemas import BOT
from matchmill.sources.scratch import checkpoint_dataframe, staged
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output

log = logging.getLogger(__name__)

# Larger champion pools are split into slices and paired blockwise to spread work across tasks. Results are unaffected.
CHAMPIONS_PER_SLICE = 64
# Caps the broadcast affinity matrix at 32 MB.
MAX_NAMES_IN_A_MATRIX = 2_000
SUGGESTIONS_TABLE = "champion_suggestions"
QUALITY_TABLE = "champion_suggestion_hits"


def pick_history(
    participants: DataFrame, match_headers: DataFrame, held_out_days: int = 28
) -> DataFrame:
    """Return ``puuid, champion, picks, later_picks``: non-bot pick counts before and in the data's last ``held_out_days``."""
    picks = (
        participants.select("puuid", "match_id", "champion")
        .dropna()
        .filter(F.col("puuid") != BOT)
    )
    start_ms = F.unix_millis("start_time")
    latest_start = (
        get_match_start_times(match_headers)
        .join(picks.select("match_id").distinct(), "match_id")
        .agg(F.max(start_ms))
    )
    return (
        with_start_time(picks, match_headers)
        .distinct()
        .withColumn(
            "later",
            start_ms > latest_start.scalar() - held_out_days * SECONDS_PER_DAY * 1000,
        )
        .groupBy("puuid", "champion")
        .agg(
            F.count_if(~F.col("later")).alias("picks"),
            F.count_if("later").alias("later_picks"),
        )
    )


def champion_recommendations(
    history: DataFrame, count: int = 5, min_champions: int = 3
) -> DataFrame:
    """Rank the top ``count`` unplayed champions for each player with ``picks`` on at least ``min_champions`` champions."""
    validate_positive_ints(count=count, min_champions=min_champions)
    train_df = history.filter(F.col("picks") > 0).select("puuid", "champion", "picks")
    champion_index = staged(_index_by_popularity(train_df))
    pool_sizes = train_df.groupBy("puuid").agg(F.count("*").alias("pool"))
    sliced = staged(
        _slice_champion_pools(
            skew_join(
                skew_join(train_df, champion_index, "champion"), pool_sizes, "puuid"
            )
        )
    )
    eligible_slices = sliced.filter(F.col("pool") >= min_champions)
    affinities = _compute_affinities(sliced)
    num_champions = champion_index.count()
    recommend = (
        _recommend_map_side
        if num_champions <= MAX_NAMES_IN_A_MATRIX
        else _recommend_with_joins
    )
    recommendations = recommend(eligible_slices, affinities, num_champions, count)
    return skew_join(recommendations, champion_index, "feature").select(
        "puuid", "suggestion_rank", "champion"
    )


def count_suggestion_hits(suggestions: DataFrame, history: DataFrame) -> DataFrame:
    """Return one row counting players with suggestions, total suggestions, and those picked in the holdout period."""
    held_out_picks = history.filter(F.col("later_picks") > 0)
    return suggestions.join(held_out_picks, ["puuid", "champion"], "left").agg(
        F.count_if(F.col("suggestion_rank") == 1).alias("players"),
        F.count("*").alias("suggestions"),
        F.count("later_picks").alias("hits"),
    )


def _index_by_popularity(train_df: DataFrame) -> DataFrame:
    negated_counts = train_df.groupBy("champion").agg((-F.count("*")).alias("rarity"))
    ranked = with_running_measures(
        negated_counts, [], ["rarity", "champion"], place=running_count()
    )
    return ranked.select("champion", (F.col("place") - 1).cast("int").alias("feature"))


def _slice_champion_pools(picks: DataFrame) -> DataFrame:
    """Return ``puuid, pool, slices, slice, champions``, splitting each player's pool into ``feature, weight`` lists."""
    # Slices are small but expand into many pairs and scores, so fix the partition count to prevent AQE coalescing.
    num_partitions = int(picks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        picks.withColumn(
            "slices", F.ceil(F.col("pool") / CHAMPIONS_PER_SLICE).cast("int")
        )
        .withColumn("slice", F.pmod(F.hash("feature"), "slices"))
        .repartition(num_partitions, "puuid", "slice")
        .groupBy("puuid", "pool", "slices", "slice")
        .agg(
            F.collect_list(F.struct("feature", F.sqrt("picks").alias("weight"))).alias(
                "champions"
            )
        )
    )


def _compute_affinities(sliced: DataFrame) -> DataFrame:
    """Return ``feature, other, affinity``: weighted champion co-occurrence, normalized by ``feature``'s total weight."""
    cooccurrences = (
        pair_slices(sliced, ["puuid"], "champions", "champions")
        .select(F.explode("ones").alias("one"), "others")
        .select("one", F.explode("others").alias("two"))
        .groupBy("one.feature", F.col("two.feature").alias("other"))
        .agg(F.sum(F.col("one.weight") * F.col("two.weight")).alias("together"))
        .filter(F.col("feature") != F.col("other"))
    )
    total_weights = (
        sliced.select(F.inline("champions"))
        .groupBy("feature")
        .agg(F.sum("weight").alias("played"))
    )
    return skew_join(cooccurrences, total_weights, "feature").select(
        "feature", "other", F.expr("together / played AS affinity")
    )


def _recommend_map_side(
    sliced: DataFrame, affinities: DataFrame, names: int, count: int
) -> DataFrame:
    """Return ``puuid, suggestion_rank, feature`` for the top unplayed champions, scored with a broadcast matrix."""
    affinity_table = affinities.toArrow()
    matrix = np.zeros((names, names))
    matrix[affinity_table["feature"].to_numpy(), affinity_table["other"].to_numpy()] = (
        affinity_table["affinity"].to_numpy()
    )
    broadcast_matrix = sliced.sparkSession.sparkContext.broadcast(matrix)
    merged_pools = (
        sliced.filter(F.col("slices") > 1)
        .groupBy("puuid")
        .agg(F.flatten(F.collect_list("champions")))
    )
    pools = (
        sliced.filter(F.col("slices") == 1)
        .select("puuid", "champions")
        .union(merged_pools)
    )
    schema = f"puuid {pools.schema['puuid'].dataType.simpleString()}, suggestion_rank int, feature int"
    return pools.mapInArrow(
        lambda batches: top_unplayed_champions(batches, broadcast_matrix.value, count),
        schema,
    )


def _recommend_with_joins(
    sliced: DataFrame, affinities: DataFrame, names: int, count: int
) -> DataFrame:
    """Rank like `_recommend_map_side` for any number of champions, using one row per scored player-champion pair."""
    pools = sliced.select("puuid", F.inline("champions"))
    partial_scores = skew_join(pools, staged(affinities), "feature").select(
        "puuid",
        F.col("other").alias("feature"),
        (F.col("weight") * F.col("affinity")).alias("score"),
    )
    # Add enough of the most popular champions as unscored fallback candidates to fill every player's list.
    max_fallback_idx = F.least(F.col("pool") + count, F.lit(names)).cast("int") - 1
    players = sliced.select("puuid", "pool").distinct()
    fallbacks = players.select(
        "puuid", F.explode(F.sequence(F.lit(0), max_fallback_idx)).alias("feature")
    )
    unplayed = (
        union_by_name(
            [
                partial_scores,
                fallbacks,
                pools.select("puuid", "feature", F.lit(True).alias("played")),
            ]
        )
        .groupBy("puuid", "feature")
        # Round scores so that ties are broken by popularity rather than floating-point summation order.
        .agg(
            F.rint(F.sum("score") * 1e9).alias("score"), F.max("played").alias("played")
        )
        .filter(F.isnull("played"))
    )
    return top_per_group(
        unplayed, "puuid", "score", "feature", count, "suggestion_rank"
    )


def run_champion_recommendations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 5,
    held_out_days: int = 28,
) -> DataFrame:
    """Suggest new champions to each player. Writes the suggestions and their hit counts for the holdout period."""
    history = staged(
        pick_history(
            *read_tables(spark, data_dir, "participants", "match_headers"),
            held_out_days,
        )
    )
    suggestions = checkpoint_dataframe(champion_recommendations(history, count))
    output = open_output(spark, out_dir)
    output.replace(
        {
            SUGGESTIONS_TABLE: suggestions,
            QUALITY_TABLE: count_suggestion_hits(suggestions, history),
        }
    )
    log.info(
        "Suggestions against held-out picks: %s",
        output.read(QUALITY_TABLE).first().asDict(),
    )
    return output.read(SUGGESTIONS_TABLE)
