"""Role, team, objective and gold lead analyses.

The stored tables have no role or side columns, so most of these analyses read the raw documents, deduplicated to the
first usable copy of each match. A participant entry is included even if its other keys are missing.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchmill.functions.columns import all_not_null
from matchmill.functions.json_values import cast_variant_strict
from matchmill.functions.measures import percent, total, win_rate
from matchmill.functions.regions import region_of
from matchmill.ingest.documents import (
    deduplicate_documents,
    object_schema,
    parse_headers,
)
from matchmill.sources.schemas import TEAM_SIZE
from matchmill.sources.tables import read_table

NO_ROLE = "NONE"
GOLD_BUCKET_SIZE = 1000
TEAMS_SCHEMA = f"array<struct<win: variant, objectives: map<string, {object_schema(['first', 'kills'])}>>>"


def _extract_participants(**field_types: str) -> Column:
    """Extract a document's participants as an array of structs with the given fields and SQL types."""
    raw_participants = F.try_variant_get(
        "document", "$.info.participants", f"array<{object_schema(field_types)}>"
    )
    return F.transform(
        raw_participants,
        lambda p: F.struct(
            *[
                cast_variant_strict(p[name], sql_type).alias(name)
                for name, sql_type in field_types.items()
            ]
        ),
    ).alias("seats")


def role_distribution(match_documents: DataFrame) -> DataFrame:
    """Compute games, share of the champion's games, win rate and average minion kills per champion and role."""
    participants = _extract_participants(
        championName="string",
        teamPosition="string",
        win="boolean",
        totalMinionsKilled="bigint",
    )
    role = F.when(F.col("teamPosition") != "", F.col("teamPosition")).otherwise(NO_ROLE)
    role_stats = (
        deduplicate_documents(parse_headers(match_documents), participants)
        .select(F.inline("seats"))
        .filter(F.isnotnull("championName"))
        .groupBy(F.col("championName").alias("champion"), role.alias("role_name"))
        .agg(
            F.count("*").alias("games"),
            win_rate().alias("win_rate"),
            F.avg("totalMinionsKilled").alias("avg_minions"),
        )
    )
    role_share = percent("games", F.sum("games").over(Window.partitionBy("champion")))
    return role_stats.select(
        "champion",
        "role_name",
        "games",
        role_share.alias("role_share"),
        "win_rate",
        "avg_minions",
    )


def team_results(match_documents: DataFrame) -> DataFrame:
    """Compute games, wins, win rate and average kills and gold per region, game mode and map side."""
    participants = _extract_participants(
        teamId="bigint", win="boolean", kills="bigint", goldEarned="bigint"
    )
    team_totals = (
        deduplicate_documents(parse_headers(match_documents), "game_mode", participants)
        .select("match_id", "game_mode", F.inline("seats"))
        .filter(F.isnotnull("teamId"))
        .groupBy("match_id", "game_mode", F.col("teamId").alias("team_id"))
        .agg(
            F.bool_or("win").alias("win"),
            total("kills").alias("kills"),
            total("goldEarned").alias("gold"),
        )
    )
    return team_totals.groupBy(region_of().alias("region"), "game_mode", "team_id").agg(
        F.count("*").alias("games"),
        F.count_if("win").alias("wins"),
        win_rate().alias("win_rate"),
        F.avg("kills").alias("avg_kills"),
        F.avg("gold").alias("avg_gold"),
    )


def objective_win_rates(match_documents: DataFrame) -> DataFrame:
    """Compute team win rates by objective, number of times taken and whether the team took it first.

    Objectives are parsed as a map, so those added by a new patch are picked up without a schema change.
    """

    def extract_objectives(team: Column) -> Column:
        return F.transform(
            F.map_entries(team["objectives"]),
            lambda objective: F.struct(
                objective["key"].alias("objective"),
                cast_variant_strict(objective["value"]["kills"], "bigint").alias(
                    "taken"
                ),
                cast_variant_strict(objective["value"]["first"], "boolean")
                .eqNullSafe(True)
                .alias("took_first"),
                cast_variant_strict(team["win"], "boolean").alias("win"),
            ),
        )

    team_objectives = F.transform(
        F.try_variant_get("document", "$.info.teams", TEAMS_SCHEMA), extract_objectives
    )
    return (
        deduplicate_documents(
            parse_headers(match_documents),
            F.flatten(F.array_compact(team_objectives)).alias("observations"),
        )
        .select(F.inline("observations"))
        .filter(all_not_null("win", "taken"))
        .groupBy("objective", "taken", "took_first")
        .agg(
            F.count("*").alias("teams_count"),
            F.count_if("win").alias("wins"),
            win_rate().alias("win_rate"),
        )
    )


def gold_lead_win_rate(participants: DataFrame) -> DataFrame:
    """Compute the win rate of the team with more gold, grouped by lead in buckets of 1,000.

    Only matches with two full teams and known, unequal gold totals are included.
    """
    won, gold = F.col("win"), F.col("gold_earned")
    is_complete = (
        (F.count("*") == 2 * TEAM_SIZE)
        & (F.count_if(won & gold.isNotNull()) == TEAM_SIZE)
        & (F.count_if(~won & gold.isNotNull()) == TEAM_SIZE)
    )
    gold_leads = (
        participants.filter(F.isnotnull("match_id"))
        .distinct()
        .groupBy("match_id")
        .agg(
            F.when(is_complete, F.try_sum(F.when(won, gold).otherwise(-gold))).alias(
                "winners_lead"
            )
        )
        .filter(F.col("winners_lead") != 0)
    )
    abs_lead = F.abs("winners_lead")
    leader_won = F.col("winners_lead") > 0
    return gold_leads.groupBy(
        (abs_lead - abs_lead % GOLD_BUCKET_SIZE).alias("lead_from")
    ).agg(
        F.count("*").alias("matches_count"),
        F.count_if(leader_won).alias("richer_wins"),
        win_rate(leader_won).alias("win_rate"),
    )


def run_role_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's role distribution and performance per role."""
    return role_distribution(read_table(spark, data_dir, "match_documents"))


def run_team_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the results of the two map sides by region and game mode."""
    return team_results(read_table(spark, data_dir, "match_documents"))


def run_objective_win_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rates by map objectives taken."""
    return objective_win_rates(read_table(spark, data_dir, "match_documents"))


def run_gold_lead_win_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report win rates by size of gold lead."""
    return gold_lead_win_rate(read_table(spark, data_dir, "participants"))
