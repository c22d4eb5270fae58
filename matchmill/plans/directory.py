"""Build a dimension table of all known players, for joining to the participants."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.functions.json_values import cast_variant_strict
from matchmill.functions.measures import total
from matchmill.functions.regions import region_of
from matchmill.ingest.documents import (
    deduplicate_documents,
    object_schema,
    parse_headers,
)
from matchmill.operators.unions import union_by_name
from matchmill.sources.scratch import staged
from matchmill.sources.tables import read_tables
from matchmill.sources.warehouse import open_output

DIRECTORY_TABLE = "player_directory"
_KEYS = {"puuid": "puuid", "name": "summonerName", "role": "teamPosition"}


def extract_player_appearances(match_documents: DataFrame) -> DataFrame:
    """Return ``match_id, puuid, name, role, seen`` per player in each match's first document. Empty strings are null."""

    def cast_fields(element: Column) -> Column:
        return F.struct(
            *[
                cast_variant_strict(element[key], "string").alias(name)
                for name, key in _KEYS.items()
            ]
        )

    elements = F.try_variant_get(
        "document", "$.info.participants", f"array<{object_schema(_KEYS.values())}>"
    )
    fetch_order = F.struct("fetched_at", "fetch_id").alias("fetch")
    return (
        deduplicate_documents(
            parse_headers(match_documents),
            fetch_order,
            F.transform(elements, cast_fields).alias("listed"),
        )
        .select("match_id", "fetch", F.posexplode("listed").alias("place", "entry"))
        .select("match_id", "entry.*", F.struct("fetch", "place").alias("seen"))
        .filter(F.isnotnull("puuid"))
        .replace("", None, ["name", "role"])
    )


def player_directory(
    players: DataFrame, participants: DataFrame, match_documents: DataFrame
) -> DataFrame:
    """Return each player's latest summoner name, most frequent region and role, and distinct match count.

    Ties are broken alphabetically.
    """
    appearances = staged(extract_player_appearances(match_documents))
    player_matches = (
        participants.select("puuid", "match_id")
        .unionByName(appearances.select("puuid", "match_id"))
        .distinct()
    )
    region = F.when(F.isnotnull("match_id"), region_of()).alias("region")
    region_counts = player_matches.groupBy("puuid", region).agg(
        F.count("match_id").alias("games")
    )
    latest_name = F.max(F.when(F.isnotnull("name"), F.struct("seen", "name")))
    role_counts = appearances.groupBy("puuid", "role").agg(
        F.count("*").alias("listings"), latest_name.alias("latest")
    )

    def most_frequent(value_col: str, count_col: str) -> Column:
        return F.min(
            F.when(F.isnotnull(value_col), F.struct(-F.col(count_col), value_col))
        )[value_col]

    return (
        union_by_name([players.select("puuid"), region_counts, role_counts])
        .filter(F.isnotnull("puuid"))
        .groupBy("puuid")
        .agg(
            F.max("latest")["name"].alias("summoner_name"),
            most_frequent("region", "games").alias("region"),
            most_frequent("role", "listings").alias("main_role"),
            total("games").alias("games"),
        )
    )


def run_player_directory(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write and return ``player_directory``, with each known player's summoner name, region and main role."""
    tables = read_tables(spark, data_dir, "players", "participants", "match_documents")
    output = open_output(spark, out_dir)
    output.replace({DIRECTORY_TABLE: player_directory(*tables)})
    return output.read(DIRECTORY_TABLE)
