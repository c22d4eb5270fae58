"""Flatten raw ladder responses into player rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.columns import first_elements
from matchmill.sources.schemas import SOLO_QUEUE
from matchmill.sources.tables import read_table, read_tables


def _player_columns(entry: Column) -> list[Column]:
    return [
        entry["puuid"].alias("puuid"),
        entry["summonerName"].alias("summoner_name"),
        entry["leaguePoints"].alias("league_points"),
    ]


def filter_ladders(
    ladders: DataFrame, queue: str | None = None, region: str | None = None
) -> DataFrame:
    """Filter ladder responses by queue and platform code, such as 'euw1'. None disables that filter."""
    for column, value in (("queue", queue), ("region", region)):
        if value is not None:
            ladders = ladders.filter(F.col(column) == value)
    return ladders


def ladder_entries(ladders: DataFrame) -> DataFrame:
    """Explode ladders into one row per entry with its 1-based position, without filtering or deduplication."""
    return ladders.select("*", F.posexplode("entries").alias("index", "entry")).select(
        "ladder_id",
        (F.col("index") + 1).alias("entry_pos"),
        "region",
        "queue",
        "fetched_at",
        *_player_columns(F.col("entry")),
        "entry.wins",
        "entry.losses",
    )


def top_ladder_players(
    ladders: DataFrame,
    players_count: int = 20,
    queue: str = SOLO_QUEUE,
    region: str | None = None,
) -> DataFrame:
    """Return the top entries by league points for each ladder in a queue.

    Ties keep their original order, and null points sort last. Each array is sorted within its row to avoid a shuffle.
    """
    validate_positive_ints(players_count=players_count)

    def build_sort_struct(entry: Column, index: Column) -> Column:
        points = entry["leaguePoints"]
        return F.struct(
            points.isNull().alias("unscored"),
            F.bitwise_not(points).alias("descending_points"),
            index.alias("index"),
            *_player_columns(entry),
        )

    filtered_ladders = filter_ladders(ladders, queue, region)
    top_entries = first_elements(
        F.sort_array(F.transform("entries", build_sort_struct)), players_count
    )
    return filtered_ladders.select(
        "ladder_id", "region", F.posexplode(top_entries).alias("index", "entry")
    ).select(
        "ladder_id",
        (F.col("index") + 1).alias("player_rank"),
        "region",
        "entry.puuid",
        "entry.summoner_name",
        "entry.league_points",
    )


def resolve_puuid(ladders: DataFrame, summoners: DataFrame) -> DataFrame:
    """Map each regional summoner id on the ladders to its global ``puuid``, or null if it was never looked up."""
    ladder_summoners = (
        ladders.select("region", F.explode("entries.summonerId").alias("summoner_id"))
        .filter(F.isnotnull("summoner_id"))
        .groupBy("region", "summoner_id")
        .agg(F.count("*").alias("entries_count"))
    )
    puuid_lookup = summoners.groupBy("region", "summoner_id").agg(
        F.min("puuid").alias("puuid")
    )
    return ladder_summoners.join(
        puuid_lookup, ["region", "summoner_id"], "left"
    ).select("region", "summoner_id", "puuid", "entries_count")


def run_ladder_entries(
    spark: SparkSession,
    data_dir: str,
    queue: str | None = None,
    region: str | None = None,
) -> DataFrame:
    """Return one row per player in each raw ladder response, optionally filtered by queue or region."""
    return ladder_entries(
        filter_ladders(read_table(spark, data_dir, "ladders"), queue, region)
    )


def run_top_ladder_players(
    spark: SparkSession,
    data_dir: str,
    players_count: int = 20,
    queue: str = SOLO_QUEUE,
    region: str | None = None,
) -> DataFrame:
    """Return the top players on each ladder, used to seed the crawl."""
    return top_ladder_players(
        read_table(spark, data_dir, "ladders"), players_count, queue, region
    )


def run_resolve_puuid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each regional summoner id on the ladders to its global player id."""
    return resolve_puuid(*read_tables(spark, data_dir, "ladders", "summoners"))
