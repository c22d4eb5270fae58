"""Declared schemas of the input tables. All columns are nullable, and no key constraints are enforced."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
LONG = LongType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()

# The id shared by all bots, the queue whose ladders seed the crawl, and the HTTP status of a successful request.
BOT = "BOT"
SOLO_QUEUE = "RANKED_SOLO_5x5"
STATUS_OK = 200

TEAM_SIZE = 5
METRICS = (
    "kills",
    "deaths",
    "assists",
    "gold_earned",
    "total_damage_to_champions",
    "vision_score",
)
STORED_TABLES = ("players", "match_headers", "participants")
EXTRACT_SUFFIX = "_extract"
# Extracts use shorter column names than the stored table for two of the metrics.
STORED_NAME_BY_ALIAS = {"gold": "gold_earned", "damage": "total_damage_to_champions"}


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


PLAYERS = _struct(puuid=STRING)
MATCH_HEADERS = _struct(
    match_id=STRING,
    game_mode=STRING,
    game_version=STRING,
    game_duration=LONG,
    game_start_ts=LONG,
)
PARTICIPANTS = _struct(
    match_id=STRING,
    puuid=STRING,
    champion=STRING,
    **dict.fromkeys(METRICS, LONG),
    win=BOOLEAN
)

_LADDER_ENTRY = _struct(
    puuid=STRING,
    summonerId=STRING,
    summonerName=STRING,
    leaguePoints=LONG,
    wins=LONG,
    losses=LONG,
)
LADDERS = _struct(
    ladder_id=LONG,
    region=STRING,
    queue=STRING,
    fetched_at=TIMESTAMP,
    entries=ArrayType(_LADDER_ENTRY),
)
SUMMONERS = _struct(summoner_id=STRING, region=STRING, puuid=STRING)
HISTORIES = _struct(
    history_id=LONG, puuid=STRING, fetched_at=TIMESTAMP, match_ids=ArrayType(STRING)
)
MATCH_DOCUMENTS = _struct(
    fetch_id=LONG,
    match_id=STRING,
    fetched_at=TIMESTAMP,
    status=IntegerType(),
    body=STRING,
)

_TEAM = _struct(
    win=BOOLEAN,
    teamId=LONG,
    objectives=_struct(tower=LONG, dragon=LONG, inhibitor=LONG, baron=LONG),
    bans=ArrayType(STRING),
)
MATCH_HEADERS_EXTRACT = StructType(
    [*MATCH_HEADERS, *_struct(queue_id=LONG, teams=ArrayType(_TEAM))]
)

TABLE_SCHEMAS = {
    "players": PLAYERS,
    "match_headers": MATCH_HEADERS,
    "participants": PARTICIPANTS,
    "ladders": LADDERS,
    "summoners": SUMMONERS,
    "histories": HISTORIES,
    "match_documents": MATCH_DOCUMENTS,
    "match_headers_extract": MATCH_HEADERS_EXTRACT,
}
