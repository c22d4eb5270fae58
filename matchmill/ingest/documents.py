"""Parse raw match documents into rows for the three stored tables.

A document is *usable* if its request succeeded and its body is a JSON object with a string ``metadata.matchId`` and
an object ``info``. Bodies are parsed once, in the JVM, against the schemas declared here. Malformed bodies never fail
the job: errors are reported in the ``fault`` column, and a value of the wrong JSON type becomes null.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmill.functions.columns import prevent_pushdown
from matchmill.functions.json_values import (
    allow_duplicate_json_keys,
    parse_json_strict,
    cast_variant_strict,
)
from matchmill.operators.ranking import first_per_key
from matchmill.sources.schemas import MATCH_HEADERS, PARTICIPANTS, STATUS_OK
from matchmill.sources.tables import read_table

# Map stored column names to the API's JSON keys in `info` and in each element of `info.participants`.
HEADER_KEYS = {
    "game_mode": "gameMode",
    "game_version": "gameVersion",
    "game_duration": "gameDuration",
    "game_start_ts": "gameStartTimestamp",
}
PARTICIPANT_KEYS = {
    "puuid": "puuid",
    "champion": "championName",
    "kills": "kills",
    "deaths": "deaths",
    "assists": "assists",
    "gold_earned": "goldEarned",
    "total_damage_to_champions": "totalDamageDealtToChampions",
    "vision_score": "visionScore",
    "win": "win",
}


def object_schema(keys: Iterable[str]) -> str:
    """Build a struct schema of variant fields, preserving JSON types until `cast_variant_strict` checks them."""
    return "struct<" + ", ".join(f"{key}: variant" for key in keys) + ">"


HEADER_SCHEMA = f"struct<metadata: {object_schema(['matchId'])}, info: {object_schema(HEADER_KEYS.values())}>"
PARTICIPANTS_SCHEMA = f"array<{object_schema(PARTICIPANT_KEYS.values())}>"


def parse_headers(match_documents: DataFrame) -> DataFrame:
    """Return one row per request with the header columns, ``usable``, any ``fault``, and the parsed ``document``.

    ``requested_id`` is the id from the request, and ``match_id`` is the id in the response body.
    """
    allow_duplicate_json_keys(match_documents.sparkSession)
    is_success = F.col("status").eqNullSafe(STATUS_OK)
    header = F.col("header")
    fault = (
        F.when(~is_success, "failed_request")
        .when(header.isNull(), "bad_json")
        .when(F.isnull("match_id"), "no_match_id")
        .when(header["info"].isNull(), "no_info")
    )
    return (
        match_documents.withColumnRenamed("match_id", "requested_id")
        .withColumn(
            "document",
            prevent_pushdown(parse_json_strict(F.when(is_success, F.col("body")))),
        )
        .withColumn("header", F.col("document").try_cast(HEADER_SCHEMA))
        .withColumn(
            "match_id", cast_variant_strict(header["metadata"]["matchId"], "string")
        )
        .withColumn("fault", fault)
        .select(
            "fetch_id",
            "requested_id",
            "fetched_at",
            "document",
            F.isnull("fault").alias("usable"),
            "fault",
            "match_id",
            *_cast_fields(header["info"], HEADER_KEYS, MATCH_HEADERS),
        )
    )


def parse_participant_elements(match_documents: DataFrame) -> DataFrame:
    """Extend `parse_headers` with all ``elements`` of ``info.participants``, leaving their values as variants.

    ``first_broken`` is the 1-based position of the first element with a missing key, or 0 if there is none. A key
    with a null value counts as present.
    """
    elements = F.when(
        F.col("usable"),
        F.try_variant_get("document", "$.info.participants", PARTICIPANTS_SCHEMA),
    )
    has_missing_key = " OR ".join(
        f"element.{key} IS NULL" for key in PARTICIPANT_KEYS.values()
    )
    return (
        parse_headers(match_documents)
        .withColumn("elements", prevent_pushdown(elements))
        .withColumn(
            "first_broken",
            F.expr(
                f"int(array_position(transform(elements, element -> {has_missing_key}), true))"
            ),
        )
    )


def validate_documents(match_documents: DataFrame) -> DataFrame:
    """Return the `parse_headers` output with ``document`` replaced by the valid ``participants``, still as variants.

    The list is truncated before the first element with a missing key. A document whose list is truncated or missing
    stays usable but gets a ``fault``.
    """
    list_fault = "CASE WHEN elements IS NULL THEN 'no_participants' WHEN first_broken > 0 THEN 'missing_key' END"
    valid_elements = (
        "if(first_broken > 0, slice(elements, 1, first_broken - 1), elements)"
    )
    return (
        parse_participant_elements(match_documents)
        .withColumns(
            {
                "fault": F.expr(f"coalesce(fault, {list_fault})"),
                "participants": F.expr(valid_elements),
            }
        )
        .drop("document", "elements", "first_broken")
    )


def parse_documents(match_documents: DataFrame) -> DataFrame:
    """Run `validate_documents` and convert ``participants`` to the stored column names and types."""
    typed_participants = F.transform(
        "participants",
        lambda element: F.struct(
            *_cast_fields(element, PARTICIPANT_KEYS, PARTICIPANTS)
        ),
    )
    return validate_documents(match_documents).withColumn(
        "participants", prevent_pushdown(typed_participants)
    )


def flatten_participants(parsed: DataFrame) -> DataFrame:
    """Explode valid participants into rows with ``fetch_id`` and a 1-based position. Duplicates are kept."""
    return parsed.select(
        "fetch_id", "match_id", F.posexplode("participants").alias("index", "entry")
    ).select(
        "fetch_id", (F.col("index") + 1).alias("participant_pos"), "match_id", "entry.*"
    )


def deduplicate_documents(parsed: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``match_id`` and the given columns from each match's first usable document by ``fetch_id``."""
    usable_documents = parsed.filter("usable").select("match_id", "fetch_id", *columns)
    return first_per_key(usable_documents, ["match_id"], ["fetch_id"]).drop("fetch_id")


def match_dimension(parsed: DataFrame) -> DataFrame:
    """Return one header per match from its first usable document, even if a later one is more complete."""
    return deduplicate_documents(parsed, *HEADER_KEYS)


def player_dimension(parsed: DataFrame) -> DataFrame:
    """Return the distinct players in the valid participant entries."""
    return flatten_participants(parsed).select("puuid").distinct()


def extract_tables(parsed: DataFrame) -> dict[str, DataFrame]:
    """Extract deduplicated rows for the three stored tables from parsed documents."""
    return {
        "players": player_dimension(parsed),
        "match_headers": match_dimension(parsed),
        "participants": flatten_participants(parsed)
        .select(*PARTICIPANTS.names)
        .distinct(),
    }


def _cast_fields(
    source: Column, keys: Mapping[str, str], schema: StructType
) -> list[Column]:
    return [
        cast_variant_strict(source[key], schema[name].dataType.simpleString()).alias(
            name
        )
        for name, key in keys.items()
    ]


def run_flatten_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per participant in each raw match document."""
    return flatten_participants(
        parse_documents(read_table(spark, data_dir, "match_documents"))
    )


def run_match_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one header row per match in the raw documents."""
    return match_dimension(
        parse_headers(read_table(spark, data_dir, "match_documents"))
    )


def run_player_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct players in the raw documents."""
    return player_dimension(
        parse_documents(read_table(spark, data_dir, "match_documents"))
    )
