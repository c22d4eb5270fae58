"""Report field-level validation errors in usable documents and the rows lost to each.

The quarantine records that a document was truncated but not which key was missing, and mistyped values silently
become null. When the API renames a field or changes its type, this report shows the field and the first affected fetch.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchmill.functions.columns import prevent_pushdown
from matchmill.functions.json_values import cast_variant_strict
from matchmill.functions.measures import total
from matchmill.ingest.documents import (
    HEADER_KEYS,
    PARTICIPANT_KEYS,
    object_schema,
    parse_participant_elements,
)
from matchmill.sources.schemas import MATCH_HEADERS, PARTICIPANTS
from matchmill.sources.tables import read_table


def document_field_faults(match_documents: DataFrame) -> DataFrame:
    """Aggregate errors in the extracted ``info`` fields by ``field`` and ``fault`` ('absent', 'null' or 'mistyped').

    ``occurrences`` counts invalid values across all usable documents, including refetches, and ``documents`` counts
    the affected documents. ``rows_lost`` counts the participants dropped from the first incomplete entry onward,
    attributed to each key missing from that entry. A non-object entry counts as one mistyped ``participants[]``.
    """
    info, element = F.col("info"), F.col("element")
    header_checks = _validate_fields(info, HEADER_KEYS, MATCH_HEADERS)
    header_checks.append(
        _validate_field("participants", info["participants"], F.col("elements"))
    )
    entry_checks = F.when(
        ~element.isNull(),
        F.array(
            *_validate_fields(
                element, PARTICIPANT_KEYS, PARTICIPANTS, "participants[]."
            )
        ),
    )
    non_object_fault = F.array(
        F.struct(
            F.lit("participants[]").alias("field"), F.lit("mistyped").alias("fault")
        )
    )
    # Reserve position 0 for the header so that entry positions are 1-based, like `first_broken`.
    exploded_elements = F.posexplode(
        F.array_prepend(F.coalesce("elements", F.array()), None)
    ).alias("place", "element")
    causes_truncation = (F.col("place") == F.col("first_broken")) & (
        element.isNull() | (F.col("fault") == "absent")
    )
    header = F.try_variant_get(
        "document", "$.info", object_schema([*HEADER_KEYS.values(), "participants"])
    )
    return (
        parse_participant_elements(match_documents)
        .filter("usable")
        .withColumn("info", prevent_pushdown(header))
        .withColumn(
            "skipped",
            F.when(
                F.col("first_broken") > 0,
                F.size("elements") - F.col("first_broken") + 1,
            ),
        )
        .select(
            "fetch_id",
            "first_broken",
            "skipped",
            F.array(*header_checks).alias("in_header"),
            exploded_elements,
        )
        .select(
            "*",
            F.inline(
                F.coalesce(
                    F.when(F.col("place") == 0, F.col("in_header")),
                    entry_checks,
                    non_object_fault,
                )
            ),
        )
        .filter(F.isnotnull("fault"))
        .groupBy("field", "fault")
        .agg(
            F.count_distinct("fetch_id").alias("documents"),
            F.count("*").alias("occurrences"),
            total(F.when(causes_truncation, F.col("skipped"))).alias("rows_lost"),
            F.min("fetch_id").alias("first_fetch_id"),
            F.max("fetch_id").alias("last_fetch_id"),
        )
    )


def _validate_fields(
    source: Column, keys: Mapping[str, str], schema: StructType, prefix: str = ""
) -> list[Column]:
    types = {key: schema[name].dataType.simpleString() for name, key in keys.items()}
    return [
        _validate_field(
            prefix + key, source[key], cast_variant_strict(source[key], data_type)
        )
        for key, data_type in types.items()
    ]


def _validate_field(field: str, value: Column, typed_value: Column) -> Column:
    fault = (
        F.when(value.isNull(), "absent")
        .when(F.is_variant_null(value), "null")
        .when(typed_value.isNull(), "mistyped")
    )
    return F.struct(F.lit(field).alias("field"), fault.alias("fault"))


def run_document_field_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report absent, null and mistyped fields in the raw documents, with the number of participant rows lost."""
    return document_field_faults(read_table(spark, data_dir, "match_documents"))
