"""Canonical JSON serialization of nested values, for equality comparison and storage in flat formats.

Keys are sorted by code point at every depth, one space follows each comma and colon, and array order, nulls and
non-ASCII characters are preserved. Native expressions are built from the column's data type, so no row leaves the JVM.
"""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    StructField,
    StructType,
)

from matchmill.functions.columns import quoted

NESTED_TYPES = (ArrayType, MapType, StructType)
_ESCAPE_OR_PLAIN_RUN = r"\\u[0-9A-F]{4}|\\.|[^\\]+"


def canonical_json(df: DataFrame) -> DataFrame:
    """Serialize every array, map and struct column to canonical JSON. Nulls and scalar columns are unchanged."""

    def serialize_field(field: StructField) -> Column:
        column = F.col(quoted(field.name))
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        return (
            to_canonical_json(column, field.dataType).alias(field.name)
            if is_nested
            else column
        )

    return df.select(*[serialize_field(field) for field in df.schema])


def to_canonical_json(value: Column, data_type: DataType) -> Column:
    """Serialize a value of the given type to a canonical JSON string. Null input returns null."""
    if isinstance(data_type, StructType):
        members = [
            F.concat(
                F.lit(json.dumps(name, ensure_ascii=False) + ": "),
                _serialize_element(value[name], data_type[name].dataType),
            )
            for name in sorted(data_type.names)
        ]
        return F.when(value.isNotNull(), _join_and_wrap("{", F.array(*members), "}"))
    if isinstance(data_type, MapType):
        entries = F.transform(
            F.map_entries(value),
            lambda entry: F.struct(
                entry["key"].cast("string").alias("key"),
                _serialize_element(entry["value"], data_type.valueType).alias("text"),
            ),
        )
        members = F.transform(
            F.sort_array(entries),
            lambda entry: F.concat(
                _serialize_scalar(entry["key"]), F.lit(": "), entry["text"]
            ),
        )
        return _join_and_wrap("{", members, "}")
    if isinstance(data_type, ArrayType):
        return _join_and_wrap(
            "[",
            F.transform(
                value,
                lambda element: _serialize_element(element, data_type.elementType),
            ),
            "]",
        )
    if isinstance(data_type, (IntegralType, BooleanType)):
        return value.cast("string")
    return F.when(value.isNotNull(), _serialize_scalar(value))


def _serialize_element(value: Column, data_type: DataType) -> Column:
    return F.coalesce(to_canonical_json(value, data_type), F.lit("null"))


def _join_and_wrap(prefix: str, parts: Column, suffix: str) -> Column:
    return F.concat(F.lit(prefix), F.array_join(parts, ", "), F.lit(suffix))


def _serialize_scalar(value: Column) -> Column:
    """Serialize a scalar with Spark's ``to_json``, lowercasing the hex digits in control character escapes."""
    json_text = F.btrim(F.to_json(F.array(value), {"timeZone": "UTC"}), F.lit("[]"))
    tokens = F.regexp_extract_all(json_text, F.lit(_ESCAPE_OR_PLAIN_RUN), 0)
    normalized_tokens = F.transform(
        tokens,
        lambda token: F.when(
            token.startswith("\\u"), F.translate(token, "ABCDEF", "abcdef")
        ).otherwise(token),
    )
    return F.array_join(normalized_tokens, "")
