"""Strict JSON parsing and casting.

Spark's casts are lenient: they coerce the number 5 to the string '5' and the string "4" to the number 4. Values are
therefore declared as variants, which preserve their JSON type, and cast only when that type is the expected one.
Variants also distinguish a key whose value is null (a variant null) from a missing key (a SQL null).
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Configure the session so that `parse_json_strict` keeps the last value of a duplicate key, as most parsers do."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column) -> Column:
    """Parse a JSON string into a variant, returning null if it is malformed, truncated or has trailing content.

    Spark's parser stops after the first value. To detect trailing content, the input is wrapped in an array with its
    own hash as a sentinel, which the input cannot feasibly contain. If the sentinel is parsed as the second element,
    the input was exactly one value.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def unwrap_if_valid(pair: Column) -> Column:
        return F.when(
            F.try_variant_get(pair, "$[1]", "bigint") == sentinel,
            F.try_variant_get(pair, "$[0]", "variant"),
        )

    return F.transform(F.array(wrapped), unwrap_if_valid)[0]


def cast_variant_strict(value: Column, sql_type: str) -> Column:
    """Cast a variant to 'string', 'bigint' or 'boolean', returning null if its type does not match ``sql_type``."""
    return F.when(
        F.schema_of_variant(value) == sql_type.upper(), value.try_cast(sql_type)
    )
