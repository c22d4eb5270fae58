"""Table unions that tolerate schema drift."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NullType, NumericType, StructType

from matchmill.functions.canonical_json import canonical_json
from matchmill.functions.columns import quoted


class IncompatibleColumnsError(TypeError):
    """Raised when columns with the same name have incompatible types in a union."""


def union_by_name(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def union_with_type_widening(tables: Iterable[DataFrame]) -> DataFrame:
    """Union tables like `union_by_name`, widening numeric types and rejecting other type mismatches."""

    def union_pair(left: DataFrame, right: DataFrame) -> DataFrame:
        _require_compatible_types(left.schema, right.schema)
        return union_by_name([left, right])

    return reduce(union_pair, tables)


def row_counts(
    tables: Mapping[str, DataFrame],
    label: str = "table_name",
    count: str = "rows_count",
) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    return union_by_name(
        df.select(F.lit(name).alias(label), F.count("*").alias(count))
        for name, df in tables.items()
    )


def comparable(table: DataFrame) -> DataFrame:
    """Normalise values for comparison by converting nested values to canonical JSON and NaN to null."""
    json_df = canonical_json(table)
    float_fields = [
        field
        for field in json_df.schema
        if isinstance(field.dataType, (FloatType, DoubleType))
    ]
    return json_df.withColumns(
        {
            f.name: F.nanvl(quoted(f.name), F.lit(None).cast(f.dataType))
            for f in float_fields
        }
    )


def merged(stored: DataFrame, extract: DataFrame) -> DataFrame:
    """Union both tables and deduplicate the rows.

    Columns are matched by name, new columns are appended and missing values are null. This is not an upsert: rows that
    share a key but differ in any column are all kept. The merge is idempotent.
    """
    return _union_stored_and_extract(stored, extract).distinct()


def align_to_merged_schema(extract: DataFrame, stored: DataFrame) -> DataFrame:
    """Return only the rows of ``extract``, with the schema and normalised values that `merged` would produce."""
    return _union_stored_and_extract(stored.limit(0), extract)


def _union_stored_and_extract(stored: DataFrame, extract: DataFrame) -> DataFrame:
    return union_with_type_widening(map(comparable, (stored, extract)))


def _require_compatible_types(
    stored_schema: StructType, extract_schema: StructType
) -> None:
    """Fail fast if the schemas have incompatible column types.

    Spark would otherwise cast strings to numbers and fail hours into the job, or silently cast numbers to strings.
    """
    stored_types = {field.name.lower(): field.dataType for field in stored_schema}
    conflicts = []
    for field in extract_schema:
        old_type = stored_types.get(field.name.lower(), field.dataType)
        new_type = field.dataType
        both_numeric = isinstance(old_type, NumericType) and isinstance(
            new_type, NumericType
        )
        if not (
            old_type == new_type or both_numeric or NullType() in (old_type, new_type)
        ):
            conflicts.append(
                f"{field.name} ({old_type.simpleString()} and {new_type.simpleString()})"
            )
    if conflicts:
        raise IncompatibleColumnsError(
            f"Cannot unite the columns {', '.join(conflicts)}"
        )
