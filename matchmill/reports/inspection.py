"""Basic profiling for any table: shape, column statistics, value counts and row previews."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.functions.canonical_json import canonical_json
from matchmill.functions.columns import quoted
from matchmill.operators.ranking import top
from matchmill.operators.unions import union_by_name
from matchmill.sources.schemas import STORED_TABLES
from matchmill.sources.warehouse import open_input


def table_shapes(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with its row count, column count and comma-separated column names."""
    return union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows_count"),
            F.lit(len(df.columns)).alias("columns_count"),
            F.lit(",".join(df.columns)).alias("column_names"),
        )
        for name, df in tables.items()
    )


def table_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table column with its exact null and distinct counts. Each table is scanned once."""
    return union_by_name(
        _profile_table(name, canonical_json(df)) for name, df in tables.items()
    )


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    table_name = F.lit(name)
    columns_count = F.lit(len(df.columns))
    rows_count = F.count("*")
    column_stats = [
        F.struct(
            table_name.alias("table_name"),
            F.lit(column).alias("column_name"),
            F.lit(position).alias("column_pos"),
            columns_count.alias("columns_count"),
            rows_count.alias("rows_count"),
            F.count_if(F.isnull(quoted(column))).alias("null_count"),
            F.count_distinct(quoted(column)).alias("distinct_count"),
        )
        for position, column in enumerate(df.columns, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def value_counts(df: DataFrame, column: str, top_n: int | None = None) -> DataFrame:
    """Count rows per non-null value of ``column``, most frequent first, optionally limited to ``top_n`` values."""
    quoted_col = quoted(column)
    counts = (
        df.filter(F.isnotnull(quoted_col))
        .groupBy(quoted_col)
        .agg(F.count("*").alias("cnt"))
    )
    return (
        counts.orderBy(F.desc("cnt"), quoted_col)
        if top_n is None
        else top(counts, "cnt", quoted_col, top_n)
    )


def run_table_profile(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = STORED_TABLES
) -> DataFrame:
    """Return null and distinct counts for every column of the given tables."""
    return table_profile(open_input(spark, data_dir).read_all(tables))


def run_value_counts(
    spark: SparkSession,
    data_dir: str,
    table: str = "participants",
    column: str = "champion",
    top_n: int | None = 10,
) -> DataFrame:
    """Return the most frequent values of a column; by default, the most picked champions."""
    return value_counts(open_input(spark, data_dir).read(table), column, top_n)


def run_table_preview(
    spark: SparkSession, data_dir: str, table: str = "participants", rows: int = 10
) -> DataFrame:
    """Return up to ``rows`` arbitrary rows of a table without a full scan."""
    validate_positive_ints(rows=rows)
    return open_input(spark, data_dir).read(table).limit(rows)
