"""Standalone compaction job for the three stored tables, with a report to verify that the rows are unchanged."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.concurrency import map_concurrently
from matchmill.functions.canonical_json import canonical_json
from matchmill.functions.columns import quoted
from matchmill.functions.measures import total
from matchmill.operators.unions import union_by_name
from matchmill.sources.compaction import TARGET_BYTES, compact_table
from matchmill.sources.schemas import STORED_TABLES
from matchmill.sources.scratch import staged
from matchmill.sources.warehouse import Warehouse, open_output


def compact_tables(
    warehouse: Warehouse, table_names: Sequence[str], target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Run `compact_table` on each table and return one row of statistics per table.

    ``files_before, files_replaced, bytes_replaced, files_after`` cover non-empty files only. ``rows_count,
    distinct_rows`` are computed by reading the table back after compaction.
    """
    validate_positive_ints(target_bytes=target_bytes)
    files_before = staged(_non_empty_files(warehouse.read_all(table_names)))
    map_concurrently(
        warehouse.spark,
        lambda name: compact_table(warehouse, name, target_bytes),
        table_names,
    )
    tables = warehouse.read_all(table_names)

    is_replaced = F.isnull("size_after")
    files_after = _non_empty_files(tables).withColumnRenamed("size", "size_after")
    files = files_before.join(files_after, ["table_name", "file"], "full").select(
        "table_name",
        "size",
        "size_after",
        F.when(is_replaced, F.col("size")).alias("size_replaced"),
    )
    return (
        union_by_name([files, *(_row_counts(name, df) for name, df in tables.items())])
        .groupBy("table_name")
        .agg(
            F.count("size").alias("files_before"),
            F.count("size_replaced").alias("files_replaced"),
            total("size_replaced").alias("bytes_replaced"),
            F.count("size_after").alias("files_after"),
            *[
                total(count_col).alias(count_col)
                for count_col in ("rows_count", "distinct_rows")
            ],
        )
    )


def _non_empty_files(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name, file, size`` for each non-empty file without reading any data columns."""
    return union_by_name(
        df.select(F.lit(name), "_metadata.file_path", "_metadata.file_size").toDF(
            "table_name", "file", "size"
        )
        for name, df in tables.items()
    ).distinct()


def _row_counts(table_name: str, df: DataFrame) -> DataFrame:
    occurrences = canonical_json(df).groupBy(F.struct(*map(quoted, df.columns))).count()
    return occurrences.agg(F.lit(table_name), F.sum("count"), F.count("*")).toDF(
        "table_name", "rows_count", "distinct_rows"
    )


def run_compact_stored_tables(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact the three tables' small files in place and report file and row counts. The data is unchanged."""
    return compact_tables(open_output(spark, data_dir), STORED_TABLES, target_bytes)
