"""Merge extracts into the stored tables and deduplicate rows.

These jobs update the tables in ``out_dir``, which are initialized from ``data_dir``. Pass the same directory for both
to update in place. Merges are idempotent, and a failed merge loses no stored rows.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchmill.operators.joins import unseen_rows
from matchmill.operators.unions import (
    align_to_merged_schema,
    merged,
    row_counts,
    union_by_name,
)
from matchmill.sources.compaction import compact_if_needed
from matchmill.sources.layout import cluster_tables
from matchmill.sources.schemas import EXTRACT_SUFFIX, STORED_TABLES
from matchmill.sources.scratch import checkpoint_dataframe
from matchmill.sources.tables import normalize_metric_names
from matchmill.sources.warehouse import Warehouse, open_input, open_working_copy

MERGED = "merged"


def is_merged(target: Warehouse, table_name: str) -> bool:
    """Return whether the table was last modified by a merge and therefore has no duplicate rows."""
    return target.is_marked(table_name, MERGED)


def merge_into(target: Warehouse, extracts: Mapping[str, DataFrame]) -> None:
    """Merge each extract into the table of the same name, with the semantics of `merged`.

    A full-table shuffle is needed only to deduplicate stored rows or add columns. If the table was last written by a
    merge and its schema is unchanged, only the extract's new rows are appended. Finding them reads only the pages
    that could contain the extract's IDs. The small files left by these incremental merges are compacted as needed.
    """
    compact_if_needed(target, [name for name in extracts if is_merged(target, name)])
    to_rewrite, to_append = {}, {}
    for name, stored in target.read_all(list(extracts)).items():
        extract = normalize_metric_names(extracts[name])
        if (
            is_merged(target, name)
            and align_to_merged_schema(extract, stored).dtypes == stored.dtypes
        ):
            to_append[name] = unseen_rows(
                align_to_merged_schema(extract, stored), stored, key=stored.columns[0]
            )
        else:
            to_rewrite[name] = merged(normalize_metric_names(stored), extract)
    target.replace(cluster_tables(to_rewrite))
    target.append(cluster_tables(to_append))
    for name in extracts:
        target.mark(name, MERGED)


def merge_tables(target: Warehouse, extracts: Mapping[str, DataFrame]) -> DataFrame:
    """Run `merge_into` and return table shapes before and after. ``duplicates_removed`` includes stored duplicates."""
    shapes_before = checkpoint_dataframe(
        _shapes_by_stage(old=target.read_all(list(extracts)), new=extracts)
    )
    merge_into(target, extracts)
    shapes = shapes_before.join(
        _shapes_by_stage(final=target.read_all(list(extracts))), "table_name"
    )
    return shapes.withColumn(
        "duplicates_removed",
        F.col("old_rows") + F.col("new_rows") - F.col("final_rows"),
    )


def dedupe_tables(target: Warehouse, table_names: Sequence[str]) -> DataFrame:
    """Deduplicate each table and return its row counts before and after."""
    tables = target.read_all(table_names)
    counts_before = checkpoint_dataframe(row_counts(tables, count="rows_before"))
    target.replace(cluster_tables({name: df.distinct() for name, df in tables.items()}))
    counts = counts_before.join(
        row_counts(target.read_all(table_names), count="rows_after"), "table_name"
    )
    return counts.withColumn(
        "duplicates_removed", F.col("rows_before") - F.col("rows_after")
    )


def _shapes_by_stage(**stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table with ``<stage>_rows`` and ``<stage>_columns``.

    Counting reads no data columns. Metrics observed during the write would double-count retried tasks.
    """

    def pivot_stage(stage: str) -> list[Column]:
        is_stage = F.col("stage") == stage
        return [
            F.max(F.when(is_stage, F.col(metric))).alias(f"{stage}_{metric}")
            for metric in ("rows", "columns")
        ]

    shapes = union_by_name(
        df.select(
            F.lit(name).alias("table_name"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("rows"),
            F.lit(len(df.columns)).alias("columns"),
        )
        for stage, tables in stages.items()
        for name, df in tables.items()
    )
    return shapes.groupBy("table_name").agg(
        *[column for stage in stages for column in pivot_stage(stage)]
    )


def _open_target_and_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    extract_dir: str | None,
    table_names: Sequence[str],
) -> tuple[Warehouse, dict[str, DataFrame]]:
    source = open_input(spark, data_dir)
    if extract_dir:
        extracts = open_input(spark, extract_dir).read_all(table_names)
    else:
        extracts = dict(
            zip(
                table_names,
                source.read_all(
                    [name + EXTRACT_SUFFIX for name in table_names]
                ).values(),
            )
        )
    return open_working_copy(source, out_dir, table_names), extracts


def run_merge_regional_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Merge an extract into all three tables and report their row and column counts.

    The extract is read from ``extract_dir`` if given, otherwise from the ``*_extract`` tables in ``data_dir``.
    """
    return merge_tables(
        *_open_target_and_extracts(spark, data_dir, out_dir, extract_dir, STORED_TABLES)
    )


def run_merge_schema_drift(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    extract_dir: str | None = None,
    table: str = "participants",
) -> DataFrame:
    """Merge one table's extract, which may have renamed or new columns, and return the merged table."""
    target, extracts = _open_target_and_extracts(
        spark, data_dir, out_dir, extract_dir, [table]
    )
    merge_into(target, extracts)
    return target.read(table)


def run_dedupe_stored_tables(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Drop exact duplicate rows from the three tables and report how many were removed."""
    return dedupe_tables(
        open_working_copy(open_input(spark, data_dir), out_dir, STORED_TABLES),
        STORED_TABLES,
    )
