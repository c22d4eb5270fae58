"""Compaction of the small files written by merges and streams, to keep scans and id lookups fast.

A file is small if it is under half the target size. Only small files are rewritten, so the cost scales with the data
added since the last compaction rather than with table size. Each partition directory is compacted independently.
"""

import logging
import math
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchmill.arguments import validate_positive_ints
from matchmill.concurrency import map_concurrently
from matchmill.functions.columns import quoted, get_unique_column_name
from matchmill.sources.folders import DataFile
from matchmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

TARGET_BYTES = 128 * 2**20
# A table with more new files than this is compacted before the next append.
MAX_NEW_FILES = 16
# URI schemes of object stores, where renaming a directory copies all of its contents.
OBJECT_STORES = ("s3", "s3a", "s3n", "gs", "wasb", "wasbs", "oss", "cosn")


def compact_table(
    warehouse: Warehouse, name: str, target_bytes: int = TARGET_BYTES
) -> list[DataFile]:
    """Compact a Parquet table's small files into files of about ``target_bytes`` and return the replaced files.

    All rows are preserved, including duplicates. The output is range-partitioned and sorted by the first column.
    Directories with only one small file and single-file tables are skipped. Files with conflicting column types are
    rejected because compacting them would change values; run a merge to reconcile the types.
    """
    validate_positive_ints(target_bytes=target_bytes)
    if warehouse.location(name) != warehouse.folder.child(f"{name}.parquet"):
        raise ValueError(
            f"Only a Parquet table that lies in {warehouse.folder.location} can be compacted, not {name}"
        )
    small_files_by_dir = defaultdict(list)
    for file in warehouse.files(name):
        if 2 * file.size < target_bytes:
            small_files_by_dir[file.name.rpartition("/")[0]].append(file)
    compaction_groups = {
        directory: files
        for directory, files in small_files_by_dir.items()
        if len(files) > 1
    }
    if not compaction_groups:
        return []

    schema = warehouse.spark.read.parquet(
        warehouse.location(name), mergeSchema=True
    ).schema
    partition_columns = warehouse.partition_columns(name)
    replacements = {
        directory: _range_partition(
            warehouse.read(name, files, schema).drop(*partition_columns),
            _size(files) / target_bytes,
        )
        for directory, files in compaction_groups.items()
    }
    replaced_files = [file for files in compaction_groups.values() for file in files]
    warehouse.exchange(name, replaced_files, replacements)
    log.info(
        "Compacted %d files of %s, with %d bytes",
        len(replaced_files),
        name,
        _size(replaced_files),
    )
    return replaced_files


def compact_if_needed(warehouse: Warehouse, names: Iterable[str]) -> None:
    """Compact each table that has more than `MAX_NEW_FILES` new files. Missing tables are skipped.

    Jobs that append files call this before reading the table, which bounds the small file count however often they run.
    This is a no-op on `OBJECT_STORES`, where moving the table directory would cost far more than the small files do.
    """
    if warehouse.folder.location.partition(":")[0] in OBJECT_STORES:
        return

    def maybe_compact(name: str) -> None:
        table_path = f"{name}.parquet"
        marker_path = f"_notes/{name}.compacted"
        if (
            abs(
                warehouse.folder.count_files(table_path)
                - int(warehouse.folder.read_text(marker_path) or 0)
            )
            > MAX_NEW_FILES
        ):
            if warehouse.folder.exists(table_path):
                compact_table(warehouse, name, TARGET_BYTES)
            warehouse.folder.write_text(
                marker_path, str(warehouse.folder.count_files(table_path))
            )

    map_concurrently(warehouse.spark, maybe_compact, names)


def _size(files: Iterable[DataFile]) -> int:
    return sum(file.size for file in files)


def _range_partition(df: DataFrame, count: float) -> DataFrame:
    """Range-partition by the first column into ``ceil(count)`` sorted partitions.

    Rows are salted with a hash of their source file and row index so that a skewed key can span partitions.
    """
    sort_key = F.col(quoted(df.columns[0]))
    salt_column = get_unique_column_name(df, "origin")
    salted_df = df.withColumn(
        salt_column, F.xxhash64("_metadata.file_name", "_metadata.row_index")
    )
    return (
        salted_df.repartitionByRange(math.ceil(count), sort_key, salt_column)
        .drop(salt_column)
        .sortWithinPartitions(sort_key)
    )
