"""Update the rows of selected matches by rewriting only the affected files (copy-on-write).

Stored tables are clustered by match id, so a day's corrections touch only a few files. Those files are identified by
scanning just the id column, where Parquet skips most pages, and are swapped atomically. The cost scales with the size
of the change rather than the size of the table.
"""

import logging
from collections.abc import Callable, Collection
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from matchmill.operators.joins import prefilter_by_keys
from matchmill.sources.compaction import compact_if_needed
from matchmill.sources.folders import DataFile
from matchmill.sources.layout import cluster_tables
from matchmill.sources.scans import bare, infer_merged_schema
from matchmill.sources.tables import create_empty_dataframe
from matchmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def is_patchable(warehouse: Warehouse, name: str, schema: StructType) -> bool:
    """Return whether files with ``schema`` can be added to the table. If not, a full rewrite is required first.

    The table must be a flat Parquet directory in ``warehouse`` whose files agree on exactly these columns and types.
    """
    return warehouse.is_flat(name) and infer_merged_schema(
        warehouse.spark, warehouse.location(name)
    ) == bare(schema)


def find_files_with_matches(
    warehouse: Warehouse, name: str, schema: StructType, match_ids: DataFrame
) -> list[DataFile]:
    """Return exactly the files of a flat table that contain a row for any of ``match_ids``."""
    all_files = warehouse.files(name)
    id_files = warehouse.read(name, schema=schema).select(
        "match_id", "_metadata.file_name"
    )
    matched = (
        prefilter_by_keys(id_files, match_ids, "match_id")
        .distinct()
        .join(match_ids, "match_id", "left_semi")
    )
    file_names = {
        unquote(row.file_name)
        for row in matched.select("file_name").distinct().collect()
    }
    return [file for file in all_files if file.name in file_names]


def patch_table(
    warehouse: Warehouse,
    name: str,
    schema: StructType,
    match_ids: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    lasting: Collection[str] = (),
) -> None:
    """Rewrite the files containing ``match_ids`` by applying ``transform``. The table must satisfy `is_patchable`.

    ``transform`` may update, delete and insert rows of those matches, and must pass all other rows through. Only the
    table markers in ``lasting`` are preserved. An interruption leaves either all old rows or all new rows, and files
    added concurrently are kept as if written after the patch. Nothing is written if ``match_ids`` is empty.
    """
    if match_ids.isEmpty():
        return
    old_files = find_files_with_matches(warehouse, name, schema, match_ids)
    df = transform(
        warehouse.read(name, old_files, schema)
        if old_files
        else create_empty_dataframe(warehouse.spark, schema)
    )
    warehouse.exchange(
        name,
        old_files,
        {"": cluster_tables({name: df})[name]},
        same_rows=False,
        lasting=lasting,
    )
    log.info(
        "Rewrote %d files of %s, with %d bytes",
        len(old_files),
        name,
        sum(file.size for file in old_files),
    )
    compact_if_needed(warehouse, [name])
