"""A directory of tables, each stored at the fixed path ``<name>.<format>`` so that any reader can open it.

Spark's overwrite mode deletes the target before writing, so a failed job loses the table and a job cannot overwrite
its own input. This module instead writes a table under ``_staging`` and renames it into place once it is complete.
The previous version is archived under ``_replaced``, unless the current job wrote it. Individual data files are
swapped in a similar way; see `matchmill.sources.exchange`.
"""

import logging
import re
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from datetime import datetime, timezone
from itertools import islice
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchmill.concurrency import map_concurrently
from matchmill.session import apply_scaling_config
from matchmill.sources.exchange import SWAP_DIR, Exchange
from matchmill.sources.folders import DataFile, Folder
from matchmill.sources.formats import READ_OPTIONS, WRITE_OPTIONS
from matchmill.sources.scans import list_data_files, partition_columns, scan_table
from matchmill.sources.schemas import TABLE_SCHEMAS, EXTRACT_SUFFIX
from matchmill.sources.scratch import new_scratch_path

log = logging.getLogger(__name__)

# Empty marker file in every table written by a job. Streams must not read these: a rewrite would look like new rows.
REPLACEABLE_MARKER = "_REPLACEABLE"
# Prevents a thread from mistaking another thread's in-progress replacement for an interrupted one.
_RENAME_LOCK = threading.Lock()
# Spark includes the same UUID in the name of every file produced by a write.
_WRITE_ID_PATTERN = re.compile(r"part-\d+-([0-9a-f-]{36})")


class MissingTablesError(FileNotFoundError):
    """Raised when required tables do not exist. The message lists all of them."""

    def __init__(self, names: Iterable[str], place: str):
        self.names = list(names)
        super().__init__(f"Missing in {place}: {', '.join(self.names)}")


class ConcurrentModificationError(RuntimeError):
    """Raised when a table changed after this job read it, so overwriting it would lose rows."""

    def __init__(self, paths: Iterable[str]):
        super().__init__(
            f"Changed while this job ran, so run it again: {', '.join(paths)}"
        )


class Warehouse:
    """A directory of tables. Reads of a missing table fall back to its path in ``originals`` until it is written here.

    Each table's state is recorded on read, so that a concurrently modified table is not overwritten. Read-only jobs
    can skip this tracking with ``watch=False``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        originals: Mapping[str, str] | None = None,
        watch: bool = True,
    ):
        self.spark = apply_scaling_config(spark)
        self.folder = Folder(spark, root)
        self._originals = originals or {}
        self._watch = watch
        self._as_read: dict[str, str | None] = {}
        self._as_written: dict[str, str | None] = {}
        self._own_writes: set[str] = set()
        # Cached schemas avoid schema inference while a table is unchanged since this job wrote it.
        self._schemas: dict[str, dict[str | None, StructType]] = {}

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._find(name) is not None

    def require(self, *names: str) -> None:
        """Raise `MissingTablesError` listing any of the named tables that do not exist."""
        missing = [name for name in names if not self.has(name)]
        if missing:
            raise MissingTablesError(missing, self.folder.location)

    def location(self, name: str) -> str:
        """Return the path of the table's file or directory. Its extension is the table's format."""
        if (location := self._find(name)) is None:
            raise MissingTablesError([name], self.folder.location)
        return location

    def files(self, name: str) -> list[DataFile]:
        """List the table's active data files."""
        location = self.location(name)
        files = list_data_files(self.spark, location)
        if not _is_swap_path(location):
            return files
        root, _, path = location.rsplit("/", 2)
        excluded_names = Exchange.latest(Folder(self.spark, root), path).surplus(
            [file.name for file in files]
        )
        return [file for file in files if file.name not in excluded_names]

    def partition_columns(self, name: str) -> list[str]:
        """Return the table's partition columns, if any."""
        return partition_columns(Folder(self.spark, self.location(name)))

    def is_flat(self, name: str) -> bool:
        """Return whether the table is an unpartitioned Parquet directory in this warehouse, and thus appendable."""
        path = f"{name}.parquet"
        return (
            self.folder.exists(path)
            and not self.folder.is_file(path)
            and not self.partition_columns(name)
        )

    def read(
        self,
        name: str,
        files: Sequence[DataFile] = (),
        schema: StructType | None = None,
    ) -> DataFrame:
        """Read all stored columns of the table with `scan_table`, optionally from only the given `files`."""
        location = self.location(name)
        file_format = location.rpartition(".")[2]
        if self._watch:
            path = f"{name}.{file_format}"
            self._as_read[path] = self.folder.state_of(path)
            schema = schema or self._schemas.get(path, {}).get(self._as_read[path])
        schema = schema or (
            TABLE_SCHEMAS.get(name) if file_format != "parquet" else None
        )
        files = files or (self.files(name) if _is_swap_path(location) else ())
        return scan_table(
            self.spark,
            location,
            TABLE_SCHEMAS.get(name.removesuffix(EXTRACT_SUFFIX)),
            files,
            schema,
        )

    def read_all(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Check that all named tables exist, then read them into a dict keyed by name."""
        self.require(*names)
        return dict(zip(names, map_concurrently(self.spark, self.read, names)))

    def replace(
        self,
        tables: Mapping[str, DataFrame],
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
        partitions: Sequence[str] | None = None,
    ) -> None:
        """Overwrite tables, or only the given partitions. Nothing is published until all writes have completed.

        DataFrames previously read from these tables are invalid afterwards.
        """

        def stage_table(name: str) -> str:
            staging_path = _new_staging_path(name)
            self._write(tables[name], staging_path, file_format, partition_by)
            self.folder.write_text(f"{staging_path}/{REPLACEABLE_MARKER}", "")
            return staging_path

        paths = {name: f"{name}.{file_format}" for name in tables}
        staging_paths = dict(
            zip(tables, map_concurrently(self.spark, stage_table, tables))
        )
        tracked_paths = self._as_read.keys() & paths.values()
        if modified_paths := [
            path
            for path in tracked_paths
            if self._as_read[path] != self.folder.state_of(path)
        ]:
            raise ConcurrentModificationError(modified_paths)
        for name, staging_path in staging_paths.items():
            path = paths[name]
            partition_paths = {
                f"{staging_path}/{partition}": f"{path}/{partition}"
                for partition in partitions or ()
            }
            if partitions is None or not any(self.folder.files_in(path)):
                self._publish({staging_path: path})
                self._as_written |= {
                    target: self.folder.state_of(target)
                    for target in partition_paths.values()
                }
            else:
                self._publish(partition_paths)
                self.folder.remove_own(staging_path)
            self._as_read.pop(path, None)
            if file_format == "parquet" and not partition_by:
                self._schemas[path] = {self._as_written[path]: tables[name].schema}
            log.info("Published %s", self.folder.child(path))

    def append(self, tables: Mapping[str, DataFrame]) -> None:
        """Append rows as new files. A table that is not an unpartitioned Parquet directory here is rewritten as one.

        Partition paths cannot distinguish an empty string from null, so new rows are never written into partitions.
        Appends are not atomic across tables, so callers should pass only rows that a table does not already contain.
        """

        def append_table(name: str) -> None:
            new_df, path = tables[name], f"{name}.parquet"
            existing_df = self.read(name) if self.has(name) else new_df.limit(0)
            if existing_df.dtypes != new_df.dtypes:
                raise ValueError(f"Rows added to {name} must have its columns")
            if self.is_flat(name):
                self._write(new_df, staging_path := _new_staging_path(name))
                for file in list(self.folder.files_in(staging_path)):
                    self.folder.move(
                        f"{staging_path}/{file.name}", f"{path}/{file.name}"
                    )
                self.folder.remove_own(staging_path)
                self._as_read.pop(path, None)
                self._schemas[path] = {self.folder.state_of(path): existing_df.schema}
            else:
                self.replace({name: existing_df.unionByName(new_df)})

        map_concurrently(self.spark, append_table, tables)

    def exchange(
        self,
        name: str,
        old_files: Sequence[DataFile],
        new_dfs: Mapping[str, DataFrame],
        same_rows: bool = True,
        lasting: Collection[str] = (),
    ) -> None:
        """Replace ``old_files`` of a Parquet table with ``new_dfs``, which are keyed by partition directory.

        With ``same_rows``, the data is unchanged and all table markers stay valid. Otherwise only the markers in
        ``lasting`` do, and incremental jobs see the files as removed and added.
        """
        path = f"{name}.parquet"
        staging_path = _new_staging_path(name)
        map_concurrently(
            self.spark,
            lambda folder: self._write(new_dfs[folder], f"{staging_path}/{folder}"),
            new_dfs,
        )
        exchange = Exchange(
            [file.name for file in self.folder.files_in(staging_path)],
            list(old_files),
            same_rows,
        )
        own_files = {
            f.name
            for f in old_files
            if self._own_writes.intersection(_WRITE_ID_PATTERN.findall(f.name))
        }
        with _RENAME_LOCK:
            if not all(self.folder.holds(path, file) for file in old_files):
                raise ConcurrentModificationError([path])
            all_markers = (
                file_name.partition(".") for file_name in self.folder.names_in("_notes")
            )
            markers = [
                marker
                for table, _, marker in all_markers
                if table == name and self.is_marked(name, marker)
            ]
            self.folder.write_text(f"{path}/{REPLACEABLE_MARKER}", "")
            expected_file_count = (
                self.folder.count_files(path) - len(old_files) + len(exchange.added)
            )
            exchange.begin(self.folder, path, staging_path)
            exchange.finish(self.folder, path, _new_archive_path(path), own_files)
        if self.folder.count_files(path) == expected_file_count:
            for marker in markers if same_rows else set(markers).intersection(lasting):
                self.mark(name, marker)
        self.folder.remove_own(staging_path)
        self._as_read.pop(path, None)

    def mark(self, name: str, marker: str) -> None:
        """Write a marker recording a property of the table. Any change to the table's files invalidates it."""
        self.folder.write_text(
            f"_notes/{name}.{marker}", self.folder.state_of(f"{name}.parquet")
        )

    def is_marked(self, name: str, marker: str) -> bool:
        """Return whether the marker exists and the table is unchanged since `mark` wrote it."""
        marked_state = self.folder.read_text(f"_notes/{name}.{marker}")
        return marked_state is not None and marked_state == self.folder.state_of(
            f"{name}.parquet"
        )

    def recover(self) -> None:
        """Restore data that an interrupted replacement or file swap left in a temporary location.

        Called by `open_output`. Until then, this library reads the table from the temporary location.
        """
        with _RENAME_LOCK:
            for path in self.folder.names_in(SWAP_DIR):
                Exchange.latest(self.folder, path).finish(
                    self.folder, path, _new_archive_path(path)
                )
            for path in map(unquote, self.folder.names_in("_outgoing")):
                self.folder.move(
                    _outgoing(path),
                    _new_archive_path(path) if self.folder.exists(path) else path,
                )

    def _find(self, name: str) -> str | None:
        paths = [f"{name}.{file_format}" for file_format in READ_OPTIONS]
        found = next(
            filter(
                self.folder.exists,
                [f"{SWAP_DIR}/{name}.parquet", *paths, *map(_outgoing, paths)],
            ),
            None,
        )
        return self.folder.child(found) if found else self._originals.get(name)

    def _write(
        self,
        df: DataFrame,
        path: str,
        file_format: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> None:
        df.write.save(
            self.folder.child(path),
            file_format,
            partitionBy=list(partition_by),
            **WRITE_OPTIONS[file_format],
        )
        for file in islice(self.folder.files_in(path), 1):
            self._own_writes.update(
                _WRITE_ID_PATTERN.findall(file.name.rpartition("/")[2])
            )

    def _publish(self, targets_by_staging_path: Mapping[str, str]) -> None:
        def publish(staging_path: str) -> None:
            path = targets_by_staging_path[staging_path]
            previous_state = self.folder.state_of(path)
            if previous_state:
                self.folder.move(path, _outgoing(path))
            if self.folder.exists(staging_path):
                self.folder.move(staging_path, path)
            if previous_state and previous_state == self._as_written.get(path):
                self.folder.remove_own(_outgoing(path))
            elif previous_state:
                self.folder.move(_outgoing(path), _new_archive_path(path))
            self._as_written[path] = self.folder.state_of(path)

        with _RENAME_LOCK:
            map_concurrently(self.spark, publish, targets_by_staging_path)


def _is_swap_path(location: str) -> bool:
    return location.rpartition("/")[0].endswith(f"/{SWAP_DIR}")


def _new_staging_path(name: str) -> str:
    return f"_staging/{name}-{uuid.uuid4().hex}"


def _outgoing(path: str) -> str:
    return f"_outgoing/{quote(path, safe='')}"


def _new_archive_path(path: str) -> str:
    return f"_replaced/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}/{path}"


def open_input(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open a warehouse for read-only use, without modification tracking."""
    return Warehouse(spark, data_dir, watch=False)


def open_output(
    spark: SparkSession, out_dir: str | None, originals: Mapping[str, str] | None = None
) -> Warehouse:
    """Open and recover the output warehouse. Without ``out_dir``, use a new scratch directory as a dry run."""
    output = Warehouse(spark, out_dir or new_scratch_path(spark, "output"), originals)
    output.recover()
    return output


def open_working_copy(
    source: Warehouse, out_dir: str | None, names: Iterable[str]
) -> Warehouse:
    """Open an output warehouse whose named tables fall back to ``source`` unless an earlier run wrote them."""
    names = list(names)
    target = open_output(
        source.spark,
        out_dir,
        {name: source.location(name) for name in names if source.has(name)},
    )
    source.require(*[name for name in names if not target.has(name)])
    for name in names:
        if target.location(name) in (
            target.folder.child(f"{name}.csv"),
            target.folder.child(f"{name}.json"),
        ):
            raise ValueError(
                f"Only Parquet tables can be changed in place; choose another out_dir for {name}"
            )
    return target
