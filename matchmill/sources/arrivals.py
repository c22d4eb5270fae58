"""File change tracking for incremental processing of a table."""

import json

from pyspark.sql import DataFrame

from matchmill.sources.exchange import Exchange
from matchmill.sources.folders import DataFile
from matchmill.sources.tables import create_empty_dataframe
from matchmill.sources.warehouse import Warehouse


class FileChangeTracker:
    """Compares a table's current files with the last checkpoint that ``consumer`` saved in ``state_store``.

    Files are identified by path, size and modification time, so a rewritten file sets both ``arrived`` and
    ``vanished``. Output files of the latest compaction count as processed if all its inputs were. Only the file
    listing is loaded on the driver, as for any scan.
    """

    def __init__(
        self, source: Warehouse, name: str, state_store: Warehouse, consumer: str
    ):
        self._source = source
        self._name = name
        self._ledger = state_store.folder
        self._note = f"_notes/{name}.{consumer}"
        self._location = source.location(name)
        self._files = {self._entry(file): file for file in source.files(name)}
        self._known = set((self._ledger.read_text(self._note) or "").splitlines())
        if self._known - self._files.keys():
            self._follow(Exchange.latest(source.folder, f"{name}.parquet"))
        self.arrived, self.vanished = bool(self._files.keys() - self._known), bool(
            self._known - self._files.keys()
        )

    def new_rows(self) -> DataFrame:
        """Read the files that have not been processed yet."""
        return self._read(self._files.keys() - self._known)

    def known_rows(self) -> DataFrame:
        """Read the files that have already been processed."""
        return self._read(self._files.keys() & self._known)

    def forget(self) -> None:
        """Reset the in-memory state so that every file is treated as new."""
        self._known = set()

    def record(self) -> None:
        """Checkpoint the listed files as processed. Files that landed after the listing remain unprocessed."""
        self._ledger.write_text(self._note, "\n".join(self._files))
        self._known = set(self._files)

    def _entry(self, file: DataFile) -> str:
        return json.dumps([file.under(self._location), file.size, file.modified])

    def _follow(self, swap: Exchange) -> None:
        added_names = set(swap.added)
        removed_entries = set(map(self._entry, swap.retired))
        added_entries = {
            entry for entry, file in self._files.items() if file.name in added_names
        }
        if (
            swap.same_rows
            and len(added_entries) == len(added_names)
            and removed_entries <= self._known
        ):
            self._known = self._known - removed_entries | added_entries

    def _read(self, entries: set[str]) -> DataFrame:
        if entries:
            return self._source.read(
                self._name, sorted(self._files[entry] for entry in entries)
            )
        return create_empty_dataframe(
            self._source.spark, self._source.read(self._name).schema
        )
