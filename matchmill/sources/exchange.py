"""Recoverable swap of a subset of a table's files, leaving the rest unchanged.

File systems cannot rename multiple files atomically, so the table directory is moved to a swap directory, hiding
partial updates from other readers, and moved back afterwards. New files are added before any old file is removed, and a
manifest lists both sets. A consistent snapshot is therefore always available: exclude the new files until all of them
are present, and the old files from then on.
"""

import json
import uuid
from collections.abc import Collection
from typing import NamedTuple

from matchmill.sources.folders import DataFile, Folder

SWAP_DIR = "_exchanging"


class Exchange(NamedTuple):
    """A swap manifest: the ``added`` file names, the ``retired`` files they replace, and whether rows are unchanged."""

    added: list[str]
    retired: list[DataFile]
    same_rows: bool = True

    @classmethod
    def latest(cls, folder: Folder, table_path: str) -> "Exchange":
        """Load the manifest of the last swap started on ``table_path``, or an empty one if there is none."""
        added, replaced, *rest = json.loads(
            folder.read_text(_note(table_path)) or "[[], []]"
        )
        return cls(added, [DataFile(*file) for file in replaced], *rest)

    def surplus(self, existing_names: Collection[str]) -> set[str]:
        """Return the files to exclude mid-swap: the old ones if all new files exist, otherwise the new ones."""
        is_complete = set(self.added) <= set(existing_names)
        return set(existing_names).intersection(
            [file.name for file in self.retired] if is_complete else self.added
        )

    def begin(self, folder: Folder, table_path: str, staging_dir: str) -> None:
        """Write the manifest, move the table to `SWAP_DIR` and add the staged files. `finish` completes the swap."""
        folder.write_text(_note(table_path), json.dumps(self))
        folder.move(table_path, f"{SWAP_DIR}/{table_path}")
        for name in self.added:
            folder.move(f"{staging_dir}/{name}", f"{SWAP_DIR}/{table_path}/{name}")

    def finish(
        self,
        folder: Folder,
        table_path: str,
        archive_dir: str,
        owned_files: Collection[str] = (),
    ) -> None:
        """Move the `surplus` files to ``archive_dir`` and move the table back. Safe to retry after an interruption.

        Surplus files in ``owned_files`` belong to this job and are deleted instead of archived.
        """
        swap_path = f"{SWAP_DIR}/{table_path}"
        manifest_names = [*self.added, *(file.name for file in self.retired)]
        for name in self.surplus(
            [name for name in manifest_names if folder.exists(f"{swap_path}/{name}")]
        ):
            if name in owned_files:
                folder.remove_own(f"{swap_path}/{name}")
            else:
                folder.move(f"{swap_path}/{name}", f"{archive_dir}/{name}")
        if folder.exists(table_path):
            # A concurrent writer recreated the table directory and added files during the swap.
            for file in list(folder.files_in(table_path)):
                directory, separator, name = file.name.rpartition("/")
                folder.move(
                    f"{table_path}/{file.name}",
                    f"{swap_path}/{directory}{separator}{uuid.uuid4().hex}-{name}",
                )
            folder.move(table_path, f"{archive_dir}/_emptied")
        folder.move(swap_path, table_path)


def _note(table_path: str) -> str:
    return f"_notes/{table_path}.exchange"
