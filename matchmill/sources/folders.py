"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import SparkSession


class DataFile(NamedTuple):
    """A data file's table-relative path, size in bytes and mtime. ``name`` is empty for a single-file table."""

    name: str
    size: int
    modified: int

    def under(self, table_location: str) -> str:
        """Return the file's full path under ``table_location``."""
        return f"{table_location}/{self.name}" if self.name else table_location


class Folder:
    """A local or remote directory, which may not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(path).toString()

    def child(self, path: str) -> str:
        """Return the fully qualified location of a path relative to this directory."""
        return f"{self.location}/{path}"

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a regular file."""
        return self._fs.isFile(self._path(path))

    def names_in(self, path: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        statuses = self._fs.listStatus(self._path(path)) if self.exists(path) else []
        return [status.getPath().getName() for status in statuses]

    def files_in(self, path: str = "") -> Iterator[DataFile]:
        """Lazily and recursively list the data files under ``path``, skipping hidden files as Spark does."""

        def walk(status, prefix: str) -> Iterator[DataFile]:
            if not status.isDirectory():
                yield DataFile(
                    prefix[:-1], status.getLen(), status.getModificationTime()
                )
                return
            children = self._fs.listStatusIterator(status.getPath())
            while children.hasNext():
                child = children.next()
                if not _is_hidden(child_name := child.getPath().getName()):
                    yield from walk(child, f"{prefix}{child_name}/")

        return (
            walk(self._fs.getFileStatus(self._path(path)), "")
            if self.exists(path)
            else iter(())
        )

    def holds(self, table_path: str, file: DataFile) -> bool:
        """Return whether the table still contains ``file`` with the same size and modification time."""
        return list(self.files_in(file.under(table_path))) == [file._replace(name="")]

    def count_files(self, path: str) -> int:
        """Count all files under ``path``, including hidden ones, without listing them in Python."""
        return (
            self._fs.getContentSummary(self._path(path)).getFileCount()
            if self.exists(path)
            else 0
        )

    def count_bytes(self, path: str) -> int:
        """Return the total size in bytes of all files under ``path``."""
        return (
            self._fs.getContentSummary(self._path(path)).getLength()
            if self.exists(path)
            else 0
        )

    def state_of(self, path: str) -> str | None:
        """Return a fingerprint (size, file count, mtime) for change detection, or None if ``path`` does not exist."""
        if not self.exists(path):
            return None
        summary = self._fs.getContentSummary(self._path(path))
        status = self._fs.getFileStatus(self._path(path))
        return f"{summary.getLength()} bytes, {summary.getFileCount()} files, at {status.getModificationTime()}"

    def read_text(self, path: str) -> str | None:
        """Read a small UTF-8 file, or return None if it does not exist."""
        if not self.exists(path):
            return None
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create or overwrite a small UTF-8 file."""
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source_path: str, target_path: str) -> None:
        """Move a file or subdirectory within this directory. Never overwrites an existing target."""
        target = self._path(target_path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(source_path), target
        ):
            raise OSError(
                f"Cannot move {self.child(source_path)} to {self.child(target_path)}"
            )

    def remove_own(self, path: str) -> None:
        """Recursively delete ``path``. Use only for data written by this application."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, path: str) -> None:
        """Mark a path that this application has just written for deletion on exit."""
        self._fs.deleteOnExit(self._path(path))

    def _path(self, path: str):
        return self._new_path(self.child(path))


def _is_hidden(name: str) -> bool:
    return (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )
