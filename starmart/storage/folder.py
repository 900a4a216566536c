"""Folder listing and small control file I/O on any Hadoop-compatible file system."""

import re
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import SparkSession

# Expressions that select the FileInfo fields from Spark's binaryFile source.
FILE_INFO_COLUMNS = "path", "length", "unix_millis(modificationTime)"


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileInfo(NamedTuple):
    """A file's full path, its size in bytes and its modification time in milliseconds."""

    path: str
    size: int
    modified: int


@dataclass(frozen=True)
class Folder:
    """A folder accessed through the Hadoop FileSystem API using the session's configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @cached_property
    def _location(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def qualified_path(self) -> str:
        """The absolute path, with the scheme of the file system that Spark resolves it to."""
        return self._file_system.makeQualified(self._location).toString()

    @property
    def uri(self) -> str:
        """The qualified path as a percent-encoded URI, as other clients expect it."""
        return self._file_system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._file_system.exists(self._location)

    def create(self) -> None:
        """Create the folder and its parents if they are missing."""
        if not self._file_system.mkdirs(self._location):
            raise OSError(f"Cannot create the folder {self.path}")

    def temporary_child(self, prefix: str) -> "TemporaryFolder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        child = TemporaryFolder(
            self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path
        )
        child.create()
        child._file_system.deleteOnExit(child._location)
        return child

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries; empty if the folder is missing."""
        statuses = self._file_system.listStatus(self._location) if self.exists() else []
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith((".", "_")))

    def files(self) -> list[FileInfo]:
        """List all non-empty files recursively. Spark lists large trees in parallel."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        listing = reader.load(escape_glob(self.path)).selectExpr(*FILE_INFO_COLUMNS)
        return list(map(FileInfo._make, listing.collect()))

    def read_text(self, name: str) -> str:
        """Read a small text file in the folder."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Write a small text file atomically; raise ``FileExistsError`` if it already exists."""
        temp_path = (self / f"_draft-{uuid.uuid4().hex}")._location
        target = (self / name)._location
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._file_system.exists(target) or not self._file_system.rename(
            temp_path, target
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(target.toString())


class TemporaryFolder(Folder):
    """A temporary folder owned by this application. Only these folders can be removed."""

    def remove(self) -> None:
        """Remove the folder now instead of at application exit."""
        self._file_system.delete(self._location, True)
        self._file_system.cancelDeleteOnExit(self._location)
