"""Directory listings and small marker files on any file system that Spark can access."""

import json
import re
import uuid
from collections.abc import Iterator
from functools import cached_property
from os import PathLike
from typing import NamedTuple

from pyspark.sql import SparkSession


class DirectoryEntry(NamedTuple):
    """A file or subdirectory in a directory listing."""

    name: str
    is_folder: bool
    size_bytes: int
    modified_ms: int


class Location:
    """A path resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str | PathLike, file_system=None):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._file_system = file_system or self._hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self._file_system)

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The last segment of the path."""
        return self.path.rpartition("/")[2]

    @property
    def escaped(self) -> str:
        """The path with glob characters escaped, since Spark readers treat every path as a glob."""
        return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", self.path)

    @cached_property
    def qualified(self) -> str:
        """The fully qualified path, including its scheme, as it appears in file listings."""
        return self._file_system.makeQualified(self._hadoop_path).toString().rstrip("/")

    def fresh_child(self, label: str) -> "OwnLocation":
        """Return a unique child path prefixed with ``label``."""
        return OwnLocation(self, label)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def size_bytes(self) -> int:
        """Return the total size of all files at or under this path."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def entries(self) -> Iterator[DirectoryEntry]:
        """Yield the entries of this directory, or nothing if it does not exist."""
        if self.exists():
            for status in self._file_system.listStatus(self._hadoop_path):
                yield DirectoryEntry(
                    status.getPath().getName(),
                    status.isDirectory(),
                    status.getLen(),
                    status.getModificationTime(),
                )

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield matching relative paths in sorted order, listing directories lazily."""
        first_segment, _, subpattern = pattern.partition("/")
        path = self._java("org.apache.hadoop.fs.Path")(
            f"{self.escaped}/{first_segment}"
        )
        matches = self._file_system.globStatus(path) or ()
        for name in sorted(status.getPath().getName() for status in matches):
            if subpattern:
                yield from (
                    f"{name}/{subpath}" for subpath in (self / name).glob(subpattern)
                )
            else:
                yield name

    def read_json(self) -> dict:
        """Read a small JSON file. Return ``{}`` if missing; raise ValueError if truncated."""
        if not self.exists():
            return {}
        stream = self._file_system.open(self._hadoop_path)
        try:
            content = self._java("org.apache.hadoop.io.IOUtils").readFullyToByteArray(
                stream
            )
        finally:
            stream.close()
        return json.loads(content)

    def write_json(self, content: dict) -> None:
        """Write a small JSON file."""
        self.write_bytes(json.dumps(content).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file."""
        stream = self._file_system.create(self._hadoop_path, True)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_json(self, name: str, content: dict) -> None:
        """Atomically create a JSON file in this directory, failing if it already exists."""
        temp_file = self.fresh_child("_draft")
        target = self / name
        temp_file.write_json(content)
        if target.exists() or not self._file_system.rename(
            temp_file._hadoop_path, target._hadoop_path
        ):
            temp_file.remove()
            raise FileExistsError(f"{target} was written by another run")

    @cached_property
    def _hadoop_path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.path)

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)


class OwnLocation(Location):
    """A unique path generated and owned by this run. A run may only delete paths it owns."""

    def __init__(self, parent: Location, label: str):
        super().__init__(
            parent.spark, f"{parent}/{label}-{uuid.uuid4().hex}", parent._file_system
        )

    def remove(self) -> None:
        """Recursively delete this path."""
        self._file_system.delete(self._hadoop_path, True)
