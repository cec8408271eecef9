"""File and folder operations using the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileStatus(NamedTuple):
    """The fully qualified path, size and modification time (epoch milliseconds) of a file or folder."""

    path: str
    size_bytes: int
    modified: int

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)


def generate_unique_name() -> str:
    """Generate a folder name that is unique across runs and sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def glob(self, pattern: str) -> list[FileStatus]:
        matches = self._hadoop.globStatus(self._path(pattern)) or []
        return [
            FileStatus(
                match.getPath().toString(), match.getLen(), match.getModificationTime()
            )
            for match in matches
        ]

    def count_matches(self, pattern: str) -> int:
        return len(self._hadoop.globStatus(self._path(pattern)) or [])

    def matches_any(self, pattern: str) -> bool:
        return self.count_matches(pattern) > 0

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file, stripping any byte order mark."""
        if not self.exists(path):
            raise FileNotFoundError(f"{path} does not exist")
        with closing(self._hadoop.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def write_bytes(self, path: str, content: bytes) -> str:
        """Write a small file and return its fully qualified path. Fails if the file already exists."""
        with closing(self._hadoop.create(self._path(path), False)) as stream:
            stream.write(content)
        return self.qualified(path)

    def qualified(self, path: str) -> str:
        return self._hadoop.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. Fails if `target` already exists."""
        destination = self._path(target)
        if self._hadoop.exists(destination):
            raise FileExistsError(f"{target} already exists")
        self._hadoop.mkdirs(self._hadoop.makeQualified(destination).getParent())
        if not self._hadoop.rename(self._path(source), destination):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def staging_folder(self, parent: str) -> Iterator[str]:
        """Yield a staging folder under `parent`, hidden from Spark readers and deleted recursively on exit."""
        folder = f"{parent}/_staging/{generate_unique_name()}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._hadoop.delete(self._path(folder), True)

    def scratch_folder(self, parent: str) -> tuple[str, Callable[[], object]]:
        """Return a new folder under `parent`, deleted on application exit, and a callback to delete it earlier."""
        folder = f"{parent}/scratch-{generate_unique_name()}"
        self.make_folder(folder)
        self._hadoop.deleteOnExit(self._path(folder))
        return folder, lambda: self._hadoop.delete(self._path(folder), True)
