"""File operations for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class StoragePath:
    """A local, HDFS or object-store path, resolved with the session's Hadoop configuration."""

    spark: SparkSession
    location: str

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.location

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List sorted entry names, skipping those Spark hides. Empty if the path does not exist."""
        if not self.exists():
            return []
        entries = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def has_match(self) -> bool:
        """Return whether the path matches anything as a glob pattern."""
        return bool(self._system.globStatus(self._path))

    def size(self) -> int:
        """Return the total size in bytes of the files under this path."""
        return self._system.getContentSummary(self._path).getLength()

    def contains(self, other: StoragePath) -> bool:
        """Return whether ``other`` is this path or a descendant of it."""
        return other._qualified.startswith(self._qualified)

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file in this directory."""
        staging_path = self / f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(staging_path._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        staging_path.rename(self / name)

    def rename(self, target: StoragePath) -> None:
        """Move the file or directory to ``target``, which must not exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self} to {target}")

    def remove(self) -> None:
        """Recursively delete this path. Intended for directories created by the current run."""
        self._system.delete(self._path, True)

    def require_replaceable(self) -> None:
        """Raise if the path contains anything other than Spark part files and hidden files."""
        if not all(name.startswith("part-") for name in self.names()):
            raise FileExistsError(
                f"{self} holds more than an earlier output; not replacing it"
            )

    def create_temporary_folder(self) -> None:
        """Create a new directory at this path that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _system(self) -> Any:
        return self._path.getFileSystem(
            self.spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def _qualified(self) -> str:
        return self._system.makeQualified(self._path).toString().rstrip("/") + "/"


def check_no_input_overwrite(
    spark: SparkSession, output: str, inputs: Iterable[str]
) -> None:
    """Raise if any input path is at or under the output directory."""
    output_dir = StoragePath(spark, output)
    for path in inputs:
        if output_dir.contains(StoragePath(spark, path)):
            raise ValueError(f"writing to {output} would replace the input {path}")
