"""Versioned snapshots that let a rerun replace a set of tables atomically.

Each run writes to the next ``edition-NNNNNN`` directory and adds a completion marker last. Readers
use the latest complete snapshot, so they never see partial output or a mix of two runs. Tables are
never deleted or moved, so reads of the previous snapshot can finish. Only one writer is supported.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ordersynth.session import run_concurrently
from ordersynth.sources.files import StoragePath
from ordersynth.sources.parquet import store

_SNAPSHOT_NAME_PATTERN = re.compile(r"edition-(\d{6,})")
_COMPLETE = "_COMPLETE"


class SnapshotStore:
    """Versioned table snapshots stored under one directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = StoragePath(spark, path)

    def publish(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Publish a new snapshot that supersedes all earlier ones, and return its stored tables."""
        snapshot_dir = self._edition(max(self._numbers(), default=0) + 1)
        steps = (
            partial(store, df, str(snapshot_dir / name)) for name, df in tables.items()
        )
        stored_tables = run_concurrently(self._spark, *steps)
        snapshot_dir.publish_text(_COMPLETE, "")
        return dict(zip(tables, stored_tables, strict=True))

    def read(self, *names: str) -> list[DataFrame]:
        """Read the named tables from the latest complete snapshot."""
        snapshot_dir = self._edition(self._current())
        return [self._spark.read.parquet(str(snapshot_dir / name)) for name in names]

    def superseded(self) -> list[str]:
        """List older snapshot directories, complete or partial, for a retention job to delete."""
        current = self._current()
        return [
            str(self._edition(version))
            for version in self._numbers()
            if version < current
        ]

    def _current(self) -> int:
        for version in reversed(self._numbers()):
            if (self._edition(version) / _COMPLETE).exists():
                return version
        raise FileNotFoundError(f"{self._folder} holds no complete edition")

    def _numbers(self) -> list[int]:
        matches = map(_SNAPSHOT_NAME_PATTERN.fullmatch, self._folder.names())
        return sorted(int(match[1]) for match in matches if match)

    def _edition(self, version: int) -> StoragePath:
        return self._folder / f"edition-{version:06d}"
