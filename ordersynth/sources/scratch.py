"""Intermediate tables stored in the shared checkpoint directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ordersynth.sources.files import StoragePath
from ordersynth.sources.parquet import store

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Serializes checkpoints that temporarily set a checkpoint directory on a SparkContext without one.
_CHECKPOINT_LOCK = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's configured checkpoint directory.

    Falls back to the system temporary directory only in local mode.
    """
    context = spark.sparkContext
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or context.getCheckpointDir()
    ):
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_path(spark: SparkSession, label: str) -> str:
    """Return an unused path in a new directory that is deleted when the application exits."""
    scratch_dir = (
        StoragePath(spark, get_checkpoint_dir(spark)) / f"ordersynth-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary_folder()
    return str(scratch_dir / label)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write a DataFrame to scratch storage to compute it once and truncate its lineage.

    Unlike a checkpoint, a Parquet table supports column pruning and has size statistics.
    """
    return store(df, create_scratch_path(df.sparkSession, label))


class ScratchTable:
    """A materialized table whose storage an iterative job can free before the application exits."""

    def __init__(self, df: DataFrame, label: str) -> None:
        self._folder = StoragePath(
            df.sparkSession, create_scratch_path(df.sparkSession, label)
        )
        self._version = 0
        self.rows = store(df, str(self._folder / "0"))

    def replace(self, df: DataFrame) -> None:
        """Write ``df`` as a new version, then delete the previous one, which ``df`` may read."""
        previous_path = self._folder / str(self._version)
        self._version += 1
        self.rows = store(df, str(self._folder / str(self._version)))
        previous_path.remove()

    def drop(self) -> None:
        """Delete the table. DataFrames lazily derived from it must not be used afterwards."""
        self._folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage while preserving partitioning and order, unlike :func:`materialize`."""
    context = df.sparkSession.sparkContext
    with _CHECKPOINT_LOCK:
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(
                create_scratch_path(df.sparkSession, "checkpoints")
            )
            try:
                return df.checkpoint()
            finally:
                context.setCheckpointDir(None)
    return df.checkpoint()
