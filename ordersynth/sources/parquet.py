"""Parquet writers that fail on, overwrite, skip or verify existing output."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from ordersynth.functions.values import checksum
from ordersynth.sources.files import StoragePath


def store(df: DataFrame, path: str) -> DataFrame:
    """Write a new table and return a DataFrame that reads it. Fails if the path exists."""
    df.write.parquet(path)
    return _stored(df, path)


def store_or_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`store`, but overwrite previous or partial output. Fails on unrelated files."""
    StoragePath(df.sparkSession, path).require_replaceable()
    df.write.parquet(path, mode="overwrite")
    return _stored(df, path)


def store_if_absent(
    df: DataFrame, parent_dir: StoragePath, name: str, rows_per_file: int = 0
) -> DataFrame:
    """Like :func:`store`, but write to ``parent_dir / name`` only if it does not exist.

    The table is written to a hidden staging path and then renamed, so readers never see partial
    output. Like Spark's streaming checkpoints, this relies on atomic renames.
    """
    if not (parent_dir / name).exists():
        staging_path = parent_dir / f"_draft-{uuid.uuid4().hex}"
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(str(staging_path))
        staging_path.rename(parent_dir / name)
    return _stored(df, str(parent_dir / name))


def store_or_verify(df: DataFrame, path: str) -> DataFrame:
    """Like :func:`store_if_absent`, but verify by checksum that an existing table matches ``df``.

    This lets an interrupted job be rerun without deleting a table or silently reusing a stale one.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    parent_dir = StoragePath(df.sparkSession, parent if "/" in path else ".")
    already_exists = (parent_dir / name).exists()
    stored_df = store_if_absent(df, parent_dir, name)
    checksum_expr = checksum(*df.columns)
    if (
        already_exists
        and stored_df.agg(checksum_expr).first() != df.agg(checksum_expr).first()
    ):
        raise FileExistsError(
            f"{path} holds the result of other inputs; name a new folder"
        )
    return stored_df


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)
