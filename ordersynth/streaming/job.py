"""Source and checkpoint handling shared by all streaming jobs.

No job sets a watermark. Deliveries can be weeks late and none may be dropped, so all state is
persisted in tables.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersynth.sources.files import StoragePath
from ordersynth.sources.parquet import store_if_absent

_INBOX = "inbox"
_MIN_ROWS_PER_FILE = 25_000
_MAX_FILES_PER_BATCH = 10_000


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output in ``folder``.

    A job restarted on the same folder resumes from its checkpoint, and every input row takes
    effect exactly once.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = StoragePath(spark, folder)

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Process available data and stop, or keep running at an interval such as ``"1 minute"``."""
        trigger = {"availableNow": True} if every is None else {"processingTime": every}
        writer = self._writer(stream).trigger(**trigger)
        return writer.start(checkpointLocation=str(self.folder / "checkpoint"))

    def catch_up(self, stream: DataFrame) -> DataFrame:
        """Process all available data and return the stored result."""
        self.start(stream).awaitTermination()
        return self.result()

    def backfill(self, path: str, schema: str, num_batches: int = 3) -> DataFrame:
        """Stream a Parquet table through the job in several micro-batches and return the result.

        Every run streams from the source table, so it picks up files added since the previous run.
        A batch consists of whole files, so if the first run finds too few, it stages their rows as
        smaller files and streams those instead. Files added later are read directly.
        """
        source_df = self.spark.read.schema(schema).parquet(path)
        staged_df, replaced_paths = self._smaller_copies(source_df, num_batches)

        def read_stream(location: str, df: DataFrame) -> DataFrame:
            files_per_batch = _files_per_batch(len(df.inputFiles()), num_batches)
            return read_parquet_stream(self.spark, location, schema, files_per_batch)

        # Use a glob pattern so that the path can be either a single file or a directory.
        parent, slash, name = path.rstrip("/").rpartition("/")
        source_stream = read_stream(f"{parent}{slash}{{{name}}}", source_df)
        source_stream = source_stream.filter(
            ~col("_metadata.file_path").isin(replaced_paths)
        )
        return self.catch_up(
            source_stream.union(read_stream(str(self.folder / _INBOX), staged_df))
        )

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output that the job has written so far."""

    @abstractmethod
    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def _smaller_copies(
        self, source_df: DataFrame, num_batches: int
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows staged by the first run, if any, and their source file paths."""
        metadata_columns = ["_metadata.file_path", "_metadata.file_size"]
        df = source_df.select("*", *metadata_columns)
        if (self.folder / _INBOX).exists() or len(
            source_df.inputFiles()
        ) >= num_batches:
            df = df.limit(0)
        staged_df = store_if_absent(
            df, self.folder, _INBOX, _rows_per_file(df, num_batches)
        )
        file_sizes = dict(
            staged_df.select("file_path", "file_size").distinct().collect()
        )
        for file, size in file_sizes.items():
            source_path = StoragePath(self.spark, unquote(file))
            if source_path.exists() and source_path.size() != size:
                raise ValueError(
                    f"{file} was rewritten; a streamed table may only gain new files"
                )
        return staged_df, list(file_sizes)


def read_parquet_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int
) -> DataFrame:
    """Read existing and newly arriving Parquet files in a directory as a stream."""
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)


def _rows_per_file(df: DataFrame, num_batches: int) -> int:
    """Size files so that each batch has one per core, unless that would create tiny files."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    cores = df.sparkSession.sparkContext.defaultParallelism
    return min(rows_per_batch, max(rows_per_batch // cores, _MIN_ROWS_PER_FILE))


def _files_per_batch(num_files: int, num_batches: int) -> int:
    """Return a batch size that splits the files evenly without leaving the last batch empty."""
    batch_size = min(
        math.ceil(num_files / num_batches), (num_files - 1) // max(num_batches - 1, 1)
    )
    return min(max(batch_size, 1), _MAX_FILES_PER_BATCH)
