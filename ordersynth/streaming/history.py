"""Deduplicate micro-batches against earlier batches without scanning the full history."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sha2, shiftright, substring, unhex

from ordersynth.functions.values import any_of
from ordersynth.sources.merged_table import MergedTable

_ID_RANGE_BITS = 5
_DEDUP_KEY = ["order_id", "_version"]


class DeduplicatingSink:
    """A batch sink that forwards each order version to ``sink`` once, however late duplicates arrive.

    ``version`` is a string column that identifies an order's version; only its hash is stored.
    ``sink`` must be idempotent, skipping any batch id that it has already processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        version: Column,
        sink: Callable[[DataFrame, int], object],
    ) -> None:
        self._version = unhex(substring(sha2(version, 256), 1, 32))
        self._sink = sink
        self._seen = MergedTable(
            spark, path, "order_id long, _version binary", _sort_by_order_id
        )

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._seen.has_batch(batch_id):
            return
        # Unlike the streaming version, batch dropDuplicates collapses duplicates before the shuffle.
        deduped_df = batch_df.withColumn("_version", self._version).dropDuplicates(
            _DEDUP_KEY
        )
        id_filter = build_id_range_filter(batch_df)
        new_df = deduped_df.join(
            self._seen.read(lambda df: df.filter(id_filter)), _DEDUP_KEY, "anti"
        ).persist()
        try:
            # Write to the sink first: after a crash between the writes, a retry finds the same new rows.
            self._sink(new_df.select(*batch_df.columns), batch_id)
            self._seen.apply(new_df.select(*_DEDUP_KEY), batch_id)
        finally:
            new_df.unpersist()


def build_id_range_filter(batch_df: DataFrame) -> Column:
    """Build a pushdown predicate from a few ``order_id`` ranges that cover the batch.

    Ids increase over time, so most history is skipped, and an old outlier id adds only a tiny range.
    """
    min_id, max_id = batch_df.agg(F.min("order_id"), F.max("order_id")).first()
    if min_id is None:
        return lit(False)
    bucket = shiftright(
        "order_id", max((max_id - min_id).bit_length() - _ID_RANGE_BITS, 0)
    )
    ranges = (
        batch_df.groupBy(bucket).agg(F.min("order_id"), F.max("order_id")).collect()
    )
    return any_of(
        col("order_id").between(lower, upper) for _, lower, upper in sorted(ranges)
    )


def _sort_by_order_id(keys: DataFrame) -> DataFrame:
    return keys.sortWithinPartitions("order_id")
