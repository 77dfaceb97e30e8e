"""Size-based broadcast and partitioning heuristics. They affect performance, never results."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, to_json
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from ordersynth.session import get_shuffle_partitions

BROADCAST_BYTES = 64 << 20

_FIELD_BYTES = 8

# Target range of compressed input per task: less is not worth the overhead, more is worth a split.
LEAST_TASK_BYTES = 16 << 10
MOST_TASK_BYTES = 8 << 20

# Input limit per sort task. Sorts exceed the session's shuffle partition count to respect it.
SORT_TASK_BYTES = 256 << 20

# Plan nodes that emit exactly one row per input row.
_ROW_FOR_ROW = ("Project", "Repartition")


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast. Always false if broadcasts are disabled.

    Spark's estimate is trusted when it is within the auto-broadcast threshold, or for a plain scan
    whose compressed columns already exceed the limit. Otherwise the size is measured, since
    estimates after a filter, aggregation or join are far too high.
    """
    threshold = _broadcast_threshold(df)
    estimate = _estimated_bytes(df)
    limit = max(threshold, BROADCAST_BYTES)
    if threshold <= 0 or (estimate > limit and _is_plain_scan(df)):
        return False
    return estimate <= threshold or _measured_bytes(df) <= limit


def is_costly_to_size(df: DataFrame) -> bool:
    """Return whether :func:`fits_broadcast` would have to compute a derived table to measure it."""
    return 0 < _broadcast_threshold(df) < _estimated_bytes(df) and not _is_plain_scan(
        df
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that has too few input splits to run costly per-row work on all cores.

    Large tables already have enough splits and are not shuffled.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_medium_sized = (
        LEAST_TASK_BYTES <= _estimated_bytes(df) // cores <= MOST_TASK_BYTES
    )
    return (
        df.repartition(cores)
        if is_medium_sized and len(df.inputFiles()) < cores
        else df
    )


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the task count for a scanned table: about one per core, or more if it is large."""
    spark = df.sparkSession
    size_bytes = _estimated_bytes(df)
    usable_cores = min(
        spark.sparkContext.defaultParallelism, size_bytes // LEAST_TASK_BYTES
    )
    return min(
        max(usable_cores, size_bytes // MOST_TASK_BYTES, 1),
        estimate_sort_partitions(df),
    )


def estimate_sort_partitions(df: DataFrame) -> int:
    """Return the session's shuffle partition count, or more if the source files are large."""
    leaves = _get_optimized_plan(df).collectLeaves()
    leaves = [leaves.apply(index) for index in range(leaves.size())]
    scanned_bytes = sum(
        _plan_bytes(leaf) for leaf in leaves if leaf.nodeName() != "LogicalRDD"
    )
    required_partitions = min(scanned_bytes, _estimated_bytes(df)) // SORT_TASK_BYTES
    return max(required_partitions, get_shuffle_partitions(df.sparkSession))


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _is_plain_scan(df: DataFrame) -> bool:
    """Return whether ``df`` is a full scan of a stored table, ignoring ``IS NOT NULL`` filters."""

    def is_not_null_filter(node: Any) -> bool:
        return (
            node.nodeName() == "Filter" and node.condition().nodeName() == "IsNotNull"
        )

    node = _get_optimized_plan(df)
    while node.nodeName() in _ROW_FOR_ROW or is_not_null_filter(node):
        node = node.child()
    return node.nodeName() == "LogicalRelation"


def _get_optimized_plan(df: DataFrame) -> Any:
    return df._jdf.queryExecution().optimizedPlan()


def _plan_bytes(node: Any) -> int:
    return int(str(node.stats().sizeInBytes()))


def _estimated_bytes(df: DataFrame) -> int:
    return _plan_bytes(_get_optimized_plan(df))


def _measured_bytes(df: DataFrame) -> int:
    fixed_bytes = lit(_FIELD_BYTES * (len(df.columns) + 1)).cast("long")
    return (
        df.agg(F.sum(sum(map(_variable_bytes, df.schema), fixed_bytes))).first()[0] or 0
    )


def _variable_bytes(field: StructField) -> Column | int:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return coalesce(octet_length(field.name), lit(0))
    if isinstance(field.dataType, AtomicType):
        return 0
    return coalesce(octet_length(to_json(field.name)), lit(0))
