"""Dense row numbers and running totals, without a window over a whole table or group.

Rows are range-partitioned, then sorted and numbered within each partition. Only the partition
sizes are collected to the driver, to compute each partition's offset.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import ColumnOrName, fingerprint
from ordersynth.operators.joins import Dimension
from ordersynth.operators.sizing import estimate_sort_partitions, estimate_task_count
from ordersynth.session import get_shuffle_partitions
from ordersynth.sources.scratch import checkpoint, materialize

LARGEST_ID = 2**63 - 1
KEY_HASH_BITS = 63

# monotonically_increasing_id numbers each partition's rows starting at partition ID * 2**33.
_ROW_BITS = 33

_STRETCH_BITS = 12
_SLICES_PER_RANGE = 16
_MIN_RANGE_ROWS = 10_000
MAX_RANGE_ROWS = 20_000_000

# Part file numbers have five digits, so more partitions than this would not sort by file name.
_MAX_RANGES = 100_000


@dataclass(frozen=True)
class NumberedRows:
    """Numbered rows with their row count and total weight."""

    rows: DataFrame
    count: int
    total: int


@dataclass(frozen=True)
class NumberedGroups:
    """Rows numbered within groups, plus a summary with one row per group.

    Both DataFrames include ``group_rows`` (row count), ``group_total`` (total weight) and
    ``group_start`` (cumulative weight of all preceding groups).
    """

    rows: DataFrame
    groups: DataFrame


class HashedKey:
    """A 64-bit surrogate key ``name`` for each distinct value of ``column``, including null.

    The key is a hash, so it is stable across runs and can be computed on a large table without a
    shuffle. The few ``members`` with hash collisions get sequential negative keys instead.
    """

    def __init__(self, members: DataFrame, column: str, name: str) -> None:
        self._name = name
        self._hash = shiftrightunsigned(fingerprint(column), 64 - KEY_HASH_BITS)
        hash_count = F.count("*").over(Window.partitionBy(self._hash)).alias("_rivals")
        collisions = (
            members.select(column, hash_count).filter("_rivals > 1").select(column)
        )
        self._exceptions = None
        if not collisions.isEmpty():
            numbered = with_ordered_id(collisions, "_number", [column])
            self._exceptions = Dimension(numbered, [column], null_safe=True)

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the key to ``df``. Every value of the source column must exist in ``members``."""
        if self._exceptions is None:
            return df.withColumn(self._name, self._hash)
        key = coalesce(-1 - col("_number"), self._hash)
        return self._exceptions.lookup(df).withColumn(self._name, key).drop("_number")


def sort_evenly(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort globally. Unlike ``orderBy``, this spreads a skewed sort key across partitions.

    The partition count is fixed because duplicates compress so well that Spark would otherwise
    coalesce their partitions again.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    partitioned = tagged.repartitionByRange(
        min(estimate_task_count(df), _MAX_RANGES), *order_by, "_origin"
    )
    return partitioned.drop("_origin").sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame,
    name: str,
    order_by: Sequence[ColumnOrName],
    weight: str | None = None,
) -> NumberedRows:
    """Add ``name``: a zero-based row number, or the total integer ``weight`` of preceding rows.

    ``order_by`` should be a unique key; its leading columns may be skewed. Spark resamples range
    boundaries on every evaluation, so the partitions are materialized before they are counted.
    This also keeps the numbering stable after executor loss.
    """
    num_tasks = min(estimate_sort_partitions(df), _MAX_RANGES)
    # Without an explicit partition count, Spark may coalesce small partitions.
    partition_args = (
        [num_tasks] if num_tasks > get_shuffle_partitions(df.sparkSession) else []
    )
    partitioned = df.repartitionByRange(*partition_args, *order_by)
    if weight is None:
        partitioned = _number_within_ranges(
            partitioned.sortWithinPartitions(*order_by), name
        )
    else:
        window = Window.partitionBy("_range").orderBy(*order_by)
        window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        partitioned = partitioned.withColumn("_range", spark_partition_id())
        partitioned = partitioned.withColumn(
            name, F.sum(weight).over(window) - col(weight)
        )
    return _apply_range_offsets(materialize(partitioned, "numbered"), name, weight)


def sort_with_id(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Like :func:`with_ordered_id`, but keep rows sorted so writing them needs no further sort."""
    return _apply_range_offsets(
        checkpoint(_number_within_ranges(sort_evenly(df, order_by), name)), name
    ).rows


def number_by_quantile(
    df: DataFrame,
    name: str,
    order_by: Sequence[str],
    place: Column,
    proxy_df: DataFrame | None = None,
) -> NumberedRows:
    """Number rows of known distribution in one shuffle, without sampling or materializing.

    ``order_by`` must be a unique key. ``place`` is the row's approximate quantile: in [0, 1),
    non-decreasing in sort order and roughly uniform. The result is sorted, in partitions of similar
    size. ``proxy_df`` is an optional cheaper table to count, with identical ``place`` values.

    Partition contents and order depend only on the data, so task retries produce the same numbers.
    """
    num_partitions = 0
    required = min(get_shuffle_partitions(df.sparkSession), _MAX_RANGES)
    while num_partitions < required:
        # Recount with finer buckets if the session has too few shuffle partitions.
        num_partitions = required
        num_buckets = _SLICES_PER_RANGE * required
        bucket_id = (place * num_buckets).cast("int")
        sizes = dict(
            (df if proxy_df is None else proxy_df).groupBy(bucket_id).count().collect()
        )
        required = min(sum(sizes.values()) // MAX_RANGE_ROWS, _MAX_RANGES)
    bucket_offsets, count = _starts(sizes, num_buckets)
    if count != sum(sizes.values()):
        raise ValueError("every row needs a place from 0 up to, but excluding, 1")

    # Adjacent buckets share a partition if they start in the same block of target_size rows.
    target_size = max(count // num_partitions + 1, _MIN_RANGE_ROWS)
    offsets = [
        min(group)
        for _, group in groupby(bucket_offsets, key=lambda start: start // target_size)
    ]
    bucket_to_partition = [bisect_right(offsets, start) - 1 for start in bucket_offsets]
    partition_id = constant_array(bucket_to_partition, "int")[bucket_id]

    sorted_df = df.repartitionById(len(offsets), partition_id).sortWithinPartitions(
        *order_by
    )
    position = constant_array(offsets, "bigint")[partition_id] + _row_in_partition()
    return NumberedRows(sorted_df.withColumn(name, position), count, count)


def number_within_groups(
    df: DataFrame,
    name: str,
    group_by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight: str | None = None,
) -> NumberedGroups:
    """Like :func:`number_rows`, but restart at 0 per group. A group may span many partitions."""
    rows = number_rows(df, name, [*group_by, *order_by], weight).rows
    groups = rows.groupBy(*group_by).agg(
        F.min(name).alias("group_start"),
        F.count("*").alias("group_rows"),
        F.sum(weight or lit(1)).alias("group_total"),
    )
    joined = Dimension(groups, group_by, null_safe=True).lookup(rows)
    return NumberedGroups(
        joined.withColumn(name, col(name) - col("group_start")), groups
    )


def number_by_content(df: DataFrame, name: str) -> NumberedRows:
    """Number rows in an order determined only by their content. No unique key is required.

    Duplicate rows are interchangeable, so their relative order does not affect the result.
    """
    hashed = df.withColumn("_hash", fingerprint(*df.columns))
    sorted_df = sort_evenly(hashed, ["_hash", *df.columns]).drop("_hash")
    return _apply_range_offsets(
        materialize(_number_within_ranges(sorted_df, name), "numbered"), name
    )


def with_ordered_id(
    df: DataFrame, name: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add consecutive zero-based IDs in global sort order."""
    return number_rows(df, name, order_by).rows


def with_surrogate_id(df: DataFrame, name: str) -> DataFrame:
    """Add a deterministic, collision-free ID to every row, including duplicates."""
    return number_by_content(df, name).rows


def find_unused_id_ranges(df: DataFrame, column: str) -> list[range]:
    """Return unused 64-bit ID ranges in descending order, starting above the column's maximum.

    Only the min and max of a fixed number of equal-width buckets are collected, so gaps within a
    bucket are not detected.
    """
    buckets = df.groupBy(shiftright(column, 64 - _STRETCH_BITS).alias("_stretch"))
    used = buckets.agg(F.min(column), F.max(column)).dropna().collect()
    unused, upper_bound = [], LARGEST_ID + 1
    for _, min_id, max_id in sorted(used, reverse=True):
        unused.append(range(max_id + 1, upper_bound))
        upper_bound = min_id
    return [*unused, range(0, upper_bound)]


def _row_in_partition() -> Column:
    """Return the zero-based row index within each partition.

    Subtracts the partition's first ID rather than using modulo, which could wrap around.
    """
    first_id = shiftleft(spark_partition_id().cast("long"), _ROW_BITS)
    return monotonically_increasing_id() - first_id


def _number_within_ranges(sorted_df: DataFrame, name: str) -> DataFrame:
    return sorted_df.withColumns(
        {name: _row_in_partition(), "_range": spark_partition_id()}
    )


def _apply_range_offsets(
    materialized_df: DataFrame, name: str, weight: str | None = None
) -> NumberedRows:
    """Convert per-partition numbers to global ones by adding the offset of each ``_range``."""
    sizes = (
        materialized_df.groupBy("_range")
        .agg(F.count("*"), F.sum(weight or lit(1)))
        .collect()
    )
    weights = {partition_id: total for partition_id, _, total in sizes}
    offsets, total = _starts(weights, max(weights, default=0) + 1)
    position = constant_array(offsets, "bigint")[col("_range")] + col(name)
    count = sum(num_rows for _, num_rows, _ in sizes)
    return NumberedRows(
        materialized_df.withColumn(name, position).drop("_range"), count, total
    )


def _starts(sizes: Mapping[int, int], parts: int) -> tuple[list[int], int]:
    """Return each part's start offset (the exclusive prefix sum of ``sizes``) and the total."""
    *offsets, total = accumulate(
        (sizes.get(part, 0) for part in range(parts)), initial=0
    )
    return offsets, total
