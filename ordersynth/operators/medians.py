"""Exact medians for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, median

from ordersynth.operators.ids import number_within_groups
from ordersynth.operators.joins import Dimension
from ordersynth.sources.scratch import materialize

# Spark's median buffers all of a group's values in a single task's memory.
MAX_IN_MEMORY_GROUP = 100_000


def group_medians(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    """Return the exact median (as ``name``) and ``value_count`` per group with non-null values.

    For an even count, the median is the mean of the two middle values. Groups of up to
    ``MAX_IN_MEMORY_GROUP`` values use Spark's built-in aggregate; larger groups use distributed
    ranking. ``df`` is scanned more than once.
    """
    values = df.select(*keys, value).filter(isnotnull(value))
    aggregates = median(value).alias(name), count("*").alias("value_count")
    group_sizes = values.groupBy(*keys).count()
    large_keys = group_sizes.filter(col("count") > MAX_IN_MEMORY_GROUP).select(*keys)
    large_keys = materialize(large_keys, "large-groups")
    if large_keys.isEmpty():
        return values.groupBy(*keys).agg(*aggregates)
    large_groups = Dimension(large_keys, keys, null_safe=True)
    small_medians = large_groups.lookup(values, "anti").groupBy(*keys).agg(*aggregates)
    return small_medians.unionByName(
        _medians_by_rank(large_groups.lookup(values, "semi"), keys, value, name)
    )


def _medians_by_rank(
    df: DataFrame, keys: Sequence[str], value: str, name: str
) -> DataFrame:
    value_counts = df.groupBy(*keys, value).agg(count("*").alias("_count"))
    ranked = number_within_groups(value_counts, "_below", keys, [value], "_count").rows

    def covers_rank(rank: str) -> Column:
        return expr(rank).between(col("_below"), col("_below") + col("_count") - 1)

    middle = ranked.filter(
        covers_rank("(group_total - 1) div 2") | covers_rank("group_total div 2")
    )
    return middle.groupBy(*keys).agg(
        (F.min(value) / 2 + F.max(value) / 2).alias(name),
        F.max("group_total").alias("value_count"),
    )
