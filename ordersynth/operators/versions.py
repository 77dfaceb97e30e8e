"""Deduplication and change detection for tables with multiple versions of a record."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    equal_null,
    explode,
    isnotnull,
    max_by,
    struct,
    when,
)

from ordersynth.functions.values import nulls_last
from ordersynth.operators.ids import with_ordered_id
from ordersynth.operators.joins import lookup
from ordersynth.sources.scratch import materialize


def get_latest_versions(
    df: DataFrame, key: str, version: str, **aggregates: Column
) -> DataFrame:
    """Return the full row with the highest ``version`` for each key.

    Columns named in ``aggregates`` are aggregated over all versions instead. Partial aggregation
    means each task emits one row per key, regardless of how many versions it reads.
    """
    aggregates[version] = F.max(version)
    value_columns = [
        name for name in df.columns if name != key and name not in aggregates
    ]
    latest = df.groupBy(key).agg(
        max_by(struct(*value_columns), version).alias("_row"),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return latest.select(
        *(f"_row.{name}" if name in value_columns else name for name in df.columns)
    )


def deduplicate_by_min(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Return the smallest tuple of ``order_by`` values for each key, with nulls ordered last."""
    smallest = df.groupBy(key).agg(F.min(nulls_last(*order_by)).alias("_row"))
    return smallest.select(key, *(f"_row.{name}" for name in order_by))


def get_changed_columns(df: DataFrame, key: str, version: str) -> DataFrame:
    """Return one row for each column that changed between consecutive versions of a record.

    Rows with the same key and version are assumed to be duplicates. The result has the key, the
    version, ``column_name`` and ``previous_<version>``. Versions are numbered globally and
    self-joined to the previous row, so a heavily skewed key does not end up in a single task.
    """
    has_multiple_versions = F.min(version) < F.max(version)
    updated_keys = (
        df.groupBy(key)
        .agg(has_multiple_versions.alias("_several"))
        .filter("_several")
        .select(key)
    )
    versions = lookup(df, materialize(updated_keys, "revised"), [key], "semi")
    numbered = with_ordered_id(versions.distinct(), "_position", [key, version])

    previous = numbered.select(
        (col("_position") + 1).alias("_position"),
        key,
        struct(*df.columns).alias("_before"),
    )
    changed_columns = [
        when(~equal_null(name, f"_before.{name}"), name)
        for name in df.columns
        if name not in (key, version)
    ]
    changes = numbered.join(previous, ["_position", key]).select(
        key,
        version,
        explode(array(*changed_columns)).alias("column_name"),
        col(f"_before.{version}").alias(f"previous_{version}"),
    )
    return changes.filter(isnotnull("column_name"))
