"""Value histories (SCD Type 2) and as-of joins of events to their validity periods.

A key may have any number of periods and events: no window is partitioned by key, and each join
matches an event to at most one page of its key's periods.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    equal_null,
    get,
    lit,
    sort_array,
    struct,
    try_element_at,
)

from ordersynth.operators.ids import number_within_groups, with_ordered_id
from ordersynth.operators.joins import lookup

PAGE_PERIODS = 32


def build_value_history(
    observations: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Collapse consecutive observations of the same value into validity periods.

    Expects one observation per non-null key and time. Returns the key, ``period_no`` (zero-based),
    ``valid_from`` (inclusive), ``valid_to`` (exclusive; null for the last period) and the value.
    """
    numbered = with_ordered_id(
        observations.select(key, time, value), "_position", [key, time]
    )
    lagged = numbered.select(key, value, (col("_position") + 1).alias("_position"))
    matches_previous = [equal_null(name, f"_before{name}") for name in lagged.columns]
    lagged = lagged.toDF(*(f"_before{name}" for name in lagged.columns))
    changes = numbered.join(lagged, matches_previous, "anti")
    starts = changes.select(key, col(time).alias("valid_from"), value)

    periods = number_within_groups(starts, "period_no", [key], ["valid_from"]).rows
    ends = periods.select(
        key,
        (col("period_no") - 1).alias("period_no"),
        col("valid_from").alias("valid_to"),
    )
    history = periods.join(ends, [key, "period_no"], "left")
    return history.select(key, "period_no", "valid_from", "valid_to", value)


def with_period(
    events: DataFrame, history: DataFrame, key: str, time: str
) -> DataFrame:
    """Add ``period``, the ``history`` row that is valid at each event's time.

    ``history`` is the materialized output of :func:`build_value_history`. Events that precede all
    periods of their key, or have a null time, get the first period. Null or unknown keys get null.
    Short histories need one lookup. For long histories, the page is first located through a
    multi-level sparse index, where each level holds every ``PAGE_PERIODS``-th period start of the
    level below.
    """
    period_no = col("period_no")
    max_period_no = history.agg(F.max(period_no)).first()[0] or 0
    stride = 1
    while stride * PAGE_PERIODS <= max_period_no:
        stride *= PAGE_PERIODS

    located = events.withColumn("_first", lit(0).cast("long"))
    while stride > 1:
        span = stride * PAGE_PERIODS
        index_entries = history.filter(
            (period_no % stride == 0) & (period_no % span != 0)
        )
        index = _paginate_periods(
            index_entries.select(key, "period_no", "valid_from"), key, span
        )
        offset = coalesce(_latest_as_of(time)["period_no"], "_first")
        located = (
            lookup(located, index, [key, "_first"])
            .withColumn("_first", offset)
            .drop("_page")
        )
        stride //= PAGE_PERIODS

    paged = lookup(
        located, _paginate_periods(history, key, PAGE_PERIODS), [key, "_first"]
    )
    period = coalesce(_latest_as_of(time), get("_page", 0))
    return paged.withColumn("period", period).drop("_first", "_page")


def _paginate_periods(periods: DataFrame, key: str, span: int) -> DataFrame:
    """Build a sorted ``_page`` per key for every ``span`` period numbers, starting at ``_first``."""
    entry = struct("period_no", *periods.drop(key, "period_no").columns)
    offset = (col("period_no") - col("period_no") % span).alias("_first")
    return periods.groupBy(key, offset).agg(
        sort_array(collect_list(entry)).alias("_page")
    )


def _latest_as_of(time: str) -> Column:
    started_periods = F.filter("_page", lambda entry: entry["valid_from"] <= col(time))
    return try_element_at(started_periods, lit(-1))
