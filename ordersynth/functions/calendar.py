"""Date and time arithmetic on TIMESTAMP_NTZ, independent of any time zone."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    element_at,
    expr,
    extract,
    lit,
    make_dt_interval,
    trunc,
    weekday,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND


def timestamp_ntz_literal(value: date) -> Column:
    """Convert a date (at midnight) or a naive datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def day_of(ts: ColumnOrName) -> Column:
    """Cast a timestamp to a date."""
    return as_column(ts).cast("date")


def start_of(unit: str, ts: ColumnOrName) -> Column:
    """Return the first date of the timestamp's ``week``, ``month``, ``quarter`` or ``year``."""
    return trunc(day_of(ts), unit)


def add_days(ts: ColumnOrName, days: Column) -> Column:
    """Add calendar days to a timestamp, preserving the time of day."""
    return as_column(ts) + make_dt_interval(days)


def add_micros(ts: Column, micros: Column) -> Column:
    """Add microseconds to a timestamp or to a date (at midnight)."""
    return ts.cast("timestamp_ntz") + expr("INTERVAL 1 MICROSECOND") * micros


def days_since(ts: ColumnOrName, start: date) -> Column:
    """Return the fractional days from ``start`` to ``ts``, at one-second precision."""
    return (as_column(ts) - timestamp_ntz_literal(start)).cast("long") / (24 * 3600)


def micros_of_second(ts: ColumnOrName) -> Column:
    """Extract the fractional second of a timestamp, in microseconds."""
    return (extract(lit("SECOND"), ts) * MICROS_PER_SECOND).cast(
        "long"
    ) % MICROS_PER_SECOND


def is_weekend(ts: ColumnOrName) -> Column:
    """Return true if the timestamp falls on a Saturday or Sunday."""
    return weekday(ts) >= 5


def day_type(ts: ColumnOrName) -> Column:
    """Classify a timestamp as ``weekday`` or ``weekend``."""
    return when(is_weekend(ts), "weekend").otherwise("weekday")


def month_factor(ts: ColumnOrName, factors: Mapping[int, float]) -> Column:
    """Look up the factor for the timestamp's month. Default to 1 for unlisted months and nulls."""
    monthly_factors = constant_array(
        (factors.get(month, 1.0) for month in range(1, 13)), "double"
    )
    return coalesce(element_at(monthly_factors, F.month(ts)), lit(1.0))
