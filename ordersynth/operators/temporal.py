"""Temporal patterns: recurring events, seasonality and peak hours."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from ordersynth.functions import calendar
from ordersynth.functions.draws import RandomDraws


def expand_recurring_events(
    df: DataFrame,
    time_column: str,
    interval_days: int,
    repeats: int,
    until: date,
    name: str = "occurrence",
) -> DataFrame:
    """Explode each event into the original (occurrence 0) and its repeats, through ``until``."""
    occurrences = df.withColumn(name, explode(sequence(lit(0), lit(repeats), lit(1))))
    shifted = occurrences.withColumn(
        time_column, calendar.add_days(time_column, col(name) * interval_days)
    )
    return shifted.filter(col(time_column) <= calendar.timestamp_ntz_literal(until))


def seasonal_adjust(
    df: DataFrame, column: str, time_column: str, factors: Mapping[int, float]
) -> DataFrame:
    """Multiply ``column`` by the factor for the month of ``time_column``, without rounding."""
    return df.withColumn(
        column, col(column) * calendar.month_factor(time_column, factors)
    )


def resample_time_of_day(
    df: DataFrame,
    time_column: str,
    weekday_weights: Sequence[float],
    weekend_weights: Sequence[float],
    draws: RandomDraws,
) -> DataFrame:
    """Resample the time of day, preserving the date and fractional seconds.

    The hour follows the weekday or weekend weights; minute and second are uniform.
    """
    hour = sample_weighted_hour(
        col(time_column), weekday_weights, weekend_weights, draws
    )
    seconds = hour * 3600 + draws.below("clock.second", 3600)
    micros = seconds * calendar.MICROS_PER_SECOND + calendar.micros_of_second(
        time_column
    )
    return df.withColumn(
        time_column, calendar.add_micros(calendar.day_of(time_column), micros)
    )


def sample_weighted_hour(
    day: Column,
    weekday_weights: Sequence[float],
    weekend_weights: Sequence[float],
    draws: RandomDraws,
) -> Column:
    """Sample an hour using the 24 weekday or weekend weights, depending on ``day``."""
    weekday_hour = draws.choice("clock.hour", dict(enumerate(weekday_weights)))
    weekend_hour = draws.choice("clock.hour", dict(enumerate(weekend_weights)))
    return when(calendar.is_weekend(day), weekend_hour).otherwise(weekday_hour)


def sample_timestamp_in_hour(day: Column, hour: Column, draws: RandomDraws) -> Column:
    """Sample a timestamp uniformly within the given hour of ``day``, with microsecond precision."""
    offset_micros = draws.below("clock.microsecond", calendar.MICROS_PER_HOUR)
    return calendar.add_micros(day, hour * calendar.MICROS_PER_HOUR + offset_micros)
