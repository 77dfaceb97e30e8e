"""Add random columns and inject data defects. Each operator is one projection, with no shuffle.

A column's name is also the name of its random stream, so different columns are independent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from ordersynth.functions import calendar
from ordersynth.functions.draws import RandomDraws


@dataclass(frozen=True, eq=False)
class Defect:
    """A rule that sets ``column`` to ``value`` on a selected row with the given probability."""

    column: str
    value: Column
    probability: float


def with_random_timestamp(
    df: DataFrame, name: str, start: date, end: date, draws: RandomDraws
) -> DataFrame:
    """Add a uniform random ``timestamp_ntz`` in ``[start, end)``, with microsecond precision."""
    span_micros = (end - start) // timedelta(microseconds=1)
    offset = draws.integer(name, 0, span_micros - 1)
    return df.withColumn(
        name, calendar.add_micros(calendar.timestamp_ntz_literal(start), offset)
    )


def with_random_int(
    df: DataFrame, name: str, low: int, high: int, draws: RandomDraws
) -> DataFrame:
    """Add a uniform random integer between ``low`` and ``high``, inclusive."""
    return df.withColumn(name, draws.integer(name, low, high))


def with_weighted_choice(
    df: DataFrame, name: str, weights: Mapping[Any, float], draws: RandomDraws
) -> DataFrame:
    """Add a column sampled from the keys of ``weights``, in proportion to their weights."""
    return df.withColumn(name, draws.choice(name, weights))


def with_outcome(
    df: DataFrame,
    status_column: str,
    reason_column: str,
    failure_rate: float,
    reasons: Sequence[str],
    draws: RandomDraws,
    labels: tuple[str, str] = ("Y", "N"),
) -> DataFrame:
    """Add a success or failure label and a random failure reason, which is ``""`` on success."""
    success, failure = labels
    is_failure = draws.chance(status_column, failure_rate)
    return df.withColumns(
        {
            status_column: when(is_failure, failure).otherwise(success),
            reason_column: when(
                is_failure, draws.choice(reason_column, Counter(reasons))
            ).otherwise(""),
        }
    )


def inject_defects(
    df: DataFrame, fraction: float, defects: Sequence[Defect], draws: RandomDraws
) -> DataFrame:
    """Select a fraction of the rows and apply each defect to them independently, in place.

    If several defects apply to the same column of a row, the last one takes precedence.
    """
    is_selected = draws.chance("defect.row", fraction)
    corrupted_columns: dict[str, Column] = {}
    for index, defect in enumerate(defects):
        should_apply = is_selected & draws.chance(
            f"defect.rule{index}", defect.probability
        )
        current_value = corrupted_columns.get(defect.column, col(defect.column))
        corrupted_columns[defect.column] = when(should_apply, defect.value).otherwise(
            current_value
        )
    return df.withColumns(corrupted_columns)
