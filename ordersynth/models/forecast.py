"""Forecasting hourly order counts from daily, weekly and yearly seasonality."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, sequence, try_divide

from ordersynth.functions import calendar
from ordersynth.functions.constants import constant_table
from ordersynth.sources.scratch import materialize

# Prior standard deviation of each effect on log daily orders. Effects that the data does not
# support shrink towards zero, which keeps forecasts stable on sparse data.
_LEVEL_PRIOR_SCALE = 10.0
_YEARLY_GROWTH_PRIOR_SCALE = 0.5
_QUARTER_PRIOR_SCALE = 0.2
_MONTH_PRIOR_SCALE = 0.03
_WEEKEND_PRIOR_SCALE = 0.5
_WEEKDAY_PRIOR_SCALE = 0.03

_NEWTON_STEPS = 50


def forecast_hourly_orders(
    orders: DataFrame, start: date, cutoff: date, end: date
) -> DataFrame:
    """Train on the days in ``[start, cutoff)`` and forecast each hour in ``[cutoff, end)``.

    A Poisson regression on trend, season and day of week forecasts each daily total, which is then
    split by the weekday or weekend hourly profile. Spark aggregates the orders to hourly counts;
    only the daily totals are collected. The result also includes the actual count and, as a
    baseline, the training mean for that hour and day type. ``orders`` must have one row per order.
    """
    if not start < cutoff < end:
        raise ValueError("start, cutoff and end must follow each other")
    day, hour = col("_day"), col("_hour")
    hourly = orders.groupBy(
        calendar.day_of("datetime").alias("_day"), F.hour("datetime").alias("_hour")
    ).agg(count("*").alias("actual_orders"))
    hourly = materialize(hourly.filter((day >= start) & (day < end)), "hourly-orders")
    training = hourly.filter(day < cutoff)

    train_days = _date_range(start, cutoff)
    forecast_days = _date_range(cutoff, end)
    daily_counts = dict(training.groupBy(day).sum("actual_orders").collect())
    forecast_totals = _forecast_daily_totals(daily_counts, train_days, forecast_days)
    weekend_days = sum(map(_is_weekend, train_days))
    day_type_counts = {True: weekend_days, False: len(train_days) - weekend_days}
    grid = constant_table(
        orders.sparkSession,
        (
            (
                forecast_day.isoformat(),
                _is_weekend(forecast_day),
                day_type_counts[_is_weekend(forecast_day)],
                total,
            )
            for forecast_day, total in zip(forecast_days, forecast_totals, strict=True)
        ),
        {
            "_day": "date",
            "_weekend": "boolean",
            "_like_days": "int",
            "_total": "double",
        },
    ).withColumn("_hour", explode(sequence(lit(0), lit(23))))

    profile = training.groupBy(calendar.is_weekend(day).alias("_weekend"), hour)
    forecast_hours = (
        grid.join(
            profile.agg(F.sum("actual_orders").alias("_seen")),
            ["_weekend", "_hour"],
            "left",
        )
        .join(hourly, ["_day", "_hour"], "left")
        .fillna(0, ["_seen", "actual_orders"])
    )
    smoothed = col("_seen") + 1
    share = smoothed / F.sum(smoothed).over(Window.partitionBy(day))
    return forecast_hours.select(
        calendar.add_micros(day, hour.cast("long") * calendar.MICROS_PER_HOUR).alias(
            "hour_start"
        ),
        "actual_orders",
        try_divide("_seen", "_like_days").alias("baseline_orders"),
        (col("_total") * share).alias("predicted_orders"),
    )


def _date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(days=offset) for offset in range((end - start).days)]


def _is_weekend(day: date) -> bool:
    return day.weekday() >= 5


def _build_regressors(day: date, midpoint: date) -> list[float]:
    """Build the regressors for a day, each scaled by its prior standard deviation."""
    return [
        _LEVEL_PRIOR_SCALE,
        _YEARLY_GROWTH_PRIOR_SCALE * (day - midpoint).days / 365,
        _WEEKEND_PRIOR_SCALE * _is_weekend(day),
        *(_WEEKDAY_PRIOR_SCALE * (day.weekday() == weekday) for weekday in range(7)),
        *(
            _QUARTER_PRIOR_SCALE * ((day.month - 1) // 3 == quarter)
            for quarter in range(4)
        ),
        *(_MONTH_PRIOR_SCALE * (day.month == month) for month in range(1, 13)),
    ]


def _forecast_daily_totals(
    totals: Mapping[date, int],
    train_days: Sequence[date],
    forecast_days: Sequence[date],
) -> list[float]:
    """Fit a ridge Poisson regression by Newton's method and predict each forecast day's total."""
    midpoint = train_days[len(train_days) // 2]
    x_train, x_forecast = (
        np.array([_build_regressors(day, midpoint) for day in days])
        for days in (train_days, forecast_days)
    )
    counts = np.array([totals.get(day, 0) for day in train_days], dtype=float)
    coefficients = np.zeros(x_train.shape[1])
    for _ in range(_NEWTON_STEPS):
        fitted = counts.mean() * np.exp(x_train @ coefficients)
        hessian = x_train.T @ (x_train * fitted[:, None]) + np.eye(len(coefficients))
        step = np.linalg.solve(hessian, x_train.T @ (counts - fitted) - coefficients)
        coefficients += step / max(1.0, np.abs(x_train @ step).max())
    return (counts.mean() * np.exp(x_forecast @ coefficients)).tolist()
