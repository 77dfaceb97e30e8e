"""Profile a dataset's columns and check its distributions against the configured ones."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, sqrt, try_divide, when

from ordersynth.config import FAILED, PAID, DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import is_weekend
from ordersynth.functions.constants import constant_table
from ordersynth.functions.values import most_frequent
from ordersynth.operators.prepare import conform

_TEXT_STATISTICS = {
    "empty_count": "bigint",
    "max_length": "int",
    "top_value": "string",
    "top_count": "bigint",
}


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row count, null count and exact distinct count.

    String columns also report their empty-string count, maximum length and most frequent value.
    Columns of the same type are aggregated together without casting, and each is scanned once.
    """
    columns_by_type = defaultdict(list)
    for name, dtype in df.dtypes:
        columns_by_type[dtype].append(name)
    profiles = (
        _profile_columns_of_type(df, columns, dtype)
        for dtype, columns in columns_by_type.items()
    )
    return reduce(DataFrame.unionByName, profiles)


def check_distributions(
    orders: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute a z-score of observed versus expected frequency for each configured value.

    Unconfigured values are excluded from all counts. ``orders`` must have one row per order.
    """
    distributions = _get_expected_distributions(config)
    expected = constant_table(
        orders.sparkSession,
        (
            (measure, str(value), weight / sum(weights.values()))
            for measure, (_, weights) in distributions.items()
            for value, weight in weights.items()
        ),
        {"measure": "string", "value": "string", "expected_share": "double"},
    )
    values = conform(
        orders,
        {name: value.cast("string") for name, (value, _) in distributions.items()},
    )
    counts = values.unpivot([], list(distributions), "measure", "value").groupBy(
        "measure", "value"
    )
    counts = counts.agg(F.count("*").alias("observed"))
    observed = expected.join(counts, ["measure", "value"], "left").fillna(
        {"observed": 0}
    )

    share = col("expected_share")
    total = col("total")
    z_score = try_divide(
        col("observed") - total * share, sqrt(total * share * (1 - share))
    )
    with_totals = observed.withColumn(
        "total", F.sum("observed").over(Window.partitionBy("measure"))
    )
    return with_totals.withColumn("z_score", F.round(z_score, 6))


def _get_expected_distributions(
    config: ShopConfig,
) -> dict[str, tuple[Column, Mapping[object, float]]]:
    hour = F.hour("datetime")
    weekend = is_weekend("datetime")
    outcome = col("payment_txn_success")
    failure_rate = config.failure_rate
    reason = when(outcome == FAILED, col("failure_reason"))
    min_qty, max_qty = config.qty_range
    return {
        "payment_type": (col("payment_type"), config.payment_mix),
        "qty": (col("qty"), dict.fromkeys(range(min_qty, max_qty + 1), 1)),
        "payment_txn_success": (
            outcome,
            {PAID: 1 - failure_rate, FAILED: failure_rate},
        ),
        "failure_reason": (reason, dict.fromkeys(config.failure_reasons, 1)),
        "weekday_hour": (when(~weekend, hour), dict(enumerate(config.weekday_hours))),
        "weekend_hour": (when(weekend, hour), dict(enumerate(config.weekend_hours))),
    }


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[str], dtype: str
) -> DataFrame:
    value, count = col("_value"), col("count")
    value_counts = (
        df.unpivot([], columns, "column_name", "_value")
        .groupBy("column_name", value)
        .count()
    )
    # Add a zero-count null row per column so that every column appears even if the input is empty.
    placeholders = constant_table(
        df.sparkSession,
        ((name, None, 0) for name in columns),
        {"column_name": "string", "_value": dtype, "count": "bigint"},
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, count).otherwise(0))

    text_stats = {
        "empty_count": count_rows_where(value == ""),
        "max_length": F.max(length(value)),
        "top_value": most_frequent(value, count),
        "top_count": F.max(when(value.isNotNull(), count)),
    }
    if dtype != "string":
        text_stats = {
            name: lit(None).cast(stat_type)
            for name, stat_type in _TEXT_STATISTICS.items()
        }
    return (
        value_counts.unionByName(placeholders)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            count_rows_where(value.isNull()).alias("null_count"),
            F.count(value).alias("distinct_count"),
            *(statistic.alias(name) for name, statistic in text_stats.items()),
        )
    )
