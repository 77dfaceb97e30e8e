"""Expand and finalize a batch that contains only the first order of each subscription."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.ids import sort_with_id
from ordersynth.operators.prepare import parse_numeric_column
from ordersynth.operators.temporal import expand_recurring_events, seasonal_adjust
from ordersynth.plans.orders import FIRST_PAYMENT_ID
from ordersynth.sources.csv import write_sorted_csv


def expand_recurring_orders(
    orders: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each order as ``occurrence`` 0, plus its repeats up to the end of the period."""
    return expand_recurring_events(
        orders, "datetime", config.repeat_every_days, config.repeats, config.end
    )


def finalize_subscriptions(
    orders: DataFrame,
    output_path: str,
    config: ShopConfig = DEFAULT_CONFIG,
    *,
    single_file: bool = False,
) -> DataFrame:
    """Expand recurring orders, assign time-ordered ids, apply seasonal pricing and export to CSV.

    The first order's payment id is kept as ``base_txn_id``, and every order gets a new one. Any
    existing export is overwritten. Returns the exported rows.
    """
    base_txn_id = col("payment_txn_id").alias("base_txn_id")
    base_columns = "customer_id", "product_id", "qty", "datetime", "price"
    expanded = expand_recurring_orders(
        parse_numeric_column(orders.select(base_txn_id, *base_columns), "price"), config
    )
    numbered = sort_with_id(expanded, "order_id", ["datetime", "base_txn_id"])
    final_orders = seasonal_adjust(
        numbered, "price", "datetime", config.seasonal_factors
    ).select(
        "order_id",
        "base_txn_id",
        "occurrence",
        *base_columns,
        (col("order_id") + FIRST_PAYMENT_ID).alias("payment_txn_id"),
    )
    write_sorted_csv(final_orders, output_path, ["order_id"], single_file=single_file)
    return final_orders
