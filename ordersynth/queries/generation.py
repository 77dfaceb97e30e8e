"""End-to-end jobs that generate synthetic orders from product picks, customers or raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.plans import dataset, orders
from ordersynth.plans.extension import extend_dataset
from ordersynth.plans.subscriptions import finalize_subscriptions
from ordersynth.queries.attributes import (
    PRICE_NUMBER_SQL,
    REPEATED_ORDERS_SQL,
    SEASON_FACTOR_SQL,
)
from ordersynth.queries.dimensions import product_catalog
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_input_tables, read_table


def picks_as_orders(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a timestamp, quantity, site, and payment method, ID and outcome to each product pick."""
    return orders.add_order_attributes(
        read_table(spark, tables, "product_picks"), "pick_id", config
    )


def recurring_orders(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Generate a single-product order per shopper that recurs every two weeks, up to four times."""
    shoppers = read_table(spark, tables, "shoppers")
    return orders.generate_recurring_orders(
        shoppers, product_catalog(spark, tables, config), config
    )


def one_time_orders(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Generate a Poisson-distributed number of independent orders for each shopper."""
    shoppers = read_table(spark, tables, "shoppers")
    return orders.one_time_orders(
        shoppers, product_catalog(spark, tables, config), config
    )


def order_facts(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build clean order facts from the five raw tables, with chronological IDs and numeric prices."""
    return dataset.build_order_facts(read_input_tables(spark, tables), config)


def order_dataset(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the final order dataset from the five raw tables, with discounts and injected defects."""
    return dataset.build_order_dataset(read_input_tables(spark, tables), config)


def finished_subscriptions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Expand base orders into recurring orders, assign IDs and prices, and export them as CSV."""
    output = output or create_scratch_path(spark, "subscriptions")
    return finalize_subscriptions(
        read_table(spark, tables, "base_orders"), output, config
    )


FINISHED_SUBSCRIPTIONS_SQL = f"""
SELECT *, order_id + {orders.FIRST_PAYMENT_ID} AS payment_txn_id FROM (
    SELECT row_number() OVER (ORDER BY datetime, payment_txn_id) - 1 AS order_id,
           payment_txn_id AS base_txn_id, occurrence, customer_id, product_id, qty, datetime,
           {PRICE_NUMBER_SQL} * {SEASON_FACTOR_SQL} AS price
    FROM ({REPEATED_ORDERS_SQL}))
"""


def next_quarter_orders(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Extend the logged orders one calendar quarter past the configured period and return the new rows."""
    return extend_dataset(
        read_table(spark, tables, "order_log"),
        read_table(spark, tables, "shoppers"),
        product_catalog(spark, tables, config),
        output or create_scratch_path(spark, "additions"),
        config.quarter_start(1),
        config.quarter_start(2),
        config,
    )
