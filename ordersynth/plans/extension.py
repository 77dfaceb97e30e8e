"""Incrementally append a later period of orders to an existing dataset."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.ids import find_unused_id_ranges
from ordersynth.plans.catalog import ProductSampler
from ordersynth.plans.orders import OrderGenerator, mean_one_time_orders
from ordersynth.schemas import ORDER, to_ddl
from ordersynth.session import run_concurrently
from ordersynth.sources.files import StoragePath
from ordersynth.sources.parquet import store_if_absent

_ID_COLUMNS = ("order_id", "payment_txn_id")


def extend_dataset(
    existing_orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    output: str,
    start: date,
    end: date,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Append one-time orders for ``[start, end)`` at the configured daily rate, and return them.

    Each period is a separate Parquet partition under ``output``, so earlier orders are never
    rewritten. New ids do not collide with ``existing_orders`` or other periods. Reruns are
    idempotent: a completed period is returned unchanged, and an interrupted one is rewritten.
    """
    spark = existing_orders.sparkSession
    root = StoragePath(spark, output)
    partition_name = f"period={start}_{end}"
    reader = spark.read.schema(to_ddl(ORDER))
    existing_partitions = root.names()
    if partition_name in existing_partitions:
        return reader.parquet(str(root / partition_name))

    for period in existing_partitions:
        period_start, period_end = map(
            date.fromisoformat, period.removeprefix("period=").split("_")
        )
        if start < period_end and period_start < end:
            raise ValueError(f"{start} to {end} overlaps the stored {period}")
    used_ids = existing_orders.select(*_ID_COLUMNS)
    if existing_partitions:
        used_ids = used_ids.unionByName(reader.parquet(output).select(*_ID_COLUMNS))
    return store_if_absent(
        generate_period_orders(used_ids, customers, catalog, start, end, config),
        root,
        partition_name,
    )


def generate_period_orders(
    existing_orders: DataFrame,
    customers: DataFrame,
    catalog: DataFrame,
    start: date,
    end: date,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Generate a period's orders, with order ids above the existing ones and unused payment ids."""
    period_config = replace(config, start=start, end=end)
    generator = OrderGenerator(period_config, scope=f"{start}/{end}")
    mean = mean_one_time_orders(customers, config) * period_config.days / config.days
    product_sampler, free_order_ids, free_payment_ids = run_concurrently(
        customers.sparkSession,
        lambda: ProductSampler(catalog, config),
        lambda: find_unused_id_ranges(existing_orders, "order_id"),
        lambda: find_unused_id_ranges(existing_orders, "payment_txn_id"),
    )
    orders = generator.complete_in_order(
        generator.one_offs(customers, mean), product_sampler
    )
    position = col("order_id")
    return orders.rows.withColumns(
        {
            "order_id": position
            + _find_id_range_start(free_order_ids[:1], orders.count),
            "payment_txn_id": position
            + _find_id_range_start(free_payment_ids, orders.count),
        }
    )


def _find_id_range_start(free_ranges: Sequence[range], num_ids: int) -> int:
    for id_range in free_ranges:
        if id_range.stop - id_range.start >= max(num_ids, 1):
            return id_range.start
    raise OverflowError(f"the ids in use leave no room for {num_ids} more")
