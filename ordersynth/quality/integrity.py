"""Check the order log for key collisions, orphaned references and late-arriving records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_distinct,
    isnull,
    lit,
    lower,
    when,
)

from ordersynth.config import PAID
from ordersynth.functions.values import any_of
from ordersynth.operators.joins import Dimension, lookup, lookup_dimensions
from ordersynth.schemas import ORDER_COLUMNS
from ordersynth.sources.orders import get_current_orders, is_late
from ordersynth.sources.scratch import materialize


def find_payment_id_collisions(order_log: DataFrame) -> DataFrame:
    """Summarize each payment id that is used by more than one order.

    An id is shared if and only if its minimum and maximum order ids differ. This cheap check runs
    first, so distinct counts are computed only over the few colliding rows.
    """
    order_log = order_log.select(
        "payment_txn_id", "order_id", "customer_id", "payment_txn_success", "datetime"
    )
    is_shared = (F.min("order_id") < F.max("order_id")).alias("_several")
    shared_ids = (
        order_log.groupBy("payment_txn_id")
        .agg(is_shared)
        .filter("_several")
        .drop("_several")
    )
    collisions = lookup(
        order_log,
        materialize(shared_ids, "shared-payments"),
        ["payment_txn_id"],
        "semi",
    )
    paid_order_id = when(col("payment_txn_success") == PAID, col("order_id"))
    return collisions.groupBy("payment_txn_id").agg(
        count_distinct("order_id").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        count_distinct(paid_order_id).alias("paid_orders"),
        F.min("datetime").alias("first_used"),
        F.max("datetime").alias("last_used"),
    )


def find_orphaned_orders(
    order_log: DataFrame, scrape: DataFrame, customers: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return orders whose current product, customer or location is missing from its source table.

    Locations are matched on city and country. Only the country match is case-insensitive.
    """
    lower_country = lower("country").alias("country")
    reference_keys = {
        "unknown_product": scrape.select(col("sku").alias("product_id")),
        "unknown_customer": customers.select("customer_id"),
        "unknown_place": cities.select("city", lower_country),
    }
    order_log = order_log.withColumn("country", lower_country)
    orders = get_current_orders(
        order_log, "product_id", "customer_id", "city", "country"
    )
    dimensions = [
        Dimension(keys.distinct().withColumn(flag, lit(False)), keys.columns)
        for flag, keys in reference_keys.items()
    ]
    orders = lookup_dimensions(orders, dimensions, like=order_log)
    flagged = orders.select(
        "order_id", *(isnull(flag).alias(flag) for flag in reference_keys)
    )
    return flagged.filter(any_of(map(col, reference_keys)))


def find_late_new_records(order_log: DataFrame) -> DataFrame:
    """Return the distinct late-arriving records that have no identical on-time record.

    This is ``late.subtract(on_time)`` as a single aggregation, which scans the log once and
    combines duplicates before the shuffle. The anti-join behind ``subtract`` would send all
    duplicates of a record to one task.
    """
    records = order_log.groupBy(*ORDER_COLUMNS).agg(
        bool_and(is_late()).alias("_only_late")
    )
    return records.filter("_only_late").drop("_only_late")
