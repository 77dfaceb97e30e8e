"""Generate synthetic orders from customers.

An order's key is ``(customer_id, copy_no, occurrence)``. ``copy_no`` identifies a customer's
purchase: 0 is the recurring purchase, and one-time purchases start at 1. ``occurrence`` indexes the
repeats of a purchase. Product, quantity and payment outcome are sampled per purchase, so they are
constant across a recurring series; time of day and payment method are sampled per order.

Jobs first build a narrow schedule (customer, key and timestamp) and add the other columns later.
This lets time-ordered id assignment sort the schedule instead of the full-width rows.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ordersynth.config import FAILED, PAID, DEFAULT_CONFIG, ShopConfig
from ordersynth.functions import calendar
from ordersynth.functions.draws import RandomDraws, Poisson
from ordersynth.operators.ids import (
    LARGEST_ID,
    NumberedRows,
    number_by_quantile,
    with_ordered_id,
)
from ordersynth.operators.prepare import parse_numeric_column
from ordersynth.operators.sampling import resample
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.operators.synthesis import (
    with_weighted_choice,
    with_outcome,
    with_random_int,
)
from ordersynth.operators.temporal import (
    sample_weighted_hour,
    sample_timestamp_in_hour,
    expand_recurring_events,
)
from ordersynth.plans.catalog import ProductSampler
from ordersynth.schemas import ORDER_COLUMNS, RAW_ORDER_SCHEMA
from ordersynth.session import run_concurrently

# Offset payment ids far from order ids so that the two cannot be confused.
FIRST_PAYMENT_ID = 10**15

ORDER_KEY = ("customer_id", "copy_no", "occurrence")
ATTRIBUTE_COLUMNS = (
    "datetime",
    "qty",
    "payment_type",
    "ecommerce_website_name",
    "payment_txn_id",
    "payment_txn_success",
    "failure_reason",
)


class OrderGenerator:
    """Generates orders from customers. Generators with different scopes sample independently."""

    def __init__(self, config: ShopConfig = DEFAULT_CONFIG, scope: str = "") -> None:
        self._config = config
        self._per_customer = RandomDraws(config.seed, ["customer_id"], scope)
        self._per_purchase = self._per_customer.per("copy_no")
        self._per_order = self._per_purchase.per("occurrence")

    def series(self, customers: DataFrame) -> DataFrame:
        """Schedule each customer's first order and its repeats within the configured period."""
        config = self._config
        first_orders = customers.withColumn("copy_no", lit(0))
        first_orders = first_orders.withColumn(
            "datetime", _random_midnight(self._per_purchase, config)
        )
        last_day = config.end - timedelta(days=1)
        schedule = expand_recurring_events(
            first_orders, "datetime", config.repeat_every_days, config.repeats, last_day
        )
        return _with_random_time_of_day(schedule, self._per_order, config)

    def one_offs(self, customers: DataFrame, mean: float) -> DataFrame:
        """Schedule a Poisson-distributed number of one-time orders for each customer."""
        order_date = _random_midnight(self._per_purchase, self._config)
        purchases = resample(customers, mean, self._per_customer)
        schedule = purchases.withColumns({"datetime": order_date, "occurrence": lit(0)})
        return _with_random_time_of_day(schedule, self._per_order, self._config)

    def complete(
        self, schedule: DataFrame, sampler: ProductSampler, payment_id: Column
    ) -> DataFrame:
        """Add product, quantity and payment columns to scheduled orders."""
        return self._paid(sampler.assign(schedule, self._per_purchase), payment_id)

    def complete_in_order(
        self, schedule: DataFrame, sampler: ProductSampler
    ) -> NumberedRows:
        """Build full orders sorted by time, with numeric prices and sequential ids starting at 0.

        Timestamps are evenly distributed over the period, so the sort needs no sampling pass. A
        catalog too large to broadcast is joined before the sort, as its shuffle would reorder rows.
        """
        sort_first = sampler.keeps_row_order
        df = schedule if sort_first else sampler.assign(schedule, self._per_purchase)
        elapsed_fraction = (
            calendar.days_since("datetime", self._config.start) / self._config.days
        )
        numbered = number_by_quantile(
            df, "order_id", ["datetime", *ORDER_KEY], elapsed_fraction, schedule
        )
        df = (
            sampler.assign(numbered.rows, self._per_purchase)
            if sort_first
            else numbered.rows
        )
        orders = self._paid(df, col("order_id") + FIRST_PAYMENT_ID)
        return replace(
            numbered, rows=parse_numeric_column(orders, "price").select(*ORDER_COLUMNS)
        )

    def _paid(self, orders: DataFrame, payment_id: Column) -> DataFrame:
        return _with_payment(
            orders, payment_id, self._per_purchase, self._per_order, self._config
        )


def mean_one_time_orders(customers: DataFrame, config: ShopConfig) -> float:
    """Return the mean number of one-time orders per customer."""
    if config.one_time_orders is None:
        return config.orders_per_customer
    return config.one_time_orders / max(customers.count(), 1)


def add_order_attributes(
    picks: DataFrame, key_col: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Convert each row to an order by adding timestamp, quantity and payment columns.

    ``key_col`` is a unique integer column. It is reused as the payment id, which is then unique
    across batches and runs with no shuffle or state, so this also works on a streaming DataFrame.
    """
    draws = RandomDraws(config.seed, [key_col])
    dated_picks = picks.withColumn("datetime", _random_midnight(draws, config))
    timestamped_picks = _with_random_time_of_day(dated_picks, draws, config)
    orders = _with_payment(
        timestamped_picks, col(key_col).cast("long"), draws, draws, config
    )
    return orders.select(*picks.columns, *ATTRIBUTE_COLUMNS)


def generate_recurring_orders(
    customers: DataFrame, catalog: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Generate orders for one product per customer, repeated at a fixed interval."""
    generator = OrderGenerator(config)
    sampler, prepared_customers = _prepare_order_inputs(
        customers, catalog, config.repeats + 1, config
    )
    payment_id = col("_first_payment") + col("occurrence")
    orders = generator.complete(
        generator.series(prepared_customers), sampler, payment_id
    )
    return orders.select(*RAW_ORDER_SCHEMA, "occurrence")


def one_time_orders(
    customers: DataFrame, catalog: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resample customers with replacement and generate an independent order per sampled row."""
    generator = OrderGenerator(config)
    mean = mean_one_time_orders(customers, config)
    sampler, prepared_customers = _prepare_order_inputs(
        customers, catalog, Poisson(mean).largest + 1, config
    )
    payment_id = col("_first_payment") + col("copy_no")
    orders = generator.complete(
        generator.one_offs(prepared_customers, mean), sampler, payment_id
    )
    return orders.select(*RAW_ORDER_SCHEMA, "copy_no")


def _prepare_order_inputs(
    customers: DataFrame, catalog: DataFrame, ids_per_customer: int, config: ShopConfig
) -> tuple[ProductSampler, DataFrame]:
    sampler, prepared_customers = run_concurrently(
        customers.sparkSession,
        lambda: ProductSampler(catalog, config),
        lambda: _reserve_payment_ids(customers, ids_per_customer),
    )
    return sampler, repartition_if_small(prepared_customers)


def _reserve_payment_ids(customers: DataFrame, ids_per_customer: int) -> DataFrame:
    """Reserve a disjoint range of payment ids for each customer, starting at ``_first_payment``.

    Ranges are derived from the customer id without a shuffle, unless the ids are so sparse that
    the ranges would overflow 64 bits.
    """
    customer_id = col("customer_id").cast("long")
    min_id, max_id = (
        bound or 0
        for bound in customers.agg(F.min(customer_id), F.max(customer_id)).first()
    )
    if (max_id - min_id + 1) * ids_per_customer <= LARGEST_ID:
        return customers.withColumn(
            "_first_payment", (customer_id - min_id) * ids_per_customer
        )
    ranked = with_ordered_id(customers, "_first_payment", ["customer_id"])
    return ranked.withColumn("_first_payment", col("_first_payment") * ids_per_customer)


def _random_midnight(draws: RandomDraws, config: ShopConfig) -> Column:
    day_offset = draws.below("order.day", config.days).cast("int")
    return calendar.add_days(calendar.timestamp_ntz_literal(config.start), day_offset)


def _with_random_time_of_day(
    df: DataFrame, draws: RandomDraws, config: ShopConfig
) -> DataFrame:
    midnight = col("datetime")
    hour = sample_weighted_hour(
        midnight, config.weekday_hours, config.weekend_hours, draws
    )
    return df.withColumn("datetime", sample_timestamp_in_hour(midnight, hour, draws))


def _with_payment(
    df: DataFrame,
    payment_id: Column,
    purchase_draws: RandomDraws,
    order_draws: RandomDraws,
    config: ShopConfig,
) -> DataFrame:
    df = with_random_int(df, "qty", *config.qty_range, purchase_draws)
    df = with_weighted_choice(df, "payment_type", config.payment_mix, order_draws)
    site = lit(config.site)
    df = df.withColumns({"ecommerce_website_name": site, "payment_txn_id": payment_id})
    return with_outcome(
        df,
        "payment_txn_success",
        "failure_reason",
        config.failure_rate,
        config.failure_reasons,
        purchase_draws,
        (PAID, FAILED),
    )
