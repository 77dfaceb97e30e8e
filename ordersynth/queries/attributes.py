"""Individual order synthesis steps, each applied to a table of product picks or base orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import timestamp_ntz_literal
from ordersynth.functions.draws import RandomDraws
from ordersynth.operators import synthesis
from ordersynth.operators.ids import with_ordered_id
from ordersynth.operators.prepare import parse_numeric_column, conform
from ordersynth.operators.temporal import resample_time_of_day, seasonal_adjust
from ordersynth.plans.dataset import inject_order_defects
from ordersynth.plans.subscriptions import expand_recurring_orders
from ordersynth.sources.tables import read_table

PRICE_NUMBER_SQL = "try_cast(regexp_replace(price, '[^0-9.]', '', 'g') AS DOUBLE)"
SEASON_FACTOR_SQL = "CASE WHEN month(datetime) >= 10 THEN 0.75::DOUBLE ELSE 1 END"


def picks_with_times(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a timestamp to each pick, sampled uniformly from the configured period."""
    picks = read_table(spark, tables, "product_picks")
    draws = _make_pick_draws(config)
    return synthesis.with_random_timestamp(
        picks, "datetime", config.start, config.end, draws
    )


def picks_with_quantities(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a uniformly sampled quantity to each pick."""
    picks = read_table(spark, tables, "product_picks")
    return synthesis.with_random_int(
        picks, "qty", *config.qty_range, _make_pick_draws(config)
    )


def picks_with_payment_types(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a payment method to each pick, sampled using the configured weights."""
    picks = read_table(spark, tables, "product_picks")
    return synthesis.with_weighted_choice(
        picks, "payment_type", config.payment_mix, _make_pick_draws(config)
    )


def picks_with_outcomes(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Add a payment outcome to each pick, with a failure reason for failed payments."""
    return synthesis.with_outcome(
        read_table(spark, tables, "product_picks"),
        "payment_txn_success",
        "failure_reason",
        config.failure_rate,
        config.failure_reasons,
        _make_pick_draws(config),
    )


def cleaned_prices(spark: SparkSession, tables: str) -> DataFrame:
    """Return each base order's raw price string and parsed price, which is null if malformed."""
    columns = {
        "payment_txn_id": "payment_txn_id",
        "price_text": "price",
        "price": "price",
    }
    return parse_numeric_column(
        conform(read_table(spark, tables, "base_orders"), columns), "price"
    )


CLEANED_PRICES_SQL = f"""
SELECT payment_txn_id, price AS price_text, {PRICE_NUMBER_SQL} AS price FROM base_orders
"""


def discounted_prices(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each base order's list price and its price after the year-end discount."""
    orders = parse_numeric_column(read_table(spark, tables, "base_orders"), "price")
    list_price = col("price").alias("list_price")
    prices = orders.select("payment_txn_id", "datetime", list_price, "price")
    return seasonal_adjust(prices, "price", "datetime", config.seasonal_factors)


DISCOUNTED_PRICES_SQL = f"""
SELECT payment_txn_id, datetime, {PRICE_NUMBER_SQL} AS list_price,
       {PRICE_NUMBER_SQL} * {SEASON_FACTOR_SQL} AS price
FROM base_orders
"""


def repeated_orders(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return each base order and its repeats (every 14 days by default) up to the period's end."""
    return expand_recurring_orders(read_table(spark, tables, "base_orders"), config)


REPEATED_ORDERS_SQL = """
SELECT * FROM (
    SELECT * REPLACE (datetime + to_days(14 * occurrence) AS datetime)
    FROM (SELECT *, unnest([0, 1, 2, 3, 4]) AS occurrence FROM base_orders))
WHERE datetime <= TIMESTAMP '2024-12-31 00:00:00'
"""


def orders_within_period(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the base orders placed at or before the end of the period."""
    orders = read_table(spark, tables, "base_orders")
    return orders.filter(col("datetime") <= timestamp_ntz_literal(config.end))


ORDERS_WITHIN_PERIOD_SQL = """
SELECT * FROM base_orders WHERE datetime <= TIMESTAMP '2024-12-31 00:00:00'
"""


def retimed_orders(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Resample each base order's time of day so that volume peaks on weekday evenings.

    The date is unchanged, and the original timestamp is kept as ``original_datetime``.
    """
    original_datetime = col("datetime").alias("original_datetime")
    order_times = read_table(spark, tables, "base_orders").select(
        "payment_txn_id", original_datetime, "datetime"
    )
    draws = RandomDraws(config.seed, ["payment_txn_id"])
    return resample_time_of_day(
        order_times, "datetime", config.weekday_hours, config.weekend_hours, draws
    )


def orders_with_defects(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Inject four types of data quality defect into a small fraction of the base orders."""
    return inject_order_defects(
        read_table(spark, tables, "base_orders"), "payment_txn_id", config
    )


def orders_numbered_by_time(spark: SparkSession, tables: str) -> DataFrame:
    """Assign each base order a zero-based sequential id, ordered by time and then payment id."""
    order_times = read_table(spark, tables, "base_orders").select(
        "payment_txn_id", "datetime"
    )
    return with_ordered_id(order_times, "order_id", ["datetime", "payment_txn_id"])


ORDERS_NUMBERED_BY_TIME_SQL = """
SELECT payment_txn_id, datetime,
       row_number() OVER (ORDER BY datetime, payment_txn_id) - 1 AS order_id
FROM base_orders
"""


def _make_pick_draws(config: ShopConfig) -> RandomDraws:
    return RandomDraws(config.seed, ["pick_id"])
