"""Price orders using the scraped list price as of the order time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import month_factor
from ordersynth.functions.text import parse_number
from ordersynth.operators.as_of import build_value_history, with_period
from ordersynth.sources.scratch import materialize


def price_history(scrape: DataFrame) -> DataFrame:
    """Return one row per ``product_id`` and ``list_price`` validity period.

    Rows without a SKU or a parseable price are dropped. If a product has several prices at the same
    timestamp, the lowest is used.
    """
    price = parse_number("price").alias("list_price")
    scraped_prices = scrape.select(
        col("sku").alias("product_id"), "scraped_at", price
    ).dropna()
    min_prices = scraped_prices.groupBy("product_id", "scraped_at").agg(
        F.min("list_price").alias("list_price")
    )
    return build_value_history(
        materialize(min_prices, "prices"), "product_id", "scraped_at", "list_price"
    )


def price_orders(
    orders: DataFrame, history: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """As-of join orders to a materialized :func:`price_history` and add the seasonal ``price``.

    ``status`` is ``in_force`` if a price was valid at order time, ``before_first`` if the order
    predates the product's earliest price (which is then used), or ``unpriced`` if there is no price.
    """
    period = col("period")
    status = (
        when(period.isNull(), "unpriced")
        .when(period["valid_from"] <= col("datetime"), "in_force")
        .otherwise("before_first")
    )
    price_columns = {
        "status": status,
        **{name: period[name] for name in ("valid_from", "valid_to", "list_price")},
        "price": period["list_price"]
        * month_factor("datetime", config.seasonal_factors),
    }
    return (
        with_period(orders, history, "product_id", "datetime")
        .withColumns(price_columns)
        .drop("period")
    )
