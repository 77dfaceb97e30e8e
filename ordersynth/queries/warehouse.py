"""Warehouse tables built from flat tables. Rerunning to the same path publishes a new snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.plans.pricing import price_history, price_orders
from ordersynth.plans.warehouse import load_star_schema
from ordersynth.queries.attributes import PRICE_NUMBER_SQL, SEASON_FACTOR_SQL
from ordersynth.queries.deliveries import CURRENT_ORDERS_SQL
from ordersynth.sources.editions import SnapshotStore
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_current_orders, read_table


def order_star_schema(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Load current orders into a star schema and return the facts joined to their dimensions."""
    orders = read_current_orders(spark, tables)
    star = load_star_schema(orders, output or create_scratch_path(spark, "warehouse"))
    keys = ["customer_key", "product_key"]
    measures = ["datetime", "qty", "price"]
    attributes = [
        *star.customers.drop(*keys).columns,
        *star.products.drop(*keys).columns,
    ]
    return star.joined("order_id", *measures).select(
        "order_id", *keys, *attributes, *measures
    )


def _latest_non_empty_sql(column: str) -> str:
    return (
        f"first({column} ORDER BY datetime DESC, order_id DESC) FILTER ({column} <> '')"
    )


# Surrogate key values are implementation-defined, so this query covers all other columns.
ORDERS_WITH_LATEST_ATTRIBUTES_SQL = f"""
WITH orders AS ({CURRENT_ORDERS_SQL}),
customers AS (
    SELECT customer_id, {_latest_non_empty_sql("customer_name")} AS customer_name,
           {_latest_non_empty_sql("city")} AS city, lower({_latest_non_empty_sql("country")}) AS country
    FROM orders GROUP BY customer_id),
products AS (
    SELECT product_id, {_latest_non_empty_sql("product_name")} AS product_name,
           {_latest_non_empty_sql("product_category")} AS product_category
    FROM orders GROUP BY product_id)
SELECT order_id, customer_id, c.customer_name, c.city, c.country, product_id, p.product_name,
       p.product_category, datetime, qty, price
FROM orders JOIN customers c USING (customer_id) LEFT JOIN products p USING (product_id)
"""


def point_in_time_pricing(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Publish the product price history and price each base order as of its timestamp."""
    snapshot_store = SnapshotStore(
        spark, output or create_scratch_path(spark, "prices")
    )
    history = price_history(read_table(spark, tables, "product_scrape"))
    snapshot = snapshot_store.publish({"price_history": history})["price_history"]
    orders = read_table(spark, tables, "base_orders")
    return price_orders(
        orders.select("payment_txn_id", "product_id", "datetime"), snapshot, config
    )


POINT_IN_TIME_PRICING_SQL = f"""
WITH seen AS (
    SELECT sku, scraped_at, min({PRICE_NUMBER_SQL}) AS list_price FROM product_scrape
    WHERE sku IS NOT NULL GROUP BY sku, scraped_at HAVING list_price IS NOT NULL),
starts AS (
    FROM seen WINDOW own AS (PARTITION BY sku ORDER BY scraped_at)
    QUALIFY list_price IS DISTINCT FROM lag(list_price) OVER own),
periods AS (
    SELECT sku, list_price, scraped_at AS valid_from, lead(scraped_at) OVER own AS valid_to,
           row_number() OVER own = 1 AS is_first
    FROM starts WINDOW own AS (PARTITION BY sku ORDER BY scraped_at))
SELECT payment_txn_id, product_id, datetime,
       CASE WHEN sku IS NULL THEN 'unpriced' WHEN datetime < valid_from THEN 'before_first'
            ELSE 'in_force' END AS status,
       valid_from, valid_to, list_price, list_price * {SEASON_FACTOR_SQL} AS price
FROM base_orders LEFT JOIN periods
  ON sku = product_id AND datetime >= if(is_first, '-infinity'::TIMESTAMP, valid_from)
     AND datetime < coalesce(valid_to, 'infinity'::TIMESTAMP)
"""
