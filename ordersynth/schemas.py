"""Schemas of the jobs' input and output tables."""

from __future__ import annotations

from collections.abc import Mapping

# The sixteen columns of an exported order, in file order.
ORDER = {
    "order_id": "bigint",
    "product_id": "string",
    "customer_name": "string",
    "city": "string",
    "country": "string",
    "customer_id": "bigint",
    "product_name": "string",
    "product_category": "string",
    "price": "double",
    "datetime": "timestamp_ntz",
    "qty": "bigint",
    "payment_type": "string",
    "ecommerce_website_name": "string",
    "payment_txn_id": "bigint",
    "payment_txn_success": "string",
    "failure_reason": "string",
}
ORDER_COLUMNS = tuple(ORDER)

# An order before ID assignment and price cleaning: no order_id, and price is the scraped string.
RAW_ORDER_SCHEMA = {
    name: dtype for name, dtype in ORDER.items() if name != "order_id"
} | {"price": "string"}

TABLE_SCHEMAS = {
    # One row per crawled page, so sku is not unique. scraped_at is never null.
    "product_scrape": {
        "sku": "string",
        "name": "string",
        "price": "string",
        "breadcrumb": "string",
        "brand": "string",
        "description": "string",
        "scraped_at": "timestamp_ntz",
    },
    # The three city lists and the name list have no primary key, and all columns are nullable.
    "us_cities": {
        "city_ascii": "string",
        "state_name": "string",
        "lat": "double",
        "lng": "double",
        "population": "bigint",
    },
    "canada_cities": {
        "city_ascii": "string",
        "province_name": "string",
        "population": "double",
        "postal": "string",
    },
    "world_cities": {
        "city_ascii": "string",
        "lat": "double",
        "lng": "double",
        "country": "string",
        "population": "bigint",
    },
    "customer_names": {"customer_name": "string"},
    # Merchant-defined rules for labelling product names. Only keyword is nullable.
    "keyword_rules": {"priority": "int", "label": "string", "keyword": "string"},
    # One row per customer_id.
    "shoppers": {
        "customer_id": "bigint",
        "customer_name": "string",
        "city": "string",
        "country": "string",
    },
    # One row per pick_id: a customer's product selection that is not yet an order.
    "product_picks": {
        "pick_id": "bigint",
        "customer_id": "bigint",
        "product_id": "string",
    },
    # One row per payment_txn_id: a batch of orders before ID assignment and price cleaning.
    "base_orders": {"payment_txn_id": "bigint"} | RAW_ORDER_SCHEMA,
    # One row per delivery of an order. Rows with the same order_id and received_at are duplicates.
    "order_log": ORDER | {"received_at": "timestamp_ntz"},
    # One row per line_id: the raw, unparsed lines of exported CSV files.
    "export_lines": {"line_id": "bigint", "file_name": "string", "raw_line": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a Spark DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
