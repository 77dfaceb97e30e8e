"""Queries that export, load, union and upsert order records and scraped products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.ids import sort_evenly
from ordersynth.operators.prepare import parse_numeric_column
from ordersynth.plans.upserts import CatalogStore, OrderStore, split_into_time_batches
from ordersynth.queries.attributes import PRICE_NUMBER_SQL
from ordersynth.queries.dimensions import CATEGORIZED_SCRAPE_SQL
from ordersynth.schemas import ORDER, ORDER_COLUMNS, RAW_ORDER_SCHEMA
from ordersynth.sources.orders import export_orders, load_order_lines, read_order_export
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_table

_NUM_BATCHES = 3

CURRENT_ORDERS_SQL = """
SELECT * FROM order_log
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY received_at DESC) = 1
"""


def delivery_count(spark: SparkSession, tables: str) -> DataFrame:
    """Count the rows in the order log."""
    return read_table(spark, tables, "order_log").agg(count("*").alias("row_count"))


DELIVERY_COUNT_SQL = "SELECT count(*) AS row_count FROM order_log"


def deliveries_by_order_time(spark: SparkSession, tables: str) -> DataFrame:
    """Sort the order log globally by order timestamp, then by order ID."""
    return sort_evenly(read_table(spark, tables, "order_log"), ["datetime", "order_id"])


DELIVERIES_BY_ORDER_TIME_SQL = "SELECT * FROM order_log ORDER BY datetime, order_id"


def combined_orders(spark: SparkSession, tables: str) -> DataFrame:
    """Union the order log and the base orders on their common columns, keeping duplicates."""
    base_orders = parse_numeric_column(
        read_table(spark, tables, "base_orders"), "price"
    )
    return (
        read_table(spark, tables, "order_log")
        .select(*RAW_ORDER_SCHEMA)
        .union(base_orders.select(*RAW_ORDER_SCHEMA))
    )


COMBINED_ORDERS_SQL = f"""
SELECT * EXCLUDE (order_id, received_at) FROM order_log
UNION ALL BY NAME SELECT * REPLACE ({PRICE_NUMBER_SQL} AS price) FROM base_orders
"""


def exported_orders(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export the order log as CSV sorted by order ID, then read the export back."""
    output = output or create_scratch_path(spark, "export")
    export_orders(
        read_table(spark, tables, "order_log"), output, single_file=single_file
    )
    return read_order_export(spark, output)


EXPORTED_ORDERS_SQL = "SELECT * EXCLUDE (received_at) FROM order_log"


def loaded_order_lines(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    fraction_digits: int = 3,
) -> DataFrame:
    """Load raw CSV lines into a typed table, quarantine malformed ones, and return each line's status.

    Timestamps must have ``fraction_digits`` fractional-second digits; this library's exports use six.
    """
    output = output or create_scratch_path(spark, "load")
    raw_lines = read_table(spark, tables, "export_lines")
    parsed_df = load_order_lines(
        raw_lines, f"{output}/orders", f"{output}/quarantine", fraction_digits
    )
    return parsed_df.select("line_id", "status", *ORDER_COLUMNS)


_TYPED_FIELDS = ", ".join(
    f"CASE status WHEN 'ok' THEN f[{position}]::{dtype.removesuffix('_ntz')} END AS {name}"
    for position, (name, dtype) in enumerate(ORDER.items(), start=1)
)
LOADED_ORDER_LINES_SQL = rf"""
WITH split AS (
    SELECT line_id, raw_line,
           [CASE WHEN starts_with(x, '"') THEN replace(x[2:-2], '""', '"') ELSE nullif(x, '') END
            FOR x IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM export_lines),
judged AS (
    SELECT *, CASE
        WHEN coalesce(raw_line, '') = '' THEN 'blank'
        WHEN starts_with(raw_line, 'order_id,') THEN 'header'
        WHEN NOT regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){{16}}')
            THEN 'bad_shape'
        WHEN regexp_full_match(f[1], '\d{{1,18}}') AND regexp_full_match(f[6], '\d{{1,18}}')
            AND regexp_full_match(f[11], '\d{{1,18}}') AND regexp_full_match(f[14], '\d{{1,18}}')
            AND (f[9] IS NULL OR regexp_full_match(f[9], '\d+(\.\d+)?'))
            AND regexp_full_match(f[10], '\d{{4}}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{3}}')
            AND f[10] >= '0001'
            AND strftime(try_cast(f[10] AS TIMESTAMP), '%Y-%m-%dT%H:%M:%S.%g') = f[10] THEN 'ok'
        ELSE 'bad_value' END AS status
    FROM split)
SELECT line_id, status, {_TYPED_FIELDS} FROM judged
"""


def upserted_catalog(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Upsert scraped products in batches into a catalog table keyed by SKU and return the result."""
    store = CatalogStore(spark, output or create_scratch_path(spark, "catalog"))
    scrape_df = read_table(spark, tables, "product_scrape")
    for batch_id, batch_df in split_into_time_batches(
        scrape_df, "scraped_at", _NUM_BATCHES
    ):
        store.apply(batch_df, batch_id)
    return store.read(config)


UPSERTED_CATALOG_SQL = f"""
SELECT sku AS product_id, name AS product_name, product_category, {PRICE_NUMBER_SQL} AS price,
       first_seen, scraped_at AS last_seen
FROM (
    SELECT *, min(scraped_at) OVER (PARTITION BY sku) AS first_seen
    FROM ({CATEGORIZED_SCRAPE_SQL}) WHERE sku IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY sku
        ORDER BY scraped_at DESC, name NULLS LAST, price NULLS LAST, breadcrumb NULLS LAST) = 1)
"""


def merged_orders(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert the order log in batches into a table of current orders and return the result."""
    store = OrderStore(spark, output or create_scratch_path(spark, "orders"))
    order_log = read_table(spark, tables, "order_log")
    for batch_id, batch_df in split_into_time_batches(
        order_log, "received_at", _NUM_BATCHES
    ):
        store.apply(batch_df, batch_id)
    return store.read()


MERGED_ORDERS_SQL = f"""
SELECT * FROM ({CURRENT_ORDERS_SQL})
JOIN (SELECT order_id, min(received_at) AS first_received_at FROM order_log GROUP BY order_id)
USING (order_id)
"""
