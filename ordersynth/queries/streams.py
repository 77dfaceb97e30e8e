"""Streaming jobs, backfilled from a stored table in micro-batches.

Rerunning with the same ``output`` directory resumes an interrupted backfill from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.queries.attributes import REPEATED_ORDERS_SQL
from ordersynth.queries.deliveries import CURRENT_ORDERS_SQL
from ordersynth.queries.dimensions import product_catalog
from ordersynth.schemas import TABLE_SCHEMAS, to_ddl
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_table, table_path
from ordersynth.streaming.job import StreamJob
from ordersynth.streaming.orders import OrderDedup, OrderSynthesis
from ordersynth.streaming.summaries import (
    DailyRevenue,
    PaymentFailureWatch,
    RecurrenceSchedule,
)


def stream_order_synthesis(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Generate complete, priced orders from the stream of product picks."""
    output_dir = output or create_scratch_path(spark, "synthesis")
    shoppers = read_table(spark, tables, "shoppers")
    job = OrderSynthesis(
        spark, output_dir, shoppers, product_catalog(spark, tables, config), config
    )
    return _backfill(job, tables, "product_picks")


def stream_order_dedup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the order stream, dropping redelivered records and keeping amended versions."""
    job = OrderDedup(spark, output or create_scratch_path(spark, "dedup"))
    return _backfill(job, tables, "order_log")


STREAM_ORDER_DEDUP_SQL = "SELECT DISTINCT * EXCLUDE (received_at) FROM order_log"


def stream_recurrence_due(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Maintain a schedule of units due for recurring base orders, by product and week."""
    job = RecurrenceSchedule(
        spark, output or create_scratch_path(spark, "schedule"), config
    )
    return _backfill(job, tables, "base_orders")


STREAM_RECURRENCE_DUE_SQL = f"""
SELECT product_id, date_trunc('week', datetime)::DATE AS week_start, count(*) AS repeats,
       sum(qty)::BIGINT AS units, min(datetime) AS first_due
FROM ({REPEATED_ORDERS_SQL})
WHERE occurrence > 0 AND payment_txn_success = 'Y' AND product_id IS NOT NULL GROUP BY ALL
"""


def stream_daily_category_revenue(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Maintain daily paid revenue by category, handling late, duplicate and amended orders."""
    job = DailyRevenue(spark, output or create_scratch_path(spark, "revenue"))
    return _backfill(job, tables, "order_log")


STREAM_DAILY_CATEGORY_REVENUE_SQL = f"""
SELECT datetime::DATE AS order_date,
       coalesce(nullif(product_category, ''), 'unknown') AS product_category,
       count(*) AS order_count, count(*) FILTER (payment_txn_success = 'Y') AS paid_orders,
       coalesce(sum(price * qty) FILTER (payment_txn_success = 'Y' AND isfinite(price)), 0)
           AS revenue
FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL
"""


def stream_payment_failure_rate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Monitor each payment method's failure rate over seven-day sliding windows."""
    job = PaymentFailureWatch(spark, output or create_scratch_path(spark, "failures"))
    return _backfill(job, tables, "order_log")


STREAM_PAYMENT_FAILURE_RATE_SQL = """
WITH windowed AS (
    SELECT datetime::DATE - to_days(unnest([0, 1, 2, 3, 4, 5, 6])) AS window_start,
           coalesce(nullif(payment_type, ''), 'unknown') AS payment_type,
           received_at > datetime + INTERVAL 24 HOURS AS late, payment_txn_success = 'N' AS failed
    FROM (SELECT DISTINCT * FROM order_log))
SELECT window_start, payment_type, count(*) FILTER (NOT late) AS attempts,
       count(*) FILTER (NOT late AND failed) AS failures, count(*) FILTER (late) AS late_deliveries,
       failures / nullif(attempts, 0) AS failure_rate,
       attempts >= 20 AND failure_rate >= 0.4 AS alert
FROM windowed GROUP BY window_start, payment_type
"""


def _backfill(job: StreamJob, tables: str, name: str) -> DataFrame:
    return job.backfill(table_path(tables, name), to_ddl(TABLE_SCHEMAS[name]))
