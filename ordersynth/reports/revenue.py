"""Reports on paid revenue and revenue lost to failed payments. Inputs have one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lag,
    lit,
    lower,
    sequence,
    try_divide,
    when,
)

from ordersynth.config import FAILED, PAID, DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import month_factor, start_of
from ordersynth.functions.values import most_frequent, is_finite, fill_unknown
from ordersynth.operators.prepare import parse_numeric_column
from ordersynth.plans.catalog import deduplicate_products
from ordersynth.sources.scratch import materialize


def compute_paid_revenue_by_quarter(
    orders: DataFrame, catalog: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute paid revenue by category and quarter from seasonally discounted catalog prices.

    Orders are pre-aggregated by product and month to avoid join skew: even the most popular product
    contributes only one row per month.
    """
    monthly = (
        orders.filter(col("payment_txn_success") == PAID)
        .groupBy("product_id", start_of("month", "datetime").alias("_month"))
        .agg(count("*").alias("_orders"), F.sum("qty").alias("_units"))
    )
    priced = monthly.join(
        parse_numeric_column(deduplicate_products(catalog), "price"),
        "product_id",
        "left",
    )
    revenue = (
        col("price") * month_factor("_month", config.seasonal_factors) * col("_units")
    )
    quarter = start_of("quarter", "_month").alias("quarter_start")
    return priced.groupBy("product_category", quarter).agg(
        F.sum("_orders").alias("paid_orders"),
        F.sum(when(isnull("price"), col("_orders")).otherwise(0)).alias(
            "unpriced_orders"
        ),
        F.sum("_units").alias("units"),
        coalesce(F.sum(revenue), lit(0.0)).alias("revenue"),
    )


def summarize_payment_outcomes(orders: DataFrame) -> DataFrame:
    """Summarize failure rate, lost revenue and top failure reason by country and payment method.

    Subtotal rows have null in the rolled-up columns; blank countries and methods are ``unknown``.
    """
    is_failed = col("payment_txn_success") == FAILED
    reason = when(is_failed & (col("failure_reason") != ""), col("failure_reason"))
    lost_revenue = when(
        is_failed & is_finite("price"), col("price") * col("qty")
    ).otherwise(0.0)
    base_totals = orders.groupBy(
        fill_unknown(lower("country")).alias("country"),
        fill_unknown("payment_type").alias("payment_type"),
        reason.alias("_reason"),
    ).agg(
        count("*").alias("_orders"),
        count_if(is_failed).alias("_failed"),
        F.sum(lost_revenue).alias("_lost"),
    )
    grouping_sets = [["country", "payment_type"], ["country"], ["payment_type"], []]
    by_reason = base_totals.groupingSets(
        [[*keys, "_reason"] for keys in grouping_sets],
        "country",
        "payment_type",
        "_reason",
    ).agg(*(F.sum(name).alias(name) for name in ("_orders", "_failed", "_lost")))
    return by_reason.groupBy("country", "payment_type").agg(
        F.sum("_orders").alias("order_count"),
        F.sum("_failed").alias("failed_orders"),
        (F.sum("_failed") / F.sum("_orders")).alias("failure_rate"),
        F.sum("_lost").alias("lost_revenue"),
        most_frequent("_reason", "_failed").alias("top_reason"),
    )


def compute_monthly_trend(
    orders: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly paid revenue, 3-month moving average and year-over-year ratio by category.

    Months without sales are zero-filled, and each window has one row per calendar month.
    """
    valid_sales = orders.filter(
        (col("payment_txn_success") == PAID)
        & col("qty").between(*config.qty_range)
        & is_finite("price")
        & (col("price") > 0)
    )
    monthly = valid_sales.groupBy(
        fill_unknown("product_category").alias("product_category"),
        start_of("month", "datetime").alias("month_start"),
    ).agg(
        count("*").alias("order_count"),
        F.sum(col("price") * col("qty")).alias("revenue"),
    )
    monthly = materialize(monthly, "monthly-revenue")

    months = sequence(
        F.min("month_start"), F.max("month_start"), expr("INTERVAL 1 MONTH")
    )
    categories = monthly.select("product_category").distinct()
    date_spine = categories.withColumn("_months", monthly.agg(months).scalar())
    date_spine = date_spine.select(
        "product_category", explode("_months").alias("month_start")
    )
    filled = date_spine.join(monthly, date_spine.columns, "left").fillna(
        0, ["order_count", "revenue"]
    )

    category_window = Window.partitionBy("product_category").orderBy("month_start")
    return filled.withColumns(
        {
            "moving_revenue": avg("revenue").over(category_window.rowsBetween(-2, 0)),
            "year_ratio": try_divide(
                "revenue", lag("revenue", 12).over(category_window)
            ),
        }
    )
