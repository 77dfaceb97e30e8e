"""Audit and repair data quality defects in orders. Inputs must have one row per order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    lower,
    try_element_at,
    when,
)

from ordersynth.config import FAILED, PAID, DEFAULT_CONFIG, UNCATEGORIZED, ShopConfig
from ordersynth.functions.calendar import start_of
from ordersynth.functions.values import (
    any_of,
    most_frequent,
    holds,
    is_blank,
    is_finite,
)
from ordersynth.operators.joins import Dimension
from ordersynth.schemas import ORDER_COLUMNS
from ordersynth.session import run_concurrently
from ordersynth.sources.parquet import store_or_verify
from ordersynth.sources.scratch import materialize


def has_injected_defect(config: ShopConfig = DEFAULT_CONFIG) -> Column:
    """Return a predicate for orders that show any of the four defects the generator injects."""
    has_empty_field = (col("product_category") == "") | (col("payment_type") == "")
    return holds(
        _has_lowercase_country(config)
        | ~col("qty").between(*config.qty_range)
        | has_empty_field
    )


def audit_defects(orders: DataFrame, config: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Count defective orders per month, by defect type and overall."""
    outcome = col("payment_txn_success")
    missing_reason = is_blank("failure_reason")
    defect_conditions = {
        "lower_country": _has_lowercase_country(config),
        "odd_qty": ~col("qty").between(*config.qty_range),
        "blank_category": is_blank("product_category"),
        "blank_payment": is_blank("payment_type"),
        "bad_price": ~holds(is_finite("price") & (col("price") > 0)),
        "bad_outcome": ~holds(outcome == when(missing_reason, PAID).otherwise(FAILED)),
    }
    return orders.groupBy(start_of("month", "datetime").alias("month_start")).agg(
        count("*").alias("order_count"),
        *(
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
        count_if(any_of(defect_conditions.values())).alias("faulty_orders"),
    )


def repair_orders(orders: DataFrame, config: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fix recoverable defects and add a ``status``: ``clean``, ``repaired`` or ``quarantined``.

    Configured countries are normalized to their canonical casing, and a blank category is imputed
    with the product's most frequent category. A blank payment method or an out-of-range quantity
    cannot be recovered: it is set to null and the order is quarantined.
    """
    missing_category = is_blank("product_category")
    counts = (
        orders.filter(~missing_category)
        .groupBy("product_id", "product_category")
        .count()
    )
    top_categories = counts.groupBy("product_id").agg(
        most_frequent("product_category", "count").alias("_usual")
    )
    category_dim = Dimension(materialize(top_categories, "categories"), ["product_id"])
    joined = category_dim.lookup_where(orders, missing_category)

    country_map = create_map(
        *(lit(s) for name in config.countries for s in (name.lower(), name))
    )
    country = coalesce(try_element_at(country_map, lower("country")), "country")
    needs_repair = missing_category | ~country.eqNullSafe(col("country"))
    status = when(_is_unrepairable(config), "quarantined").when(
        needs_repair, "repaired"
    )
    original_category = when(~missing_category, col("product_category"))
    repairs = {
        "country": country,
        "product_category": coalesce(original_category, "_usual", lit(UNCATEGORIZED)),
        "payment_type": when(~is_blank("payment_type"), col("payment_type")),
        "qty": when(col("qty").between(*config.qty_range), col("qty")),
        "status": status.otherwise("clean"),
    }
    return joined.withColumns(repairs).drop("_usual")


def repair_and_store(
    orders: DataFrame,
    table_path: str,
    quarantine_path: str,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write clean and repaired orders to the table, and quarantine the rest unmodified.

    Returns the result of :func:`repair_orders`.
    """
    orders = materialize(orders.select(*ORDER_COLUMNS), "orders")
    repaired = repair_orders(orders, config)
    valid_orders = repaired.filter(col("status") != "quarantined").drop("status")
    run_concurrently(
        orders.sparkSession,
        lambda: store_or_verify(valid_orders, table_path),
        lambda: store_or_verify(
            orders.filter(_is_unrepairable(config)), quarantine_path
        ),
    )
    return repaired


def _has_lowercase_country(config: ShopConfig) -> Column:
    return col("country").isin(*(name.lower() for name in config.countries))


def _is_unrepairable(config: ShopConfig) -> Column:
    return is_blank("payment_type") | ~holds(col("qty").between(*config.qty_range))
