"""Queries that fit models to scraped products and current orders and return results for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import dayofmonth

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.models import (
    affinity,
    categories,
    forecast,
    lookalike,
    scorecards,
    segments,
)
from ordersynth.operators.raking import rake
from ordersynth.quality.defects import has_injected_defect
from ordersynth.queries.dimensions import product_catalog
from ordersynth.sources.files import StoragePath
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_current_orders, read_table

_SCRAPE_HOLDOUT_START = date(2024, 12, 10)
_HOLDOUT_DAYS_OF_MONTH = (5, 10, 15, 20, 25, 30)


def affinity_mix_estimate(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Estimate each country's mixture weights over the overlapping candidate pools."""
    orders = read_current_orders(spark, tables, "country", "product_id")
    return affinity.estimate_pool_mix(
        orders, product_catalog(spark, tables, config), config=config
    )


def margin_calibration(spark: SparkSession, tables: str) -> DataFrame:
    """Rake base order weights toward the order log's city, category and payment type marginals."""
    margin_columns = ["city", "product_category", "payment_type"]
    base_orders = read_table(spark, tables, "base_orders").select(
        "payment_txn_id", *margin_columns
    )
    weighted_df = rake(
        base_orders, read_table(spark, tables, "order_log"), margin_columns, sweeps=10
    )
    return weighted_df.select("payment_txn_id", "weight")


def learned_product_category(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Predict a category for each scraped row using a model trained on names and descriptions."""
    scrape_df = read_table(spark, tables, "product_scrape")
    return categories.predict_categories(scrape_df, _SCRAPE_HOLDOUT_START, config)


def order_volume_forecast(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Forecast hourly order counts for the configured period's last quarter from earlier orders."""
    orders = read_current_orders(spark, tables, "datetime")
    cutoff = config.quarter_start(0)
    return forecast.forecast_hourly_orders(orders, config.start, cutoff, config.end)


def customer_taste_segments(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster customers into six segments by the product categories they purchase."""
    orders = read_current_orders(spark, tables, "customer_id", "product_category")
    return segments.segment_customers(orders)


def order_anomaly_scores(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return an unsupervised anomaly score and an injected-defect flag for each order."""
    orders = read_current_orders(spark, tables, *scorecards.ANOMALY_COLUMNS)
    scored_df = scorecards.score_anomalies(orders)
    return scored_df.select(
        "order_id", has_injected_defect(config).alias("defective"), "score"
    )


def dataset_discriminator(spark: SparkSession, tables: str) -> DataFrame:
    """Score how likely each holdout order is to come from the order log rather than the base orders.

    The holdout set contains the orders from every fifth day of the month.
    """
    columns = "payment_txn_id", *scorecards.SIMILARITY_COLUMNS
    datasets = {
        "log": read_current_orders(spark, tables, *columns),
        "base": read_table(spark, tables, "base_orders").select(*columns),
    }
    is_holdout = dayofmonth("datetime").isin(*_HOLDOUT_DAYS_OF_MONTH)
    scored_df = scorecards.discriminate_datasets(datasets, is_holdout)
    return scored_df.select("source", "order_id", "payment_txn_id", "score")


def lookalike_orders(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sample one new order per shopper from distributions fitted to the logged orders.

    The first run saves the distributions under ``output``. Later runs reuse them without reading the log.
    """
    model_path = (
        StoragePath(spark, output or create_scratch_path(spark, "lookalike")) / "habits"
    )
    if model_path.exists():
        distributions = lookalike.read_distributions(spark, str(model_path))
    else:
        orders = read_current_orders(spark, tables, *lookalike.DISTRIBUTION_COLUMNS)
        distributions = lookalike.fit_distributions(orders, str(model_path), config)
    return lookalike.draw_lookalike_orders(
        read_table(spark, tables, "shoppers"), distributions, config.seed
    )
