"""Sampling and random assignment queries over the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.draws import RandomDraws
from ordersynth.operators.assign import assign_random, assign_weighted
from ordersynth.operators.sampling import resample_to_size, sample_n
from ordersynth.plans import dataset
from ordersynth.plans.catalog import PRODUCT_COLUMNS, ProductSampler
from ordersynth.plans.extract import extract_customers
from ordersynth.queries.dimensions import product_catalog
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_table

# Populations above this limit are treated as errors in the source data.
_MAX_POPULATION = 2**31 - 1


def repeat_buyers(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sample shoppers with equal probability to be repeat buyers."""
    return dataset.repeat_buyers(read_table(spark, tables, "shoppers"), config)


def sampled_deliveries(
    spark: SparkSession,
    tables: str,
    size: int = 4000,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Sample exactly ``size`` order log rows, treating duplicates as separate candidates."""
    return sample_n(read_table(spark, tables, "order_log"), size, config.seed)


def resampled_orders(
    spark: SparkSession,
    tables: str,
    size: int = 10_000,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Resample the base orders with replacement to an expected row count of ``size``."""
    draws = RandomDraws(config.seed, ["payment_txn_id"])
    return resample_to_size(read_table(spark, tables, "base_orders"), size, draws)


def shoppers_in_random_cities(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each shopper a ``world_cities`` row uniformly at random."""
    shoppers = read_table(spark, tables, "shoppers").select("customer_id")
    return assign_random(
        shoppers, _read_world_cities(spark, tables), _per_customer(config)
    )


def shoppers_by_population(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each shopper a random city from ``world_cities``, weighted by population."""
    shoppers = read_table(spark, tables, "shoppers").select("customer_id")
    cities = _read_world_cities(spark, tables).filter(
        col("population") <= _MAX_POPULATION
    )
    return assign_weighted(shoppers, cities, "population", _per_customer(config))


def shoppers_with_products(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Assign each shopper a catalog product, weighted by their country's category preferences."""
    shoppers = read_table(spark, tables, "shoppers").select("customer_id", "country")
    sampler = ProductSampler(product_catalog(spark, tables, config), config)
    assignments = sampler.assign(shoppers, _per_customer(config))
    return assignments.select("customer_id", "country", *PRODUCT_COLUMNS)


def customer_extract(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write 10% of each country's shoppers with their orders and products; return the counts."""
    table_names = "shoppers", "order_log", "product_scrape"
    sources = (read_table(spark, tables, name) for name in table_names)
    output = output or create_scratch_path(spark, "extract")
    return extract_customers(*sources, output, seed=config.seed).summary()


def _per_customer(config: ShopConfig) -> RandomDraws:
    return RandomDraws(config.seed, ["customer_id"])


def _read_world_cities(spark: SparkSession, tables: str) -> DataFrame:
    cities = read_table(spark, tables, "world_cities")
    population = col("population").try_cast("long").alias("population")
    return cities.select(col("city_ascii").alias("city"), "country", population)
