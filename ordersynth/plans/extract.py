"""Extract a subset of customers, orders and products that preserves referential integrity."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ordersynth.functions.draws import RandomDraws
from ordersynth.operators.joins import lookup
from ordersynth.operators.sampling import filter_to_sampled_keys, sample_strata
from ordersynth.sources.parquet import store_or_verify
from ordersynth.sources.tables import table_path


@dataclass(frozen=True)
class Extract:
    """The three stored tables of an extract."""

    customers: DataFrame
    orders: DataFrame
    products: DataFrame

    def summary(self) -> DataFrame:
        """Count each customer's order rows and the product rows that those orders reference."""
        order_counts = self.orders.groupBy("customer_id", "product_id").agg(
            count("*").alias("_orders")
        )
        listing_counts = self.products.groupBy(col("sku").alias("product_id")).count()
        counts = (
            lookup(order_counts, listing_counts, ["product_id"], like=self.orders)
            .groupBy("customer_id")
            .agg(
                F.sum("_orders").alias("order_rows"),
                F.sum("count").alias("product_rows"),
            )
        )
        joined = self.customers.select("customer_id", "country").join(
            counts, "customer_id", "left"
        )
        return joined.fillna(0, ["order_rows", "product_rows"])


def extract_customers(
    customers: DataFrame,
    orders: DataFrame,
    scrape: DataFrame,
    output: str,
    one_in: int = 10,
    seed: int = 1,
) -> Extract:
    """Write a sample of one in ``one_in`` customers per country, with all their orders and products.

    The tables keep their source names, so jobs can be pointed at ``output`` instead.
    """
    draws = RandomDraws(seed, ["customer_id"])
    sampled_customers = sample_strata(customers, ["country"], one_in, draws)
    sampled_customers = store_or_verify(
        sampled_customers, table_path(output, "shoppers")
    )
    sampled_orders = filter_to_sampled_keys(orders, sampled_customers, one_in, draws)
    sampled_orders = store_or_verify(sampled_orders, table_path(output, "order_log"))
    skus = sampled_orders.select(col("product_id").alias("sku")).distinct()
    products = lookup(scrape, skus, ["sku"], "semi")
    return Extract(
        sampled_customers,
        sampled_orders,
        store_or_verify(products, table_path(output, "product_scrape")),
    )
