"""Load denormalized orders into a star schema with customer and product dimensions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lower, max_by, struct, when

from ordersynth.operators.ids import HashedKey
from ordersynth.operators.joins import Dimension, lookup_dimensions
from ordersynth.session import run_concurrently
from ordersynth.sources.editions import SnapshotStore
from ordersynth.sources.scratch import ScratchTable, materialize


class StarSchema(NamedTuple):
    """Dimension and fact tables that join on ``customer_key`` and ``product_key``."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame

    def joined(self, *order_columns: str) -> DataFrame:
        """Select the given order columns and the foreign keys, and join both dimensions."""
        facts = self.orders.select(*order_columns, "customer_key", "product_key")
        customer_dim = Dimension(self.customers, ["customer_key"])
        return lookup_dimensions(
            facts, [customer_dim, Dimension(self.products, ["product_key"])]
        )


def load_star_schema(orders: DataFrame, output_path: str) -> StarSchema:
    """Publish denormalized orders (one row per order) as a star schema, replacing any earlier load.

    Each dimension attribute takes its latest non-empty value, ordered by time and then order id.
    Countries are lowercased. Orders without a product share one product row with null attributes.
    Surrogate keys are hashed from the natural keys, so the fact table needs no join to get them.
    """
    spark = orders.sparkSession
    staging_table = ScratchTable(orders, "orders")

    def build_dimension(
        natural_key: str, surrogate_key: str, **attributes: Column
    ) -> tuple[DataFrame, HashedKey]:
        latest_values = (
            _latest_non_empty(value).alias(name) for name, value in attributes.items()
        )
        dimension = materialize(
            staging_table.rows.groupBy(natural_key).agg(*latest_values), "members"
        )
        return dimension, HashedKey(dimension, natural_key, surrogate_key)

    customer_attrs = {name: col(name) for name in ("customer_name", "city")}
    has_product = isnotnull("product_id")
    product_attrs = {
        name: when(has_product, col(name))
        for name in ("product_name", "product_category")
    }
    (customers, customer_key), (products, product_key) = run_concurrently(
        spark,
        lambda: build_dimension(
            "customer_id", "customer_key", **customer_attrs, country=lower("country")
        ),
        lambda: build_dimension("product_id", "product_key", **product_attrs),
    )
    keyed_orders = product_key.add_to(customer_key.add_to(staging_table.rows))
    tables = StarSchema(
        customer_key.add_to(customers),
        product_key.add_to(products),
        keyed_orders.drop(*customers.columns, *products.columns),
    )
    published = SnapshotStore(spark, output_path).publish(tables._asdict())
    staging_table.drop()
    return StarSchema(**published)


def read_star_schema(spark: SparkSession, path: str) -> StarSchema:
    """Read the tables from the latest completed load at ``path``."""
    return StarSchema(*SnapshotStore(spark, path).read(*StarSchema._fields))


def _latest_non_empty(column: Column) -> Column:
    return max_by(column, when(column != "", struct("datetime", "order_id")))
