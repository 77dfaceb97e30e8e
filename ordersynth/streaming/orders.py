"""Append-only streaming jobs that synthesize orders from picks and deduplicate redeliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct, to_json
from pyspark.sql.streaming import DataStreamWriter

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.joins import Dimension
from ordersynth.operators.prepare import parse_numeric_column
from ordersynth.operators.temporal import seasonal_adjust
from ordersynth.plans.catalog import deduplicate_products
from ordersynth.plans.orders import ATTRIBUTE_COLUMNS, add_order_attributes
from ordersynth.schemas import ORDER, ORDER_COLUMNS, TABLE_SCHEMAS, to_ddl
from ordersynth.sources.merged_table import batch_folder
from ordersynth.sources.parquet import store_if_absent
from ordersynth.sources.scratch import materialize
from ordersynth.streaming.history import DeduplicatingSink
from ordersynth.streaming.job import StreamJob

_CUSTOMER_COLUMNS = ("customer_name", "city", "country")
_PRICED_ORDER_SCHEMA = (
    TABLE_SCHEMAS["product_picks"]
    | {
        name: ORDER[name]
        for name in (*_CUSTOMER_COLUMNS, "product_name", "product_category")
    }
    | {"list_price": "double", "price": "double"}
    | {name: ORDER[name] for name in ATTRIBUTE_COLUMNS}
)


class OrderSynthesis(StreamJob):
    """Enrich picks into complete, priced orders; an unmatched customer or product yields nulls.

    Random values are derived from the pick id, so results do not depend on batching. Each batch is
    committed atomically to its own directory and skipped on replay.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        customers: DataFrame,
        catalog: DataFrame,
        config: ShopConfig = DEFAULT_CONFIG,
    ) -> None:
        super().__init__(spark, folder)
        products = materialize(
            parse_numeric_column(deduplicate_products(catalog), "price"), "products"
        )
        self._products = Dimension(products, ["product_id"])
        self._customers = Dimension(
            customers.select("customer_id", *_CUSTOMER_COLUMNS), ["customer_id"]
        )
        self._config = config
        self._output = self.folder / "orders"

    def result(self) -> DataFrame:
        """Return one order per pick."""
        df = self.spark.read.schema(to_ddl(_PRICED_ORDER_SCHEMA)).parquet(
            str(self._output)
        )
        return df.select(*_PRICED_ORDER_SCHEMA)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._write_batch)

    def _write_batch(self, picks: DataFrame, batch_id: int) -> None:
        enriched_df = picks
        for dimension in (self._customers, self._products):
            enriched_df = dimension.narrowed_to(picks).lookup(enriched_df, like=picks)
        priced_df = enriched_df.withColumn("list_price", col("price"))
        orders = add_order_attributes(priced_df, "pick_id", self._config)
        orders = seasonal_adjust(
            orders, "price", "datetime", self._config.seasonal_factors
        )
        store_if_absent(
            orders.select(*_PRICED_ORDER_SCHEMA), self._output, batch_folder(batch_id)
        )


class OrderDedup(StreamJob):
    """Append each distinct order record once. An amended order counts as a separate record."""

    def result(self) -> DataFrame:
        """Return the distinct records, without their delivery timestamps."""
        df = self.spark.read.schema(to_ddl(ORDER)).parquet(str(self.folder / "orders"))
        return df.select(*ORDER_COLUMNS)

    def _writer(self, stream: DataFrame) -> DataStreamWriter:
        # Normalize first: JSON would distinguish -0.0 from 0.0 and drop timestamp microseconds.
        normalized = {
            "price": col("price") + 0.0,
            "datetime": col("datetime").cast("string"),
        }
        record = struct(
            *(normalized.get(name, col(name)).alias(name) for name in ORDER_COLUMNS)
        )
        sink = DeduplicatingSink(
            self.spark, str(self.folder / "seen"), to_json(record), self._append
        )
        return stream.select(*ORDER_COLUMNS).writeStream.foreachBatch(sink)

    def _append(self, records: DataFrame, batch_id: int) -> None:
        store_if_absent(records, self.folder / "orders", batch_folder(batch_id))
