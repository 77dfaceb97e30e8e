"""Upsert products and orders into tables that hold the latest version of each record.

Both tables resolve versions by record timestamp, so batches may arrive out of order, overlap, or
be replayed.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, struct

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import timestamp_ntz_literal
from ordersynth.functions.text import parse_number
from ordersynth.functions.values import checksum, nulls_last
from ordersynth.operators.versions import get_latest_versions
from ordersynth.plans.catalog import category_from_breadcrumb
from ordersynth.schemas import TABLE_SCHEMAS, to_ddl
from ordersynth.sources.files import StoragePath
from ordersynth.sources.merged_table import MergedTable, batch_folder
from ordersynth.sources.parquet import store_if_absent

_LISTING_COLUMNS = ("name", "price", "breadcrumb")
_STORED_PRODUCT_SCHEMA = dict.fromkeys(("sku", *_LISTING_COLUMNS), "string") | {
    "first_seen": "timestamp_ntz",
    "last_seen": "timestamp_ntz",
}
_STORED_ORDER_SCHEMA = TABLE_SCHEMAS["order_log"] | {
    "first_received_at": "timestamp_ntz"
}


class CatalogStore:
    """Stores the latest scraped listing per SKU. Rows with a null SKU are written to ``rejects``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark, path, to_ddl(_STORED_PRODUCT_SCHEMA), _get_latest_listings, "sku"
        )
        self.rejects = StoragePath(spark, path) / "rejects"

    def apply(self, scrape: DataFrame, batch_id: int | str) -> None:
        """Upsert a batch of products, skipping the batch if it was already applied.

        Rows rejected by an earlier batch are not written to ``rejects`` again.
        """
        if self._table.has_batch(batch_id):
            return
        rejected = scrape.filter(isnull("sku"))
        if existing_reject_paths := [
            str(self.rejects / name) for name in self.rejects.names()
        ]:
            reader = scrape.sparkSession.read.schema(scrape.schema)
            rejected = rejected.exceptAll(reader.parquet(*existing_reject_paths))
        store_if_absent(rejected, self.rejects, batch_folder(batch_id))
        updates = scrape.withColumns(
            dict.fromkeys(("first_seen", "last_seen"), col("scraped_at"))
        )
        self._table.apply(
            updates.filter(isnotnull("sku")).select(*_STORED_PRODUCT_SCHEMA), batch_id
        )

    def read(self, config: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
        """Return the catalog. Listings are stored raw, so rule changes apply to all rows on read."""
        return self._table.read().select(
            col("sku").alias("product_id"),
            col("name").alias("product_name"),
            category_from_breadcrumb(config).alias("product_category"),
            parse_number("price").alias("price"),
            "first_seen",
            "last_seen",
        )


class OrderStore:
    """Stores the latest version of each order and the time the order was first received."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = MergedTable(
            spark,
            path,
            to_ddl(_STORED_ORDER_SCHEMA),
            _get_latest_deliveries,
            "order_id",
        )

    def apply(self, order_log: DataFrame, batch_id: int | str) -> None:
        """Upsert a batch of orders, skipping the batch if it was already applied."""
        updates = order_log.withColumn("first_received_at", col("received_at"))
        self._table.apply(updates.select(*_STORED_ORDER_SCHEMA), batch_id)

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self._table.read()


def split_into_time_batches(
    df: DataFrame, time_col: str, num_batches: int
) -> Iterator[tuple[str, DataFrame]]:
    """Split ``df`` into ``num_batches`` equal intervals of the non-null ``time_col``, oldest first.

    Each batch id combines its position with a checksum of the whole input, so an interrupted
    backfill resumes where it stopped, while input that differs in any value is treated as new.
    """
    min_time, max_time, input_checksum = df.agg(
        F.min(time_col), F.max(time_col), checksum(*df.columns)
    ).first()
    for index in range(num_batches if min_time else 0):
        start, end = (
            min_time + (max_time - min_time) * step / num_batches
            for step in (index, index + 1)
        )
        batch = df.filter(col(time_col) >= timestamp_ntz_literal(start))
        if index < num_batches - 1:
            batch = batch.filter(col(time_col) < timestamp_ntz_literal(end))
        yield f"{input_checksum}_{index + 1}of{num_batches}", batch


def _get_latest_listings(rows: DataFrame) -> DataFrame:
    last_seen_desc = expr("TIMESTAMP_NTZ '1970-01-01' - last_seen")
    merged = rows.groupBy("sku").agg(
        F.min(struct(last_seen_desc, nulls_last(*_LISTING_COLUMNS).alias("listing")))[
            "listing"
        ].alias("_listing"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    listing_fields = (f"_listing.{name}" for name in _LISTING_COLUMNS)
    return merged.select("sku", *listing_fields, "first_seen", "last_seen")


def _get_latest_deliveries(rows: DataFrame) -> DataFrame:
    first_received_at = F.min("first_received_at")
    return get_latest_versions(
        rows, "order_id", "received_at", first_received_at=first_received_at
    )
