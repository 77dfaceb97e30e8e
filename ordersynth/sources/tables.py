"""Readers for the tables in the shop's data directory.

Each table is stored as ``<name>.parquet``. The five raw inputs may be ``<name>.csv`` instead, and a
generator export named ``order_log.csv`` may be used as the delivery log. Each path can be a single
file or a directory of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordersynth.schemas import TABLE_SCHEMAS, to_ddl
from ordersynth.sources.files import StoragePath
from ordersynth.sources.inputs import INPUT_READERS, RawInputs
from ordersynth.sources.orders import get_current_orders, read_order_export


def table_path(data_dir: str, name: str, suffix: str = "parquet") -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.{suffix}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from Parquet with its declared schema, falling back to CSV where supported."""
    parquet_path, csv_path = (
        StoragePath(spark, table_path(data_dir, name, suffix))
        for suffix in ("parquet", "csv")
    )
    csv_reader = {**INPUT_READERS, "order_log": _read_export_as_log}.get(name)
    if csv_reader and not parquet_path.exists() and csv_path.exists():
        return csv_reader(spark, str(csv_path))
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(str(parquet_path))


def read_input_tables(spark: SparkSession, data_dir: str) -> RawInputs:
    """Read the generator's five raw inputs."""
    return RawInputs(
        **{name: read_table(spark, data_dir, name) for name in INPUT_READERS}
    )


def read_current_orders(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read ``order_id`` and ``columns`` (default: all) from each order's latest delivery."""
    return get_current_orders(read_table(spark, data_dir, "order_log"), *columns)


def _read_export_as_log(spark: SparkSession, path: str) -> DataFrame:
    return read_order_export(spark, path).withColumn("received_at", col("datetime"))
