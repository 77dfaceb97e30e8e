"""Readers for the generator's five raw inputs: a product scrape, three city lists and a name list.

Each input is a CSV file or directory, or a Parquet table if its path ends in ``.parquet``. The
``layout`` options, such as ``multiline`` and ``escape``, are passed through to ``read_csv``.
By default only the scrape is read as multiline, so that large lists can be split across tasks.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordersynth.operators.prepare import require_columns
from ordersynth.session import run_concurrently
from ordersynth.sources.csv import read_csv

REQUIRED_COLUMNS = {
    "product_scrape": ("name", "price", "sku", "breadcrumb"),
    "us_cities": ("city_ascii", "population"),
    "canada_cities": ("city_ascii", "population", "postal"),
    "world_cities": ("city_ascii", "population", "country"),
    "customer_names": ("customer_name",),
}
MULTILINE_INPUTS = ("product_scrape",)


class InputPaths(NamedTuple):
    """Paths to the raw inputs."""

    product_scrape: str
    us_cities: str
    canada_cities: str
    world_cities: str
    customer_names: str


@dataclass(frozen=True)
class RawInputs:
    """The raw inputs as DataFrames."""

    product_scrape: DataFrame
    us_cities: DataFrame
    canada_cities: DataFrame
    world_cities: DataFrame
    customer_names: DataFrame


def read_inputs(
    spark: SparkSession,
    paths: InputPaths,
    multiline: Collection[str] = MULTILINE_INPUTS,
    **layout: Any,
) -> RawInputs:
    """Read all five inputs, failing fast if a file or required column is missing.

    ``multiline`` lists the inputs whose values may span lines.
    """
    steps = (
        partial(INPUT_READERS[name], spark, path, multiline=name in multiline, **layout)
        for name, path in paths._asdict().items()
    )
    return RawInputs(*run_concurrently(spark, *steps))


def read_input(spark: SparkSession, name: str, path: str, **layout: Any) -> DataFrame:
    """Read the named input and validate its required columns. CSV columns are read as strings."""
    if path.rstrip("/").endswith(".parquet"):
        df = spark.read.parquet(path)
    else:
        column_names = REQUIRED_COLUMNS[name] if name == "customer_names" else None
        default_options = {"names": column_names, "multiline": name in MULTILINE_INPUTS}
        df = read_csv(spark, path, **default_options | layout)
    require_columns(df, REQUIRED_COLUMNS[name], f"the input {name} at {path}")
    return df


def read_scrape(spark: SparkSession, path: str, **layout: Any) -> DataFrame:
    """Read a product scrape: multiline CSV with a header, with all columns as strings."""
    return read_input(spark, "product_scrape", path, **layout)


def read_cities(
    spark: SparkSession, path: str, name: str = "us_cities", **layout: Any
) -> DataFrame:
    """Read a city list, selecting the required columns by name and casting population to double.

    The types are known, so no schema inference pass is needed.
    """
    cities = read_input(spark, name, path, **layout).select(*REQUIRED_COLUMNS[name])
    return cities.withColumn("population", col("population").try_cast("double"))


def read_names(spark: SparkSession, path: str, **layout: Any) -> DataFrame:
    """Read a name list: headerless CSV with the customer name in the first column."""
    return read_input(spark, "customer_names", path, **layout).select("customer_name")


INPUT_READERS = {
    "product_scrape": read_scrape,
    "us_cities": read_cities,
    "canada_cities": partial(read_cities, name="canada_cities"),
    "world_cities": partial(read_cities, name="world_cities"),
    "customer_names": read_names,
}
