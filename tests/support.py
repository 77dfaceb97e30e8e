"""Shared test helpers for table I/O, row comparison and statistical assertions."""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from ordersynth.schemas import TABLE_SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def data_folder(scale_factor: str) -> str:
    """Return the test data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def write_tables(data_dir: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    """Write every table in ``TABLE_SCHEMAS``; tables with no rows supplied are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(data_dir)


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file using the named table's schema."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in TABLE_SCHEMAS[name].items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def table_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows with PyArrow, independently of Spark."""
    return pq.read_table(Path(data_dir, f"{name}.parquet")).to_pylist()


def read_latest_orders(data_dir: str) -> list[dict]:
    """Return the latest record for each order, computed without Spark."""
    records = sorted(
        table_rows(data_dir, "order_log"), key=lambda row: row["received_at"]
    )
    return list({row["order_id"]: row for row in records}.values())


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
            name
        )
    return connection


def to_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, within a floating-point tolerance."""

    def sort_key(row: tuple) -> tuple[list[str], list[str]]:
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            both_nan = math.isnan(left) and math.isnan(right)
            return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
        return left == right

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows of ``df`` match a DuckDB query over the same tables."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        expected_types = [
            SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        expected_schema = list(zip(expected.columns, expected_types, strict=True))
        assert df.dtypes == expected_schema, f"{df.dtypes} != {expected_schema}"
        assert_same_rows(df.collect(), expected.fetchall())


def assert_count_near(count: int, trials: int, probability: float) -> None:
    """Assert that a binomial count is within five standard deviations, plus two, of its mean."""
    mean = trials * probability
    stddev = math.sqrt(trials * probability * (1 - probability))
    assert abs(count - mean) <= 5 * stddev + 2, f"{count} is far from {mean:.1f}"


def assert_distributed(values: Iterable, weights: Mapping) -> None:
    """Assert that only positively weighted values occur, roughly in proportion to their weights."""
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert counts and all(
        weights.get(value, 0) > 0 for value in counts
    ), f"unexpected in {counts}"
    for value, weight in weights.items():
        assert_count_near(counts[value], counts.total(), weight / total_weight)


def physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark: SparkSession, settings: Mapping[str, str]):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
