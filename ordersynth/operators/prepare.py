"""Prepare raw inputs for dimension tables: conform columns, filter, rank and clean."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last

from ordersynth.functions.text import parse_number
from ordersynth.functions.values import ColumnOrName, any_of, as_column


def require_columns(df: DataFrame, columns: Iterable[str], description: str) -> None:
    """Raise ``ValueError`` if any columns are missing, naming the input and each missing column."""
    present = {name.lower() for name in df.columns}
    if missing := [name for name in columns if name.lower() not in present]:
        raise ValueError(f"{description} lacks the columns {', '.join(missing)}")


def conform(df: DataFrame, columns: Mapping[str, ColumnOrName]) -> DataFrame:
    """Select, rename, cast and order columns in one projection: ``{new name: source}``."""
    return df.select(
        *(as_column(source).alias(name) for name, source in columns.items())
    )


def filter_prefix(df: DataFrame, column: str, prefixes: Iterable[str]) -> DataFrame:
    """Keep rows where ``column`` starts with any prefix. Supports Parquet predicate pushdown."""
    return df.filter(any_of(col(column).startswith(prefix) for prefix in prefixes))


def top_k(df: DataFrame, by: str, k: int, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Return the top ``k`` rows by ``by`` descending, then ``tiebreak`` ascending, nulls last."""
    return df.orderBy(desc_nulls_last(by), *map(asc_nulls_last, tiebreak)).limit(k)


def parse_numeric_column(df: DataFrame, column: str) -> DataFrame:
    """Parse strings such as ``$1,299.00`` as doubles. Malformed values become null."""
    return df.withColumn(column, parse_number(column))
