"""Load the five raw CSV inputs into typed tables and compute control totals for reconciliation."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    char_length,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    raise_error,
    regexp_replace,
    struct,
    trim,
    when,
)

from ordersynth.functions.values import is_finite
from ordersynth.schemas import TABLE_SCHEMAS
from ordersynth.session import run_concurrently
from ordersynth.sources.editions import SnapshotStore
from ordersynth.sources.inputs import InputPaths, read_input

_NUMERIC_TYPES = ("bigint", "double")


def load_inputs(
    spark: SparkSession,
    paths: InputPaths,
    output: str,
    read_options: Mapping[str, Mapping[str, Any]] | None = None,
) -> dict[str, DataFrame]:
    """Publish all rows and columns of the inputs as five tables, replacing any previous load.

    ``read_options`` maps input names to ``read_csv`` options that override that input's defaults.
    Coordinates and populations are cast to numbers; other columns remain strings. A missing input,
    missing required column or malformed number fails the load and leaves the previous one intact.
    """
    read_options = read_options or {}
    if unknown := sorted(set(read_options) - set(InputPaths._fields)):
        raise ValueError(f"there is no input {' and no '.join(unknown)}")

    def read_typed_input(name: str) -> DataFrame:
        df = read_input(spark, name, getattr(paths, name), **read_options.get(name, {}))
        numeric_columns = {
            column: _number(name, column, dtype)
            for column, dtype in TABLE_SCHEMAS[name].items()
            if column in df.columns and dtype in _NUMERIC_TYPES
        }
        return df.withColumns(numeric_columns)

    tables = run_concurrently(
        spark, *(partial(read_typed_input, name) for name in InputPaths._fields)
    )
    return SnapshotStore(spark, output).publish(
        dict(zip(InputPaths._fields, tables, strict=True))
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of control totals per table and column, in a single pass over each table.

    All columns get ``row_count`` and ``null_count``. String columns also get ``multiline_count``
    (values containing a CR or LF) and ``text_length`` (in code points). Numeric columns get
    ``number_sum``, the sum of their finite values.
    """

    def compute_table_totals(name: str, df: DataFrame) -> DataFrame:
        totals = array(
            *(_build_column_totals(column, dtype) for column, dtype in df.dtypes)
        ).alias("totals")
        return df.agg(totals).select(lit(name).alias("input_name"), inline("totals"))

    return reduce(
        DataFrame.union, (compute_table_totals(name, df) for name, df in tables.items())
    )


def _number(table: str, column: str, dtype: str) -> Column:
    """Parse a string column as a number, with blanks as null. Integers may end in ``.0``."""
    text = trim(col(column).cast("string"))
    number = regexp_replace(text, r"^([+-]?\d+)\.0*$", "$1").try_cast(dtype)
    error_message = concat(lit(f"{column} of {table} is no {dtype}: "), text)
    return when(number.isNull() & (text != ""), raise_error(error_message)).otherwise(
        number
    )


def _build_column_totals(column: str, dtype: str) -> Column:
    value = col(f"`{column.replace('`', '``')}`")
    multiline_count = text_length = number_sum = lit(None)
    if dtype == "string":
        multiline_count = count_if(value.contains("\n") | value.contains("\r"))
        text_length = coalesce(F.sum(char_length(value)), lit(0))
    elif dtype in _NUMERIC_TYPES:
        number = value.cast("double")
        number_sum = coalesce(F.sum(when(is_finite(number), number)), lit(0.0))
    return struct(
        lit(column).alias("column_name"),
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("null_count"),
        multiline_count.cast("long").alias("multiline_count"),
        text_length.cast("long").alias("text_length"),
        number_sum.cast("double").alias("number_sum"),
    )
