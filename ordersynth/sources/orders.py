"""Order I/O: CSV exports, raw line parsing and delivery log deduplication."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    expr,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    transform,
    when,
)

from ordersynth.functions.values import all_of, is_blank
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.operators.versions import get_latest_versions
from ordersynth.schemas import ORDER, ORDER_COLUMNS, to_ddl
from ordersynth.session import run_concurrently
from ordersynth.sources.csv import read_csv, write_csv
from ordersynth.sources.parquet import store_or_overwrite
from ordersynth.sources.scratch import materialize

LATE_AFTER_HOURS = 24

# Matches one field and its trailing comma, anchored at the end of the previous match. Possessive
# quantifiers let lines of any length match without backtracking.
_NEXT_FIELD_PATTERN = r'\G("(?:[^"]++|"")*+"|[^",]*+),'


def export_orders(orders: DataFrame, path: str, *, single_file: bool = False) -> None:
    """Write orders as CSV with a header, sorted by ``order_id``, overwriting any prior export."""
    write_csv(
        orders.select(*ORDER_COLUMNS),
        path,
        order_by=["order_id"],
        single_file=single_file,
    )


def read_order_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an export using the order schema. A malformed record fails the read."""
    return read_csv(spark, path, schema=to_ddl(ORDER), line_end="\n")


def get_current_orders(order_log: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and ``columns`` (default: all) from each order's latest delivery."""
    columns = columns or ORDER_COLUMNS[1:]
    deliveries = order_log.select("order_id", *columns, "received_at")
    return get_latest_versions(deliveries, "order_id", "received_at").drop(
        "received_at"
    )


def is_late() -> Column:
    """Return a predicate for deliveries received more than a day after the order was placed."""
    return expr(f"received_at > datetime + INTERVAL {LATE_AFTER_HOURS} HOURS")


def parse_order_lines(lines: DataFrame, fraction_digits: int = 3) -> DataFrame:
    """Parse each ``raw_line``, adding a ``status`` and typed order columns (null unless ``ok``).

    The other statuses are ``blank``, ``header``, ``bad_shape`` (not sixteen correctly quoted fields)
    and ``bad_value`` (a number or timestamp not in the export format). Spark's CSV parser would
    accept stray quotes, signs and padding. Timestamps must have exactly ``fraction_digits``
    fractional digits: three in Spark's default format, six in this library's exports.
    """
    line, fields = col("raw_line"), col("_fields")
    tokenized = lines.withColumn(
        "_fields",
        regexp_extract_all(concat(line, lit(",")), lit(_NEXT_FIELD_PATTERN), 1),
    )
    is_well_formed = (size(fields) == len(ORDER)) & (array_join(fields, ",") == line)
    unquoted = tokenized.select(
        *lines.columns,
        is_well_formed.alias("_well_shaped"),
        transform(fields, _unquote).alias("_texts"),
    )
    values = {name: get("_texts", position) for position, name in enumerate(ORDER)}
    has_valid_values = all_of(
        _matches_type_format(dtype, values[name], fraction_digits)
        for name, dtype in ORDER.items()
        if dtype != "string"
    )
    status = (
        when(is_blank(line), "blank")
        .when(line.startswith("order_id,"), "header")
        .when(~col("_well_shaped"), "bad_shape")
        .when(has_valid_values, "ok")
        .otherwise("bad_value")
    )
    is_ok = col("status") == "ok"
    typed_columns = (
        when(is_ok, values[name].try_cast(dtype)).alias(name)
        for name, dtype in ORDER.items()
    )
    return unquoted.withColumn("status", status).select(
        *lines.columns, "status", *typed_columns
    )


def load_order_lines(
    lines: DataFrame, table_path: str, quarantine_path: str, fraction_digits: int = 3
) -> DataFrame:
    """Load valid lines into a typed table and quarantine malformed ones, overwriting both outputs.

    Returns every line with its status, as :func:`parse_order_lines` does, but keeps the raw text
    only for malformed lines.
    """
    is_malformed = col("status").isin("bad_shape", "bad_value")
    raw_line = when(is_malformed, col("raw_line"))
    parsed = parse_order_lines(repartition_if_small(lines), fraction_digits)
    parsed = materialize(parsed.withColumn("raw_line", raw_line), "order-lines")
    orders = parsed.filter(col("status") == "ok").select(*ORDER_COLUMNS)
    malformed_lines = parsed.filter(is_malformed).select(*lines.columns, "status")
    run_concurrently(
        lines.sparkSession,
        lambda: store_or_overwrite(orders, table_path),
        lambda: store_or_overwrite(malformed_lines, quarantine_path),
    )
    return parsed


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    unescaped = when(field.startswith('"'), replace(inner, lit('""'), lit('"')))
    return unescaped.when(field != "", field)


def _matches_type_format(dtype: str, value: Column, fraction_digits: int) -> Column:
    if dtype == "bigint":
        return value.rlike(r"\A\d{1,18}\z")
    if dtype == "double":
        return value.isNull() | value.rlike(r"\A\d++(?:\.\d++)?\z")
    timestamp_pattern = (
        rf"\A(?!0000)\d\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{{{fraction_digits}}}\z"
    )
    return value.rlike(timestamp_pattern) & value.try_cast(dtype).isNotNull()
