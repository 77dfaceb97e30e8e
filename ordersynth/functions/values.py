"""Column helpers for predicates, null handling and hashing."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)

ColumnOrName = Column | str

UNKNOWN = "unknown"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column. Return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(or_, list(conditions) or [lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(and_, list(conditions) or [lit(True)])


def holds(condition: Column) -> Column:
    """Return the condition with nulls coalesced to false."""
    return coalesce(condition, lit(False))


def is_finite(number: ColumnOrName) -> Column:
    """Check that the number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(number) < float("inf")


def is_blank(text: ColumnOrName) -> Column:
    """Return true if the text is null or empty."""
    return coalesce(text, lit("")) == ""


def fill_unknown(text: ColumnOrName) -> Column:
    """Replace nulls and empty strings with ``unknown``."""
    return when(is_blank(text), UNKNOWN).otherwise(as_column(text))


def fingerprint(*columns: ColumnOrName) -> Column:
    """Compute a 64-bit hash of the column values and their null flags."""
    return xxhash64(*columns, *map(isnull, columns))


def most_frequent(value: ColumnOrName, count: ColumnOrName) -> Column:
    """Aggregate to the non-null value with the highest count, breaking ties by smallest value."""
    sort_key = struct(-as_column(count), as_column(value).alias("value"))
    return F.min(when(isnotnull(value), sort_key))["value"]


def nulls_last(*columns: str) -> Column:
    """Build a sort key for ``min_by`` that compares the columns in order, with nulls last."""
    return struct(*(field for name in columns for field in (isnull(name), name)))


def checksum(*columns: ColumnOrName) -> Column:
    """Aggregate all rows into a checksum string that is independent of row order."""
    hash_sum = F.sum(fingerprint(*columns).cast("decimal(38, 0)"))
    return md5(concat_ws(" ", F.count("*"), hash_sum))
