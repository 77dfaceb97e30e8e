"""Convert Python collections to Spark constants in a single call, regardless of their size."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from ordersynth.schemas import to_ddl


def constant_array(values: Iterable[Any], element_type: str) -> Column:
    """Build an array that Catalyst constant-folds into one literal. Fail on a type mismatch."""
    json_literal = lit(json.dumps(list(values)))
    return from_json(json_literal, f"array<{element_type}>", {"mode": "FAILFAST"})


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame of literal rows that is evaluated without Python workers."""
    records = (dict(zip(schema, row, strict=True)) for row in rows)
    return spark.range(0, 1, 1, 1).select(
        inline(constant_array(records, f"struct<{to_ddl(schema)}>"))
    )
