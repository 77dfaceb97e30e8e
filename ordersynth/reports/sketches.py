"""Single-pass approximate aggregations over all delivered rows, using fixed-size sketches.

Sketches are merged in two stages, so no single task merges a sketch from every input partition.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    lower,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from ordersynth.functions.calendar import start_of
from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import is_finite, fill_unknown

# A theta sketch of 2^14 entries is exact up to that many values, and has a standard error of 0.8%.
_THETA_LOG_ENTRIES = 14

# A KLL sketch of this size has a normalized rank error below 0.02% with 99% confidence.
_KLL_SIZE = 16_384

_NUM_MERGE_GROUPS = 256


def estimate_distinct_buyers(df: DataFrame) -> DataFrame:
    """Estimate distinct customers by category and month, with subtotals and a grand total.

    Totals are unions of the per-group sketches, so the input is scanned once. Theta sketches are
    unaffected by row order and duplicate values.
    """
    partial_sketches = _group_by_salted_keys(
        df,
        fill_unknown("product_category").alias("product_category"),
        start_of("month", "datetime").alias("month_start"),
    ).agg(
        count("*").alias("_rows"),
        theta_sketch_agg("customer_id", _THETA_LOG_ENTRIES).alias("_buyers"),
    )
    return partial_sketches.cube("product_category", "month_start").agg(
        F.sum("_rows").alias("row_count"),
        theta_sketch_estimate(theta_union_agg("_buyers", _THETA_LOG_ENTRIES)).alias(
            "buyers"
        ),
    )


def estimate_order_value_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of order value (price times quantity) for each lowercased country."""
    priced_orders = df.filter(is_finite("price"))
    partial_sketches = _group_by_salted_keys(
        priced_orders, lower("country").alias("country")
    ).agg(
        count("*").alias("_rows"),
        kll_sketch_agg_double(col("price") * col("qty"), _KLL_SIZE).alias("_sketch"),
    )
    merged_sketch = kll_merge_agg_double("_sketch", _KLL_SIZE)
    ranks = constant_array((percentile / 100 for percentile in percentiles), "double")
    country_quantiles = partial_sketches.groupBy("country").agg(
        F.sum("_rows").alias("row_count"),
        constant_array(percentiles, "int").alias("percentile"),
        kll_sketch_get_quantile_double(merged_sketch, ranks).alias("order_value"),
    )
    exploded = country_quantiles.select(
        "country", "row_count", inline(arrays_zip("percentile", "order_value"))
    )
    return exploded.select("country", "percentile", "row_count", "order_value")


def find_frequent_products(df: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find all products with at least ``min_share`` of the rows, and none with under half of that.

    The frequent-items sketch is sized for an error below a quarter of ``min_share``, and the
    threshold is the midpoint of the two bounds. Only sketches are shuffled, not product rows.
    """
    max_items_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    partial_sketches = _group_by_salted_keys(df.filter(isnotnull("product_id"))).agg(
        count("*").alias("_rows"),
        expr(f"approx_top_k_accumulate(product_id, {max_items_tracked})").alias(
            "_sketch"
        ),
    )
    # Without a grouping key, a task with no rows would emit an empty sketch, which Spark rejects.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(_sketch, {max_items_tracked})").alias("_sketch"),
        F.sum("_rows").alias("total_rows"),
    )
    top_items = merged.selectExpr(
        f"inline(approx_top_k_estimate(_sketch, {top_k}))", "total_rows"
    )
    frequent_items = top_items.filter(
        col("count") >= col("total_rows") * (0.75 * min_share)
    )
    return frequent_items.toDF("product_id", "estimated_rows", "total_rows")


def _group_by_salted_keys(df: DataFrame, *keys: Column) -> GroupedData:
    """Group by the keys plus a salt derived from the input partition ID."""
    salt = spark_partition_id() % _NUM_MERGE_GROUPS
    return df.withColumn("_group", salt).groupBy(*keys, "_group")
