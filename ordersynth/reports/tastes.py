"""Product preference reports by country. Inputs have one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lower,
    row_number,
    year,
)

from ordersynth.config import PAID, DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.joins import lookup
from ordersynth.sources.scratch import materialize


def compute_regional_lift(orders: DataFrame) -> DataFrame:
    """Compute each category's share of a country's orders and its lift over the global share."""
    valid_orders = orders.filter(
        (col("country") != "") & (col("product_category") != "")
    )
    counts = valid_orders.groupBy(
        lower("country").alias("country"), "product_category"
    ).agg(
        count("*").alias("order_count"), count_distinct("customer_id").alias("buyers")
    )
    counts = with_totals = materialize(counts, "country-categories")
    for dimension in ("country", "product_category"):
        totals = counts.groupBy(dimension).agg(
            F.sum("order_count").alias(f"_{dimension}")
        )
        with_totals = lookup(with_totals, totals, [dimension], like=counts)
    share = col("order_count") / col("_country")
    global_share = col("_product_category") / counts.agg(F.sum("order_count")).scalar()
    lift = (share / global_share).alias("lift")
    return with_totals.select(*counts.columns, share.alias("share"), lift)


def rank_best_sellers_by_country(
    orders: DataFrame, top_n: int = 10, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ``top_n`` products by paid units for each country and year.

    Out-of-range quantities are excluded so they cannot distort the ranking. Spark applies the rank
    filter in each task before the window shuffle, which avoids sorting all of a country's rows.
    """
    paid_orders = orders.filter(
        (col("payment_txn_success") == PAID)
        & isnotnull("product_id")
        & col("qty").between(*config.qty_range)
    )
    group_keys = lower("country").alias("country"), year("datetime").alias("order_year")
    sales = paid_orders.groupBy(*group_keys, "product_id").agg(
        F.sum("qty").alias("units"), count_distinct("customer_id").alias("buyers")
    )
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        desc("units"), "product_id"
    )
    return (
        sales.withColumn("sales_rank", row_number().over(rank_window))
        .filter(col("sales_rank") <= top_n)
        .select("country", "order_year", "sales_rank", "product_id", "units", "buyers")
    )
