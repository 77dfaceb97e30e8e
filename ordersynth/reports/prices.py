"""Order prices compared with each product's median price. Inputs have one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, isnotnull, month, when, year

from ordersynth.functions.values import is_finite, fill_unknown
from ordersynth.operators.joins import lookup
from ordersynth.operators.medians import group_medians
from ordersynth.sources.scratch import materialize


def find_price_outliers(
    orders: DataFrame, factor: float = 10, min_orders: int = 5
) -> DataFrame:
    """Return orders priced over ``factor`` times above or below their product's exact median."""
    prices = orders.filter(isnotnull("product_id") & is_finite("price"))
    prices = materialize(prices.select("order_id", "product_id", "price"), "prices")
    price = col("price")
    median = col("median_price")
    medians = group_medians(prices, ["product_id"], "price", "median_price")
    medians = medians.filter((col("value_count") >= min_orders) & (median > 0)).drop(
        "value_count"
    )

    is_high = price > median * factor
    is_low = price < median / factor
    joined = lookup(
        prices, materialize(medians, "usual-prices"), ["product_id"], "inner"
    )
    return joined.filter(is_high | is_low).withColumn(
        "direction", when(is_high, "high").otherwise("low")
    )


def compute_seasonal_price_ratios(orders: DataFrame) -> DataFrame:
    """Compute median and mean ratios of price to yearly product median, by category and month."""
    prices = orders.filter(
        isnotnull("product_id") & is_finite("price") & (col("price") > 0)
    )
    prices = prices.select(
        "product_id",
        year("datetime").alias("_year"),
        fill_unknown("product_category").alias("product_category"),
        month("datetime").alias("month_of_year"),
        "price",
    )
    prices = materialize(prices, "prices")
    product_year_keys = ["product_id", "_year"]
    season_keys = ["product_category", "month_of_year"]
    yearly_medians = group_medians(prices, product_year_keys, "price", "_usual").drop(
        "value_count"
    )
    joined = lookup(
        prices, materialize(yearly_medians, "usual-prices"), product_year_keys, "inner"
    )
    ratio = (col("price") / col("_usual")).alias("_ratio")
    ratios = materialize(joined.select(*season_keys, ratio), "price-ratios")

    means = ratios.groupBy(*season_keys).agg(avg("_ratio").alias("mean_ratio"))
    medians = group_medians(ratios, season_keys, "_ratio", "median_ratio")
    count = col("value_count").alias("order_count")
    return medians.join(means, season_keys).select(
        *season_keys, count, "median_ratio", "mean_ratio"
    )
