"""Order traffic reports by time and location. Inputs have one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    hour,
    isnotnull,
    lit,
    lower,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    unix_date,
    when,
)

from ordersynth.config import DEFAULT_CONFIG
from ordersynth.functions.calendar import day_of, day_type
from ordersynth.operators.joins import lookup


def compute_hourly_traffic(orders: DataFrame) -> DataFrame:
    """Count orders for each of the 24 hours of the day, by lowercased country and day type."""
    group_keys = lower("country").alias("country"), day_type("datetime").alias(
        "day_type"
    )
    hourly_counts = orders.groupBy(*group_keys, hour("datetime").alias("_hour")).count()
    day_type_stats = hourly_counts.groupBy("country", "day_type").agg(
        map_from_entries(collect_list(struct("_hour", "count"))).alias("_by_hour"),
        F.sum("count").alias("_total"),
        F.max("count").alias("_peak"),
    )
    all_hours = day_type_stats.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    )
    order_count = coalesce(try_element_at("_by_hour", "hour_of_day"), lit(0))
    return all_hours.select(
        "country",
        "day_type",
        "hour_of_day",
        order_count.alias("order_count"),
        (order_count / col("_total")).alias("share"),
        (order_count == col("_peak")).alias("is_peak"),
    )


def compute_orders_per_capita(orders: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute orders, distinct buyers and orders per 100,000 residents for each served city.

    Cities with the same name and country are combined. Countries are matched case-insensitively.
    """
    join_keys = ["city", "_country"]
    cities = (
        locations.filter(isnotnull("city"))
        .groupBy("city", "country")
        .agg(F.sum("population").alias("population"))
        .withColumn("_country", lower("country"))
    )
    orders = orders.withColumn("_country", lower("country"))
    order_counts = (
        lookup(orders, cities.select(*join_keys), join_keys, "semi")
        .groupBy(*join_keys)
        .agg(
            count("*").alias("order_count"),
            count_distinct("customer_id").alias("buyers"),
        )
    )
    population = col("population")
    per_100k = when(population > 0, col("order_count") * 100_000.0 / population)
    city_stats = cities.join(order_counts, join_keys, "left").fillna(
        0, ["order_count", "buyers"]
    )
    return city_stats.drop("_country").withColumn("orders_per_100k", per_100k)


def find_repeat_purchase_series(
    orders: DataFrame,
    interval_days: int = DEFAULT_CONFIG.repeat_every_days,
    min_dates: int = 3,
) -> DataFrame:
    """Find gap-free series in which a customer buys the same product every ``interval_days`` days.

    Orders are pre-aggregated by date, so each window partition has at most one row per interval,
    regardless of how many orders the customer placed.
    """
    daily_counts = (
        orders.filter(isnotnull("product_id"))
        .groupBy("customer_id", "product_id", day_of("datetime").alias("_date"))
        .count()
        .withColumn("_phase", pmod(unix_date("_date"), lit(interval_days)))
    )
    partition_keys = "customer_id", "product_id", "_phase"
    row_number = F.row_number().over(
        Window.partitionBy(*partition_keys).orderBy("_date")
    )
    with_run_id = daily_counts.withColumn(
        "_run", unix_date("_date") - row_number * interval_days
    )
    series = with_run_id.groupBy(*partition_keys, "_run").agg(
        F.min("_date").alias("first_date"),
        F.max("_date").alias("last_date"),
        count("*").alias("date_count"),
        F.sum("count").alias("order_count"),
    )
    return series.filter(col("date_count") >= min_dates).drop("_phase", "_run")
