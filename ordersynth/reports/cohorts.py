"""Customer cohort retention. Inputs have one row per order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, posexplode, sequence, when

from ordersynth.config import PAID, DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import start_of
from ordersynth.functions.values import is_finite
from ordersynth.sources.scratch import materialize


def compute_cohort_retention(
    orders: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute monthly retention by cohort (first paid month), through the last month with sales.

    Any paid order makes a customer active, but revenue requires a valid price and quantity.
    Orders are pre-aggregated by customer and month, so each window has one row per calendar month.
    """
    is_valid = (
        col("qty").between(*config.qty_range) & is_finite("price") & (col("price") > 0)
    )
    order_value = when(is_valid, col("price") * col("qty")).otherwise(0.0)
    customer_months = (
        orders.filter(col("payment_txn_success") == PAID)
        .groupBy("customer_id", start_of("month", "datetime").alias("_month"))
        .agg(F.sum(order_value).alias("revenue"))
        .withColumn(
            "cohort_month", F.min("_month").over(Window.partitionBy("customer_id"))
        )
    )
    cohort_activity = customer_months.groupBy("cohort_month", "_month").agg(
        count("*").alias("active_customers"), F.sum("revenue").alias("revenue")
    )
    cohort_activity = materialize(cohort_activity, "cohort-months")

    cohorts = cohort_activity.filter(col("_month") == col("cohort_month")).select(
        "cohort_month",
        col("active_customers").alias("cohort_size"),
        cohort_activity.agg(F.max("_month")).scalar().alias("_last"),
    )
    months = sequence("cohort_month", "_last", expr("INTERVAL 1 MONTH"))
    date_spine = cohorts.select("*", posexplode(months).alias("month_no", "_month"))
    filled = date_spine.join(cohort_activity, ["cohort_month", "_month"], "left")
    running_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_month").orderBy("month_no")
    )
    return filled.fillna(0, ["active_customers", "revenue"]).select(
        "cohort_month",
        "month_no",
        "cohort_size",
        "active_customers",
        (col("active_customers") / col("cohort_size")).alias("retention"),
        "revenue",
        (running_revenue / col("cohort_size")).alias("revenue_per_customer"),
    )
