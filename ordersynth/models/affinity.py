"""Estimating each country's mixture weights over overlapping product pools from its orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    bool_or,
    col,
    collect_list,
    isnotnull,
    lit,
    lower,
    posexplode,
    sort_array,
    struct,
)

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.constants import constant_array
from ordersynth.plans.catalog import pool_conditions
from ordersynth.sources.scratch import materialize


def estimate_pool_mix(
    orders: DataFrame,
    catalog: DataFrame,
    iterations: int = 50,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Fit a mixture of uniform distributions over the non-empty pools for each lowercased country.

    Expectation-maximisation (EM) depends only on which pools contain each order's product. Orders
    are therefore aggregated once by pool membership, and all iterations run on the few resulting
    counts per country.
    """
    pools = pool_conditions(config)
    membership = array(
        *(bool_or(is_member).cast("int") for is_member in pools.values())
    )
    products = catalog.filter(isnotnull("product_id")).groupBy("product_id")
    products = materialize(products.agg(membership.alias("_pools")), "pool-members")
    totals = products.agg(
        *(F.sum(col("_pools")[pool]) for pool in range(len(pools)))
    ).first()
    sizes = [total or 0 for total in totals]

    sales = orders.groupBy(lower("country").alias("country"), "product_id").count()
    country_counts = (
        sales.join(products, "product_id")
        .groupBy("country", "_pools")
        .agg(F.sum("count").alias("_orders"))
        .groupBy("country")
        .agg(
            F.sum("_orders").alias("order_count"),
            sort_array(collect_list(struct("_pools", "_orders"))).alias("_counts"),
        )
    )
    num_nonempty = sum(size > 0 for size in sizes)
    initial_weights = constant_array(
        (1 / num_nonempty if size else 0.0 for size in sizes), "double"
    )
    steps = array_repeat(lit(0), iterations)
    fitted = aggregate(
        steps, initial_weights, lambda weights, _: _em_step(weights, sizes)
    )
    weights = country_counts.select("*", posexplode(fitted).alias("_pool", "_mix"))
    pool = col("_pool")
    return weights.filter(constant_array(sizes, "bigint")[pool] > 0).select(
        "country",
        constant_array(pools, "string")[pool].alias("pool"),
        "order_count",
        F.round("_mix", 9).alias("weight"),
    )


def _em_step(weights: Column, sizes: Sequence[int]) -> Column:
    """Run one EM step: average the orders' pool responsibilities, proportional to weight / size."""
    pools = range(len(sizes))

    def add_responsibilities(acc: Column, group: Column) -> Column:
        joint_probs = [
            group["_pools"][pool] * weights[pool] / max(sizes[pool], 1)
            for pool in pools
        ]
        scale = group["_orders"] / col("order_count") / sum(joint_probs)
        return array(*(acc[pool] + joint_probs[pool] * scale for pool in pools))

    return aggregate(
        "_counts", constant_array([0.0] * len(sizes), "double"), add_responsibilities
    )
