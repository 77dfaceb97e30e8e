"""Product co-purchase analysis. All counts are exact and include every customer.

Counting shared buyers is quadratic in basket size (distinct products per customer), so customers
with the largest baskets are handled separately. Each of these bulk buyers gets one bit in a
per-product bitmask and is counted by intersecting two masks. A pair with ``k`` shared buyers only
needs the smallest of their baskets to become a candidate, so each product is pruned from its
``k - 1`` largest bulk baskets, which eliminates the largest baskets entirely. The remaining
products in each basket are paired in tiles of bounded size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_position,
    bit_count,
    bit_or,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ordersynth.functions.constants import constant_array
from ordersynth.operators.joins import lookup
from ordersynth.operators.sizing import estimate_sort_partitions
from ordersynth.sources.scratch import materialize

BULK_BUYERS = 63
PRODUCTS_PER_PART = 256


def rank_also_bought_products(
    orders: DataFrame, top_n: int = 10, least_shared: int = 3
) -> DataFrame:
    """Rank each product's ``top_n`` related products with at least ``least_shared`` shared buyers.

    ``similarity`` is the Jaccard index of the two buyer sets, with ties broken by the smaller
    ``related_id``. Repeat purchases count once, and rows with a null ID are ignored.
    """
    if least_shared < 1:
        raise ValueError("related products must share at least one buyer")
    pairs = _compute_buyer_overlaps(orders, least_shared)
    directed_pairs = array(
        struct(col("one").alias("product_id"), col("other").alias("related_id")),
        struct(col("other").alias("product_id"), col("one").alias("related_id")),
    )
    similarity = col("shared_buyers") / (col("buyers") - col("shared_buyers"))
    rank_window = Window.partitionBy("product_id").orderBy(
        desc("similarity"), "related_id"
    )
    return (
        pairs.select(
            inline(directed_pairs), "shared_buyers", similarity.alias("similarity")
        )
        .withColumn("related_rank", row_number().over(rank_window))
        .filter(col("related_rank") <= top_n)
        .select(
            "product_id", "related_rank", "related_id", "shared_buyers", "similarity"
        )
    )


def _compute_buyer_overlaps(orders: DataFrame, least_shared: int) -> DataFrame:
    """Return one row per related pair, with ``shared_buyers`` and the sum of both ``buyers``."""
    purchases = materialize(
        orders.select("customer_id", "product_id").dropna().distinct(), "bought"
    )
    purchases = purchases.withColumn("bit", _bulk_buyer_bit(purchases))
    products = purchases.groupBy("product_id").agg(
        count("*").alias("buyers"), bit_or("bit").alias("mask")
    )
    eligible_products = products.filter(col("buyers") >= least_shared)
    eligible_purchases = lookup(purchases, eligible_products, ["product_id"], "inner")
    is_regular_buyer = col("bit") == 0
    larger_basket_count = bit_count(col("mask").bitwiseAND(col("bit") - 1))
    baskets = eligible_purchases.filter(
        is_regular_buyer | (larger_basket_count >= least_shared - 1)
    )

    pairs = _generate_basket_pairs(materialize(baskets, "baskets")).groupBy(
        col("one.product_id").alias("one"),
        col("other.product_id").alias("other"),
        (col("one.buyers") + col("other.buyers")).alias("buyers"),
        bit_count(col("one.mask").bitwiseAND(col("other.mask"))).alias("bulk"),
    )
    pair_counts = pairs.agg(count_if(is_regular_buyer).alias("ordinary"))
    overlaps = pair_counts.withColumn("shared_buyers", col("ordinary") + col("bulk"))
    return overlaps.filter(col("shared_buyers") >= least_shared)


def _bulk_buyer_bit(purchases: DataFrame) -> Column:
    """Return the customer's bit flag (lowest for the largest basket), or 0 for a regular buyer."""
    basket_sizes = purchases.groupBy("customer_id").count()
    bulk_buyers = (
        basket_sizes.orderBy(desc("count"), "customer_id").limit(BULK_BUYERS).collect()
    )
    ids = constant_array([row.customer_id for row in bulk_buyers], "bigint")
    bits = constant_array(
        [0, *(1 << index for index in range(len(bulk_buyers)))], "bigint"
    )
    return bits[array_position(ids, col("customer_id")).cast("int")]


def _generate_basket_pairs(baskets: DataFrame) -> DataFrame:
    """Generate each basket's pairs (``one`` < ``other``), one tile per pair of hash buckets."""
    bucket_counts = baskets.groupBy("customer_id").agg(
        ceil(count("*") / PRODUCTS_PER_PART).alias("parts")
    )
    bucketed = lookup(
        baskets, bucket_counts.filter("parts > 1"), ["customer_id"]
    ).fillna(1, ["parts"])
    bucketed = bucketed.withColumn("part", pmod(xxhash64("product_id"), "parts"))
    replicated = bucketed.withColumn(
        "partner", explode(sequence(lit(0), col("parts") - 1))
    )
    replicated = replicated.withColumns(
        {"low": least("part", "partner"), "high": greatest("part", "partner")}
    )

    # Tiles are small but explode into many pairs, so Spark must not coalesce partitions by size.
    tile_keys = ["customer_id", "bit", "low", "high"]
    entries = collect_list(struct("product_id", "buyers", "mask", "part")).alias(
        "entries"
    )
    tiles = (
        replicated.repartition(estimate_sort_partitions(baskets), *tile_keys)
        .groupBy(*tile_keys)
        .agg(entries)
    )
    pairs = tiles.withColumn("one", explode("entries")).withColumn(
        "other", explode("entries")
    )
    belongs_to_tile = (col("low") == col("high")) | (
        col("one.part") != col("other.part")
    )
    is_ordered = col("one.product_id") < col("other.product_id")
    return pairs.filter(belongs_to_tile & is_ordered).select("bit", "one", "other")
