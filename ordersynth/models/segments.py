"""Customer segmentation by purchased product category.

Implements k-means with deterministic initialisation: one centroid at the mean customer profile and
one on each of the highest-variance categories. MLlib's k-means does not accept initial centroids,
and the ones it samples depend on partitioning. Profiles and centroids are stored in long format,
so the number of categories is unbounded; each iteration collects only two numbers per segment.

Each iteration co-locates a customer's rows (at most one per category) and labels them in place.
Joining the labels back instead would broadcast one row per customer on every iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, least, lit, struct

from ordersynth.functions.constants import constant_array, constant_table
from ordersynth.operators.joins import Dimension
from ordersynth.operators.prepare import top_k
from ordersynth.sources.scratch import ScratchTable, materialize

# Shares are fixed-point integers at this scale, so their sums do not depend on row order.
_SHARE_SCALE = 1_000_000

_CENTROID_SCHEMA = {"segment": "int", "product_category": "string", "centre": "bigint"}


def segment_customers(
    orders: DataFrame, num_segments: int = 6, tolerance: float = 0.0
) -> DataFrame:
    """Return the ``order_count`` and ``segment`` of each customer with categorised orders.

    Iterates until convergence or, if ``tolerance`` is set, until the relative improvement in fit
    is at most that value. The algorithm is deterministic, so the same orders always produce the
    same segments. ``orders`` must have one row per order.
    """
    profiles = materialize(_build_profiles(orders), "taste-profiles")
    centroids = ScratchTable(_init_centroids(profiles, num_segments), "centres")
    sq_norms, score = _squared_norms(centroids.rows), 0
    while True:
        assigned = _assign_nearest_centroid(profiles, centroids.rows, sq_norms)
        totals = ScratchTable(_sum_shares_by_segment(assigned), "segment-totals")
        sizes = dict(totals.rows.groupBy("segment").sum("members").collect())
        means = _compute_centroids(
            totals.rows, [sizes.get(segment, 0) for segment in range(num_segments)]
        )
        sq_norms = _squared_norms(means)
        # The score increases by as much as the within-cluster sum of squares decreases.
        prev_score = score
        score = sum(sizes[segment] * sq_norms[segment] for segment in sizes)
        if score - prev_score <= tolerance * prev_score:
            customers = assigned.filter("is_first").select(
                "customer_id", "order_count", "segment"
            )
            return materialize(customers, "segments")
        centroids.replace(means)
        totals.drop()


def _build_profiles(orders: DataFrame) -> DataFrame:
    """Compute each customer's ``share`` by category. ``is_first`` flags one row per customer."""
    category = col("product_category")
    customer_window = Window.partitionBy("customer_id")
    counts = (
        orders.filter(category != "").groupBy("customer_id", "product_category").count()
    )
    counts = counts.select(
        "*",
        F.sum("count").over(customer_window).alias("order_count"),
        (category == F.min(category).over(customer_window)).alias("is_first"),
    )
    share = expr(f"count * {_SHARE_SCALE} div order_count")
    return counts.withColumn("share", share).drop("count")


def _init_centroids(profiles: DataFrame, num_segments: int) -> DataFrame:
    num_customers = profiles.filter("is_first").count()
    share = col("share")
    category_stats = profiles.groupBy("product_category").agg(
        expr(f"sum(share) div {num_customers}").alias("centre"),
        F.sum((share * share).cast("decimal(38, 0)")).cast("double").alias("_squares"),
    )
    variance = col("_squares") / num_customers - col("centre") ** 2
    with_variance = category_stats.withColumn("_variance", variance)
    top_rows = top_k(
        with_variance, "_variance", num_segments - 1, ["product_category"]
    ).collect()
    one_hot = (
        (n, row.product_category, _SHARE_SCALE)
        for n, row in enumerate(top_rows, start=1)
    )
    mean_centroid = category_stats.select(lit(0), "product_category", "centre")
    return constant_table(profiles.sparkSession, one_hot, _CENTROID_SCHEMA).union(
        mean_centroid
    )


def _squared_norms(centroids: DataFrame) -> dict[int, int]:
    """Return the squared L2 norm of each segment's centroid."""
    return dict(
        sorted(centroids.groupBy("segment").agg(expr("sum(centre * centre)")).collect())
    )


def _assign_nearest_centroid(
    profiles: DataFrame, centroids: DataFrame, sq_norms: dict[int, int]
) -> DataFrame:
    """Add the ``segment`` of the nearest centroid to each customer's rows.

    The profile's own norm is the same for every centroid, so it is omitted from the distance.
    """
    sq_norms, window = sq_norms or {0: 0}, Window.partitionBy("customer_id")
    coordinates = (
        expr(f"sum(if(segment = {segment}, centre, 0)) AS _centre_{segment}")
        for segment in sq_norms
    )
    by_category = centroids.groupBy("product_category").agg(*coordinates)
    dimension = Dimension(by_category, ["product_category"], transient=True)
    # A broadcast join preserves partitioning, so shuffle before the join widens the rows.
    joined = dimension.lookup(
        profiles.repartition("customer_id") if dimension.is_small else profiles
    )
    distances = (
        struct(
            lit(sq_norm)
            - 2 * F.sum(col("share") * col(f"_centre_{segment}")).over(window),
            lit(segment).alias("segment"),
        )
        for segment, sq_norm in sq_norms.items()
    )
    nearest = reduce(least, distances)["segment"].alias("segment")
    return joined.select(*profiles.columns, nearest)


def _sum_shares_by_segment(assigned: DataFrame) -> DataFrame:
    """Sum shares by segment and category. Each customer is counted under only one category."""
    return assigned.groupBy("segment", "product_category").agg(
        F.sum("share").alias("share"), count_if("is_first").alias("members")
    )


def _compute_centroids(totals: DataFrame, sizes: list[int]) -> DataFrame:
    """Return the mean profile of each non-empty segment."""
    mean = F.round(col("share") / constant_array(sizes, "bigint")[col("segment")])
    return totals.select(
        "segment", "product_category", mean.cast("long").alias("centre")
    )
