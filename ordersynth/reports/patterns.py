"""Detection of value combinations that are significantly over- or underrepresented in orders."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_position,
    coalesce,
    col,
    concat,
    count,
    element_at,
    exp,
    explode,
    expr,
    floor,
    getbit,
    greatest,
    grouping,
    hour,
    lit,
    log,
    log2,
    lower,
    month,
    row_number,
    sequence,
    signum,
    sqrt,
    substring_index,
    when,
)

from ordersynth.functions.calendar import day_type, start_of
from ordersynth.functions.values import fill_unknown
from ordersynth.operators.joins import lookup
from ordersynth.sources.scratch import materialize

# Family-wise error rate: the probability of reporting any pattern in data that has none.
_SIGNIFICANCE_LEVEL = 0.05


def search_order_patterns(orders: DataFrame) -> DataFrame:
    """Find patterns across country, category, payment and time. Expects one row per order."""
    facets = {
        "country": lower("country"),
        "product_category": col("product_category"),
        "payment_type": col("payment_type"),
        "payment_txn_success": col("payment_txn_success"),
        "day_type": day_type("datetime"),
    }
    periods = {
        "hour": hour("datetime"),
        "month": month("datetime"),
        "week": start_of("week", "datetime"),
    }
    return search_patterns(orders, facets, periods)


def search_patterns(
    df: DataFrame,
    facets: Mapping[str, Column],
    periods: Mapping[str, Column],
    max_size: int = 3,
) -> DataFrame:
    """Return all significantly over- or underrepresented patterns, most significant first.

    A pattern combines values of two to ``max_size`` facets. At most one comes from ``periods``,
    because periods are trivially correlated. Expected counts are derived from subset counts: pairs
    assume independence, and triples use their three pairs (Kirkwood's approximation), so a triple
    is reported only for effects that its pairs do not explain.

    ``surprise`` is the signed square root of the Poisson deviance, comparable to a z-score.
    Patterns that are not significant after multiple-testing correction are dropped. ``rank`` starts
    at 1 for each combination of facets and direction. A pattern with no rows is also tested if its
    expected count is at least one when its last two values are assumed independent.
    """
    counts = materialize(
        _count_patterns(df, facets, periods, max_size), "pattern-counts"
    )
    items, mask = col("_items"), col("_mask")
    subsets = (
        counts.filter(F.size(items) > 1)
        .union(_find_absent_patterns(counts, list(facets), max_size))
        .withColumn(
            "_mask", expr("explode(sequence(0, shiftleft(1, size(_items)) - 2))")
        )
        .withColumn("_part", F.filter(items, lambda _, index: getbit(mask, index) == 1))
    )
    sign = when((F.size(items) - F.size("_part")) % 2 == 1, 1).otherwise(-1)
    has_all_subsets = (count("*") == F.pow(lit(2), F.size(items)) - 1).alias(
        "_parts_occur"
    )
    patterns = (
        lookup(subsets, counts.toDF("_part", "_part_count"), ["_part"], "inner")
        .groupBy(items, "order_count")
        .agg(
            exp(F.sum(sign * log("_part_count"))).alias("expected_count"),
            has_all_subsets,
        )
        .filter("_parts_occur")
    )

    observed = col("order_count")
    expected = col("expected_count")
    log_ratio = log(greatest(observed, lit(1)) / expected)
    deviance = greatest(2 * (observed * log_ratio - (observed - expected)), lit(0.0))
    deviance_threshold = 2 * log(lit(max(counts.count(), 1) / _SIGNIFICANCE_LEVEL))
    significant = patterns.filter(deviance > deviance_threshold).select(
        expr("array_join(transform(_items, item -> split(item, '=')[0]), ', ')").alias(
            "facets"
        ),
        array_join(items, ", ").alias("pattern"),
        observed,
        expected,
        (observed / expected).alias("lift"),
        (signum(observed - expected) * sqrt(deviance)).alias("surprise"),
    )
    sort_keys = F.round(F.abs("surprise"), 6).desc(), "pattern"
    rank_window = Window.partitionBy("facets", col("surprise") > 0).orderBy(*sort_keys)
    return significant.withColumn("rank", row_number().over(rank_window)).orderBy(
        *sort_keys
    )


def _find_absent_patterns(
    counts: DataFrame, facets: list[str], max_size: int
) -> DataFrame:
    """Find zero-count patterns by joining observed patterns that differ only in their last item.

    Two patterns match only if the product of their counts is at least their common prefix's count.
    The join key includes the count's order of magnitude to avoid generating the many pairs of
    rare values.
    """
    last_item = element_at("_items", -1)
    facet_position = array_position(lit(facets), substring_index(last_item, "=", 1))
    subpatterns = counts.filter(F.size("_items").between(1, max_size - 1)).select(
        F.slice("_items", 1, F.size("_items") - 1).alias("_stem"),
        last_item.alias("_item"),
        when(facet_position > 0, facet_position)
        .otherwise(len(facets) + 1)
        .alias("_place"),
        col("order_count").alias("_rows"),
    )
    with_prefix_counts = lookup(
        subpatterns, counts.toDF("_stem", "_stem_rows"), ["_stem"], "inner"
    )
    min_count = col("_stem_rows") / col("_rows")
    max_count = col("_stem_rows")
    magnitudes = explode(sequence(floor(log2(min_count)), floor(log2(max_count))))
    suffixes = subpatterns.toDF("_stem", "_next_item", "_next_place", "_next_rows")
    suffixes = suffixes.withColumn("_magnitude", floor(log2("_next_rows")))
    return (
        with_prefix_counts.withColumn("_magnitude", magnitudes)
        .join(suffixes, ["_stem", "_magnitude"])
        .filter((col("_place") < col("_next_place")) & (col("_next_rows") >= min_count))
        .select(concat("_stem", array("_item", "_next_item")).alias("_items"))
        .join(counts, "_items", "anti")
        .withColumn("order_count", lit(0))
    )


def _count_patterns(
    df: DataFrame,
    facets: Mapping[str, Column],
    periods: Mapping[str, Column],
    max_size: int,
) -> DataFrame:
    """Count rows per pattern (an array of ``facet=value`` items), including the empty pattern.

    Rows are counted once at the finest grain, and the combinations are rolled up from there.
    """

    def format_item(name: str, value: Column) -> Column:
        return concat(lit(f"{name}="), fill_unknown(value.cast("string")))

    projected = df.select(
        *(value.alias(name) for name, value in {**facets, **periods}.items())
    )
    period = coalesce(
        *(when(grouping(name) == 0, format_item(name, col(name))) for name in periods),
        lit(None).cast("string"),
    )
    base_counts = (
        projected.groupingSets(
            [[*facets], *([*facets, name] for name in periods)], *facets, *periods
        )
        .agg(count("*").alias("_rows"), period.alias("_period"))
        .select(
            *(format_item(name, col(name)).alias(name) for name in facets),
            "_period",
            "_rows",
        )
    )
    facet_sets = (
        names for size in range(max_size + 1) for names in combinations(facets, size)
    )
    rolled_up = base_counts.groupingSets(
        [[*names, "_period"] for names in facet_sets], *facets, "_period"
    )
    counts = rolled_up.agg(F.sum("_rows").alias("order_count")).select(
        array_compact(array(*facets, "_period")).alias("_items"), "order_count"
    )
    return counts.filter(F.size("_items") <= max_size)
