"""Measure distribution drift between two order datasets, per column and per column pair."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    hour,
    least,
    lit,
    try_divide,
    when,
)

from ordersynth.functions.calendar import day_type
from ordersynth.operators.prepare import conform
from ordersynth.sources.scratch import materialize

COMPARED_COLUMNS = (
    "country",
    "product_category",
    "qty",
    "payment_type",
    "payment_txn_success",
)


def compute_order_drift(first_df: DataFrame, second_df: DataFrame) -> DataFrame:
    """Run :func:`compute_drift` on ``COMPARED_COLUMNS``, day type and hour of day.

    Inputs must have one row per order.
    """
    features = {name: col(name) for name in COMPARED_COLUMNS}
    features |= {"day_type": day_type("datetime"), "hour_of_day": hour("datetime")}
    return compute_drift(first_df, second_df, features)


def compute_drift(
    first_df: DataFrame, second_df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Compare the distribution of each feature and each feature pair between two tables.

    ``distance`` is the total variation distance: the fraction of one table's rows that would have
    to change for the distributions to match. It is null if either table is empty. ``cell_count``
    counts the distinct values or value pairs, including null, and ``one_sided_cells`` counts those
    found in only one table. Rows are aggregated once at the finest grain and then rolled up.
    """
    tagged_dfs = [
        conform(df, {**features, "_is_first": lit(is_first)})
        for df, is_first in ((first_df, True), (second_df, False))
    ]
    is_first = col("_is_first")
    count_exprs = count_if(is_first).alias("_first"), count_if(~is_first).alias(
        "_second"
    )
    joint_counts = (
        tagged_dfs[0].unionByName(tagged_dfs[1]).groupBy(*features).agg(*count_exprs)
    )
    joint_counts = materialize(joint_counts, "drift-counts")
    first_total, second_total = joint_counts.agg(
        F.sum("_first"), F.sum("_second")
    ).first()

    grouping_sets = [
        list(names) for size in (1, 2) for names in combinations(features, size)
    ]
    label = concat_ws(", ", *(when(grouping(name) == 0, name) for name in features))
    cells = joint_counts.groupingSets(grouping_sets, *features).agg(
        label.alias("features"),
        try_divide(F.sum("_first"), lit(first_total or 0)).alias("_first"),
        try_divide(F.sum("_second"), lit(second_total or 0)).alias("_second"),
        (least(F.sum("_first"), F.sum("_second")) == 0).alias("_one_sided"),
    )
    return cells.groupBy("features").agg(
        count("*").alias("cell_count"),
        count_if("_one_sided").alias("one_sided_cells"),
        (F.sum(F.abs(col("_first") - col("_second"))) / 2).alias("distance"),
    )
