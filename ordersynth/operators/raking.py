"""Raking (iterative proportional fitting): weight rows to match another table's margins."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, collect_list, count, expr, lit, struct

from ordersynth.functions.constants import constant_array
from ordersynth.operators.joins import Dimension, lookup
from ordersynth.sources.scratch import ScratchTable, materialize

MAX_COLLECTED_COMBINATIONS = 10_000


def rake(
    df: DataFrame, reference_df: DataFrame, margins: Sequence[str], sweeps: int
) -> DataFrame:
    """Add a ``weight`` column that moves each marginal distribution towards ``reference_df``.

    A value's target is proportional to its row count in ``reference_df`` plus one, and null counts
    as a value. Each sweep rescales the weights to match every margin in turn. The weights sum to
    the row count.

    Rows are pre-aggregated into a contingency table, so sweeps never rescan the input. The first
    margin may have any cardinality. If the remaining margins have few distinct combinations, a
    sweep is a single aggregation; otherwise it needs one join per margin.
    """
    if sweeps < 1 or not margins:
        raise ValueError("raking needs at least one margin and one sweep")
    cells = materialize(
        df.groupBy(*margins).agg(count("*").alias("_rows")), "raking-cells"
    )
    if other_margins := margins[1:]:
        combinations = cells.groupBy(*other_margins).agg(F.sum("_rows").alias("_rows"))
        combinations = _add_margin_targets(combinations, reference_df, other_margins)
        collected = combinations.limit(MAX_COLLECTED_COMBINATIONS + 1).toArrow()
        if collected.num_rows == 0:
            return df.withColumn("weight", lit(1.0))
        if collected.num_rows <= MAX_COLLECTED_COMBINATIONS:
            return _rake_by_factors(df, cells, reference_df, margins, collected, sweeps)
    weights = _rake_by_joins(
        _add_margin_targets(cells, reference_df, margins), margins, sweeps
    )
    return lookup(df, weights, margins, null_safe=True)


def _target(margin: str) -> str:
    return f"_target_{margin}"


def _add_margin_targets(
    df: DataFrame, reference_df: DataFrame, margins: Sequence[str]
) -> DataFrame:
    """Add unnormalized margin targets. Each raking step cancels the previous step's scale."""
    for margin in margins:
        counts = reference_df.groupBy(margin).agg(
            (count("*") + 1).alias(_target(margin))
        )
        df = lookup(df, counts, [margin], null_safe=True).fillna({_target(margin): 1})
    return df


def _rake_by_joins(cells: DataFrame, margins: Sequence[str], sweeps: int) -> DataFrame:
    weighted_count = F.sum(col("_rows") * col("weight"))
    raked = ScratchTable(cells.withColumn("weight", lit(1.0)), "raking-cells")
    for margin in list(margins) * sweeps:
        ratios = raked.rows.groupBy(margin).agg(
            (F.max(_target(margin)) / weighted_count).alias("_step")
        )
        joined = Dimension(ratios, [margin], null_safe=True, transient=True).lookup(
            raked.rows
        )
        raked.replace(
            joined.withColumn("weight", col("weight") * col("_step")).drop("_step")
        )
    scale = raked.rows.agg(F.sum("_rows") / weighted_count).first()[0]
    return raked.rows.select(*margins, (col("weight") * scale).alias("weight"))


def _rake_by_factors(
    df: DataFrame,
    cells: DataFrame,
    reference_df: DataFrame,
    margins: Sequence[str],
    combinations: pa.Table,
    sweeps: int,
) -> DataFrame:
    """Fit each weight as a first-margin factor times a factor for the other margins combined.

    Given the combination factors, the factor for a first-margin value depends only on that value's
    cells, which are collected into a single row.
    """
    first_margin, *other_margins = margins
    spark = df.sparkSession
    num_combinations = combinations.num_rows
    indexed = combinations.select(other_margins).append_column(
        "_index", pa.array(range(num_combinations), pa.int32())
    )
    index_df = spark.createDataFrame(indexed)
    grouped_cells = lookup(cells, index_df, other_margins, null_safe=True).groupBy(
        first_margin
    )
    grouped_cells = grouped_cells.agg(
        collect_list(struct("_index", "_rows")).alias("_cells")
    )
    grouped_cells = materialize(
        _add_margin_targets(grouped_cells, reference_df, [first_margin]),
        "raking-values",
    )

    factors = np.ones(num_combinations)
    for _ in range(sweeps):
        fitted = _fit_first_margin(grouped_cells, first_margin, factors)
        weighted = fitted.selectExpr("_factor", "inline(_cells)").groupBy("_index")
        totals = dict(weighted.agg(expr("sum(_factor * _rows)")).collect())
        weighted_counts = np.array([totals[index] for index in range(num_combinations)])
        for margin in other_margins:
            factors = factors * _compute_adjustment_ratios(
                margin, combinations, weighted_counts * factors
            )
    factors *= (
        combinations["_rows"].to_numpy().sum() / (weighted_counts * factors).sum()
    )

    joined = lookup(df, index_df, other_margins, null_safe=True)
    joined = lookup(
        joined,
        fitted.select(first_margin, "_factor"),
        [first_margin],
        null_safe=True,
        like=df,
    )
    weight = col("_factor") * constant_array(factors.tolist(), "double")[col("_index")]
    return joined.select(*df.columns, weight.alias("weight"))


def _fit_first_margin(
    grouped_cells: DataFrame, first_margin: str, factors: np.ndarray
) -> DataFrame:
    """Add a ``_factor`` column that scales each value of the first margin to its target."""
    factor_array = constant_array(factors.tolist(), "double")

    def add_weight(acc: Column, cell: Column) -> Column:
        return acc + cell["_rows"] * factor_array[cell["_index"]]

    weighted_count = aggregate("_cells", lit(0.0), add_weight)
    return grouped_cells.withColumn(
        "_factor", col(_target(first_margin)) / weighted_count
    )


def _compute_adjustment_ratios(
    margin: str, combinations: pa.Table, weights: np.ndarray
) -> np.ndarray:
    """Return the ratio of target to current total weight for each combination's margin value."""
    encoded = (
        combinations[margin].combine_chunks().dictionary_encode(null_encoding="encode")
    )
    codes = encoded.indices.to_numpy()
    return combinations[_target(margin)].to_numpy() / np.bincount(codes, weights)[codes]
