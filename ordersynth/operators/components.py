"""Connected components of a graph represented as an edge list."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    greatest,
    least,
    min_by,
    when,
)

from ordersynth.functions.draws import RandomDraws
from ordersynth.operators.joins import lookup
from ordersynth.sources.scratch import ScratchTable, materialize

LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative ``root`` of its component.

    Each iteration merges every node into the lowest-ranked node in its neighbourhood, using random
    ranks. This contracts the graph by a constant factor regardless of topology, so long chains and
    large hubs both take a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). The mappings are then resolved in reverse order. The task
    count decreases as the graph shrinks, and intermediate tables are dropped once superseded.
    """
    remaining = ScratchTable(_deduplicate_edges(edges), "links")
    parent_tables = []
    while num_tasks := math.ceil(remaining.rows.count() / LINKS_PER_TASK):
        parents = ScratchTable(
            _find_min_rank_neighbours(remaining.rows, len(parent_tables)).coalesce(
                num_tasks
            ),
            "leaders",
        )
        contracted = _replace(
            _replace(remaining.rows, "low", parents.rows), "high", parents.rows
        )
        remaining.replace(_deduplicate_edges(contracted).coalesce(num_tasks))
        parent_tables.append(parents)
    roots = parent_tables.pop() if parent_tables else remaining
    for parents in reversed(parent_tables):
        parents.replace(_replace(parents.rows, "root", roots.rows))
        roots.drop()
        roots = parents
    return roots.rows.toDF("node", "root")


def extend_components(roots: DataFrame, edges: DataFrame) -> DataFrame:
    """Incrementally update the result of :func:`connected_components` with new ``edges``.

    Only edges between different components are contracted; the original edges are not needed.
    """
    staged = ScratchTable(_deduplicate_edges(edges), "links")
    merges = connected_components(
        _replace(_replace(staged.rows, "low", roots), "high", roots)
    )
    staged.drop()
    if merges.isEmpty():
        return roots
    return materialize(
        _replace(roots, "root", merges).union(merges).distinct(), "roots"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    endpoints = edges.columns
    ordered = edges.select(
        least(*endpoints).alias("low"), greatest(*endpoints).alias("high")
    )
    return ordered.filter(F.col("low") < F.col("high")).distinct()


def _find_min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours."""
    src_rank, dst_rank = (
        RandomDraws(seed, [col]).bits("components.rank") for col in edges.columns
    )
    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        when(src_rank <= dst_rank, F.col("low"))
        .otherwise(F.col("high"))
        .alias("leader"),
        least(src_rank, dst_rank).alias("rank"),
    )
    return candidates.groupBy("node").agg(min_by("leader", "rank").alias("root"))


def _replace(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    joined = lookup(df, roots.toDF(column, "_root"), [column])
    return joined.withColumn(column, coalesce("_root", column)).drop("_root")
