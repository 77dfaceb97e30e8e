"""Random assignment of rows from another table, using an equi-join on a sampled index."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.draws import RandomDraws
from ordersynth.functions.values import ColumnOrName, as_column, fingerprint
from ordersynth.operators.copies import repeat_rows
from ordersynth.operators.ids import (
    number_by_content,
    number_rows,
    number_within_groups,
)
from ordersynth.operators.joins import Dimension
from ordersynth.sources.scratch import materialize


class UniformSampler:
    """Samples rows from a table uniformly, with replacement. The table does not need a key."""

    def __init__(self, rows: DataFrame) -> None:
        numbered = number_by_content(rows, "_ticket")
        self._size = numbered.count
        self._rows = Dimension(numbered.rows, ["_ticket"])

    def draw(self, df: DataFrame, draws: RandomDraws, stream: str) -> DataFrame:
        """Add a sampled row's columns to each row of ``df``, or nulls if the sampler is empty."""
        indexed = df.withColumn("_ticket", draws.below(stream, max(self._size, 1)))
        return self._rows.lookup(indexed).drop("_ticket")


class WeightedSampler:
    """Samples rows from a table with replacement, in proportion to an integer weight.

    The ``values`` columns are sampled together. If ``given`` is set, each input row samples only
    from the candidates that match it on those columns.

    Each candidate covers an interval of the cumulative weight. To find the interval containing a
    sampled index with an equi-join, the range is split into buckets as wide as the mean weight, and
    each candidate is replicated to every bucket it overlaps. This at most doubles the table and
    keeps the load even across buckets, however skewed the weights are.
    """

    def __init__(
        self,
        rows: DataFrame,
        values: Sequence[str],
        weight: ColumnOrName,
        given: Sequence[str] = (),
    ) -> None:
        weighted = (
            rows.withColumn("_weight", as_column(weight))
            .filter(col("_weight") > 0)
            .groupBy(*given, *values)
            .agg(F.sum("_weight").alias("_weight"))
            .withColumn("_hash", fingerprint(*values))
        )
        order_by = ["_hash", *values]
        if given:
            grouped = number_within_groups(
                weighted, "_start", given, order_by, "_weight"
            )
            self._with_totals = Dimension(grouped.groups, given, null_safe=True).lookup
            intervals, max_buckets = grouped.rows, None
        else:
            numbered = number_rows(weighted, "_start", order_by, "_weight")
            totals = {
                "group_start": lit(0),
                "group_rows": lit(max(numbered.count, 1)).cast("long"),
                "group_total": lit(max(numbered.total, 1)).cast("long"),
            }
            self._with_totals = lambda df: df.withColumns(totals)
            intervals = self._with_totals(numbered.rows)
            max_buckets = numbered.count

        start = col("_start")
        end = col("_start") + col("_weight")
        replicated = repeat_rows(
            intervals, _cell(end - 1) - _cell(start) + 1, "_nth", max_buckets
        )
        bucket = (_cell(start) + col("_nth") - 1).alias("_cell")
        buckets = replicated.select(bucket, start, end.alias("_end"), *values)
        self._cells = Dimension(
            materialize(buckets, "urn") if given else buckets, ["_cell"]
        )

    def draw(self, df: DataFrame, draws: RandomDraws, stream: str) -> DataFrame:
        """Add a sampled row's values to each row of ``df``, or nulls if it has no candidates."""
        sample_index = col("_ticket")
        indexed = (
            self._with_totals(df)
            .withColumn("_ticket", draws.below(stream, col("group_total")))
            .select(*df.columns, sample_index, _cell(sample_index).alias("_cell"))
        )
        in_interval = (col("_start") <= sample_index) & (sample_index < col("_end"))
        sampled = self._cells.lookup(indexed).filter(isnull("_start") | in_interval)
        return sampled.drop("_ticket", "_cell", "_start", "_end")


def _cell(index: Column) -> Column:
    """Return the bucket ID for a sample index.

    A group's bucket count never exceeds its total weight, so IDs do not collide across groups.
    """
    bucket_width = expr("(group_total - 1) div group_rows + 1")
    return col("group_start") + call_function("div", index, bucket_width)


@dataclass(frozen=True, eq=False)
class PoolRule:
    """Rows in ``segment`` (all rows if None) sample from ``pool`` with the given probability."""

    pool: str
    probability: float = 1.0
    segment: Column | None = None


class CandidatePools:
    """Named, possibly overlapping sets of items, each sorted by ``columns`` and indexed from 0.

    An item is a distinct combination of ``columns``. It belongs to a pool if any of its rows meets
    the pool's condition. Set ``one_row_each`` if items are already unique, to skip the
    deduplication shuffle.
    """

    def __init__(
        self,
        items: DataFrame,
        columns: Sequence[str],
        pools: Mapping[str, Column],
        *,
        one_row_each: bool = False,
    ) -> None:
        memberships = (
            when(in_pool, pool_id) for pool_id, in_pool in enumerate(pools.values())
        )
        members = items.select(explode(array(*memberships)).alias("_pool"), *columns)
        members = members.filter(isnotnull("_pool"))
        members = members if one_row_each else members.distinct()
        self._members = number_rows(members, "_ticket", ["_pool", *columns]).rows
        self._columns = list(columns)
        self._by_ticket = Dimension(self._members.drop("_pool"), ["_ticket"])

        counts = dict(self._members.groupBy("_pool").count().collect())
        self.sizes = {
            pool: counts.get(pool_id, 0) for pool_id, pool in enumerate(pools)
        }
        self._starts = dict(
            zip(pools, accumulate(self.sizes.values(), initial=0), strict=False)
        )

    @property
    def is_small(self) -> bool:
        """Whether the pools are broadcast, in which case sampling needs no shuffle."""
        return self._by_ticket.is_small

    def listing(self) -> DataFrame:
        """Return one row per pool and item: ``pool``, item columns, ``idx`` and ``pool_size``."""
        pool = col("_pool")
        return self._members.select(
            constant_array(self.sizes, "string")[pool].alias("pool"),
            *self._columns,
            (
                col("_ticket") - constant_array(self._starts.values(), "bigint")[pool]
            ).alias("idx"),
            constant_array(self.sizes.values(), "bigint")[pool].alias("pool_size"),
        )

    def draw(
        self, df: DataFrame, rules: Sequence[PoolRule], draws: RandomDraws
    ) -> DataFrame:
        """Add one item to each row, sampled uniformly from the pool of the first rule that applies.

        Rules are evaluated independently, and rules with an empty pool are skipped. Rows that match
        no rule get nulls.
        """
        indices = []
        for rule_id, rule in enumerate(rules):
            if size := self.sizes[rule.pool]:
                applies = draws.chance(f"affinity.rule{rule_id}", rule.probability)
                applies = applies if rule.segment is None else rule.segment & applies
                sample_index = (
                    draws.below("affinity.item", size) + self._starts[rule.pool]
                )
                indices.append(when(applies, sample_index))
        indexed = df.withColumn("_ticket", coalesce(*indices, lit(None).cast("long")))
        return self._by_ticket.lookup(indexed).drop("_ticket")


def assign_random(df: DataFrame, dimension: DataFrame, draws: RandomDraws) -> DataFrame:
    """Assign a uniformly sampled row of ``dimension`` to each row."""
    return UniformSampler(dimension).draw(df, draws, "assign.uniform")


def assign_weighted(
    df: DataFrame, dimension: DataFrame, weight: str, draws: RandomDraws
) -> DataFrame:
    """Assign a row of ``dimension`` to each row, sampled in proportion to its ``weight`` column."""
    return WeightedSampler(dimension, dimension.columns, weight).draw(
        df, draws, "assign.weighted"
    )
