"""Skew-resistant equi-joins.

The smaller side is broadcast if it passes a size check. Otherwise, join keys are hashed into a
bounded number of buckets and the rows per bucket are counted. Rows in a skewed bucket are salted,
and the other side's rows in that bucket are replicated for each salt. The counts affect only how
work is distributed: the result always equals that of a plain join.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    equal_null,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import holds
from ordersynth.operators import sieve
from ordersynth.operators.sizing import fits_broadcast, is_costly_to_size
from ordersynth.session import get_shuffle_partitions
from ordersynth.sources.scratch import materialize

_SLOTS_PER_PARTITION = 64
_MAX_SLOTS = 1 << 16
_SALTS_PER_PARTITION = 16


class Dimension:
    """A lookup table joined to larger tables on the columns ``on``. Its size is checked once.

    A derived table that must be computed for the size check is materialized to avoid recomputation,
    unless ``transient`` is set. Null keys match only if ``null_safe`` is set.
    """

    def __init__(
        self,
        rows: DataFrame,
        on: Sequence[str],
        *,
        null_safe: bool = False,
        transient: bool = False,
    ) -> None:
        self._source = rows
        self._on = list(on)
        self._null_safe = null_safe
        self._transient = transient

    @cached_property
    def is_small(self) -> bool:
        """Whether the table will be broadcast."""
        return fits_broadcast(self._rows)

    def lookup(
        self, df: DataFrame, how: str = "left", like: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` (left, inner, semi or anti) to a dimension that has few rows per key.

        Detecting hot keys takes an extra pass over ``df``. If ``df`` is expensive to compute, pass
        a cheaper table with a similar key distribution as ``like``. Salts are hashed from entire
        rows, so ``df`` should contain only the required columns.
        """
        return lookup_dimensions(df, [self], how, like)

    def lookup_where(
        self, df: DataFrame, condition: Column, like: DataFrame | None = None
    ) -> DataFrame:
        """Left-join at least the rows meeting ``condition``. Keep the rest without a shuffle."""
        if self.is_small:
            return self.lookup(df)
        joined = self.lookup(df.filter(condition), like=like)
        return joined.unionByName(
            df.filter(~holds(condition)), allowMissingColumns=True
        )

    def lookup_sparse(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Like :meth:`lookup`, but for low match rates. Most unmatched rows skip the shuffle."""
        if not self._can_sieve(df):
            return self.lookup(df, how)
        joined = self.lookup(materialize(self.sift(df), "sifted"), how)
        if how in ("inner", "semi"):
            return joined
        unmatched = self._marked(df).filter("NOT _possible").drop("_possible")
        return joined.unionByName(unmatched, allowMissingColumns=True)

    def sift(self, df: DataFrame) -> DataFrame:
        """Pre-filter ``df`` without a shuffle, keeping all matches and possibly false positives."""
        if self._can_sieve(df):
            return self._marked(df).filter("_possible").drop("_possible")
        return self.lookup(df, "semi") if self.is_small else df

    def narrowed_to(self, batch: DataFrame) -> Dimension:
        """Prune a large dimension to the keys in a small batch to avoid shuffling it."""
        if self.is_small:
            return self
        make_dimension = partial(
            Dimension, on=self._on, null_safe=self._null_safe, transient=True
        )
        keys = make_dimension(batch.select(*self._on).distinct())
        return (
            make_dimension(keys.lookup(self._rows, "semi")) if keys.is_small else self
        )

    def match_all(self, df: DataFrame) -> DataFrame:
        """Left-join ``df`` to a dimension that may itself be skewed on the join key."""
        [right_salts] = (
            [None] if self.is_small else _compute_salt_counts(self._rows, [self._on])
        )
        if right_salts is None:
            return self.lookup(df)
        [left_salts] = _compute_salt_counts(df, [self._on])
        left_salts = lit(1) if left_salts is None else left_salts

        # A replicated row may match under one salt but not another. Adding a marker for every salt
        # of an existing key distinguishes these rows from those with no match at all.
        markers = _copy(
            self._rows.filter(right_salts > 1).select(*self._on).distinct(), right_salts
        )
        right = _add_salt(self._rows, right_salts).withColumn("_marker", lit(False))
        right = right.unionByName(markers.withColumn("_marker", lit(True)), True)
        right = _copy(right.withColumnRenamed("_salt", "_own_salt"), left_salts)
        left = _copy(_add_salt(df, left_salts), right_salts, "_own_salt")
        left = left.withColumn("_first_copy", col("_own_salt") == 0)
        joined = self._join(left, right, "left", ["_salt", "_own_salt"])
        should_keep = coalesce(~col("_marker"), "_first_copy")
        return joined.filter(should_keep).drop("_marker", "_first_copy")

    @cached_property
    def _rows(self) -> DataFrame:
        should_materialize = not self._transient and is_costly_to_size(self._source)
        return (
            materialize(self._source, "dimension")
            if should_materialize
            else self._source
        )

    @cached_property
    def _fits_sieve(self) -> bool:
        return self._rows.count() <= sieve.USEFUL_KEYS

    def _can_sieve(self, df: DataFrame) -> bool:
        if self.is_small:
            return False
        # Key types must match for both sides to produce the same hashes.
        key_types_match = (
            df.select(*self._on).dtypes == self._rows.select(*self._on).dtypes
        )
        return key_types_match and self._fits_sieve

    def _marked(self, df: DataFrame) -> DataFrame:
        return sieve.flag_possible_matches(
            df, self._rows.select(*self._on), "_possible"
        )

    def _salted_lookup(
        self, df: DataFrame, how: str, num_salts: Column | None
    ) -> DataFrame:
        if num_salts is None:
            return self._join(
                df, broadcast(self._rows) if self.is_small else self._rows, how
            )
        return self._join(
            _add_salt(df, num_salts), _copy(self._rows, num_salts), how, ["_salt"]
        )

    def _join(
        self, left: DataFrame, right: DataFrame, how: str, salt_cols: Sequence[str] = ()
    ) -> DataFrame:
        right_names = {key: f"_right_{key}" for key in (*self._on, *salt_cols)}
        conditions = [
            (
                equal_null(key, right_key)
                if self._null_safe
                else col(key) == col(right_key)
            )
            for key, right_key in right_names.items()
        ]
        joined = left.join(right.withColumnsRenamed(right_names), conditions, how)
        return joined.drop(*right_names.values(), *salt_cols)


def lookup(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :meth:`Dimension.lookup` against a single-use dimension."""
    return Dimension(dimension, on, null_safe=null_safe).lookup(df, how, like)


def lookup_sparse(
    df: DataFrame, dimension: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run :meth:`Dimension.lookup_sparse` against a single-use dimension."""
    return Dimension(dimension, on).lookup_sparse(df, how)


def lookup_dimensions(
    df: DataFrame,
    dimensions: Sequence[Dimension],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :meth:`Dimension.lookup` for each dimension in order, detecting hot keys in one pass."""
    large_dims = [dimension for dimension in dimensions if not dimension.is_small]
    counts = _compute_salt_counts(
        df if like is None else like, [dimension._on for dimension in large_dims]
    )
    salt_counts = dict(zip(large_dims, counts, strict=True))
    for dimension in dimensions:
        df = dimension._salted_lookup(df, how, salt_counts.get(dimension))
    return df


def _compute_salt_counts(
    df: DataFrame, join_keys: Sequence[Sequence[str]]
) -> list[Column | None]:
    """Return a per-row salt count expression for each join key, or None if it needs no salting.

    Each salt is sized at two or more average buckets, so replication grows the other side by at
    most 50%.
    """
    if not join_keys:
        return []
    num_partitions = get_shuffle_partitions(df.sparkSession)
    num_buckets = min(_SLOTS_PER_PARTITION * num_partitions, _MAX_SLOTS)
    # Hash keys as strings so both sides agree even if their integer types differ.
    hashes = [
        F.hash(*(col(column).cast("string") for column in key)) for key in join_keys
    ]
    bucket_ids = [pmod(key_hash, lit(num_buckets)) for key_hash in hashes]
    bucketed = df.select(posexplode(array(*bucket_ids)).alias("key", "slot"))
    histograms = [[0] * num_buckets for _ in join_keys]
    for key, bucket, count in bucketed.groupBy("key", "slot").count().collect():
        histograms[key][bucket] = count

    def build_salt_count(counts: list[int], bucket_id: Column) -> Column | None:
        rows_per_salt = max(
            1.0,
            sum(counts) / min(_SALTS_PER_PARTITION * num_partitions, num_buckets // 2),
        )
        salt_counts = [max(1, math.ceil(count / rows_per_salt)) for count in counts]
        return (
            constant_array(salt_counts, "int")[bucket_id]
            if max(salt_counts) > 1
            else None
        )

    return list(map(build_salt_count, histograms, bucket_ids))


def _add_salt(df: DataFrame, num_salts: Column) -> DataFrame:
    """Assign each row a salt that is stable across task retries.

    The hash includes the partition ID so that duplicate rows do not all get the same salt.
    """
    hash_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    row_hash = F.hash(spark_partition_id(), *hash_cols)
    return df.withColumn(
        "_salt", when(num_salts > 1, pmod(row_hash, num_salts)).otherwise(0)
    )


def _copy(df: DataFrame, num_salts: Column, name: str = "_salt") -> DataFrame:
    """Replicate each row once per salt in its bucket."""
    return df.withColumn(name, explode(sequence(lit(0), num_salts - 1)))
