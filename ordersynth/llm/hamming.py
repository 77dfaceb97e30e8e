"""Bucketing of fingerprints into bounded-size groups for Hamming distance search."""

from __future__ import annotations

import math
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from ordersynth.functions.constants import constant_array
from ordersynth.operators.joins import lookup

BITS = 64

# A bucket with more fingerprints than this is salted into sub-buckets of about this size.
PART_ROWS = 1024

# Stop lengthening keys once that would need more tables than this; buckets grow instead.
_MAX_TABLES = 256


def block_masks(
    radius: int, num_fingerprints: int, target_bucket_size: int
) -> list[int]:
    """Return bit masks such that any two fingerprints within the radius match under at least one.

    The bits are split into blocks, of which at most ``radius`` can differ, with one mask for each
    combination of the remaining blocks. More blocks give longer keys and more masks. Uses the
    fewest blocks that leave about ``target_bucket_size`` rows per key, given ``num_fingerprints``
    random fingerprints.
    """
    if not 0 <= radius < BITS:
        raise ValueError(
            f"a Hamming radius must lie between 0 and {BITS - 1}, got {radius}"
        )
    num_blocks = radius + 1
    while (
        num_fingerprints
        > target_bucket_size * 2 ** (BITS * (num_blocks - radius) / num_blocks)
        and math.comb(num_blocks + 1, radius) <= _MAX_TABLES
    ):
        num_blocks += 1
    boundaries = (BITS * index // num_blocks for index in range(num_blocks + 1))
    blocks = [(1 << high) - (1 << low) for low, high in pairwise(boundaries)]
    masks = map(sum, combinations(blocks, num_blocks - radius))
    return [mask - (1 << BITS) if mask >> (BITS - 1) else mask for mask in masks]


def assign_buckets(distinct: DataFrame, masks: list[int]) -> DataFrame:
    """Replicate each distinct ``fingerprint`` to one (``table``, ``key``) bucket per mask.

    Skewed buckets are salted into ``parts`` sub-buckets of bounded size; ``part`` is a row's salt.
    """
    tables = posexplode(constant_array(masks, "bigint")).alias("table", "mask")
    key = col("fingerprint").bitwiseAND(col("mask"))
    keyed = distinct.select("*", tables).withColumn("key", key).drop("mask")
    num_parts = _num_parts(count("*")).alias("parts")
    skewed = keyed.groupBy("table", "key").agg(num_parts).filter(col("parts") > 1)
    buckets = lookup(keyed, skewed, ["table", "key"]).fillna({"parts": 1})
    return buckets.withColumn("part", _part_index("parts"))


def tile_skewed_buckets(skewed: DataFrame) -> DataFrame:
    """Replicate each skewed bucket's rows so that any two with a different ``root`` share a tile.

    The rows with a bucket's most frequent root form its core. Core and non-core rows are salted
    into separate sub-buckets, and a tile pairs a non-core sub-bucket, ``low``, with any later one,
    ``high``. Core sub-buckets are never paired with each other, so a bucket's cost is its size
    times its number of non-core rows, and zero if it has none.
    """
    bucket_keys = ["table", "key"]
    row_count = col("count")
    split_plans = (
        skewed.groupBy(*bucket_keys, "root")
        .count()
        .groupBy(*bucket_keys)
        .agg(
            max_by("root", struct(row_count, "root")).alias("core"),
            _num_parts(F.max(row_count)).alias("core_parts"),
            _num_parts(F.sum(row_count) - F.max(row_count)).alias("stray_parts"),
        )
    )
    non_core_parts = col("stray_parts")
    in_core = col("root") == col("core")
    part = when(in_core, non_core_parts + _part_index("core_parts"))
    num_replicas = non_core_parts + when(in_core, 0).otherwise(col("core_parts"))
    paired = lookup(
        skewed, split_plans.filter(non_core_parts > 0), bucket_keys, "inner"
    ).select(
        *bucket_keys,
        "fingerprint",
        part.otherwise(_part_index("stray_parts")).alias("part"),
        explode(sequence(lit(0), num_replicas - 1)).alias("partner"),
    )
    tile_keys = least("part", "partner").alias("low"), greatest(
        "part", "partner"
    ).alias("high")
    return paired.filter("part != partner").select(
        *bucket_keys, *tile_keys, "fingerprint"
    )


def _num_parts(rows: Column) -> Column:
    return ceil(rows / PART_ROWS).cast("int")


def _part_index(parts: str) -> Column:
    """Return a row's salt. Hashing ``table`` too groups fingerprints differently in each table."""
    return pmod(F.hash("fingerprint", "table"), parts)
