"""A Bloom filter, stored as a table of 64-bit words, for pruning rows before a shuffle join.

Each key sets three bits in one word. The filter has at most ``WORDS`` words (48 MB of rows)
regardless of the key count, so it is always broadcast. It has no false negatives, and its false
positive rate is about 5% at 20 million keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS = 1 << 21

# Above this key count the filter saturates and most rows would pass.
USEFUL_KEYS = 32 * WORDS


def flag_possible_matches(df: DataFrame, keys: DataFrame, name: str) -> DataFrame:
    """Add a boolean column ``name`` that is false only if the row's key is not in ``keys``.

    Both DataFrames must have the join key columns, with matching types.
    """
    word_index, bit_mask = _place(keys.columns)
    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.withColumn("_word", word_index).join(
        broadcast(bloom_filter), "_word", "left"
    )
    might_match = equal_null(col("_bits").bitwiseAND(bit_mask), bit_mask)
    return joined.withColumn(name, might_match).drop("_word", "_bits")


def _place(key: Sequence[str]) -> tuple[Column, Column]:
    """Return the key's word index (from its low hash bits) and bit mask (from the high bits)."""
    key_hash = xxhash64(*key)
    bit_offsets = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (46, 52, 58)
    )
    masks = (
        call_function("shiftleft", lit(1).cast("long"), offset)
        for offset in bit_offsets
    )
    return pmod(key_hash, lit(WORDS)), reduce(Column.bitwiseOR, masks)
