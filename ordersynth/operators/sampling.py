"""Deterministic sampling: results depend on the seed and data, not row order or partitioning."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordersynth.functions.draws import RandomDraws, Poisson
from ordersynth.functions.values import fingerprint
from ordersynth.operators.copies import number_copies, repeat_rows
from ordersynth.operators.ids import number_rows, number_within_groups
from ordersynth.operators.joins import Dimension, lookup
from ordersynth.session import get_shuffle_partitions
from ordersynth.sources.scratch import materialize

# Oversampling margin, in standard deviations, for the candidates of an exact-size sample.
SHORTLIST_MARGIN = 8

# Below this fraction, candidates are first sampled by row hash to avoid shuffling full rows.
_SPARSE_SHARE = 0.1

# Nearly all rows in a stratified sample have a random score below this multiple of its fraction.
_LOW_TICKET_MARGIN = 1.2

# Above this mean copy count, rows are repartitioned across all tasks before being replicated.
_LARGE_GROWTH = 16

_STRATUM_STREAM = "sample.stratum"
_LARGEST_INT = 2**31 - 1


def sample_fraction(df: DataFrame, probability: float, draws: RandomDraws) -> DataFrame:
    """Keep each row independently with the given probability."""
    return df.filter(draws.chance("sample.keep", probability))


def sample_n(
    df: DataFrame,
    n: int,
    seed: int,
    *,
    position: str | None = None,
    total: int | None = None,
) -> DataFrame:
    """Sample exactly ``n`` rows without replacement, or all if there are fewer. No key is needed.

    Each row, including each duplicate, gets a random score, and the ``n`` lowest are selected. Only
    a candidate set of slightly more than ``n`` rows is sorted; it is expanded if it is too small.
    ``position`` names an output column for the zero-based sampling order. ``total`` is the input
    row count, if already known.
    """
    if n < 0:
        raise ValueError(f"cannot draw {n} rows")
    total = df.count() if total is None else total
    fraction = (n + 1 + SHORTLIST_MARGIN * math.sqrt(n + 1)) / max(total, 1)
    while True:
        candidates = _sample_candidates(df, total, fraction, seed)
        ranked = number_rows(candidates, "_position", ["_ticket", *df.columns])
        if ranked.count >= n or fraction >= 1:
            break
        fraction *= 2
    position_columns = [col("_position").alias(position)] if position else []
    return ranked.rows.filter(col("_position") < n).select(
        *df.columns, *position_columns
    )


def sample_strata(
    df: DataFrame, strata: Sequence[str], one_in: int, draws: RandomDraws
) -> DataFrame:
    """Sample exactly ``ceil(row count / one_in)`` rows from each stratum without replacement."""
    if one_in < 1:
        raise ValueError(f"cannot draw one in {one_in} rows")
    scored = df.withColumn("_ticket", draws.uniform(_STRATUM_STREAM))
    ranked = number_within_groups(
        scored, "_position", strata, ["_ticket", *draws.key]
    ).rows
    return ranked.filter(col("_position") * one_in < col("group_rows")).select(
        *df.columns
    )


def filter_to_sampled_keys(
    df: DataFrame, sample: DataFrame, one_in: int, draws: RandomDraws
) -> DataFrame:
    """Semi-join ``df`` to a sample produced by :func:`sample_strata` with the same arguments.

    Keys of the same type get the same random score in any table, and high scores are only sampled
    in tiny strata. So if the sample is too large to broadcast, only low-scoring rows are shuffled.
    """
    keys = sample.select(*draws.key)
    key_dimension = Dimension(keys, keys.columns)
    if key_dimension.is_small or df.select(*draws.key).dtypes != keys.dtypes:
        return key_dimension.lookup(df, "semi")
    is_low_score = draws.uniform(_STRATUM_STREAM) < _LOW_TICKET_MARGIN / one_in
    low_df, high_df = (
        lookup(df.filter(c), keys.filter(c), keys.columns, "semi")
        for c in (is_low_score, ~is_low_score)
    )
    return low_df.unionByName(high_df)


def resample(
    df: DataFrame, mean: float, draws: RandomDraws, name: str = "copy_no"
) -> DataFrame:
    """Sample with replacement: emit each row a Poisson number of times, numbered from 1."""
    distribution = Poisson(mean)
    if mean > _LARGE_GROWTH:
        df = df.repartition(get_shuffle_partitions(df.sparkSession), *draws.key)
    num_copies = draws.choice("sample.copies", distribution.weights)
    copies = repeat_rows(df, num_copies, name, distribution.largest)
    if distribution.largest > _LARGEST_INT:
        return copies
    return copies.withColumn(name, col(name).cast("int"))


def resample_to_size(
    df: DataFrame, size: int, draws: RandomDraws, name: str = "copy_no"
) -> DataFrame:
    """Upsample or downsample with :func:`resample` to an expected row count of ``size``."""
    row_count = df.count()
    return resample(df, size / row_count if row_count else 0.0, draws, name)


def _sample_candidates(
    df: DataFrame, total: int, fraction: float, seed: int
) -> DataFrame:
    """Return the rows whose uniform random score, stored in ``_ticket``, is below ``fraction``."""
    score = RandomDraws(seed, ["_hash", "_copy"]).uniform("sample.ticket")

    def filter_by_score(input_df: DataFrame) -> DataFrame:
        scored = number_copies(input_df, "_copy", total).withColumn("_ticket", score)
        return scored.filter(col("_ticket") < fraction)

    hashed = df.withColumn("_hash", fingerprint(*df.columns))
    if fraction < _SPARSE_SHARE:
        hashes = filter_by_score(hashed.select("_hash")).select("_hash").distinct()
        hashed = lookup(hashed, materialize(hashes, "shortlist"), ["_hash"], "semi")
    return filter_by_score(hashed).drop("_hash", "_copy")
