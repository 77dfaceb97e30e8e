"""Allocate exact quotas to shards as a global random shuffle would, without running that shuffle.

If all blocks were shuffled together and split into equal shards, the per-source block counts in
the first half would follow a multivariate hypergeometric distribution. Sampling those counts and
recursing into each half gives every shard its quotas (Sanders et al., "Efficient parallel random
sampling", 2018). All random draws are hash-based, so task retries are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    pmod,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from ordersynth.functions.draws import RandomDraws
from ordersynth.llm.text import let

_LEVELS_PER_STAGE = 6
_SWAP_ROUNDS = 48


def split_quotas(root: DataFrame, num_shards: int, seed: int) -> DataFrame:
    """Split a single row's ``quotas`` array across shards whose totals differ by at most one.

    Each ``shard`` gets its own ``quotas``, and ``firsts`` holds their sums over all earlier shards.
    """
    zero_offsets = transform("quotas", lambda quota: quota * 0).alias("firsts")
    nodes = root.select(
        _long_literal(0).alias("shard"),
        _long_literal(num_shards).alias("shards"),
        "quotas",
        zero_offsets,
    )
    for level in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(inline(_split_node(seed)))
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(min(1 << level, num_shards), "shard")
    return nodes.drop("shards")


def hypergeometric(
    population: Column, successes: Column, sample_size: Column, draws: RandomDraws
) -> Column:
    """Sample the number of successes in ``sample_size`` draws without replacement.

    Uses the Gumbel-max trick, computing each count's log probability from the previous one. Only
    counts within nine standard deviations plus twenty of the mean are considered, as their total
    probability is indistinguishable from 1 in double precision.
    """
    success_rate = successes / greatest(population, lit(1))
    margin = 9 * sqrt(sample_size * success_rate * (1 - success_rate)) + 20
    min_count = greatest(
        sample_size + successes - population,
        floor(sample_size * success_rate - margin),
        _long_literal(0),
    )
    max_count = least(sample_size, successes, ceil(sample_size * success_rate + margin))

    def update_best(state: Column, count: Column) -> Column:
        score = state["weight"] - log(-log(draws.per(count).uniform("hypergeometric")))
        log_ratio = log((successes - count) / (count + 1))
        log_ratio += log(
            (sample_size - count) / (population - successes - sample_size + count + 1)
        )
        best = greatest(
            state["best"], struct(score.alias("score"), count.alias("count"))
        )
        return struct((state["weight"] + log_ratio).alias("weight"), best.alias("best"))

    initial_best = struct(lit(float("-inf")).alias("score"), min_count.alias("count"))
    initial_state = struct(lit(0.0).alias("weight"), initial_best.alias("best"))
    initial_state = initial_state.cast(
        "struct<weight: double, best: struct<score: double, count: bigint>>"
    )
    return aggregate(sequence(min_count, max_count), initial_state, update_best)[
        "best"
    ]["count"]


def permute_index(index: Column, size: Column, draws: RandomDraws) -> Column:
    """Map an index through a keyed permutation of ``size`` positions, with no lookup table or sort.

    This is the swap-or-not shuffle of Hoang, Morris and Rogaway (2012): each round pairs positions
    by a reflection, and a random bit per pair decides whether they swap.
    """

    def apply_round(position: Column, round_number: Column) -> Column:
        def maybe_swap(partner: Column) -> Column:
            should_swap = draws.per(round_number, greatest(position, partner)).chance(
                "permutation.coin", 0.5
            )
            return when(should_swap, partner).otherwise(position)

        return let(
            pmod(
                draws.per(round_number).below("permutation.axis", size) - position, size
            ),
            maybe_swap,
        )

    return aggregate(
        sequence(lit(1), lit(_SWAP_ROUNDS)), index.cast("long"), apply_round
    )


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, which stays exact beyond 53 bits."""
    return call_function("div", dividend, lit(divisor))


def _split_node(seed: int) -> Column:
    """Split a node that spans several shards into two children. Leaf nodes are left unchanged."""
    shard, num_shards, quotas, offsets = map(
        col, ("shard", "shards", "quotas", "firsts")
    )
    left_shards = integer_divide(num_shards, 2)
    total = aggregate(quotas, _long_literal(0), lambda acc, quota: acc + quota)

    def sample_left_quota(state: Column, quota: Column) -> Column:
        def update_state(count: Column) -> Column:
            sampled_counts = array_append(state["drawn"], count)
            return _urn_struct(
                sampled_counts, state["rest"] - quota, state["wanted"] - count
            )

        draws = RandomDraws(seed, [shard, num_shards, F.size(state["drawn"])])
        return let(
            hypergeometric(state["rest"], quota, state["wanted"], draws), update_state
        )

    def build_children(left_quotas: Column) -> Column:
        right_quotas = zip_with(
            quotas, left_quotas, lambda quota, left_quota: quota - left_quota
        )
        right_offsets = zip_with(
            offsets, left_quotas, lambda offset, left_quota: offset + left_quota
        )
        return array(
            _node_struct(shard, left_shards, left_quotas, offsets),
            _node_struct(
                shard + left_shards,
                num_shards - left_shards,
                right_quotas,
                right_offsets,
            ),
        )

    initial_state = _urn_struct(
        array().cast("array<bigint>"),
        total,
        integer_divide(total * left_shards, num_shards),
    )
    children = let(
        aggregate(quotas, initial_state, sample_left_quota)["drawn"], build_children
    )
    return when(num_shards > 1, children).otherwise(
        array(_node_struct(shard, num_shards, quotas, offsets))
    )


def _urn_struct(
    sampled_counts: Column, remaining_items: Column, remaining_draws: Column
) -> Column:
    return struct(
        sampled_counts.alias("drawn"),
        remaining_items.alias("rest"),
        remaining_draws.alias("wanted"),
    )


def _node_struct(*fields: Column) -> Column:
    names = ("shard", "shards", "quotas", "firsts")
    return struct(
        *(field.alias(name) for field, name in zip(fields, names, strict=True))
    )


def _long_literal(value: int) -> Column:
    return lit(value).cast("long")
