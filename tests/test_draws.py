"""Tests for the distribution, independence and determinism of keyed random draws."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from ordersynth.functions.draws import RandomDraws, Poisson, _build_alias_table
from tests.support import assert_distributed, to_multiset, physical_plan

DRAWS = RandomDraws(1, ["id"])
UNIFORM_PAIR_WEIGHTS = dict.fromkeys(product(range(4), repeat=2), 1)


def drawn(spark, *columns, num_rows=40_000):
    rows = spark.range(num_rows).select(*columns).collect()
    return [row[0] if len(row) == 1 else tuple(row) for row in rows]


def test_uniform_is_evenly_distributed_over_unit_interval(spark):
    buckets = (math.floor(value * 10) for value in drawn(spark, DRAWS.uniform("u")))
    assert_distributed(buckets, dict.fromkeys(range(10), 1))


def test_integer_bounds_are_inclusive(spark):
    assert_distributed(
        drawn(spark, DRAWS.integer("n", -2, 3)), dict.fromkeys(range(-2, 4), 1)
    )


def test_chance_is_always_false_at_zero_and_true_at_one(spark):
    assert set(drawn(spark, DRAWS.chance("a", 0), DRAWS.chance("b", 1))) == {
        (False, True)
    }


def test_choice_follows_weights_and_excludes_zero_weight_values(spark):
    weights = {"a": 0.5, 'odd "key"\\': 3, "never": 0, "": 1.5}
    assert_distributed(drawn(spark, DRAWS.choice("c", weights)), weights)


def test_choice_tables_are_constant_folded(spark):
    assert "from_json" not in physical_plan(
        spark.range(9).select(DRAWS.choice("c", {"a": 1, "b": 2}).alias("chosen"))
    )


@pytest.mark.parametrize(
    "other",
    [
        lambda: DRAWS.below("second", 4),
        lambda: RandomDraws(2, ["id"]).below("first", 4),
        lambda: RandomDraws(1, ["id"], "scope").below("first", 4),
        lambda: RandomDraws(1, [col("id") + 1]).below("first", 4),
        lambda: DRAWS.per(lit(1)).below("first", 4),
    ],
    ids=["stream", "seed", "scope", "next key", "longer key"],
)
def test_draws_are_independent(spark, other):
    assert_distributed(
        drawn(spark, DRAWS.below("first", 4), other()), UNIFORM_PAIR_WEIGHTS
    )


def test_draws_do_not_depend_on_partitioning(spark):
    def collect_draws(num_partitions):
        return to_multiset(
            spark.range(500)
            .repartition(num_partitions)
            .select("id", DRAWS.uniform("u"))
        )

    assert collect_draws(1) == collect_draws(7)


@settings(database=None)
@given(st.lists(st.integers(0, 10**9), min_size=1, max_size=40).filter(any))
def test_alias_table_probabilities_match_normalized_weights(weights):
    values, probabilities, aliases = _build_alias_table(dict(enumerate(weights)))
    mass = Counter()
    for value, probability, alias in zip(values, probabilities, aliases, strict=True):
        mass[value] += min(probability, 1) / len(values)
        mass[alias] += (1 - min(probability, 1)) / len(values)
    for value, weight in enumerate(weights):
        assert mass[value] == pytest.approx(weight / sum(weights), abs=1e-12)


@pytest.mark.parametrize("mean", [1e-9, 0.3, 2.5, 40, 1e6])
def test_poisson_weights_match_pmf(mean):
    weights = Poisson(mean).weights
    pmf = {k: math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in weights}
    total = sum(weights.values())
    assert sum(pmf.values()) == pytest.approx(1)
    assert {k: weight / total for k, weight in weights.items()} == pytest.approx(
        pmf, rel=1e-6
    )


def test_rejects_invalid_arguments(spark):
    for invalid_call in (
        lambda: Poisson(-1),
        lambda: DRAWS.integer("n", 2, 1),
        lambda: DRAWS.choice("c", {}),
        lambda: DRAWS.choice("c", {"a": 2, "b": -1}),
    ):
        with pytest.raises(ValueError):
            invalid_call()
