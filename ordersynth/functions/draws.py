"""Deterministic random draws, computed by hashing a seed, a stream name and the row key.

``rand(seed)`` depends on partitioning and can change when a task is retried. A hash-based draw is
an ordinary deterministic expression: it is stable across retries, repartitioning and micro-batch
boundaries, and it does not block Catalyst from pushing down filters or collapsing projections.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import lit, pmod, shiftrightunsigned, when, xxhash64

from ordersynth.functions.constants import constant_array
from ordersynth.functions.values import ColumnOrName

_UNIFORM_BITS = 53
_VALUE_TYPES = {str: "string", int: "bigint", float: "double", bool: "boolean"}


@dataclass(frozen=True)
class Poisson:
    """A truncated Poisson distribution, represented as a weight per count.

    The total probability of the omitted tails is below the resolution of a uniform draw.
    """

    mean: float

    def __post_init__(self) -> None:
        if not 0 <= self.mean < math.inf:
            raise ValueError(
                f"a Poisson mean must be finite and not negative, got {self.mean}"
            )

    @cached_property
    def weights(self) -> dict[int, float]:
        """Weights relative to the mode, because raw probabilities underflow for a large mean."""
        cutoff = 2.0 ** -(_UNIFORM_BITS + 2)
        low = high = int(self.mean)
        weights = {low: 1.0}
        while (weight := weights[high] * self.mean / (high + 1)) > cutoff:
            high += 1
            weights[high] = weight
        while low and (weight := weights[low] * low / self.mean) > cutoff:
            low -= 1
            weights[low] = weight
        return dict(sorted(weights.items()))

    @property
    def largest(self) -> int:
        """The largest count that can be drawn."""
        return max(self.weights)


@dataclass(frozen=True, eq=False)
class RandomDraws:
    """Generator of deterministic random columns for rows identified by ``key``.

    Draws with different stream names, seeds or scopes are independent. Rows with equal keys get
    equal values, so the key should be unique and not null.
    """

    seed: int
    key: Sequence[ColumnOrName]
    scope: str = ""

    def per(self, *columns: ColumnOrName) -> RandomDraws:
        """Return a copy with ``columns`` added to the key, to distinguish rows after a fan-out."""
        return replace(self, key=(*self.key, *columns))

    def bits(self, stream: str) -> Column:
        """Draw a uniform 64-bit integer."""
        stream_id = repr((self.seed, self.scope, stream)).encode()
        salt = int.from_bytes(
            hashlib.sha256(stream_id).digest()[:8], "big", signed=True
        )
        return xxhash64(lit(salt), *self.key)

    def uniform(self, stream: str) -> Column:
        """Draw a uniform double in [0, 1)."""
        return (
            shiftrightunsigned(self.bits(stream), 64 - _UNIFORM_BITS)
            * 2.0**-_UNIFORM_BITS
        )

    def chance(self, stream: str, probability: float) -> Column:
        """Return true with the given probability (a Bernoulli trial)."""
        return self.uniform(stream) < probability

    def below(self, stream: str, bound: int | Column) -> Column:
        """Draw a uniform long in [0, ``bound``). The bound must be positive."""
        return pmod(self.bits(stream), lit(bound))

    def integer(self, stream: str, low: int, high: int) -> Column:
        """Draw a uniform long between ``low`` and ``high``, inclusive."""
        if low > high:
            raise ValueError(f"no integer lies between {low} and {high}")
        return self.below(stream, high - low + 1) + low

    def choice(self, stream: str, weights: Mapping[Any, float]) -> Column:
        """Sample a key in proportion to its weight. Keys must be all strings or all numbers.

        Uses Walker's alias method, so each draw takes constant time for any number of keys.
        """
        values, probs, aliases = _build_alias_table(weights)
        element_type = _VALUE_TYPES[type(values[0])]
        slot = self.below(stream, len(values)).cast("int")
        use_primary = (
            self.uniform(f"{stream}.alias") < constant_array(probs, "double")[slot]
        )
        primary_value = when(use_primary, constant_array(values, element_type)[slot])
        return primary_value.otherwise(constant_array(aliases, element_type)[slot])


def _build_alias_table(
    weights: Mapping[Any, float],
) -> tuple[list[Any], list[float], list[Any]]:
    """Return the primary value, acceptance probability and alias for each equally likely slot."""
    if not any(weights.values()) or min(weights.values()) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    values = [value for value, weight in weights.items() if weight]
    mean_weight = sum(weights.values()) / len(values)
    probs = [weights[value] / mean_weight for value in values]
    aliases = values.copy()
    underfull = [slot for slot, prob in enumerate(probs) if prob < 1]
    overfull = [slot for slot, prob in enumerate(probs) if prob >= 1]
    while underfull and overfull:
        underfull_slot = underfull.pop()
        overfull_slot = overfull[-1]
        aliases[underfull_slot] = values[overfull_slot]
        probs[overfull_slot] -= 1 - probs[underfull_slot]
        if probs[overfull_slot] < 1:
            underfull.append(overfull.pop())
    return values, probs, aliases
