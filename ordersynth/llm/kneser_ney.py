"""Probabilities for an interpolated modified Kneser-Ney trigram model (Chen and Goodman, 1998).

N-gram arrays have one column per n-gram, containing the 64-bit ids of its words in order.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
from pyspark import Broadcast

from ordersynth.llm.batches import mixed, run_starts

# Ids of the boundary tokens, the unknown token (all words seen once), and the most frequent word.
START, END, UNKNOWN, FIRST_WORD = range(4)

# Fallback discounts for counts of 0, 1, 2 and 3+, when there is too little text to estimate them.
_DEFAULT_DISCOUNTS = (0.0, 0.5, 1.0, 1.5)


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary of arbitrary size, with the mapping from trigrams to shards.

    The most frequent words are broadcast and use their ranks as ids. The remaining
    ``stored_words`` stay in sharded tables and use their hashes as ids.

    Each id gets a contiguous key range proportional to its frequency, and the key space is
    range-partitioned into equal shards. A trigram maps into the range of its middle word, at an
    offset determined by its first word. All trigrams with the same context are thus co-located,
    while a frequent word spans as many shards as it needs. Stored words share the last
    ``stored_tokens`` keys, within which each word's hash selects a range of ``stored_length``.
    """

    tables: Broadcast[tuple[pd.Index, np.ndarray]]
    unknown_words: int
    shard_tokens: int
    stored_words: int
    stored_tokens: int
    stored_length: int

    @property
    def words(self) -> pd.Index:
        """The hashes of the broadcast words, in descending order of frequency."""
        return self.tables.value[0]

    @property
    def bounds(self) -> np.ndarray:
        """The start of each broadcast id's key range, followed by the end of the last range."""
        return self.tables.value[1]

    @property
    def size(self) -> int:
        """The number of broadcast ids."""
        return len(self.bounds) - 1

    @property
    def shards(self) -> int:
        """The number of shards."""
        return (int(self.bounds[-1]) + self.stored_tokens - 1) // self.shard_tokens + 1

    @property
    def word_shards(self) -> int:
        """The number of shards in a stored-word table."""
        return self.stored_words // self.shard_tokens + 1

    def is_stored(self, ids: np.ndarray) -> np.ndarray:
        """Return whether each id belongs to a stored word."""
        return ids.view(np.uint64) >= self.size

    def shard_of(self, trigrams: np.ndarray) -> np.ndarray:
        """Return the shard that each trigram is assigned to."""
        shards = self._sole_shards.take(trigrams[1], mode="clip")
        unresolved = np.flatnonzero(shards < 0)
        first, middle = trigrams[:2].take(unresolved, 1)
        start, length = self._stretches(middle)
        shards[unresolved] = (
            start + mixed(first + (middle << 32)) % length
        ) // self.shard_tokens
        return shards

    def shards_of(self, bigrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last shard that may contain trigrams ending in each bigram."""
        start, length = self._stretches(bigrams[0])
        return start // self.shard_tokens, (start + length - 1) // self.shard_tokens

    @cached_property
    def _sole_shards(self) -> np.ndarray:
        """The shard of each single-shard id, else -1. Stored ids clip to the -1 at either end."""
        first, last = self.shards_of(np.arange(1, self.size)[np.newaxis])
        return np.pad(np.where(first == last, first, -1), 1, constant_values=-1)

    def _stretches(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        start = self.bounds.take(ids, mode="clip")
        length = self.bounds[1:].take(ids, mode="clip") - start
        stored = np.flatnonzero(self.is_stored(ids))
        num_offsets = self.stored_tokens - self.stored_length + 1
        start[stored], length[stored] = (
            self.bounds[-1] + ids[stored] % num_offsets,
            self.stored_length,
        )
        return start, length


def discounts(counts_of_counts: Mapping[int, int]) -> np.ndarray:
    """Estimate discounts for counts of 0, 1, 2 and 3+ from the counts of counts for 1 to 4."""
    n = [counts_of_counts.get(count, 0) for count in range(5)]
    if all(n[1:]):
        scale = n[1] / (n[1] + 2 * n[2])
        estimates = [k - (k + 1) * scale * n[k + 1] / n[k] for k in (1, 2, 3)]
        if min(estimates) > 0:
            return np.array([0.0, *estimates])
    return np.array(_DEFAULT_DISCOUNTS)


class Unigrams:
    """Unigram probabilities based on continuation counts (the number of distinct preceding words).

    ``counts_of_counts`` holds the number of ids with a continuation count of 0, 1, 2, 3, 4 and 5+.
    """

    def __init__(self, counts_of_counts: np.ndarray, num_bigrams: int) -> None:
        self._by_count = discounts(dict(enumerate(counts_of_counts)))
        self._total = max(num_bigrams, 1)
        total_discount = (
            counts_of_counts
            @ self._by_count[np.minimum(np.arange(len(counts_of_counts)), 3)]
        )
        self._uniform = (
            total_discount / num_bigrams if num_bigrams else 1.0
        ) / counts_of_counts.sum()

    def probabilities(self, continuation_counts: np.ndarray) -> np.ndarray:
        """Return each word's discounted probability, interpolated with a uniform distribution."""
        discounted_counts = (
            continuation_counts - self._by_count[np.minimum(continuation_counts, 3)]
        )
        return discounted_counts / self._total + self._uniform


class NgramTable:
    """Sorted n-grams of one order with their counts, complete for every context they cover.

    Stored words are re-indexed to follow the ``num_broadcast_ids`` broadcast ids, so each context
    and each n-gram can be encoded as a single integer key, regardless of vocabulary size.
    """

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        discount_by_count: np.ndarray,
        num_broadcast_ids: int,
    ) -> None:
        self._listed = num_broadcast_ids
        self._stored = pd.Index(
            pd.unique(grams[grams.view(np.uint64) >= num_broadcast_ids])
        )
        self._base = num_broadcast_ids + len(self._stored) + 1
        contexts, words = self._numbered(grams)
        starts = run_starts(contexts)
        context_indices = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=len(counts))
        )
        gram_discounts = discount_by_count[np.minimum(counts, 3)]
        totals = np.add.reduceat(counts, starts)
        self._contexts = pd.Index(contexts[starts])
        self._grams = pd.Index(context_indices * self._base + words)
        # Lookup misses read index -1: probability 0 for an n-gram, backoff weight 1 for a context.
        self._kept = np.append((counts - gram_discounts) / totals[context_indices], 0.0)
        self._passed_on = np.append(
            np.add.reduceat(gram_discounts, starts) / totals, 1.0
        )

    def probabilities(self, grams: np.ndarray, lower_order: np.ndarray) -> np.ndarray:
        """Return each n-gram's discounted probability, interpolated with the lower-order model."""
        contexts, words = self._numbered(grams)
        context_indices = self._contexts.get_indexer(contexts)
        probs = self._passed_on[context_indices] * lower_order
        seen = np.flatnonzero(context_indices >= 0)
        keys = context_indices[seen] * self._base + words[seen]
        probs[seen] += self._kept[self._grams.get_indexer(keys)]
        return probs

    def _numbered(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Encode each n-gram as an integer context key and the dense id of its last word."""
        dense_ids = grams.copy()
        is_stored = grams.view(np.uint64) >= self._listed
        if is_stored.any():
            dense_ids[is_stored] = (
                self._stored.get_indexer(grams[is_stored]) + self._listed + 1
            )
        return (
            reduce(lambda acc, ids: acc * self._base + ids, dense_ids[:-1]),
            dense_ids[-1],
        )
