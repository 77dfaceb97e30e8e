"""Byte-level prediction by partial matching (PPM), with escape method C and full exclusion.

See Moffat, "Implementing the PPM data compression scheme", 1990. An n-gram is a byte together with
the ``order`` bytes before it, packed into one integer with the most recent byte least significant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from ordersynth.llm.batches import run_starts, sum_by_key, text_bytes

MAX_ORDER = 6

_ALPHABET_SIZE = 256

# Pads the context at the start of a text. This byte never occurs in UTF-8.
_PAD_BYTE = 0xFF


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed n-gram ending at each byte, and the offsets that delimit the texts."""
    content, offsets = text_bytes(texts)
    grams = np.zeros((len(content), 8), np.uint8)
    for lag in range(order + 1):
        grams[:, lag] = content
        content = np.roll(content, 1)
        content[offsets[offsets < len(content)]] = _PAD_BYTE
    return grams.view("<i8").ravel(), offsets


@dataclass(frozen=True)
class _ContextLevel:
    """Next-byte statistics for all contexts of one length.

    ``inherited`` is the total count of a context's next bytes in its parent (next shorter) context.
    """

    mask: int
    grams: pd.Index
    counts: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    distinct: np.ndarray
    inherited: np.ndarray


class ContextTree:
    """A static PPM model of one language, built from its highest-order n-gram counts."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int) -> None:
        self._depths: list[_ContextLevel] = []
        for context_length in range(order + 1):
            mask = (1 << 8 * (context_length + 1)) - 1
            level_grams, level_counts = sum_by_key(grams & mask, counts)
            parent_counts = np.zeros_like(level_counts)
            if self._depths:
                parent = self._depths[-1]
                parent_counts = parent.counts[
                    parent.grams.get_indexer(level_grams & parent.mask)
                ]
            context_starts = run_starts(level_grams >> 8)
            level = _ContextLevel(
                mask=mask,
                grams=pd.Index(level_grams),
                counts=level_counts,
                contexts=pd.Index(level_grams[context_starts] >> 8),
                totals=np.add.reduceat(level_counts, context_starts),
                distinct=np.diff(context_starts, append=len(level_grams)),
                inherited=np.add.reduceat(parent_counts, context_starts),
            )
            self._depths.append(level)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the exact code length, in bits, of the last byte of each n-gram.

        Coding starts in the longest known context and escapes to shorter ones until one has seen
        the byte, finally falling back to a uniform distribution. Excluded bytes get no probability.
        """
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        num_excluded, excluded_total = np.zeros((2, len(grams)), np.int64)
        for level in reversed(self._depths):
            context_indices = level.contexts.get_indexer(
                (grams[pending] & level.mask) >> 8
            )
            has_context = context_indices >= 0
            active = pending[has_context]
            context_indices = context_indices[has_context]
            gram_indices = level.grams.get_indexer(grams[active] & level.mask)
            # Escaping costs zero bits when all of a context's bytes are already excluded.
            escapes = np.maximum(
                level.distinct[context_indices] - num_excluded[active], 1
            )
            total = level.totals[context_indices] - excluded_total[active] + escapes
            bits[active] += np.log2(
                total / np.where(gram_indices >= 0, level.counts[gram_indices], escapes)
            )
            num_excluded[active] = level.distinct[context_indices]
            excluded_total[active] = level.inherited[context_indices]
            pending = np.concatenate([pending[~has_context], active[gram_indices < 0]])
        bits[pending] += np.log2(_ALPHABET_SIZE - num_excluded[pending])
        return bits
