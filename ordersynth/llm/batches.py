"""Vectorised operations on Arrow text batches, used by the numpy-based models."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

_SPACE, _WORD, _MARK = range(3)
_BYTE_KINDS = np.array(
    [_SPACE] * 33
    + [_WORD if chr(byte).isalnum() else _MARK for byte in range(33, 128)]
    + [_WORD] * 128,
    dtype=np.int8,
)
_NON_ASCII_SEPARATOR = r"[^\x00-\x7f\pL\pM\pN]"
_BASE = 0x9E3779B97F4A7C15


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into chunks of whole texts, so memory scales at most with the longest text."""
    byte_lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    chunk_ids = np.cumsum(byte_lengths, dtype=np.int64) // SLICE_BYTES
    return run_slices(chunk_ids)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    is_start = np.ones(len(values), dtype=bool)
    is_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_start)


def run_slices(values: np.ndarray) -> Iterator[slice]:
    """Return a slice for each run of consecutive equal values."""
    starts = run_starts(values).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def sum_by_key(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the total count for each key."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and text boundary offsets, treating nulls as empty."""
    binary_texts = texts.fill_null("").cast(pa.large_binary())
    _, offset_buffer, data = binary_texts.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(binary_texts) + 1, 8 * binary_texts.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def mixed(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to 64-bit integers."""
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
    return (bits ^ (bits >> 31)).view(np.int64)


class Tokens:
    """A batch of texts tokenised into lowercase words and, optionally, runs of ASCII punctuation.

    ``owners`` holds the index of each token's source text. Tokens are never materialised as
    strings: a polynomial rolling hash gives the hash of any byte range by subtracting prefix sums.
    """

    def __init__(self, texts: pa.Array, *, punctuation: bool = False) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _NON_ASCII_SEPARATOR, " "
        )
        data, offsets = text_bytes(normalized)
        kinds = _BYTE_KINDS[data]
        is_boundary = np.ones(len(data) + 1, dtype=bool)
        is_boundary[1:-1] = kinds[1:] != kinds[:-1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        is_token = (
            kinds[bounds[:-1]] != _SPACE if punctuation else kinds[bounds[:-1]] == _WORD
        )
        self._starts = bounds[:-1][is_token]
        self._ends = bounds[1:][is_token]
        self.counts = np.diff(np.searchsorted(self._starts, offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)

        powers = np.full(len(data) + 1, _BASE, dtype=np.uint64)
        np.cumprod(powers, out=powers)
        inverse_power = np.uint64(pow(_BASE, -len(data), 1 << 64))
        self._shifts = powers[len(data) - self._starts] * inverse_power
        powers[1:] *= data
        self._sums = np.cumsum(powers, out=powers)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each token, or of its prefix salted with ``prefix_bytes``."""
        starts = self._starts
        ends = (
            np.minimum(self._ends, starts + prefix_bytes)
            if prefix_bytes
            else self._ends
        )
        rolling_hashes = (self._sums[ends] - self._sums[starts]) * self._shifts
        return mixed(rolling_hashes + np.uint64(prefix_bytes or 0))

    def padded(
        self, values: np.ndarray, pad_width: int, pad_value: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad per-token values with ``pad_width`` entries before each text and after the last.

        Return the padded array and the start offset of each text's leading padding.
        """
        shape = (len(values) + pad_width * (len(self.counts) + 1), *values.shape[1:])
        padded_values = np.full(shape, pad_value, dtype=values.dtype)
        padded_values[np.arange(len(values)) + pad_width * (self.owners + 1)] = values
        lengths = self.counts + pad_width
        return padded_values, np.cumsum(lengths) - lengths
