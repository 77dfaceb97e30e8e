"""Shuffle n-grams in compressed blocks, which are much smaller than one row per n-gram."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ordersynth.llm.batches import run_slices, sum_by_key

Block = dict[str, Any]
KeyCounts = tuple[np.ndarray, np.ndarray]

COUNT_BLOCK_SCHEMA = "shard long, grams binary, counts binary"

_MAX_TASKS = 100_000
_CHUNK_SIZE = 1_000_000


def pack(values: np.ndarray) -> bytes:
    """Split integers into byte planes and compress them, dropping unused high bytes."""
    unsigned = np.ascontiguousarray(values, "<i8").view("<u8").ravel()
    width = np.min_scalar_type(unsigned.max(initial=0)).itemsize
    planes = unsigned.view(np.uint8).reshape(-1, 8)[:, :width].T.flatten()
    return (
        bytes([width])
        + len(planes).to_bytes(7)
        + pa.compress(planes, "zstd", asbytes=True)
    )


def unpack(packed: bytes) -> np.ndarray:
    """Decompress the output of :func:`pack` into a flat integer array."""
    width = packed[0]
    size = int.from_bytes(packed[1:8])
    planes = np.frombuffer(pa.decompress(packed[8:], size, "zstd"), np.uint8).reshape(
        width, -1
    )
    return np.stack(planes, axis=1).view(f"<u{width}").ravel().astype(np.int64)


def members(group_ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct group id with its indices in ascending order."""
    order = np.argsort(
        group_ids.astype(np.min_scalar_type(group_ids.max(initial=0))), kind="stable"
    )
    for run in run_slices(group_ids[order]):
        yield int(group_ids[order[run.start]]), order[run]


def block(**fields: int | bytes) -> pa.RecordBatch:
    """Build a single-row record batch."""
    return pa.record_batch({name: [value] for name, value in fields.items()})


def make_count_block(
    shard: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack sorted distinct keys (delta-encoded) and their counts into a block for ``shard``."""
    return block(shard=shard, grams=pack(np.diff(keys, prepend=0)), counts=pack(counts))


def make_count_blocks(
    shard_ids: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group keys by shard and build one block per shard with :func:`make_count_block`."""
    return (
        make_count_block(shard, keys[indices], counts[indices])
        for shard, indices in members(shard_ids)
    )


def merge_count_blocks(
    blocks: Iterable[Block], counts_each: tuple[int, ...] = ()
) -> KeyCounts:
    """Merge count blocks into sorted distinct keys and their summed counts.

    ``counts_each`` is the shape of the counts for one key, and defaults to a scalar.
    """
    unpacked = (
        (
            np.cumsum(unpack(row["grams"])),
            unpack(row["counts"]).reshape(-1, *counts_each),
        )
        for row in blocks
    )
    chunks = sum_in_chunks(unpacked)
    merged = next(
        chunks, (np.zeros(0, np.int64), np.zeros((0, *counts_each), np.int64))
    )
    for chunk in chunks:
        merged = _merge_counts([merged, chunk])
    return merged


def make_ngram_block(
    shard: int, ngrams: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Pack n-grams (one column of word ids each) and their counts into a block for ``shard``."""
    return block(shard=shard, grams=pack(ngrams), counts=pack(counts))


def make_ngram_blocks(
    shard_ids: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Group n-grams by shard and build one block per shard with :func:`make_ngram_block`."""
    return (
        make_ngram_block(shard, ngrams.take(indices, 1), counts[indices])
        for shard, indices in members(shard_ids)
    )


def merge_ngram_blocks(blocks: Iterable[Block], order: int) -> KeyCounts:
    """Merge n-gram blocks into sorted distinct n-grams and their summed counts."""
    buffer = [(np.zeros((order, 0), np.int64), np.zeros(0, np.int64))]
    size = 0
    for row in blocks:
        buffer.append((unpack(row["grams"]).reshape(order, -1), unpack(row["counts"])))
        size += len(buffer[-1][1])
        if size >= _CHUNK_SIZE:
            buffer = [sum_by_ngram(*map(np.hstack, zip(*buffer, strict=True)))]
            size = 0
    return sum_by_ngram(*map(np.hstack, zip(*buffer, strict=True)))


def sum_by_ngram(ngrams: np.ndarray, counts: np.ndarray) -> KeyCounts:
    """Return the sorted distinct n-grams and their summed counts."""
    bits_per_id = int(ngrams.view(np.uint64).max(initial=0)).bit_length()
    # If an n-gram's ids fit in one integer, pack them and sort once instead of once per word.
    if bits_per_id * len(ngrams) < 64:
        order = np.argsort(reduce(lambda keys, ids: keys << bits_per_id | ids, ngrams))
    else:
        order = np.lexsort(ngrams[::-1])
    ngrams = ngrams.take(order, 1)
    is_group_start = np.ones(len(order), dtype=bool)
    is_group_start[1:] = (ngrams[:, 1:] != ngrams[:, :-1]).any(axis=0)
    group_starts = np.flatnonzero(is_group_start)
    return ngrams.take(group_starts, 1), np.add.reduceat(counts[order], group_starts)


def sum_in_chunks(partial_counts: Iterable[KeyCounts]) -> Iterator[KeyCounts]:
    """Buffer partial counts into chunks of bounded size, and yield each chunk summed by key."""
    buffer, size = [], 0
    for key_counts in partial_counts:
        buffer.append(key_counts)
        size += len(key_counts[0])
        if size >= _CHUNK_SIZE:
            yield _merge_counts(buffer)
            buffer, size = [], 0
    if buffer:
        yield _merge_counts(buffer)


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    """Yield each row of the batches as a dict, copying one row at a time."""
    for batch in batches:
        for index in range(batch.num_rows):
            yield from batch.slice(index, 1).to_pylist()


def map_shards(
    blocks: DataFrame,
    num_shards: int,
    func: Callable[[Iterator[Block]], Iterable[pa.RecordBatch]],
    schema: str,
    order_by: Iterable[str] = (),
) -> DataFrame:
    """Stream the blocks of each ``shard`` through ``func`` without loading them all into memory."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for _, shard_blocks in groupby(iter_blocks(batches), itemgetter("shard")):
            yield from func(shard_blocks)

    partitioned = blocks.repartitionById(
        min(num_shards, _MAX_TASKS), blocks["shard"].cast("int")
    )
    return partitioned.sortWithinPartitions("shard", *order_by).mapInArrow(
        process_partition, schema
    )


def _merge_counts(partial_counts: list[KeyCounts]) -> KeyCounts:
    return sum_by_key(*map(np.concatenate, zip(*partial_counts, strict=True)))
