"""Near-duplicate removal using SimHash, with pivot-based filtering of candidate pairs.

Fingerprints are deduplicated, then partitioned into coarse tiles of bounded size such that every
near pair shares a tile. This distributes the search without a cross join. Within a tile, each
fingerprint's Hamming distance to a set of pivots is computed. By the triangle inequality, the
difference between two fingerprints' distances to a pivot is a lower bound on their distance, so a
pair is pruned once any difference exceeds the radius. Only the remaining candidates are verified.

Large clusters of near duplicates produce skewed buckets. These are first linked within each
sub-bucket, at linear cost, and only the fingerprints left out are compared against all the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    isnull,
    min_by,
    size,
    struct,
    to_json,
)
from xxhash import xxh64_digest

from ordersynth.functions.values import nulls_last
from ordersynth.llm.batches import run_slices
from ordersynth.llm.hamming import (
    BITS,
    block_masks,
    assign_buckets,
    tile_skewed_buckets,
)
from ordersynth.llm.rows import join_by_key, explode_copies, row_key
from ordersynth.llm.text import null_to_empty, text_hash
from ordersynth.operators.components import connected_components, extend_components
from ordersynth.operators.joins import Dimension, lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

# Rows of a Hadamard matrix: any two differ in half of their bits, so no pivot is redundant.
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(BITS))
        for row in range(1, BITS, 2)
    ],
    dtype=np.uint64,
)
_PIVOTS_PER_STEP = 4
_HASH_SEED = 42
_BUCKET_ROWS = 256
_ROWS_PER_SWEEP = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return the ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` of each row.

    Two :func:`simhash` fingerprints are connected if at most ``max_distance`` bits differ. A
    component's id is its smallest ``doc_id``, or null if all are null. Null and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows are all returned, and other
    columns are ignored.
    """
    members = _members(docs, shingle_words)
    grouped = _with_representatives(explode_copies(members), members, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", col("head.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row, with all its columns, per :func:`find_near_duplicate_groups` component.

    The row with the smallest id is kept, with nulls last. Ties are broken by row content, so the
    result is independent of row order.
    """
    members = _members(docs, shingle_words)
    key = struct("doc_id", "text_hash").alias("key")
    is_representative = key == col("head")
    duplicates = _with_representatives(members, members, max_distance).filter(
        ~is_representative | (col("copies") > 1)
    )
    duplicate_flags = materialize(
        duplicates.select(key, is_representative.alias("is_head")), "verdicts"
    )
    flagged_docs, flag_column = join_by_key(
        docs, row_key(), duplicate_flags, like=explode_copies(members).select(key)
    )
    unique_docs = flagged_docs.filter(isnull(flag_column)).drop(flag_column)
    if duplicate_flags.filter("is_head").isEmpty():
        return unique_docs
    tied_representatives = flagged_docs.filter(col(flag_column)["is_head"]).drop(
        flag_column
    )
    keyed_rows = tied_representatives.select(
        row_key().alias("key"), struct("*").alias("row")
    )
    deduplicated = keyed_rows.groupBy("key").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def find_fingerprint_components(fingerprints: DataFrame, radius: int) -> DataFrame:
    """Map each ``fingerprint`` with a neighbour within ``radius`` to its component's ``root``.

    The choice of root is arbitrary. The input is read more than once, so it should be materialized.
    """
    masks = block_masks(radius, fingerprints.count(), _BUCKET_ROWS)
    buckets = assign_buckets(fingerprints.select("fingerprint").distinct(), masks)
    roots = connected_components(_find_spanning_edges(buckets, ["part"], radius))
    skewed_buckets = materialize(
        buckets.filter("parts > 1").drop("parts", "part"), "crowded"
    )
    if not skewed_buckets.isEmpty():
        tiled = tile_skewed_buckets(
            _with_roots(skewed_buckets, _build_root_lookup(roots))
        )
        roots = extend_components(
            roots, _find_spanning_edges(tiled, ["low", "high"], radius)
        )
    return roots.toDF("fingerprint", "root")


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, ASCII-lowercased and joined by single spaces. Repeated
    shingles count each time. A text shorter than ``shingle_words`` is treated as one shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words)))),
        strict=False,
    )
    hashes = b"".join(map(xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, BITS)
    majority = bits.sum(axis=0, dtype=np.int32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority), signed=True)


def iter_near_pairs(
    fingerprints: np.ndarray, tile_ids: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all pairs that share a tile and are within ``radius``.

    Each tile is sorted by distance to the first pivot and swept: step k pairs row i with row i + k
    while those distances differ by at most ``radius``. The other pivots then prune the candidates.
    """
    pivot_distances = np.bitwise_count(PIVOTS[:, None] ^ fingerprints).astype(np.int8)
    sort_keys = tile_ids * (2 * BITS + 1) + pivot_distances[0]
    order = np.argsort(sort_keys)
    sort_keys = np.append(sort_keys[order], np.iinfo(np.int64).max)
    pivot_distances = pivot_distances[:, order]
    active, step = np.arange(len(order)), 1
    while len(active := active[sort_keys[active + step] - sort_keys[active] <= radius]):
        candidates = active
        for pivot_start in range(1, len(PIVOTS), _PIVOTS_PER_STEP):
            distances = pivot_distances[pivot_start : pivot_start + _PIVOTS_PER_STEP]
            deltas = distances.take(candidates, axis=1) - distances.take(
                candidates + step, axis=1
            )
            candidates = candidates[np.abs(deltas).max(axis=0) <= radius]
        left = order[candidates]
        right = order[candidates + step]
        within_radius = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= radius
        )
        yield left[within_radius], right[within_radius]
        step += 1


def _members(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``fingerprint`` and number of ``copies`` of each distinct (id, text) pair."""

    def simhash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            (simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    fingerprint = arrow_udf(simhash_batch, "long")(null_to_empty("text").cast("binary"))
    df = repartition_if_small(docs.select("doc_id", "text"))
    df = df.select("doc_id", text_hash(), fingerprint.alias("fingerprint"))
    return materialize(
        df.groupBy(*df.columns).agg(count("*").alias("copies")), "members"
    )


def _with_representatives(df: DataFrame, members: DataFrame, radius: int) -> DataFrame:
    """Add ``head``, the representative (smallest) key in each row's component."""
    roots = _build_root_lookup(find_fingerprint_components(members, radius))
    key = struct("doc_id", "text_hash")
    min_key = min_by(key, nulls_last("doc_id", "text_hash")).alias("head")
    components = (
        _with_roots(members, roots)
        .groupBy("root")
        .agg(min_key, count("*").alias("members"))
    )
    representatives = components.filter(col("members") > 1).drop("members")
    return lookup(_with_roots(df, roots), representatives, ["root"]).withColumn(
        "head", coalesce("head", key)
    )


def _build_root_lookup(roots: DataFrame) -> Dimension:
    return Dimension(roots.toDF("fingerprint", "root"), ["fingerprint"])


def _with_roots(df: DataFrame, roots: Dimension) -> DataFrame:
    """Add each row's component ``root``. An isolated fingerprint is its own root."""
    return roots.lookup(df).withColumn("root", coalesce("root", "fingerprint"))


def _find_spanning_edges(
    buckets: DataFrame, tile_columns: list[str], radius: int
) -> DataFrame:
    """Return a spanning forest of each tile's near pairs, with at most one edge per row.

    ``tile_columns`` identifies a tile within a bucket.
    """
    tiles = (
        buckets.groupBy("table", "key", *tile_columns)
        .agg(collect_list("fingerprint").alias("tile"))
        .filter(size("tile") > 1)
    )

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_sizes = batch["tile"].value_lengths().to_numpy()
            for chunk in run_slices(np.cumsum(tile_sizes) // _ROWS_PER_SWEEP):
                fingerprints = batch["tile"][chunk].flatten().to_numpy()
                tile_ids = np.repeat(
                    np.arange(chunk.stop - chunk.start), tile_sizes[chunk]
                )
                roots = np.arange(len(fingerprints))
                for left, right in iter_near_pairs(
                    fingerprints.view(np.uint64), tile_ids, radius
                ):
                    _union_roots(roots, left, right)
                non_root = fingerprints[roots] != fingerprints
                yield pa.record_batch(
                    {
                        "one": fingerprints[non_root],
                        "other": fingerprints[roots[non_root]],
                    }
                )

    return tiles.select("tile").mapInArrow(find_edges, "one long, other long")


def _union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the endpoints of each edge in place, using union-find with full path compression."""
    while (unmerged := roots[left] != roots[right]).any():
        left, right = left[unmerged], right[unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
