"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordersynth.llm import hamming, queries
from ordersynth.llm.near_duplicates import (
    iter_near_pairs,
    drop_near_duplicates,
    find_fingerprint_components,
    find_near_duplicate_groups,
)
from tests.llm.support import (
    hamming_distance,
    clustered_fingerprints,
    documents,
    make_edge_case_documents,
    random_text,
    shingles,
    simhash,
    table,
)
from tests.support import to_multiset, table_rows


def component_labels(fingerprints, radius):
    labels = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (
            labels[i] != labels[j]
            and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
        ):
            labels = [labels[i] if label == labels[j] else label for label in labels]
    return labels


def get_duplicate_groups(labelled_rows):
    groups = defaultdict(set)
    for member, *label in labelled_rows:
        groups[tuple(label)].add(member)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


def brute_force(rows, radius=4):
    def compute_fingerprint(text):
        return simhash(
            (b" ".join(shingle), 1)
            for shingle in shingles(text.encode().lower().split(), 4)
        )

    fingerprints = [compute_fingerprint(row[1] or "") for row in rows]
    labels = component_labels(fingerprints, radius)

    def get_min_doc_id(label):
        doc_ids = (
            row[0]
            for row, row_label in zip(rows, labels, strict=True)
            if row_label == label
        )
        return min((doc_id for doc_id in doc_ids if doc_id is not None), default=None)

    return Counter(
        (row[0], fingerprints[i], get_min_doc_id(labels[i]))
        for i, row in enumerate(rows)
    )


def test_near_duplicate_query_matches_brute_force(spark, small):
    rows = [(row["doc_id"], row["text"]) for row in table_rows(small, "documents")]
    expected = Counter(
        (doc_id, f"{bits % 2**64:016x}", group_id)
        for doc_id, bits, group_id in brute_force(rows)
    )
    assert to_multiset(queries.near_duplicate_components(spark, small)) == expected
    assert len({group_id for _, _, group_id in expected}) < len(rows)


def test_transitive_duplicates_stay_connected_when_skewed_buckets_are_split(
    spark, monkeypatch
):
    monkeypatch.setattr(hamming, "PART_ROWS", 4)
    words = random_text(600, 1).split()
    rows = [(100 - step, " ".join(words[3 * step :][:400])) for step in range(60)]
    expected = brute_force(rows)
    assert any(
        a[2] == b[2] and hamming_distance(a[1], b[1]) > 8
        for a, b in combinations(expected, 2)
    )
    assert to_multiset(find_near_duplicate_groups(documents(spark, rows))) == expected


def test_components_match_brute_force_with_skewed_buckets(spark, monkeypatch):
    monkeypatch.setattr(hamming, "PART_ROWS", 4)
    fingerprints = clustered_fingerprints(800, 3)
    components_df = find_fingerprint_components(
        table(spark, zip(fingerprints), fingerprint="long"), 4
    )
    expected = zip(fingerprints, component_labels(fingerprints, 4), strict=True)
    assert get_duplicate_groups(components_df.collect()) == get_duplicate_groups(
        expected
    )


def test_skewed_buckets_skip_tiles_within_dominant_component(
    spark, monkeypatch, either_size
):
    monkeypatch.setattr(hamming, "PART_ROWS", 10)
    rows = [(0, 1, n, min(n, 3)) for n in range(1003)] + [
        (0, 2, n, 3) for n in range(2000, 3000)
    ]
    skewed_df = table(
        spark, rows, table="int", key="long", fingerprint="long", root="long"
    )
    tiled_rows = hamming.tile_skewed_buckets(skewed_df)[
        "fingerprint", "key", "low", "high"
    ].collect()
    tiles = get_duplicate_groups(tiled_rows)
    assert len(tiled_rows) == 1000 + 3 * 100 and max(map(len, tiles)) < 30
    assert all(tile > {0, 1, 2} for tile in tiles) and frozenset.union(*tiles) == set(
        range(1003)
    )


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_pivot_pruning_keeps_all_pairs_within_radius(radius):
    fingerprints = clustered_fingerprints(600, radius)
    tile_ids = np.arange(600) % 3
    batches = iter_near_pairs(np.array(fingerprints).view(np.uint64), tile_ids, radius)
    actual_pairs = [
        tuple(sorted(pair)) for batch in batches for pair in zip(*batch, strict=True)
    ]
    assert sorted(actual_pairs) == [
        (i, j)
        for i, j in combinations(range(600), 2)
        if tile_ids[i] == tile_ids[j]
        and hamming_distance(fingerprints[i], fingerprints[j]) <= radius
    ]


@given(
    st.sets(st.integers(0, 63), max_size=6), st.sampled_from([10, 10**6, 10**9, 10**12])
)
def test_at_least_one_mask_excludes_all_differing_bits(differing_bits, corpus_size):
    masks = hamming.block_masks(len(differing_bits), corpus_size, 8)
    assert any(all(not mask >> bit & 1 for bit in differing_bits) for mask in masks)


def test_mask_count_grows_with_corpus_size():
    assert [
        len(hamming.block_masks(4, 10**exponent, 256)) for exponent in (5, 8, 10)
    ] == [5, 15, 35]


def test_edge_case_document_groups_match_brute_force(odd_docs):
    assert to_multiset(find_near_duplicate_groups(odd_docs)) == brute_force(
        make_edge_case_documents()
    )


def test_deduplication_keeps_one_full_row_per_group(odd_docs, either_size):
    deduped_df = drop_near_duplicates(odd_docs)
    blank_duplicates_filter = "doc_id IN (2, 3) OR doc_id IS NULL AND text IS NULL"
    assert deduped_df.columns == odd_docs.columns
    assert to_multiset(deduped_df) == Counter(
        to_multiset(odd_docs).keys()
        - to_multiset(odd_docs.filter(blank_duplicates_filter)).keys()
    )


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).isEmpty()
