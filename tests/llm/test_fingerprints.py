"""Test weighted SimHash fingerprints and their block tables against a pure Python reference."""

from __future__ import annotations

import statistics
from collections import Counter
from itertools import combinations

import pytest
import regex

from ordersynth.llm import hamming
from ordersynth.llm.fingerprints import (
    as_hex,
    count_neighbours,
    fingerprint_documents,
    hamming_similarity,
    find_near_pairs,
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
    with_conflicting_columns,
)
from tests.support import to_multiset


def reference_fingerprint(text):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    terms = (" ".join(shingle).encode() for shingle in shingles(words, 3))
    return simhash((term, min(len(term), 32)) for term in terms)


def test_edge_case_fingerprints_match_reference(odd_docs):
    expected = Counter(
        (row[0], reference_fingerprint(row[1])) for row in make_edge_case_documents()
    )
    assert to_multiset(fingerprint_documents(odd_docs)) == expected
    assert (1, 0) in expected and (2, 0) in expected


def test_tied_bits_are_zero_and_weights_break_ties(spark):
    texts = ["aa", "bb", "aa bb", "cccc", "aa cccc", "AA,  bb!"]
    fingerprints = dict(
        fingerprint_documents(documents(spark, enumerate(texts)), 1).collect()
    )
    assert fingerprints[2] == fingerprints[0] & fingerprints[1] == fingerprints[5]
    assert fingerprints[4] == fingerprints[3]


def test_hamming_distance_increases_as_more_text_changes(spark):
    rows = [
        (
            1000 * seed + changed,
            f"{random_text(400 - changed, seed)} {random_text(changed, seed + 100)}",
        )
        for seed in range(20)
        for changed in (0, 4, 200, 400)
    ]
    fingerprints = dict(fingerprint_documents(documents(spark, rows)).collect())
    small_change_dist, half_change_dist, full_change_dist = (
        statistics.mean(
            hamming_distance(fingerprints[n], fingerprints[n + changed])
            for n in range(0, 20_000, 1000)
        )
        for changed in (4, 200, 400)
    )
    assert (
        small_change_dist < 5
        and 18 < half_change_dist < 25
        and 29 < full_change_dist < 35
    )


@pytest.mark.parametrize(
    ("radius", "part_rows"), [(0, 1024), (3, 1024), (3, 16), (6, 16)]
)
def test_block_tables_find_each_neighbour_within_radius_once(
    spark, monkeypatch, radius, part_rows
):
    monkeypatch.setattr(hamming, "PART_ROWS", part_rows)
    fingerprints = clustered_fingerprints(400, radius)
    df = table(
        spark, enumerate([*fingerprints, None]), doc_id="long", fingerprint="long"
    )
    df = with_conflicting_columns(df)
    pairs = (
        (*pair, hamming_distance(*pair))
        for pair in combinations(sorted(set(fingerprints)), 2)
    )
    assert to_multiset(find_near_pairs(df, radius)) == Counter(
        pair for pair in pairs if pair[2] <= radius
    )

    counts_df = count_neighbours(df, radius)
    expected = [
        sum(hamming_distance(left, right) <= radius for right in fingerprints) - 1
        for left in fingerprints
    ]
    assert counts_df.columns == [*df.columns, "neighbours"]
    assert dict(counts_df.select("doc_id", "neighbours").collect()) == dict(
        enumerate([*expected, 0])
    )


def test_fingerprints_are_formatted_and_compared_as_unsigned(spark):
    pair_df = table(spark, [(-1, 255)], one="long", other="long")
    result_df = pair_df.select(
        as_hex("one"), as_hex("other"), hamming_similarity("one", "other")
    )
    assert result_df.first() == ("f" * 16, "00000000000000ff", 0.125)


def test_empty_input_yields_no_fingerprints(no_docs):
    fingerprints = fingerprint_documents(no_docs)
    assert (
        find_near_pairs(fingerprints).isEmpty()
        and count_neighbours(fingerprints).isEmpty()
    )
