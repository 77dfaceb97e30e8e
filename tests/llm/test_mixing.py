"""Tests for hypergeometric quota splitting and source mixing targets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import cycle, pairwise

import pytest
from pyspark.sql.functions import col, lit, sequence, transform

from ordersynth.functions.draws import RandomDraws
from ordersynth.llm import mixing, queries
from ordersynth.llm.mixing import MixSettings, mix_sources
from ordersynth.llm.splitting import hypergeometric, permute_index, split_quotas
from tests.llm.support import documents, make_edge_case_documents, random_text, table
from tests.support import assert_count_near, assert_distributed, to_multiset, table_rows


def cap_and_redistribute(sizes, weights):
    """Cap targets at three times the source size, redistributing the excess until none exceeds its cap."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if uncapped[name] * scale > 3 * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: weight * scale for source, weight in uncapped.items()
            }
        capped |= newly_capped


def assert_meets_targets(usage_rows, doc_rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in doc_rows:
        source_sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    targets = cap_and_redistribute(
        source_sizes, dict(zip(sorted_sources, cycle([5, 2, 1])))
    )
    assert Counter(row.doc_id for row in usage_rows) == Counter(
        row[0] for row in doc_rows
    )
    for row in usage_rows:
        assert row.source_size == source_sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        epochs = row.target / max(row.source_size, 1)
        assert (
            math.floor(epochs) * row.size <= row.taken <= math.ceil(epochs) * row.size
        )
        sampled_words[row.source] += row.taken
    assert sampled_words == pytest.approx(targets, abs=0.5001)


@pytest.mark.parametrize(
    "urn", [(20, 7, 12), (2000, 1990, 700), (3000, 1000, 1500), (0, 0, 0)]
)
def test_draws_are_hypergeometric(spark, urn):
    population, successes, sample_size = urn
    draw = hypergeometric(*(lit(n).cast("long") for n in urn), RandomDraws(1, ["id"]))
    pmf = {
        k: math.comb(successes, k)
        * math.comb(population - successes, sample_size - k)
        / math.comb(population, sample_size)
        for k in range(sample_size + 1)
    }
    assert_distributed(
        (row[0] for row in spark.range(3000).select(draw).collect()), pmf
    )


def test_block_permutation_differs_per_key(spark):
    sizes_df = table(
        spark, [(1, 0), (2, 0), (97, 0), (97, 1)], count="long", epoch="long"
    )
    draws = RandomDraws(1, ["epoch"])
    indices = sequence(lit(0), col("count") - 1)
    permuted_indices = transform(
        indices, lambda index: permute_index(index, col("count"), draws)
    )
    permutations = sizes_df.select(permuted_indices).collect()
    assert all(
        sorted(permutation) == list(range(len(permutation)))
        for (permutation,) in permutations
    )
    assert (
        sum(a == b for a, b in zip(permutations[2][0], permutations[3][0], strict=True))
        < 8
    )


def test_split_quotas_assigns_balanced_disjoint_ranges_covering_each_quota(spark):
    quotas = [30_000, 0, 7, 10_000, 20_000]
    root_df = table(spark, [(quotas,)], quotas="array<long>")
    leaves = sorted(split_quotas(root_df, 75, seed=1).collect())
    assert [leaf.shard for leaf in leaves] == list(range(75))
    assert {sum(leaf.quotas) for leaf in leaves} == {800, 801}
    offsets = [0] * len(quotas)
    for leaf in leaves:
        assert leaf.firsts == offsets
        assert_count_near(leaf.quotas[3], 800, 1 / 6)
        offsets = [
            start + quota for start, quota in zip(leaf.firsts, leaf.quotas, strict=True)
        ]
    assert offsets == quotas and len({leaf.quotas[0] for leaf in leaves}) > 20


def test_mixture_usage_query_meets_targets(spark, small):
    rows = [tuple(row.values())[:4] for row in table_rows(small, "documents")]
    assert_meets_targets(queries.mixture_usage(spark, small).collect(), rows)


def test_shard_contents_match_planned_usage(spark, either_size):
    sources = ["web"] * 7 + ["books", "books", "unwanted"]
    rows = [
        (n, f" {random_text(5 + n % 70, n)}\n\n", "en", sources[n % 10])
        for n in range(200)
    ]
    rows += [(200, random_text(90, 200), "en", "rare")] * 2
    docs_df = documents(spark, rows)
    weights = [("web", 1), ("books", 1), ("rare", 9), ("absent", 9), ("unwanted", None)]
    weights = table(spark, weights, source="string", weight="double")
    mixture = mix_sources(
        docs_df, weights, MixSettings(block_words=16, shard_blocks=80)
    )
    usage_rows = mixture.usage().collect()
    chunks = mixture.texts(docs_df).collect()

    planned_words = Counter()
    sampled_words = Counter()
    chunks_by_doc_epoch = defaultdict(set)
    for row in usage_rows:
        planned_words[row.doc_id] += row.taken
    for chunk in chunks:
        words = rows[chunk.doc_id][1].split()
        assert chunk.text.split() == words[chunk.first_word :][: chunk.words]
        sampled_words[chunk.doc_id] += chunk.words
        chunks_by_doc_epoch[chunk.doc_id, chunk.epoch].add(
            (chunk.first_word, chunk.text)
        )
    assert (
        sampled_words == planned_words
        and planned_words[200] == 3 * 180
        and planned_words[9] == 0
    )
    assert planned_words.total() == pytest.approx(
        sum(row.size for row in usage_rows), abs=1
    )
    for doc_id, text, *_ in rows[7:200:10]:
        assert (
            "".join(
                chunk_text for _, chunk_text in sorted(chunks_by_doc_epoch[doc_id, 0])
            )
            == text
        )

    assert all(prev[:3] < curr[:3] for prev, curr in pairwise(chunks))
    block_counts = Counter(shard for shard, _ in {chunk[:2] for chunk in chunks})
    assert (
        len(block_counts) == mixture.shards > 5
        and max(block_counts.values()) - min(block_counts.values()) <= 1
    )
    assert (
        sum(prev.source != curr.source for prev, curr in pairwise(chunks))
        > block_counts.total() / 3
    )


def test_edge_case_documents_meet_targets_regardless_of_partitioning(odd_docs):
    usage_df = queries.plan_mixture(odd_docs).usage()
    assert_meets_targets(usage_df.collect(), make_edge_case_documents())
    assert to_multiset(
        queries.plan_mixture(odd_docs.repartition(5)).usage()
    ) == to_multiset(usage_df)


def test_empty_input_returns_empty_mixture(no_docs):
    mixture = queries.plan_mixture(no_docs)
    assert mixture.usage().isEmpty() and mixture.texts(no_docs).isEmpty()


def test_meets_targets_with_high_source_cardinality(spark):
    rows = [
        (n, "ta " * (1 + n % 23), "en", f"site {n}" if n % 3 else "hub")
        for n in range(18_000)
    ]
    assert_meets_targets(
        queries.plan_mixture(documents(spark, rows)).usage().collect(), rows
    )


def test_pooled_sources_are_evenly_distributed_across_shards(spark, monkeypatch):
    monkeypatch.setattr(mixing, "POOLED_SHARE", 0.5)
    docs_df = documents(
        spark, [(n, random_text(400, n), "en", f"site {n}") for n in range(8)]
    )
    weights_df = docs_df.select("source", lit(1).alias("weight"))
    chunks_df = mix_sources(
        docs_df, weights_df, MixSettings(block_words=1, shard_blocks=800)
    ).pieces
    assert chunks_df.select("source", "block").distinct().count() == 3200
    block_counts = to_multiset(chunks_df.select("source", "shard"))
    assert len(block_counts) == 8 * 4 and block_counts.total() == 3200
    for count in block_counts.values():
        assert_count_near(count, 400, 1 / 4)
