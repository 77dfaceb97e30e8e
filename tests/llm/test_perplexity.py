"""Tests for the sharded Kneser-Ney model against an in-memory reference implementation."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st

from ordersynth.llm import queries
from ordersynth.llm.ngram_blocks import pack, unpack
from ordersynth.llm.perplexity import LanguageModel, flag_by_perplexity
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import table_rows


class ReferenceKneserNey:
    """Interpolated modified Kneser-Ney model that maps words seen only once to a shared ``<rare>`` token."""

    def __init__(self, texts):
        token_counts = Counter(token for text in texts for token in self.tokens(text))
        self.known = {token for token, count in token_counts.items() if count > 1}
        self.rare = len(token_counts) - len(self.known)
        ngram_counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.after, self.discounts = defaultdict(dict), {}
        for order in (3, 2, 1):
            for ngram, count in ngram_counts.items():
                self.after[ngram[:-1]][ngram[-1]] = count
            n = Counter(ngram_counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            estimates = [
                k - (k + 1) * y * n[k + 1] / n[k] if n[k] else 0 for k in (1, 2, 3)
            ]
            self.discounts[order] = (
                estimates if n[4] and min(estimates) > 0 else [0.5, 1, 1.5]
            )
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    @staticmethod
    def tokens(text):
        return regex.findall(r"[a-z0-9]+|[^a-z0-9\s]+", text.lower())

    def trigrams(self, text):
        words = (
            token if token in self.known else "<rare>" for token in self.tokens(text)
        )
        padded_tokens = ["<s>", "<s>", *words, "</s>"]
        return list(
            zip(padded_tokens, padded_tokens[1:], padded_tokens[2:], strict=False)
        )

    def chance(self, ngram):
        lower_order_prob = (
            self.chance(ngram[1:]) if ngram[1:] else 1 / (len(self.known) + 2)
        )
        if not (counts := self.after.get(ngram[:-1])):
            return lower_order_prob
        word_discounts = {
            word: self.discounts[len(ngram)][min(n, 3) - 1]
            for word, n in counts.items()
        }
        discounted_count = counts.get(ngram[-1], 0) - word_discounts.get(ngram[-1], 0)
        return (
            discounted_count + sum(word_discounts.values()) * lower_order_prob
        ) / sum(counts.values())

    def perplexity(self, text):
        ngrams = self.trigrams(text)
        probabilities = (
            self.chance(ngram) / (self.rare if ngram[2] == "<rare>" else 1)
            for ngram in ngrams
        )
        return math.exp(-sum(map(math.log, probabilities)) / len(ngrams))


TRUSTED_TEXTS = [
    f"{random_text(50, n, 'bd').replace('a ', ' of the ')}. {random_text(8, n)}"
    for n in range(120)
]


def test_reference_probabilities_sum_to_one_with_estimated_discounts():
    model = ReferenceKneserNey(TRUSTED_TEXTS)
    assert [0.5, 1, 1.5] not in (model.discounts[2], model.discounts[3])
    for context in (("of", "the"), ("<s>", "<s>"), ("the", "the")):
        words = [*model.known, "<rare>", "</s>"]
        assert sum(model.chance((*context, word)) for word in words) == pytest.approx(1)


@pytest.mark.parametrize(("shard_tokens", "waves"), [(1_000_000, 1), (700, 3)])
def test_sharded_perplexities_match_reference(spark, shard_tokens, waves):
    eval_texts = [
        *TRUSTED_TEXTS[:5],
        *(random_text(40, n, "bdk") for n in range(500, 510)),
        "ZZZ?!",
        "be",
    ]
    duplicate_texts = ["of the " * 40] * 300
    model = LanguageModel.fit(
        documents(spark, enumerate(TRUSTED_TEXTS)), shard_tokens=shard_tokens
    )
    scored_rows = model.score(
        documents(spark, enumerate(eval_texts + duplicate_texts)), waves
    ).collect()
    reference = ReferenceKneserNey(TRUSTED_TEXTS)
    expected = {
        text: reference.perplexity(text) for text in {*eval_texts, *duplicate_texts}
    }
    assert (model.vocabulary.shards > 10) == (shard_tokens == 700)
    assert len(scored_rows) == len(eval_texts + duplicate_texts)
    assert [row.perplexity for row in scored_rows] == pytest.approx(
        [expected[r.text] for r in scored_rows]
    )


@pytest.mark.parametrize(("listed_words", "shard_tokens"), [(0, 1_000_000), (20, 150)])
def test_words_outside_broadcast_vocabulary_are_counted_individually(
    spark, listed_words, shard_tokens
):
    eval_texts = [
        *TRUSTED_TEXTS[:20],
        *(random_text(40, n, "bdk") for n in range(500, 510)),
        "ZZZ?!",
        "be",
    ]
    train_df = documents(spark, enumerate(TRUSTED_TEXTS)).repartition(3)
    model = LanguageModel.fit(train_df, listed_words, shard_tokens)
    scored_df = model.score(
        documents(spark, enumerate([None, *eval_texts, ""])).repartition(3), 2
    )
    reference = ReferenceKneserNey(TRUSTED_TEXTS)
    vocabulary = model.vocabulary
    expected = {text: reference.perplexity(text) for text in eval_texts} | {
        None: None,
        "": None,
    }
    assert {row.text: row.perplexity for row in scored_df.collect()} == pytest.approx(
        expected
    )
    assert len(vocabulary.words) <= listed_words
    assert len(vocabulary.words) + vocabulary.stored_words == len(reference.known)
    assert vocabulary.unknown_words == reference.rare
    assert (vocabulary.word_shards > 1) == (shard_tokens == 150)


def test_low_quality_documents_have_higher_drop_rate_than_unlabelled(spark, medium):
    quality_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(medium, "labels")
    }
    dropped_by_label = defaultdict(list)
    for row in queries.document_perplexities(spark, medium).collect():
        dropped_by_label[quality_labels.get(row.doc_id)].append(not row.keep)
    assert not any(dropped_by_label[1]) and np.mean(dropped_by_label[0]) > 3 * np.mean(
        dropped_by_label[None]
    )


def test_quantile_threshold_is_computed_per_language(spark):
    perplexities_by_lang = {
        "a": [1, 2, 3, 4, None],
        "b": [100, 300, 300, 300],
        None: [7, 9],
        "c": [None],
    }
    rows = [
        (lang, value)
        for lang, values in perplexities_by_lang.items()
        for value in values
    ]
    scored_df = with_conflicting_columns(
        table(spark, rows, lang="string", perplexity="double")
    )
    flagged_rows = flag_by_perplexity(scored_df, 0.5).collect()
    assert {r.lang: r.threshold for r in flagged_rows} == {
        "a": 2,
        "b": 300,
        None: 7,
        "c": None,
    }
    assert sorted(r.perplexity for r in flagged_rows if r.keep) == [
        1,
        2,
        7,
        100,
        300,
        300,
        300,
    ]


def test_documents_without_tokens_have_null_perplexity(odd_docs):
    rows = flag_by_perplexity(LanguageModel.fit(odd_docs).score(odd_docs), 1).collect()
    assert len(rows) == len(make_edge_case_documents())
    assert {row.doc_id for row in rows if row.perplexity is None} == {1, 2, 3, None}
    assert all(row.keep == (row.perplexity is not None) for row in rows)
    assert len({row.perplexity for row in rows if row.doc_id in (8, 9)}) == 3


def test_empty_training_set_gives_constant_perplexity(odd_docs, no_docs):
    model = LanguageModel.fit(no_docs)
    scores = [
        row.perplexity for row in model.score(odd_docs).collect() if row.perplexity
    ]
    assert scores == pytest.approx([2.0] * 10)
    assert flag_by_perplexity(model.score(no_docs)).isEmpty()


@given(st.lists(st.integers(-(2**63), 2**63 - 1)))
def test_pack_unpack_round_trip(values):
    assert unpack(pack(np.array(values, np.int64))).tolist() == values
