"""Test prediction by partial matching (PPM) against a bytewise reference coder and held-out documents."""

from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ordersynth.llm import queries
from ordersynth.llm.language import LanguageIdentifier, code_lengths
from ordersynth.llm.ppm import ContextTree, byte_ngrams
from tests.llm.support import documents, make_edge_case_documents, random_text
from tests.support import table_rows

TEXTS = st.lists(st.text("ab é\0", max_size=30), min_size=1, max_size=4)


def build_context_tree(texts, order):
    return ContextTree(
        *np.unique(byte_ngrams(pa.array(texts), order)[0], return_counts=True), order
    )


def reference_bits(train_texts, text, order):
    def iter_contexts(text):
        padded = b"\xff" * order + text.encode()
        for end in range(order, len(padded)):
            yield padded[end], [
                padded[start:end] for start in range(end - order, end + 1)
            ]

    counts = defaultdict(Counter)
    for byte, contexts in (
        pair for train_text in train_texts for pair in iter_contexts(train_text)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0.0
    for byte, contexts in iter_contexts(text):
        excluded = set()
        for context in contexts:
            candidates = {
                symbol: n
                for symbol, n in counts[context].items()
                if symbol not in excluded
            }
            if candidates:
                total = sum(candidates.values()) + len(candidates)
                bits += math.log2(total / candidates.get(byte, len(candidates)))
            if byte in candidates:
                break
            excluded |= candidates.keys()
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@settings(deadline=None)
@given(TEXTS, TEXTS, st.integers(0, 6))
def test_code_lengths_match_reference(train_texts, texts, order):
    bits = code_lengths(
        pa.array(texts), [build_context_tree(train_texts, order)], order
    )[:, 0]
    assert bits.tolist() == pytest.approx(
        [reference_bits(train_texts, text, order) for text in texts]
    )


def test_byte_probabilities_sum_to_one():
    tree = build_context_tree([random_text(500, 1)], 3)
    for context in (b" ba", b"zza", b"zzz", b"\xff\xff\xff"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_predicts_language_of_held_out_documents(spark, medium):
    languages = {row["doc_id"]: row["lang"] for row in table_rows(medium, "documents")}
    rows = queries.predicted_languages(spark, medium).collect()
    assert len(rows) == len(languages) and all(0 <= row.score <= 1 for row in rows)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in rows if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_distinguishes_scripts_and_breaks_ties_alphabetically(spark):
    train_rows = [
        (1, random_text(300, 1), "y"),
        (2, random_text(300, 1), "x"),
        (3, random_text(300, 1, "бдклм"), "ru"),
    ]
    test_df = documents(
        spark, [(1, random_text(9, 5), "ru"), (2, random_text(9, 5, "бдклм"), "x")]
    )
    predictions = LanguageIdentifier.fit(documents(spark, train_rows)).identify(test_df)
    assert predictions.orderBy("doc_id")["lang_pred", "score"].collect() == [
        ("x", 0.5),
        ("ru", 1.0),
    ]


def test_handles_edge_case_documents(odd_docs):
    model = LanguageIdentifier.fit(odd_docs)
    rows = model.identify(odd_docs).collect()
    assert list(model.trees) == ["de", "en", "fr"] and len(rows) == len(
        make_edge_case_documents()
    )
    undetermined = {
        (r.doc_id, r.score, r.bits_per_byte) for r in rows if r.lang_pred == "und"
    }
    assert undetermined == {(doc_id, 0.0, None) for doc_id in (1, 2, 3, 5, None)}
    assert all(row["_fact"] == "_fact" for row in rows)


def test_untrained_model_predicts_undetermined(odd_docs, no_docs):
    untrained_model = LanguageIdentifier.fit(no_docs)
    assert {row.lang_pred for row in untrained_model.identify(odd_docs).collect()} == {
        "und"
    }
    assert untrained_model.identify(no_docs).isEmpty()
