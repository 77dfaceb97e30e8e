"""The convolutional classifier and its thresholds. The insults are made up for the tests."""

from __future__ import annotations

import zlib
from itertools import permutations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ordersynth.llm import batches, convnet, queries
from ordersynth.llm.convnet import ConvNet, NetworkSettings
from ordersynth.llm.rows import sample_training_texts
from ordersynth.llm.toxicity import ToxicityFilter, find_best_thresholds
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import to_multiset, data_folder, table_rows


def make_texts_with_phrases(phrases, seeds):
    return [
        f"{random_text(30, n)} {phrases[n % len(phrases)]} {random_text(30, 5000 + n)}"
        for n in seeds
    ]


def fit_model(clean_phrases, toxic_phrases):
    examples = make_texts_with_phrases(
        clean_phrases, range(150)
    ), make_texts_with_phrases(toxic_phrases, range(150, 300))
    return ConvNet(NetworkSettings()).fit(*map(pa.array, examples))


@pytest.fixture(scope="module")
def network():
    return fit_model([""], ["grolwich", "grolwiches", "zwugg"])


def test_held_out_f1_score_exceeds_minimum(spark):
    data_dir = data_folder("sf0.1")
    toxic_labels = {
        row["doc_id"]: row["toxic"] for row in table_rows(data_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({row.threshold for row in rows}) > 1
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in toxic_labels]
    for prediction_col in ("predicted", "rejected"):
        true_positives = sum(
            row[prediction_col] and toxic_labels[row.doc_id] for row in held_out_rows
        )
        assert (
            2
            * true_positives
            / sum(
                row[prediction_col] + toxic_labels[row.doc_id] for row in held_out_rows
            )
            > 0.93
        )


def test_scores_ignore_held_out_labels_languages_and_row_order(spark, small, tmp_path):
    label_rows = table_rows(small, "labels")
    for row in label_rows:
        row["toxic"] ^= zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    doc_rows = [
        row | {"lang": "xx", "source": "other"}
        for row in table_rows(small, "documents")
    ]
    for name, rows in {"labels": label_rows, "documents": doc_rows[::-1]}.items():
        pq.write_table(pa.Table.from_pylist(rows), Path(tmp_path, f"{name}.parquet"))
    baseline_df, modified_df = (
        queries.toxicity_scores(spark, str(data_dir)) for data_dir in (small, tmp_path)
    )
    assert dict(baseline_df["doc_id", "score"].collect()) == pytest.approx(
        dict(modified_df["doc_id", "score"].collect()), abs=1e-5
    )


def test_detects_toxic_word_in_long_text_and_by_stem(network):
    long_text = random_text(100_000, 999)
    texts = [
        long_text,
        f"{long_text} ZWUGG!",
        f"“zwugg” {long_text}",
        "ta grolwichest ta",
        "",
        None,
    ]
    assert (network.scores(pa.array(texts)) > 0.7).tolist() == [0, 1, 1, 1, 0, 0]


def test_wider_filters_learn_word_order():
    network = fit_model(["zib wof"], ["wof zib"])
    assert (
        network.scores(pa.array(make_texts_with_phrases(["wof zib"], range(400, 450))))
        > 0.7
    ).all()
    assert (
        network.scores(pa.array(make_texts_with_phrases(["zib wof"], range(400, 450))))
        < 0.7
    ).all()


def test_two_distinct_borderline_words_score_higher_than_one_repeated():
    words = ["zwugg", "zwuggs", "zwugged"]
    filler = random_text(20, 77)
    pairs = [f"{first} {filler} {second}" for first, second in permutations(words, 2)]
    network = fit_model([*words, *[""] * 12], pairs)
    single_term_texts = make_texts_with_phrases(words, range(400, 430))
    assert (
        network.scores(pa.array(make_texts_with_phrases(pairs, range(400, 430)))) > 0.7
    ).all()
    assert (
        network.scores(
            pa.array(
                [*single_term_texts, *(f"{text}\n" * 20 for text in single_term_texts)]
            )
        )
        < 0.7
    ).all()


def test_k_max_pool_keeps_top_distinct_activations_per_text():
    activations = np.array(
        [[0, 3, 3, 1, 2, 0, 5, 5], [0, -1, 4, 6, 0, 0, -2, 0]], np.float32
    )
    pooled = convnet._k_max_pool(activations, np.array([0, 5]), 2)
    assert pooled.tolist() == [[[3, 6], [2, 4]], [[5, 0], [0, 0]]]


def test_scores_are_independent_of_batching(network, monkeypatch):
    texts = [
        *make_texts_with_phrases(["", "zwugg"], range(600, 620)),
        "zwugg",
        "",
        "ta",
    ]
    unbatched_scores = [network.scores(pa.array([text]))[0] for text in texts]
    monkeypatch.setattr(batches, "SLICE_BYTES", 900)
    monkeypatch.setattr(convnet, "_WINDOWS_PER_STEP", 7)
    assert np.allclose(network.scores(pa.array(texts)), unbatched_scores, atol=1e-5)


def test_selects_best_threshold_closest_to_default_per_language(spark):
    scores_by_lang = {
        "low": (0.1, 0.305),
        "high": (0.855, 0.95),
        "wide": (0.1, 0.9),
        None: (0.1, 0.2),
    }
    rows = [
        (lang, bool(label), scores[label])
        for lang, scores in scores_by_lang.items()
        for label in (0, 1)
    ] * 10
    rows += [("rare", False, 0.1), ("rare", True, 0.2)]
    scored_df = table(spark, rows, lang="string", label="boolean", score="double")
    assert dict(find_best_thresholds(scored_df).collect()) == {
        "low": 0.3,
        "high": 0.86,
        "wide": 0.7,
    }


def test_training_sample_is_bounded_and_deduplicated(spark):
    rows = [("many", random_text(20, n)) for n in range(900)] + [
        ("many", random_text(20, 0))
    ] * 900
    rows += [("few", "only one"), (None, "unlabelled")]
    sample = sample_training_texts(
        table(spark, rows, label="string", text="string"), 20_000, 0
    ).collect()
    majority_texts = [row.text for row in sample if row.label == "many"]
    assert len(majority_texts) == len(set(majority_texts)) == len(sample) - 1
    assert 10_000 <= sum(len(text) + 1 for text in majority_texts) < 10_200


def test_handles_edge_case_documents_and_labels(spark, odd_docs, either_size):
    train_rows = list(
        enumerate(make_texts_with_phrases(["", "zwugg"], range(200)), start=100)
    )
    label_rows = [(n, n % 2) for n, _ in train_rows] + [
        (101, 0),
        (None, 1),
        (4, None),
        (1, 0),
        (77, 1),
    ]
    docs_df = odd_docs.union(with_conflicting_columns(documents(spark, train_rows)))
    model = ToxicityFilter.fit(
        docs_df, table(spark, label_rows, doc_id="long", toxic="int")
    )
    predictions = model.judge(docs_df).collect()
    assert {row.doc_id for row in predictions if row.rejected} == set(
        range(101, 300, 2)
    )
    assert {row.score for row in predictions if not (row.text or "").strip()} == {0.0}
    assert to_multiset(model.drop_toxic(docs_df)) == to_multiset(docs_df) - to_multiset(
        docs_df.filter("text LIKE '%zwugg%'")
    )


def test_model_fit_on_empty_input_rejects_nothing(spark, odd_docs, no_docs):
    model = ToxicityFilter.fit(no_docs, table(spark, [], doc_id="long", toxic="int"))
    assert model.drop_toxic(odd_docs).count() == len(make_edge_case_documents())
    assert model.judge(no_docs).isEmpty()
