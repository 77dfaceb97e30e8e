"""Test benchmark leak detection against exact containment for every item-document pair."""

from __future__ import annotations

import random
from fractions import Fraction
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest

from ordersynth.llm import decontamination, queries
from ordersynth.llm.decontamination import LeakDetector
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    random_text,
    shingles,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_multiset

RESULT_COLUMNS = ("doc_id", "contaminated", "leaked_items", "item_id", "containment")


def benchmark(spark, items):
    return table(spark, items, item_id="long", text="string")


def brute_force(rows, items):
    def to_shingle_set(text):
        return set(map(tuple, shingles(text.split(), 5)))

    item_ngrams = {item_id: to_shingle_set(text) for item_id, text in items}
    for doc_id, text in rows:
        doc_ngrams = to_shingle_set(text)
        scores = (
            (Fraction(len(ngrams & doc_ngrams), len(ngrams)), -item)
            for item, ngrams in item_ngrams.items()
        )
        leaks = [score for score in scores if score[0] >= Fraction(4, 5)]
        containment, negated_id = max(leaks, default=(0, 0))
        yield doc_id, bool(leaks), len(leaks), -negated_id if leaks else None, float(
            containment
        )


def run_reference_sql(data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(queries.BENCHMARK_LEAKS_SQL).fetchall()


def test_benchmark_leaks_matches_reference_sql(spark, medium):
    expected = run_reference_sql(medium)
    assert sum(row[1] for row in expected) > 10
    assert_same_rows(queries.benchmark_leaks(spark, medium).collect(), expected)


def test_detects_items_shorter_than_a_shingle(spark, either_size, tmp_path):
    items = [
        (1, "one"),
        (2, "b c"),
        (3, "d e f"),
        (4, "g h i j"),
        (5, "B, c!"),
        (6, "k l m n o"),
    ]
    texts = [
        f"{random_text(3000, 1)} One, one",
        "b c",
        f"D e\nf {random_text(9, 2)}",
        "x g h i j k l m n o",
    ]
    texts += ["someone c b d e x f g h i", "d e", None]
    tables = {
        "documents": documents(spark, enumerate(texts)),
        "benchmark": benchmark(spark, items),
    }
    for name, df in tables.items():
        pq.write_table(df.toArrow(), tmp_path / f"{name}.parquet")
    leaks = [
        (0, True, 1, 1, 1.0),
        (1, True, 2, 2, 1.0),
        (2, True, 1, 3, 1.0),
        (3, True, 2, 4, 1.0),
    ]
    expected = leaks + [(n, False, 0, None, 0.0) for n in (4, 5, 6)]
    assert_same_rows(queries.benchmark_leaks(spark, str(tmp_path)).collect(), expected)
    assert_same_rows(run_reference_sql(tmp_path), expected)


def make_contaminated_corpus():
    """Generate documents and items of varying length; each document contains 70% to 100% of an item."""
    rng = random.Random(3)
    items = [
        (n, random_text(rng.choice([5, 9, 14, 30, 80, 300]), 1000 + n))
        for n in range(60)
    ]
    rows = []
    for n in range(240):
        words = items[n % 60][1].split()
        excerpt = " ".join(words[: round(len(words) * rng.uniform(0.7, 1.1))])
        rows.append(
            (
                n,
                f"{random_text(rng.choice([0, 20, 300, 5000]), n)} {excerpt} {random_text(n, n + 500)}",
            )
        )
    return rows, items


def test_recall_and_precision_are_perfect_near_threshold(spark, either_size):
    rows, items = make_contaminated_corpus()
    expected = list(brute_force(rows, items))
    assert {0.0, 0.8, 1.0} < {row[4] for row in expected}
    flagged_df = LeakDetector(benchmark(spark, items)).flag(documents(spark, rows))
    assert_same_rows(flagged_df.select(*RESULT_COLUMNS).collect(), expected)


def test_false_negatives_stay_within_miss_rate(spark):
    rows, items = make_contaminated_corpus()
    expected = {row[0] for row in brute_force(rows, items) if row[1]}
    flagged_df = LeakDetector(benchmark(spark, items), miss_rate=0.3).flag(
        documents(spark, rows)
    )
    actual = {row.doc_id for row in flagged_df.filter("contaminated").collect()}
    assert actual < expected and len(actual) >= 0.7 * len(expected)


def test_shared_template_causes_no_false_positives_or_negatives(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "TEMPLATE_ITEMS", 3)
    template = random_text(20, 0)
    items = [(n, f"{template} {random_text(n, n)}".strip()) for n in range(12)]
    rows = [(n, f"{random_text(90, 50 + n)} {items[n][1]}") for n in (0, 5, 11)] + [
        (99, random_text(90, 99))
    ]
    flagged_df = LeakDetector(benchmark(spark, items)).flag(documents(spark, rows))
    assert_same_rows(
        flagged_df.select(*RESULT_COLUMNS).collect(), brute_force(rows, items)
    )


def test_handles_edge_case_items_and_documents(spark, odd_docs):
    texts = [row[1] for row in make_edge_case_documents()]
    suffix = ",\n".join(texts[6].upper().split()[-12:])
    items = [(1, suffix), (None, texts[7]), (4, "solo"), (3, "solo"), (5, "end")]
    items += [(6, None), (7, "")]
    detector = LeakDetector(with_conflicting_columns(benchmark(spark, items)))
    flagged_rows = detector.flag(odd_docs).select(*RESULT_COLUMNS).collect()
    assert len(flagged_rows) == len(texts)
    leaks = [(4, True, 1, 3, 1.0), (7, True, 2, 1, 1.0), *[(8, True, 1, None, 1.0)] * 2]
    leaks += [(6, True, 1, 5, 1.0)]
    assert_same_rows((row for row in flagged_rows if row.contaminated), leaks)
    clean_df = odd_docs.filter("doc_id IS NULL OR doc_id NOT IN (4, 6, 7, 8)")
    assert to_multiset(detector.drop_contaminated(odd_docs)) == to_multiset(clean_df)


def test_empty_tables_have_no_leaks(spark, odd_docs, no_docs):
    assert LeakDetector(benchmark(spark, [])).drop_contaminated(
        odd_docs
    ).count() == len(make_edge_case_documents())
    assert LeakDetector(benchmark(spark, [(1, "a b")])).flag(no_docs).isEmpty()
    with pytest.raises(ValueError, match="threshold"):
        LeakDetector(no_docs, threshold=0)
