"""The stages from raw documents to a mix. Insults and personal data are made up for the tests."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ordersynth.sources.scratch import materialize
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_documents,
    random_text,
    table,
    with_conflicting_columns,
)

BENCHMARK_ITEM = random_text(25, 900)
CLEAN_DOCS = [(n, random_text(150, n)) for n in range(100, 200)]
TOXIC_DOCS = [
    (n, f"{random_text(70, n)} zwugg {random_text(70, n + 500)}")
    for n in range(200, 260)
]
ORIGINAL_DOC = (300, random_text(3000, 300))
DUPLICATE_DOCS = [(301, ORIGINAL_DOC[1]), (302, ORIGINAL_DOC[1].upper() + " more")]
CONTAMINATED_DOC = (400, f"{random_text(200, 400)} {BENCHMARK_ITEM}")
PII_DOC = (500, f"{random_text(50, 500)} 1.2.3.4 ann@example.org", "en", "mail")


def write_input_tables(spark, path, docs_df, label_rows, benchmark_rows):
    tables = {
        "documents": docs_df,
        "labels": table(spark, label_rows, doc_id="long", toxic="int"),
        "benchmark": table(spark, benchmark_rows, item_id="long", text="string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    docs_df = documents(
        spark,
        [
            *make_edge_case_documents(),
            *CLEAN_DOCS,
            *TOXIC_DOCS,
            ORIGINAL_DOC,
            *DUPLICATE_DOCS,
            CONTAMINATED_DOC,
            PII_DOC,
        ],
    )
    label_rows = [(n, int(n >= 200)) for n in range(110, 250)]
    path = tmp_path_factory.mktemp("corpus")
    return write_input_tables(
        spark,
        path,
        with_conflicting_columns(docs_df),
        label_rows,
        [(1, BENCHMARK_ITEM)],
    )


def test_each_stage_changes_only_targeted_documents(spark, planted):
    docs_df = spark.read.parquet(f"{planted}/documents.parquet")
    schema, changed_ids_by_stage = docs_df.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, planted), name)
        assert output_df.dtypes == schema
        changed_ids_by_stage[name] = {
            row.doc_id for row in set(docs_df.collect()) - set(output_df.collect())
        }
        docs_df = output_df
    assert changed_ids_by_stage == {
        "toxicity": {doc_id for doc_id, _ in TOXIC_DOCS},
        "near_duplicates": {2, 3, None, 301, 302},
        "decontamination": {400},
        "personal_data": {500},
    }
    rows = docs_df.collect()
    assert len(rows) == len(set(rows)) and {row[5:] for row in rows} == {
        tuple(CONFLICTING_COLUMNS)
    }
    assert all(row.n_chars == len(row.text) for row in rows if row.text)


def test_written_mixture_excludes_filtered_content(
    spark, planted, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", planted, str(tmp_path / "mix")]
    )
    corpus_pipeline.main()
    chunks = spark.read.parquet(str(tmp_path / "mix" / "shard=0")).collect()
    assert chunks == sorted(chunks, key=lambda chunk: (chunk.position, chunk.place))
    output_text = " ".join(chunk.text for chunk in chunks)
    assert {chunk.doc_id for chunk in chunks} & {301, 302, 400, 500} == {500}
    assert "@" in output_text and not any(
        banned in output_text for banned in ("zwugg", BENCHMARK_ITEM, "ann@example.org")
    )


def test_empty_input_returns_empty_mixture(spark, no_docs, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_tables(spark, tmp_path, no_docs, [], [])
    ).isEmpty()
