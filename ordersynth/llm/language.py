"""Compression-based language identification: predict the language with the shortest code length."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    octet_length,
    try_divide,
    when,
)

from ordersynth.functions.values import holds
from ordersynth.llm.batches import iter_text_slices
from ordersynth.llm.ppm import MAX_ORDER, ContextTree, byte_ngrams
from ordersynth.llm.rows import unused_column_name, sample_training_texts
from ordersynth.operators.sizing import repartition_if_small

UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with one context tree per language, using contexts of up to ``order`` bytes."""

    trees: Mapping[str, ContextTree]
    order: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = 4,
        sample_bytes: int = 8_000_000,
        seed: int = 0,
    ) -> LanguageIdentifier:
        """Train on the ``text`` of the documents that have a ``lang`` label.

        Whole texts are sampled, with ``sample_bytes`` split equally across languages. This limits
        the size of the trees, which are sent to every task, and avoids bias from class imbalance.
        """
        if not 0 <= order <= MAX_ORDER:
            raise ValueError(
                f"the order must lie between 0 and {MAX_ORDER}, got {order}"
            )
        labelled = docs.select(col("lang").alias("label"), "text").where(
            col("text") != ""
        )
        sample = sample_training_texts(labelled, sample_bytes, seed).select(
            "label", "text"
        )
        partial_counts = sample.mapInArrow(
            lambda batches: _count_ngrams(batches, order),
            "label string, gram long, count long",
        )
        counts = (
            partial_counts.groupBy("label", "gram")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        trees = {
            label: ContextTree(
                group["gram"].to_numpy(), group["count"].to_numpy(), order
            )
            for label, group in _group_by_label(counts)
        }
        return cls(trees, order)

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, its posterior probability ``score``, and its ``bits_per_byte``.

        Results depend only on the full text, and ties go to the first language in code point order.
        Texts that are null or have no letters get ``und``, a score of 0 and null ``bits_per_byte``.
        The same applies to every text if the model has no languages.
        """
        trees, order = self.trees, self.order

        def predict_language(texts: pa.Array) -> pa.Array:
            bits = code_lengths(texts, list(trees.values()), order)
            min_bits = bits.min(axis=1)
            fields = {
                "lang": pa.array(list(trees)).take(bits.argmin(axis=1)),
                "score": 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
                "bits": min_bits,
            }
            return pa.record_batch(fields).to_struct_array()

        schema = "struct<lang: string, score: double, bits: double>"
        temp_name = unused_column_name(docs)
        raw_prediction = (
            arrow_udf(predict_language, schema)("text")
            if trees
            else lit(None).cast(schema)
        )
        prediction = col(temp_name)
        output_columns = {
            "lang_pred": coalesce(prediction["lang"], lit(UNDETERMINED)),
            "score": coalesce(prediction["score"], lit(0.0)),
            "bits_per_byte": try_divide(prediction["bits"], octet_length("text")),
        }
        masked_prediction = when(holds(col("text").rlike(r"\p{L}")), raw_prediction)
        return (
            repartition_if_small(docs)
            .withColumn(temp_name, masked_prediction)
            .withColumns(output_columns)
            .drop(temp_name)
        )


def code_lengths(texts: pa.Array, trees: list[ContextTree], order: int) -> np.ndarray:
    """Return each text's code length in bits per tree, scoring each n-gram only once per slice."""
    bits = np.zeros((len(texts), len(trees)))
    for text_slice in iter_text_slices(texts):
        ngrams, offsets = byte_ngrams(texts[text_slice], order)
        ngram_indices, unique_ngrams = pd.factorize(ngrams, size_hint=1 << 16)
        non_empty = np.flatnonzero(np.diff(offsets))
        for tree_index, tree in enumerate(trees):
            ngram_bits = tree.code_lengths(unique_ngrams).take(ngram_indices)
            bits[text_slice.start + non_empty, tree_index] = np.add.reduceat(
                ngram_bits, offsets[non_empty]
            )
    return bits


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    for label, rows in (group for batch in batches for group in _group_by_label(batch)):
        for text_slice in iter_text_slices(rows["text"]):
            ngrams, counts = np.unique(
                byte_ngrams(rows["text"][text_slice], order)[0], return_counts=True
            )
            labels = pa.repeat(label, len(ngrams))
            yield pa.record_batch({"label": labels, "gram": ngrams, "count": counts})


def _group_by_label[Rows: (pa.Table, pa.RecordBatch)](
    rows: Rows,
) -> Iterator[tuple[str, Rows]]:
    for label in sorted(rows["label"].unique().to_pylist()):
        yield label, rows.filter(pc.equal(rows["label"], label))
