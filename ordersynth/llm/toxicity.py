"""Toxicity filtering with a convolutional classifier and calibrated per-language thresholds.

The network is trained on a bounded sample collected to the driver. Calibration uses every labelled
document, and scoring takes a single pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
    when,
)

from ordersynth.functions.draws import RandomDraws
from ordersynth.llm.convnet import ConvNet, NetworkSettings
from ordersynth.llm.rows import join_by_key, sample_training_texts
from ordersynth.operators.joins import Dimension, lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.7

# Minimum number of labelled documents per class for a language to get its own threshold.
MIN_CALIBRATION_LABELS = 10

_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityFilter:
    """A fitted network and a lookup table with the ``threshold`` for each calibrated ``lang``."""

    network: ConvNet
    thresholds: DataFrame

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        sample_ids: int = 10_000,
        sample_bytes: int = 12_000_000,
        settings: NetworkSettings | None = None,
    ) -> ToxicityFilter:
        """Train and calibrate on ``labels``, a table of ``doc_id`` and ``toxic`` (0 or 1).

        The training sample holds the full texts of at most ``sample_ids`` ids, up to about
        ``sample_bytes``. Both limits are split evenly between the classes. Label rows with nulls
        are ignored, and an id is toxic if any of its labels is. Unless both classes have examples,
        the filter rejects nothing.
        """
        settings = settings or NetworkSettings()
        doc_labels = labels.select(
            "doc_id", (col("toxic") != 0).alias("label")
        ).dropna()
        doc_labels = materialize(
            doc_labels.groupBy("doc_id").agg(F.max("label").alias("label")), "labels"
        )
        shuffled = doc_labels.orderBy(
            RandomDraws(settings.seed, ["doc_id"]).bits("toxicity.sample")
        )
        non_toxic = shuffled.filter(~col("label")).limit(sample_ids // 2)
        toxic = shuffled.filter(col("label")).limit(sample_ids // 2)
        candidates = lookup(
            docs.select("doc_id", "text"), non_toxic.union(toxic), ["doc_id"], "inner"
        )
        sample = sample_training_texts(
            materialize(candidates, "examples"), sample_bytes, settings.seed
        )
        examples = sample.toArrow().sort_by("rank")
        texts, is_toxic = (
            examples[name].combine_chunks() for name in ("text", "label")
        )
        network = ConvNet(settings).fit(
            texts.filter(pc.invert(is_toxic)), texts.filter(is_toxic)
        )
        return cls(
            network,
            materialize(_calibrate_thresholds(network, docs, doc_labels), "thresholds"),
        )

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` from 0 to 1, the language's ``threshold`` and a ``rejected`` flag.

        The score depends only on the text, and is 0 if that is null or has no words. Null and
        uncalibrated languages use the default threshold. Scores at or above the threshold are
        rejected. Duplicate rows get identical results, and empty input gives empty output.
        """
        joined, lookup_col = join_by_key(
            repartition_if_small(docs), col("lang"), self.thresholds
        )
        scored = joined.withColumns(
            {
                "score": _score(self.network),
                "threshold": _threshold_or_default(lookup_col),
            }
        )
        return scored.withColumn("rejected", col("score") >= col("threshold")).drop(
            lookup_col
        )

    def drop_toxic(self, docs: DataFrame) -> DataFrame:
        """Filter out the rows that :meth:`judge` rejects, leaving all columns unchanged."""
        joined, lookup_col = join_by_key(docs, col("lang"), self.thresholds)
        return joined.filter(
            _score(self.network) < _threshold_or_default(lookup_col)
        ).drop(lookup_col)


def find_best_thresholds(scored: DataFrame) -> DataFrame:
    """Find the threshold with the best F1 for each ``lang``, given ``label`` and ``score``.

    Scores are binned in steps of 0.01. Ties go to the threshold closest to the default.
    """
    score_bin = floor(col("score") * _THRESHOLD_STEPS).alias("step")
    histogram = (
        scored.filter(isnotnull("lang")).groupBy("lang", "label", score_bin).count()
    )
    cutoffs = histogram.withColumn(
        "cut", explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    )
    toxic = col("label")
    rejected = col("step") >= col("cut")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    metrics = cutoffs.groupBy(
        "lang", (col("cut") / _THRESHOLD_STEPS).alias("threshold")
    ).agg(
        try_divide(
            2 * count_where(toxic & rejected),
            count_where(toxic) + count_where(rejected),
        ).alias("f1"),
        least(count_where(toxic), count_where(~toxic)).alias("labels"),
    )
    sort_key = struct("f1", -F.abs(col("threshold") - DEFAULT_THRESHOLD), "threshold")
    eligible = metrics.filter(col("labels") >= MIN_CALIBRATION_LABELS)
    return eligible.groupBy("lang").agg(
        max_by("threshold", sort_key).alias("threshold")
    )


def _calibrate_thresholds(
    network: ConvNet, docs: DataFrame, doc_labels: DataFrame
) -> DataFrame:
    """Calibrate per-language thresholds on the labelled documents.

    Texts are scored before any shuffle. Unlabelled ones are dropped first if that needs no shuffle.
    """
    labels = Dimension(doc_labels, ["doc_id"])
    df = docs.select("doc_id", "lang", "text")
    df = labels.lookup(df, "semi") if labels.is_small else df
    scored = df.select("doc_id", "lang", _score(network).alias("score"))
    return find_best_thresholds(labels.lookup(scored, "inner", like=docs))


def _score(network: ConvNet) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(network.scores(texts))

    return arrow_udf(score, "double")("text")


def _threshold_or_default(lookup_col: str) -> Column:
    return coalesce(col(lookup_col)["threshold"], lit(DEFAULT_THRESHOLD))
