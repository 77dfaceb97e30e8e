"""Additive scorecard models that assign points to each feature value based on frequency counts.

Training is one aggregation and scoring is one lookup per feature, so both are exact, deterministic
and non-iterative. Null is treated as a regular feature value.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    exp,
    hour,
    lit,
    log,
)

from ordersynth.functions.calendar import day_type
from ordersynth.operators.joins import lookup
from ordersynth.sources.scratch import materialize

ANOMALY_COLUMNS = ("country", "qty", "product_category", "payment_type")
SIMILARITY_COLUMNS = (*ANOMALY_COLUMNS, "payment_txn_success", "datetime")

# Pseudo-count that smooths each value's odds towards the overall odds.
_PRIOR_ROWS = 20


def score_anomalies(orders: DataFrame) -> DataFrame:
    """Add a ``score``: the negative log-likelihood, in nats, of each order within this dataset.

    No list of valid values is needed; injected defects score high because they are rare.
    """
    orders = materialize(orders, "orders")
    features = {name: col(name) for name in ANOMALY_COLUMNS}
    surprisal = log(lit(orders.count()) / count("*"))
    points = _group_by_feature_value(orders, features).agg(surprisal.alias("_points"))
    return _with_points(orders, features, materialize(points, "scorecard"))


def score_similarity(
    training: DataFrame, orders: DataFrame, is_target: Column
) -> DataFrame:
    """Add a ``score`` to ``orders``: the probability that each order belongs to the target class.

    The model is naive Bayes over the time, category, quantity, country and payment features of the
    ``training`` orders. Unseen values do not affect the score.
    """
    features = {name: col(name) for name in SIMILARITY_COLUMNS}
    features["datetime"] = concat_ws(" ", day_type("datetime"), hour("datetime"))
    counts = _group_by_feature_value(
        training.withColumn("_target", is_target), features, "_target"
    ).agg(
        count_if("_target").alias("_for"), count_if(~col("_target")).alias("_against")
    )
    counts = materialize(counts, "scorecard")
    totals = counts.filter(col("_feature") == "datetime").agg(
        F.sum("_for"), F.sum("_against")
    )
    positives, negatives = ((total or 0) + 1 for total in totals.first())

    base_rate = positives / (positives + negatives)
    prior_log_odds = math.log(positives / negatives)
    odds = (col("_for") + _PRIOR_ROWS * base_rate) / (
        col("_against") + _PRIOR_ROWS * (1 - base_rate)
    )
    scored = _with_points(
        orders, features, counts.withColumn("_points", log(odds) - prior_log_odds)
    )
    return scored.withColumn("score", 1 / (1 + exp(-prior_log_odds - col("score"))))


def discriminate_datasets(
    datasets: Mapping[str, DataFrame], held_out: Column
) -> DataFrame:
    """Train a classifier to distinguish the first dataset from the rest, and score held-out orders.

    The closer the scores are across ``source`` values, the more similar the datasets are.
    """
    labelled = (df.withColumn("source", lit(name)) for name, df in datasets.items())
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )
    orders = materialize(combined, "orders")
    is_target = col("source") == next(iter(datasets))
    return score_similarity(
        orders.filter(~held_out), orders.filter(held_out), is_target
    )


def _group_by_feature_value(
    df: DataFrame, features: Mapping[str, Column], *id_cols: str
) -> GroupedData:
    string_cols = (value.cast("string").alias(name) for name, value in features.items())
    unpivoted = df.select(*id_cols, *string_cols).unpivot(
        list(id_cols), list(features), "_feature", "_value"
    )
    return unpivoted.groupBy("_feature", "_value")


def _with_points(
    df: DataFrame, features: Mapping[str, Column], points: DataFrame
) -> DataFrame:
    scored = df.withColumn("score", lit(0.0))
    for name, feature in features.items():
        value = feature.cast("string").alias("_value")
        feature_points = points.filter(col("_feature") == name).select(
            "_value", "_points"
        )
        joined = lookup(
            scored.select("*", value),
            feature_points,
            ["_value"],
            null_safe=True,
            like=df.select(value),
        )
        score = col("score") + coalesce("_points", lit(0.0))
        scored = joined.select(*df.columns, score.alias("score"))
    return scored
