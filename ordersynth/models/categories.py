"""Predicting product categories from text, for products whose breadcrumb matches no keyword."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    isnotnull,
    isnull,
    lit,
    transform,
)

from ordersynth.config import DEFAULT_CONFIG, UNCATEGORIZED, ShopConfig
from ordersynth.functions.calendar import timestamp_ntz_literal
from ordersynth.functions.constants import constant_array
from ordersynth.functions.text import words
from ordersynth.operators.joins import lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.plans.catalog import category_from_breadcrumb
from ordersynth.sources.scratch import materialize

# Feature hashing keeps the model size fixed regardless of vocabulary size.
_NUM_FEATURES = 1 << 16
_SMOOTHING = 0.03


def predict_categories(
    scrape: DataFrame, cutoff: date, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute ``rule_category``, ``held_out`` and ``predicted_category`` for every scraped row.

    Complement naive Bayes, which suits imbalanced classes, is trained in one pass on the names and
    descriptions of rows scraped before ``cutoff`` and labelled by the keyword rules. Labelled rows
    from ``cutoff`` onwards are held out if their SKU is not in the training set, so comparing the
    two categories on those rows measures accuracy on unseen products.
    """
    base_cols = "sku", "name", "scraped_at", "rule_category"
    texts = repartition_if_small(
        scrape.select("sku", "name", "scraped_at", "breadcrumb", "description")
    )
    featurized = _with_features(texts).withColumn(
        "rule_category", category_from_breadcrumb(config)
    )
    features_df = materialize(
        featurized.select(*base_cols, "features"), "product-features"
    )
    is_labelled = col("rule_category") != UNCATEGORIZED
    before_cutoff = col("scraped_at") < timestamp_ntz_literal(cutoff)
    training = features_df.filter(is_labelled & before_cutoff)

    predictions = _with_prediction(features_df, training).select(
        *base_cols, "predicted_category"
    )
    training_skus = (
        training.select("sku").distinct().withColumn("_trained_on", lit(True))
    )
    held_out = is_labelled & ~before_cutoff & isnotnull("sku") & isnull("_trained_on")
    joined = lookup(predictions, training_skus, ["sku"])
    return joined.select(*base_cols, held_out.alias("held_out"), "predicted_category")


def _with_prediction(df: DataFrame, training: DataFrame) -> DataFrame:
    labels = sorted(training.agg(collect_set("rule_category")).first()[0])
    if len(labels) < 2:
        return df.withColumn(
            "predicted_category", lit(labels[0] if labels else UNCATEGORIZED)
        )
    label_array = constant_array(labels, "string")
    label_index = (array_position(label_array, col("rule_category")) - 1).cast("double")
    estimator = NaiveBayes(
        modelType="complement",
        smoothing=_SMOOTHING,
        probabilityCol="",
        rawPredictionCol="",
    )
    predictions = estimator.fit(training.withColumn("label", label_index)).transform(df)
    return predictions.withColumn(
        "predicted_category", label_array[col("prediction").cast("int")]
    )


def _with_features(df: DataFrame) -> DataFrame:
    """Add binary bag-of-words features, keeping the name separate from the noisier description."""
    name, description = (
        words(coalesce(field, lit(""))) for field in ("name", "description")
    )
    prefixed_name = transform(name, lambda word: concat(lit("name:"), word))
    hashing_tf = HashingTF(
        numFeatures=_NUM_FEATURES, binary=True, inputCol="_words", outputCol="features"
    )
    return hashing_tf.transform(
        df.withColumn("_words", concat(prefixed_name, description))
    )
