"""Bloom-filtered joins must match regular joins regardless of filter saturation."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, lit, nullif

from ordersynth.operators import sieve
from ordersynth.operators.joins import Dimension
from tests.support import to_multiset


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("kind", "null_safe"), [("long", False), ("long", True), ("int", False)]
)
def test_sparse_lookup_matches_regular_join(
    spark, as_if_large, monkeypatch, how, kind, null_safe
):
    monkeypatch.setattr(sieve, "WORDS", 2)
    fact_df = spark.range(600).withColumn("key", nullif(col("id") % 300, lit(0)))
    dim_key = nullif(col("id") * 9, lit(0)).cast(kind)
    dim_df = spark.range(40).select(dim_key.alias("key"), F.hex("id").alias("name"))
    join_condition = (
        equal_null("key", "other") if null_safe else col("key") == col("other")
    )
    expected_df = fact_df.join(dim_df.toDF("other", "name"), join_condition, how).drop(
        "other"
    )
    dimension = Dimension(dim_df, ["key"], null_safe=null_safe)
    assert to_multiset(dimension.lookup_sparse(fact_df, how)) == to_multiset(
        expected_df
    )


def test_bloom_filter_error_rates_at_ten_keys_per_word(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sieve, "WORDS", 1024)
    filtered_df = Dimension(spark.range(10_000), ["id"]).sift(spark.range(110_000))
    assert filtered_df.filter("id < 10000").count() == 10_000
    assert filtered_df.filter("id >= 10000").count() < 7000
