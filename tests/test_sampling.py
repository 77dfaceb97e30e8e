"""Tests for sample sizes, distributions and reproducibility in sampling and random assignment."""

from __future__ import annotations

import math
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, lit, nullif, when

from ordersynth.functions.draws import RandomDraws
from ordersynth.operators import sampling
from ordersynth.operators.assign import WeightedSampler, assign_random, assign_weighted
from ordersynth.operators.sampling import (
    resample,
    resample_to_size,
    sample_n,
    sample_strata,
)
from ordersynth.plans.catalog import ProductSampler
from ordersynth.queries import sampling as jobs
from ordersynth.queries.dimensions import DISTINCT_PRODUCTS_SQL
from tests.support import (
    assert_count_near,
    assert_distributed,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    table_rows,
)

DRAWS = RandomDraws(1, ["id"])
CATALOG_SCHEMA = (
    "product_id string, product_name string, product_category string, price string"
)


@pytest.fixture
def names(spark):
    """Return 6,000 keyless rows: a third duplicates, a sixth null and the rest unique."""
    name = when(col("id") < 2000, "Guest").when(
        col("id") >= 3000, col("id").cast("string")
    )
    return spark.range(6000).select(name.alias("name"))


@pytest.mark.parametrize("size", [0, 300, 4800, 9000])
def test_sample_n_treats_duplicates_as_separate_rows(names, size):
    sample = to_multiset(sample_n(names, size, seed=1))
    assert sample.total() == min(size, 6000)
    assert sample <= to_multiset(names)
    assert_count_near(sample["Guest",], sample.total(), 1 / 3)
    assert_count_near(sample[None,], sample.total(), 1 / 6)


def test_sample_n_depends_on_seed_not_partitioning(names, request):
    baseline = to_multiset(sample_n(names.repartition(1), 300, seed=1))
    assert to_multiset(sample_n(names, 300, seed=2)) != baseline
    request.getfixturevalue("as_if_large")
    assert to_multiset(sample_n(names.repartition(7), 300, seed=1)) == baseline


def test_sample_n_expands_undersized_candidate_set(names, monkeypatch):
    expected = to_multiset(sample_n(names, 300, seed=1))
    monkeypatch.setattr(sampling, "SHORTLIST_MARGIN", -8)
    assert to_multiset(sample_n(names, 300, seed=1)) == expected


def test_stratified_sample_is_uniform_with_exact_sizes(spark, either_size):
    stratum = when(col("id") < 9000, "large").when(col("id") == 9000, "single")
    df = spark.range(9012).withColumn("stratum", stratum)
    sample = sample_strata(df, ["stratum"], 10, DRAWS).collect()
    assert Counter(row.stratum for row in set(sample)) == {
        "large": 900,
        "single": 1,
        None: 2,
    }
    assert_distributed(
        (row.id // 3000 for row in sample if row.id < 9000), {0: 1, 1: 1, 2: 1}
    )


def test_resample_produces_poisson_counts_and_consecutive_copy_numbers(spark):
    rows = resample(spark.range(20_000), 2.5, DRAWS).collect()
    copy_counts = Counter(row.id for row in rows)
    assert set(rows) == {
        (key, i + 1) for key in copy_counts for i in range(copy_counts[key])
    }
    poisson_weights = {count: 2.5**count / math.factorial(count) for count in range(20)}
    assert_distributed((copy_counts[key] for key in range(20_000)), poisson_weights)


def test_upsampling_does_not_cap_copies_per_row(spark):
    grouped = resample_to_size(spark.range(2), 600_000, DRAWS).groupBy("id")
    counts = grouped.agg(
        F.count("*"), count_distinct("copy_no"), F.max("copy_no")
    ).collect()
    assert len(counts) == 2
    for _, row_count, distinct_count, max_copy_no in counts:
        assert row_count == distinct_count == max_copy_no
        assert abs(row_count - 300_000) < 5 * math.sqrt(300_000)


def test_assign_random_samples_keyless_dimension_uniformly(spark, either_size):
    rows = [("a", 1), ("a", 1), ("a", 900), (None, None), ("b", 5)]
    cities_df = spark.createDataFrame(rows, "city string, population int")
    assigned = assign_random(spark.range(20_000), cities_df, DRAWS).collect()
    assert sorted(row.id for row in assigned) == list(range(20_000))
    assert_distributed((row[1:] for row in assigned), Counter(rows))
    rerun_df = assign_random(
        spark.range(20_000).repartition(3), cities_df.repartition(2), DRAWS
    )
    assert to_multiset(rerun_df) == Counter(map(tuple, assigned))


def test_assign_weighted_samples_in_proportion_to_weight(spark, either_size):
    rows = [
        ("huge", 700),
        ("twice", 40),
        ("twice", 40),
        (None, 90),
        ("zero", 0),
        ("null", None),
    ]
    rows += [(f"tiny {i}", 1 + i % 3) for i in range(60)]
    cities_df = spark.createDataFrame(rows, "city string, population long")
    assigned = assign_weighted(
        spark.range(60_000), cities_df, "population", DRAWS
    ).collect()
    assert sorted(row.id for row in assigned) == list(range(60_000))
    weights = {row: (row[1] or 0) * count for row, count in Counter(rows).items()}
    assert_distributed((row[1:] for row in assigned), weights)


def test_weighted_sampler_samples_within_each_group(spark, either_size):
    rows = [
        (0, "a", 1),
        (0, "b", 3),
        (1, "c", 10**12),
        (1, "d", 10**12),
        (None, "e", 2),
    ]
    sampler = WeightedSampler(
        spark.createDataFrame(rows, "g long, v string, n long"), ["v"], "n", ["g"]
    )
    input_df = spark.range(16_000).withColumn("g", nullif(col("id") % 4, lit(3)))
    samples = [row[1:] for row in sampler.draw(input_df, DRAWS, "v").collect()]
    assert len(samples) == 16_000
    weights = {
        (0, "a"): 1,
        (0, "b"): 3,
        (1, "c"): 2,
        (1, "d"): 2,
        (None, "e"): 4,
        (2, None): 4,
    }
    assert_distributed(samples, weights)


def test_empty_dimension_assigns_nulls(spark):
    df = spark.range(1)
    cities_df = spark.createDataFrame([], "city string, population long")
    assert assign_random(df, cities_df, DRAWS).collect() == [(0, None, None)]
    assert assign_weighted(df, cities_df, "population", DRAWS).collect() == [
        (0, None, None)
    ]
    buyer_df = df.withColumn("country", lit("Canada"))
    assigned_df = ProductSampler(spark.createDataFrame([], CATALOG_SCHEMA)).assign(
        buyer_df, DRAWS
    )
    assert assigned_df.collect() == [(0, "Canada", None, None, None, None)]


def test_product_sampler_weights_affinity_pools_and_skips_empty_pool(
    spark, either_size
):
    listings = [
        ("gift", "b", "gift", "1"),
        ("gift", None, "fish", "1"),
        ("toy", "a", "toys", "1"),
        ("toy", "a", "toys", "1"),
        ("food", "a", "food", None),
        ("bed", "a", "beds", "1"),
        (None, "a", "grooming", "1"),
    ]
    countries = ["Canada", "Mexico", "canada", None]
    buyers_df = spark.range(40_000).withColumn("country", lit(countries)[col("id") % 4])
    assigned = (
        ProductSampler(spark.createDataFrame(listings, CATALOG_SCHEMA))
        .assign(buyers_df, DRAWS)
        .collect()
    )
    assert len(assigned) == 40_000

    def probability(country, item):
        regional, general, full = (
            (0.6, 0.1, 0.3) if country == "Canada" else (0, 0.25, 0.75)
        )
        return (
            regional * (item in ("gift", "toy")) / 2
            + general * (item == "food")
            + full / 4
        )

    weights = {
        pair: probability(*pair)
        for pair in product(countries, ["gift", "toy", "food", "bed"])
    }
    assert_distributed(((row.country, row.product_id) for row in assigned), weights)


def test_sampling_jobs_return_unmodified_source_rows(spark, medium):
    def read_source(name):
        return Counter(tuple(row.values()) for row in table_rows(medium, name))

    buyers = to_multiset(jobs.repeat_buyers(spark, medium))
    assert buyers <= read_source("shoppers")
    assert_count_near(buyers.total(), read_source("shoppers").total(), 0.2)
    deliveries = to_multiset(jobs.sampled_deliveries(spark, medium))
    assert deliveries.total() == 4000 and deliveries <= read_source("order_log")
    resampled = to_multiset(jobs.resampled_orders(spark, medium).drop("copy_no"))
    assert abs(resampled.total() - 10_000) < 500 and set(resampled) <= set(
        read_source("base_orders")
    )


def test_sample_larger_than_input_returns_all_rows(spark, awkward):
    expected = [tuple(row.values()) for row in table_rows(awkward, "order_log")]
    assert_same_rows(jobs.sampled_deliveries(spark, awkward).collect(), expected)


def test_cities_are_assigned_uniformly_or_by_population(spark, tables):
    cities = table_rows(tables, "world_cities")
    population_by_country = Counter()
    for city in cities:
        if 0 < (city["population"] or 0) < 2**31:
            population_by_country[city["country"]] += city["population"]
    for job, weights in (
        (jobs.shoppers_in_random_cities, Counter(city["country"] for city in cities)),
        (jobs.shoppers_by_population, population_by_country),
    ):
        assert_distributed(
            (row.country for row in job(spark, tables).collect()), weights
        )


def test_assigned_products_come_from_deduplicated_catalog(spark, awkward):
    listings = set(connect_duckdb(awkward).sql(DISTINCT_PRODUCTS_SQL).fetchall())
    assigned_df = jobs.shoppers_with_products(spark, awkward)
    assert assigned_df.count() == len(table_rows(awkward, "shoppers"))
    columns = "product_name", "price", "product_id", "product_category"
    assert set(to_multiset(assigned_df.select(*columns))) <= listings


def test_customer_extract_is_consistent_and_complete(
    spark, tables, tmp_path, either_size
):
    summary = jobs.customer_extract(spark, tables, str(tmp_path)).collect()
    country_counts = Counter(row["country"] for row in table_rows(tables, "shoppers"))
    expected_counts = {
        country: math.ceil(count / 10) for country, count in country_counts.items()
    }
    assert Counter(row.country for row in summary) == expected_counts

    def verify_extract(name, column, keys):
        rows = [row for row in table_rows(tables, name) if row[column] in keys]
        written = spark.read.parquet(str(tmp_path / f"{name}.parquet")).collect()
        assert_same_rows(written, [tuple(row.values()) for row in rows])
        return rows

    customer_ids = {row.customer_id for row in summary}
    verify_extract("shoppers", "customer_id", customer_ids)
    orders = verify_extract("order_log", "customer_id", customer_ids)
    products = verify_extract(
        "product_scrape", "sku", {row["product_id"] for row in orders} - {None}
    )
    sku_counts = Counter(row["sku"] for row in products)
    for row in summary:
        ordered_skus = [
            order["product_id"] for order in orders if order["customer_id"] == row[0]
        ]
        assert row[2:] == (
            len(ordered_skus),
            sum(sku_counts[sku] for sku in set(ordered_skus)),
        )
