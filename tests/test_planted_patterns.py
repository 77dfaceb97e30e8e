"""Tests that quality checks, reports and models recover the patterns injected by the generator."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ordersynth.config import DEFAULT_CONFIG
from ordersynth.models.affinity import estimate_pool_mix
from ordersynth.plans.catalog import deduplicate_products, build_product_catalog
from ordersynth.plans.dataset import build_order_dataset
from ordersynth.quality.defects import audit_defects
from ordersynth.quality.profile import check_distributions
from ordersynth.reports.prices import compute_seasonal_price_ratios
from ordersynth.reports.traffic import find_repeat_purchase_series
from ordersynth.sources.scratch import materialize
from ordersynth.sources.tables import read_input_tables
from tests.support import assert_count_near

# Limit US cities so the other markets get enough orders to estimate their product affinities.
CONFIG = replace(
    DEFAULT_CONFIG, us_city_limit=100, customers=4000, orders_per_customer=15
)


@pytest.fixture(scope="module")
def inputs(spark, medium):
    return read_input_tables(spark, medium)


@pytest.fixture(scope="module")
def orders(inputs):
    return materialize(build_order_dataset(inputs, CONFIG), "generated")


def test_distributions_match_config(orders):
    assert (
        max(abs(row.z_score) for row in check_distributions(orders, CONFIG).collect())
        < 5
    )


def test_pool_mix_is_recovered(inputs, orders):
    products_df = deduplicate_products(build_product_catalog(inputs.product_scrape))
    actual = {
        row[:2]: row.weight for row in estimate_pool_mix(orders, products_df).collect()
    }
    expected = {
        "canada": {"canada": 0.6, "mexico": 0, "favorites": 0.1, "all": 0.3},
        "mexico": {"canada": 0, "mexico": 0.6, "favorites": 0.1, "all": 0.3},
        "usa": {"canada": 0, "mexico": 0, "favorites": 0.25, "all": 0.75},
    }
    for country, mix in expected.items():
        assert {pool: actual[country, pool] for pool in mix} == pytest.approx(
            mix, abs=0.04
        )


def test_year_end_discount_is_recovered(orders):
    ratios = (
        compute_seasonal_price_ratios(orders)
        .filter("product_category = 'food'")
        .collect()
    )
    expected = {month: 0.75 if month >= 10 else 1 for month in range(1, 13)}
    assert {row.month_of_year: row.median_ratio for row in ratios} == pytest.approx(
        expected
    )


def test_repeat_buyers_are_recovered(orders):
    assert_count_near(
        find_repeat_purchase_series(orders).count(), 4000, 0.2 * (1 - 28 / 1095)
    )


def test_defect_rates_are_recovered(orders):
    audit_df = audit_defects(orders).drop("month_start")
    totals = audit_df.agg(
        *(F.sum(column).alias(column) for column in audit_df.columns)
    ).first()
    for defect in ("lower_country", "blank_category", "blank_payment"):
        assert_count_near(totals[defect], totals.order_count, 0.0165)
    assert_count_near(totals.odd_qty, totals.order_count, 0.0165 * 0.95)
    assert totals.bad_outcome == 0
