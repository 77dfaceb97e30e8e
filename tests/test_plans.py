"""Tests for the physical plan properties that jobs rely on to scale."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import pytest

from ordersynth.operators import sizing
from ordersynth.queries import (
    attributes,
    dimensions,
    generation,
    quality,
    reports,
    sampling,
)
from ordersynth.sources import scratch
from ordersynth.sources.tables import read_current_orders
from tests.support import physical_plan, session_settings


def count_shuffles(df):
    plan = physical_plan(df)
    return plan.count("Exchange") - plan.count("BroadcastExchange")


@pytest.mark.parametrize(
    "job",
    [
        attributes.discounted_prices,
        attributes.orders_with_defects,
        attributes.repeated_orders,
        attributes.retimed_orders,
        dimensions.product_catalog,
        sampling.repeat_buyers,
        sampling.resampled_orders,
    ],
)
def test_narrow_transformations_avoid_shuffles_and_python_udfs(spark, medium, job):
    result_df = job(spark, medium)
    assert count_shuffles(result_df) == 0
    assert "Python" not in physical_plan(result_df)


def test_generated_orders_are_shuffled_once(spark, small):
    orders_df = generation.order_dataset(spark, small)
    assert count_shuffles(orders_df) == 1
    assert "Window" not in physical_plan(orders_df)


def test_no_broadcast_when_disabled_in_session(spark, small, as_if_large):
    for job in (generation.one_time_orders, sampling.shoppers_by_population):
        assert "Broadcast" not in physical_plan(job(spark, small))


def test_scans_use_column_pruning_and_predicate_pushdown(spark, small):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "description" not in physical_plan(
            dimensions.product_catalog(spark, small)
        )
        assert "city" not in physical_plan(read_current_orders(spark, small, "qty"))
        assert "StringStartsWith" in physical_plan(
            dimensions.world_cities_by_initial(spark, small)
        )
        assert "LessThanOrEqual" in physical_plan(
            attributes.orders_within_period(spark, small)
        )


def test_skewed_groups_are_reduced_map_side(spark, small):
    assert "partial_max_by" in physical_plan(read_current_orders(spark, small))
    assert "10, Partial" in physical_plan(reports.top_products_by_country(spark, small))


@pytest.mark.parametrize("job", [dimensions.picks_with_listings, quality.orphan_audit])
def test_large_join_planning_scans_each_table_once(spark, medium, monkeypatch, job):
    scan_counts = Counter()

    def track_scans(action):
        def wrapper(df, *args):
            scan_counts.update(
                Path(file).stem for file in df.inputFiles() if medium in file
            )
            return action(df, *args)

        return wrapper

    df_class = type(spark.range(0))
    for target, action in (
        (df_class, "collect"),
        (df_class, "count"),
        (scratch, "store"),
    ):
        monkeypatch.setattr(target, action, track_scans(getattr(target, action)))
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        assert "Broadcast" not in physical_plan(job(spark, medium))
    assert set(scan_counts.values()) == {1}
