"""Tests for trained models, using brute-force reference results or metrics on held-out rows."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, dayofmonth, lit

from ordersynth.models import categories, lookalike, scorecards, segments
from ordersynth.models.forecast import forecast_hourly_orders
from ordersynth.queries import dimensions, models
from ordersynth.sources import parquet, scratch
from ordersynth.sources.tables import read_current_orders, read_table
from tests.support import (
    assert_distributed,
    assert_same_rows,
    to_multiset,
    connect_duckdb,
    read_latest_orders,
    physical_plan,
    table_rows,
)


def compute_auc(rows, is_positive):
    positive = np.array([row.score for row in rows if is_positive(row)])
    negative = np.sort([row.score for row in rows if not is_positive(row)])
    mean_rank_sum = sum(
        np.searchsorted(negative, positive, side).mean() for side in ("left", "right")
    )
    return mean_rank_sum / 2 / len(negative)


def test_pool_mix_matches_per_order_expectation_maximization(spark, tables):
    pool_sizes, pools_by_sku = {}, defaultdict(list)
    for pool, sku, _, size in (
        connect_duckdb(tables).sql(dimensions.CANDIDATE_POOLS_SQL).fetchall()
    ):
        pool_sizes[pool] = size
        pools_by_sku[sku].append(pool)
    order_pools_by_country = defaultdict(list)
    for order in read_latest_orders(tables):
        if pools := pools_by_sku.get(order["product_id"]):
            order_pools_by_country[
                order["country"] and order["country"].lower()
            ].append(pools)

    expected = {}
    for country, order_pools in order_pools_by_country.items():
        weights = dict.fromkeys(pool_sizes, 1 / len(pool_sizes))
        for _ in range(50):
            new_weights = dict.fromkeys(pool_sizes, 0.0)
            for pools in order_pools:
                likelihood = sum(weights[pool] / pool_sizes[pool] for pool in pools)
                for pool in pools:
                    new_weights[pool] += (
                        weights[pool] / pool_sizes[pool] / likelihood / len(order_pools)
                    )
            weights = new_weights
        expected |= {
            (country, pool, len(order_pools)): weight
            for pool, weight in weights.items()
        }
    rows = models.affinity_mix_estimate(spark, tables).collect()
    assert {row[:3]: row.weight for row in rows} == pytest.approx(expected, abs=1e-9)


def test_calibrated_weights_match_payment_type_targets(spark, tables):
    weights = dict(models.margin_calibration(spark, tables).collect())
    batch = table_rows(tables, "base_orders")
    log_counts = Counter(row["payment_type"] for row in table_rows(tables, "order_log"))
    totals = Counter()
    for row in batch:
        totals[row["payment_type"]] += weights[row["payment_txn_id"]]
    scale = len(batch) / sum(1 + log_counts[method] for method in totals)
    assert totals == pytest.approx(
        {method: (1 + log_counts[method]) * scale for method in totals}
    )
    assert len(weights) == len(batch) and min(weights.values()) > 0


def test_every_product_gets_a_training_label_and_new_skus_are_held_out(spark, tables):
    rows = models.learned_product_category(spark, tables).collect()
    assert len(rows) == len(table_rows(tables, "product_scrape"))
    labelled = [row for row in rows if row.rule_category != "other"]
    training = [row for row in labelled if row.scraped_at < datetime(2024, 12, 10)]
    seen_skus = {row.sku for row in training} | {None}
    held_out = [row for row in rows if row.held_out]
    assert held_out == [row for row in labelled if row.sku not in seen_skus]
    assert {row.predicted_category for row in rows} <= {
        row.rule_category for row in training
    }


def test_category_classifier_is_accurate_on_held_out_products(spark, medium):
    held_out = (
        models.learned_product_category(spark, medium).filter("held_out").collect()
    )
    assert mean(row.predicted_category == row.rule_category for row in held_out) > 0.8


def test_category_defaults_to_other_without_training_data(spark, awkward):
    scrape_df = read_table(spark, awkward, "product_scrape")
    rows = categories.predict_categories(scrape_df, date(2000, 1, 1)).collect()
    assert {row.predicted_category for row in rows} == {"other"}


def test_forecast_includes_actual_and_baseline_for_every_hour(spark, tables):
    rows = models.order_volume_forecast(spark, tables).collect()
    hours = [
        datetime(2022, 1, 1) + timedelta(hours=offset) for offset in range(1095 * 24)
    ]
    timestamps = (order["datetime"] for order in read_latest_orders(tables))
    counts = Counter(ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps)
    counts_by_slot = defaultdict(list)
    for hour in hours[:-2184]:
        counts_by_slot[hour.weekday() >= 5, hour.hour].append(counts[hour])
    means = {slot: sum(values) / len(values) for slot, values in counts_by_slot.items()}
    expected = [(h, counts[h], means[h.weekday() >= 5, h.hour]) for h in hours[-2184:]]
    assert_same_rows((row[:3] for row in rows), expected)
    assert all(0 <= row.predicted_orders < math.inf for row in rows)


@pytest.mark.parametrize("size", ["small", "medium"])
def test_forecast_is_no_worse_than_hourly_mean_baseline(spark, request, size):
    rows = models.order_volume_forecast(spark, request.getfixturevalue(size)).collect()
    actual, baseline, predicted = np.array([row[1:] for row in rows]).T
    assert ((predicted - actual) ** 2).mean() <= 1.01 * (
        (baseline - actual) ** 2
    ).mean()
    assert abs(predicted.sum() - actual.sum()) < 4 * math.sqrt(actual.sum())


def test_forecast_does_not_leak_future_data(spark, medium):
    orders_df = read_current_orders(spark, medium, "datetime")
    period = date(2022, 1, 1), date(2024, 10, 1), date(2024, 10, 8)
    with_future_df, without_future_df = (
        forecast_hourly_orders(df, *period).drop("actual_orders")
        for df in (orders_df, orders_df.filter("datetime < '2024-10-01'"))
    )
    assert to_multiset(with_future_df) == to_multiset(without_future_df)


def test_segments_have_low_within_cluster_variance_and_are_deterministic(spark, tables):
    purchases = defaultdict(Counter)
    for order in read_latest_orders(tables):
        if order["product_category"]:
            purchases[order["customer_id"]][order["product_category"]] += 1
    rows = models.customer_taste_segments(spark, tables).collect()
    assert {row[:2] for row in rows} == {
        (customer, purchases[customer].total()) for customer in purchases
    }

    features = sorted(set().union(*purchases.values()))
    profiles = np.array(
        [[purchases[row[0]][feature] / row[1] for feature in features] for row in rows]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) <= set(range(6))
    assert len(np.unique(np.c_[profiles, labels], axis=0)) == len(
        np.unique(profiles, axis=0)
    )
    inertia = sum(
        (labels == k).sum() * profiles[labels == k].var(0).sum() for k in set(labels)
    )
    assert inertia <= 0.7 * len(rows) * profiles.var(0).sum()

    orders_df = read_current_orders(spark, tables, "customer_id", "product_category")
    assert sorted(
        segments.segment_customers(orders_df.repartition(7)).collect()
    ) == sorted(rows)


def test_segmentation_separates_groups_differing_only_in_rare_categories(
    spark, either_size
):
    common_df = spark.range(12_000).selectExpr(
        "id % 40 AS customer_id", "'common ' || (id div 40)"
    )
    rare_df = spark.range(100, 200).selectExpr("id", "'rare ' || (id % 5)")
    orders_df = common_df.union(rare_df).toDF("customer_id", "product_category")
    groups = defaultdict(set)
    for row in segments.segment_customers(orders_df).collect():
        groups[row.segment].add(
            row.customer_id % 5 if row.customer_id >= 100 else "common"
        )
    assert len(groups) == 6 and all(
        len(true_labels) == 1 for true_labels in groups.values()
    )


def test_identical_profiles_form_a_single_segment(spark):
    orders_df = (
        spark.range(5).toDF("customer_id").withColumn("product_category", lit("food"))
    )
    assert {row.segment for row in segments.segment_customers(orders_df).collect()} == {
        0
    }


def test_segmentation_broadcasts_centroids_but_not_customers(spark, monkeypatch):
    plans = []

    def store_spy(df, path):
        plans.append(physical_plan(df))
        return parquet.store(df, path)

    monkeypatch.setattr(scratch, "store", store_spy)
    orders_df = spark.range(120).selectExpr("id div 3", "'category ' || (id % 6)")
    result_df = segments.segment_customers(
        orders_df.toDF("customer_id", "product_category")
    )
    plans.append(physical_plan(result_df))
    assert set(re.findall(r"BroadcastHashJoin \[(\w+)", "".join(plans))) == {
        "product_category"
    }
    assert sorted(row[:2] for row in result_df.collect()) == [
        (customer, 3) for customer in range(40)
    ]


def test_anomaly_scores_sum_negative_log_frequencies(spark, awkward, either_size):
    orders = read_latest_orders(awkward)
    columns = scorecards.ANOMALY_COLUMNS
    counts = Counter((column, order[column]) for order in orders for column in columns)
    expected = [
        (
            order["order_id"],
            order["country"] == "usa"
            or not 1 <= order["qty"] <= 5
            or "" in (order["product_category"], order["payment_type"]),
            sum(
                math.log(len(orders) / counts[column, order[column]])
                for column in columns
            ),
        )
        for order in orders
    ]
    assert_same_rows(models.order_anomaly_scores(spark, awkward).collect(), expected)


def test_injected_defects_score_as_anomalies(spark, medium):
    rows = models.order_anomaly_scores(spark, medium).collect()
    assert compute_auc(rows, lambda row: row.defective) > 0.9


def test_discriminator_scores_orders_from_every_fifth_day(spark, tables):
    rows = models.dataset_discriminator(spark, tables).collect()
    sources = {
        "log": read_latest_orders(tables),
        "base": table_rows(tables, "base_orders"),
    }
    assert Counter(row[:3] for row in rows) == Counter(
        (source, order.get("order_id"), order["payment_txn_id"])
        for source, orders in sources.items()
        for order in orders
        if order["datetime"].day % 5 == 0
    )
    assert all(0 <= row.score <= 1 for row in rows)


def test_discriminator_separates_datasets_on_held_out_days(spark, medium):
    rows = models.dataset_discriminator(spark, medium).collect()
    assert compute_auc(rows, lambda row: row.source == "log") > 0.65


def test_discriminator_cannot_separate_splits_of_the_same_dataset(spark, medium):
    orders_df = read_current_orders(spark, medium, *scorecards.SIMILARITY_COLUMNS)
    in_first_split = F.hash("order_id") > 0
    splits = {
        "one": orders_df.filter(in_first_split),
        "other": orders_df.filter(~in_first_split),
    }
    rows = scorecards.discriminate_datasets(
        splits, dayofmonth("datetime") > 20
    ).collect()
    assert compute_auc(rows, lambda row: row.source == "one") < 0.55


def test_lookalike_orders_follow_saved_distributions(spark, awkward, tmp_path):
    lookalikes_df = models.lookalike_orders(spark, awkward, str(tmp_path))
    shoppers_df = read_table(spark, awkward, "shoppers").select(
        "customer_id", "country"
    )
    assert to_multiset(lookalikes_df.select(shoppers_df.columns)) == to_multiset(
        shoppers_df
    )
    assert "NestedLoopJoin" not in physical_plan(lookalikes_df)

    country = lit(["Usa", "", "Atlantis", None])[col("customer_id") % 4]
    customers_df = (
        spark.range(24_000).toDF("customer_id").withColumn("country", country)
    )
    distributions = lookalike.read_distributions(spark, str(tmp_path / "habits"))
    samples = [
        row.asDict()
        for row in lookalike.draw_lookalike_orders(
            customers_df, distributions
        ).collect()
    ]
    training_orders = [
        order
        for order in read_latest_orders(awkward)
        if 1 <= order["qty"] <= 5
        if order["product_id"] and order["product_category"] and order["payment_type"]
    ]

    def assert_same_distribution(
        key, predicate=lambda _: True, training_predicate=None
    ):
        weights = Counter(
            map(key, filter(training_predicate or predicate, training_orders))
        )
        assert_distributed(map(key, filter(predicate, samples)), weights)

    def get_category(order):
        return order["product_category"]

    assert len(samples) == 24_000
    assert_same_distribution(
        get_category, lambda order: order["country"] in ("USA", "Usa", "usa")
    )
    assert_same_distribution(get_category, lambda order: order["country"] == "")
    assert_same_distribution(
        get_category,
        lambda order: order["country"] in ("Atlantis", None),
        lambda _: True,
    )
    assert_same_distribution(
        lambda order: order["product_id"], lambda order: get_category(order) == "toys"
    )
    assert_same_distribution(lambda order: order["datetime"].date())
    assert_same_distribution(
        lambda order: order["datetime"].hour, lambda o: o["datetime"].weekday() < 5
    )
    assert_same_distribution(
        lambda order: order["datetime"].hour, lambda o: o["datetime"].weekday() >= 5
    )
    assert_same_distribution(lambda order: order["qty"])
    assert_same_distribution(
        lambda order: (order["payment_type"], order["payment_txn_success"])
    )


def test_lookalike_fields_are_null_with_empty_distributions(
    spark, empty, small, tmp_path
):
    distributions = lookalike.fit_distributions(
        read_current_orders(spark, empty), str(tmp_path / "habits")
    )
    samples = lookalike.draw_lookalike_orders(
        read_table(spark, small, "shoppers"), distributions
    ).collect()
    assert [row[2:] for row in samples] == [(None,) * 6] * len(
        table_rows(small, "shoppers")
    )
