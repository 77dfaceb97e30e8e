"""Tests for deterministic jobs, using small literal inputs and hand-computed expected results."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from ordersynth.queries import attributes, deliveries, dimensions, quality, reports
from tests.literal_rows import (
    DAY,
    HOUR,
    MONDAY,
    TICK,
    assert_rows,
    rows_to_dicts,
    order,
)
from tests.support import write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **rows: job(spark, write_tables(tmp_path, rows))


WORLD_CITIES = rows_to_dicts(
    "city_ascii population country",
    ("Alder", 2**31 - 1, "Mexico"),
    ("Birch", 2**31, "Australia"),
    (" Cedar", 5, "mexico"),
    (None, None, None),
)


def test_populations_overflowing_int32_become_null(run):
    assert_rows(
        run(dimensions.conformed_world_cities, world_cities=WORLD_CITIES),
        ("Alder", 2**31 - 1, "Mexico"),
        ("Birch", None, "Australia"),
        (" Cedar", 5, "mexico"),
        (None, None, None),
    )


def test_served_country_filter_requires_exact_match(run):
    served_df = run(dimensions.served_world_cities, world_cities=WORLD_CITIES)
    assert_rows(served_df.select("city"), ("Alder",), ("Birch",))


def test_city_union_keeps_duplicates_and_truncates_populations(run):
    us, canada = (
        rows_to_dicts("city_ascii population", *[("Elm", size)] * 2)
        for size in (3, 7.9)
    )
    union_df = run(dimensions.stacked_cities, us_cities=us, canada_cities=canada)
    assert_rows(union_df, *[("Elm", 3, "USA"), ("Elm", 7, "Canada")] * 2)


def test_locations_are_sorted_by_descending_population_across_markets(run):
    us = rows_to_dicts(
        "city_ascii population", ("Small", 1), ("Tied b", 9), ("Unknown", None)
    )
    canada = rows_to_dicts(
        "city_ascii population postal", ("Tied a", 9.0, "L4M"), ("Far", 99.0, "V5K")
    )
    cities = {"us_cities": us, "canada_cities": canada, "world_cities": WORLD_CITIES}
    names = [row.city for row in run(dimensions.location_dimension, **cities).collect()]
    assert names == ["Alder", "Tied a", "Tied b", "Small", "Birch", "Unknown"]


def test_deliveries_are_sorted_by_time_then_order_id(spark, medium, as_if_large):
    rows = deliveries.deliveries_by_order_time(spark, medium).collect()
    sort_keys = [(row.datetime, row.order_id) for row in rows]
    assert sort_keys == sorted(sort_keys)


def test_period_cutoff_is_inclusive(run):
    end = datetime(2024, 12, 31)
    base = rows_to_dicts(
        "payment_txn_id datetime", (1, end - TICK), (2, end), (3, end + TICK)
    )
    filtered_df = run(attributes.orders_within_period, base_orders=base)
    assert_rows(filtered_df.select("payment_txn_id"), (1,), (2,))


def test_combined_orders_keep_duplicates_and_align_schemas(run):
    base = rows_to_dicts(
        "payment_txn_id customer_id price", (5, 6, "$1,200.50"), (7, 8, "N/A")
    )
    union_df = run(
        deliveries.combined_orders,
        order_log=[order(1, price=2.0)] * 2,
        base_orders=base,
    )
    expected = (1, 1, 2.0), (1, 1, 2.0), (5, 6, 1200.5), (7, 8, None)
    assert_rows(union_df.select("payment_txn_id", "customer_id", "price"), *expected)


def test_late_records_exclude_duplicates_of_on_time_records(run):
    log = [order(1, DAY), order(2, DAY + TICK), order(2, 2 * DAY)]
    log += [order(3, price=math.nan), order(3, 2 * DAY, price=math.nan)]
    log += [order(4), order(4, 2 * DAY, city="")]
    late_df = run(quality.late_new_records, order_log=log)
    assert_rows(late_df.select("order_id", "city"), (2, None), (4, ""))


def test_pools_overlap_and_are_indexed_by_code_point(run):
    scrape = [
        ("9", "Treats"),
        ("10", "Food"),
        ("10", "Food"),
        ("", "Beds"),
        (None, "Toys"),
    ]
    assert_rows(
        run(
            dimensions.candidate_pools,
            product_scrape=rows_to_dicts("sku breadcrumb", *scrape),
        ),
        *[("all", "", 0, 3), ("all", "10", 1, 3), ("all", "9", 2, 3)],
        *[("favorites", "10", 0, 2), ("favorites", "9", 1, 2), ("mexico", "9", 0, 1)],
    )


def test_keyword_coverage_breaks_override_ties_by_rule_order(run):
    breadcrumbs = [
        "Fish",
        "FISH > fish",
        "Fish > Beds",
        "Fish > Toys",
        "Goldfish",
        None,
    ]
    scrape = [{"breadcrumb": breadcrumb} for breadcrumb in breadcrumbs]
    coverage_df = run(quality.keyword_rule_coverage, product_scrape=scrape)
    actual_df = coverage_df.filter("keyword IN ('fish', 'toys', 'horse')").drop(
        "label", "priority"
    )
    expected = (
        ("fish", 4, 2, 2, "toys"),
        ("toys", 1, 1, 0, None),
        ("horse", 0, 0, 0, None),
    )
    assert_rows(actual_df, *expected)


def test_skus_are_grouped_transitively_by_non_blank_name(run):
    chain = [("9", "Red  Ball"), ("5", " red\tball"), ("5", "Rope"), ("10", "ROPE")]
    scrape = rows_to_dicts("sku name", *chain, ("1", ""), ("2", " "), ("", "Rope"))
    groups_df = run(quality.relisted_product_groups, product_scrape=scrape)
    assert_rows(
        groups_df,
        *((sku, "10", 3) for sku in ("9", "5", "10")),
        ("1", "1", 1),
        ("2", "2", 1),
    )


def test_payment_id_collisions_require_distinct_orders(run):
    failed = order(3, payment_txn_id=2, payment_txn_success="N", datetime=MONDAY + DAY)
    log = [order(1), order(1, HOUR), order(2), order(2), failed, order(3, 3 * DAY)]
    collisions_df = run(quality.payment_id_collisions, order_log=log)
    assert_rows(collisions_df, (2, 2, 2, 1, MONDAY, MONDAY + DAY))


def test_orphan_audit_uses_latest_order_version(run):
    valid = {"product_id": "p", "customer_id": 1, "city": "Alder", "country": "MEXICO"}
    log = [
        order(1),
        order(1, HOUR, **valid),
        order(2, **valid | {"city": "alder"}),
        order(3),
    ]
    dims = {
        "product_scrape": [{"sku": "p"}, {"sku": None}] * 2,
        "shoppers": [{"customer_id": 1}],
    }
    orphans_df = run(
        quality.orphan_audit, order_log=log, world_cities=WORLD_CITIES, **dims
    )
    assert_rows(orphans_df, (2, False, False, True), (3, True, True, True))


def test_column_profile_distinguishes_null_from_empty_and_breaks_ties_by_code_point(
    run,
):
    log = [order(1, city=city) for city in ("b", "b", "B", "B", "", None, "é🙂")]
    profile_df = run(quality.order_column_profile, order_log=log)
    assert_rows(
        profile_df.filter("column_name IN ('city', 'country', 'qty')"),
        ("city", 7, 1, 4, 1, 2, "B", 2),
        ("country", 7, 7, 0, 0, None, None, None),
        ("qty", 7, 0, 1, None, None, None, None),
    )


def test_unchanged_redelivery_counts_as_previous_version(run):
    log = [order(1, delay, price=math.nan) for delay in (HOUR, HOUR, 2 * HOUR)]
    log += [order(1, 3 * HOUR, price=math.nan, city="", qty=2), order(2)]
    expected = (
        (1, MONDAY + 3 * HOUR, column, MONDAY + 2 * HOUR) for column in ("city", "qty")
    )
    assert_rows(run(quality.order_version_changes, order_log=log), *expected)


def test_drift_is_total_variation_distance(run):
    log = [order(n, qty=qty) for n, qty in enumerate((1, 1, 1, 2))]
    base = rows_to_dicts("qty datetime", (1, MONDAY), (3, MONDAY))
    drift_df = run(quality.dataset_drift, order_log=log, base_orders=base)
    expected = ("qty", 3, 2, 0.5), ("day_type", 1, 0, 0.0)
    assert_rows(drift_df.filter("features IN ('qty', 'day_type')"), *expected)


def test_traffic_profile_includes_every_hour_and_flags_tied_peaks(run):
    log = [
        order(1, country="USA"),
        order(2, country="usa", datetime=MONDAY + 108 * HOUR - TICK),
    ]
    log += [order(3, datetime=MONDAY + 108 * HOUR)]
    traffic_df = run(reports.hourly_traffic_profile, order_log=log)
    assert traffic_df.count() == 48
    assert_rows(
        traffic_df.filter("is_peak OR order_count > 0"),
        *(("usa", "weekday", hour, 1, 0.5, True) for hour in (12, 23)),
        (None, "weekend", 0, 1, 1.0, True),
    )


def test_same_name_cities_sum_population_without_double_counting_orders(run):
    us = rows_to_dicts(
        "city_ascii population", ("Elm", 300), ("Elm", 100), ("Fir", 0), (None, 9)
    )
    log = [
        order(n, customer_id=1, city="Elm", country=c)
        for n, c in enumerate(("USA", "usa", ""))
    ]
    cities_df = run(reports.city_orders_per_capita, order_log=log, us_cities=us)
    assert_rows(
        cities_df, ("Elm", "USA", 400, 2, 1, 500.0), ("Fir", "USA", 0, 0, 0, None)
    )


def test_lift_excludes_blank_countries_and_categories_from_all_counts(run):
    purchases = [("A", "x"), ("a", "y"), ("b", "x"), ("b", "x"), ("", "y"), ("b", None)]
    log = [
        order(n, country=c, product_category=cat)
        for n, (c, cat) in enumerate(purchases)
    ]
    assert_rows(
        run(reports.regional_category_lift, order_log=log),
        ("a", "x", 1, 1, 0.5, 2 / 3),
        ("a", "y", 1, 1, 0.5, 2.0),
        ("b", "x", 2, 2, 1.0, 4 / 3),
    )


def test_top_products_break_ties_by_code_point_and_exclude_invalid_or_failed_orders(
    run,
):
    log = [order(n, product_id=str(n)) for n in range(12)] + [
        order(20, product_id="9", qty=5)
    ]
    log += [
        order(21, product_id="8", qty=6),
        order(22, product_id="8", payment_txn_success="N"),
    ]
    ties = (
        (None, 2024, n, sku, 1, 1)
        for n, sku in enumerate("0 1 10 11 2 3 4 5 6".split(), 2)
    )
    ranking_df = run(reports.top_products_by_country, order_log=log)
    assert_rows(ranking_df, (None, 2024, 1, "9", 6, 2), *ties)


def test_revenue_uses_first_sorted_listing_and_applies_year_end_discount(run):
    scrape = rows_to_dicts(
        "sku name price breadcrumb", ("p", "a", "$8", "Toys"), ("p", None, "1", "Food")
    )
    october = datetime(2024, 10, 1)
    sales = [
        ("p", october - TICK, 1, "Y"),
        ("p", october, 2, "Y"),
        ("p", october, 9, "N"),
    ]
    base = rows_to_dicts(
        "product_id datetime qty payment_txn_success", *sales, ("gone", october, 3, "Y")
    )
    revenue_df = run(
        reports.paid_revenue_by_category_quarter,
        product_scrape=scrape,
        base_orders=base,
    )
    assert_rows(
        revenue_df.fillna({"revenue": 0.0}),
        ("toys", date(2024, 7, 1), 1, 0, 1, 8.0),
        ("toys", date(2024, 10, 1), 1, 0, 2, 12.0),
        (None, date(2024, 10, 1), 1, 1, 3, 0.0),
    )


def test_payment_failures_roll_up_into_subtotals(run):
    failed = {"payment_txn_success": "N", "payment_type": "Card", "qty": 2}
    log = [order(1, price=5.0, failure_reason="b", **failed), order(3, country="")]
    log += [order(2, price=math.inf, failure_reason="a", **failed)]
    totals = {
        "Card": (2, 2, 1.0, 10.0, "a"),
        "unknown": (1, 0, 0.0, 0.0, None),
        None: (3, 2, 2 / 3, 10.0, "a"),
    }
    expected = (
        (country, method, *totals[method])
        for country in ("unknown", None)
        for method in totals
    )
    assert_rows(run(reports.payment_outcome_breakdown, order_log=log), *expected)


def test_trend_fills_missing_months_and_compares_year_over_year(run):
    log = [order(1, price=6.0, datetime=datetime(2023, 1, 31)), order(2, price=9.0)]
    trend_df = run(
        reports.monthly_category_trend, order_log=[*log, order(3, price=0.0)]
    )
    assert trend_df.count() == 13
    assert_rows(
        trend_df.filter("moving_revenue > 0"),
        ("unknown", date(2023, 1, 1), 1, 6.0, 6.0, None),
        ("unknown", date(2023, 2, 1), 0, 0.0, 3.0, None),
        ("unknown", date(2023, 3, 1), 0, 0.0, 2.0, None),
        ("unknown", date(2024, 1, 1), 1, 9.0, 3.0, 1.5),
    )


def test_price_outliers_differ_from_median_by_more_than_10x(run):
    prices = [0.0, 1.0, 9.0, 11.0, 100.0, 100.5, math.nan]
    log = [order(n, product_id="p", price=price) for n, price in enumerate(prices)]
    log += [
        order(10 + n, product_id="few", price=price)
        for n, price in enumerate(prices[:4])
    ]
    outliers_df = run(reports.price_outliers, order_log=log)
    assert_rows(outliers_df, (0, "p", 0.0, 10.0, "low"), (5, "p", 100.5, 10.0, "high"))
