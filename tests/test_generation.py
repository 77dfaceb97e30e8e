"""Tests for order generation: configured distributions, invariants and determinism."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.temporal import seasonal_adjust
from ordersynth.plans import dataset
from ordersynth.plans.extension import extend_dataset, generate_period_orders
from ordersynth.plans.subscriptions import expand_recurring_orders
from ordersynth.queries import attributes, dimensions, generation
from ordersynth.schemas import ORDER, RAW_ORDER_SCHEMA
from ordersynth.sources.inputs import RawInputs
from ordersynth.sources.tables import read_input_tables, read_table
from tests.support import (
    assert_count_near,
    assert_distributed,
    connect_duckdb,
    physical_plan,
    table_rows,
)

WEEKDAY_HOUR_WEIGHTS = {
    hour: 5 if hour in (18, 19, 20, 21) else 1 for hour in range(24)
}
PAYMENT_TYPE_WEIGHTS = {"Card": 4, "Internet Banking": 1, "UPI": 4, "Wallet": 1}
PAYMENT_OUTCOME_WEIGHTS = {
    ("Y", ""): 12,
    ("N", "Insufficient Funds"): 1,
    ("N", "Invalid Payment Details"): 1,
    ("N", "Transaction Timedout"): 1,
}
DAYS_PER_YEAR = {2022: 365, 2023: 365, 2024: 365}
END = datetime(2024, 12, 31)


def even(values):
    return dict.fromkeys(values, 1)


def assert_evening_peak(timestamps):
    assert_distributed(
        (ts.hour for ts in timestamps if ts.weekday() < 5), WEEKDAY_HOUR_WEIGHTS
    )
    assert_distributed(
        (ts.hour for ts in timestamps if ts.weekday() >= 5), even(range(24))
    )
    assert_distributed((ts.minute for ts in timestamps), even(range(60)))
    assert_distributed((ts.second for ts in timestamps), even(range(60)))


def assert_order_attribute_distributions(orders, days_per_year=DAYS_PER_YEAR):
    assert_evening_peak([order.datetime for order in orders])
    assert_distributed((order.datetime.year for order in orders), days_per_year)
    assert_distributed(
        (order.datetime.microsecond // 100_000 for order in orders), even(range(10))
    )
    assert_distributed(
        ((o.payment_txn_success, o.failure_reason) for o in orders),
        PAYMENT_OUTCOME_WEIGHTS,
    )
    joint_weights = {
        pair: PAYMENT_TYPE_WEIGHTS[pair[0]]
        for pair in product(PAYMENT_TYPE_WEIGHTS, range(1, 6))
    }
    assert_distributed(
        ((order.payment_type, order.qty) for order in orders), joint_weights
    )
    assert {order.ecommerce_website_name for order in orders} == {"shop.example.com"}
    assert_unique(orders, "payment_txn_id")


def assert_unique(rows, column):
    assert len({row[column] for row in rows} - {None}) == len(rows)


def assert_ids_ordered_by_time(orders):
    assert_unique(orders, "order_id")
    timestamps = [order.datetime for order in sorted(orders)]
    assert timestamps == sorted(timestamps)


@pytest.fixture(scope="module")
def facts(spark, medium):
    df = generation.order_facts(spark, medium)
    assert df.dtypes == list(ORDER.items())
    return sorted(df.collect())


@pytest.fixture(scope="module")
def customers(spark, medium):
    return dimensions.customer_dimension(spark, medium).collect()


def test_customers_sample_80_percent_of_names_with_uniform_locations(customers, medium):
    name_counts = Counter(
        row["customer_name"] for row in table_rows(medium, "customer_names")
    )
    assert len(customers) == name_counts.total() * 4 // 5
    assert Counter(row.customer_name for row in customers) <= name_counts
    assert_unique(customers, "customer_id")
    locations = connect_duckdb(medium).sql(dimensions.LOCATION_DIMENSION_SQL).fetchall()
    assert {row[1:3] for row in customers} <= {location[::2] for location in locations}
    assert_distributed(
        (row.country for row in customers),
        Counter(location[2] for location in locations),
    )


def test_converts_picks_to_orders_without_shuffle(spark, tables):
    df = generation.picks_as_orders(spark, tables)
    assert "Exchange" not in physical_plan(df)
    orders = df.collect()
    picks = table_rows(tables, "product_picks")
    assert [order[:3] for order in orders] == [tuple(pick.values()) for pick in picks]
    assert_order_attribute_distributions(orders)
    assert max(order.datetime for order in orders) < END


def test_individual_attributes_match_expected_distributions(spark, tables):
    def collect_added_columns(job):
        return [row[3:] for row in job(spark, tables).collect()]

    timestamps = [ts for (ts,) in collect_added_columns(attributes.picks_with_times)]
    assert_distributed((ts.year for ts in timestamps), DAYS_PER_YEAR)
    assert_distributed((ts.hour for ts in timestamps), even(range(24)))
    quantities = (
        qty for (qty,) in collect_added_columns(attributes.picks_with_quantities)
    )
    assert_distributed(quantities, even(range(1, 6)))
    payment_types = (
        value for (value,) in collect_added_columns(attributes.picks_with_payment_types)
    )
    assert_distributed(payment_types, PAYMENT_TYPE_WEIGHTS)
    assert_distributed(
        collect_added_columns(attributes.picks_with_outcomes), PAYMENT_OUTCOME_WEIGHTS
    )


def test_retiming_preserves_date_and_microseconds(spark, medium, awkward):
    rows = [
        row
        for path in (medium, awkward)
        for row in attributes.retimed_orders(spark, path).collect()
    ]
    for _, old_ts, new_ts in rows:
        assert (old_ts.date(), old_ts.microsecond) == (
            new_ts.date(),
            new_ts.microsecond,
        )
    assert_evening_peak([row.datetime for row in rows])


def test_recurring_orders_stop_at_end_date_and_apply_seasonal_price_per_occurrence(
    spark,
):
    start_times = [
        datetime(2023, 9, 10),
        datetime(2024, 11, 5),
        datetime(2024, 11, 5, 0, 0, 0, 1),
    ]
    start_times += [END, END + timedelta(days=1)]
    rows = [(i, start, 100.0) for i, start in enumerate(start_times)]
    schema = "n int, datetime timestamp_ntz, price double"
    recurring_df = expand_recurring_orders(spark.createDataFrame(rows, schema))
    prices = defaultdict(list)
    for row in sorted(
        seasonal_adjust(
            recurring_df, "price", "datetime", {10: 0.75, 11: 0.5}
        ).collect()
    ):
        prices[row.n].append(row.price)
    assert prices == {
        0: [100, 100, 75, 75, 50],
        1: [50, 50, 100, 100, 100],
        2: [50, 50, 100, 100],
        3: [100],
    }


def test_defects_are_injected_independently_within_5_percent_of_rows(spark):
    clean_values = {
        "country": "USA",
        "qty": -1,
        "product_category": "food",
        "payment_type": "Card",
    }
    clean_df = spark.range(200_000).withColumns(
        {name: lit(value) for name, value in clean_values.items()}
    )
    dirty_df = dataset.inject_order_defects(clean_df, "id")
    defect_counts_df = dirty_df.groupBy(
        *(col(name) != value for name, value in clean_values.items())
    ).count()
    assert defect_counts_df.count() == 16
    for *defect_flags, count in defect_counts_df.collect():
        probability = 0.05 * math.prod(
            0.33 if flag else 0.67 for flag in defect_flags
        ) + 0.95 * (not any(defect_flags))
        assert_count_near(count, 200_000, probability)
    assert_distributed(
        (row.qty for row in dirty_df.filter("qty <> -1").collect()), even(range(100))
    )


def test_defects_modify_only_target_columns(spark, tables):
    dirty_orders = attributes.orders_with_defects(spark, tables).collect()
    for clean, order in zip(
        table_rows(tables, "base_orders"), dirty_orders, strict=True
    ):
        lower_country = clean["country"] and clean["country"].lower()
        defects = {"country": lower_country, "product_category": "", "payment_type": ""}
        for name in (name for name in clean if order[name] != clean[name]):
            assert (
                0 <= order.qty <= 99 if name == "qty" else order[name] == defects[name]
            )


def test_assigns_unique_id_to_every_name(spark, tables):
    rows = dimensions.names_with_ids(spark, tables).collect()
    name_counts = Counter(
        row["customer_name"] for row in table_rows(tables, "customer_names")
    )
    assert Counter(row.customer_name for row in rows) == name_counts
    assert_unique(rows, "customer_id")


def test_recurring_orders_repeat_every_14_days_without_gaps(spark, tables):
    df = generation.recurring_orders(spark, tables)
    assert df.dtypes == [*RAW_ORDER_SCHEMA.items(), ("occurrence", "int")]
    orders = df.orderBy("occurrence").collect()
    series_by_customer = defaultdict(list)
    for order in orders:
        series_by_customer[
            order.customer_id, order.customer_name, order.city, order.country
        ].append(order)
    assert set(series_by_customer) == {
        tuple(row.values()) for row in table_rows(tables, "shoppers")
    }
    for series in series_by_customer.values():
        dates = [
            series[0].datetime.date() + timedelta(days=14 * occurrence)
            for occurrence in range(5)
        ]
        expected_schedule = list(enumerate(day for day in dates if day < END.date()))
        assert [
            (order.occurrence, order.datetime.date()) for order in series
        ] == expected_schedule
        fixed_attributes = {
            (o.product_id, o.qty, o.payment_txn_success, o.failure_reason)
            for o in series
        }
        assert len(fixed_attributes) == 1
    assert_order_attribute_distributions(
        [series[0] for series in series_by_customer.values()]
    )
    assert_unique(orders, "payment_txn_id")


def test_one_time_orders_are_poisson_and_independent(spark, tables):
    df = generation.one_time_orders(spark, tables)
    assert df.dtypes == [*RAW_ORDER_SCHEMA.items(), ("copy_no", "int")]
    orders = df.collect()
    counts = Counter(order.customer_id for order in orders)
    poisson_weights = {count: 2.5**count / math.factorial(count) for count in range(20)}
    shoppers = table_rows(tables, "shoppers")
    assert_distributed(
        (counts[row["customer_id"]] for row in shoppers), poisson_weights
    )
    assert_order_attribute_distributions(orders)
    qty = {(order.customer_id, order.copy_no): order.qty for order in orders}
    pairs = (
        (qty[customer_id, 1], qty[customer_id, 2])
        for customer_id in counts
        if counts[customer_id] > 1
    )
    assert_distributed(pairs, even(product(range(1, 6), repeat=2)))


def test_facts_include_recurring_and_one_time_orders_for_same_customers(
    facts, customers, medium
):
    assert_ids_ordered_by_time(facts)
    assert_unique(facts, "payment_txn_id")
    assert {order[2:6] for order in facts} <= set(customers)
    products_sql = f"""SELECT product_id, product_name, product_category, {attributes.PRICE_NUMBER_SQL}
                 FROM ({dimensions.DISTINCT_PRODUCTS_SQL})"""
    products = set(connect_duckdb(medium).sql(products_sql).fetchall())
    assert {(order.product_id, *order[6:9]) for order in facts} <= products

    purchase_counts = Counter((order.customer_id, order.product_id) for order in facts)
    full_series_count = sum(count >= 5 for count in purchase_counts.values())
    assert_count_near(full_series_count, len(customers), 0.2 * (1 - 56 / 1095))
    assert len(facts) / len(customers) == pytest.approx(
        2.5 + 0.2 * (5 - 140 / 1095), rel=0.05
    )


def test_dataset_differs_from_facts_only_by_defects_and_discount(spark, medium, facts):
    defect_counts = Counter()
    final_orders = sorted(generation.order_dataset(spark, medium).collect())
    for clean, order in zip(facts, final_orders, strict=True):
        expected = clean.asDict()
        if clean.price is not None and clean.datetime.month >= 10:
            expected["price"] = clean.price * 0.75
        defects = {
            "country": clean.country.lower(),
            "product_category": "",
            "payment_type": "",
        }
        for name in (name for name in ORDER if order[name] != expected[name]):
            assert (
                0 <= order.qty <= 99 if name == "qty" else order[name] == defects[name]
            )
            defect_counts[name] += 1
    for name in ("country", "qty", "product_category", "payment_type"):
        assert_count_near(defect_counts[name], len(facts), 0.0165)


def test_dataset_depends_on_seed_but_not_partitioning_or_join_strategy(
    spark, awkward, request
):
    inputs = read_input_tables(spark, awkward)
    config = replace(DEFAULT_CONFIG, one_time_orders=30_000)
    baseline = dataset.build_order_dataset(inputs, config).collect()
    assert [order.order_id for order in baseline] == list(range(len(baseline)))
    assert not set(baseline) & set(
        dataset.build_order_dataset(inputs, replace(config, seed=2)).collect()
    )
    request.getfixturevalue("as_if_large")
    repartitioned_inputs = RawInputs(
        *(df.repartition(7) for df in vars(inputs).values())
    )
    assert (
        dataset.build_order_dataset(repartitioned_inputs, config).collect() == baseline
    )


def test_next_quarter_does_not_reuse_ids(spark, tables):
    orders = generation.next_quarter_orders(spark, tables).collect()
    order_log = table_rows(tables, "order_log")
    assert min(order.order_id for order in orders) > max(
        row["order_id"] for row in order_log
    )
    assert not {order.payment_txn_id for order in orders} & {
        row["payment_txn_id"] for row in order_log
    }
    assert_ids_ordered_by_time(orders)
    assert_order_attribute_distributions(orders, {2025: 1})
    assert_distributed(
        (order.datetime.month for order in orders), {1: 31, 2: 28, 3: 31}
    )
    expected = len(table_rows(tables, "shoppers")) * 2.5 * 90 / 1095
    assert abs(len(orders) - expected) < 5 * math.sqrt(expected)


def test_payment_ids_can_fill_gaps_but_order_ids_must_increase(spark, small):
    shoppers_df = read_table(spark, small, "shoppers")
    catalog_df = dimensions.product_catalog(spark, small)

    def extend(used_ids):
        existing_df = spark.createDataFrame(
            used_ids, "order_id long, payment_txn_id long"
        )
        return generate_period_orders(
            existing_df, shoppers_df, catalog_df, date(2025, 1, 1), date(2026, 1, 1)
        )

    first_order = extend([(5, 2**63 - 1), (9, 40), (7, -3)]).first()
    assert (first_order.order_id, first_order.payment_txn_id) == (10, 41)
    with pytest.raises(OverflowError):
        extend([(2**63 - 2, 1)])


def test_extend_dataset_is_idempotent_and_periods_are_independent(
    spark, small, tmp_path
):
    log_df = read_table(spark, small, "order_log")
    shoppers_df = read_table(spark, small, "shoppers")
    catalog_df = dimensions.product_catalog(spark, small)

    def extend(start_year, end_year):
        period = date(start_year, 1, 1), date(end_year, 1, 1)
        return extend_dataset(
            log_df, shoppers_df, catalog_df, str(tmp_path), *period
        ).collect()

    log_df.limit(3).write.parquet(str(tmp_path / "_draft-of-a-stopped-run"))
    orders_2025 = extend(2025, 2026)
    orders_2026 = extend(2026, 2027)
    assert sorted(extend(2025, 2026)) == sorted(orders_2025)
    assert spark.read.parquet(str(tmp_path)).count() == len(orders_2025) + len(
        orders_2026
    )
    assert_ids_ordered_by_time(orders_2025 + orders_2026)
    assert_unique(orders_2025 + orders_2026, "payment_txn_id")
    assert {order.customer_id for order in orders_2025} != {
        order.customer_id for order in orders_2026
    }
    with pytest.raises(ValueError, match="overlaps"):
        extend(2026, 2028)


@pytest.mark.parametrize(
    "settings",
    [
        {"start": "2025-01-01"},
        {"failure_rate": 1.2},
        {"customers": -1},
        {"weekday_hours": [1] * 23},
        {"payment_mix": {"Card": 0}},
        {"qty_range": [5, 1]},
        {"seasonal_factors": {"13": 0.5}},
        {"affinity_rules": [{"pool": "unheard of", "probability": 0.5}]},
        {"no_such_setting": 1},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ShopConfig.from_settings(settings)
