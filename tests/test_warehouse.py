"""Tests for the star schema, price history and their snapshot storage."""

from __future__ import annotations

import random
from bisect import bisect_right
from datetime import datetime
from itertools import groupby

import pytest
from pyspark.sql.functions import lit, raise_error

from ordersynth.functions.constants import constant_table
from ordersynth.operators import as_of, ids
from ordersynth.plans.warehouse import read_star_schema
from ordersynth.queries import warehouse
from ordersynth.schemas import ORDER
from ordersynth.sources.editions import SnapshotStore
from ordersynth.sources.scratch import materialize
from tests.literal_rows import (
    DAY,
    HOUR,
    MONDAY,
    TICK,
    assert_rows,
    rows_to_dicts,
    order,
)
from tests.support import assert_matches_sql, to_multiset, write_tables


def assert_valid_star_schema(joined_df, input_dir):
    attributes_df = joined_df.drop("customer_key", "product_key")
    assert_matches_sql(
        attributes_df, warehouse.ORDERS_WITH_LATEST_ATTRIBUTES_SQL, input_dir
    )
    for dimension in ("customer", "product"):
        keys, natural_keys = zip(
            *to_multiset(joined_df.select(f"{dimension}_key", f"{dimension}_id")),
            strict=True,
        )
        assert None not in keys and len(set(keys)) == len(set(natural_keys)) == len(
            keys
        )


def test_star_schema_preserves_orders_and_has_one_surrogate_key_per_id(spark, tables):
    assert_valid_star_schema(warehouse.order_star_schema(spark, tables), tables)


def test_surrogate_keys_are_unique_despite_hash_collisions(
    spark, small, either_size, monkeypatch
):
    monkeypatch.setattr(ids, "KEY_HASH_BITS", 8)
    joined_df = warehouse.order_star_schema(spark, small)
    assert_valid_star_schema(joined_df, small)
    assert {row.product_key < 0 for row in joined_df.collect()} == {True, False}


def test_dimension_attributes_use_latest_non_null_value(spark, tmp_path):
    shared_ids = {"customer_id": 1, "product_id": "p"}
    order_log = [
        order(1, **shared_ids, datetime=MONDAY + DAY, customer_name="", city="Birch"),
        order(
            2,
            **shared_ids,
            customer_name="Ann",
            city="Alder",
            country="USA",
            product_name="Old",
        ),
        order(3, **shared_ids, customer_name="Withdrawn", product_category="withdrawn"),
        order(3, HOUR, **shared_ids, customer_name="Anne", product_name=" "),
        order(4, customer_id=2, product_name="No product"),
    ]
    joined_df = warehouse.order_star_schema(
        spark, write_tables(tmp_path, {"order_log": order_log})
    )
    assert_rows(
        joined_df.drop("customer_key", "product_key", "datetime", "qty", "price"),
        *(
            (order_id, 1, "Anne", "Birch", "usa", "p", " ", None)
            for order_id in (1, 2, 3)
        ),
        (4, 2, None, None, None, None, None, None),
    )


def test_rerun_replaces_fact_and_dimension_tables(spark, small, tmp_path):
    output_dir = str(tmp_path / "warehouse")
    warehouse.order_star_schema(spark, small, output_dir)
    new_input_dir = write_tables(
        tmp_path / "tables", {"order_log": [order(1), order(2)]}
    )
    warehouse.order_star_schema(spark, new_input_dir, output_dir)
    star_schema = read_star_schema(spark, output_dir)
    assert [df.count() for df in star_schema] == [2, 1, 2]
    stored_columns = [name for df in star_schema for name in df.columns]
    assert sorted(stored_columns) == sorted(
        [*ORDER, *["customer_key", "product_key"] * 2]
    )


def test_failed_snapshot_is_not_visible_and_does_not_block_next_publish(
    spark, tmp_path
):
    store = SnapshotStore(spark, str(tmp_path))
    old_df = spark.range(1)
    new_df = spark.range(2)
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.publish({"a": old_df, "b": old_df})
    with pytest.raises(Exception, match="stopped"):
        store.publish(
            {"a": new_df, "b": new_df.select(raise_error(lit("stopped")).cast("long"))}
        )
    assert [df.count() for df in store.read("a", "b")] == [1, 1]
    assert store.superseded() == []
    store.publish({"a": new_df, "b": new_df})
    assert [df.count() for df in store.read("a", "b")] == [2, 2]
    assert store.superseded() == [
        f"{tmp_path}/edition-00000{version}" for version in (1, 2)
    ]


def test_orders_use_price_effective_at_order_time(spark, tmp_path):
    sep_1, oct_1, nov_1 = (datetime(2024, month, 1) for month in (9, 10, 11))
    scrape = rows_to_dicts(
        "sku scraped_at price",
        ("a", sep_1, "$12"),
        ("a", sep_1, "$8"),
        ("a", sep_1 + DAY, "8.00"),
        ("a", sep_1 + 2 * DAY, "N/A"),
        ("a", oct_1, "$4"),
        ("a", nov_1, "$8"),
        ("never ordered", sep_1, "$8"),
        ("b", sep_1, None),
        (None, sep_1, "$1"),
    )
    orders = rows_to_dicts(
        "payment_txn_id product_id datetime",
        (1, "a", sep_1 - TICK),
        (2, "a", oct_1 - TICK),
        (3, "a", oct_1),
        (4, "a", nov_1 + 90 * DAY),
        (5, "b", oct_1),
        (6, None, oct_1),
    )
    input_dir = write_tables(
        tmp_path, {"product_scrape": scrape, "base_orders": orders}
    )
    priced_df = warehouse.point_in_time_pricing(spark, input_dir, f"{tmp_path}/prices")
    assert_rows(
        priced_df.drop("product_id", "datetime"),
        (1, "before_first", sep_1, oct_1, 8.0, 8.0),
        (2, "in_force", sep_1, oct_1, 8.0, 8.0),
        (3, "in_force", oct_1, nov_1, 4.0, 3.0),
        (4, "in_force", nov_1, None, 8.0, 8.0),
        (5, "unpriced", None, None, None, None),
        (6, "unpriced", None, None, None, None),
    )
    [history_df] = SnapshotStore(spark, f"{tmp_path}/prices").read("price_history")
    assert to_multiset(history_df.select("product_id")) == {
        ("a",): 3,
        ("never ordered",): 1,
    }


def test_as_of_join_matches_binary_search_on_long_histories(spark, either_size):
    rng = random.Random(1)
    page_size = as_of.PAGE_PERIODS
    sizes = enumerate([1, page_size, page_size + 1, page_size**2, page_size**2 + 1])
    observations = [
        (key, 2 * time, time) for key, size in sizes for time in range(size)
    ]
    observations += [(9, 2 * time, rng.choice([None, 1, 2])) for time in range(100)]
    events, expected = [], []
    for key, rows in groupby(observations, lambda row: row[0]):
        periods = [next(run)[1:] for _, run in groupby(rows, lambda row: row[2])]
        for time in range(-1, periods[-1][0] + 2):
            index = bisect_right(periods, time, key=lambda period: period[0])
            events.append((key, time))
            expected.append((key, time, *periods[max(index - 1, 0)]))

    observations_df = constant_table(
        spark, observations, {"key": "int", "time": "int", "value": "int"}
    )
    history_df = materialize(
        as_of.build_value_history(observations_df, "key", "time", "value"), "history"
    )
    events_df = constant_table(spark, events, {"key": "int", "time": "int"})
    joined_df = as_of.with_period(events_df, history_df, "key", "time")
    assert_rows(
        joined_df.select("key", "time", "period.valid_from", "period.value"), *expected
    )
