"""Compare every generated value against a row-by-row Python reference implementation."""

from __future__ import annotations

import hashlib
import struct
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
import xxhash
from pyspark import TaskContext

from ordersynth.config import DEFAULT_CONFIG
from ordersynth.functions.draws import Poisson, _build_alias_table
from ordersynth.plans.dataset import build_order_dataset
from ordersynth.queries import attributes, dimensions
from ordersynth.schemas import ORDER_COLUMNS
from ordersynth.sources.inputs import RawInputs
from ordersynth.sources.tables import read_input_tables
from tests.support import connect_duckdb, table_rows

CONFIG = replace(DEFAULT_CONFIG, seed=5, orders_per_customer=8)
START = datetime(2022, 1, 1)
END = datetime(2024, 12, 31)
CATEGORY_PREFERENCES = [
    ("Canada", 0.6, {"gift", "toys", "accessories"}),
    ("Mexico", 0.6, {"grooming", "fish", "treats"}),
    (None, 0.25, {"food", "treats", "health"}),
]


def pack_int32(value):
    return struct.pack("<i", value)


def spark_xxhash64(*values):
    """Compute Spark's xxhash64 for longs, strings and packed 32-bit integers."""
    digest = 42
    for value in (value for value in values if value is not None):
        data = struct.pack("<q", value) if isinstance(value, int) else value
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - 2**64 * (digest >= 2**63)


def fingerprint(*values):
    return spark_xxhash64(*values, *(pack_int32(value is None) for value in values))


class RowDraws:
    """Deterministic random draws for a single row key."""

    def __init__(self, *key):
        self.key = key

    def below(self, stream, bound):
        stream_digest = hashlib.sha256(
            repr((CONFIG.seed, "", stream)).encode()
        ).digest()
        return (
            spark_xxhash64(int.from_bytes(stream_digest[:8], signed=True), *self.key)
            % bound
        )

    def uniform(self, stream):
        return (self.below(stream, 2**64) >> 11) / 2**53

    def choice(self, stream, weights):
        values, probabilities, aliases = _build_alias_table(weights)
        slot = self.below(stream, len(values))
        return (
            values if self.uniform(f"{stream}.alias") < probabilities[slot] else aliases
        )[slot]


def generate_expected_customers(tables_dir):
    name_counts = Counter(
        row["customer_name"] for row in table_rows(tables_dir, "customer_names")
    )
    ranked_names = sorted(
        (RowDraws(fingerprint(name), copy_index + 1).uniform("sample.ticket"), name)
        for name, count in name_counts.items()
        for copy_index in range(count)
    )
    location_rows = (
        connect_duckdb(tables_dir).sql(dimensions.LOCATION_DIMENSION_SQL).fetchall()
    )
    locations = sorted(
        (row[::2] for row in location_rows), key=lambda location: fingerprint(*location)
    )
    for customer_id, (_, name) in enumerate(
        ranked_names[: name_counts.total() * 4 // 5]
    ):
        city, country = locations[
            RowDraws(customer_id).below("customer.place", len(locations))
        ]
        yield {
            "customer_id": customer_id,
            "customer_name": name,
            "city": city,
            "country": country,
        }


def generate_expected_orders(customer, copy_no, products):
    draws = RowDraws(customer["customer_id"], pack_int32(copy_no))
    pool = products
    for rule_index, (country, probability, categories) in enumerate(
        CATEGORY_PREFERENCES
    ):
        triggered = draws.uniform(f"affinity.rule{rule_index}") < probability
        if triggered and country in (None, customer["country"]):
            pool = [item for item in products if item["product_category"] in categories]
            break
    failed = draws.uniform("payment_txn_success") < 0.2
    reason = draws.choice("failure_reason", Counter(CONFIG.failure_reasons))
    purchase = customer | pool[draws.below("affinity.item", len(pool))]
    purchase["qty"] = 1 + draws.below("qty", 5)
    purchase["payment_txn_success"] = "N" if failed else "Y"
    purchase["failure_reason"] = reason if failed else ""

    for occurrence in range(1 if copy_no else 5):
        day = START + timedelta(days=draws.below("order.day", 1095) + 14 * occurrence)
        occurrence_draws = RowDraws(*draws.key, pack_int32(occurrence))
        hour_weights = (
            CONFIG.weekday_hours if day.weekday() < 5 else CONFIG.weekend_hours
        )
        hour = occurrence_draws.choice("clock.hour", dict(enumerate(hour_weights)))
        timestamp = day + timedelta(
            hours=hour,
            microseconds=occurrence_draws.below("clock.microsecond", 36 * 10**8),
        )
        payment_type = occurrence_draws.choice("payment_type", CONFIG.payment_mix)
        if timestamp <= END:
            yield purchase | {"datetime": timestamp, "payment_type": payment_type}


def finalize_expected_order(order, order_id):
    draws = RowDraws(order_id)
    order |= {"order_id": order_id, "payment_txn_id": 10**15 + order_id}
    order["ecommerce_website_name"] = "shop.example.com"
    defects = [
        {"country": order["country"].lower()},
        {"qty": draws.below("defect.qty", 100)},
        {"product_category": ""},
        {"payment_type": ""},
    ]
    for rule_index, defect in enumerate(defects):
        if (
            draws.uniform("defect.row") < 0.05
            and draws.uniform(f"defect.rule{rule_index}") < 0.33
        ):
            order |= defect
    if order["price"] is not None and order["datetime"].month >= 10:
        order["price"] *= 0.75
    return tuple(order[name] for name in ORDER_COLUMNS)


@pytest.fixture(scope="module")
def by_hand(awkward):
    products_sql = f"""SELECT * REPLACE ({attributes.PRICE_NUMBER_SQL} AS price)
                 FROM ({dimensions.DISTINCT_PRODUCTS_SQL}) ORDER BY product_id"""
    products = connect_duckdb(awkward).sql(products_sql).to_arrow_table().to_pylist()
    orders = []
    for customer in generate_expected_customers(awkward):
        draws = RowDraws(customer["customer_id"])
        first_copy_no = 0 if draws.uniform("sample.keep") < 0.2 else 1
        last_copy_no = draws.choice(
            "sample.copies", Poisson(CONFIG.orders_per_customer).weights
        )
        for copy_no in range(first_copy_no, last_copy_no + 1):
            orders += generate_expected_orders(customer, copy_no, products)
    orders.sort(key=lambda order: order["datetime"])
    return [
        finalize_expected_order(order, order_id)
        for order_id, order in enumerate(orders)
    ]


def test_dataset_matches_reference(spark, awkward, by_hand, either_size):
    assert (
        build_order_dataset(read_input_tables(spark, awkward), CONFIG).collect()
        == by_hand
    )


def test_dataset_is_deterministic_across_task_retries(spark, awkward, by_hand):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("a task failure made up for the test")

    def inject_task_failure(df):
        return df.mapInArrow(fail_first_attempt, df.schema)

    inputs = RawInputs(
        *map(inject_task_failure, vars(read_input_tables(spark, awkward)).values())
    )
    assert inject_task_failure(build_order_dataset(inputs, CONFIG)).collect() == by_hand


def test_dataset_is_deterministic_after_shuffle_and_cache_loss(
    spark, awkward, by_hand, as_if_large
):
    orders_df = build_order_dataset(read_input_tables(spark, awkward), CONFIG)
    orders_df.collect()
    jsc = spark.sparkContext._jsc
    jsc.env().mapOutputTracker().removeOutputsOnExecutor(jsc.env().executorId())
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist()
    assert orders_df.collect() == by_hand
