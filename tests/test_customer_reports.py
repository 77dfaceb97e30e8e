"""Test cohorts against hand-computed values and related products against a brute-force reference."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, floor

from ordersynth.functions.constants import constant_table
from ordersynth.queries import reports
from ordersynth.reports.baskets import rank_also_bought_products
from tests.literal_rows import HOUR, assert_rows, order
from tests.support import physical_plan, write_tables


def test_cohorts_fill_missing_months_and_count_only_valid_revenue(spark, tmp_path):
    december = datetime(2023, 12, 31, 23, 59)
    february = datetime(2024, 2, 1)
    order_log = [
        order(1, customer_id=1, datetime=december, price=3.0, qty=2),
        order(2, customer_id=1, datetime=february, price=4.0),
        order(3, customer_id=1, datetime=february, price=4.0, qty=6),
        order(4, customer_id=2, datetime=december, price=math.nan),
        order(5, customer_id=3, datetime=december, price=1.0),
        order(
            5,
            HOUR,
            customer_id=3,
            datetime=december,
            price=1.0,
            payment_txn_success="N",
        ),
        order(6, customer_id=3, datetime=february, price=-1.0),
        order(7, customer_id=4, datetime=datetime(2024, 6, 1), payment_txn_success="y"),
    ]
    assert_rows(
        reports.customer_cohort_retention(
            spark, write_tables(tmp_path, {"order_log": order_log})
        ),
        (date(2023, 12, 1), 0, 2, 2, 1.0, 6.0, 3.0),
        (date(2023, 12, 1), 1, 2, 0, 0.0, 0.0, 3.0),
        (date(2023, 12, 1), 2, 2, 1, 0.5, 4.0, 5.0),
        (date(2024, 2, 1), 0, 1, 1, 1.0, 0.0, 0.0),
    )


def compute_expected_related_products(purchases, min_shared_buyers):
    buyers_by_product = defaultdict(set)
    for customer, product in purchases:
        buyers_by_product[product].add(customer)
    buyers_by_product.pop(None)
    for product, buyers in buyers_by_product.items():
        related = sorted(
            (
                -len(buyers & other_buyers) / len(buyers | other_buyers),
                other_product,
                len(buyers & other_buyers),
            )
            for other_product, other_buyers in buyers_by_product.items()
            if other_product != product
            and len(buyers & other_buyers) >= min_shared_buyers
        )
        for rank, (neg_jaccard, other_product, shared_count) in enumerate(
            related[:10], start=1
        ):
            yield product, rank, other_product, shared_count, -neg_jaccard


@pytest.mark.parametrize("least_shared", [1, 3, 6])
def test_related_products_match_reference_for_mixed_basket_sizes(
    spark, either_size, least_shared
):
    rng = random.Random(least_shared)
    products = [None, "", "é", "Z", *map(str, range(60))]
    baskets = [rng.choices(products, k=rng.randrange(40, 120)) for _ in range(6)]
    baskets += [rng.choices(products[:30], k=rng.randrange(1, 9)) for _ in range(150)]
    purchases = [
        (customer, item) for customer, basket in enumerate(baskets) for item in basket
    ]
    orders_df = constant_table(
        spark, purchases, {"customer_id": "bigint", "product_id": "string"}
    )
    expected = list(compute_expected_related_products(purchases, least_shared))
    assert len(expected) > 100
    assert_rows(
        rank_also_bought_products(orders_df, least_shared=least_shared), *expected
    )


def test_large_baskets_are_counted_without_pair_explosion(spark):
    """Generating all product pairs for either large basket would produce five billion rows."""
    product_id = floor(col("id") / 2).cast("string").alias("product_id")
    large_baskets_df = spark.range(200_000).select(
        (col("id") % 2).alias("customer_id"), product_id
    )
    small_baskets_df = constant_table(
        spark, [(2, "7"), (2, "8"), (3, "8")], dict(large_baskets_df.dtypes)
    )
    related_df = rank_also_bought_products(large_baskets_df.union(small_baskets_df))
    assert_rows(related_df, ("7", 1, "8", 3, 0.75), ("8", 1, "7", 3, 0.75))
    assert "WindowGroupLimit" in physical_plan(related_df)
