"""Test keyword categorization and price parsing against known cases and a Python reference."""

from __future__ import annotations

import random
import re

import pytest

from ordersynth.config import CATEGORY_RULES
from ordersynth.operators.categorize import categorize, label_by_rule_table
from ordersynth.operators.prepare import parse_numeric_column, filter_prefix, top_k
from ordersynth.plans.catalog import build_product_catalog
from tests.support import assert_same_rows

BREADCRUMB_CATEGORIES = {
    "Dog > Food > Dry Food": "food",
    "Dog > Treats > Biscuits": "treats",
    "Cat > Games": "toys",
    "Dog > Flea & Tick": "health",
    "Terrarium > Lighting": "accessories",
    "Dog > Blankets": "beds",
    "Cat > Scratchers": "scratchers",
    "Dog > Crates": "cages & enclosures",
    "Dog > GROOMING": "grooming",
    "Cat > Feeders": "bowls & feeding",
    "Reptile > Heaters": "heaters & thermometers",
    "Dog > Harnesses": "collars & harnesses",
    "Gift Cards": "gift",
    "Dog > Potty": "litter",
    "Fish > Filters": "fish",
    "Farm Animal > Fencing": "farm animal",
    "Horse > Tack": "horse",
    "Bird > Perches": "bird",
    "Reptiles > Substrate": "reptiles",
    "Fish > Food": "food",
    "Dog > Dental Treats": "treats",
    "Farm  Animal": "other",
    "Cat > Seafood": "other",
    "Dog > Toy": "other",
    "dog_food": "other",
    "dog-food\n": "food",
    "éfood": "other",
    "food٣": "other",
    "\U0001d400food": "other",
    "\U0001f43efood": "food",
    "": "other",
    None: "other",
}
PRICES = {
    "$12.99": 12.99,
    "$1,299.00": 1299.0,
    "5.": 5.0,
    "$.89": 0.89,
    "-5.00": 5.0,
    "12,99": 1299.0,
    "2 for $5": 25.0,
    "1e2": 12.0,
    "１８.４０": None,
    "$10.99 - $12.99": None,
    "N/A": None,
    ".": None,
    "": None,
    None: None,
}


def twice(spark, texts):
    return spark.createDataFrame(
        [(text, text) for text in texts], "text string, result string"
    )


def test_categorize_uses_first_rule_with_whole_word_match(spark):
    result_df = categorize(
        twice(spark, BREADCRUMB_CATEGORIES), "result", CATEGORY_RULES, "other"
    )
    assert dict(result_df.collect()) == BREADCRUMB_CATEGORIES


def test_categorize_returns_default_without_rules(spark):
    assert (
        categorize(twice(spark, ["food"]), "result", {}, "none").first().result
        == "none"
    )


def test_price_parsing_keeps_only_digits_and_decimal_points(spark):
    assert (
        dict(parse_numeric_column(twice(spark, PRICES), "result").collect()) == PRICES
    )


def test_label_by_rule_table_matches_brute_force_search(spark, either_size):
    rng = random.Random(3)

    def generate_text(length_limit):
        return "".join(
            rng.choices("aAb_é1  .+(\\\U0001d400", k=rng.randrange(length_limit))
        )

    rules = [
        (rng.randrange(9), rng.choice("xyZ"), generate_text(5)) for _ in range(80)
    ] + [(0, "x", None)]
    texts = [generate_text(12) for _ in range(600)] + [None]

    def find_best_match(text):
        matches = [
            rule
            for rule in rules
            if text and rule[2]
            if re.search(rf"(?<!\w){re.escape(rule[2].lower())}(?!\w)", text.lower())
        ]
        return min(matches)[1:] if matches else ("other", None)

    rules_df = spark.createDataFrame(
        rules, "priority int, label string, keyword string"
    )
    result_df = label_by_rule_table(
        twice(spark, texts).drop("result"), "text", rules_df, "other"
    )
    assert_same_rows(
        result_df.collect(), [(text, *find_best_match(text)) for text in texts]
    )


def test_filter_prefix_is_case_sensitive_and_anchored(spark):
    codes_df = twice(spark, ["M5V", "m5v", "H2X M5V", " M5V", "", None])
    assert [row.text for row in filter_prefix(codes_df, "text", "LMKN").collect()] == [
        "M5V"
    ]


def test_top_k_breaks_ties_and_puts_nulls_last(spark):
    df = spark.createDataFrame(
        [(5, None), (None, "a"), (5, "b"), (9, "z")], "n int, name string"
    )
    assert top_k(df, "n", 3, ["name"]).collect() == [(9, "z"), (5, "b"), (5, None)]


def test_build_product_catalog_reports_all_missing_columns(spark):
    with pytest.raises(ValueError, match="price, breadcrumb"):
        build_product_catalog(spark.createDataFrame([], "name string, sku string"))
