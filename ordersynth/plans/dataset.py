"""End-to-end pipeline: generate synthetic orders from the five raw inputs and export them as CSV."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, lower

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.draws import RandomDraws
from ordersynth.operators.ids import NumberedRows
from ordersynth.operators.sampling import sample_fraction
from ordersynth.operators.synthesis import Defect, inject_defects
from ordersynth.operators.temporal import seasonal_adjust
from ordersynth.plans.catalog import ProductSampler, build_product_catalog
from ordersynth.plans.customers import (
    build_customer_dimension,
    build_location_dimension,
)
from ordersynth.plans.orders import OrderGenerator, mean_one_time_orders
from ordersynth.session import run_concurrently
from ordersynth.sources.csv import write_sorted_csv
from ordersynth.sources.files import check_no_input_overwrite
from ordersynth.sources.inputs import InputPaths, RawInputs, read_inputs


def repeat_buyers(
    customers: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sample the customers who also place a recurring order."""
    draws = RandomDraws(config.seed, ["customer_id"])
    return sample_fraction(customers, config.repeat_buyer_share, draws)


def build_order_facts(
    inputs: RawInputs, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build clean recurring and one-time orders, numbered chronologically, with numeric prices."""
    return _build_numbered_facts(inputs, config).rows


def build_order_dataset(
    inputs: RawInputs, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the final dataset: order facts with injected defects and the seasonal discount."""
    return _apply_defects_and_discounts(build_order_facts(inputs, config), config)


def inject_order_defects(
    orders: DataFrame, key: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Corrupt the country, quantity, category or payment method in a fraction of the orders."""
    draws = RandomDraws(config.seed, [key])
    defect_values = {
        "country": lower("country"),
        "qty": draws.integer("defect.qty", *config.defect_qty_range),
        "product_category": lit(""),
        "payment_type": lit(""),
    }
    defects = [
        Defect(name, value, config.defect_probability)
        for name, value in defect_values.items()
    ]
    return inject_defects(orders, config.defect_row_share, defects, draws)


def generate_and_export_dataset(
    spark: SparkSession,
    paths: InputPaths,
    output: str,
    config: ShopConfig = DEFAULT_CONFIG,
    *,
    single_file: bool = False,
    **read_options: Any,
) -> int:
    """Generate the dataset, write it as CSV sorted by ``order_id``, and return its row count.

    The export has a header and overwrites anything a previous or interrupted run left in
    ``output``. ``read_options`` describes the input files; see :mod:`ordersynth.sources.inputs`.
    """
    check_no_input_overwrite(spark, output, paths)
    facts = _build_numbered_facts(read_inputs(spark, paths, **read_options), config)
    write_sorted_csv(
        _apply_defects_and_discounts(facts.rows, config),
        output,
        ["order_id"],
        single_file=single_file,
    )
    return facts.count


def _build_numbered_facts(inputs: RawInputs, config: ShopConfig) -> NumberedRows:
    cities = inputs.us_cities, inputs.canada_cities, inputs.world_cities
    locations = build_location_dimension(*cities, config)
    customers, product_sampler = run_concurrently(
        locations.sparkSession,
        lambda: build_customer_dimension(inputs.customer_names, locations, config),
        lambda: ProductSampler(
            build_product_catalog(inputs.product_scrape, config), config
        ),
    )
    generator = OrderGenerator(config)
    recurring_orders = generator.series(repeat_buyers(customers, config))
    one_time_orders = generator.one_offs(
        customers, mean_one_time_orders(customers, config)
    )
    return generator.complete_in_order(
        recurring_orders.unionByName(one_time_orders), product_sampler
    )


def _apply_defects_and_discounts(facts: DataFrame, config: ShopConfig) -> DataFrame:
    with_defects = inject_order_defects(facts, "order_id", config)
    return seasonal_adjust(with_defects, "price", "datetime", config.seasonal_factors)
