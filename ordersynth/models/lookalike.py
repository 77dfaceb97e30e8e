"""Sampling new orders from a dataset's empirical distributions instead of configured weights."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    inline,
    isnotnull,
    lit,
    lower,
    struct,
    unix_date,
    when,
)

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.calendar import day_of, day_type
from ordersynth.functions.draws import RandomDraws
from ordersynth.functions.values import all_of
from ordersynth.operators.assign import WeightedSampler
from ordersynth.operators.joins import lookup
from ordersynth.operators.temporal import sample_weighted_hour, sample_timestamp_in_hour
from ordersynth.session import run_concurrently
from ordersynth.sources.parquet import store_or_verify

DISTRIBUTION_COLUMNS = (
    "country",
    "product_category",
    "product_id",
    "datetime",
    "qty",
    "payment_type",
    "payment_txn_success",
)
_DISTRIBUTION_SCHEMA = "habit string, given string, value string, count bigint"


def fit_distributions(
    orders: DataFrame, path: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute conditional value counts for each distribution in one pass over the valid orders.

    ``habit`` names the distribution, and ``given`` is the condition, or null for marginal counts.
    The counts are written to a new table at ``path`` for :func:`read_distributions` to load later.
    """

    def observation(
        distribution: str, value: Column, given: Column | None = None
    ) -> Column:
        fields = {"habit": lit(distribution), "given": lit(given), "value": value}
        return struct(
            *(field.cast("string").alias(name) for name, field in fields.items())
        )

    category = col("product_category")
    observations = array(
        observation("category", category),
        when(isnotnull("country"), observation("category", category, lower("country"))),
        observation("product", col("product_id"), category),
        observation("day", unix_date(day_of("datetime"))),
        observation("hour", F.hour("datetime"), day_type("datetime")),
        observation("qty", col("qty")),
        observation("outcome", col("payment_txn_success"), col("payment_type")),
    )
    has_required_fields = all_of(
        col(name) != "" for name in ("product_id", "product_category", "payment_type")
    )
    valid_orders = orders.filter(
        has_required_fields & col("qty").between(*config.qty_range)
    )
    exploded = valid_orders.select(inline(observations)).filter(isnotnull("habit"))
    return store_or_verify(exploded.groupBy("habit", "given", "value").count(), path)


def read_distributions(spark: SparkSession, path: str) -> DataFrame:
    """Read the counts written by :func:`fit_distributions`."""
    return spark.read.schema(_DISTRIBUTION_SCHEMA).parquet(path)


def draw_lookalike_orders(
    customers: DataFrame, distributions: DataFrame, seed: int = 1
) -> DataFrame:
    """Sample one order per customer, weighting each value by its conditional count.

    Customers from countries without orders fall back to the overall category distribution. Payment
    method and outcome are sampled jointly. If ``distributions`` is empty, sampled values are null.
    """

    def get_counts(distribution: str, given_col: str, value_col: str) -> DataFrame:
        return (
            distributions.filter(col("habit") == distribution)
            .drop("habit")
            .toDF(given_col, value_col, "count")
        )

    category_counts = get_counts("category", "_market", "product_category")
    product_counts = get_counts("product", "product_category", "product_id")
    payment_counts = get_counts("outcome", "payment_type", "payment_txn_success")
    draws = RandomDraws(seed, ["customer_id"], "lookalike")
    category_sampler, product_sampler, payment_sampler, time_and_qty = run_concurrently(
        customers.sparkSession,
        lambda: WeightedSampler(
            category_counts, ["product_category"], "count", ["_market"]
        ),
        lambda: WeightedSampler(
            product_counts, ["product_id"], "count", ["product_category"]
        ),
        lambda: WeightedSampler(
            payment_counts, ["payment_type", "payment_txn_success"], "count"
        ),
        lambda: _draw_time_and_qty(distributions, draws),
    )
    markets = category_counts.select(
        "_market", col("_market").alias("_country")
    ).distinct()
    keyed_customers = customers.select(
        "customer_id", "country", lower("country").alias("_country")
    )
    orders = category_sampler.draw(
        lookup(keyed_customers, markets, ["_country"]), draws, "category"
    )
    orders = payment_sampler.draw(
        product_sampler.draw(orders, draws, "product"), draws, "payment"
    )
    return orders.withColumns(time_and_qty).select("customer_id", *DISTRIBUTION_COLUMNS)


def _draw_time_and_qty(
    distributions: DataFrame, draws: RandomDraws
) -> dict[str, Column]:
    """Sample timestamp and quantity without a join, as their counts are small enough to collect."""
    weights: dict[str, dict[int, int]] = defaultdict(dict)
    rows = distributions.filter(col("habit").isin("day", "hour", "qty")).collect()
    for distribution, given, value, count in sorted(rows, key=lambda row: row.value):
        weights[given or distribution][int(value)] = count
    if not weights:
        return {
            "datetime": lit(None).cast("timestamp_ntz"),
            "qty": lit(None).cast("long"),
        }

    def get_hour_weights(day_kind: str) -> list[int]:
        # A day type without orders is never sampled, so its weights are arbitrary.
        return [
            weights[day_kind].get(hour, 0) if weights[day_kind] else 1
            for hour in range(24)
        ]

    day = date_from_unix_date(draws.choice("day", weights["day"]).cast("int"))
    hour = sample_weighted_hour(
        day, get_hour_weights("weekday"), get_hour_weights("weekend"), draws
    )
    timestamp = sample_timestamp_in_hour(day, hour, draws)
    return {"datetime": timestamp, "qty": draws.choice("qty", weights["qty"])}
