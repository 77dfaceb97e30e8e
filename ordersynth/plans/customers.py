"""Build the location and customer dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, lit

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.functions.draws import RandomDraws
from ordersynth.operators.assign import UniformSampler
from ordersynth.operators.prepare import conform, filter_prefix, top_k
from ordersynth.operators.sampling import sample_n
from ordersynth.session import run_concurrently
from ordersynth.sources.scratch import materialize


def conform_cities(cities: DataFrame, country: str | None = None) -> DataFrame:
    """Conform a city list to the common schema. Pass ``country`` if it has no such column.

    The population is truncated to an integer, and is null if it overflows 32 bits.
    """
    columns = {
        "city": "city_ascii",
        "population": col("population").try_cast("int"),
        "country": "country" if country is None else lit(country),
    }
    return conform(cities, columns)


def union_cities(us: DataFrame, canada: DataFrame, world: DataFrame) -> DataFrame:
    """Conform the three city lists to the common schema and union all their rows."""
    domestic = conform_cities(us, "USA").unionByName(conform_cities(canada, "Canada"))
    return domestic.unionByName(conform_cities(world))


def build_location_dimension(
    us: DataFrame,
    canada: DataFrame,
    world: DataFrame,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Return the most populous cities in each of the three markets, largest first."""

    def get_largest_cities(cities: DataFrame, limit: int) -> DataFrame:
        return top_k(cities, "population", limit, ["city", "country"])

    canada = filter_prefix(canada, "postal", config.canada_postal_prefixes)
    world = world.filter(col("country").isin(*config.world_countries))
    return (
        get_largest_cities(conform_cities(us, "USA"), config.us_city_limit)
        .unionByName(
            get_largest_cities(
                conform_cities(canada, "Canada"), config.canada_city_limit
            )
        )
        .unionByName(get_largest_cities(conform_cities(world), config.world_city_limit))
        .orderBy(desc_nulls_last("population"), asc_nulls_last("city"), "country")
    )


def build_customer_dimension(
    names: DataFrame, locations: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sample customer names and assign each an id and a uniformly sampled city.

    The id is the sampling order, so ids are contiguous from 0 and need no extra shuffle.
    """

    def sample_names() -> DataFrame:
        names_df = names.select("customer_name")
        if not all(file.endswith(".parquet") for file in names_df.inputFiles()):
            # Materialize the names: they are read several times and text files are costly to parse.
            names_df = materialize(names_df, "names")
        total = names_df.count()
        sample_size = config.customer_count(total)
        return sample_n(
            names_df, sample_size, config.seed, position="customer_id", total=total
        )

    customers, location_sampler = run_concurrently(
        names.sparkSession,
        sample_names,
        lambda: UniformSampler(locations.select("city", "country")),
    )
    with_location = location_sampler.draw(
        customers, RandomDraws(config.seed, ["customer_id"]), "customer.place"
    )
    return with_location.select("customer_name", "city", "country", "customer_id")
