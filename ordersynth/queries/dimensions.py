"""Queries that build the product, location and customer dimensions from the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ordersynth.config import CATEGORY_RULES, DEFAULT_CONFIG, UNCATEGORIZED, ShopConfig
from ordersynth.operators.categorize import label_by_rule_table
from ordersynth.operators.ids import with_surrogate_id
from ordersynth.operators.prepare import filter_prefix, top_k
from ordersynth.plans import catalog, customers
from ordersynth.sources.tables import read_table

_CATEGORY_CASES = "\n".join(
    rf"""WHEN regexp_matches(lower(breadcrumb),
             '(^|[^\pL\pN_])({"|".join(keywords)})($|[^\pL\pN_])') THEN '{label}'"""
    for label, keywords in CATEGORY_RULES.items()
)
CATEGORIZED_SCRAPE_SQL = f"""
SELECT *, CASE {_CATEGORY_CASES} ELSE 'other' END AS product_category FROM product_scrape
"""


def product_catalog(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build a four-column catalog from scraped products, deriving categories from breadcrumbs."""
    return catalog.build_product_catalog(
        read_table(spark, tables, "product_scrape"), config
    )


PRODUCT_CATALOG_SQL = f"""
SELECT name AS product_name, price, sku AS product_id, product_category
FROM ({CATEGORIZED_SCRAPE_SQL})
"""
DISTINCT_PRODUCTS_SQL = f"""
SELECT * FROM ({PRODUCT_CATALOG_SQL}) WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY product_id
    ORDER BY product_name NULLS LAST, price NULLS LAST, product_category) = 1
"""


def picks_with_listings(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Left join product picks to all catalog rows with the same product ID."""
    picks = read_table(spark, tables, "product_picks")
    return catalog.join_catalog_listings(picks, product_catalog(spark, tables, config))


PICKS_WITH_LISTINGS_SQL = f"""
SELECT pick_id, customer_id, product_id, product_name, product_category, price
FROM product_picks LEFT JOIN ({PRODUCT_CATALOG_SQL}) USING (product_id)
"""


def candidate_pools(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the distinct products in each candidate pool, with their index and the pool size."""
    return catalog.build_candidate_pools(product_catalog(spark, tables, config), config)


CANDIDATE_POOLS_SQL = f"""
WITH members AS (
    SELECT DISTINCT product_id, unnest([
        'all',
        CASE WHEN product_category IN ('food', 'treats', 'health') THEN 'favorites' END,
        CASE WHEN product_category IN ('gift', 'toys', 'accessories') THEN 'canada' END,
        CASE WHEN product_category IN ('grooming', 'fish', 'treats') THEN 'mexico' END]) AS pool
    FROM ({PRODUCT_CATALOG_SQL}))
SELECT pool, product_id,
       row_number() OVER (PARTITION BY pool ORDER BY product_id) - 1 AS idx,
       count(*) OVER (PARTITION BY pool) AS pool_size
FROM members WHERE pool IS NOT NULL AND product_id IS NOT NULL
"""


def labelled_product_names(spark: SparkSession, tables: str) -> DataFrame:
    """Label each scraped product name using the merchant's highest-priority matching keyword rule."""
    product_names = read_table(spark, tables, "product_scrape").select("sku", "name")
    rules = read_table(spark, tables, "keyword_rules")
    return label_by_rule_table(product_names, "name", rules, UNCATEGORIZED)


LABELLED_PRODUCT_NAMES_SQL = r"""
WITH candidates AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT name FROM product_scrape)
    JOIN keyword_rules ON keyword <> '' AND contains(lower(name), lower(keyword))),
best AS (
    SELECT * FROM candidates
    WHERE regexp_matches(
        lower(name), '(^|[^\pL\pN_])' || regexp_escape(lower(keyword)) || '($|[^\pL\pN_])')
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY priority, label, keyword) = 1)
SELECT sku, name, coalesce(label, 'other') AS label, keyword
FROM product_scrape LEFT JOIN best USING (name)
"""


def _conformed_cities_sql(
    table: str, country_expr: str, predicate: str = "true"
) -> str:
    return f"""
    SELECT city_ascii AS city, try_cast(trunc(population) AS INTEGER) AS population,
           {country_expr} AS country
    FROM {table} WHERE {predicate}
    """


def _largest_cities_sql(cities_sql: str, limit: int) -> str:
    order_by = "population DESC NULLS LAST, city NULLS LAST, country NULLS LAST"
    return f"SELECT * FROM ({cities_sql}) ORDER BY {order_by} LIMIT {limit}"


def conformed_world_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Conform the world cities table to the common city schema."""
    return customers.conform_cities(read_table(spark, tables, "world_cities"))


CONFORMED_WORLD_CITIES_SQL = _conformed_cities_sql("world_cities", "country")


def stacked_cities(spark: SparkSession, tables: str) -> DataFrame:
    """Union the three city tables, keeping duplicates."""
    return customers.union_cities(*_read_city_tables(spark, tables))


_US_CITIES_SQL = _conformed_cities_sql("us_cities", "'USA'")
STACKED_CITIES_SQL = " UNION ALL ".join(
    [
        _US_CITIES_SQL,
        _conformed_cities_sql("canada_cities", "'Canada'"),
        CONFORMED_WORLD_CITIES_SQL,
    ]
)


def served_world_cities(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Filter world cities to the countries the shop serves."""
    cities = conformed_world_cities(spark, tables)
    return cities.filter(col("country").isin(*config.world_countries))


SERVED_WORLD_CITIES_SQL = _conformed_cities_sql(
    "world_cities", "country", "country IN ('Australia', 'United Kingdom', 'Mexico')"
)


def world_cities_by_initial(
    spark: SparkSession, tables: str, initials: str = "LMKN"
) -> DataFrame:
    """Return the world cities whose names start with any letter in ``initials``."""
    return filter_prefix(
        read_table(spark, tables, "world_cities"), "city_ascii", initials
    )


WORLD_CITIES_BY_INITIAL_SQL = """
SELECT * FROM world_cities WHERE substr(city_ascii, 1, 1) IN ('L', 'M', 'K', 'N')
"""


def largest_world_cities(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the most populous world cities across all countries."""
    cities = conformed_world_cities(spark, tables)
    return top_k(cities, "population", config.world_city_limit, ["city", "country"])


LARGEST_WORLD_CITIES_SQL = _largest_cities_sql(CONFORMED_WORLD_CITIES_SQL, 200)


def location_dimension(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Build the location dimension from each market's largest served cities, by descending population."""
    return customers.build_location_dimension(*_read_city_tables(spark, tables), config)


_SERVED_CANADA_SQL = _conformed_cities_sql(
    "canada_cities", "'Canada'", "substr(postal, 1, 1) IN ('L', 'M', 'K', 'N')"
)
LOCATION_DIMENSION_SQL = f"""
({_largest_cities_sql(_US_CITIES_SQL, 1400)})
UNION ALL ({_largest_cities_sql(_SERVED_CANADA_SQL, 100)})
UNION ALL ({_largest_cities_sql(SERVED_WORLD_CITIES_SQL, 200)})
"""


def customer_dimension(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Sample 80% of the names as customers, assigning each a random served city and an ID."""
    customer_names = read_table(spark, tables, "customer_names")
    return customers.build_customer_dimension(
        customer_names, location_dimension(spark, tables, config), config
    )


def names_with_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Assign a unique, deterministic surrogate key to every customer name, including duplicates."""
    return with_surrogate_id(read_table(spark, tables, "customer_names"), "customer_id")


def _read_city_tables(spark: SparkSession, tables: str) -> list[DataFrame]:
    return [
        read_table(spark, tables, f"{market}_cities")
        for market in ("us", "canada", "world")
    ]
