"""Build the product catalog and taste pools from the raw scrape, and sample products for orders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from ordersynth.config import FULL_POOL, DEFAULT_CONFIG, UNCATEGORIZED, ShopConfig
from ordersynth.functions.draws import RandomDraws
from ordersynth.operators.assign import CandidatePools, PoolRule
from ordersynth.operators.categorize import categorize, category_of
from ordersynth.operators.joins import Dimension
from ordersynth.operators.prepare import conform, require_columns
from ordersynth.operators.versions import deduplicate_by_min
from ordersynth.sources.inputs import REQUIRED_COLUMNS

PRODUCT_COLUMNS = ("product_id", "product_name", "product_category", "price")


def category_from_breadcrumb(config: ShopConfig = DEFAULT_CONFIG) -> Column:
    """Derive the product category from a scraped row's ``breadcrumb``."""
    return category_of("breadcrumb", config.category_rules, UNCATEGORIZED)


def build_product_catalog(
    scrape: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return one catalog row per scraped row, with its breadcrumb category and raw price."""
    require_columns(scrape, REQUIRED_COLUMNS["product_scrape"], "the product scrape")
    columns = {
        "product_name": "name",
        "price": "price",
        "product_id": "sku",
        "product_category": "breadcrumb",
    }
    conformed = conform(scrape, columns)
    return categorize(
        conformed, "product_category", config.category_rules, UNCATEGORIZED
    )


def deduplicate_products(catalog: DataFrame) -> DataFrame:
    """Return one row per product id, so duplicate SKUs in the scrape cannot fan out orders."""
    listings = catalog.filter(isnotnull("product_id"))
    tiebreak = ["product_name", "price", "product_category"]
    products = deduplicate_by_min(listings, "product_id", tiebreak)
    return products.select(*PRODUCT_COLUMNS)


def join_catalog_listings(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left-join ``df`` to all catalog rows with the same ``product_id``."""
    listings = catalog.filter(isnotnull("product_id")).select(*PRODUCT_COLUMNS)
    return Dimension(listings, ["product_id"]).match_all(df)


def build_candidate_pools(
    catalog: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the product ids in each taste pool, using every category an id is listed under."""
    listings = catalog.filter(isnotnull("product_id"))
    return CandidatePools(listings, ["product_id"], pool_conditions(config)).listing()


def pool_conditions(config: ShopConfig = DEFAULT_CONFIG) -> dict[str, Column]:
    """Return each pool's membership predicate for catalog rows."""
    category = col("product_category")
    conditions = {
        pool: category.isin(*categories)
        for pool, categories in config.taste_pools.items()
    }
    return {FULL_POOL: lit(True), **conditions}


class ProductSampler:
    """Samples products for customers from a deduplicated catalog, indexed once by taste pool."""

    def __init__(self, catalog: DataFrame, config: ShopConfig = DEFAULT_CONFIG) -> None:
        self._pools = CandidatePools(
            deduplicate_products(catalog),
            PRODUCT_COLUMNS,
            pool_conditions(config),
            one_row_each=True,
        )
        self._rules = [
            PoolRule(
                rule.pool,
                rule.probability,
                None if rule.country is None else col("country") == rule.country,
            )
            for rule in config.affinity_rules
        ]

    @property
    def keeps_row_order(self) -> bool:
        """Whether :meth:`assign` works without a shuffle."""
        return self._pools.is_small

    def assign(self, buyers: DataFrame, draws: RandomDraws) -> DataFrame:
        """Assign one product to each row, weighted by the affinity rules for its ``country``."""
        return self._pools.draw(buyers, [*self._rules, PoolRule(FULL_POOL)], draws)
