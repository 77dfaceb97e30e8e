"""Traffic, preference, revenue and price reports. Most use the latest record for each order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordersynth.config import DEFAULT_CONFIG, ShopConfig
from ordersynth.queries.attributes import PRICE_NUMBER_SQL, SEASON_FACTOR_SQL
from ordersynth.queries.deliveries import CURRENT_ORDERS_SQL
from ordersynth.queries.dimensions import (
    DISTINCT_PRODUCTS_SQL,
    LOCATION_DIMENSION_SQL,
    location_dimension,
    product_catalog,
)
from ordersynth.reports import (
    baskets,
    cohorts,
    patterns,
    prices,
    revenue,
    sketches,
    tastes,
    traffic,
)
from ordersynth.sources.tables import read_current_orders, read_table


def hourly_traffic_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Return each country's hourly order distribution for weekdays and weekends."""
    return traffic.compute_hourly_traffic(
        read_current_orders(spark, tables, "country", "datetime")
    )


HOURLY_TRAFFIC_PROFILE_SQL = f"""
WITH counted AS (
    SELECT lower(country) AS country, if(isodow(datetime) <= 5, 'weekday', 'weekend') AS day_type,
           hour(datetime) AS h, count(*) AS n
    FROM ({CURRENT_ORDERS_SQL}) GROUP BY ALL),
filled AS (
    SELECT country, day_type, h::INTEGER AS hour_of_day, sum(n)::BIGINT AS order_count
    FROM (FROM counted UNION ALL SELECT country, day_type, unnest(range(24)), 0 FROM counted)
    GROUP BY ALL)
SELECT *, order_count / sum(order_count) OVER kind AS share,
       order_count = max(order_count) OVER kind AS is_peak
FROM filled WINDOW kind AS (PARTITION BY country, day_type)
"""


def city_orders_per_capita(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the order count, buyer count and per-capita order rate for each served city."""
    orders = read_current_orders(spark, tables, "city", "country", "customer_id")
    return traffic.compute_orders_per_capita(
        orders, location_dimension(spark, tables, config)
    )


CITY_ORDERS_PER_CAPITA_SQL = f"""
WITH places AS (
    SELECT city, country, sum(population)::BIGINT AS population
    FROM ({LOCATION_DIMENSION_SQL}) WHERE city IS NOT NULL GROUP BY city, country)
SELECT p.city, p.country, p.population, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS buyers,
       if(p.population > 0, count(order_id) * 100000 / p.population, NULL) AS orders_per_100k
FROM places p LEFT JOIN ({CURRENT_ORDERS_SQL}) o
  ON o.city = p.city AND lower(o.country) = lower(p.country)
GROUP BY p.city, p.country, p.population
"""


def repeat_purchase_series(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Find series of three or more purchase dates 14 days apart, per customer and product."""
    orders = read_current_orders(spark, tables, "customer_id", "product_id", "datetime")
    return traffic.find_repeat_purchase_series(orders, config.repeat_every_days)


REPEAT_PURCHASE_SERIES_SQL = f"""
WITH RECURSIVE bought AS (
    SELECT customer_id, product_id, datetime::DATE AS day, count(*) AS n
    FROM ({CURRENT_ORDERS_SQL}) WHERE product_id IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT b.*, b.day AS first_date FROM bought b ANTI JOIN bought e
      ON e.customer_id = b.customer_id AND e.product_id = b.product_id AND e.day = b.day - 14
    UNION ALL
    SELECT b.*, first_date FROM runs r JOIN bought b
      ON r.customer_id = b.customer_id AND r.product_id = b.product_id AND b.day = r.day + 14)
SELECT customer_id, product_id, first_date, max(day) AS last_date, count(*) AS date_count,
       sum(n)::BIGINT AS order_count
FROM runs GROUP BY ALL HAVING date_count >= 3
"""


def regional_category_lift(spark: SparkSession, tables: str) -> DataFrame:
    """Return each category's lift per country: its local order share over its global share."""
    orders = read_current_orders(
        spark, tables, "country", "product_category", "customer_id"
    )
    return tastes.compute_regional_lift(orders)


REGIONAL_CATEGORY_LIFT_SQL = f"""
WITH cells AS (
    SELECT lower(country) AS country, product_category, count(*) AS order_count,
           count(DISTINCT customer_id) AS buyers
    FROM ({CURRENT_ORDERS_SQL}) WHERE country <> '' AND product_category <> '' GROUP BY ALL)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY country) AS share,
       share * sum(order_count) OVER ()
           / sum(order_count) OVER (PARTITION BY product_category) AS lift
FROM cells
"""


def top_products_by_country(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return the ten best-selling products for each country and year."""
    columns = (
        "country",
        "datetime",
        "product_id",
        "customer_id",
        "qty",
        "payment_txn_success",
    )
    orders = read_current_orders(spark, tables, *columns)
    return tastes.rank_best_sellers_by_country(orders, config=config)


TOP_PRODUCTS_BY_COUNTRY_SQL = f"""
WITH sales AS (
    SELECT lower(country) AS country, year(datetime)::INTEGER AS order_year, product_id,
           sum(qty)::BIGINT AS units, count(DISTINCT customer_id) AS buyers
    FROM ({CURRENT_ORDERS_SQL})
    WHERE payment_txn_success = 'Y' AND product_id IS NOT NULL AND qty BETWEEN 1 AND 5 GROUP BY ALL)
SELECT country, order_year, (row_number() OVER market)::INTEGER AS sales_rank, product_id, units,
       buyers
FROM sales WINDOW market AS (PARTITION BY country, order_year ORDER BY units DESC, product_id)
QUALIFY sales_rank <= 10
"""


def paid_revenue_by_category_quarter(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return paid revenue from the base orders at catalog prices, by category and quarter."""
    orders = read_table(spark, tables, "base_orders")
    return revenue.compute_paid_revenue_by_quarter(
        orders, product_catalog(spark, tables, config), config
    )


PAID_REVENUE_BY_CATEGORY_QUARTER_SQL = f"""
SELECT product_category, date_trunc('quarter', datetime)::DATE AS quarter_start,
       count(*) AS paid_orders, count(*) FILTER ({PRICE_NUMBER_SQL} IS NULL) AS unpriced_orders,
       sum(qty)::BIGINT AS units,
       coalesce(sum({PRICE_NUMBER_SQL} * {SEASON_FACTOR_SQL} * qty), 0) AS revenue
FROM (SELECT product_id, datetime, qty FROM base_orders WHERE payment_txn_success = 'Y')
LEFT JOIN ({DISTINCT_PRODUCTS_SQL}) USING (product_id)
GROUP BY ALL
"""


def payment_outcome_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Return payment mix, failure rates and lost revenue by country and method, with subtotals."""
    columns = (
        "country",
        "payment_type",
        "payment_txn_success",
        "failure_reason",
        "price",
        "qty",
    )
    return revenue.summarize_payment_outcomes(
        read_current_orders(spark, tables, *columns)
    )


PAYMENT_OUTCOME_BREAKDOWN_SQL = f"""
WITH attempts AS (
    SELECT coalesce(nullif(lower(country), ''), 'unknown') AS country,
           coalesce(nullif(payment_type, ''), 'unknown') AS payment_type,
           payment_txn_success = 'N' AS failed, failure_reason, price, qty
    FROM ({CURRENT_ORDERS_SQL})),
totals AS (
    SELECT country, payment_type, count(*) AS order_count,
           count(*) FILTER (failed) AS failed_orders,
           failed_orders / order_count AS failure_rate,
           coalesce(sum(price * qty) FILTER (failed AND isfinite(price)), 0) AS lost_revenue
    FROM attempts GROUP BY CUBE (country, payment_type) HAVING order_count > 0)
SELECT *, (SELECT failure_reason FROM attempts a
           WHERE failed AND failure_reason <> '' AND a.country = coalesce(t.country, a.country)
             AND a.payment_type = coalesce(t.payment_type, a.payment_type)
           GROUP BY failure_reason ORDER BY count(*) DESC, failure_reason LIMIT 1) AS top_reason
FROM totals t
"""


def monthly_category_trend(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly paid revenue by category, with a moving average and year-over-year ratio."""
    columns = "product_category", "datetime", "price", "qty", "payment_txn_success"
    return revenue.compute_monthly_trend(
        read_current_orders(spark, tables, *columns), config
    )


MONTHLY_CATEGORY_TREND_SQL = f"""
WITH sold AS (
    SELECT coalesce(nullif(product_category, ''), 'unknown') AS product_category,
           date_trunc('month', datetime)::DATE AS month_start, price * qty AS amount
    FROM ({CURRENT_ORDERS_SQL})
    WHERE payment_txn_success = 'Y' AND qty BETWEEN 1 AND 5 AND isfinite(price) AND price > 0),
spans AS (
    SELECT DISTINCT product_category, min(month_start) OVER () AS earliest,
           max(month_start) OVER () AS latest
    FROM sold),
filled AS (
    SELECT product_category, month_start, count(amount) AS order_count,
           coalesce(sum(amount), 0) AS revenue
    FROM (SELECT product_category,
                 unnest(generate_series(earliest, latest, INTERVAL 1 MONTH))::DATE AS month_start
          FROM spans)
    LEFT JOIN sold USING (product_category, month_start) GROUP BY ALL)
SELECT *, avg(revenue) OVER (history ROWS 2 PRECEDING) AS moving_revenue,
       revenue / nullif(lag(revenue, 12) OVER history, 0) AS year_ratio
FROM filled WINDOW history AS (PARTITION BY product_category ORDER BY month_start)
"""


def price_outliers(spark: SparkSession, tables: str) -> DataFrame:
    """Return orders priced above ten times, or below one tenth of, their product's median."""
    return prices.find_price_outliers(
        read_current_orders(spark, tables, "product_id", "price")
    )


PRICE_OUTLIERS_SQL = f"""
SELECT order_id, product_id, price, median_price,
       if(price > median_price, 'high', 'low') AS direction
FROM (SELECT *, median(price) OVER product AS median_price, count(*) OVER product AS n
      FROM ({CURRENT_ORDERS_SQL}) WHERE product_id IS NOT NULL AND isfinite(price)
      WINDOW product AS (PARTITION BY product_id))
WHERE n >= 5 AND median_price > 0 AND (price > median_price * 10 OR price < median_price / 10)
"""


def seasonal_price_ratio(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate seasonal discounts as the ratio of order price to the product's yearly median."""
    columns = "product_id", "product_category", "datetime", "price"
    orders = read_current_orders(spark, tables, *columns)
    return prices.compute_seasonal_price_ratios(orders)


SEASONAL_PRICE_RATIO_SQL = f"""
SELECT coalesce(nullif(product_category, ''), 'unknown') AS product_category,
       month(datetime)::INTEGER AS month_of_year, count(*) AS order_count,
       median(ratio) AS median_ratio, avg(ratio) AS mean_ratio
FROM (SELECT *, price / median(price) OVER (PARTITION BY product_id, year(datetime)) AS ratio
      FROM ({CURRENT_ORDERS_SQL}) WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0)
GROUP BY ALL
"""


def planted_pattern_search(spark: SparkSession, tables: str) -> DataFrame:
    """Rank all statistically anomalous combinations of country, category, payment and time."""
    columns = (
        "country",
        "product_category",
        "payment_type",
        "payment_txn_success",
        "datetime",
    )
    return patterns.search_order_patterns(read_current_orders(spark, tables, *columns))


def approx_distinct_buyers(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct buyers in the raw order log by category and month, with totals."""
    return sketches.estimate_distinct_buyers(read_table(spark, tables, "order_log"))


def approx_order_value_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate order value percentiles in the raw order log by country."""
    return sketches.estimate_order_value_quantiles(
        read_table(spark, tables, "order_log")
    )


def approx_best_sellers(spark: SparkSession, tables: str) -> DataFrame:
    """Return products found in at least 0.2% of raw order log rows, with approximate counts."""
    return sketches.find_frequent_products(read_table(spark, tables, "order_log"))


def customer_cohort_retention(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Return monthly retention and cumulative revenue per customer by first-purchase cohort."""
    columns = "customer_id", "datetime", "price", "qty", "payment_txn_success"
    return cohorts.compute_cohort_retention(
        read_current_orders(spark, tables, *columns), config
    )


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH paid AS (
    SELECT customer_id, date_trunc('month', datetime)::DATE AS month,
           min(month) OVER (PARTITION BY customer_id) AS cohort_month,
           if(qty BETWEEN 1 AND 5 AND isfinite(price) AND price > 0, price * qty, 0) AS spent
    FROM ({CURRENT_ORDERS_SQL}) WHERE payment_txn_success = 'Y'),
cohorts AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM paid GROUP BY ALL),
grid AS (
    SELECT *, unnest(range(datediff('month', cohort_month, (SELECT max(month) FROM paid)) + 1)) AS n
    FROM cohorts),
cells AS (
    SELECT g.cohort_month, n::INTEGER AS month_no, cohort_size,
           count(DISTINCT customer_id) AS active_customers, coalesce(sum(spent), 0) AS revenue
    FROM grid g LEFT JOIN paid p
      ON p.cohort_month = g.cohort_month AND datediff('month', p.cohort_month, month) = n
    GROUP BY ALL)
SELECT * EXCLUDE (revenue), active_customers / cohort_size AS retention, revenue,
       sum(revenue) OVER (PARTITION BY cohort_month ORDER BY month_no) / cohort_size
           AS revenue_per_customer
FROM cells
"""


def also_bought_products(
    spark: SparkSession, tables: str, least_shared: int = 3
) -> DataFrame:
    """Return the top ten related products for each product, ranked by buyer overlap."""
    orders = read_current_orders(spark, tables, "customer_id", "product_id")
    return baskets.rank_also_bought_products(orders, least_shared=least_shared)


ALSO_BOUGHT_PRODUCTS_SQL = f"""
WITH bought AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
    FROM (SELECT DISTINCT customer_id, product_id FROM ({CURRENT_ORDERS_SQL}))),
related AS (
    SELECT a.product_id, b.product_id AS related_id, count(*) AS shared_buyers,
           count(*) / (a.buyers + b.buyers - count(*)) AS similarity
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
    GROUP BY a.product_id, b.product_id, a.buyers, b.buyers HAVING count(*) >= 3)
SELECT product_id, (row_number() OVER own)::INTEGER AS related_rank, * EXCLUDE (product_id)
FROM related WINDOW own AS (PARTITION BY product_id ORDER BY similarity DESC, related_id)
QUALIFY related_rank <= 10
"""
