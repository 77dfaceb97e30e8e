"""Data quality checks and repairs for scraped products and the order log."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from ordersynth.config import CATEGORY_RULES, DEFAULT_CONFIG, ShopConfig
from ordersynth.operators.versions import get_changed_columns
from ordersynth.quality import defects, drift, integrity, profile, scrape
from ordersynth.queries.deliveries import CURRENT_ORDERS_SQL
from ordersynth.queries.dimensions import (
    CATEGORIZED_SCRAPE_SQL,
    STACKED_CITIES_SQL,
    stacked_cities,
)
from ordersynth.schemas import ORDER_COLUMNS, TABLE_SCHEMAS
from ordersynth.sources.scratch import create_scratch_path
from ordersynth.sources.tables import read_current_orders, read_table

_PAYMENT_COLUMNS = ("payment_type", "payment_txn_success", "failure_reason")


def scrape_validation(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Add validation flags to scraped rows and quarantine those without a SKU, name or valid price."""
    output = output or create_scratch_path(spark, "scrape")
    scrape_df = read_table(spark, tables, "product_scrape")
    flagged_df = scrape.validate_scrape(
        scrape_df, f"{output}/accepted", f"{output}/quarantine", config
    )
    return flagged_df.select("sku", "name", "price", "scraped_at", *scrape.SCRAPE_FLAGS)


SCRAPE_VALIDATION_SQL = rf"""
SELECT sku, name, price, scraped_at,
       regexp_full_match(coalesce(sku, ''), ' *') AS missing_sku,
       regexp_full_match(coalesce(name, ''), ' *') AS missing_name,
       price IS NULL OR NOT regexp_matches(price, '[0-9]') OR price LIKE '%.%.%' AS bad_price,
       product_category = 'other' AS uncategorized,
       NOT missing_sku AND listings > 1 AS conflicting_sku,
       NOT (missing_sku OR missing_name OR bad_price) AS accepted
FROM (SELECT *, count(DISTINCT [name, price, breadcrumb]) OVER (PARTITION BY sku) AS listings
      FROM ({CATEGORIZED_SCRAPE_SQL}))
"""


def keyword_rule_coverage(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Report each category keyword's total, winning and sole matches and its top overriding label."""
    return scrape.compute_keyword_coverage(
        read_table(spark, tables, "product_scrape"), config
    )


_RULE_ROWS = ", ".join(
    f"('{keyword}', '{label}', {priority})"
    for priority, (label, keywords) in enumerate(CATEGORY_RULES.items(), start=1)
    for keyword in keywords
)
KEYWORD_RULE_COVERAGE_SQL = rf"""
WITH rules(keyword, label, priority) AS (VALUES {_RULE_ROWS}),
paths AS (SELECT breadcrumb, count(*) AS n FROM product_scrape GROUP BY ALL),
candidates AS MATERIALIZED (FROM paths JOIN rules ON contains(lower(breadcrumb), keyword)),
hits AS (
    SELECT *, count(*) OVER path AS keywords, min(priority) OVER path AS best,
           arg_min(label, priority) OVER path AS winner
    FROM candidates
    WHERE regexp_matches(lower(breadcrumb), '(^|[^\pL\pN_])' || keyword || '($|[^\pL\pN_])')
    WINDOW path AS (PARTITION BY breadcrumb)),
rivals AS (
    SELECT keyword, winner AS overruled_by FROM hits WHERE winner <> label
    GROUP BY keyword, winner, best
    QUALIFY row_number() OVER (PARTITION BY keyword ORDER BY sum(n) DESC, best) = 1)
SELECT keyword, label, priority,
       coalesce(sum(n), 0)::BIGINT AS matched_rows,
       coalesce(sum(n) FILTER (winner = label), 0)::BIGINT AS won_rows,
       coalesce(sum(n) FILTER (keywords = 1), 0)::BIGINT AS sole_rows,
       overruled_by
FROM rules LEFT JOIN hits USING (keyword, label, priority) LEFT JOIN rivals USING (keyword)
GROUP BY ALL
"""


def relisted_product_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group SKUs that refer to the same product across relistings and renames."""
    return scrape.group_relisted_skus(read_table(spark, tables, "product_scrape"))


RELISTED_PRODUCT_GROUPS_SQL = r"""
WITH RECURSIVE named AS (
    SELECT DISTINCT sku, trim(regexp_replace(lower(name), '[ \t\r\n]+', ' ', 'g'), ' ') AS title
    FROM product_scrape WHERE sku <> ''),
links AS (
    SELECT DISTINCT a.sku AS near, b.sku AS far FROM named a JOIN named b USING (title)
    WHERE title <> ''),
reach(sku, member) AS (
    SELECT sku, sku FROM named UNION SELECT sku, far FROM reach JOIN links ON near = member)
SELECT sku, min(member) AS group_sku, count(*) AS group_size FROM reach GROUP BY sku
"""


def defect_audit(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Count current orders by month for each type of injected defect or rule violation."""
    columns = (
        "datetime",
        "country",
        "qty",
        "product_category",
        "price",
        *_PAYMENT_COLUMNS,
    )
    return defects.audit_defects(read_current_orders(spark, tables, *columns), config)


DEFECT_AUDIT_SQL = f"""
WITH flagged AS (
    SELECT date_trunc('month', datetime)::DATE AS month_start,
           country IN ('usa', 'canada', 'mexico', 'united kingdom', 'australia') AS a,
           qty NOT BETWEEN 1 AND 5 AS b,
           coalesce(product_category, '') = '' AS c,
           coalesce(payment_type, '') = '' AS d,
           price IS NULL OR NOT isfinite(price) OR price <= 0 AS e,
           NOT (payment_txn_success = 'Y' AND coalesce(failure_reason, '') = ''
                OR payment_txn_success = 'N' AND coalesce(failure_reason, '') <> '') AS f
    FROM ({CURRENT_ORDERS_SQL}))
SELECT month_start, count(*) AS order_count,
       count(*) FILTER (a) AS lower_country, count(*) FILTER (b) AS odd_qty,
       count(*) FILTER (c) AS blank_category, count(*) FILTER (d) AS blank_payment,
       count(*) FILTER (e) AS bad_price, count(*) FILTER (f) AS bad_outcome,
       count(*) FILTER (a OR b OR c OR d OR e OR f) AS faulty_orders
FROM flagged GROUP BY month_start
"""


def defect_repair(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Repair and write current orders, quarantine unrepairable ones, and return each order's status."""
    output = output or create_scratch_path(spark, "repair")
    orders = read_current_orders(spark, tables)
    repaired_df = defects.repair_and_store(
        orders, f"{output}/orders", f"{output}/quarantine", config
    )
    report_columns = (
        "order_id",
        "country",
        "product_category",
        "payment_type",
        "qty",
        "status",
    )
    return repaired_df.select(*report_columns)


DEFECT_REPAIR_SQL = f"""
WITH latest AS ({CURRENT_ORDERS_SQL}),
spellings(proper) AS (VALUES ('USA'), ('Canada'), ('Mexico'), ('United Kingdom'), ('Australia')),
usual AS (
    SELECT product_id, product_category AS usual_category FROM latest WHERE product_category <> ''
    GROUP BY product_id, product_category
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY count(*) DESC, product_category) = 1)
SELECT order_id, coalesce(proper, o.country) AS country,
       coalesce(nullif(o.product_category, ''), usual_category, 'other') AS product_category,
       nullif(o.payment_type, '') AS payment_type,
       CASE WHEN o.qty BETWEEN 1 AND 5 THEN o.qty END AS qty,
       CASE WHEN coalesce(o.payment_type, '') = '' OR o.qty NOT BETWEEN 1 AND 5 THEN 'quarantined'
            WHEN proper <> o.country OR coalesce(o.product_category, '') = '' THEN 'repaired'
            ELSE 'clean' END AS status
FROM latest o LEFT JOIN usual USING (product_id)
LEFT JOIN spellings ON lower(proper) = lower(o.country)
"""


def distribution_check(
    spark: SparkSession, tables: str, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compare observed and configured distributions of payment method, outcome, quantity and hour."""
    orders = read_current_orders(spark, tables, "datetime", "qty", *_PAYMENT_COLUMNS)
    return profile.check_distributions(orders, config)


DISTRIBUTION_CHECK_SQL = f"""
WITH listed(measure, value, p) AS (
    VALUES ('payment_type', 'Card', 0.4), ('payment_type', 'Internet Banking', 0.1),
           ('payment_type', 'UPI', 0.4), ('payment_type', 'Wallet', 0.1),
           ('payment_txn_success', 'Y', 0.8), ('payment_txn_success', 'N', 0.2),
           ('failure_reason', 'Insufficient Funds', 1 / 3),
           ('failure_reason', 'Invalid Payment Details', 1 / 3),
           ('failure_reason', 'Transaction Timedout', 1 / 3)
    UNION ALL SELECT 'qty', range::VARCHAR, 0.2 FROM range(1, 6)
    UNION ALL SELECT 'weekend_hour', range::VARCHAR, 1 / 24 FROM range(24)
    UNION ALL SELECT 'weekday_hour', range::VARCHAR, if(range BETWEEN 18 AND 21, 0.125, 0.025)
              FROM range(24)),
seen AS (
    UNPIVOT (
        SELECT payment_type, qty::VARCHAR AS qty, payment_txn_success,
               if(payment_txn_success = 'N', failure_reason, NULL) AS failure_reason,
               if(isodow(datetime) <= 5, hour(datetime)::VARCHAR, NULL) AS weekday_hour,
               if(isodow(datetime) > 5, hour(datetime)::VARCHAR, NULL) AS weekend_hour
        FROM ({CURRENT_ORDERS_SQL}))
    ON COLUMNS(*) INTO NAME measure VALUE value),
counted AS (
    SELECT measure, value, p, count(seen.value) AS observed,
           (sum(count(seen.value)) OVER (PARTITION BY measure))::BIGINT AS total
    FROM listed LEFT JOIN seen USING (measure, value) GROUP BY measure, value, p)
SELECT measure, value, p AS expected_share, observed, total,
       round((observed - total * p) / sqrt(nullif(total, 0) * p * (1 - p)), 6) AS z_score
FROM counted
"""


def payment_id_collisions(spark: SparkSession, tables: str) -> DataFrame:
    """Find payment IDs that should be unique but are shared by multiple orders."""
    return integrity.find_payment_id_collisions(read_table(spark, tables, "order_log"))


PAYMENT_ID_COLLISIONS_SQL = """
SELECT payment_txn_id, count(DISTINCT order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT order_id) FILTER (payment_txn_success = 'Y') AS paid_orders,
       min(datetime) AS first_used, max(datetime) AS last_used
FROM order_log GROUP BY payment_txn_id HAVING order_count > 1
"""


def orphan_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Find current orders whose product, customer or location is missing from the source tables."""
    table_names = "order_log", "product_scrape", "shoppers"
    source_dfs = (read_table(spark, tables, name) for name in table_names)
    return integrity.find_orphaned_orders(*source_dfs, stacked_cities(spark, tables))


ORPHAN_AUDIT_SQL = f"""
SELECT * FROM (
    SELECT order_id,
           NOT EXISTS (FROM product_scrape WHERE sku = o.product_id) AS unknown_product,
           NOT EXISTS (FROM shoppers s WHERE s.customer_id = o.customer_id) AS unknown_customer,
           NOT EXISTS (FROM ({STACKED_CITIES_SQL}) c
                       WHERE c.city = o.city AND lower(c.country) = lower(o.country))
               AS unknown_place
    FROM ({CURRENT_ORDERS_SQL}) o)
WHERE unknown_product OR unknown_customer OR unknown_place
"""


def order_column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each order log column: row, missing and distinct counts, and most frequent string."""
    return profile.profile_columns(read_table(spark, tables, "order_log"))


def _column_profile_sql(name: str, dtype: str) -> str:
    string_expr = name if dtype == "string" else "NULL::VARCHAR"
    empty_count_expr = (
        f"count(*) FILTER ({name} = '')" if dtype == "string" else "NULL::BIGINT"
    )
    top_value_sql = f"""(SELECT {string_expr} AS v, count(*) AS n FROM order_log WHERE v IS NOT NULL
               GROUP BY v ORDER BY n DESC, v LIMIT 1)"""
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(DISTINCT {name}) AS distinct_count, {empty_count_expr} AS empty_count,
           max(length({string_expr}))::INTEGER AS max_length,
           (SELECT v FROM {top_value_sql}) AS top_value, (SELECT n FROM {top_value_sql}) AS top_count
    FROM order_log
    """


ORDER_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    _column_profile_sql(name, dtype)
    for name, dtype in TABLE_SCHEMAS["order_log"].items()
)


def order_version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """List the columns that changed between consecutive versions of each order."""
    return get_changed_columns(
        read_table(spark, tables, "order_log"), "order_id", "received_at"
    )


_CHANGE_CASES = ", ".join(
    f"CASE WHEN {name} IS DISTINCT FROM lag({name}) OVER history THEN '{name}' END"
    for name in ORDER_COLUMNS[1:]
)
ORDER_VERSION_CHANGES_SQL = f"""
WITH compared AS (
    SELECT order_id, received_at, [{_CHANGE_CASES}] AS changed,
           lag(received_at) OVER history AS previous_received_at
    FROM (SELECT DISTINCT * FROM order_log)
    WINDOW history AS (PARTITION BY order_id ORDER BY received_at))
SELECT * FROM (
    SELECT order_id, received_at, unnest(changed) AS column_name, previous_received_at
    FROM compared)
WHERE column_name IS NOT NULL AND previous_received_at IS NOT NULL
"""


def late_new_records(spark: SparkSession, tables: str) -> DataFrame:
    """Find late-arriving records that do not duplicate an on-time record."""
    return integrity.find_late_new_records(read_table(spark, tables, "order_log"))


LATE_NEW_RECORDS_SQL = """
SELECT * EXCLUDE (received_at) FROM order_log WHERE received_at > datetime + INTERVAL 24 HOURS
EXCEPT
SELECT * EXCLUDE (received_at) FROM order_log WHERE received_at <= datetime + INTERVAL 24 HOURS
"""


def dataset_drift(spark: SparkSession, tables: str) -> DataFrame:
    """Measure distribution drift between base and current orders, per column and column pair."""
    current_orders = read_current_orders(
        spark, tables, "datetime", *drift.COMPARED_COLUMNS
    )
    return drift.compute_order_drift(
        current_orders, read_table(spark, tables, "base_orders")
    )


_DRIFT_CELLS = " UNION ALL ".join(
    f"""SELECT '{", ".join(columns)}' AS features, count(logged) AS a, count(*) - a AS b
        FROM compared GROUP BY {", ".join(columns)}"""
    for num_columns in (1, 2)
    for columns in combinations(
        [*drift.COMPARED_COLUMNS, "day_type", "hour_of_day"], num_columns
    )
)
DATASET_DRIFT_SQL = f"""
WITH compared AS MATERIALIZED (
    SELECT *, isodow(datetime) > 5 AS day_type, hour(datetime) AS hour_of_day
    FROM (SELECT *, true AS logged FROM ({CURRENT_ORDERS_SQL}) UNION ALL BY NAME FROM base_orders)),
gaps AS (
    SELECT *, abs(a / nullif(sum(a) OVER alike, 0) - b / nullif(sum(b) OVER alike, 0)) AS gap
    FROM ({_DRIFT_CELLS}) WINDOW alike AS (PARTITION BY features))
SELECT features, count(*) AS cell_count, count(*) FILTER (a = 0 OR b = 0) AS one_sided_cells,
       sum(gap) / 2 AS distance
FROM gaps GROUP BY features
"""
