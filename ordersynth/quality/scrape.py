"""Check scraped product data for invalid rows, ineffective keywords and relisted products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    element_at,
    explode_outer,
    get,
    isnotnull,
    lit,
    size,
    struct,
    trim,
    when,
)

from ordersynth.config import DEFAULT_CONFIG, UNCATEGORIZED, ShopConfig
from ordersynth.functions.constants import constant_array, constant_table
from ordersynth.functions.text import (
    normalize_text,
    is_number,
    build_keyword_conditions,
)
from ordersynth.functions.values import most_frequent, is_blank
from ordersynth.operators.components import connected_components
from ordersynth.operators.joins import lookup
from ordersynth.operators.sizing import repartition_if_small
from ordersynth.plans.catalog import category_from_breadcrumb
from ordersynth.session import run_concurrently
from ordersynth.sources.parquet import store_or_verify
from ordersynth.sources.scratch import materialize

SCRAPE_FLAGS = (
    "missing_sku",
    "missing_name",
    "bad_price",
    "uncategorized",
    "conflicting_sku",
    "accepted",
)


def flag_scrape(scrape: DataFrame, config: ShopConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the ``SCRAPE_FLAGS`` columns to every scraped row.

    Rows with a missing SKU or name or an unparseable price are rejected. An uncategorized
    breadcrumb, or a SKU with conflicting names, prices or breadcrumbs, is only a warning.
    """
    missing_sku = is_blank(trim("sku"))
    missing_name = is_blank(trim("name"))
    bad_price = ~is_number("price")
    listing = struct("name", "price", "breadcrumb")
    has_conflict = (F.min(listing) != F.max(listing)).alias("_disagree")
    conflicts = (
        scrape.filter(~missing_sku).groupBy("sku").agg(has_conflict).filter("_disagree")
    )
    flags = (
        missing_sku,
        missing_name,
        bad_price,
        category_from_breadcrumb(config) == UNCATEGORIZED,
        isnotnull("_disagree"),
        ~(missing_sku | missing_name | bad_price),
    )
    joined = lookup(
        repartition_if_small(scrape),
        materialize(conflicts, "conflicting-skus"),
        ["sku"],
    )
    return joined.withColumns(dict(zip(SCRAPE_FLAGS, flags, strict=True))).drop(
        "_disagree"
    )


def validate_scrape(
    scrape: DataFrame,
    table_path: str,
    quarantine_path: str,
    config: ShopConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Write accepted and rejected rows separately, with their flags, and return their union."""
    flagged = flag_scrape(scrape, config)
    is_accepted = col("accepted")
    accepted, rejected = run_concurrently(
        scrape.sparkSession,
        lambda: store_or_verify(flagged.filter(is_accepted), table_path),
        lambda: store_or_verify(flagged.filter(~is_accepted), quarantine_path),
    )
    return accepted.unionByName(rejected)


def compute_keyword_coverage(
    scrape: DataFrame, config: ShopConfig = DEFAULT_CONFIG
) -> DataFrame:
    """Compute match statistics for each category keyword.

    Of a keyword's ``matched_rows``, ``won_rows`` are assigned its category and ``sole_rows`` match
    no other keyword. ``overruled_by`` is the category that most often takes precedence over it.
    Rows are aggregated by breadcrumb first, so each distinct breadcrumb is searched only once.
    """
    rules = [
        (keyword, label, priority)
        for priority, (label, keywords) in enumerate(
            config.category_rules.items(), start=1
        )
        for keyword in keywords
    ]
    conditions = build_keyword_conditions(
        "breadcrumb", ([keyword] for keyword, _, _ in rules)
    )
    matched_rule_ids = [
        when(condition, rule_id) for rule_id, condition in enumerate(conditions)
    ]
    breadcrumb_counts = scrape.groupBy("breadcrumb").count()
    # Use explode_outer: with explode, Spark infers a filter that reruns the search per scanned row.
    matches = (
        breadcrumb_counts.groupBy(
            array_compact(array(*matched_rule_ids)).alias("_hits")
        )
        .agg(F.sum("count").alias("_rows"))
        .withColumn("_rule", explode_outer("_hits"))
    )
    priorities = constant_array((priority for _, _, priority in rules), "int")
    row_count = col("_rows")
    top_priority = col("_winner")
    counts_by_priority = matches.groupBy(
        "_rule", priorities[get("_hits", 0)].alias("_winner")
    ).agg(
        F.sum(row_count).alias("_rows"),
        F.sum(when(size("_hits") == 1, row_count)).alias("_sole"),
    )
    is_top_priority = top_priority == priorities[col("_rule")]
    labels = constant_array(config.category_rules, "string")
    counts = counts_by_priority.groupBy("_rule").agg(
        F.sum(row_count).alias("matched_rows"),
        F.sum(when(is_top_priority, row_count)).alias("won_rows"),
        F.sum("_sole").alias("sole_rows"),
        element_at(
            labels, most_frequent(when(~is_top_priority, top_priority), row_count)
        ).alias("overruled_by"),
    )
    rules_df = constant_table(
        scrape.sparkSession,
        ((rule_id, *rule) for rule_id, rule in enumerate(rules)),
        {"_rule": "int", "keyword": "string", "label": "string", "priority": "int"},
    )
    return rules_df.join(counts, "_rule", "left").drop("_rule").fillna(0)


def group_relisted_skus(scrape: DataFrame) -> DataFrame:
    """Group SKUs into connected components by shared name, ignoring case and spacing.

    Each ``sku`` gets its group's minimum SKU and size. SKUs that share a name are linked to the
    minimum among them rather than pairwise, so the edge count never exceeds the row count.
    """
    sku_names = scrape.filter(~is_blank("sku")).select(
        "sku", normalize_text("name").alias("_name")
    )
    sku_names = materialize(sku_names.distinct(), "sku-names")
    named_skus = sku_names.filter(col("_name") != "")
    shared_names = named_skus.groupBy("_name").agg(
        F.min("sku").alias("_first"), count("*").alias("_skus")
    )
    shared_names = shared_names.filter(col("_skus") > 1).drop("_skus")
    components = connected_components(
        lookup(named_skus, shared_names, ["_name"], "inner").select("sku", "_first")
    )

    group_stats = components.groupBy("root").agg(
        F.min("node").alias("_first"), count("*").alias("_size")
    )
    grouped_skus = lookup(components, group_stats, ["root"]).withColumnRenamed(
        "node", "sku"
    )
    all_skus = sku_names.select("sku").distinct().join(grouped_skus, "sku", "left")
    return all_skus.select(
        "sku",
        coalesce("_first", "sku").alias("group_sku"),
        coalesce("_size", lit(1)).alias("group_size"),
    )
